"""Domain defaults.  Every operator takes these as overridable parameters."""

from __future__ import annotations

# The product property keys of the try-on app, case-sensitive (33 keys).
PRODUCT_KEYS: tuple[str, ...] = (
    "eyeshadow_item_guid_list", "face_contour_item_guid_list", "eyeshadow_sku_guid_list",
    "lipstick_sku_guid", "blush_sku_guid", "eyebrows_sku_guid", "eyecolor_sku_guid",
    "eyelashes_sku_guid", "eyeliner_sku_guid", "foundation_sku_guid", "wig_sku_guid",
    "eyewear_sku_guid", "headband_sku_guid", "necklace_sku_guid", "earrings_sku_guid",
    "fakeeyelashes_sku_guid", "haircolor_sku_guid", "hairDye_sku_guid",
    "lipstick_item_guid", "blush_item_guid", "eyebrows_item_guid", "eyecolor_item_guid",
    "eyelashes_item_guid", "eyeliner_item_guid", "foundation_item_guid", "wig_item_guid",
    "eyewear_pattern_guid", "headband_pattern_guid", "necklace_pattern_guid", "earrings_pattern_guid",
    "fakeeyelashes_palette_guid", "haircolor_item_guid", "hairDye_item_guid",
)

# Funnel stage event names, in funnel order: tried on, captured, saved.
TRYOUT = "YMK_Tryout"
CAPTURE = "YMK_Capture"
SAVE = "YMK_Save"
STAGES: tuple[str, ...] = (TRYOUT, CAPTURE, SAVE)

# Output count column for each stage.
STAGE_COLUMNS: dict[str, str] = {
    TRYOUT: "tryout_count",
    CAPTURE: "capture_count",
    SAVE: "save_count",
}

# Separator between several product ids inside one property value.
TOKEN_SEPARATOR = "^"

# Late-data rule: an event counts if it arrived 0 to MAX_LAG_DAYS days after its event day.
MAX_LAG_DAYS = 30

# Label of a rolled-up report column.
TOTAL_LABEL = "All"

# Report dimensions that are rolled up, and the keys that never are.
CUBE_DIMENSIONS: tuple[str, ...] = ("country", "os", "feature", "value")
REPORT_KEYS: tuple[str, ...] = ("date", "country", "os", "feature", "value", "sku_or_item")
MEASURES: tuple[str, ...] = ("tryout_count", "capture_count", "save_count")

DAILY = "daily"
WEEKLY = "weekly"
