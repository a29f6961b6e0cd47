"""Column expressions: every one is a composition of Spark built-ins, so it stays in codegen."""

from belated.functions.dates import arrival_lag, as_date, week_start
from belated.functions.products import distinct_tokens, feature_name, product_id, sku_or_item

__all__ = [
    "arrival_lag", "as_date", "week_start",
    "distinct_tokens", "feature_name", "product_id", "sku_or_item",
]
