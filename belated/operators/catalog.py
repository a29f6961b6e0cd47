"""Joins of funnel counts with the product catalog, and a per-day top-k of tried-on products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from belated.constants import MEASURES, STAGES
from belated.functions.products import feature_name, product_id, sku_or_item


def brand_funnel(funnel_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Funnel counts per event day and brand, for ids the catalog knows.

    ``funnel_rows`` decides what counts: by default only products that were tried,
    captured and saved on a day in one country and OS, so this measures completed
    funnels and not all try-ons.

    Catalog ids are lower-case while events may carry them upper-cased, so the
    join is on the lower-cased id.  The catalog does not grow with events;
    Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles both sides otherwise.
    """
    products = catalog.select(F.col("product_guid"), "brand_name")
    joined = funnel_rows.join(products, F.lower(funnel_rows["value"]) == products["product_guid"], "inner")
    return joined.groupBy("date", "brand_name").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])


def unknown_products(partials: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product ids mentioned in the feature store that the catalog lacks, with their mention totals."""
    ids = partials.groupBy(F.lower("value").alias("product_guid")).agg(
        F.sum("count").cast("bigint").alias("mentions"))
    return ids.join(catalog.select("product_guid"), "product_guid", "left_anti")


def retired_product_mentions(partials: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mentions of products on event days after the catalog retired them.

    Either the catalog's retirement date is wrong or devices report products
    they should no longer offer; both are worth a look.
    """
    retired = catalog.where(F.col("retired_on").isNotNull()).select("product_guid", "brand_name", "retired_on")
    # One row per id and day before the join, so a popular product is not one hot join key.
    days = partials.groupBy(F.lower("value").alias("product_guid"), "date").agg(F.sum("count").alias("count"))
    joined = days.join(retired, "product_guid").where(F.col("date") > F.col("retired_on"))
    return joined.groupBy("product_guid", "brand_name", "retired_on").agg(
        F.sum("count").cast("bigint").alias("mentions"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def top_tried_products(partials: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products most tried on per event day, over every try-on in the feature store.

    A try-on counts whether or not the product was captured or saved later, and
    whether or not the country and OS are known.
    Ties are broken by feature, id and kind so the ranking is deterministic.
    The limit is the point of the report.  Spark plans ``row_number() <= k``
    as a partial top-k on each map task before the shuffle on date, so a day
    with many products never reaches one task whole.
    """
    tried = partials.where((F.col("e_key") == STAGES[0]) & F.col("date").isNotNull()).select(
        "date", feature_name("feature").alias("feature"), product_id("value").alias("value"),
        sku_or_item("feature").alias("sku_or_item"), "count")
    totals = tried.groupBy("date", "feature", "value", "sku_or_item").agg(
        F.sum("count").cast("bigint").alias("tryout_count"))
    order = Window.partitionBy("date").orderBy(F.col("tryout_count").desc(), "feature", "value", "sku_or_item")
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "feature", "value", "sku_or_item",
                                                   "tryout_count")
