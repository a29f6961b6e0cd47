"""How people use the app: sessions of use, and products that are tried on together."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from belated.constants import PRODUCT_KEYS, STAGE_COLUMNS, STAGES, TOKEN_SEPARATOR
from belated.functions.products import distinct_tokens, product_id


def sessions(events: DataFrame, gap_minutes: int = 30, stages: Sequence[str] = STAGES) -> DataFrame:
    """Each device's events grouped into sessions, which end where more than ``gap_minutes`` pass without one.

    Per session: its first and last event time, all its events, and those of each funnel stage.  Events
    without a device or a time are left out.

    Events of a device that fall in one cell of ``gap_minutes`` on the clock always belong together.  So
    they are first summed per cell, and only cells are put in order: a device has at most 48 a day for
    half an hour, however many events it sends.
    """
    gap = gap_minutes * 60_000_000
    time = F.unix_micros("f_timestamp")
    counts = ["event_count", *(STAGE_COLUMNS[stage] for stage in stages)]
    cells = events.where(F.col("f_device_id").isNotNull() & F.col("f_timestamp").isNotNull()).groupBy(
        "f_device_id", F.floor(time / F.lit(gap)).alias("cell")).agg(
        F.min("f_timestamp").alias("start"), F.max("f_timestamp").alias("end"), F.count(F.lit(1)).alias("event_count"),
        *(F.count_if(F.coalesce(F.col("e_key") == stage, F.lit(False))).alias(STAGE_COLUMNS[stage]) for stage in stages))
    in_order = Window.partitionBy("f_device_id").orderBy("cell")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    opened = cells.withColumn("opens", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("start")))
    placed = opened.withColumn("session_start", F.last("opens", ignorenulls=True).over(in_order))
    return placed.groupBy("f_device_id", "session_start").agg(
        F.max("end").alias("session_end"), *(F.sum(c).alias(c) for c in counts))


def tried_together(tryouts: DataFrame, k: int = 10, keys: Iterable[str] = PRODUCT_KEYS,
                   sep: str = TOKEN_SEPARATOR) -> DataFrame:
    """For each product the ``k`` others that share the most looks with it, one event being one look.

    A look's products are the distinct upper-case ids under all its product keys.  Ties go to the partner
    whose id comes first; products that were always tried alone have no row.

    Looks with the same products are counted before they are taken apart, and each pair is counted in one
    direction only.  A look holds few products, so its pairs stay few; what moves is one row per pair.
    """
    keys = list(dict.fromkeys(keys))
    values = F.map_values(F.map_filter("e_segment_map", lambda key, value: key.isin(keys) & value.isNotNull()))
    ids = F.flatten(F.transform(values, lambda value: distinct_tokens(value, sep)))
    products = F.array_sort(F.array_distinct(F.filter(F.transform(ids, product_id), lambda value: value != "")))
    looks = tryouts.select(products.alias("products")).where(F.size("products") > 0).groupBy("products").agg(
        F.count(F.lit(1)).alias("looks"))
    totals = looks.select(F.explode("products").alias("product_id"), "looks").groupBy("product_id").agg(
        F.sum("looks").alias("product_looks"))

    firsts = looks.where(F.size("products") > 1).select("products", "looks", F.posexplode("products").alias("nth", "one"))
    later = F.slice("products", F.col("nth") + 2, F.size("products"))
    pairs = firsts.select("one", F.explode(later).alias("other"), "looks").groupBy("one", "other").agg(
        F.sum("looks").alias("looks_together"))
    both_ways = F.array(F.struct(F.col("one").alias("product_id"), F.col("other").alias("partner_id")),
                        F.struct(F.col("other").alias("product_id"), F.col("one").alias("partner_id")))
    order = Window.partitionBy("product_id").orderBy(F.desc("looks_together"), "partner_id")
    best = pairs.select(F.inline(both_ways), "looks_together").withColumn("position", F.row_number().over(order)).where(
        F.col("position") <= k)
    partners = totals.select(F.col("product_id").alias("partner_id"), F.col("product_looks").alias("partner_looks"))
    return best.join(totals, "product_id").join(partners, "partner_id").select(
        "product_id", "partner_id", "position", "looks_together", "product_looks", "partner_looks")
