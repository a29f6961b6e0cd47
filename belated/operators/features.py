"""Feature-report operators: mention counts, funnel, normalising and the 'All' totals."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from belated.constants import (CUBE_DIMENSIONS, MEASURES, PRODUCT_KEYS, REPORT_KEYS, STAGE_COLUMNS, STAGES,
                               TOKEN_SEPARATOR, TOTAL_LABEL)
from belated.functions.products import feature_name, product_id, sku_or_item
from belated.operators.events import product_mentions

PARTIAL_KEYS = ("e_key", "date", "country", "os", "feature", "value", "received_date")
MERGED_KEYS = ("date", "e_key", "country", "os", "feature", "value")
CELL_KEYS = ("date", "country", "os", "feature", "value")


def partial_counts(events: DataFrame, keys: Iterable[str] = PRODUCT_KEYS, sep: str = TOKEN_SEPARATOR) -> DataFrame:
    """Product mentions per event name, event day, country, OS, product key, id and arrival day.

    ``events`` are projected events that passed the late-data rule.  Each
    distinct id under a product key of one event is one mention; repeated
    events all count and nulls form their own groups.  The aggregation is
    partial on the map side, so a hot device or key never reaches one task whole.
    """
    mentions = product_mentions(events, keys, sep, carry=("e_key", "date", "country", "os", "received_date"),
                                key_name="feature", token_name="value")
    return mentions.groupBy(*PARTIAL_KEYS).agg(F.count(F.lit(1)).alias("count"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Stored partial counts summed across arrival days."""
    return partials.groupBy(*MERGED_KEYS).agg(F.sum("count").cast("bigint").alias("count"))


def funnel(partials: DataFrame, stages: Sequence[str] = STAGES, require_all: bool = True,
           keep_null_keys: bool = False, stage_columns: Sequence[str] | None = None) -> DataFrame:
    """Tryout, capture and save counts side by side per (date, country, os, feature, value).

    Takes stored partials or merged rows (sums are the same either way) and
    computes the three-way stage match as one conditional aggregation: one scan
    and one shuffle instead of three scans and two joins.

    * ``require_all`` (default) keeps a cell only if every stage has a count,
      as an inner join of the stages would; ``False`` keeps cells with any
      stage and counts missing stages as 0.
    * ``keep_null_keys`` lets a null country or OS form its own cell instead of
      being dropped.
    """
    if stage_columns is None:
        stage_columns = [STAGE_COLUMNS.get(s, s.lower() + "_count") for s in stages]
    df = partials.where(F.col("e_key").isin(list(stages)))
    required = ["date", "feature", "value"] + ([] if keep_null_keys else ["country", "os"])
    for c in required:
        df = df.where(F.col(c).isNotNull())
    sums = [F.sum(F.when(F.col("e_key") == F.lit(s), F.col("count"))).cast("bigint").alias(c)
            for s, c in zip(stages, stage_columns)]
    out = df.groupBy(*CELL_KEYS).agg(*sums)
    if require_all:
        for c in stage_columns:
            out = out.where(F.col(c).isNotNull())
        return out
    return out.select(*CELL_KEYS, *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in stage_columns])


def normalize_products(funnel_rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Raw product keys to feature names and sku-or-item kinds, ids to upper case.

    A projection only: rows are not merged, so ids that differ only in case
    become equal rows and both stay until the totals sum them.
    """
    return funnel_rows.select(
        "date", "country", "os",
        feature_name("feature").alias("feature"),
        product_id("value").alias("value"),
        sku_or_item("feature").alias("sku_or_item"),
        *measures,
    )


def _subsets(dims: Sequence[str]) -> list[tuple[str, ...]]:
    return [tuple(d for d, keep in zip(dims, mask) if keep) for mask in itertools.product((True, False), repeat=len(dims))]


def cube_with_all(normalized: DataFrame, fixed: Sequence[str] = ("date", "sku_or_item"),
                  dims: Sequence[str] = CUBE_DIMENSIONS, measures: Sequence[str] = MEASURES,
                  label: str = TOTAL_LABEL) -> DataFrame:
    """Sums over every subset of ``dims`` (a cube), rolled-up columns reading ``label``.

    ``grouping_id`` has bit 8 for country, 4 for os, 2 for feature and 1 for
    value, so rows of different subsets stay apart even when their texts agree.
    One Expand through grouping sets rather than 16 unions.
    """
    sets = [[*fixed, *s] for s in _subsets(dims)]
    agg = normalized.groupingSets(sets, *fixed, *dims).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
    )
    bit = {d: 1 << (len(dims) - 1 - i) for i, d in enumerate(dims)}
    labelled = [F.when((F.col("grouping_id").bitwiseAND(F.lit(bit[d]))) != 0, F.lit(label)).otherwise(F.col(d)).alias(d)
                for d in dims]
    order = [c for c in REPORT_KEYS if c in (*fixed, *dims)]
    cols = {d: c for d, c in zip(dims, labelled)}
    return agg.select(*[cols.get(c, F.col(c)) for c in order], "grouping_id", *measures)


def consolidate(cube: DataFrame, keys: Sequence[str] = REPORT_KEYS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows whose six report keys are equal, summed: the published report shape."""
    return cube.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def report_totals(normalized: DataFrame, fixed: Sequence[str] = ("date", "sku_or_item"),
                  dims: Sequence[str] = CUBE_DIMENSIONS, measures: Sequence[str] = MEASURES,
                  label: str = TOTAL_LABEL) -> DataFrame:
    """``consolidate(cube_with_all(...))`` in one aggregation.

    Each normalised cell is emitted once per subset of ``dims`` with those
    columns set to ``label``, and one grouped sum on the six report keys then
    merges equal rows.  This skips the cube's own shuffle on grouping id; the
    map-side partial sum absorbs the 16-fold expansion before any exchange.
    """
    variants = [F.struct(*[(F.lit(label) if d not in keep else F.col(d)).alias(d) for d in dims])
                for keep in _subsets(dims)]
    expanded = normalized.select(*fixed, *measures, F.inline(F.array(*variants)))
    keys = [c for c in REPORT_KEYS if c in (*fixed, *dims)]
    return expanded.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def report_totals_in_place(normalized: DataFrame, fixed: Sequence[str] = ("date", "sku_or_item"),
                           dims: Sequence[str] = CUBE_DIMENSIONS, measures: Sequence[str] = MEASURES,
                           label: str = TOTAL_LABEL) -> DataFrame:
    """The rows of :func:`report_totals` for large reports: cells are moved, not the many totals made of them.

    The finest dimension, the last, has nearly as many totals as there are cells.  So
    the cells of one of its values meet in one task first, and all totals that keep it
    are added there, one dimension after the other.  They come out next to each other,
    which keeps files small.  Totals over it are few once summed where they are made.

    A row whose text is ``label`` counts in its total twice, as itself and as a part.
    """
    *coarse, finest = dims
    near = normalized.repartition(*fixed, finest)

    def labelled(dim: str) -> Column:
        return F.col(dim).eqNullSafe(F.lit(label))

    def amounts(dim: str) -> list[Column]:
        return [(F.col(m) * F.when(labelled(dim), 2).otherwise(1)).alias(m) for m in measures]

    keys = [*fixed, finest, *coarse]
    same = Window.partitionBy(*keys)
    rows = near.select(*keys, (F.row_number().over(same.orderBy(keys[-1])) == 1).alias("first"),
                       *(F.sum(m).over(same).alias(m) for m in measures)).where("first").drop("first")
    for dim in reversed(coarse):
        others = [k for k in keys if k != dim]
        group = Window.partitionBy(*others)
        sums = rows.select(*keys, *measures, (F.row_number().over(group.orderBy(dim)) == 1).alias("first"),
                           *(F.sum(amount).over(group).alias(f"total_{m}") for amount, m in zip(amounts(dim), measures)))
        # Values of the finest dimension that read like its total are left to that total.  They are dropped here and
        # not by a filter, which would reach the input and make the two parts of the report read it separately.
        apart = ~labelled(finest) if dim == coarse[0] else F.lit(True)
        own = F.struct(dim, *measures, (~labelled(dim) & apart).alias("kept"))
        total = F.struct(F.lit(label).alias(dim), *(F.col(f"total_{m}").alias(m) for m in measures),
                         (F.col("first") & apart).alias("kept"))
        rows = sums.select(*others, F.inline(F.array(own, total))).where("kept").drop("kept")

    variants = [F.struct(*((F.lit(label) if d not in keep else F.col(d)).alias(d) for d in coarse))
                for keep in _subsets(coarse)]
    report = [c for c in REPORT_KEYS if c in (*fixed, *dims)]
    over_finest = near.select(*fixed, F.lit(label).alias(finest), *amounts(finest), F.inline(F.array(*variants))).groupBy(
        *report).agg(*(F.sum(m).cast("bigint").alias(m) for m in measures))
    return rows.select(*report, *(F.col(m).cast("bigint").alias(m) for m in measures)).unionByName(over_finest)


def stage_mentions_by(mentions: DataFrame, keys: Sequence[str], stages: Sequence[str] = STAGES,
                      stage_columns: Sequence[str] | None = None) -> DataFrame:
    """Product mentions per stage for any grouping of mention rows (no all-stage requirement).

    Rows of other event names are dropped first; a group appears if it has a
    mention in at least one stage, and a stage without mentions counts 0.
    """
    if stage_columns is None:
        stage_columns = [STAGE_COLUMNS.get(s, s.lower() + "_count") for s in stages]
    df = mentions.where(F.col("e_key").isin(list(stages)))
    return df.groupBy(*keys).agg(*[F.count(F.when(F.col("e_key") == F.lit(s), F.lit(1))).cast("bigint").alias(c)
                                   for s, c in zip(stages, stage_columns)])


def device_funnel(mentions: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Devices per event day and product that tried it, then captured it, then saved it, in this order.

    ``mentions`` has ``date``, ``f_device_id``, ``e_key``, ``f_timestamp``, ``feature`` (product key)
    and ``value``.  A capture counts at or after a tryout of that day, a save at or after such a capture.

    Of a device's tryouts only the first matters and of its saves only the last, so these
    shrink to one row before they move; captures keep their distinct times.
    """
    tryout, capture, save = stages
    product = ["date", "feature", "value", "sku_or_item"]
    device = [*product, "f_device_id"]

    def at(stage: str) -> Column:
        return F.when(F.col("e_key") == stage, F.col("f_timestamp"))

    times = mentions.where(F.col("e_key").isin(list(stages))).select(
        "date", feature_name("feature").alias("feature"), product_id("value").alias("value"),
        sku_or_item("feature").alias("sku_or_item"), "f_device_id", at(tryout).alias("tried"),
        at(capture).alias("captured"), at(save).alias("saved"))
    moments = times.groupBy(*device, "captured").agg(F.min("tried").alias("tried"), F.max("saved").alias("saved"))
    every = Window.partitionBy(*device)
    ordered = moments.select(*device, "captured", F.min("tried").over(every).alias("first_try"),
                             F.max("saved").over(every).alias("last_save")).where("first_try IS NOT NULL")
    follows = F.coalesce(F.col("captured") >= F.col("first_try"), F.lit(False))
    per_device = ordered.groupBy(*device).agg(
        F.bool_or(follows).alias("captured"),
        F.bool_or(follows & F.coalesce(F.col("last_save") >= F.col("captured"), F.lit(False))).alias("saved"))
    return per_device.groupBy(*product).agg(
        F.count(F.lit(1)).alias("tryout_devices"), F.count_if("captured").alias("capture_devices"),
        F.count_if("saved").alias("save_devices"))


def conversion_rates(partials: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Tryouts, captures and saves per event day and product, and which share of each led to the next.

    Every stored mention counts, also of products that miss a stage and of unknown countries and OSes.  Rates
    have four decimals, may exceed 1, and are null where the earlier stage has no mention.
    """
    tried, captured, saved = columns = [STAGE_COLUMNS[stage] for stage in stages]
    counts = partials.where(F.col("e_key").isin(list(stages))).groupBy(
        "date", feature_name("feature").alias("feature"), product_id("value").alias("value"),
        sku_or_item("feature").alias("sku_or_item")).agg(*(
            F.sum(F.when(F.col("e_key") == stage, F.col("count")).otherwise(0)).alias(c)
            for stage, c in zip(stages, columns)))
    return counts.select("*", F.round(F.try_divide(captured, tried), 4).alias("capture_per_tryout"),
                         F.round(F.try_divide(saved, captured), 4).alias("save_per_capture"))


def report_changes(partials: DataFrame, since: Column, stages: Sequence[str] = STAGES) -> DataFrame:
    """Cells of the feature report that partials received from the day ``since`` on added or changed.

    Each has its counts with and without them; the old ones are null if the report lacked the cell.  Both
    reports come from one pass: arrivals only add to a cell, so the new report has every cell of the old one.
    """
    columns = [STAGE_COLUMNS[stage] for stage in stages]
    old, new = [f"old_{c}" for c in columns], [f"new_{c}" for c in columns]
    known = partials.where(F.col("e_key").isin(list(stages)) & F.col("country").isNotNull() & F.col("os").isNotNull())

    def total(stage: str, counts: Column) -> Column:
        return F.sum(F.when((F.col("e_key") == stage) & counts, F.col("count")))

    cells = known.groupBy(*CELL_KEYS).agg(
        *(total(stage, F.col("received_date") < since).alias(c) for stage, c in zip(stages, old)),
        *(total(stage, F.lit(True)).alias(c) for stage, c in zip(stages, new))).dropna(subset=new)
    # A product counts in the old report only if it had reached every stage by then.
    complete = F.forall(F.array(*old), lambda count: count.isNotNull())
    funnels = cells.select(*CELL_KEYS, *(F.when(complete, F.col(c)).alias(c) for c in old), *new)
    totals = report_totals(normalize_products(funnels, [*old, *new]), measures=[*old, *new])
    return totals.where(~F.struct(*(F.col(c).alias(c[4:]) for c in old)).eqNullSafe(
        F.struct(*(F.col(c).alias(c[4:]) for c in new))))
