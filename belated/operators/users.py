"""User-report operators: presence, active and new devices per day and per week."""

from __future__ import annotations

import datetime as dt
import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from belated.constants import DAILY, MAX_LAG_DAYS, TOTAL_LABEL, WEEKLY
from belated.functions.dates import week_start

PRESENCE_KEYS = ("date", "f_device_id", "received_date")


def device_presence(events: DataFrame) -> DataFrame:
    """Distinct (event day, device, arrival day) of projected events; a null device is a value."""
    return events.select(*PRESENCE_KEYS).distinct()


def distinct_presence(presence: DataFrame) -> DataFrame:
    """The user store collapsed to distinct rows, so a repeated append does no harm."""
    return presence.select(*PRESENCE_KEYS).distinct()


def daily_active(presence: DataFrame, distinct_devices: bool = False) -> DataFrame:
    """Active devices per event day.

    By default a device counts once per arrival day it landed on, as the
    published report counts; ``distinct_devices`` counts each device once per day.
    """
    keys = ("date", "f_device_id") if distinct_devices else PRESENCE_KEYS
    return presence.select(*keys).distinct().groupBy("date").agg(F.count(F.lit(1)).alias("active_users_count"))


def weekly_active(presence: DataFrame) -> DataFrame:
    """Distinct devices per Monday-based week, dated on the Monday; null ids are one device."""
    weeks = presence.select(week_start("date").alias("date"), "f_device_id").distinct()
    return weeks.groupBy("date").agg(F.count(F.lit(1)).alias("active_users_count"))


def first_seen(presence: DataFrame) -> DataFrame:
    """Each device's earliest event day and the Monday of that day's week."""
    firsts = presence.groupBy("f_device_id").agg(F.min("date").alias("first_date"))
    return firsts.select("f_device_id", "first_date", week_start("first_date").alias("first_week"))


def new_per_period(firsts: DataFrame, grain: str) -> DataFrame:
    """Devices whose first day (``daily``) or first week (``weekly``) is each period."""
    col = "first_date" if grain == DAILY else "first_week"
    return firsts.groupBy(F.col(col).alias("date")).agg(F.count(F.lit(1)).alias("new_users_count"))


def new_users(firsts: DataFrame) -> DataFrame:
    """New devices per day and per week, tagged by grain; periods without one have no row."""
    daily = new_per_period(firsts, DAILY).select("date", F.lit(DAILY).alias("duration"), "new_users_count")
    weekly = new_per_period(firsts, WEEKLY).select("date", F.lit(WEEKLY).alias("duration"), "new_users_count")
    return daily.unionByName(weekly)


def join_active_new(active: DataFrame, new: DataFrame, grain: str, keep_empty: bool = False) -> DataFrame:
    """Active and new counts of one grain side by side.

    By default a period needs both, so a period without a new device
    disappears; ``keep_empty`` keeps every active period with a new count of 0.
    """
    how = "left" if keep_empty else "inner"
    joined = active.join(new, "date", how)
    return joined.select("date", F.lit(grain).alias("duration"), "active_users_count",
                         F.coalesce(F.col("new_users_count"), F.lit(0).cast("bigint")).alias("new_users_count"))


def period_counts(presence: DataFrame, inside: Column, grains: Sequence[str], distinct_devices: bool = False,
                  keep_empty: bool = False, full_history: bool = False) -> DataFrame:
    """Active and new devices per day and per week of the rows that are ``inside``, in one pass.

    Rows are reduced to one per device and day, which carries its arrival days.  A
    device is new on its first day, inside or, with ``full_history``, ever.  Each
    row adds to its day and, if it is the device's first inside that week, to the
    week.  Days bound the rows of a device, so a hot one stays small.
    """
    rows = presence.select(*PRESENCE_KEYS, inside.alias("inside"))
    if not full_history:
        rows = rows.where("inside")
    days = rows.distinct().groupBy("f_device_id", "date").agg(F.count_if("inside").alias("arrivals"))
    active = F.col("arrivals") > 0
    device = Window.partitionBy("f_device_id")
    days = days.select(
        "date", week_start("date").alias("week"), "arrivals",
        (F.col("date") == F.min("date").over(device)).alias("new"),
        F.coalesce(F.col("date") == F.min(F.when(active, F.col("date"))).over(
            Window.partitionBy("f_device_id", week_start("date"))), F.lit(False)).alias("opens_week"))
    cells = {
        DAILY: ("date", F.when(active, 1).otherwise(0) if distinct_devices else F.col("arrivals")),
        WEEKLY: ("week", F.col("opens_week").cast("int")),
    }
    counted = days.select(F.inline(F.array(*(F.struct(
        F.col(cells[g][0]).alias("date"), F.lit(g).alias("duration"), cells[g][1].cast("bigint").alias("active"),
        F.col("new").cast("bigint").alias("new")) for g in grains))))
    sums = counted.groupBy("date", "duration").agg(F.sum("active").alias("active_users_count"),
                                                   F.sum("new").alias("new_users_count"))
    return sums.where((F.col("active_users_count") > 0) & (F.lit(keep_empty) | (F.col("new_users_count") > 0)))


def stack_grains(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Daily and weekly rows in one table, tagged by ``duration``."""
    def tag(df: DataFrame, grain: str) -> DataFrame:
        if "duration" in df.columns:
            return df
        cols = [c for c in df.columns if c != "date"]
        return df.select("date", F.lit(grain).alias("duration"), *cols)
    return tag(daily, DAILY).unionByName(tag(weekly, WEEKLY))


def order_report(report: DataFrame) -> DataFrame:
    """The user report in ascending date order, daily before weekly on the same date."""
    return report.orderBy(F.col("date").asc(), F.col("duration").asc())


def retention(presence: DataFrame, horizons: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Of the devices first seen on each day, how many were seen again within each horizon.

    A device is retained for horizon ``h`` if it appears on some day 1 to ``h``
    days after its first day; a null id is one device.  Each device's first day
    comes from a window over its distinct days, so the store is read once.
    """
    days = presence.select("f_device_id", "date").distinct()
    first = F.min("date").over(Window.partitionBy("f_device_id"))
    lag = F.datediff(F.col("date"), F.col("first_date"))
    flags = [F.max(F.when(lag.between(1, h), F.lit(1)).otherwise(F.lit(0))).alias(f"r{h}") for h in horizons]
    per_device = days.withColumn("first_date", first).groupBy("f_device_id", "first_date").agg(*flags)
    return per_device.groupBy(F.col("first_date").alias("date")).agg(
        F.count(F.lit(1)).alias("new_users_count"),
        *[F.sum(f"r{h}").cast("bigint").alias(f"retained_{h}d") for h in horizons])


def _sorts(dims: Sequence[str]) -> dict[tuple[str, ...], list[tuple[str, ...]]]:
    """Sort orders in which the rows of each subset of ``dims`` lie together, with the subsets that each one serves."""
    sorts: dict[tuple[str, ...], list[tuple[str, ...]]] = {}
    for n in range(len(dims), -1, -1):
        for kept in itertools.combinations(dims, n):
            sorts.setdefault(next((order for order in sorts if order[:n] == kept), kept), []).append(kept)
    return sorts


def active_by_market(seen: DataFrame, dims: Sequence[str] = ("country", "os"), label: str = TOTAL_LABEL) -> DataFrame:
    """Active and new devices per day and per week for every combination of ``dims``, totals reading ``label``.

    ``seen`` has ``date``, ``f_device_id`` and ``dims``.  A device counts once in each
    cell, however many markets it appears in, and is new in the period of its
    first day in any market.  Null ids are one device; a null market is a market.

    Rows are first reduced to one per device, day and market, which bounds what a hot
    device brings to the task that finds its first day.  There a device adds to a cell
    only with its first row of that cell.  Finding these rows takes sorts, which hold
    one row per device, day and market, not one per cell, and may spill.
    """
    days = seen.select("date", "f_device_id", *dims).distinct()
    device = Window.partitionBy("f_device_id")
    rows = days.select("*", F.min("date").over(device.orderBy("date", *dims)).alias("first"), week_start("date").alias("week"))
    cells = []
    for grain, period, opened in ((DAILY, "date", F.col("first")), (WEEKLY, "week", week_start("first"))):
        for order, subsets in _sorts(dims).items():
            sort, opens = device.orderBy(period, *order), {}
            for kept in subsets:
                name = "_".join(("opens", period, *kept))
                changes = [~F.lag(c).over(sort).eqNullSafe(F.col(c)) for c in (period, *kept)]
                opens[name] = functools.reduce(Column.__or__, changes, F.lag(F.lit(False), 1, True).over(sort))
                # A market named like the total is part of the total and has no cell of its own.
                named = [~F.col(d).eqNullSafe(F.lit(label)) for d in kept]
                cells.append(F.struct(
                    F.col(period).alias("date"), F.lit(grain).alias("duration"),
                    *((F.col(d) if d in kept else F.lit(label)).alias(d) for d in dims),
                    (F.col(period) == opened).alias("new"),
                    functools.reduce(Column.__and__, named, F.col(name)).alias("counts")))
            rows = rows.withColumns(opens)
    return rows.select(F.inline(F.array(*cells))).where("counts").groupBy("date", "duration", *dims).agg(
        F.count(F.lit(1)).alias("active_users_count"), F.count_if("new").alias("new_users_count"))


def rolling_active(presence: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Devices active within the last 1, 7 and 30 days (``spans``) of every calendar day.

    A device that was seen on a day is active for ``span`` days from then on.  Where
    its days follow closely these stretches merge, so each stretch adds one device
    where it starts and takes it away where it ends; the running sum of those changes
    is the answer.  No row is copied for each day it counts on.

    Days between the first and the last without activity have rows too.  Null ids
    are one device.  The last step works on one row per calendar day, in one task.
    """
    device = Window.partitionBy("f_device_id").orderBy("date")
    days = presence.where(F.col("date").isNotNull()).select("date", "f_device_id").distinct().select(
        "date", F.datediff("date", F.lag("date").over(device)).alias("since"),
        F.datediff(F.lead("date").over(device), "date").alias("until"))
    names = [f"active_{span}d" for span in spans]

    def apart(gap: str, span: int) -> Column:
        return F.coalesce(F.col(gap) >= span, F.lit(True))

    starts = F.struct("date", F.lit(True).alias("seen"), *(
        apart("since", span).cast("int").alias(name) for span, name in zip(spans, names)))
    ends = [F.when(apart("until", span), F.struct(
        F.date_add("date", span).alias("date"), F.lit(False).alias("seen"),
        *(F.lit(-1 if name == own else 0).alias(name) for name in names))) for span, own in zip(spans, names)]
    changes = days.select(F.explode(F.array_compact(F.array(starts, *ends))).alias("c")).select("c.*")
    per_day = changes.groupBy("date").agg(F.max("seen").alias("seen"), *(F.sum(n).alias(n) for n in names))
    whole, so_far = Window.partitionBy(), Window.orderBy("date")
    levels = per_day.select(
        "date", F.max(F.when(F.col("seen"), F.col("date"))).over(whole).alias("last"),
        F.lead("date").over(so_far).alias("next"), *(F.sum(n).over(so_far).alias(n) for n in names))
    held = F.sequence("date", F.least("last", F.date_sub("next", 1)))
    return levels.where("date <= last").select(F.explode(held).alias("date"), *names)


def repaired_report(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """The published user report with broken days and weeks restated from ``fresh``, the whole report computed anew.

    A period is broken if a stopped run left it flagged as not latest, if it has several
    rows, or if only ``fresh`` has it.  Sound periods keep their published row.
    """
    period = ["date", "duration"]
    checked = published.groupBy(*period).agg(
        F.count(F.lit(1)).alias("rows"), F.bool_and(F.coalesce("latest", F.lit(False))).alias("latest"),
        *(F.first(c).alias(c) for c in ("active_users_count", "new_users_count")))
    columns = [*period, "active_users_count", "new_users_count", "latest"]
    sound = checked.where("rows = 1 AND latest").select(columns)
    restated = fresh.join(sound, period, "left_anti").withColumn("latest", F.lit(True))
    return sound.unionByName(restated.select(columns))


def expected_active(presence: DataFrame, as_of: dt.date, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Active devices of each recent day as known on ``as_of``, and how many to expect once late uploads are in.

    Days that ended more than ``max_lag`` days ago are settled.  How soon their devices were first heard of tells
    which share is known after as many days as a recent day has had: its ``completeness``.  This is null without
    settled days, and ``expected_devices`` also where the share is 0.  Null ids are one device.

    Devices are reduced to counts per day and lag before the shares are formed, so those steps stay small.
    """
    oldest = as_of - dt.timedelta(days=max_lag - 1)
    today, opened = F.lit(as_of), F.lit(oldest)
    lag = F.datediff("received_date", "date")
    first = presence.where(lag.between(0, max_lag) & (F.col("received_date") <= today)).groupBy(
        "date", "f_device_id").agg(F.min(lag).alias("lag"))
    # Settled days are all alike here; recent ones need no lag.
    recent = F.col("date") >= opened
    counts = first.groupBy(F.when(recent, F.col("date")).alias("date"), F.when(~recent, F.col("lag")).alias("lag")).agg(
        F.count(F.lit(1)).alias("n"))
    days = F.sequence(opened, today)
    shares = counts.where("date IS NULL").select(F.explode(days).alias("date"), "lag", "n").select(
        "date", F.lit(0).cast("bigint").alias("known"), "n",
        F.when(F.col("lag") <= F.datediff(today, "date"), F.col("n")).otherwise(0).alias("in_time"))
    none = F.lit(0).cast("bigint")
    known = counts.where("date IS NOT NULL").select("date", F.col("n").alias("known"), none.alias("n"), none.alias("in_time"))
    every = presence.sparkSession.range(1).select(F.explode(days).alias("date"), none.alias("known"), none.alias("n"),
                                                  none.alias("in_time"))
    sums = every.unionByName(known).unionByName(shares).groupBy("date").agg(
        F.sum("known").alias("known_devices"), F.try_divide(F.sum("in_time"), F.sum("n")).alias("completeness"))
    return sums.select("*", F.try_divide("known_devices", "completeness").alias("expected_devices"))
