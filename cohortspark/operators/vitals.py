"""Vital-sign extraction and window statistics.

The charted table is the largest input and one patient may hold a large
share of it.  All statistics therefore start from a *value histogram*: rows
are reduced to ``(subject_id, vital, day, value) -> rows`` with map-side
partial aggregation, which spreads a heavy patient over many tasks and
collapses repeated readings.  Windows, means, sample deviations and exact
medians (the values at which running row counts pass the middle) are then
computed from the histogram, so no task ever holds a patient's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes

# Window name -> inclusive range of offsets (anchor day minus event day); None means every row.
WINDOWS = {
    "lastDay": (0, 0),
    "week": (1, 8),
    "month": (9, 31),
    "history": None,
    "history_cutoff": (0, None),
}
FEATURE_WINDOWS = ("lastDay", "week", "month", "history")
FEATURE_STATS = ("len", "mean", "median", "std")


def feature_names(windows=FEATURE_WINDOWS, stats=FEATURE_STATS, vitals=codes.VITAL_NAMES) -> list[str]:
    """Wide feature columns ordered by window, statistic name, vital name."""
    return [f"{w}_valuenum_{s}_{v}" for w in windows for s in sorted(stats) for v in sorted(vitals)]


def filter_items(chartevents: DataFrame, item_ids=codes.VITAL_ITEM_IDS) -> DataFrame:
    """Charted rows of the given items with every column unchanged; there is no date test."""
    return chartevents.where(F.col("itemid").isin(list(item_ids)))


def label_items(chartevents: DataFrame, items=None) -> DataFrame:
    """Vital rows named by vital, keeping row id, subject, time and value (NaN stays NaN)."""
    items = items or codes.VITAL_ITEMS
    return (filter_items(chartevents, codes.vital_item_ids(items))
            .select("row_id", "subject_id", codes.vital_name(F.col("itemid"), items).alias("vital"),
                    "charttime", "valuenum"))


def clean_value(col="valuenum") -> F.Column:
    """Null for null and NaN, the value otherwise."""
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def value_histogram(chartevents: DataFrame, items=None) -> DataFrame:
    """``(subject_id, vital, day, value, rows)``: vital rows counted per patient, vital, day and value.

    ``value`` is null for null or NaN readings and ``day`` is null without
    ``charttime``; those rows still count towards ``rows``.
    """
    items = items or codes.VITAL_ITEMS
    return (filter_items(chartevents, codes.vital_item_ids(items))
            .select("subject_id", codes.vital_name(F.col("itemid"), items).alias("vital"),
                    F.to_date("charttime").alias("day"), clean_value().alias("value"))
            .groupBy("subject_id", "vital", "day", "value").agg(F.count(F.lit(1)).alias("rows")))


def _weighted_stats(hist: DataFrame, keys: list[str], with_max: bool = False) -> DataFrame:
    """Row count, and mean / exact median / sample std of non-null values, per group of histogram rows.

    The sample deviation is taken around the group mean (two passes), which
    stays exact for constant values and avoids the cancellation of the
    sum-of-squares form.  The group mean comes from a window over the same
    keys as the aggregation, so both share one shuffle.  That shuffle is by
    all the group keys, so one patient's windows and vitals go to different
    tasks, and an upstream join on the patient alone may be split by adaptive
    skew handling; a group holds at most its distinct (day, value) pairs,
    however many rows it has.

    The median comes from a running count over the sorted values.  Sorting
    and windows spill to disk, so memory stays bounded for any number of
    distinct values.
    """
    v, n = F.col("value"), F.col("rows")
    group = Window.partitionBy(*keys)
    nv = F.sum(F.when(v.isNotNull(), n))
    ranked = hist.repartition(*keys).withColumn(
        "_upto", nv.over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    centred = ranked.withColumns({"_all": nv.over(group), "_mean": F.try_divide(F.sum(v * n).over(group), nv.over(group))})

    def value_at(rank):
        return F.max(F.when((F.col("_upto") - n < rank) & (rank <= F.col("_upto")), v))
    middle = value_at(F.floor((F.col("_all") + 1) / 2)), value_at(F.floor(F.col("_all") / 2) + 1)
    ss = F.sum(n * (v - F.col("_mean")) * (v - F.col("_mean")))
    out = [
        F.sum(n).cast("bigint").alias("len"),
        F.try_divide(F.sum(v * n), nv).alias("mean"),
        (0.5 * middle[0] + 0.5 * middle[1]).alias("median"),
        F.when(nv >= 2, F.sqrt(ss / (nv - 1))).alias("std"),
    ]
    if with_max:
        out.insert(1, F.max(v).alias("max"))
    return centred.groupBy(*keys).agg(*out)


def measurement_stats(chartevents: DataFrame, items=None) -> DataFrame:
    """Per patient and vital over all rows: len, max, mean, exact median and sample std."""
    hist = value_histogram(chartevents, items)
    return (_weighted_stats(hist, ["subject_id", "vital"], with_max=True)
            .select("subject_id", "vital", "len", "max", "mean", "median", "std"))


def offset_days(anchor_col="lastDay", day_col="day") -> F.Column:
    """Anchor day minus event day, null if either is null."""
    return F.datediff(F.col(anchor_col), F.col(day_col))


def _in_window(name: str) -> F.Column:
    rng = WINDOWS[name]
    if rng is None:
        return F.lit(True)
    lo, hi = rng
    off = F.col("offset")
    cond = off >= lo
    if hi is not None:
        cond = cond & (off <= hi)
    return F.coalesce(cond, F.lit(False))


def relative_window(events: DataFrame, anchors: DataFrame, lo: int, hi: int | None,
                    time_col: str = "charttime") -> DataFrame:
    """Events of anchored patients from ``lo`` to ``hi`` days before the anchor day (``hi=None``: no limit).

    ``anchors`` holds ``(subject_id, lastDay)``, one row per patient.
    """
    a = anchors.select("subject_id", "lastDay")
    off = offset_days("lastDay", "_day")
    cond = off >= lo if hi is None else off.between(lo, hi)
    return (events.withColumn("_day", F.to_date(time_col)).join(a, "subject_id")
            .where(cond).select(*events.columns))


def fill_missing(df: DataFrame, columns, value: float = 0.0) -> DataFrame:
    """Replace nulls in ``columns`` by ``value`` (missing features become 0)."""
    return df.fillna(value, subset=list(columns))


def anchored_histogram(hist: DataFrame, anchors: DataFrame) -> DataFrame:
    """Histogram rows of anchored patients with their ``offset`` from the anchor day.

    ``anchors`` holds one row per patient, so the join keeps histogram
    cardinality; adaptive execution broadcasts it when it is small and
    otherwise sort-merges with skew splitting.
    """
    a = anchors.select("subject_id", "lastDay")
    return hist.join(a, "subject_id").withColumn("offset", offset_days())


def window_stats(chartevents: DataFrame, anchors: DataFrame, windows=FEATURE_WINDOWS, items=None) -> DataFrame:
    """``(subject_id, window, vital, len, mean, median, std)`` for each requested window.

    One scan and one aggregation serve every window: each histogram row is
    tagged with the windows it falls in and aggregated per window.
    """
    for w in windows:
        if w not in WINDOWS:
            raise ValueError(f"unknown window {w!r}")
    tagged = anchored_histogram(value_histogram(chartevents, items), anchors)
    tags = F.array_compact(F.array(*[F.when(_in_window(w), F.lit(w)) for w in windows]))
    exploded = tagged.select("subject_id", "vital", "value", "rows", F.explode(tags).alias("window"))
    return (_weighted_stats(exploded, ["subject_id", "window", "vital"])
            .select("subject_id", "window", "vital", "len", "mean", "median", "std"))


def single_window(chartevents: DataFrame, anchors: DataFrame, window: str, items=None) -> DataFrame:
    """Statistics of one window, one row per patient and vital with at least one kept row."""
    return window_stats(chartevents, anchors, (window,), items).drop("window")


def feature_matrix(chartevents: DataFrame, cohort: DataFrame, windows=FEATURE_WINDOWS, items=None,
                   lead_days: int = 1) -> DataFrame:
    """Cohort columns plus one zero-filled feature per window, statistic and vital.

    Statistics are computed in long form and widened once by a pivot over
    the fixed list of feature names, so the width never depends on the data.
    """
    from .cohort import anchor_day

    items = items or codes.VITAL_ITEMS
    vitals = sorted(items)
    anchored = cohort.withColumn("lastDay", anchor_day(lead_days))
    long = window_stats(chartevents, anchored.select("subject_id", "lastDay"), windows, items)
    names = feature_names(windows, FEATURE_STATS, vitals)
    cells = F.array(*[F.struct(F.concat(F.col("window"), F.lit(f"_valuenum_{s}_"), F.col("vital")).alias("name"),
                               F.col(s).cast("double").alias("x")) for s in FEATURE_STATS])
    wide = (long.select("subject_id", F.inline(cells))
            .groupBy("subject_id").pivot("name", names).agg(F.first("x")))
    out = anchored.join(wide, "subject_id", "left")
    base = [c for c in cohort.columns] + ["lastDay"]
    return out.select(*base, *[F.coalesce(F.col(f"`{n}`"), F.lit(0.0)).alias(n) for n in names])


def vital_profile(chartevents: DataFrame, anchors: DataFrame, lo: int = 0, hi: int = 31, items=None) -> DataFrame:
    """Cases versus others: distinct patients, rows and mean value per vital for offsets ``lo..hi``."""
    hist = value_histogram(chartevents, items)
    tagged = hist.join(anchors.select("subject_id", "lastDay", "angus"), "subject_id").withColumn(
        "offset", offset_days())
    kept = tagged.where(F.col("offset").between(lo, hi) & F.col("value").isNotNull())
    return (kept.groupBy("angus", "vital")
            .agg(F.count_distinct("subject_id").alias("patients"), F.sum("rows").cast("bigint").alias("rows"),
                 (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("mean_value")))


def daily_sequences(chartevents: DataFrame, anchors: DataFrame, days: int = 32, items=None) -> DataFrame:
    """Each anchored patient's vital signs day by day: ``subject_id, day, angus`` and per vital its mean and count.

    ``day`` counts back from the anchor day, from 0 to ``days - 1``, and every patient has all of them.  A day without
    readings repeats the mean of the closest earlier day that has some, or 0.
    """
    vitals = sorted(items or codes.VITAL_ITEMS)
    placed = anchors.where(F.col("lastDay").isNotNull())
    read = (anchored_histogram(value_histogram(chartevents, items), placed)
            .where(F.col("offset").between(0, days - 1) & F.col("value").isNotNull())
            .groupBy("subject_id", F.col("offset").alias("day")).pivot("vital", vitals)
            .agg((F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("mean"), F.sum("rows").alias("n")))
    all_days = placed.select("subject_id", "angus", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day"))
    so_far = Window.partitionBy("subject_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = [c for v in vitals for c in (F.coalesce(F.last(f"{v}_mean", ignorenulls=True).over(so_far), F.lit(0.0)).alias(v),
                                           F.coalesce(f"{v}_n", F.lit(0)).alias(f"{v}_n"))]
    return all_days.join(read, ["subject_id", "day"], "left").select("subject_id", "day", "angus", *columns)


def approx_medians(chartevents: DataFrame, accuracy: int = 10000, items=None) -> DataFrame:
    """Approximate median per patient and vital from a mergeable quantile sketch.

    Memory per group is bounded by ``accuracy`` whatever the group's size;
    the returned value is one of the group's values with rank error at most
    ``n / accuracy``.
    """
    items = items or codes.VITAL_ITEMS
    rows = (filter_items(chartevents, codes.vital_item_ids(items))
            .select("subject_id", codes.vital_name(F.col("itemid"), items).alias("vital"),
                    clean_value().alias("value"))
            .where(F.col("value").isNotNull()))
    return (rows.groupBy("subject_id", "vital")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", F.lit(0.5), F.lit(accuracy)).alias("median_approx")))


def quarantine_reason(known_items: DataFrame) -> tuple[DataFrame, F.Column]:
    """Column giving why a charted row is unusable (null when it is clean)."""
    reason = (F.when(F.col("charttime").isNull(), F.lit("no_charttime"))
              .when(F.col("error") == 1, F.lit("error_flag"))
              .when(F.col("_known").isNull(), F.lit("unknown_item")))
    return known_items.select("itemid", F.lit(True).alias("_known")).distinct(), reason


def split_quarantine(chartevents: DataFrame, d_items: DataFrame) -> DataFrame:
    """Every charted row with ``reason``: null for clean rows, else why it is quarantined."""
    known, reason = quarantine_reason(d_items)
    return chartevents.join(known, "itemid", "left").select(*chartevents.columns, reason.alias("reason"))
