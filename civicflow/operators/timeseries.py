"""Time-series operators: gaps, resampling spines, fills, deltas, state durations, as-of lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.util import col
from civicflow.session import new_run_dir


def consecutive_pairs(df: DataFrame, keys: Sequence[str], t: str, bucket: Callable[[Column], Column]) -> DataFrame:
    """``(keys, t, next_t)`` for consecutive distinct times per key, without one task per key.

    Times are first grouped into ordered buckets (``bucket`` maps the time column to a
    value monotone in time, for example its month). ``lead`` runs inside each (key, bucket); the last time of a bucket is
    paired with the first time of the key's next non-empty bucket through the small
    per-bucket summary. A key with a huge share of the rows is thus spread over its buckets.
    """
    keys = list(keys)
    d = df.select(*keys, F.col(t).alias("t")).filter(F.col("t").isNotNull()).distinct().withColumn("_b", bucket(F.col("t")))
    inner = d.withColumn("next_t", F.lead("t").over(Window.partitionBy(*keys, "_b").orderBy("t")))
    bounds = d.groupBy(*keys, "_b").agg(F.min("t").alias("_first"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    bounds = bounds.withColumn("_next_first", F.lead("_first").over(wb)).select(*keys, "_b", "_next_first")
    out = inner.join(bounds, keys + ["_b"], "left").withColumn("next_t", F.coalesce("next_t", "_next_first"))
    return out.select(*keys, F.col("t").alias(t), F.col("next_t").alias(f"next_{t}")).filter(F.col(f"next_{t}").isNotNull())


def find_gaps(df: DataFrame, keys: Sequence[str], t: str, min_hours: int = 1) -> DataFrame:
    """Consecutive times more than ``min_hours`` whole hours apart, with the gap in whole hours."""
    pairs = consecutive_pairs(df, keys, t, lambda c: F.date_trunc("month", c))
    hours = F.floor((F.unix_micros(F.col(f"next_{t}").cast("timestamp")) - F.unix_micros(F.col(t).cast("timestamp")))
                    / 3_600_000_000).cast("long")
    return pairs.select(*keys, F.col(t).alias("gap_start"), F.col(f"next_{t}").alias("gap_end"), hours.alias("gap_hours")
                        ).filter(F.col("gap_hours") > min_hours)


def daily_spine(df: DataFrame, keys: Sequence[str], d: str) -> DataFrame:
    """Every date from each key's first to last date (one row per key and day)."""
    keys = list(keys)
    r = df.groupBy(*keys).agg(F.min(d).alias("_lo"), F.max(d).alias("_hi"))
    return r.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(d))


def ordered_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with ``_range``: ordered ranges of about equal size, whatever the values are.

    The rows are written once, so that every step that follows sees the same ranges.
    """
    path = new_run_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: Sequence[str] = (),
                   total: Sequence[str] = ()) -> DataFrame:
    """Replace columns by their running value per key: the ``last`` one that is not null, or the ``total`` so far.

    A key's rows may fill many ranges. Each range is scanned on its own; what a key had before the range is
    found from one row per key and range. So a key with most of the rows is spread over many tasks.
    """
    keys, at = list(keys), F.struct(*order)
    rows = ordered_ranges(df, [*keys, *order])
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), *(F.max_by(c, F.when(F.col(c).isNotNull(), at)).alias(c) for c in last),
        *(F.sum(c).alias(c) for c in total))
    parts = parts.select(
        F.struct(*keys, "_range").alias("_part"), *(F.last(c, ignorenulls=True).over(before).alias(f"_before_{c}") for c in last),
        *(F.sum(c).over(before).alias(f"_before_{c}") for c in total))
    joined = rows.join(parts, F.struct(*keys, "_range") == F.col("_part"))
    out = {c: F.coalesce(F.last(c, ignorenulls=True).over(within), f"_before_{c}") for c in last}
    for c in total:
        own = F.sum(c).over(within)
        out[c] = F.coalesce(own + F.col(f"_before_{c}"), own, f"_before_{c}")
    return joined.select(*(out.get(c, F.col(c)).alias(c) for c in df.columns))


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], start: dict | None = None) -> DataFrame:
    """Replace nulls by the last earlier non-null value of the key (or ``start`` before any)."""
    filled = running_values(df, keys, order, last=cols)
    return filled.fillna(start) if start else filled


def counter_deltas(df: DataFrame, keys: Sequence[str], order: Sequence[str], c: str, clip: bool = True) -> Column:
    """Change from the previous row (the first row against 0), negatives clipped to 0."""
    w = Window.partitionBy(*keys).orderBy(*order)
    delta = F.col(c) - F.lag(c, 1, 0).over(w)
    return F.greatest(delta, F.lit(0)) if clip else delta


def as_of_values(events: DataFrame, probes: DataFrame, keys: Sequence[str], t: str, value: str, default=0) -> DataFrame:
    """For every probe ``(keys, t)``, the running ``value`` of the latest event at or before ``t``.

    Events and probes are unioned and ordered by ``(t, _probe)``, so an event exactly at a
    probe time counts; the last value is carried forward. Probes before the first event get
    ``default``. This is an as-of join without a range join.
    """
    keys = list(keys)
    e = events.select(*keys, col(t).alias("_t"), F.lit(0).alias("_probe"), F.col(value).alias("_v"))
    p = probes.select(*keys, col(t).alias("_t"), F.lit(1).alias("_probe"),
                      F.lit(None).cast(events.schema[value].dataType).alias("_v"))
    u = running_values(e.unionByName(p), keys, ["_t", "_probe"], last=["_v"])
    return u.filter(F.col("_probe") == 1).select(*keys, F.col("_t").alias(t), F.coalesce("_v", F.lit(default)).alias(value))
