"""Deduplication and normalisation operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.util import col
from civicflow.operators.timeseries import ordered_ranges


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """One row per key: the first by ``order_by`` (ascending, nulls first).

    Written as an aggregate of ``min(struct(order, row))`` rather than a window, so map-side
    partial aggregation collapses repeated copies of a key before the shuffle: a key with a
    huge number of copies costs one row per map task, not one giant sort in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = [col(o).alias(f"_o{i}") for i, o in enumerate(order_by)]
    packed = F.struct(*order, F.struct(*[F.col(c) for c in others]).alias("_row"))
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*[F.col(k) for k in keys], "_first._row.*").select(*df.columns)


def drop_ambiguous_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every row of a key that occurs more than once (no copy is kept)."""
    keys = list(keys)
    singles = df.groupBy(*keys).count().filter("count = 1").drop("count")
    return df.join(singles, keys, "left_semi")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def first_non_null_attributes(df: DataFrame, key: str, attrs: Sequence[str], order_by: Sequence) -> DataFrame:
    """One row per key with, for each attribute, its first non-null value in ``order_by`` order."""
    order = F.struct(*[col(o) for o in order_by])
    aggs = [F.min_by(F.col(a), F.when(F.col(a).isNotNull(), order)).alias(a) for a in attrs]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def dense_ids(df: DataFrame, order_by: Sequence[str], id_col: str = "id") -> DataFrame:
    """Zero-based consecutive ids in ``order_by`` order without a single-task global window.

    Rows are numbered within ranges of about equal size; a range starts after the rows of the ranges
    before it. The result is identical to a global ``row_number() - 1``.
    """
    rows = ordered_ranges(df, order_by)
    offsets = rows.groupBy(F.col("_range").alias("_part")).count().select(
        "_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by)) - 1
    return rows.join(offsets, F.col("_range") == F.col("_part")).select(
        *df.columns, (F.col("_offset") + place).cast("long").alias(id_col))
