"""Reshaping operators: unpivot numbered slots, ranks from array order, keyword counts,
signed flows, key-set operations, two-stage means, seasonal profiles, struct flattening
and year routing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicflow.functions.util import col


def unpivot_groups(df: DataFrame, ids: Sequence[str], groups: Mapping[str, Sequence[str]], index: str = "slot") -> DataFrame:
    """Numbered column groups to rows: one row per slot, dropped only when every field is null.

    ``groups`` maps an output field to its per-slot columns, for example
    ``{"cause": [f1..f5], "vehicle_type": [t1..t5]}``; slots are numbered from 1.
    """
    names = list(groups)
    n = len(next(iter(groups.values())))
    slots = F.array(*[
        F.struct(F.lit(i + 1).alias(index), *[F.col(groups[name][i]).alias(name) for name in names]) for i in range(n)
    ])
    out = df.select(*ids, F.explode(slots).alias("_s")).select(*ids, f"_s.{index}", *[f"_s.{name}" for name in names])
    present = F.lit(False)
    for name in names:
        present = present | F.col(name).isNotNull()
    return out.filter(present)


def rank_by_position(df: DataFrame, array_col: str, keep: Sequence[str], rank: str = "rank") -> DataFrame:
    """One row per array element with its one-based position as rank, parent fields attached."""
    return df.select(*keep, F.posexplode(array_col).alias("_pos", "_item")).select(
        *keep, (F.col("_pos") + 1).alias(rank), "_item")


def keyword_counts(df: DataFrame, array_col: str, k: int | None = None) -> DataFrame:
    """Counts of the non-empty strings across an array column, most frequent first (top ``k``)."""
    words = df.select(F.explode(array_col).alias("keyword")).filter(
        F.col("keyword").isNotNull() & (F.trim("keyword") != ""))
    counts = words.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))
    ordered = counts.orderBy(F.col("count").desc(), "keyword")
    return ordered.limit(k) if k else ordered


def signed_flows(diff) -> tuple[Column, Column]:
    """Split a signed change into arrivals ``max(d, 0)`` and completions ``max(-d, 0)``; null stays null."""
    d = col(diff)
    return F.when(d.isNotNull(), F.greatest(d, F.lit(0))), F.when(d.isNotNull(), F.greatest(-d, F.lit(0)))


def key_set_ops(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Union, difference (a minus b) and intersection of two key sets."""
    ka, kb = a.select(*keys).distinct(), b.select(*keys).distinct()
    return {"union": ka.unionByName(kb).distinct(), "difference": ka.join(kb, list(keys), "left_anti"),
            "intersection": ka.join(kb, list(keys), "left_semi")}


def two_stage_mean(df: DataFrame, entity: str, ts: str, value: str, period: Column) -> DataFrame:
    """Mean per entity and timestamp, then the mean of those means per entity and period."""
    first = df.groupBy(entity, ts).agg(F.avg(value).alias("_m"))
    return first.groupBy(entity, period.alias("period")).agg(F.avg("_m").alias(f"mean_{value}"))


def seasonal_profile(df: DataFrame, ts: str, values: Sequence[str], cycle: str = "hour",
                     keys: Sequence[str] = ()) -> DataFrame:
    """Mean of each value by position in a cycle: hour of day, day of week or day of year."""
    pos = {"hour": F.hour(ts), "weekday": F.dayofweek(ts), "dayofyear": F.dayofyear(ts)}[cycle]
    return df.groupBy(*keys, pos.alias(cycle)).agg(*[F.avg(v).alias(f"mean_{v}") for v in values])


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields as top-level columns with dotted names (arrays stay as they are)."""
    def walk(schema: StructType, prefix: list[str]):
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                yield from walk(f.dataType, path)
            else:
                yield F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path))
    return df.select(*walk(df.schema, []))


def route_by_year(df: DataFrame, date_col: str, lo: int = 1990, hi: int = 2100) -> tuple[DataFrame, DataFrame]:
    """Rows with a ``year`` taken from the first four characters of a date text, and the rest.

    Blank, non-digit and out-of-range years go to the second frame; write the first with
    ``partitionBy("year")``.
    """
    text = F.substring(F.trim(date_col), 1, 4)
    year = F.when(text.rlike(r"^\d{4}$"), text.cast("int"))
    tagged = df.withColumn("year", year)
    ok = F.coalesce(F.col("year").between(lo, hi), F.lit(False))
    return tagged.filter(ok), tagged.filter(~ok).drop("year")
