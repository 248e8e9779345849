"""Lookup of values in a table of ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_lookup(df: DataFrame, value: str, ranges: DataFrame) -> DataFrame:
    """``df`` with the other columns of the rows of ``ranges`` whose inclusive ``low`` to ``high`` holds ``value``.

    All three are whole numbers. A value in no range stays once, with nulls; one in several gets a row for each.
    Ranges with a null end or ``low > high`` hold nothing.

    Each range is put into one or two cells at least as wide as itself, and each different value looks into its own
    cell of every width that occurs (64 at most). So rows meet only ranges near them, in a plain equality join.
    """
    level = F.expr("least(63, coalesce(length(bin(try_subtract(high, low))), 63))").cast("int")
    others = [c for c in ranges.columns if c not in ("low", "high")]
    cells = ranges.where("low <= high").select(
        F.col("low").cast("long").alias("low"), F.col("high").cast("long").alias("high"), F.struct(*others).alias("found"))
    cells = cells.withColumn("level", level).withColumn(
        "cell", F.explode(F.expr("sequence(shiftright(low, level), shiftright(high, level))")))
    levels = [r["level"] for r in cells.select("level").distinct().collect()]
    values = df.select(F.col(value).alias("value")).where("value is not null").distinct()
    values = values.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    values = values.withColumn("cell", F.expr("shiftright(cast(value as bigint), level)"))
    found = values.join(cells, ["level", "cell"]).where("value between low and high").select(F.col("value").alias(value), "found")
    return df.join(found, value, "left").select(*(df[c] for c in df.columns), *(F.col("found")[c].alias(c) for c in others))
