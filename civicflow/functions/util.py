"""Small shared helpers for building Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def call(name: str, *args) -> Column:
    """Call a built-in SQL function by name (for functions without a Python wrapper)."""
    return F.call_function(name, *[col(a) if isinstance(a, str) else a for a in args])


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column that later steps read, never compute again.

    Spark merges steps by putting a column's expression in place of its name, which repeats long
    expressions at every use. It does not do so for a column exploded from an array of one.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
