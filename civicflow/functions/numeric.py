"""Column expressions for turning landed text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.util import col

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def to_double(c) -> Column:
    """Trimmed text to a double when it is a plain decimal number, else null.

    The regex guard keeps ``'1d'``, ``'NaN'`` and ``'Infinity'`` (which a cast would accept)
    out of the measures.
    """
    v = F.trim(col(c))
    return F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))


def to_long(c, blank_as_zero: bool = False) -> Column:
    """Trimmed whole number to a long; a trailing ``.0`` is allowed; else null (or 0 if blank)."""
    v = F.regexp_replace(F.trim(col(c)), r"\.0*$", "")
    out = F.when(v.rlike(INTEGER_PATTERN), v.try_cast("long"))
    if blank_as_zero:
        out = F.when(col(c).isNull() | (F.trim(col(c)) == ""), F.lit(0).cast("long")).otherwise(out)
    return out


def count_or_zero(c) -> Column:
    """A trimmed integer count where blank or null counts as 0 and junk is null."""
    v = F.trim(col(c))
    return F.when(v.isNull() | (v == ""), F.lit(0).cast("long")).otherwise(
        F.when(v.rlike(INTEGER_PATTERN), v.try_cast("long"))
    )


def parse_measurement(c, trace_zero: bool = False) -> Column:
    """A weather measure as landed to a double.

    Trimmed; empty, ``VRB``, ``*`` and values ending in ``s`` (suspect) are null; a trailing
    ``V`` (variable) is dropped and the number kept; ``T`` (trace) is 0.0 when ``trace_zero``
    and null otherwise; anything else that is not a number is null.
    """
    v = F.trim(col(c))
    stripped = F.regexp_replace(v, r"V$", "")
    return (
        F.when(v.isNull() | (v == "") | (v == "VRB") | (v == "*") | v.endswith("s"), F.lit(None).cast("double"))
        .when(v == "T", F.lit(0.0) if trace_zero else F.lit(None).cast("double"))
        .otherwise(to_double(stripped))
    )


def null_if_negative(c) -> Column:
    c = col(c)
    return F.when(c >= 0, c)
