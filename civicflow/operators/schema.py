"""Schema alignment: header normalisation, conforming to a canonical schema, drift reports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_header(name: str, aliases: Mapping[str, str] | None = None, strip_punctuation: bool = False) -> str:
    """Trim, lower-case, spaces to ``_``, drop parentheses (or all punctuation), apply aliases."""
    n = name.strip().lower()
    n = re.sub(r"[^\w\s]", "", n) if strip_punctuation else n.replace("(", "").replace(")", "")
    n = re.sub(r"\s+", "_", n)
    if aliases:
        n = aliases.get(n, n)
    return n


def normalize_headers(df: DataFrame, aliases: Mapping[str, str] | None = None, strip_punctuation: bool = False) -> DataFrame:
    """Rename every column with :func:`normalize_header`; two columns may not collide."""
    names = [normalize_header(c, aliases, strip_punctuation) for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"normalised headers collide: {dupes}")
    return df.toDF(*names)


def conform_schema(df: DataFrame, columns: Sequence[str], types: Mapping[str, str] | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Match columns to a canonical list case-insensitively, in canonical order.

    Missing columns become typed nulls, extra columns are dropped (except ``keep``), and a
    type in ``types`` is applied with ``try_cast`` so a bad value becomes null, not an error.
    """
    types = dict(types or {})
    by_lower = {c.lower(): c for c in df.columns}
    exprs = []
    for name in list(columns) + list(keep):
        src = by_lower.get(name.lower())
        target = types.get(name)
        if src is None:
            exprs.append(F.lit(None).cast(target or "string").alias(name))
        elif target:
            exprs.append(F.col(src).try_cast(target).alias(name))
        else:
            exprs.append(F.col(src).alias(name))
    return df.select(*exprs)
