"""Column expressions for cleaning text fields: sentinels, identifiers, recodes and domains."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.util import col

# Whole-value tokens that landed files use for a missing value.
DEFAULT_NULL_TOKENS = ("(null)", "UNKNOWN", "NULL", "\\N", "")


def null_sentinels(c, tokens: Iterable[str] = DEFAULT_NULL_TOKENS, trim: bool = True) -> Column:
    """Null when the (trimmed) value is one of ``tokens``; otherwise the value, trimmed if asked."""
    c = col(c)
    v = F.trim(c) if trim else c
    return F.when(~v.isin(list(tokens)), v)


def blank_to_null(c) -> Column:
    """Trimmed value, null when empty."""
    v = F.trim(col(c))
    return F.when(v != "", v)


def strip_trailing_zero_fraction(c) -> Column:
    """Trim and remove a trailing ``.0`` (ids written as floats, e.g. ``3012.0``)."""
    return F.regexp_replace(F.trim(col(c)), r"\.0$", "")


def digits_only(c) -> Column:
    """Remove every non-digit; null when nothing is left."""
    v = F.regexp_replace(col(c), r"[^0-9]", "")
    return F.when(v != "", v)


def left_pad(c, width: int, fill: str = "0") -> Column:
    """Left-pad short values to ``width``; longer values stay whole (``lpad`` would cut them)."""
    c = col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def recode(c, rules: Sequence[tuple[str, str]] | Mapping[str, str], chained: bool = True) -> Column:
    """Replace whole values by canonical ones; other values stay unchanged.

    With ``chained`` the rules apply in order, each to the result of the previous one, so
    ``a -> b`` then ``b -> c`` sends ``a`` to ``c``. The rules are composed once on the driver
    into a single lookup, so the expression is one map probe per row.
    """
    pairs = list(rules.items()) if isinstance(rules, Mapping) else list(rules)
    if chained:
        # A value changes only if it equals some rule's source; run each source through
        # the whole rule list to get its final value.
        mapping = {}
        for start in dict(pairs):
            value = start
            for src, dst in pairs:
                if value == src:
                    value = dst
            mapping[start] = value
    else:
        mapping = dict(pairs)
    if not mapping:
        return col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    c = col(c)
    return F.coalesce(F.try_element_at(lookup, c), c)


def restrict_domain(c, allowed: Iterable[str]) -> Column:
    """Values outside ``allowed`` become null."""
    c = col(c)
    return F.when(c.isin(list(allowed)), c)


def regex_flag(c, pattern: str) -> Column:
    """1 when the value matches ``pattern``, else 0 (also for null)."""
    return F.coalesce(col(c), F.lit("")).rlike(pattern).cast("int")


def upper_trim(c) -> Column:
    return F.upper(F.trim(col(c)))


def override_by_key(key, value, mapping: Mapping[str, str]) -> Column:
    """The mapped text when ``key`` has an entry in ``mapping``, else ``value`` unchanged."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col(key)), col(value))


def bucketize(c, edges: Sequence[float], labels: Sequence[str], zero_label: str | None = None) -> Column:
    """Right-closed bands ``(e[i-1], e[i]]`` labelled in value order; an optional separate zero band.

    ``labels`` has one entry per band, the first band being ``(-inf, edges[0]]``; values above
    the last edge get no band (null).
    """
    v = col(c)
    expr = F.when(v == 0, F.lit(zero_label)) if zero_label is not None else None
    for edge, label in zip(edges, labels):
        cond = v <= edge
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def json_field(c, path: str) -> Column:
    """A scalar from a JSON text by path (``$.a.b``); null when absent or not JSON."""
    return F.get_json_object(col(c), path)
