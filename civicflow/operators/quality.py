"""Data-quality operators: rule flags, issue overlaps, column profiles and key checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def issue_overlaps(flags: DataFrame, key: str, issues: Sequence[str]) -> DataFrame:
    """Count keys having each issue, each pair of issues and any issue, in one aggregate.

    ``flags`` has one row per key with a boolean per issue. Rows come out as
    ``(issue_a, issue_b, ids)`` for every pair ``issue_a <= issue_b`` in alphabetical order
    (including ``a == b``) plus ``('any', 'any')``.
    """
    names = sorted(issues)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    any_issue = F.greatest(*[F.coalesce(F.col(i), F.lit(False)).cast("int") for i in names]) == 1
    aggs = [F.count_if(F.coalesce(F.col(a) & F.col(b), F.lit(False))).alias(f"{a}|{b}") for a, b in pairs]
    aggs.append(F.count_if(any_issue).alias("any|any"))
    wide = flags.agg(*aggs)
    labels = pairs + [("any", "any")]
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("issue_a"), F.lit(b).alias("issue_b"), F.col(f"`{a}|{b}`").alias("ids"))
        for a, b in labels])).alias("r"))
    return long.select("r.*")


def flag_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_rules``: the names of the rules a row fails, in rule order.

    A rule is a Column that is true for a row to reject; a null result rejects nothing.
    """
    failed = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules.items()]))
    return df.withColumn("failed_rules", failed)


def split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept rows (no failed rule) and rejected rows of a :func:`flag_rows` result."""
    kept = flagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = flagged.filter(F.size("failed_rules") > 0)
    return kept, rejected


def reject_totals(flagged: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Per rule in order: rows it rejects, rows first rejected by it, and the running total."""
    first = F.try_element_at("failed_rules", F.lit(1))
    aggs = []
    for r in rules:
        aggs.append(F.count_if(F.array_contains("failed_rules", r)).alias(f"{r}|hits"))
        aggs.append(F.count_if(first == r).alias(f"{r}|first"))
    wide = flagged.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(r).alias("rule"), F.col(f"`{r}|hits`").alias("rows_failing"),
                 F.col(f"`{r}|first`").alias("rows_removed"))
        for i, r in enumerate(rules, 1)])).alias("r")).select("r.*")
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return long.withColumn("running_removed", F.sum("rows_removed").over(w))


def profile_columns(df: DataFrame, domain_limit: int = 20) -> DataFrame:
    """One row per column: nulls, null share, distinct count, min, max, longest value, small domain.

    The table is unpivoted once to ``(position, value)`` and reduced in two aggregates:
    first the count of every distinct value per column (combined map-side, so a value that
    fills a third of a column costs one row per task), then one row per column from those
    counts. Domains are gathered only for columns with at most ``domain_limit`` distinct
    values, so no unbounded list is ever collected.
    """
    cols = df.columns
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").cast("string").alias("v")) for i, c in enumerate(cols, 1)
    ])).alias("p")).select("p.position", "p.v")
    values = long.groupBy("position", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = values.groupBy("position").agg(
        F.sum("n").alias("_total"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.max(F.length("v")).cast("int").alias("max_length"),
    )
    small = per_col.filter(F.col("distinct_count") <= domain_limit).select("position")
    domains = values.filter(F.col("v").isNotNull()).join(small, "position", "left_semi").groupBy("position").agg(
        F.array_sort(F.collect_list("v")).alias("domain"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols, 1)), "position int, column_name string")
    out = per_col.join(F.broadcast(names), "position").join(domains, "position", "left")
    domain = F.when(F.col("distinct_count") <= domain_limit, F.coalesce("domain", F.array().cast("array<string>")))
    return out.select(
        F.col("position").cast("int").alias("position"), "column_name", "null_count",
        (F.col("null_count") / F.col("_total")).alias("null_share"), "distinct_count", "min_value", "max_value",
        "max_length", domain.alias("domain"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur on two or more rows, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key has no parent row (an anti join, so null keys are orphans too)."""
    return child.join(parent.select(*keys).distinct(), list(keys), "left_anti")


def expect(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Named row-level expectations (true when a row passes) as ``(check, violations, passed)``.

    All checks run in one aggregate; a null result counts as a violation.
    """
    wide = df.agg(*[F.count_if(~F.coalesce(c, F.lit(False))).alias(f"{n}|v") for n, c in checks.items()])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(f"`{n}|v`").alias("violations")) for n in checks])).alias("r"))
    return long.select("r.*", (F.col("r.violations") == 0).alias("passed"))


def grade_band_ok(grade, score) -> Column:
    """Grade agrees with score: A at most 13, B from 14 to 27, C at least 28; other grades pass."""
    g, s = (F.col(x) if isinstance(x, str) else x for x in (grade, score))
    return (
        F.when(g == "A", s <= 13).when(g == "B", s.between(14, 27)).when(g == "C", s >= 28).otherwise(F.lit(True))
    )


def reconcile_fields(df: DataFrame, reported: str, detected: str, null_is_conflict: bool = False) -> DataFrame:
    """Add ``resolved`` (detected, else reported) and ``conflict`` between the two values.

    A conflict needs both values unless ``null_is_conflict``, in which case a missing
    reported value next to a detected one also conflicts.
    """
    r, d = F.col(reported), F.col(detected)
    both = r.isNotNull() & d.isNotNull() & (r != d)
    conflict = (both | (r.isNull() & d.isNotNull())) if null_is_conflict else both
    return df.withColumn("resolved", F.coalesce(d, r)).withColumn("conflict", F.coalesce(conflict, F.lit(False)))


def mismatch_pairs(df: DataFrame, reported: str, detected: str) -> DataFrame:
    """Counts of (reported, detected) pairs that disagree where both exist, most frequent first."""
    r, d = F.col(reported), F.col(detected)
    return (df.filter(r.isNotNull() & d.isNotNull() & (r != d)).groupBy(reported, detected)
            .agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("rows").desc(), reported, detected))
