"""URL filters: host and path rules, and templates of paths for pages that no rule decides.

Every host gets a tree of path templates. Going down, a segment that few of its siblings'
pages share becomes a wildcard; going up, sibling branches that hold the same templates and
about the same share of blocked pages are merged. A template whose labelled pages are mostly
blocked, by a share smoothed towards that of all pages, is rejected. Everything is grouped
counts and joins: pages are reduced to shapes before any work on the tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import shared_root
from civicflow.tables import table_path

ANY, REST = "*", "**"
#: Length for ``slice`` that takes all that is left.
ALL = 1_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, ascii_uppercase, ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    ``rules`` are pairs of verdict and host with path, as in ``("block", "example.com/en/")``. A
    rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found))


def path_shape(path: Column, depth: int) -> Column:
    """Path segments, with a wildcard for each that holds a digit and one for all below ``depth``."""
    segments = F.transform(F.split(path, "/"), lambda s: F.when(s.rlike("[0-9]"), ANY).otherwise(s))
    return F.when(F.size(segments) > depth, F.concat(F.slice(segments, 1, depth), F.array(F.lit(REST)))
                  ).otherwise(segments)


def _split_at(trees: DataFrame, level: int) -> DataFrame:
    """Add ``above``, ``segment`` (null if the template ends before) and ``below`` at a level."""
    return trees.withColumns({
        "above": F.slice("template", 1, level),
        "segment": F.get("template", F.lit(level)),
        "below": F.slice("template", level + 2, ALL),
    })


def _replaced(segment: Column) -> Column:
    """The template with another segment at the level it was split at."""
    whole = F.concat("above", F.array(segment), "below")
    return F.when(F.col("segment").isNull(), F.col("template")).otherwise(whole).alias("template")


def _generalise(trees: DataFrame, level: int, share: float) -> DataFrame:
    """Turn segments with less than ``share`` of the pages below their parent into wildcards."""
    split = _split_at(trees, level)
    own = split.where("segment is not null").groupBy("host", "above", "segment").agg(F.sum("pages").alias("own"))
    every = own.groupBy("host", "above").agg(F.sum("own").alias("every"))
    common = own.join(every, ["host", "above"]).where(F.col("own") >= share * F.col("every"))
    common = common.select("host", "above", "segment", F.lit(True).alias("common"))
    return split.join(common, ["host", "above", "segment"], "left").select(
        "host", "shape", "pages", "labelled", "blocked",
        _replaced(F.when(F.col("common"), F.col("segment")).otherwise(ANY)))


def _merge_alike(trees: DataFrame, level: int, purity: Column) -> DataFrame:
    """Merge sibling branches with equal templates below and the same purity to one tenth.

    A segment that was kept has a given share of its siblings' pages, so a parent has a bounded
    number of them, and so has each set that is collected here.
    """
    split = _split_at(trees, level)
    branches = split.where("segment is not null").groupBy("host", "above", "segment").agg(
        F.sort_array(F.collect_set("below")).alias("under"),
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"),
    )
    alike = branches.groupBy("host", "above", "under", F.round(purity, 1).alias("purity"),
                             (F.col("labelled") > 0).alias("known")).agg(
        F.sort_array(F.collect_set("segment")).alias("members"))
    names = alike.where(F.size("members") > 1).select(
        "host", "above", F.explode("members").alias("segment"),
        F.concat(F.lit("{"), F.array_join("members", "|"), F.lit("}")).alias("name"))
    return split.join(names, ["host", "above", "segment"], "left").select(
        "host", "shape", "pages", "labelled", "blocked", _replaced(F.coalesce("name", "segment")))


def path_templates(
    pages: DataFrame, depth: int = 4, share: float = 0.02, smoothing: float = 10.0, reject: float = 0.8
) -> DataFrame:
    """Templates for the pages' paths, judged by the pages whose verdict is known.

    ``pages`` has ``host``, ``shape`` (see ``path_shape``) and ``label`` (``block``, ``allow`` or null).
    Returns one row per host and shape with its ``template``, the template's ``purity`` (its blocked
    share, with ``smoothing`` pages added at the overall share) and ``verdict``: ``block`` from
    ``reject`` on. A template without labelled pages has the overall share as its purity, and is
    allowed, however large that share is.
    """
    shared_root(pages.sparkSession)
    trees = pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("label").alias("labelled"),
        F.count_if(F.col("label") == "block").alias("blocked"),
    ).withColumn("template", F.col("shape")).checkpoint()
    overall = trees.agg(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0
    purity = (F.col("blocked") + smoothing * overall) / (F.col("labelled") + smoothing)
    for level in range(1, depth):
        trees = _generalise(trees, level, share).checkpoint()
    for level in reversed(range(1, depth)):
        trees = _merge_alike(trees, level, purity).checkpoint()
    judged = trees.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    ).withColumn("purity", purity)
    verdict = F.when((F.col("purity") >= reject) & (F.col("labelled") > 0), "block").otherwise("allow")
    return trees.select("host", "shape", "template").join(
        judged.select("host", "template", "purity", verdict.alias("verdict")), ["host", "template"])


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], depth: int = 4) -> DataFrame:
    """Judge the ``url`` of every row: by the longest rule that fits, else by its path template.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, with ``template`` and its ``purity``.
    The pages that rules decide are the labelled ones. Null URLs and such without ``://`` have an
    empty host and path and form a template of their own; repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({
        "found": longest_rule(F.col("host"), F.col("path"), rules),
        "shape": path_shape(F.col("path"), depth),
    })
    templates = path_templates(placed.select("host", "shape", F.col("found.verdict").alias("label")), depth)
    return placed.join(templates, ["host", "shape"], "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "verdict").alias("verdict"),
        F.array_join("template", "/").alias("template"), "purity")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page: commercial hosts are allowed but for one English section, and
    two language sections of network hosts are blocked; other pages follow their template."""
    rules = [
        ("allow", "com/"),
        ("block", "example.com/en/"),
        ("allow", "www.example.com/en/"),
        ("block", "net/es/"),
        ("block", "net/fr/"),
    ]
    return filter_urls(spark.read.parquet(table_path(root, "pages")), rules)
