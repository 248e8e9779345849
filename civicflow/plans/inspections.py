"""Restaurant inspections: reject rules, normalised tables, checks and reports.

Raw rows are one per cited violation, with the restaurant's fields repeated on every row.
The job keeps cycle inspections since 2016 whose score, grade and action agree, and splits
them into restaurants, inspections, violations and violation codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.temporal import parse_date
from civicflow.operators import quality
from civicflow.operators.dedup import dense_ids, first_non_null_attributes
from civicflow.session import new_run_dir
from civicflow.sinks import versioned
from civicflow.tables import read_with_position

CYCLE_TYPES = ("Cycle Inspection / Initial Inspection", "Cycle Inspection / Re-inspection")
TYPE_PREFIX = "Cycle Inspection / "
BAD_GRADES = ("Z", "P", "N", "Not Yet Graded")
SINCE = "2016-01-01"
RESTAURANT_ATTRS = ("dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description", "latitude",
                    "longitude", "community_board", "council_district", "census_tract", "bin", "bbl", "nta")


def typed_rows(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_date", parse_date("inspection_date", ["MM/dd/yyyy"])).withColumn(
        "_score", F.trim("score").try_cast("int"))


def reject_rules() -> dict[str, Column]:
    """Named rules, in order; a row failing any of them is rejected. Null comparisons reject nothing."""
    score, grade, action = F.col("_score"), F.col("grade"), F.col("action")
    return {
        "not_cycle_inspection": ~F.coalesce(F.col("inspection_type").isin(list(CYCLE_TYPES)), F.lit(False)),
        "bad_borough": F.col("boro").isNull() | (F.col("boro") == "0"),
        "missing_address": F.col("building").isNull() | F.col("street").isNull() | F.col("zipcode").isNull(),
        "before_2016": F.col("_date") < F.lit(SINCE).cast("date"),
        "bad_action": action.isNull() | action.startswith("Establishment re-opened") | action.startswith("Establishment re-closed"),
        "negative_score": score < 0,
        "score_without_violations": (score > 0) & action.startswith("No violations"),
        "zero_score_with_violations": (score == 0) & action.startswith("Violations cited"),
        "grade_score_mismatch": ((grade == "A") & (score > 13)) | ((grade == "B") & ~score.between(14, 27))
        | ((grade == "C") & (score < 28)),
        "ungraded": grade.isin(list(BAD_GRADES)),
        "calorie_posting": F.lower(F.col("violation_description")).contains("calorie"),
    }


def short_type(c: Column) -> Column:
    return F.regexp_replace(c, "^" + TYPE_PREFIX.replace("/", "\\/"), "")


def build_tables(raw_with_pos: DataFrame) -> dict[str, DataFrame]:
    """Restaurants, inspections (dense ids), violations and violation codes from kept rows."""
    flagged = quality.flag_rows(typed_rows(raw_with_pos), reject_rules())
    kept, _ = quality.split_flagged(flagged)
    restaurants = first_non_null_attributes(kept, "camis", RESTAURANT_ATTRS, ["_file", "_pos"])
    insp = kept.groupBy("camis", F.col("_date").alias("inspection_date"), "inspection_type").agg(
        F.max("_score").alias("score"), F.min("grade").alias("grade"))
    insp = dense_ids(insp, ["camis", "inspection_date", "inspection_type"], "inspection_id")
    inspections = insp.select("inspection_id", "camis", "inspection_date",
                              short_type(F.col("inspection_type")).alias("inspection_type"), "score", "grade")
    keyed = kept.join(insp.select("inspection_id", "camis", "inspection_date", "inspection_type"),
                      (kept["camis"] == insp["camis"]) & kept["_date"].eqNullSafe(insp["inspection_date"])
                      & (kept["inspection_type"] == insp["inspection_type"]))
    violations = keyed.where("violation_code is not null").select("inspection_id", "violation_code").distinct()
    codes = first_non_null_attributes(kept, "violation_code", ["violation_description", "critical_flag"], ["_file", "_pos"])
    return {"restaurants": restaurants, "inspections": inspections, "violations": violations,
            "violation_codes": codes, "flagged": flagged}


def check_tables(t: dict[str, DataFrame]) -> DataFrame:
    """Assertions over the written tables, as ``(check, violations)`` rows."""
    insp, viol, rest = t["inspections"], t["violations"], t["restaurants"]
    band = ((F.col("grade") == "A") & (F.col("score") > 13)) | ((F.col("grade") == "B") & ~F.col("score").between(14, 27)) \
        | ((F.col("grade") == "C") & (F.col("score") < 28))
    checks = insp.agg(
        F.count_if(F.col("inspection_id").isNull() | F.col("camis").isNull() | F.col("inspection_date").isNull()).alias("null_keys"),
        F.count_if(F.coalesce(band, F.lit(False))).alias("grade_band"),
    ).select(F.explode(F.array(
        F.struct(F.lit("null_keys").alias("check"), F.col("null_keys").alias("violations")),
        F.struct(F.lit("grade_band").alias("check"), F.col("grade_band").alias("violations")))).alias("c")).select("c.*")
    orphan_v = quality.orphans(viol, insp, ["inspection_id"]).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("orphan_violations").alias("check"), "violations")
    orphan_i = quality.orphans(insp, rest, ["camis"]).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("orphan_inspections").alias("check"), "violations")
    dup = quality.duplicate_keys(rest, ["camis"]).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("duplicate_restaurants").alias("check"), "violations")
    return checks.unionByName(orphan_v).unionByName(orphan_i).unionByName(dup)


def write_inspection_tables(raw_with_pos: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the four tables and the reject report; fail the run when a check finds violations."""
    spark = raw_with_pos.sparkSession
    tables = build_tables(raw_with_pos)
    report = quality.reject_totals(tables.pop("flagged"), list(reject_rules()))
    versioned.write_table(report, f"{target}/reject_report", "overwrite")
    for name, df in tables.items():
        versioned.write_table(df, f"{target}/{name}", "overwrite")
    written = {name: versioned.read_current(spark, f"{target}/{name}") for name in tables}
    failed = [r["check"] for r in check_tables(written).filter(F.col("violations") > 0).collect()]
    if failed:
        raise AssertionError(f"inspection table checks failed: {failed}")
    return written


def load_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return build_tables(read_with_position(spark, root, "inspection_rows"))


def inspection_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and write the inspection tables; return the inspections table."""
    raw = read_with_position(spark, root, "inspection_rows")
    return write_inspection_tables(raw, new_run_dir(spark, "inspections"))["inspections"]


def inspection_latest_per_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Each restaurant's inspections on its latest inspection date (ties kept)."""
    t = load_tables(spark, root)
    insp = t["inspections"]
    w = Window.partitionBy("camis")
    latest = insp.withColumn("_max", F.max("inspection_date").over(w)).filter(F.col("inspection_date") == F.col("_max"))
    return latest.join(t["restaurants"], "camis").select(
        "camis", "dba", "boro", "cuisine_description", "inspection_date", "inspection_type", "score", "grade")


def inspection_score_by_cuisine(spark: SparkSession, root: str, min_restaurants: int = 100) -> DataFrame:
    """Mean inspection score per cuisine with at least ``min_restaurants`` inspected restaurants."""
    t = load_tables(spark, root)
    j = t["inspections"].filter(F.col("score").isNotNull()).join(t["restaurants"], "camis")
    g = j.groupBy("cuisine_description").agg(
        F.count_distinct("camis").alias("restaurant_count"), F.round(F.avg("score"), 1).alias("avg_score"))
    return g.filter(F.col("restaurant_count") >= min_restaurants)


def top_violations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most cited violation codes with description and criticality."""
    t = load_tables(spark, root)
    counts = t["violations"].groupBy("violation_code").agg(F.count(F.lit(1)).alias("violation_count"))
    j = counts.join(t["violation_codes"], "violation_code", "left")
    top = j.orderBy(F.col("violation_count").desc(), "violation_code").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("violation_count").desc(), "violation_code")).cast("int").alias("rank"),
        "violation_code", F.col("violation_description").alias("description"), F.col("critical_flag").alias("critical"),
        "violation_count")


def inspection_panel(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants, inspections and violations joined back to one row per cited violation."""
    t = load_tables(spark, root)
    j = t["violations"].join(t["inspections"], "inspection_id").join(t["restaurants"], "camis")
    return j.select("inspection_id", "violation_code", "camis", "dba", "cuisine_description", "inspection_date", "score",
                    "grade")
