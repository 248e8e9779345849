"""Police complaint reports: repair ids, dates and sentinels, extract code tables, geocode.

Raw complaints are strings with ``(null)`` and ``UNKNOWN`` sentinels, ids written as
``200000095.0`` or with a dash, years ``10yy`` for ``20yy`` and ``24:00:00`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.numeric import to_double
from civicflow.functions.temporal import combine_date_time, midnight_as_zero, parse_date, repair_century
from civicflow.functions.text import digits_only, null_sentinels, override_by_key, recode, restrict_domain
from civicflow.operators import quality
from civicflow.operators.dedup import drop_ambiguous_keys, first_non_null_attributes
from civicflow.operators.spatial import point_in_polygon_join
from civicflow.session import new_run_dir
from civicflow.sinks import versioned
from civicflow.sinks.documented import declare_keys
from civicflow.tables import read_table, read_with_position

AGE_GROUPS = ("<18", "18-24", "25-44", "45-64", "65+")
NULL_TOKEN = "(null)"
# Each code column and the description column it determines.
CODE_TABLES = {"ky_cd": "ofns_desc", "pd_cd": "pd_desc", "jurisdiction_code": "juris_desc"}


def raw_complaints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "complaint_reports")


def null_token_to_null(df: DataFrame) -> DataFrame:
    """``(null)`` in any text column becomes null."""
    return df.select(*[
        F.when(F.col(c) != NULL_TOKEN, F.col(c)).alias(c) if t == "string" else F.col(c)
        for c, t in df.dtypes
    ])


def complaint_id() -> Column:
    """The complaint number with every non-digit removed, as a whole number (null if none left)."""
    return digits_only("cmplnt_num").try_cast("long")


def complaint_borough_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of reported boroughs, with shares of all rows and of rows with a known borough."""
    raw = raw_complaints(spark, root)
    b = F.trim("boro_nm")
    boro = F.when((b != "") & (b != NULL_TOKEN), b)
    counts = raw.groupBy(boro.alias("boro_nm")).agg(F.count(F.lit(1)).alias("complaints"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    known = raw.filter(boro.isNotNull()).agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "boro_nm", "complaints", (F.col("complaints") / total).alias("share_all"),
        F.when(F.col("boro_nm").isNotNull(), F.col("complaints") / known).alias("share_known"),
    )


def complaint_top_offense_trend(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Monthly larceny complaints since 2022 for the five most frequent premises types."""
    raw = raw_complaints(spark, root)
    rpt = parse_date("rpt_dt", ["MM/dd/yyyy"])
    prem = F.trim("prem_typ_desc")
    f = raw.filter(F.col("ofns_desc").ilike("%larceny%") & (rpt >= F.lit("2022-01-01").cast("date")))
    f = f.select(F.when(prem != NULL_TOKEN, prem).alias("prem_typ_desc"), F.trunc(rpt, "month").alias("month"))
    top_prem = (f.filter(F.col("prem_typ_desc").isNotNull()).groupBy("prem_typ_desc").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), "prem_typ_desc").limit(top).select("prem_typ_desc"))
    return f.join(F.broadcast(top_prem), "prem_typ_desc").groupBy("prem_typ_desc", "month").agg(
        F.count(F.lit(1)).alias("complaints"))


def complaint_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Key violations a relational store would reject: repeated ids and undescribed or ambiguous codes."""
    raw = raw_complaints(spark, root)
    ids = raw.select(complaint_id().alias("id")).filter(F.col("id").isNotNull())
    dup = quality.duplicate_keys(ids, ["id"]).select(
        F.lit("duplicate_id").alias("check"), F.col("id").cast("string").alias("key"), "rows")
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(code).alias("code_col"), F.col(code).alias("code"),
                 F.when(F.col(desc) != NULL_TOKEN, F.col(desc)).alias("desc"))
        for code, desc in CODE_TABLES.items()])).alias("p")).select("p.*").filter(F.col("code").isNotNull())
    per_code = pairs.groupBy("code_col", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("desc").alias("descriptions"))
    key = F.concat(F.col("code_col"), F.lit("="), F.col("code"))
    undescribed = per_code.filter(F.col("descriptions") == 0).select(
        F.lit("code_without_description").alias("check"), key.alias("key"), "rows")
    ambiguous = per_code.filter(F.col("descriptions") >= 2).select(
        F.lit("code_many_descriptions").alias("check"), key.alias("key"), F.col("descriptions").alias("rows"))
    return dup.unionByName(undescribed).unionByName(ambiguous)


def repaired_complaints(raw: DataFrame) -> DataFrame:
    """Typed complaints before geocoding; rows without an id or with a repeated id are removed."""
    df = null_token_to_null(raw).withColumn("cmplnt_num", complaint_id()).filter(F.col("cmplnt_num").isNotNull())
    df = drop_ambiguous_keys(df, ["cmplnt_num"])

    def ts(date_col: str, time_col: str) -> Column:
        return combine_date_time(repair_century(F.trim(date_col)), midnight_as_zero(time_col), "MM/dd/yyyy", "HH:mm:ss")

    return df.select(
        "*",
        ts("cmplnt_fr_dt", "cmplnt_fr_tm").alias("from_ts"),
        ts("cmplnt_to_dt", "cmplnt_to_tm").alias("to_ts"),
        parse_date(repair_century(F.trim("rpt_dt")), ["MM/dd/yyyy"]).cast("timestamp_ntz").alias("reported_ts"),
        restrict_domain("susp_age_group", AGE_GROUPS).alias("_susp_age"),
        restrict_domain("vic_age_group", AGE_GROUPS).alias("_vic_age"),
        to_double("latitude").alias("_lat"),
        to_double("longitude").alias("_lon"),
    )


def geocode_boroughs(df: DataFrame, nta: DataFrame) -> DataFrame:
    """Add ``borough``: the alphabetically first borough among neighbourhoods touching the point."""
    ok = F.col("_lat").isNotNull() & F.col("_lon").isNotNull() & (F.col("_lat") != 0) & (F.col("_lon") != 0)
    pts = df.select("cmplnt_num", F.when(ok, F.col("_lon")).alias("_x"), F.when(ok, F.col("_lat")).alias("_y"))
    hits = point_in_polygon_join(pts.filter(F.col("_x").isNotNull()), nta.select("boro_name", "geometry"),
                                 "_x", "_y", "intersects", "inner")
    boro = hits.groupBy("cmplnt_num").agg(F.min("boro_name").alias("borough"))
    return df.join(boro, "cmplnt_num", "left")


def complaint_facts(raw: DataFrame, nta: DataFrame) -> DataFrame:
    """The typed, geocoded fact table; coordinates are nulled when they contradict the borough."""
    df = geocode_boroughs(repaired_complaints(raw), nta)
    agree = F.coalesce(F.col("borough") == F.col("boro_nm"), F.lit(False))
    return df.select(
        "cmplnt_num", "from_ts", "to_ts", "reported_ts", "ky_cd", "pd_cd", "jurisdiction_code", "law_cat_cd",
        "boro_nm", "borough", F.col("_susp_age").alias("susp_age_group"), F.col("_vic_age").alias("vic_age_group"),
        F.when(agree, F.col("_lat")).alias("latitude"), F.when(agree, F.col("_lon")).alias("longitude"),
    )


def code_tables(raw_with_pos: DataFrame) -> dict[str, DataFrame]:
    """One description per code: the first non-null one in file order."""
    clean = null_token_to_null(raw_with_pos)
    return {code: first_non_null_attributes(clean, code, [desc], ["_file", "_pos"]) for code, desc in CODE_TABLES.items()}


def write_complaint_tables(raw_with_pos: DataFrame, nta: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the code tables, the fact table with declared keys, and the id-removal report."""
    spark = raw_with_pos.sparkSession
    raw = raw_with_pos.drop("_file", "_pos")
    for code, table in code_tables(raw_with_pos).items():
        versioned.write_table(table, f"{target}/{code}", "overwrite")
    facts = complaint_facts(raw, nta)
    versioned.write_table(facts, f"{target}/complaints", "overwrite")
    declare_keys(facts, f"{target}/complaints", ["cmplnt_num"], {c: (c, [c]) for c in CODE_TABLES})
    ids = raw.select(complaint_id().alias("id"))
    removed = ids.agg(
        F.count_if(F.col("id").isNull()).alias("bad_id_rows"),
        F.count_if(F.col("id").isNotNull()).alias("id_rows"),
    )
    kept = versioned.read_current(spark, f"{target}/complaints")
    report = removed.withColumn("kept_rows", kept.agg(F.count(F.lit(1))).scalar()).withColumn(
        "repeated_id_rows", F.col("id_rows") - F.col("kept_rows")).drop("id_rows")
    versioned.write_table(report, f"{target}/id_removals", "overwrite")
    return {"complaints": kept, "id_removals": versioned.read_current(spark, f"{target}/id_removals")}


def complaint_tables(spark: SparkSession, root: str) -> DataFrame:
    """Repair, geocode and write the complaint tables; return the fact table."""
    raw = read_with_position(spark, root, "complaint_reports")
    nta = read_table(spark, root, "zone_shapes").filter(F.col("layer") == "nta")
    return write_complaint_tables(raw, nta, new_run_dir(spark, "complaints"))["complaints"]



# Descriptions that stand for no description, and corrected ones.
UNUSABLE_PD_DESC = ("CRIMINAL DISPOSAL FIREARM 1 &", "UNFINSH FRAME 2", "WEAPONS POSSESSION 1 & 2", "CRIM POS WEAP 4")
OFFENSE_CORRECTIONS = (
    ("KIDNAPPING", "KIDNAPPING & RELATED OFFENSES"),
    ("KIDNAPPING AND RELATED OFFENSES", "KIDNAPPING & RELATED OFFENSES"),
    ("OTHER STATE LAWS (NON PENAL LA", "OTHER STATE LAWS (NON PENAL LAW)"),
    ("AGRICULTURE & MRKTS LAW-UNCLASSIFIED", "OTHER STATE LAWS (NON PENAL LAW)"),
    ("ENDAN WELFARE INCOMP", "OFFENSES RELATED TO CHILDREN"),
    ("THEFT OF SERVICES", "OTHER OFFENSES RELATED TO THEF"),
    ("NYS LAWS-UNCLASSIFIED VIOLATION", "OTHER STATE LAWS"),
    ("FELONY SEX CRIMES", "SEX CRIMES"),
)
# Descriptions that follow from the code, whatever the report says.
DESCRIPTION_BY_CODE = {
    "ky_cd": {"120": "CHILD ABANDONMENT/NON SUPPORT", "125": "NYS LAWS-UNCLASSIFIED FELONY"},
    "pd_cd": {"694": "INCEST", "234": "BURGLARY,UNKNOWN TIME"},
}


def complaint_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One corrected description for every offence, internal and jurisdiction code, with its complaints."""
    raw = read_table(spark, root, "complaint_reports")
    text = {c: null_sentinels(F.trim(c), ["", "(null)"]) for c in (
        "ky_cd", "ofns_desc", "pd_cd", "pd_desc", "jurisdiction_code", "juris_desc")}
    described = {
        "ky_cd": recode(text["ofns_desc"], dict(OFFENSE_CORRECTIONS)),
        "pd_cd": null_sentinels(text["pd_desc"], UNUSABLE_PD_DESC),
        "jurisdiction_code": text["juris_desc"],
    }
    pairs = F.array(*(F.struct(
        F.lit(c).alias("code_column"), text[c].alias("code"),
        (override_by_key(text[c], description, DESCRIPTION_BY_CODE[c]) if c in DESCRIPTION_BY_CODE else description).alias(
            "description")) for c, description in described.items()))
    return raw.select(F.inline(pairs)).where("code is not null").groupBy("code_column", "code").agg(
        F.min("description").alias("description"), F.count("*").alias("complaints"))
