"""Motor vehicle collision reports: profiling, quality issues, geocoding and the clean tables.

Raw reports are all strings. A collision has up to five vehicle slots (contributing factor
and vehicle type); a slot exists unless both are null. Geocoding attaches neighbourhood
(``nta``) and ZIP-area (``zcta``) zones from ``zone_shapes`` with a strict point-in-polygon
test, so points on an edge or in a hole match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.numeric import count_or_zero, to_double
from civicflow.functions.temporal import combine_date_time, parse_date, week_ending_sunday
from civicflow.functions.text import recode, strip_trailing_zero_fraction, upper_trim
from civicflow.operators import quality
from civicflow.operators.spatial import point_in_polygon_join
from civicflow.session import new_run_dir, shared_root
from civicflow.sinks import versioned
from civicflow.sinks.documented import with_descriptions
from civicflow.tables import read_table

SLOTS = range(1, 6)
PERSON_PARTS = ("pedestrians", "cyclist", "motorist")
# Spelling variants of vehicle types and their canonical value, applied in this order.
VEHICLE_TYPE_RULES = (
    ("4 DR SEDAN", "SEDAN"),
    ("AMBUL", "AMBULANCE"),
    ("BICYCLE", "BIKE"),
    ("FDNY", "FIRE TRUCK"),
    ("FIRE TRUCK", "FIRETRUCK"),
    ("UNK", "UNKNOWN"),
)
# The city's bounding box (inclusive) used to call a location outside.
CITY_BOX = {"lat": (40.4, 40.95), "lon": (-74.3, -73.65)}
ISSUES = ("injured", "killed", "no_vehicle", "repeated_key", "slot_gap")
REJECT_REASONS = ("unmatched",) + ISSUES


def raw_collisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "collision_reports")


def zones_of(spark: SparkSession, root: str, layer: str) -> DataFrame:
    return read_table(spark, root, "zone_shapes").filter(F.col("layer") == layer)


def point_columns(df: DataFrame) -> DataFrame:
    """``lat``/``lon`` doubles from the trimmed text; non-numbers give null."""
    return df.withColumn("lat", to_double("latitude")).withColumn("lon", to_double("longitude"))


def has_point(df_lat: Column, df_lon: Column) -> Column:
    """A usable point: both numbers present and neither is 0."""
    return df_lat.isNotNull() & df_lon.isNotNull() & (df_lat != 0) & (df_lon != 0)


def slot_exists(n: int) -> Column:
    return F.col(f"contributing_factor_vehicle_{n}").isNotNull() | F.col(f"vehicle_type_code_{n}").isNotNull()


def slot_count() -> Column:
    return sum((slot_exists(n).cast("int") for n in SLOTS), F.lit(0))


def highest_slot() -> Column:
    return F.greatest(*[F.when(slot_exists(n), F.lit(n)).otherwise(F.lit(0)) for n in SLOTS])


def count_col(kind: str, outcome: str) -> Column:
    return count_or_zero(f"number_of_{kind}_{outcome}")


def row_issue_flags(df: DataFrame) -> DataFrame:
    """Per raw row: the four row-level issues as booleans (a null comparison is no issue)."""
    def parts_differ(outcome: str) -> Column:
        total = sum((count_col(p, outcome) for p in PERSON_PARTS), F.lit(0))
        return F.coalesce(count_col("persons", outcome) != total, F.lit(False))

    return df.select(
        "*",
        parts_differ("injured").alias("injured"),
        parts_differ("killed").alias("killed"),
        (slot_count() == 0).alias("no_vehicle"),
        (slot_count() != highest_slot()).alias("slot_gap"),
    )


def id_issues(raw: DataFrame) -> DataFrame:
    """Per collision id: whether any of its rows has each issue, plus repeated_key."""
    flags = row_issue_flags(raw)
    return flags.groupBy("collision_id").agg(
        F.bool_or("injured").alias("injured"),
        F.bool_or("killed").alias("killed"),
        F.bool_or("no_vehicle").alias("no_vehicle"),
        (F.count(F.lit(1)) > 1).alias("repeated_key"),
        F.bool_or("slot_gap").alias("slot_gap"),
    )


def collision_issue_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids with each issue, each pair of issues and any issue, in one pass over per-id flags."""
    return quality.issue_overlaps(id_issues(raw_collisions(spark, root)), "collision_id", ISSUES).withColumnRenamed(
        "ids", "collisions")


def collision_issue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with each kind of issue per week (Monday to Sunday) and month, the worst one marked.

    Periods run from the first to the last with an issue; those without any in between have zeros.
    """
    raw = raw_collisions(spark, root)
    dated = raw.select("collision_id", parse_date("crash_date", ["M/d/yyyy"]).alias("d")).where("d is not null")
    ends = F.array(
        F.struct(F.lit("week").alias("period"), week_ending_sunday("d").alias("period_end")),
        F.struct(F.lit("month").alias("period"), F.last_day("d").alias("period_end")))
    rows = dated.join(id_issues(raw), "collision_id").select(*ISSUES, F.inline(ends))
    counts = rows.groupBy("period", "period_end").agg(
        *(F.count_if(F.col(i)).alias(i) for i in ISSUES),
        F.count_if(F.greatest(*ISSUES)).alias("any_issue")).where("any_issue > 0")
    earliest = -F.unix_date("period_end")
    span = counts.groupBy("period").agg(
        F.min("period_end").alias("first"), F.max("period_end").alias("last"),
        F.max_by("period_end", F.struct("any_issue", earliest)).alias("worst_end"))
    weeks = F.expr("sequence(first, last, interval 7 days)")
    months = F.expr("transform(sequence(trunc(first, 'month'), last, interval 1 month), m -> last_day(m))")
    every = span.select(
        "period", "worst_end", F.explode(F.when(F.col("period") == "week", weeks).otherwise(months)).alias("period_end"))
    return every.join(counts, ["period", "period_end"], "left").fillna(0, [*ISSUES, "any_issue"]).select(
        "period", "period_end", "injured", "killed", "no_vehicle", "slot_gap", "repeated_key", "any_issue",
        (F.col("period_end") == F.col("worst_end")).alias("worst"))


def collision_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Reported borough by first vehicle type, with 'All' margins, as one ``cube`` aggregate."""
    raw = raw_collisions(spark, root)

    def label(c: str) -> Column:
        v = upper_trim(c)
        return F.when(v.isNull() | (v == ""), F.lit("UNKNOWN")).otherwise(v)

    cells = raw.select(label("borough").alias("borough"), label("vehicle_type_code_1").alias("vehicle_type"))
    cube = cells.cube("borough", "vehicle_type").agg(
        F.count(F.lit(1)).alias("collisions"), F.grouping("borough").alias("gb"), F.grouping("vehicle_type").alias("gv"))
    return cube.select(
        F.when(F.col("gb") == 1, F.lit("All")).otherwise(F.col("borough")).alias("borough"),
        F.when(F.col("gv") == 1, F.lit("All")).otherwise(F.col("vehicle_type")).alias("vehicle_type"),
        "collisions",
    )


def collision_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """How many raw rows share an id, and how many vehicle slots rows have."""
    raw = raw_collisions(spark, root)
    per_id = raw.groupBy("collision_id").agg(F.count(F.lit(1)).cast("int").alias("size")).groupBy("size").agg(
        F.count(F.lit(1)).alias("count")).withColumn("kind", F.lit("rows_per_id"))
    per_row = raw.select(slot_count().cast("int").alias("size")).groupBy("size").agg(
        F.count(F.lit(1)).alias("count")).withColumn("kind", F.lit("vehicles_per_row"))
    return per_id.unionByName(per_row).select("kind", "size", "count")


def canonical_vehicle_type(c) -> Column:
    return recode(upper_trim(c), VEHICLE_TYPE_RULES, chained=True)


def vehicle_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle slots per canonical vehicle type over all five type columns."""
    raw = raw_collisions(spark, root)
    types = raw.select(F.explode(F.array(*[F.col(f"vehicle_type_code_{n}") for n in SLOTS])).alias("t"))
    cleaned = types.select(upper_trim("t").alias("t")).filter(F.col("t").isNotNull() & (F.col("t") != ""))
    return cleaned.select(canonical_vehicle_type("t").alias("vehicle_type")).groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("slots"))


def crash_timestamp() -> Column:
    return combine_date_time("crash_date", "crash_time", "M/d/yyyy", "H:mm")


def crash_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Collisions and injuries by weekday (1 = Sunday) and hour of day."""
    raw = raw_collisions(spark, root).select(crash_timestamp().alias("ts"), count_col("persons", "injured").alias("inj"))
    raw = raw.filter(F.col("ts").isNotNull())
    g = raw.groupBy(F.dayofweek("ts").alias("weekday"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("collisions"), F.sum("inj").alias("persons_injured"))
    return g.withColumn("injured_per_collision", F.col("persons_injured") / F.col("collisions"))


def weekly_collision_counts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly collision rows (weeks end on Sunday), empty weeks filled, and rows of flagged ids."""
    raw = raw_collisions(spark, root)
    issues = id_issues(raw)
    any_issue = F.greatest(*[F.col(i).cast("int") for i in ISSUES]) == 1
    dated = raw.select("collision_id", week_ending_sunday(parse_date("crash_date", ["M/d/yyyy"])).alias("week_ending"))
    dated = dated.filter(F.col("week_ending").isNotNull())
    tagged = dated.join(issues.select("collision_id", any_issue.alias("flag")), "collision_id", "left")
    weekly = tagged.groupBy("week_ending").agg(
        F.count(F.lit(1)).alias("collisions"), F.count_if(F.coalesce("flag", F.lit(False))).alias("flagged"))
    first = dated.agg(F.min("week_ending")).scalar()
    last = dated.agg(F.max("week_ending")).scalar()
    spine = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_ending"))
    return spine.join(weekly, "week_ending", "left").fillna({"collisions": 0, "flagged": 0})


def coordinate_hotspots(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent 3-decimal locations among collisions without a reported borough."""
    raw = point_columns(raw_collisions(spark, root))
    no_boro = F.col("borough").isNull() | (F.trim("borough") == "")
    pts = raw.filter(no_boro & has_point(F.col("lat"), F.col("lon")))
    # round the decimal text, so halves are decided on the written digits
    lat3 = F.bround(F.trim("latitude").cast("decimal(20,10)"), 3).cast("double")
    lon3 = F.bround(F.trim("longitude").cast("decimal(20,10)"), 3).cast("double")
    counts = pts.groupBy(lat3.alias("lat3"), lon3.alias("lon3")).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), "lat3", "lon3").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("rows").desc(), "lat3", "lon3")).cast("int").alias("rank"),
                      "lat3", "lon3", "rows")


def collision_zone_join(spark: SparkSession, root: str) -> DataFrame:
    """Every raw collision row with each neighbourhood strictly containing its point (or nulls)."""
    raw = point_columns(raw_collisions(spark, root))
    ok = has_point(F.col("lat"), F.col("lon"))
    pts = raw.select("collision_id", "latitude", "longitude",
                     F.when(ok, F.col("lon")).alias("_x"), F.when(ok, F.col("lat")).alias("_y"))
    zones = zones_of(spark, root, "nta").select("zone_id", "boro_name", "geometry")
    joined = point_in_polygon_join(pts, zones, "_x", "_y", predicate="within", how="left")
    return joined.select("collision_id", "latitude", "longitude", "zone_id", "boro_name")


def collision_location_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Reported boroughs and ZIP codes that disagree with the zones around the point, with their rows.

    Rows with the same report and point are counted before they meet the zones.
    """
    raw = point_columns(raw_collisions(spark, root)).where(has_point(F.col("lat"), F.col("lon")))
    reports = F.array(
        F.struct(F.lit("borough").alias("field"), upper_trim("borough").alias("reported")),
        F.struct(F.lit("zip_code").alias("field"), strip_trailing_zero_fraction("zip_code").alias("reported")))
    points = raw.select("lat", "lon", F.inline(reports)).where("reported <> ''").groupBy(
        "field", "reported", "lat", "lon").agg(F.count("*").alias("n"))
    found = []
    for name, layer, value in (("borough", "nta", upper_trim("boro_name")), ("zip_code", "zcta", F.trim("zone_id"))):
        zones = zones_of(spark, root, layer).select(value.alias("detected"), "geometry")
        inside = point_in_polygon_join(points.where(F.col("field") == name), zones, "lon", "lat", "within", "inner")
        found.append(inside.where("reported <> detected").select(*points.columns, "detected").distinct())
    return found[0].unionByName(found[1]).groupBy("field", "reported", "detected").agg(F.sum("n").alias("collisions"))


def coordinate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw rows whose location is missing, zero, outside the city, unmatched or matched."""
    raw = point_columns(raw_collisions(spark, root))
    lat, lon = F.col("lat"), F.col("lon")
    in_box = lat.between(*CITY_BOX["lat"]) & lon.between(*CITY_BOX["lon"])
    pre = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when((lat == 0) | (lon == 0), F.lit("zero"))
        .when(~in_box, F.lit("outside"))
    )
    tagged = raw.select(pre.alias("class"), lat.alias("_y"), lon.alias("_x"))
    settled = tagged.filter(F.col("class").isNotNull()).select("class")
    boxed = tagged.filter(F.col("class").isNull()).select("_x", "_y")
    zones = zones_of(spark, root, "nta").select("zone_id", "geometry")
    matched = point_in_polygon_join(boxed, zones, "_x", "_y", "within", "left_semi").select(F.lit("matched").alias("class"))
    unmatched = point_in_polygon_join(boxed, zones, "_x", "_y", "within", "left_anti").select(F.lit("unmatched").alias("class"))
    allrows = settled.unionByName(matched).unionByName(unmatched)
    total = raw.agg(F.count(F.lit(1))).scalar()
    return allrows.groupBy("class").agg(F.count(F.lit(1)).alias("rows")).withColumn("share", F.col("rows") / total)


COLLISION_DESCRIPTIONS = {
    "collision_id": "Collision identifier as reported",
    "crash_ts": "Crash date and time, local wall clock",
    "latitude": "Latitude of the crash, degrees",
    "longitude": "Longitude of the crash, degrees",
    "zip_code": "ZIP area that strictly contains the point",
    "neighbourhood": "Neighbourhood that strictly contains the point",
    "borough": "Borough of that neighbourhood",
    "persons_injured": "Persons injured",
    "persons_killed": "Persons killed",
    "reported_zip": "ZIP code as reported, trimmed",
    "reported_borough": "Borough as reported, trimmed",
}


def clean_collisions(raw: DataFrame, nta: DataFrame, zcta: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted collisions, their vehicle slots, and per-id rejection flags.

    A collision is rejected when it matches no neighbourhood, when person totals disagree
    with their parts, when it has no vehicle slot, when its slot count differs from its
    highest slot, or when its id occurs on more than one row after geocoding.

    The geocoded rows are checkpointed to the shared folder, as all three results read them.
    """
    shared_root(raw.sparkSession)
    base = point_columns(raw)
    ok = has_point(F.col("lat"), F.col("lon"))
    base = (base.withColumn("_x", F.when(ok, F.col("lon"))).withColumn("_y", F.when(ok, F.col("lat")))
            .withColumn("reported_zip", F.trim("zip_code")).withColumn("reported_borough", F.trim("borough"))
            .drop("zip_code", "borough"))
    n = nta.select(F.col("zone_name").alias("neighbourhood"), F.col("boro_name").alias("borough"), "geometry")
    geocoded = point_in_polygon_join(base, n, "_x", "_y", "within", "left")
    z = zcta.select(F.col("zone_id").alias("zip_code"), "geometry")
    geocoded = point_in_polygon_join(geocoded, z, "_x", "_y", "within", "left")
    flags = row_issue_flags(geocoded).withColumn("unmatched", F.col("neighbourhood").isNull()).checkpoint()
    per_id = flags.groupBy("collision_id").agg(
        F.bool_or("unmatched").alias("unmatched"),
        F.bool_or("injured").alias("injured"),
        F.bool_or("killed").alias("killed"),
        F.bool_or("no_vehicle").alias("no_vehicle"),
        (F.count(F.lit(1)) > 1).alias("repeated_key"),
        F.bool_or("slot_gap").alias("slot_gap"),
    )
    rejected = F.greatest(*[F.col(r).cast("int") for r in REJECT_REASONS]) == 1
    kept = flags.join(per_id.filter(~rejected).select("collision_id"), "collision_id", "left_semi")
    collisions = kept.select(
        "collision_id",
        crash_timestamp().alias("crash_ts"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "zip_code", "neighbourhood", "borough",
        count_col("persons", "injured").alias("persons_injured"),
        count_col("persons", "killed").alias("persons_killed"),
        "reported_zip", "reported_borough",
    )
    slots = kept.select("collision_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("vehicle"), F.col(f"contributing_factor_vehicle_{n}").alias("cause"),
                 canonical_vehicle_type(F.col(f"vehicle_type_code_{n}")).alias("vehicle_type"),
                 slot_exists(n).alias("_exists"))
        for n in SLOTS])).alias("s")).filter(F.col("s._exists")).select("collision_id", "s.vehicle", "s.cause", "s.vehicle_type")
    return collisions, slots, per_id


def write_collision_tables(raw: DataFrame, nta: DataFrame, zcta: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the documented collisions table, its vehicle child table and the rejection report."""
    spark = raw.sparkSession
    collisions, slots, per_id = clean_collisions(raw, nta, zcta)
    per_id = per_id.checkpoint(eager=True)
    collisions = with_descriptions(collisions, COLLISION_DESCRIPTIONS)
    versioned.write_table(collisions, f"{target}/collisions", "overwrite")
    versioned.write_table(slots, f"{target}/causes_types", "overwrite")
    report = quality.issue_overlaps(per_id, "collision_id", REJECT_REASONS)
    versioned.write_table(report, f"{target}/rejections", "overwrite")
    return {name: versioned.read_current(spark, f"{target}/{name}") for name in ("collisions", "causes_types", "rejections")}


def collision_tables(spark: SparkSession, root: str) -> DataFrame:
    """Clean, geocode and filter raw collisions; write the tables and return the collisions table."""
    raw = raw_collisions(spark, root)
    out = write_collision_tables(raw, zones_of(spark, root, "nta"), zones_of(spark, root, "zcta"),
                                 new_run_dir(spark, "collisions"))
    return out["collisions"]


def accepted_collisions(spark: SparkSession, root: str) -> DataFrame:
    """The accepted collisions without writing anything (same rules as :func:`collision_tables`)."""
    raw = raw_collisions(spark, root)
    return clean_collisions(raw, zones_of(spark, root, "nta"), zones_of(spark, root, "zcta"))[0]


def daily_casualties(spark: SparkSession, root: str) -> DataFrame:
    """Collisions, injuries and deaths per crash date of accepted collisions, days with injuries."""
    c = accepted_collisions(spark, root).withColumn("crash_date", F.to_date("crash_ts")).filter(F.col("crash_date").isNotNull())
    g = c.groupBy("crash_date").agg(F.count(F.lit(1)).alias("collisions"), F.sum("persons_injured").alias("persons_injured"),
                                    F.sum("persons_killed").alias("persons_killed"))
    return g.filter(F.col("persons_injured") > 0)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every raw collision column: nulls, distinct values, range, longest value, small domains."""
    return quality.profile_columns(raw_collisions(spark, root), domain_limit=20)
