"""Bike-share trips: two file eras to canonical tables, station counts, bike models, weather.

Trip files changed shape in February 2021. Both eras land in one table with the other
era's columns null; a row is old-era when ``starttime`` is present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.numeric import to_double, to_long
from civicflow.functions.temporal import parse_timestamp_ntz
from civicflow.functions.text import null_sentinels, strip_trailing_zero_fraction
from civicflow.operators.ranges import range_lookup
from civicflow.plans import weather
from civicflow.session import new_run_dir
from civicflow.tables import read_table

NULL_TOKENS = ("NULL", "nan", "\\N", "")
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss[.SSSSSS]", "M/d/yyyy H:mm[:ss]")
# Inclusive bike-id ranges and the model they were issued as.
BIKE_MODEL_RANGES = (
    (1, 9999, "1st generation 3-speed"),
    (10000, 13999, "2nd generation 3-speed"),
    (14000, 19999, "continuous gear"),
    (20000, 29999, "2nd generation 3-speed"),
    (30000, 35999, "continuous gear"),
    (36000, 38999, "1st generation electric"),
    (40000, 44999, "continuous gear"),
    (50000, 77999, "continuous gear"),
    (78000, 83999, "1st generation electric"),
    (84000, 87999, "continuous gear"),
)
# Bike ids with this prefix are the given model.
BIKE_MODEL_PREFIXES = (("J9", "2nd generation 3-speed"),)

COMMON = ("start_time", "stop_time", "start_station_id", "start_station_name", "start_station_latitude",
          "start_station_longitude", "end_station_id", "end_station_name", "end_station_latitude",
          "end_station_longitude", "source_file")


def clean_text(df: DataFrame) -> DataFrame:
    """``NULL``, ``nan``, ``\\N`` and blank become null in every text column (values trimmed)."""
    return df.select(*[null_sentinels(c, NULL_TOKENS).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def station_id(c: str) -> Column:
    return strip_trailing_zero_fraction(c)


def old_era(raw: DataFrame) -> DataFrame:
    """Trips before February 2021 in the canonical old-era schema."""
    df = clean_text(raw.filter(F.col("starttime").isNotNull()))
    return df.select(
        parse_timestamp_ntz("starttime", TIME_FORMATS).alias("start_time"),
        parse_timestamp_ntz("stoptime", TIME_FORMATS).alias("stop_time"),
        station_id("start_station_id").alias("start_station_id"), "start_station_name",
        to_double("start_station_latitude").alias("start_station_latitude"),
        to_double("start_station_longitude").alias("start_station_longitude"),
        station_id("end_station_id").alias("end_station_id"), "end_station_name",
        to_double("end_station_latitude").alias("end_station_latitude"),
        to_double("end_station_longitude").alias("end_station_longitude"),
        "source_file",
        to_long("tripduration").alias("trip_duration"),
        F.col("bikeid").alias("bike_id"),
        F.col("usertype").alias("user_type"),
        to_double("birth_year").alias("birth_year"),
        to_long("gender").alias("gender"),
    )


def new_era(raw: DataFrame) -> DataFrame:
    """Trips from February 2021 in the canonical new-era schema."""
    df = clean_text(raw.filter(F.col("starttime").isNull()))
    return df.select(
        parse_timestamp_ntz("started_at", TIME_FORMATS).alias("start_time"),
        parse_timestamp_ntz("ended_at", TIME_FORMATS).alias("stop_time"),
        station_id("start_station_id").alias("start_station_id"), "start_station_name",
        to_double("start_lat").alias("start_station_latitude"),
        to_double("start_lng").alias("start_station_longitude"),
        station_id("end_station_id").alias("end_station_id"), "end_station_name",
        to_double("end_lat").alias("end_station_latitude"),
        to_double("end_lng").alias("end_station_longitude"),
        "source_file", "ride_id", "rideable_type", "member_casual",
    )


def both_eras(raw: DataFrame) -> DataFrame:
    """The common columns of both eras in one frame, tagged with ``era``."""
    old = old_era(raw).select(F.lit("old").alias("era"), *COMMON)
    new = new_era(raw).select(F.lit("new").alias("era"), *COMMON)
    return old.unionByName(new)


def trips(spark: SparkSession, root: str) -> DataFrame:
    return both_eras(read_table(spark, root, "bike_trips"))


def write_trip_tables(raw: DataFrame, target: str, database: str = "default") -> dict[str, DataFrame]:
    """Write each era as typed Snappy Parquet and register external tables over both."""
    spark = raw.sparkSession
    out = {}
    for era, frame in (("trips_before_2021_02", old_era(raw)), ("trips_from_2021_02", new_era(raw))):
        path = f"{target}/{era}"
        frame.write.mode("error").option("compression", "snappy").parquet(path)
        name = f"{database}.{era}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
        out[era] = spark.table(name)
    return out


def bike_trip_load(spark: SparkSession, root: str) -> DataFrame:
    """Write both era tables and return their common columns, one row per raw row."""
    raw = read_table(spark, root, "bike_trips")
    t = write_trip_tables(raw, new_run_dir(spark, "bike_trips"))
    old = t["trips_before_2021_02"].select(F.lit("old").alias("era"), *COMMON)
    new = t["trips_from_2021_02"].select(F.lit("new").alias("era"), *COMMON)
    return old.unionByName(new).select(
        "era", "start_time", "stop_time", "start_station_id", "end_station_id", "start_station_latitude",
        "start_station_longitude", "end_station_latitude", "end_station_longitude", "source_file")


def trip_station_counts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The busiest start stations across both eras, with mean trip duration in seconds."""
    t = trips(spark, root).filter(F.col("start_station_id").isNotNull())
    dur = (F.unix_micros(F.col("stop_time").cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp"))) / 1e6
    g = t.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("trips"), F.avg(dur).alias("avg_duration_s"))
    top = g.orderBy(F.col("trips").desc(), "start_station_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("trips").desc(), "start_station_id")).cast("int").alias("rank"),
                      "start_station_id", "trips", "avg_duration_s")


def bike_models(bikes: DataFrame) -> DataFrame:
    """``bikes`` with the ``model`` of each ``bike_id``: by prefix first, then by numeric range, else null."""
    ranges = bikes.sparkSession.createDataFrame(BIKE_MODEL_RANGES, "low long, high long, by_number string")
    number = F.when(F.col("bike_id").rlike(r"^\d+$"), F.col("bike_id").try_cast("long"))
    found = range_lookup(bikes.withColumn("number", number), "number", ranges)
    by_prefix = F.coalesce(*(F.when(F.col("bike_id").startswith(p), F.lit(m)) for p, m in BIKE_MODEL_PREFIXES))
    return found.select(*bikes.columns, F.coalesce(by_prefix, "by_number").alias("model"))


def bike_model_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Trips and distinct bikes per bike model for old-era trips."""
    raw = read_table(spark, root, "bike_trips").filter(F.col("starttime").isNotNull())
    bikes = raw.groupBy(F.regexp_replace(F.trim("bikeid"), r"\.0$", "").alias("bike_id")).agg(F.count("*").alias("trips"))
    return bike_models(bikes).groupBy("model").agg(F.sum("trips").alias("trips"), F.count("bike_id").alias("bikes"))


def trip_weather_join(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with the weather of its local start hour (nulls when there is none)."""
    t = trips(spark, root)
    hours = weather.hourly_conditions(weather.observations(spark, root))
    keyed = t.withColumn("date_local", F.to_date("start_time")).withColumn("hour_local", F.hour("start_time"))
    j = keyed.join(hours, ["date_local", "hour_local"], "left")
    return j.select("start_time", "start_station_id", "source_file", "temp_f", "prcp_inches", "is_raining")

