"""Hourly station weather: clean landed reports, add UTC and local time, profiles and gaps.

Landed observations are strings with trace (``T``), suspect (``s`` suffix) and variable
(``V`` suffix, ``VRB``) markers. Times are local standard time (UTC-5 all year); derived
columns add the instant and the daylight-saving-aware New York wall time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.numeric import parse_measurement
from civicflow.functions.temporal import fixed_offset_to_instant, instant_to_wall, parse_timestamp_ntz
from civicflow.functions.text import regex_flag
from civicflow.operators.dedup import dedup_keep_first
from civicflow.operators.timeseries import daily_spine, find_gaps
from civicflow.session import new_run_dir
from civicflow.sinks import versioned
from civicflow.tables import read_table, read_with_position

ROUTINE_TYPES = ("FM-15", "FM-16")
MEASURES = (
    "hourly_dry_bulb_temperature", "hourly_dew_point_temperature", "hourly_wet_bulb_temperature",
    "hourly_relative_humidity", "hourly_precipitation", "hourly_sea_level_pressure", "hourly_station_pressure",
    "hourly_altimeter_setting", "hourly_wind_speed", "hourly_wind_gust_speed", "hourly_wind_direction",
    "hourly_visibility",
)
LOCAL_ZONE = "America/New_York"
STANDARD_OFFSET_HOURS = 5
# Present-weather codes behind each flag.
WEATHER_FLAGS = {
    "is_raining": "RA|DZ",
    "is_snowing": "SN|SG|PL|GS",
    "is_foggy": "FG",
    "is_thunder": "TS",
}


def clean_observations(raw_with_pos: DataFrame) -> DataFrame:
    """Routine reports typed, one per (station, time, report type), with every derived column.

    Repeated observations keep the first by source file name, then file position.
    """
    df = raw_with_pos.withColumn("report_type", F.trim("report_type")).filter(F.col("report_type").isin(list(ROUTINE_TYPES)))
    df = df.withColumn("obs_time_lst", parse_timestamp_ntz("date", ["yyyy-MM-dd'T'HH:mm:ss"]))
    df = dedup_keep_first(df, ["station", "obs_time_lst", "report_type"], ["source_file", "_file", "_pos"])
    typed = df.select(
        "station", "obs_time_lst", "report_type", "source_file", "hourly_present_weather_type",
        *[parse_measurement(m, trace_zero=(m == "hourly_precipitation")).alias(m) for m in MEASURES],
    )
    utc = fixed_offset_to_instant(F.col("obs_time_lst"), STANDARD_OFFSET_HOURS)
    local = instant_to_wall(utc, LOCAL_ZONE)
    return typed.select(
        "*",
        utc.alias("obs_time_utc"),
        F.to_date(local).alias("date_local"),
        F.hour(local).alias("hour_local"),
        F.round(F.col("hourly_dry_bulb_temperature") * 9 / 5 + 32, 1).alias("temp_f"),
        F.round(F.col("hourly_precipitation") / 25.4, 3).alias("prcp_inches"),
        F.round(F.col("hourly_wind_speed") * 2.23694, 1).alias("wind_mph"),
        F.round(F.col("hourly_visibility") / 1.609344, 1).alias("visibility_miles"),
        *[regex_flag("hourly_present_weather_type", p).alias(n) for n, p in WEATHER_FLAGS.items()],
    )


OBSERVATION_COLUMNS = ("station", "obs_time_lst", "report_type", "obs_time_utc", "date_local", "hour_local", "temp_f",
                       "prcp_inches", "wind_mph", "visibility_miles", "is_raining", "is_snowing", "is_foggy", "is_thunder")


def observations(spark: SparkSession, root: str) -> DataFrame:
    return clean_observations(read_with_position(spark, root, "weather_reports"))


def write_weather_table(raw_with_pos: DataFrame, target: str) -> DataFrame:
    """Write typed observations (with their source file) and publish the derived-column view."""
    spark = raw_with_pos.sparkSession
    versioned.write_table(clean_observations(raw_with_pos), f"{target}/observations", "overwrite",
                          partition_by=["date_local"], cluster_by=["station", "obs_time_lst"])
    table = versioned.read_current(spark, f"{target}/observations")
    table.select(*OBSERVATION_COLUMNS).createOrReplaceTempView("hourly_weather")
    return table


def hourly_weather_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean, type and write the landed hourly weather; return the derived observations."""
    raw = read_with_position(spark, root, "weather_reports")
    return write_weather_table(raw, new_run_dir(spark, "weather")).select(*OBSERVATION_COLUMNS)


def weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps longer than one hour between a station's routine (FM-15) observations."""
    obs = observations(spark, root).filter(F.col("report_type") == "FM-15")
    return find_gaps(obs, ["station"], "obs_time_lst", 1)


def _is_blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(c) == "")


def weather_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Routine observations per station and year against the hours in the year."""
    raw = read_table(spark, root, "weather_reports").filter(F.trim("report_type") == "FM-15")
    year = F.substring("date", 1, 4).try_cast("int")
    nulls = sum((_is_blank(m).cast("long") for m in MEASURES), F.lit(0).cast("long"))
    g = raw.groupBy("station", year.alias("year")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(nulls).alias("null_cells"),
        F.count_distinct("date").alias("_distinct"),
    )
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    expected = F.when(leap, F.lit(8784)).otherwise(F.lit(8760))
    return g.select(
        "station", "year", "observations", expected.alias("expected"),
        (F.abs(F.col("observations") - expected) <= 2).alias("complete"),
        "null_cells", (F.col("observations") - F.col("_distinct")).alias("duplicate_times"),
    )


def weather_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and share of rainy observations by local hour, per station."""
    obs = observations(spark, root)
    return obs.groupBy("station", "hour_local").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("temp_f").alias("avg_temp_f"),
        F.avg("is_raining").alias("rain_share"))


def weather_daily_resample(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per station on local dates, empty days included with null measures."""
    obs = observations(spark, root)
    daily = obs.groupBy("station", "date_local").agg(
        F.count(F.lit(1)).alias("observations"), F.max("temp_f").alias("max_temp_f"), F.min("temp_f").alias("min_temp_f"),
        F.avg("temp_f").alias("mean_temp_f"), F.sum("prcp_inches").alias("prcp_inches"))
    spine = daily_spine(obs, ["station"], "date_local")
    return spine.join(daily, ["station", "date_local"], "left").fillna({"observations": 0})


def hourly_conditions(obs: DataFrame) -> DataFrame:
    """One routine observation per local date and hour for the smallest station id.

    At most one row per calendar hour, so the table is bounded by the date range.
    """
    station = obs.agg(F.min("station")).scalar()
    fm15 = obs.filter((F.col("station") == station) & (F.col("report_type") == "FM-15"))
    return dedup_keep_first(fm15.select("date_local", "hour_local", "obs_time_utc", "temp_f", "prcp_inches", "is_raining"),
                            ["date_local", "hour_local"], ["obs_time_utc"])
