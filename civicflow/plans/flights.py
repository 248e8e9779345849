"""Scheduled flights: local ``HHMM`` times to instants with each airport's time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.numeric import to_double
from civicflow.functions.temporal import hhmm_to_time, parse_date, try_timestamp_ntz, wall_to_instant
from civicflow.tables import read_table

# Time zone of each airport served.
AIRPORT_ZONES = {
    "WXW": "America/New_York", "NPK": "America/New_York",
    "SOQ": "America/Chicago", "KGT": "America/Chicago",
    "XGT": "America/Denver", "HXI": "America/Denver",
    "WYA": "America/Phoenix", "CEW": "America/Phoenix",
    "SMB": "America/Los_Angeles", "KMW": "America/Los_Angeles",
    "UAW": "Pacific/Honolulu", "IMT": "Pacific/Honolulu",
    "ZQP": "America/Anchorage", "KOQ": "America/Anchorage",
}


def zone_of(airport: Column, zones: dict[str, str] = AIRPORT_ZONES) -> Column:
    """Zone lookup as a literal map: a fixed, small table probed inside the row expression."""
    lookup = F.create_map(*[F.lit(x) for kv in zones.items() for x in kv])
    return F.try_element_at(lookup, airport)


def flight_date() -> Column:
    """``yyyy-MM-dd``, or ``M/d/yyyy`` followed by a time that is ignored."""
    first = F.regexp_extract(F.trim("fl_date"), r"^(\S+)", 1)
    return parse_date(first, ["yyyy-MM-dd", "M/d/yyyy"])


def local_instant(date: Column, hhmm: str, zone: Column) -> Column:
    """The wall time ``hhmm`` on ``date`` in ``zone`` as an instant (standard time when repeated)."""
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), hhmm_to_time(hhmm))
    return wall_to_instant(try_timestamp_ntz(text, "yyyy-MM-dd HH:mm"), zone)


def localize_flights(raw: DataFrame, zones: dict[str, str] = AIRPORT_ZONES, keep: Sequence[str] = ()) -> DataFrame:
    """Four instants per flight; a scheduled arrival before its departure moves one day later.

    ``keep`` names further columns of ``raw`` to pass on.
    """
    d = flight_date()
    dep_zone, arr_zone = zone_of(F.col("origin"), zones), zone_of(F.col("dest"), zones)
    df = raw.select(
        d.alias("fl_date"), "op_unique_carrier", "op_carrier_fl_num", "origin", "dest",
        local_instant(d, "crs_dep_time", dep_zone).alias("sched_dep"),
        local_instant(d, "dep_time", dep_zone).alias("dep"),
        local_instant(d, "crs_arr_time", arr_zone).alias("sched_arr"),
        local_instant(d, "arr_time", arr_zone).alias("arr"), *keep,
    )
    overnight = F.col("sched_arr") < F.col("sched_dep")
    return df.withColumn("sched_arr", F.when(overnight, F.col("sched_arr") + F.expr("INTERVAL 1 DAY")).otherwise(F.col("sched_arr")))


def flight_local_times(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled and actual departure and arrival instants for every flight row."""
    return localize_flights(read_table(spark, root, "flight_legs"))


def delay_minutes(actual: str, scheduled: str) -> Column:
    """Minutes late, early ones negative; whole days are dropped, as actual times may carry a wrong date."""
    minutes = (F.unix_seconds(actual) - F.unix_seconds(scheduled)) / 60
    return F.pmod(minutes + 720, F.lit(1440)) - 720


def flight_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Flights, cancellations, mean delays and share of arrivals on time, per airline and month."""
    flights = localize_flights(read_table(spark, root, "flight_legs"), keep=["cancelled"]).where("fl_date is not null")
    cancelled = F.coalesce(to_double("cancelled") == 1, F.lit(False))
    flights = flights.select(
        F.col("op_unique_carrier").alias("carrier"), F.trunc("fl_date", "month").alias("month"), cancelled.alias("cancelled"),
        F.when(~cancelled, delay_minutes("dep", "sched_dep")).alias("departure"),
        F.when(~cancelled, delay_minutes("arr", "sched_arr")).alias("arrival"))
    return flights.groupBy("carrier", "month").agg(
        F.count("*").alias("flights"), F.count_if("cancelled").alias("cancelled"),
        F.avg("departure").alias("avg_departure_delay"), F.avg("arrival").alias("avg_arrival_delay"),
        F.avg((F.col("arrival") < 15).cast("int")).alias("on_time_share"))
