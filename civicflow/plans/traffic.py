"""Traffic on streets and in restaurants, from landed delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.projection import state_plane_to_lonlat, wkt_point_xy
from civicflow.functions.temporal import timestamp_from_parts
from civicflow.operators.reshape import two_stage_mean
from civicflow.sources.lines import dataset_lines, field, file_records, pinned_records, pinned_types, typed_field


def traffic_counts(lines: DataFrame) -> DataFrame:
    """``segment_id, counted_at, volume, point`` (longitude and latitude) of every count line."""
    xy = wkt_point_xy(field("WktGeom"))
    when = timestamp_from_parts(*(typed_field(part, "int") for part in ("Yr", "M", "D", "HH", "MM")))
    return file_records(lines).select(
        typed_field("SegmentID", "bigint").alias("segment_id"), when.alias("counted_at"),
        typed_field("Vol", "double").alias("volume"), F.when(xy["x"].isNotNull(), xy).alias("xy"),
    ).select("segment_id", "counted_at", "volume", F.when(
        F.col("xy").isNotNull(), state_plane_to_lonlat("xy.x", "xy.y")).alias("point"))


def segment_means(counts: DataFrame) -> DataFrame:
    """Mean volume per segment and year, with a point of the segment.

    Both directions are counted at the same time, so each time's mean is taken first.
    """
    timed = counts.where("segment_id is not null and counted_at is not null and volume is not null")
    means = two_stage_mean(timed, "segment_id", "counted_at", "volume", F.year("counted_at"))
    points = counts.groupBy("segment_id").agg(F.min("point").alias("point"))
    return means.join(points, "segment_id").select(
        "segment_id", F.col("period").alias("year"), "mean_volume", "point.lon", "point.lat")


def traffic_segment_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean traffic volume per street segment and year over the landed count files."""
    return segment_means(traffic_counts(dataset_lines(spark, root, "traffic_counts")))


def foot_traffic_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Visits, visitors and median dwell in minutes per restaurant and week.

    The first file fixes the columns' types; a later value that does not fit them fails the job.
    Lines that were landed twice count once.
    """
    records = file_records(dataset_lines(spark, root, "foot_traffic"))
    visits = pinned_records(records, pinned_types(records)).distinct()
    return visits.groupBy("placekey", F.col("date_range_start").alias("week_start")).agg(
        F.min("location_name").alias("location_name"), F.sum("raw_visit_counts").alias("visits"),
        F.sum("raw_visitor_counts").alias("visitors"), F.avg("median_dwell").alias("median_dwell"))
