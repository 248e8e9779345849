"""Access to the landed tables: one Parquet dataset per table name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = (
    "bond_trades",
    "collision_reports",
    "complaint_reports",
    "inspection_rows",
    "weather_reports",
    "station_snapshots",
    "bike_trips",
    "market_fares",
    "flight_legs",
    "game_log",
    "game_plays",
    "zone_shapes",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table by name."""
    return spark.read.parquet(table_path(root, name))


def read_with_position(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its file and row position, for rules that keep the first copy.

    ``_file`` and ``_pos`` come from Parquet file metadata, so the order is that of the landed
    file and does not depend on how Spark splits or schedules the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
