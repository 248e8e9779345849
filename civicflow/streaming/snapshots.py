"""Bike-share station feed: landed JSON snapshots to station rows, as Structured Streaming jobs.

Each landed row is one fetched feed file (``feed_name``, ``fetched_at``, JSON ``payload``).
Status documents carry ``last_updated`` (epoch seconds) and ``data.stations``. The same
document can be fetched twice, files can land hours late, and some payloads are truncated.

Both jobs are restartable from their checkpoint. The ingest job is stateless: each
micro-batch rewrites the snapshot dates it adds rows to, without those already in the table, so a
replayed batch adds nothing and a date stays in one folder. The hourly rollup keeps its running
aggregates in streaming state, bounded by a 3-hour watermark, and writes an hour when it closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators.reshape import signed_flows
from civicflow.operators.timeseries import consecutive_pairs
from civicflow.session import new_run_dir
from civicflow.sinks import versioned
from civicflow.tables import read_table, table_path

STATUS_FEED = "station_status"
LOCAL_ZONE = "America/New_York"
LATENESS = "3 hours"
STATION_FIELDS = (
    ("station_id", "string"), ("num_bikes_available", "long"), ("num_ebikes_available", "long"),
    ("num_docks_available", "long"), ("num_docks_disabled", "long"), ("is_installed", "long"),
    ("is_renting", "long"), ("is_returning", "long"), ("last_reported", "long"),
)
PAYLOAD_SCHEMA = (
    "struct<last_updated: long, ttl: long, data: struct<stations: array<struct<"
    + ", ".join(f"{n}: {t}" for n, t in STATION_FIELDS) + ">>>>"
)
ROW_COLUMNS = ("snapshot_date", "last_updated", "station_id", "num_bikes_available", "num_ebikes_available",
               "num_docks_available", "is_renting", "last_reported")
KEY = ("last_updated", "station_id")


def parse_payloads(files: DataFrame) -> DataFrame:
    """Status files with the parsed document in ``doc``; ``ok`` is false for unusable payloads."""
    status = files.filter(F.col("feed_name") == STATUS_FEED)
    doc = F.from_json("payload", PAYLOAD_SCHEMA)
    parsed = status.withColumn("doc", doc)
    ok = F.col("doc.last_updated").isNotNull() & F.col("doc.data.stations").isNotNull()
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def rejected_payloads(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("ok")).select("fetched_at", "payload")


def station_entries(parsed: DataFrame) -> DataFrame:
    """One row per station entry of every usable document, with its fetch time and position."""
    good = parsed.filter(F.col("ok"))
    e = good.select("fetched_at", F.col("doc.last_updated").alias("_lu"),
                    F.posexplode("doc.data.stations").alias("_i", "s"))
    last_updated = F.timestamp_seconds("_lu")
    return e.select(
        F.to_date(F.from_utc_timestamp(last_updated, LOCAL_ZONE)).alias("snapshot_date"),
        last_updated.alias("last_updated"),
        F.col("s.station_id").alias("station_id"),
        F.col("s.num_bikes_available").alias("num_bikes_available"),
        F.col("s.num_ebikes_available").alias("num_ebikes_available"),
        F.col("s.num_docks_available").alias("num_docks_available"),
        F.col("s.is_renting").cast("int").alias("is_renting"),
        F.timestamp_seconds("s.last_reported").alias("last_reported"),
        "fetched_at", "_i",
    )


def first_per_key(entries: DataFrame) -> DataFrame:
    """One row per (last_updated, station_id): the earliest fetch, then the first entry."""
    packed = F.struct("fetched_at", "_i", F.struct(*[c for c in ROW_COLUMNS if c not in KEY]).alias("r"))
    g = entries.groupBy(*KEY).agg(F.min(packed).alias("m"))
    return g.select(*KEY, "m.r.*").select(*ROW_COLUMNS)


def snapshot_rows(files: DataFrame) -> DataFrame:
    """Batch form of the ingest: deduplicated station rows of every usable status document."""
    return first_per_key(station_entries(parse_payloads(files)))


def landed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed files as a stream (new files are picked up as they arrive)."""
    schema = read_table(spark, root, "station_snapshots").schema
    return spark.readStream.schema(schema).parquet(table_path(root, "station_snapshots") + "*")


def _ingest_batch(table_root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_payloads(batch).persist()
        bad = rejected_payloads(parsed).withColumn("batch_id", F.lit(batch_id))
        versioned.replace_partitions(bad, f"{table_root}/quarantine", ["batch_id"])
        rows = first_per_key(station_entries(parsed)).persist()
        dates = [r[0] for r in rows.select("snapshot_date").distinct().collect()]
        target = f"{table_root}/stations"
        if versioned.manifest(spark, target) is not None and dates:
            existing = versioned.read_current(spark, target).filter(F.col("snapshot_date").isin(dates)).select(*ROW_COLUMNS)
            new = rows.join(existing.select(*KEY), list(KEY), "left_anti")
            dates = [r[0] for r in new.select("snapshot_date").distinct().collect()]
            merged = existing.unionByName(new.select(*ROW_COLUMNS)).filter(F.col("snapshot_date").isin(dates))
        else:
            merged = rows
        if dates:
            versioned.replace_partitions(merged, target, ["snapshot_date"], ["station_id"])
        parsed.unpersist()
        rows.unpersist()
    return run


def ingest_stream(stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True):
    """Start the ingest query; returns the running ``StreamingQuery``."""
    writer = stream.writeStream.foreachBatch(_ingest_batch(table_root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def station_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed status files into a date-partitioned station table and return it."""
    run = new_run_dir(spark, "station_ingest")
    q = ingest_stream(landed_stream(spark, root), run, f"{run}/_checkpoint")
    q.awaitTermination()
    return versioned.read_current(spark, f"{run}/stations").select(*ROW_COLUMNS)


def station_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Station rows of the most recent status snapshot."""
    rows = snapshot_rows(read_table(spark, root, "station_snapshots"))
    latest = rows.agg(F.max("last_updated")).scalar()
    return rows.filter(F.col("last_updated") == latest).select(
        "station_id", "last_updated", "num_bikes_available", "num_docks_available")


def bike_flows(rows: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per UTC hour, from changes between its snapshots.

    Changes are found within each month of a station, and between its months from their first and
    last rows, so that no task needs a station's whole history.
    """
    counts = rows.where("num_bikes_available is not null").select(
        "station_id", "last_updated", F.col("num_bikes_available").alias("bikes"),
        F.date_trunc("month", "last_updated").alias("month"))
    in_month = Window.partitionBy("station_id", "month").orderBy("last_updated")
    within = counts.select("station_id", "last_updated", (F.col("bikes") - F.lag("bikes").over(in_month)).alias("change"))
    row = F.struct("last_updated", "bikes")
    months = counts.groupBy("station_id", "month").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    before = F.lag("last.bikes").over(Window.partitionBy("station_id").orderBy("month"))
    between = months.select("station_id", "first.last_updated", (F.col("first.bikes") - before).alias("change"))
    returned, taken = signed_flows("change")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("last_updated") / 3600) * 3600)
    return within.unionByName(between).groupBy("station_id", hour.alias("hour_start")).agg(
        F.coalesce(F.sum(taken), F.lit(0)).alias("bikes_taken"), F.coalesce(F.sum(returned), F.lit(0)).alias("bikes_returned"))


def station_bike_flows(spark: SparkSession, root: str) -> DataFrame:
    """Bikes taken and returned per station and hour over the landed status files."""
    return bike_flows(snapshot_rows(read_table(spark, root, "station_snapshots")))


def outage_times(rows: DataFrame) -> DataFrame:
    """Seconds per station and local date that were observed, without bikes, and without free docks.

    A station's counts hold until its next row, however late that is; the last row holds for no time.
    """
    held = rows.where("station_id is not null and last_updated is not null").select(
        "station_id", "last_updated", (F.col("num_bikes_available") == 0).alias("empty"),
        (F.col("num_docks_available") == 0).alias("full"))
    pairs = consecutive_pairs(held, ["station_id"], "last_updated", lambda t: F.date_trunc("month", t))
    spans = held.join(pairs, ["station_id", "last_updated"])

    def local_date(instant: str) -> Column:
        return F.to_date(F.from_utc_timestamp(instant, LOCAL_ZONE))

    def midnight(date: Column) -> Column:
        return F.to_utc_timestamp(date.cast("timestamp"), LOCAL_ZONE)

    days = spans.withColumn("local_date", F.explode(F.sequence(local_date("last_updated"), local_date("next_last_updated"))))
    start = F.greatest("last_updated", midnight(F.col("local_date")))
    end = F.least("next_last_updated", midnight(F.date_add("local_date", 1)))
    days = days.withColumn("s", F.unix_seconds(end) - F.unix_seconds(start)).where("s > 0")
    return days.groupBy("station_id", "local_date").agg(
        F.sum("s").alias("observed_s"),
        *(F.sum(F.when(F.col(c), F.col("s")).otherwise(0)).alias(f"{c}_s") for c in ("empty", "full")))


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    """How long each station had no bikes or no free docks, per day in the city's time zone."""
    return outage_times(snapshot_rows(read_table(spark, root, "station_snapshots")))


def on_time(files: DataFrame) -> Column:
    """A file counts only when fetched at most the lateness allowance after its document time."""
    return F.col("fetched_at").cast("timestamp") <= F.timestamp_seconds("doc.last_updated") + F.expr(f"INTERVAL {LATENESS}")


def hourly_rollup(files: DataFrame) -> DataFrame:
    """Per station and UTC hour of ``last_updated``: snapshots and bike counts (works on a stream)."""
    parsed = parse_payloads(files)
    parsed = parsed.filter(F.col("ok") & on_time(parsed))
    e = station_entries(parsed).select(*KEY, "num_bikes_available")
    if files.isStreaming:
        e = e.withWatermark("last_updated", LATENESS).dropDuplicates(list(KEY))
    else:
        e = e.dropDuplicates(list(KEY))
    g = e.groupBy(F.window("last_updated", "1 hour").alias("w"), "station_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("num_bikes_available").alias("avg_bikes"),
        F.min("num_bikes_available").alias("min_bikes"), F.max("num_bikes_available").alias("max_bikes"))
    return g.select("station_id", F.col("w.start").alias("hour_start"), "snapshots", "avg_bikes", "min_bikes", "max_bikes")


def rollup_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the hourly rollup: an hour is written once, when the watermark closes it.

    ``table`` is a folder of Parquet files by date. Its log and the checkpoint make a restart go on where the
    last run ended, also within a batch, so nothing is written or counted twice.
    """
    rows = hourly_rollup(stream).withColumn("hour_date", F.to_date("hour_start"))
    writer = rows.writeStream.outputMode("append").format("parquet").partitionBy("hour_date").option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def closed_hours(files: DataFrame, table: str) -> DataFrame:
    """The hours that the stream has written so far."""
    schema = hourly_rollup(files).withColumn("hour_date", F.to_date("hour_start")).schema
    return files.sparkSession.read.schema(schema).parquet(table).drop("hour_date")


def open_hours(files: DataFrame, closed: DataFrame) -> DataFrame:
    """The hours after the last closed one, as the landed files have them so far.

    Only files fetched since the day before that hour are read.
    """
    last = closed.agg(F.max("hour_start")).first()[0]
    if last is None:
        return hourly_rollup(files)
    end = F.lit(last) + F.expr("INTERVAL 1 HOUR")
    recent = files.where(F.col("fetched_at").cast("timestamp") >= end - F.expr("INTERVAL 1 DAY"))
    return hourly_rollup(recent).where(F.col("hour_start") >= end)


def hourly_station_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming rollup over the landed files; hours still open at its end are added from the files."""
    run = new_run_dir(spark, "station_rollup")
    rollup_stream(landed_stream(spark, root), f"{run}/hourly", f"{run}/_checkpoint").awaitTermination()
    files = read_table(spark, root, "station_snapshots")
    closed = closed_hours(files, f"{run}/hourly")
    return closed.unionByName(open_hours(files, closed))
