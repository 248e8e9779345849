"""Municipal bond trades: load, typed view, activity statistics and price analytics.

Raw trade reports arrive as monthly files of two vintages (upper-case headers and
``yyyy/MM/dd`` dates, later lower-case headers, ``yyyy-MM-dd`` and an extra ``cusip6``).
:func:`kept_trades` turns them into one typed row per trade version; every analysis below
starts from it, so they all agree on what a trade is.

Scale notes: a single security may hold a large share of all rows. Every per-security
metric is a ``groupBy`` with map-side partial aggregation, and per-trade steps are keyed by
(security, date) or finer, so no task receives a whole hot security's rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.temporal import parse_date, time_of_day_micros
from civicflow.operators.dedup import dedup_keep_first
from civicflow.operators.schema import conform_schema
from civicflow.operators import stats
from civicflow.session import new_run_dir
from civicflow.sinks import versioned
from civicflow.tables import read_with_position

# The 24 canonical trade-report fields, in published order.
TRADE_COLUMNS = (
    "rtrs_control_number", "trade_type_indicator", "cusip", "security_description", "dated_date",
    "coupon", "maturity_date", "when_issued_indicator", "assumed_settlement_date", "trade_date",
    "time_of_trade", "settlement_date", "par_traded", "dollar_price", "yield",
    "brokers_broker_indicator", "weighted_price_indicator", "offer_price_takedown_indicator",
    "rtrs_publish_date", "rtrs_publish_time", "version_number", "uv_dollar_price_indicator",
    "ats_indicator", "ntbc_indicator",
)
DATE_COLUMNS = ("dated_date", "maturity_date", "assumed_settlement_date", "trade_date", "settlement_date",
                "rtrs_publish_date")
TIME_COLUMNS = ("time_of_trade", "rtrs_publish_time")
DOUBLE_COLUMNS = ("coupon", "par_traded", "dollar_price", "yield")
DATE_FORMATS = ("yyyy/MM/dd", "yyyy-MM-dd")
TRADE_KEY = ("rtrs_control_number", "version_number")
YEAR_RANGE = (1990, 2100)

LOAD_COLUMNS = ("rtrs_control_number", "version_number", "cusip", "trade_type_indicator", "trade_date",
                "time_of_trade", "maturity_date", "coupon", "par_traded", "dollar_price", "yield", "year")


def _with_position(raw: DataFrame) -> DataFrame:
    if "_pos" in raw.columns:
        return raw
    return raw.withColumn("_file", F.lit(None).cast("string")).withColumn("_pos", F.monotonically_increasing_id())


def screen_trades(raw: DataFrame) -> DataFrame:
    """Conform headers to the canonical names and tag each row with its rejection reason.

    ``reject`` is ``blank_control_number`` when the control number is blank after trimming,
    ``bad_trade_year`` when the trade date does not start with a year in 1990-2100, else null.
    """
    df = _with_position(raw)
    conformed = conform_schema(df, TRADE_COLUMNS, keep=("source_file", "_file", "_pos"))
    year_text = F.substring(F.col("trade_date"), 1, 4)
    year = F.when(year_text.rlike(r"^\d{4}$"), year_text.cast("int"))
    reason = (
        F.when(F.col("rtrs_control_number").isNull() | (F.trim("rtrs_control_number") == ""), F.lit("blank_control_number"))
        .when(year.isNull() | ~year.between(*YEAR_RANGE), F.lit("bad_trade_year"))
    )
    return conformed.withColumn("year", year).withColumn("reject", reason)


def type_trades(df: DataFrame) -> DataFrame:
    """Parse dates (either vintage's format), times of day (microseconds) and numbers."""
    exprs = []
    for c in df.columns:
        if c in DATE_COLUMNS:
            exprs.append(parse_date(c, DATE_FORMATS).alias(c))
        elif c in TIME_COLUMNS:
            exprs.append(time_of_day_micros(c).alias(c))
        elif c in DOUBLE_COLUMNS:
            exprs.append(F.col(c).try_cast("double").alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Screened rows that pass both rejection rules (all copies still present)."""
    return screen_trades(raw).filter(F.col("reject").isNull()).drop("reject")


def kept_trades(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per trade version: the first copy by source file name, then file position.

    Which copy is first depends only on the key and the order columns, so ``columns`` can
    name just the fields a job needs: the dedupe then carries only those through its
    shuffle, and the Parquet scan reads only them.
    """
    accepted = accepted_rows(raw)
    if columns is not None:
        fixed = list(TRADE_KEY) + ["source_file", "_file", "_pos", "year"]
        accepted = accepted.select(*fixed, *[c for c in columns if c not in fixed])
    first = dedup_keep_first(accepted, TRADE_KEY, ["source_file", "_file", "_pos"])
    return type_trades(first.drop("_file", "_pos"))


def load_trades(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return kept_trades(read_with_position(spark, root, "bond_trades"), columns)


# Fields each family of analyses reads, so scans and shuffles carry nothing else.
ATTRIBUTE_COLUMNS = ("cusip", "security_description", "maturity_date", "dated_date", "coupon")
ACTIVITY_COLUMNS = ATTRIBUTE_COLUMNS + ("trade_type_indicator", "trade_date", "dollar_price", "yield")
DEALER_COLUMNS = ("cusip", "trade_type_indicator", "trade_date", "time_of_trade", "dollar_price", "yield")


# ---------------------------------------------------------------------------------------------
# Load job
# ---------------------------------------------------------------------------------------------

def load_trade_table(raw: DataFrame, table_root: str, max_bad: int = 1000) -> DataFrame:
    """Load landed trade reports into a year-partitioned table clustered by security.

    Rejected rows go to a quarantine table with their reason. The load fails before
    publishing anything when more than ``max_bad`` rows hold text that is no number in a numeric
    field, or when a year seen in the input keeps no rows. Dates and times that do not parse are
    loaded as null, however many there are. The checks are
    observed while the quarantine and the trades are written to fresh folders, so they cost
    no extra scan; only when they pass are both published (a manifest swap), so a failed
    load leaves the previous table intact, and rerunning on the same files reproduces the
    same content. Typed and per-security statistics views are published over the result.
    """
    spark = raw.sparkSession
    screened = screen_trades(raw)
    malformed = F.lit(False)
    for c in DOUBLE_COLUMNS:
        malformed = malformed | (F.trim(F.col(c).cast("string")) != "") & F.col(c).try_cast("double").isNull()

    rejected_seen = Observation("rejected trades")
    rejects = screened.filter(F.col("reject").isNotNull()).drop("_file", "_pos").observe(
        rejected_seen, F.collect_set(F.when(F.col("year").between(*YEAR_RANGE), F.col("year"))).alias("years"))
    accepted_seen = Observation("accepted trades")
    accepted = screened.filter(F.col("reject").isNull()).drop("reject").observe(
        accepted_seen, F.count_if(malformed).alias("malformed"), F.collect_set("year").alias("years"))
    kept = type_trades(dedup_keep_first(accepted, TRADE_KEY, ["source_file", "_file", "_pos"]).drop("_file", "_pos"))

    quarantine = versioned.stage(rejects, f"{table_root}/quarantine")
    trades = versioned.stage(kept, f"{table_root}/trades", partition_by=["year"],
                             cluster_by=["cusip", "trade_date", "time_of_trade"])
    bad = accepted_seen.get["malformed"]
    if bad > max_bad:
        raise RuntimeError(f"{bad} malformed rows exceed the budget of {max_bad}")
    kept_years = set(accepted_seen.get["years"])
    missing = sorted(set(rejected_seen.get["years"]) - kept_years)
    if not kept_years or missing:
        raise RuntimeError(f"no rows kept for years {missing or 'any'}")
    versioned.publish(spark, f"{table_root}/quarantine", quarantine, rejects.schema)
    versioned.publish(spark, f"{table_root}/trades", trades, kept.schema)
    table = versioned.read_current(spark, f"{table_root}/trades")
    table.createOrReplaceTempView("bond_trades_typed")
    activity_stats(table).createOrReplaceTempView("bond_cusip_statistics")
    return table


def bond_trade_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed trade files into a fresh table folder and return the loaded trades."""
    raw = read_with_position(spark, root, "bond_trades")
    table = load_trade_table(raw, new_run_dir(spark, "bond_trades"))
    return table.select(*LOAD_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Per-security statistics
# ---------------------------------------------------------------------------------------------

def _attributes() -> list[Column]:
    return [
        F.min("security_description").alias("security_description"),
        F.min("maturity_date").alias("maturity_date"),
        F.min("dated_date").alias("dated_date"),
        F.min("coupon").alias("coupon"),
    ]


def activity_stats(trades: DataFrame) -> DataFrame:
    """Per security: trades by type, trading days, span, share of days traded, price and yield moments."""
    t = trades.filter(F.col("cusip").isNotNull() & F.col("trade_date").isNotNull())
    g = t.groupBy("cusip").agg(
        *_attributes(),
        F.count(F.lit(1)).alias("num_trades"),
        F.count_if(F.col("trade_type_indicator") == "D").alias("d_trades"),
        F.count_if(F.col("trade_type_indicator") == "P").alias("p_trades"),
        F.count_if(F.col("trade_type_indicator") == "S").alias("s_trades"),
        F.count_distinct("trade_date").alias("num_dates_traded"),
        F.min("trade_date").alias("first_trade"),
        F.max("trade_date").alias("last_trade"),
        F.avg("dollar_price").alias("avg_price"),
        F.stddev_samp("dollar_price").alias("stddev_price"),
        F.avg("yield").alias("avg_yield"),
        F.stddev_samp("yield").alias("stddev_yield"),
        F.count_if(F.col("dollar_price").isNull()).alias("_null_price"),
        F.count_if(F.col("yield").isNull()).alias("_null_yield"),
    )
    days = (F.datediff("last_trade", "first_trade") + 1).cast("int")
    return g.select(
        "cusip", "security_description", "maturity_date", "dated_date", "coupon",
        "num_trades", "d_trades", "p_trades", "s_trades", "num_dates_traded", "first_trade", "last_trade",
        days.alias("days_available"),
        (F.col("num_dates_traded") / days).alias("fraction_days_traded"),
        "avg_price", "stddev_price", "avg_yield", "stddev_yield",
        (F.col("_null_price") / F.col("num_trades")).alias("null_price_pct"),
        (F.col("_null_yield") / F.col("num_trades")).alias("null_yield_pct"),
    )


def bond_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-security statistics view over the loaded trades."""
    return activity_stats(load_trades(spark, root, ACTIVITY_COLUMNS))


def active_universe(trades: DataFrame, min_trades: int = 100, min_days: int = 10, min_fraction: float = 0.1,
                    trade_types: Sequence[str] | None = None, top_n: int | None = None) -> DataFrame:
    """Actively traded securities: strictly more than each threshold, most active first.

    ``trade_types`` restricts the counted trades (for example dealer trades only);
    ``top_n`` keeps the most active ones.
    """
    t = trades.filter(F.col("cusip").isNotNull())
    if trade_types:
        t = t.filter(F.col("trade_type_indicator").isin(list(trade_types)))
    g = t.groupBy("cusip").agg(
        *_attributes(),
        F.count(F.lit(1)).alias("num_trades"),
        F.count_distinct("trade_date").alias("num_dates_traded"),
        (F.datediff(F.max("trade_date"), F.min("trade_date")) + 1).alias("_days"),
    )
    out = g.withColumn("fraction_days_traded", F.col("num_dates_traded") / F.col("_days")).filter(
        (F.col("num_trades") > min_trades) & (F.col("num_dates_traded") > min_days)
        & (F.col("fraction_days_traded") > min_fraction)
    ).drop("_days")
    out = out.orderBy(F.col("num_trades").desc(), F.col("cusip"))
    return out.limit(top_n) if top_n else out


def bond_active_universe(spark: SparkSession, root: str) -> DataFrame:
    """Securities traded more than 100 times on more than 10 days and on over 10% of their span."""
    return active_universe(load_trades(spark, root, ACTIVITY_COLUMNS))


def daily_history(trades: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Dealer trades per security and day: price and yield mean and deviation, trade count.

    Null prices do not remove a trade from the count. ``ids`` (a one-column frame of cusips)
    restricts the securities with a semi join.
    """
    t = trades.filter((F.col("trade_type_indicator") == "D") & F.col("cusip").isNotNull() & F.col("trade_date").isNotNull())
    if ids is not None:
        t = t.join(ids, "cusip", "left_semi")
    return t.groupBy("cusip", "trade_date").agg(
        F.avg("dollar_price").alias("avg_price"),
        F.stddev_samp("dollar_price").alias("stddev_price"),
        F.avg("yield").alias("avg_yield"),
        F.stddev_samp("yield").alias("stddev_yield"),
        F.count(F.lit(1)).alias("num_trades"),
    )


def bond_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily dealer trading history for every security and trade date."""
    return daily_history(load_trades(spark, root, DEALER_COLUMNS))


def dealer_price_series(trades: DataFrame) -> DataFrame:
    """``(cusip, trade_date, price)``: mean non-null dealer price; days with no price are absent."""
    t = trades.filter(
        (F.col("trade_type_indicator") == "D") & F.col("cusip").isNotNull() & F.col("trade_date").isNotNull()
        & F.col("dollar_price").isNotNull()
    )
    return t.groupBy("cusip", "trade_date").agg(F.avg("dollar_price").alias("price"))


def most_traded(trades: DataFrame, n: int, trade_types: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` securities with the most trades, ties by cusip, with their rank (1..n)."""
    t = trades.filter(F.col("cusip").isNotNull())
    if trade_types:
        t = t.filter(F.col("trade_type_indicator").isin(list(trade_types)))
    counts = t.groupBy("cusip").agg(F.count(F.lit(1)).alias("num_trades"))
    top = counts.orderBy(F.col("num_trades").desc(), F.col("cusip")).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("num_trades").desc(), F.col("cusip"))))


def price_panel(trades: DataFrame, n: int = 5) -> DataFrame:
    """Wide date-by-security panel of mean dealer price for the ``n`` busiest dealer-traded bonds.

    Columns are ``b1..bn`` by activity rank, so the schema does not depend on the data. The
    ``n`` chosen securities are a bounded list and are broadcast into the filter.
    """
    top = most_traded(trades, n, ["D"]).select("cusip", "rank")
    d = trades.filter((F.col("trade_type_indicator") == "D") & F.col("trade_date").isNotNull())
    d = d.join(F.broadcast(top), "cusip")
    daily = d.groupBy("trade_date", "rank").agg(F.avg("dollar_price").alias("price"))
    wide = daily.groupBy("trade_date").pivot("rank", list(range(1, n + 1))).agg(F.first("price"))
    return wide.select("trade_date", *[F.col(str(i)).cast("double").alias(f"b{i}") for i in range(1, n + 1)])


def bond_price_panel(spark: SparkSession, root: str) -> DataFrame:
    """Date-by-bond panel of daily mean dealer price for the five busiest bonds."""
    return price_panel(load_trades(spark, root, DEALER_COLUMNS), 5)


def _abs_error(value: str, predictor: str) -> Column:
    return F.abs(F.col(value) - F.col(predictor))


def baseline_errors(trades: DataFrame, min_trades: int = 20) -> DataFrame:
    """Mean absolute error per security and day of three naive predictors on dealer trades.

    first: the day's first trade value; best: the day's mean; last: the previous trading
    day's last value, which only the day's first trade has. Trades are ordered by
    (time, control number, version). Day summaries are aggregates over (cusip, date); the
    previous day's value needs a window only over the one-row-per-day summary, and errors
    come from joining each trade back to its day.
    """
    d = trades.filter(
        (F.col("trade_type_indicator") == "D") & F.col("dollar_price").isNotNull()
        & F.col("cusip").isNotNull() & F.col("trade_date").isNotNull()
    ).select("cusip", "trade_date", "dollar_price", "yield",
             F.struct("time_of_trade", "rtrs_control_number", "version_number").alias("_o"))
    day = d.groupBy("cusip", "trade_date").agg(
        F.count(F.lit(1)).alias("num_trades"),
        F.min_by("dollar_price", "_o").alias("p_first"),
        F.min_by("yield", "_o").alias("y_first"),
        F.max_by("dollar_price", "_o").alias("p_close"),
        F.max_by("yield", "_o").alias("y_close"),
        F.min("_o").alias("_first_o"),
        F.avg("dollar_price").alias("p_best"),
        F.avg("yield").alias("y_best"),
    )
    w = Window.partitionBy("cusip").orderBy("trade_date")
    day = day.withColumn("p_last", F.lag("p_close").over(w)).withColumn("y_last", F.lag("y_close").over(w))
    busy = day.filter(F.col("num_trades") >= min_trades)
    j = d.join(busy, ["cusip", "trade_date"])
    is_first = F.col("_o") == F.col("_first_o")
    return j.groupBy("cusip", "trade_date").agg(
        F.first("num_trades").alias("num_trades"),
        F.avg(_abs_error("dollar_price", "p_first")).alias("price_mae_first"),
        F.avg(_abs_error("dollar_price", "p_best")).alias("price_mae_best"),
        F.avg(F.when(is_first, _abs_error("dollar_price", "p_last"))).alias("price_mae_last"),
        F.avg(_abs_error("yield", "y_first")).alias("yield_mae_first"),
        F.avg(_abs_error("yield", "y_best")).alias("yield_mae_best"),
        F.avg(F.when(is_first, _abs_error("yield", "y_last"))).alias("yield_mae_last"),
    )


def bond_baseline_errors(spark: SparkSession, root: str) -> DataFrame:
    """Naive predictor errors per bond and day with at least 20 dealer trades."""
    return baseline_errors(load_trades(spark, root, DEALER_COLUMNS), 20)


def yield_curve(trades: DataFrame, trade_date: str, max_years: int = 30) -> DataFrame:
    """Mean yield and count by calendar years to maturity on one trade date."""
    t = trades.filter(
        (F.col("trade_date") == F.to_date(F.lit(trade_date))) & F.col("yield").isNotNull() & F.col("maturity_date").isNotNull()
    )
    ytm = (F.year("maturity_date") - F.year("trade_date")).alias("years_to_maturity")
    t = t.select(ytm, "yield").filter(F.col("years_to_maturity").between(0, max_years))
    return t.groupBy("years_to_maturity").agg(F.avg("yield").alias("avg_yield"), F.count(F.lit(1)).alias("num_trades"))


def bond_yield_curve(spark: SparkSession, root: str) -> DataFrame:
    """Yield curve of trades on 2024-12-31."""
    return yield_curve(load_trades(spark, root, ("trade_date", "yield", "maturity_date")), "2024-12-31")


def pairwise_correlation(series: DataFrame, universe: DataFrame, min_periods: int = 50) -> DataFrame:
    """Pearson correlation for every pair of securities in ``universe`` over shared dates.

    ``series`` is ``(cusip, trade_date, price)``. The result has a row for every pair, so its size is quadratic in
    the universe, which is why one is required. Null below ``min_periods`` or for a constant side. Pairs
    without a shared date are there with zero ``shared_days``.
    """
    found = stats.pairwise_correlation(series.select("cusip", "trade_date", "price").toDF("id", "day", "value"),
                                       universe.select("cusip").distinct().toDF("id"), min_periods)
    return found.withColumnsRenamed({"id_a": "cusip_a", "id_b": "cusip_b"})


def bond_pairwise_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of daily dealer prices for all pairs in the active universe."""
    trades = load_trades(spark, root, ACTIVITY_COLUMNS)
    return pairwise_correlation(dealer_price_series(trades), active_universe(trades), 50)


def security_lookup(trades: DataFrame, ids: DataFrame) -> DataFrame:
    """Descriptive attributes per requested id; ids that never occur give no row."""
    t = trades.join(F.broadcast(ids.select("cusip").distinct()), "cusip", "left_semi")
    return t.groupBy("cusip").agg(
        F.min("security_description").alias("security_description"),
        F.min("maturity_date").alias("maturity_date"),
        F.min("dated_date").alias("dated_date"),
        F.min("coupon").alias("coupon"),
        F.count_distinct("security_description").alias("descriptions"),
    )


def bond_security_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Attributes for a fixed bond, the ten busiest others and an id that does not exist."""
    trades = load_trades(spark, root, ATTRIBUTE_COLUMNS)
    spark_ids = spark.createDataFrame([("7Q4M2RAK3",), ("ZZZZZZZZ0",)], "cusip string")
    others = most_traded(trades.filter(F.col("cusip") != "7Q4M2RAK3"), 10).select("cusip")
    return security_lookup(trades, spark_ids.unionByName(others))


def bond_price_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of price, yield and par traded."""
    return stats.describe(load_trades(spark, root, ("dollar_price", "yield", "par_traded")),
                          ["dollar_price", "yield", "par_traded"])


def trades_per_security(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("cusip").isNotNull()).groupBy("cusip").agg(F.count(F.lit(1)).alias("num_trades"))


def bond_trade_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """100-bin histogram and cumulative share of trades per bond."""
    counts = trades_per_security(load_trades(spark, root, ("cusip",)))
    return stats.histogram(counts, "num_trades", 100).withColumnRenamed("rows", "bonds")


def bond_median_yield_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median yield per trade type and year (rank error well under 1%)."""
    t = load_trades(spark, root, ("trade_type_indicator", "trade_date", "yield")).filter(
        F.col("yield").isNotNull() & F.col("trade_date").isNotNull())
    t = t.withColumn("year", F.year("trade_date"))
    return t.groupBy("trade_type_indicator", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("yield", 0.5, 10000).alias("approx_median"),
    )


# Parameterised query over the trade table; values are bound by name, never pasted in.
DEALER_PAR_SQL = """
SELECT cusip,
       COUNT(*) AS num_trades,
       SUM(par_traded) AS total_par,
       AVG(dollar_price) AS avg_price
FROM bond_trades_kept
WHERE trade_type_indicator = 'D'
  AND par_traded >= :min_par
  AND array_contains(:ids, cusip)
GROUP BY cusip
"""


def run_sql(spark: SparkSession, sql: str, params: dict) -> DataFrame:
    """Run Spark SQL with named parameters; lists become array parameters."""
    args = {k: (F.array(*[F.lit(x) for x in v]) if isinstance(v, (list, tuple)) else v) for k, v in params.items()}
    return spark.sql(sql, args=args)


def bond_sql_query(spark: SparkSession, root: str) -> DataFrame:
    """Dealer trades of at least 100,000 par for a bound list of bonds, by bond."""
    trades = load_trades(spark, root, ("cusip", "trade_type_indicator", "par_traded", "dollar_price"))
    trades.createOrReplaceTempView("bond_trades_kept")
    ranked = most_traded(trades, 5).filter(F.col("rank").between(2, 5)).select("cusip").collect()
    ids = ["7Q4M2RAK3"] + [r["cusip"] for r in ranked]
    return run_sql(spark, DEALER_PAR_SQL, {"ids": ids, "min_par": 100000})


def extreme_trades(trades: DataFrame, metric: str, key: Sequence[str]) -> DataFrame:
    """The rows with the largest and smallest ``metric``; ties to the smallest key."""
    t = trades.filter(F.col(metric).isNotNull())
    hi = t.orderBy(F.col(metric).desc(), *key).limit(1).withColumn("which", F.lit("max"))
    lo = t.orderBy(F.col(metric).asc(), *key).limit(1).withColumn("which", F.lit("min"))
    return hi.unionByName(lo)


def bond_extreme_trades(spark: SparkSession, root: str) -> DataFrame:
    """Highest- and lowest-priced trade versions."""
    ex = extreme_trades(load_trades(spark, root, ("cusip", "trade_date", "dollar_price")), "dollar_price", list(TRADE_KEY))
    return ex.select("which", "rtrs_control_number", "version_number", "cusip", "trade_date", "dollar_price")


def similar_series(series: DataFrame, target: str, n: int = 10, min_overlap: float = 0.25,
                   min_periods: int = 100) -> DataFrame:
    """The ``n`` securities whose series correlate most with ``target``'s, plus the target itself.

    The target's series has at most one row per calendar date, so broadcasting it is bounded
    by the date range, not by the data volume. Candidates need at least
    ``max(floor(target days * min_overlap), min_periods)`` shared dates.
    """
    tgt = series.filter(F.col("cusip") == target).select("trade_date", F.col("price").alias("y"))
    threshold = F.greatest(F.floor(tgt.agg(F.count(F.lit(1))).scalar() * min_overlap), F.lit(min_periods))
    cand = series.filter(F.col("cusip") != target).select("cusip", "trade_date", F.col("price").alias("x"))
    joined = cand.join(F.broadcast(tgt), "trade_date")
    corr = cand.select("cusip").distinct().join(stats.correlation_by(joined, ["cusip"], "x", "y", 1), "cusip", "left")
    corr = corr.withColumn("similarity", F.when(F.col("n") >= threshold, F.col("correlation")))
    top = corr.orderBy(F.col("similarity").desc_nulls_last(), F.col("cusip")).limit(n).select("cusip", "similarity")
    me = series.sparkSession.createDataFrame([(target, 1.0)], "cusip string, similarity double")
    return top.unionByName(me)


def bond_similar_series(spark: SparkSession, root: str) -> DataFrame:
    """The ten bonds whose daily dealer prices track bond 7Q4M2RAK3 most closely, with details."""
    trades = load_trades(spark, root, ACTIVITY_COLUMNS)
    top = similar_series(dealer_price_series(trades), "7Q4M2RAK3", 10, 0.25, 100)
    details = trades.join(F.broadcast(top.select("cusip")), "cusip", "left_semi").groupBy("cusip").agg(
        F.min("security_description").alias("security_description"),
        F.min("maturity_date").alias("maturity_date"),
        F.min("coupon").alias("coupon"),
    )
    return top.join(details, "cusip", "left").select("cusip", "similarity", "security_description", "maturity_date", "coupon")


# ---------------------------------------------------------------------------------------------
# Version merge
# ---------------------------------------------------------------------------------------------

def merge_versions(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: existing rows win for keys present in both; keys only in ``batch`` are added."""
    return existing.unionByName(batch.join(existing.select(*keys), list(keys), "left_anti"))


def merge_into_partitions(batch: DataFrame, table_root: str, keys: Sequence[str], partition_by: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into a partitioned table, rewriting only the partitions the new rows touch.

    Existing rows of a touched partition are carried over; the manifest swap makes the
    merge all-or-nothing. Merging the same batch twice adds nothing the second time.
    """
    spark = batch.sparkSession
    current = versioned.read_current(spark, table_root)
    added = batch.join(current.select(*keys), list(keys), "left_anti").checkpoint(eager=True)
    if added.isEmpty():
        return current
    touched = added.select(*partition_by).distinct()
    rewritten = current.join(F.broadcast(touched), list(partition_by), "left_semi").unionByName(added)
    versioned.replace_partitions(rewritten.checkpoint(eager=True), table_root, partition_by)
    return versioned.read_current(spark, table_root)


def bond_version_merge(spark: SparkSession, root: str) -> DataFrame:
    """Split accepted rows into an existing table and a late batch, then merge the batch in."""
    accepted = accepted_rows(read_with_position(spark, root, "bond_trades"))
    accepted = accepted.withColumn("_published", parse_date("rtrs_publish_date", DATE_FORMATS))
    is_existing = ~F.col("source_file").contains(".1.") & (F.col("_published") < F.lit("2024-01-01").cast("date"))
    cols = ["rtrs_control_number", "version_number", "source_file", "dollar_price", "year"]
    order = ["source_file", "_file", "_pos"]
    existing = dedup_keep_first(accepted.filter(F.coalesce(is_existing, F.lit(False))), TRADE_KEY, order).select(*cols)
    batch = dedup_keep_first(accepted.filter(~F.coalesce(is_existing, F.lit(False))), TRADE_KEY, order).select(*cols)
    table_root = new_run_dir(spark, "bond_merge")
    versioned.write_table(existing, table_root, "overwrite", partition_by=["year"])
    merged = merge_into_partitions(batch, table_root, TRADE_KEY, ["year"])
    return merged.select(*cols)
