"""Bond trade jobs against their reference SQL, plus hand-checked cases for the operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.plans import bonds, bonds_sql

ORACLE_CASES = [
    (bonds.bond_trade_load, bonds_sql.BOND_TRADE_LOAD_SQL),
    (bonds.bond_activity_stats, bonds_sql.BOND_ACTIVITY_STATS_SQL),
    (bonds.bond_active_universe, bonds_sql.BOND_ACTIVE_UNIVERSE_SQL),
    (bonds.bond_daily_history, bonds_sql.BOND_DAILY_HISTORY_SQL),
    (bonds.bond_price_panel, bonds_sql.BOND_PRICE_PANEL_SQL),
    (bonds.bond_baseline_errors, bonds_sql.BOND_BASELINE_ERRORS_SQL),
    (bonds.bond_yield_curve, bonds_sql.BOND_YIELD_CURVE_SQL),
    (bonds.bond_pairwise_correlation, bonds_sql.BOND_PAIRWISE_CORRELATION_SQL),
    (bonds.bond_security_lookup, bonds_sql.BOND_SECURITY_LOOKUP_SQL),
    (bonds.bond_price_describe, bonds_sql.BOND_PRICE_DESCRIBE_SQL),
    (bonds.bond_trade_count_histogram, bonds_sql.BOND_TRADE_COUNT_HISTOGRAM_SQL),
    (bonds.bond_sql_query, bonds_sql.BOND_SQL_QUERY_SQL),
    (bonds.bond_extreme_trades, bonds_sql.BOND_EXTREME_TRADES_SQL),
    (bonds.bond_similar_series, bonds_sql.BOND_SIMILAR_SERIES_SQL),
    (bonds.bond_version_merge, bonds_sql.BOND_VERSION_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, duck, same_rows, job, sql):
    got = job(spark, sf001)
    want = duck(sf001).execute(sql).fetchall()
    same_rows(got, want)


@pytest.mark.parametrize("job,sql", ORACLE_CASES[:4], ids=[j.__name__ for j, _ in ORACLE_CASES[:4]])
def test_odd_rows_match_reference_sql(spark, odd, duck, same_rows, job, sql):
    same_rows(job(spark, odd), duck(odd).execute(sql).fetchall())


def _trades(spark, rows):
    schema = ("rtrs_control_number string, version_number string, cusip string, trade_type_indicator string, "
              "trade_date string, time_of_trade string, dollar_price double, yield double, source_file string")
    return spark.createDataFrame(rows, schema)


def test_keep_first_prefers_earliest_file_and_rejects_blank_keys(spark):
    raw = _trades(spark, [
        ("1", "1", "A", "D", "2024/01/02", "10:00:00", 100.0, None, "b.gz"),
        ("1", "1", "A", "D", "2024/01/02", "10:00:00", 101.0, None, "a.gz"),
        ("1", "2", "A", "D", "2024-01-02", "10:00:00.5", 102.0, None, "b.gz"),
        ("  ", "1", "A", "D", "2024/01/02", "10:00:00", 1.0, None, "a.gz"),
        ("3", "1", "A", "D", "0000/00/00", "10:00:00", 1.0, None, "a.gz"),
        ("4", "1", "A", "D", "2021/13/01", "bad", 1.0, None, "a.gz"),
    ])
    got = {(r.rtrs_control_number, r.version_number): r for r in bonds.kept_trades(raw).collect()}
    assert set(got) == {("1", "1"), ("1", "2"), ("4", "1")}
    assert got[("1", "1")].dollar_price == 101.0
    assert got[("1", "2")].time_of_trade == 36000 * 1_000_000 + 500_000
    assert got[("4", "1")].trade_date is None and got[("4", "1")].year == 2021
    assert got[("4", "1")].time_of_trade is None


def test_activity_stats_span_and_fraction(spark):
    raw = _trades(spark, [
        (str(i), "1", "A", "D", d, "10:00:00", 100.0, None, "f")
        for i, d in enumerate(["2024/01/01", "2024/01/01", "2024/01/02", "2024/01/05"])
    ])
    r = bonds.activity_stats(bonds.kept_trades(raw)).first()
    assert (r.num_trades, r.num_dates_traded, r.days_available) == (4, 3, 5)
    assert r.fraction_days_traded == pytest.approx(0.6)
    assert r.null_yield_pct == 1.0


def test_baseline_errors_hand_case(spark):
    rows = [("0", "1", "A", "D", "2024/01/01", "15:00:00", 99.0, None, "f")]
    rows += [(str(i), "1", "A", "D", "2024/01/02", f"1{i}:00:00", p, None, "f") for i, p in [(1, 100.0), (2, 102.0), (3, 104.0)]]
    out = bonds.baseline_errors(bonds.kept_trades(_trades(spark, rows)), 3).first()
    assert out.price_mae_first == pytest.approx(2.0)
    assert out.price_mae_best == pytest.approx(4 / 3)
    assert out.price_mae_last == pytest.approx(1.0)
    assert out.yield_mae_first is None


def test_yield_curve_counts_calendar_years(spark):
    raw = _trades(spark, [("1", "1", "A", "D", "2024/12/31", "10:00:00", 100.0, 3.0, "f")])
    kept = bonds.kept_trades(raw).withColumn("maturity_date", F.lit(dt.date(2025, 1, 1)))
    r = bonds.yield_curve(kept, "2024-12-31").first()
    assert r.years_to_maturity == 1 and r.num_trades == 1


def test_median_rank_error_within_tolerance(spark, sf001):
    approx = bonds.bond_median_yield_approx(spark, sf001).collect()
    kept = bonds.load_trades(spark, sf001).filter(F.col("yield").isNotNull() & F.col("trade_date").isNotNull())
    exact = {}
    for r in kept.select("trade_type_indicator", F.year("trade_date").alias("y"), "yield").collect():
        exact.setdefault((r[0], r[1]), []).append(r[2])
    assert len(approx) == len(exact)
    for r in approx:
        values = sorted(exact[(r.trade_type_indicator, r.year)])
        n = len(values)
        assert r.n == n
        target = (n + 1) // 2
        ranks = [i + 1 for i, v in enumerate(values) if v == r.approx_median]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_load_takes_unreadable_dates_as_null_but_few_unreadable_numbers(spark, tmp_path):
    # trades made up for the test
    def trades(price, day):
        return _trades(spark, [(str(i), "1", "A", "D", day, "10:00:00", 100.0, None, "a.gz") for i in range(3)]).withColumn(
            "dollar_price", F.lit(price))
    loaded = bonds.load_trade_table(trades("100.5", "2024/13/01"), str(tmp_path / "dates"), max_bad=2)
    assert [(r.trade_date, r.dollar_price, r.year) for r in loaded.collect()] == [(None, 100.5, 2024)] * 3
    with pytest.raises(RuntimeError, match="3 malformed rows"):
        bonds.load_trade_table(trades("N/A", "2024/01/02"), str(tmp_path / "numbers"), max_bad=2)
    loaded = bonds.load_trade_table(trades("N/A", "2024/01/02"), str(tmp_path / "numbers"), max_bad=3)
    assert [r.dollar_price for r in loaded.collect()] == [None] * 3
