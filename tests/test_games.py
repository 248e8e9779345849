"""Game jobs against reference SQL, hand cases, and exact rolling shares against brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from civicflow.functions.temporal import clock_elapsed_seconds
from civicflow.plans import games, games_sql
from civicflow.tables import read_table

ORACLE_CASES = [
    (games.game_timelines, games_sql.GAME_TIMELINES_SQL),
    (games.final_series, games_sql.FINAL_SERIES_SQL),
    (games.lead_time_split, games_sql.LEAD_TIME_SPLIT_SQL),
    (games.series_shares, games_sql.SERIES_SHARES_SQL),
    (games.lead_extremes, games_sql.LEAD_EXTREMES_SQL),
    (games.margin_as_of, games_sql.MARGIN_AS_OF_SQL),
    (games.centered_profile, games_sql.CENTERED_PROFILE_SQL),
    (games.rolling_grid_share, games_sql.ROLLING_GRID_SHARE_SQL),
    (games.rolling_sign_share, games_sql.ROLLING_SIGN_SHARE_SQL),
    (games.rolling_sweep, games_sql.ROLLING_SWEEP_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, duck, same_rows, job, sql):
    same_rows(job(spark, sf001), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", ORACLE_CASES[:6], ids=[j.__name__ for j, _ in ORACLE_CASES[:6]])
def test_odd_rows_match_reference_sql(spark, odd, duck, same_rows, job, sql):
    same_rows(job(spark, odd), duck(odd).execute(sql).fetchall())


def test_clock_to_elapsed(spark):
    df = spark.createDataFrame([(1, "PT07M36.00S"), (5, "PT04M00.00S"), (2, "7:36")], "p int, c string")
    got = [r[0] for r in df.select(clock_elapsed_seconds("p", "c")).collect()]
    assert got == [264.0, 2940.0, None]


def _events(spark, rows, length):
    return spark.createDataFrame([("g", t, h, a, length) for t, h, a in rows],
                                 "game_id string, elapsed double, home_points int, away_points int, game_length double")


def test_time_in_state_hand_case(spark):
    ev = _events(spark, [(10.0, 2, 0), (30.0, 0, 3), (60.0, 1, 0)], 100.0)
    r = games.time_in_state(ev).first()
    assert (r.lead_s, r.trail_s, r.tie_s) == (20.0, 30.0, 50.0)


def test_game_tables_are_written(spark, sf0001, tmp_path):
    out = games.write_game_tables(read_table(spark, sf0001, "game_plays"), str(tmp_path))
    lengths = {r.game_id: r.game_length for r in out["scoring_events"].collect()}
    times = {r.game_id: r.lead_s + r.trail_s + r.tie_s for r in out["lead_times"].collect()}
    assert times == pytest.approx(lengths)
    shares = out["window_shares"].collect()
    assert {r.window_min for r in shares if r["round"] == "All"} == set(games.SWEEP_MINUTES)


def test_finals_read_each_table_few_times(spark, sf0001):
    for job in (games.lead_time_split, games.lead_extremes, games.series_shares):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") <= 3


def test_rolling_sign_hand_case(spark):
    ev = _events(spark, [(10.0, 2, 0), (30.0, 0, 3), (60.0, 1, 0)], 100.0)
    lengths = ev.select("game_id", "game_length").distinct()
    r = games.rolling_sign_measure(ev, lengths, F.lit(2000).cast("long")).first()
    assert (r.starts, r.win_s, r.tie_s, r.loss_s) == (80.0, 30.0, 30.0, 20.0)


def _brute_force(events, T, L):
    """Exact measure by evaluating the net on every elementary interval between breakpoints."""
    cuts = sorted({0, T - L} | {min(max(t - L, 0), T - L) for t, _ in events} | {min(max(t, 0), T - L) for t, _ in events})
    out = [0, 0, 0]
    for lo, hi in zip(cuts, cuts[1:]):
        a = (lo + hi) / 2
        net = sum(d for t, d in events if a < t <= a + L)
        out[0 if net > 0 else 1 if net == 0 else 2] += hi - lo
    return out


def test_rolling_sign_matches_brute_force_on_random_games(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for g in range(30):
        T = rng.choice([2880, 3180, 1000, 200])
        ev = sorted({(rng.randint(0, T * 100) / 100, rng.choice([-3, -2, -1, 1, 2, 3])) for _ in range(rng.randint(0, 40))})
        for t, d in ev:
            rows.append((f"g{g}", t, max(d, 0), max(-d, 0), float(T)))
        if T > 240:
            expected[f"g{g}"] = [x / 1 for x in _brute_force([(t * 100, d) for t, d in ev], T * 100, 24000)]
        if not ev:
            rows.append((f"g{g}", 0.0, 0, 0, float(T)))
    df = spark.createDataFrame(rows, "game_id string, elapsed double, home_points int, away_points int, game_length double")
    lengths = df.select("game_id", "game_length").distinct()
    got = {r.game_id: r for r in games.rolling_sign_measure(df, lengths, F.lit(24000).cast("long")).collect()}
    assert set(got) == set(expected)
    for g, (w, t, lo) in expected.items():
        r = got[g]
        assert r.win_s == pytest.approx(w / 100) and r.tie_s == pytest.approx(t / 100) and r.loss_s == pytest.approx(lo / 100)
        assert r.win_s + r.tie_s + r.loss_s == pytest.approx(r.starts)


def test_window_marks_are_not_gathered_by_position(spark):
    plan = games.window_shares(_events(spark, [(10.0, 2, 0)], 100.0))._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Aggregate \[([^]]*)\]", plan)
    assert keys and not [k for k in keys if re.search(r"\bp#", k)]


def test_grid_share_of_a_very_long_game(spark):
    ev = _events(spark, [(10.0, 2, 0), (300.0, 0, 3)], 1e9)
    got = {r.step_s: (r.positions, r.win_pct) for r in games.grid_share(ev, (1, 7)).collect()}
    # starts from 0 to 9 s see only the first event
    assert got == {1: (10**9 - 239, pytest.approx(1000 / (10**9 - 239))),
                   7: ((10**9 - 240) // 7 + 1, pytest.approx(200 / ((10**9 - 240) // 7 + 1)))}


def test_lead_split_law(spark, sf001):
    for r in games.lead_time_split(spark, sf001).collect():
        assert r.lead_s + r.trail_s + r.tie_s == pytest.approx(r.game_length)
