"""Playoff games: finals series, scoring timelines, lead time and exact rolling-window shares.

A game's timeline is its scoring events: elapsed seconds and home/away points. The home
margin ``M(t)`` is the sum of home minus away points over events at or before ``t``; it is
a step function, so every measure here is computed exactly from its breakpoints rather
than by sampling. Times are handled in whole hundredths of a second (``cs``), which is
the clock's resolution, so breakpoints compare exactly.

Every window is partitioned by game (or game and window length), and a game has a bounded
number of plays. Where a step makes a row of each event for every window length, these are
shuffled anew, so that the number of tasks follows from them and not from the few events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.numeric import to_long
from civicflow.functions.temporal import clock_elapsed_seconds
from civicflow.session import new_run_dir
from civicflow.sinks import versioned
from civicflow.tables import read_table

REGULATION_S = 2880
WINDOW_S = 240
SWEEP_MINUTES = (1, 2, 3, 4, 6, 8, 12)
GRID_STEPS_S = (30, 10, 5, 1)
CENTER_STEP_S = 10
PROBE_STEP_S = 60
# Playoff round by characters 6-8 of the game id.
ROUNDS = {"001": "R1", "002": "ConfSemis", "003": "ConfFinals", "004": "Finals"}


def cs(c: Column) -> Column:
    """Seconds (double, hundredth resolution) to whole hundredths."""
    return F.round(c * 100).cast("long")


# ---------------------------------------------------------------------------------------------
# Finals series
# ---------------------------------------------------------------------------------------------

def final_series_games(log: DataFrame) -> DataFrame:
    """One row per finals game of each (league, season): champion, opponent, home side, result.

    A game's rows are its two teams, so games are gathered first; the last game of the season
    then names the finalists for all others in one window.
    """
    season = ["league", "season_id"]
    team = F.struct("team_id", "team_abbreviation", "matchup", "wl")
    played = log.groupBy(
        F.substring("game_id", 1, 2).alias("league"), "season_id", "game_id", F.to_date("game_date").alias("game_date"),
    ).agg(F.collect_list(team).alias("teams"))
    last = F.max_by("teams", F.struct("game_date", "game_id")).over(Window.partitionBy(*season))
    won = played.withColumns({
        "_winner": F.get(F.filter(last, lambda t: t["wl"] == "W"), F.lit(0))["team_id"],
        "_loser": F.get(F.filter(last, lambda t: t["wl"] != "W"), F.lit(0))["team_id"],
    })
    sides = won.withColumns({
        "_champion": F.get(F.filter("teams", lambda t: t["team_id"] == F.col("_winner")), F.lit(0)),
        "_opponent": F.get(F.filter("teams", lambda t: t["team_id"] == F.col("_loser")), F.lit(0)),
    }).filter(F.col("_champion").isNotNull() & F.col("_opponent").isNotNull())
    return sides.select(
        *season, "game_id", "game_date",
        F.col("_champion.team_abbreviation").alias("champion"), F.col("_opponent.team_abbreviation").alias("opponent"),
        F.col("_champion.matchup").contains("vs.").alias("champion_is_home"),
        (F.col("_champion.wl") == "W").alias("champion_won"))


def final_series(spark: SparkSession, root: str) -> DataFrame:
    """Finals games of every season and league, with the champion and home side."""
    return final_series_games(read_table(spark, root, "game_log"))


# ---------------------------------------------------------------------------------------------
# Timelines
# ---------------------------------------------------------------------------------------------

def scoring_events(plays: DataFrame) -> DataFrame:
    """Scoring events per game with elapsed time, points, running score and margin.

    Scores that are not numbers are missing, and so is a row where both are 0; missing
    values carry the last earlier value (0 before any). Points are increases over the
    previous row, negatives as 0. Rows with an unreadable clock are dropped after their
    points are computed; game length is the largest elapsed time.
    """
    w = Window.partitionBy("game_id").orderBy("action_number")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    home, away = to_long("score_home"), to_long("score_away")
    both_zero = (home == 0) & (away == 0)
    s = plays.select(
        "game_id", "action_number",
        clock_elapsed_seconds("period", "clock").alias("elapsed"),
        F.when(~F.coalesce(both_zero, F.lit(False)), home).alias("_h"),
        F.when(~F.coalesce(both_zero, F.lit(False)), away).alias("_a"),
    )
    s = s.withColumn("home_score", F.coalesce(F.last("_h", ignorenulls=True).over(upto), F.lit(0)).cast("int"))
    s = s.withColumn("away_score", F.coalesce(F.last("_a", ignorenulls=True).over(upto), F.lit(0)).cast("int"))
    s = s.withColumn("home_points", F.greatest(F.col("home_score") - F.lag("home_score", 1, 0).over(w), F.lit(0)).cast("int"))
    s = s.withColumn("away_points", F.greatest(F.col("away_score") - F.lag("away_score", 1, 0).over(w), F.lit(0)).cast("int"))
    s = s.filter(F.col("elapsed").isNotNull())
    s = s.withColumn("game_length", F.max("elapsed").over(Window.partitionBy("game_id")))
    scoring = s.filter((F.col("home_points") > 0) | (F.col("away_points") > 0))
    return scoring.select(
        "game_id", "action_number", "elapsed", "home_points", "away_points", "home_score", "away_score",
        (F.col("home_score") - F.col("away_score")).alias("margin"), "game_length")


def events_of(spark: SparkSession, root: str) -> DataFrame:
    """Scoring events of the landed play-by-play rows."""
    return scoring_events(read_table(spark, root, "game_plays"))


def write_game_tables(plays: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the scoring events and, from them, two tables for every game and window length.

    ``lead_times`` has the seconds the home team led, trailed and was tied in each game,
    ``window_shares`` the rolling-window shares by window length and playoff round.
    """
    spark = plays.sparkSession
    versioned.write_table(scoring_events(plays), f"{target}/scoring_events")
    events = versioned.read_current(spark, f"{target}/scoring_events")
    versioned.write_table(time_in_state(events), f"{target}/lead_times")
    versioned.write_table(window_shares(events), f"{target}/window_shares")
    return {name: versioned.read_current(spark, f"{target}/{name}")
            for name in ("scoring_events", "lead_times", "window_shares")}


def game_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Write the game tables and return the scoring events."""
    return write_game_tables(read_table(spark, root, "game_plays"), new_run_dir(spark, "games"))["scoring_events"]


def margin_steps(events: DataFrame) -> DataFrame:
    """``M(t)`` as steps: ``(game_id, t_cs, m)`` holds from ``t_cs`` to the next step."""
    per_t = events.groupBy("game_id", cs(F.col("elapsed")).alias("t_cs")).agg(
        F.sum(F.col("home_points") - F.col("away_points")).alias("_d"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("game_id").orderBy("t_cs").rowsBetween(Window.unboundedPreceding, 0)
    return per_t.select("game_id", "t_cs", F.sum("_d").over(w).alias("m"), F.sum("_n").over(w).alias("events"))


def held_margins(events: DataFrame) -> DataFrame:
    """Events with the home margin ``m`` from their time on and for how long it is ``held``.

    Of events at one time all have the margin after the last of them, and only one holds it.
    """
    w = Window.partitionBy("game_id").orderBy("t_cs")
    timed = events.withColumn("t_cs", cs(F.col("elapsed")))
    return timed.withColumns({
        "m": F.sum(F.col("home_points") - F.col("away_points")).over(w.rangeBetween(Window.unboundedPreceding, 0)),
        "held": F.coalesce(F.lead("t_cs").over(w), cs(F.col("game_length"))) - F.col("t_cs"),
    })


def state_seconds(m: Column) -> list[Column]:
    """Aggregates over held margins: seconds with ``m`` above, below and at 0.

    The margin is 0 before a game's first event.
    """
    held = lambda state: F.sum(F.when(state, F.col("held")).otherwise(0))
    return [(held(m > 0) / 100).alias("lead_s"), (held(m < 0) / 100).alias("trail_s"),
            ((held(m == 0) + F.min("t_cs")) / 100).alias("tie_s")]


def time_in_state(events: DataFrame) -> DataFrame:
    """Seconds that the home team led, trailed and was tied, per game."""
    return held_margins(events).filter("game_length > 0").groupBy("game_id").agg(*state_seconds(F.col("m")))


def lead_split(finals: DataFrame, events: DataFrame) -> DataFrame:
    """Champion lead, trail and tie seconds and final score for each finals game."""
    rows = held_margins(events.join(finals.select("game_id", "champion_is_home"), "game_id")).filter("game_length > 0")
    home = F.col("champion_is_home")
    out = rows.groupBy("game_id", "champion_is_home").agg(
        F.max("game_length").alias("game_length"),
        *state_seconds(F.when(home, F.col("m")).otherwise(-F.col("m"))),
        F.max(F.struct("elapsed", "action_number", "home_score", "away_score")).alias("l"),
    )
    return out.select(
        "game_id", "game_length", "lead_s", "trail_s", "tie_s",
        F.when(home, F.col("l.home_score")).otherwise(F.col("l.away_score")).cast("int").alias("champion_points"),
        F.when(home, F.col("l.away_score")).otherwise(F.col("l.home_score")).cast("int").alias("opponent_points"),
    )


def lead_time_split(spark: SparkSession, root: str) -> DataFrame:
    """Seconds the champion led, trailed and was tied in each finals game."""
    return lead_split(final_series(spark, root), events_of(spark, root))


def series_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per finals series: record, overtime games and pooled shares of time leading, trailing, tied."""
    games = final_series(spark, root).join(lead_time_split(spark, root), "game_id")
    g = games.groupBy("league", "season_id").agg(
        F.first("champion").alias("champion"),
        F.count(F.lit(1)).alias("games"),
        F.count_if("champion_won").alias("wins"),
        F.count_if(~F.col("champion_won")).alias("losses"),
        F.count_if(F.col("game_length") > REGULATION_S).alias("overtime_games"),
        F.sum("lead_s").alias("_lead"), F.sum("trail_s").alias("_trail"), F.sum("tie_s").alias("_tie"),
        F.sum("game_length").alias("_len"),
    )
    return g.select("league", "season_id", "champion", "games", "wins", "losses", "overtime_games",
                    (100 * F.col("_lead") / F.col("_len")).alias("lead_pct"),
                    (100 * F.col("_trail") / F.col("_len")).alias("trail_pct"),
                    (100 * F.col("_tie") / F.col("_len")).alias("tie_pct"))


def lead_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The finals games with the largest and smallest share of time led by the champion."""
    share = F.col("lead_s") / F.col("game_length")
    ends = lead_time_split(spark, root).agg(
        F.min(F.struct((-share).alias("order"), "game_id", share.alias("lead_share"))).alias("max"),
        F.min(F.struct(share.alias("order"), "game_id", share.alias("lead_share"))).alias("min"),
    )
    rows = ends.select(F.inline(F.array(*(
        F.struct(F.lit(which).alias("which"), F.col(f"{which}.game_id").alias("game_id"),
                 F.col(f"{which}.lead_share").alias("lead_share")) for which in ("max", "min")))))
    return rows.filter(F.col("game_id").isNotNull())


# ---------------------------------------------------------------------------------------------
# Rolling windows
# ---------------------------------------------------------------------------------------------

def rolling_sign_measure(events: DataFrame, lengths: DataFrame, window_cs: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Exact measure of window starts with positive, zero and negative net home scoring.

    A window starting at ``a`` counts the events in ``(a, a + L]``. An event at ``t`` with
    net points ``d`` is inside exactly when ``t - L <= a < t``, so it adds ``d`` at position
    ``t - L`` and removes it at ``t``. Positions are clamped to ``[0, T - L]``, the net is a
    running sum over sorted positions, and each value holds until the next position (of marks at
    one position, the last one holds it). Games with ``T <= L`` have no starts. ``window_cs`` may be a column, to run many lengths in one
    job (``keys`` then names the length column).
    """
    keys = list(keys)
    base = lengths.select("game_id", *keys, cs(F.col("game_length")).alias("_T"), window_cs.alias("_L"))
    base = base.filter(F.col("_T") > F.col("_L")).withColumn("_S", F.col("_T") - F.col("_L"))
    ev = events.select("game_id", cs(F.col("elapsed")).alias("_at"), (F.col("home_points") - F.col("away_points")).alias("d"))
    ev = ev.join(base, "game_id")
    marks = ev.select("game_id", *keys, "_S", F.explode(F.array(
        F.struct((F.col("_at") - F.col("_L")).alias("p"), F.col("d").alias("d")),
        F.struct(F.col("_at").alias("p"), (-F.col("d")).alias("d")),
    )).alias("m")).select("game_id", *keys, "_S", F.least(F.greatest(F.col("m.p"), F.lit(0)), F.col("_S")).alias("p"), "m.d")
    ends = base.select("game_id", *keys, "_S", F.explode(F.array(F.lit(0).cast("long"), F.col("_S"))).alias("p"),
                       F.lit(0).cast("long").alias("d"))
    pts = marks.unionByName(ends).repartition("game_id", *keys)
    w = Window.partitionBy("game_id", *keys).orderBy("p")
    pts = pts.withColumn("net", F.sum("d").over(w.rangeBetween(Window.unboundedPreceding, 0)))
    pts = pts.withColumn("_len", F.coalesce(F.lead("p").over(w), F.col("_S")) - F.col("p"))
    g = pts.groupBy("game_id", *keys).agg(
        (F.first("_S") / 100).alias("starts"),
        (F.sum(F.when(F.col("net") > 0, F.col("_len")).otherwise(0)) / 100).alias("win_s"),
        (F.sum(F.when(F.col("net") == 0, F.col("_len")).otherwise(0)) / 100).alias("tie_s"),
        (F.sum(F.when(F.col("net") < 0, F.col("_len")).otherwise(0)) / 100).alias("loss_s"),
    )
    return g


def rolling_sign_share(spark: SparkSession, root: str) -> DataFrame:
    """Exact win, tie and loss measure of 4-minute window starts in every game."""
    events = events_of(spark, root)
    lengths = events.select("game_id", "game_length").distinct()
    return rolling_sign_measure(events, lengths, F.lit(WINDOW_S * 100).cast("long")).select(
        "game_id", "starts", "win_s", "tie_s", "loss_s")


def round_of(game_id: Column) -> Column:
    code = F.substring(game_id, 6, 3)
    lookup = F.create_map(*[F.lit(x) for kv in ROUNDS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), code)


def window_shares(events: DataFrame, minutes: Sequence[int] = SWEEP_MINUTES) -> DataFrame:
    """Pooled rolling-window percentages for several lengths, overall and by playoff round."""
    lengths = events.select("game_id", "game_length").distinct().withColumn(
        "window_min", F.explode(F.array(*[F.lit(m) for m in minutes])))
    per_game = rolling_sign_measure(events, lengths, (F.col("window_min") * 6000).cast("long"), ["window_min"])
    per_game = per_game.withColumn("round", round_of(F.col("game_id")))
    def pooled(df: DataFrame, label: Column) -> DataFrame:
        g = df.groupBy(label.alias("round"), "window_min").agg(
            F.count(F.lit(1)).alias("games"), F.sum("starts").alias("_s"), F.sum("win_s").alias("_w"),
            F.sum("tie_s").alias("_t"), F.sum("loss_s").alias("_l"))
        return g.select("round", F.col("window_min").cast("int").alias("window_min"), "games",
                        (100 * F.col("_w") / F.col("_s")).alias("win_pct"), (100 * F.col("_t") / F.col("_s")).alias("tie_pct"),
                        (100 * F.col("_l") / F.col("_s")).alias("loss_pct"))
    return pooled(per_game, F.col("round")).unionByName(pooled(per_game, F.lit("All")))


def rolling_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-window percentages of all games, by window length and playoff round."""
    return window_shares(events_of(spark, root))


def margin_at(steps: DataFrame, probes: DataFrame) -> DataFrame:
    """For probes ``(game_id, t_cs, ...)``, ``M`` and the event count at or before ``t_cs``.

    Steps and probes are unioned per game and ordered by time with steps first, so a step
    exactly at a probe counts; the last step value carries forward (an as-of join).
    """
    extra = [c for c in probes.columns if c not in ("game_id", "t_cs")]
    s = steps.select("game_id", "t_cs", "m", "events", F.lit(0).alias("_probe"), *[F.lit(None).alias(c) for c in extra])
    p = probes.select("game_id", "t_cs", F.lit(None).cast("long").alias("m"), F.lit(None).cast("long").alias("events"),
                      F.lit(1).alias("_probe"), *extra)
    w = Window.partitionBy("game_id").orderBy("t_cs", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    u = s.unionByName(p, allowMissingColumns=True)
    u = u.withColumn("_m", F.last("m", ignorenulls=True).over(w)).withColumn("_e", F.last("events", ignorenulls=True).over(w))
    return u.filter(F.col("_probe") == 1).select(
        "game_id", "t_cs", *extra, F.coalesce("_m", F.lit(0)).alias("margin"), F.coalesce("_e", F.lit(0)).alias("events_before"))


def margin_as_of(spark: SparkSession, root: str, step_s: int = PROBE_STEP_S) -> DataFrame:
    """Home margin at every whole minute of every game, as of the latest event at or before it."""
    plays = read_table(spark, root, "game_plays")
    events = scoring_events(plays)
    lengths = events.select("game_id", "game_length").distinct()
    probes = lengths.select("game_id", F.explode(F.sequence(F.lit(0), F.floor(F.col("game_length")).cast("int"),
                                                            F.lit(step_s))).alias("t"))
    probes = probes.withColumn("t_cs", F.col("t").cast("long") * 100)
    out = margin_at(margin_steps(events), probes)
    return out.select("game_id", F.col("t").cast("int").alias("t"), F.col("margin").cast("int").alias("margin"),
                      F.col("events_before").cast("long").alias("events_before"))


def grid_share(events: DataFrame, steps_s: Sequence[int] = GRID_STEPS_S, window_s: int = WINDOW_S) -> DataFrame:
    """Share of grid window starts (both ends included) with positive net home scoring, per grid step.

    The net of a window changes only where one of its ends meets an event. It is looked up at these
    starts alone, and holds for all grid starts up to the next of them.
    """
    window_cs = window_s * 100
    t_cs = cs(F.col("elapsed"))
    changes = events.filter(F.col("game_length") >= window_s).select(
        "game_id", (cs(F.col("game_length")) - window_cs).alias("last_cs"),
        F.explode(F.array(F.lit(0).cast("long"), t_cs, t_cs - window_cs)).alias("a_cs"))
    changes = changes.filter(F.col("a_cs").between(0, F.col("last_cs"))).distinct()
    following = F.lead("a_cs").over(Window.partitionBy("game_id").orderBy("a_cs"))
    starts = changes.select("game_id", "a_cs", F.coalesce(following, F.col("last_cs") + 1).alias("until_cs"))
    probes = starts.select("*", F.explode(F.array(F.lit(-1), F.lit(1))).alias("side"))
    probes = probes.withColumn("t_cs", F.when(F.col("side") == 1, F.col("a_cs") + window_cs).otherwise(F.col("a_cs")))
    net = margin_at(margin_steps(events), probes).groupBy("game_id", "a_cs", "until_cs").agg(
        F.sum(F.col("side") * F.col("margin")).alias("net"))
    before = lambda t: F.ceil(F.col(t) / (F.col("step_s") * 100))
    held = net.select("*", F.explode(F.array(*[F.lit(s) for s in steps_s])).alias("step_s")).withColumn(
        "held", before("until_cs") - before("a_cs"))
    g = held.groupBy("step_s").agg(
        F.sum("held").alias("positions"), F.sum(F.when(F.col("net") > 0, F.col("held")).otherwise(0)).alias("_win"))
    return g.select(F.col("step_s").cast("int").alias("step_s"), "positions", (100 * F.col("_win") / F.col("positions")).alias("win_pct"))


def rolling_grid_share(spark: SparkSession, root: str, steps_s: Sequence[int] = GRID_STEPS_S,
                       window_s: int = WINDOW_S) -> DataFrame:
    """Share of grid window starts of all games with positive net home scoring."""
    return grid_share(events_of(spark, root), steps_s, window_s)


def centered_profile(spark: SparkSession, root: str, window_s: int = WINDOW_S, step_s: int = CENTER_STEP_S,
                     horizon_s: int = REGULATION_S) -> DataFrame:
    """Mean net home scoring in a window centred on each grid time, over games long enough."""
    h = window_s // 2
    events = events_of(spark, root)
    lengths = events.select("game_id", "game_length").distinct()
    centers = spark.range(h, horizon_s - h + 1, step_s).select(F.col("id").alias("c"))
    # each game covers the centres whose window ends inside it: one sequence per game, no join
    last_c = F.least(F.lit(horizon_s - h), F.col("game_length") - h)
    first_index, last_index = F.lit(0), F.floor((last_c - h) / step_s).cast("long")
    pairs = lengths.filter(F.col("game_length") >= 2 * h).select(
        "game_id", F.explode(F.sequence(first_index, last_index)).alias("_k")).select(
        "game_id", (F.col("_k") * step_s + h).alias("c"))
    probes = pairs.select("game_id", "c", F.explode(F.array(F.lit(-1), F.lit(1))).alias("side"))
    probes = probes.withColumn("t_cs", (F.col("c") + F.col("side") * h) * 100)
    m = margin_at(margin_steps(events), probes)
    games = F.count_if(F.col("side") == 1)
    per_c = m.groupBy("c").agg(games.alias("games"), (F.sum(F.col("side") * F.col("margin")) / games).alias("avg_net"))
    return centers.join(per_c, "c", "left").select(
        F.col("c").cast("double").alias("center_s"), F.coalesce("games", F.lit(0)).cast("long").alias("games"),
        F.coalesce("avg_net", F.lit(0.0)).alias("avg_net"))
