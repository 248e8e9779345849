"""Reference SQL (DuckDB dialect) for the playoff game queries."""

_NUM = "CASE WHEN regexp_matches(trim({c}), '^[+-]?\\d+(\\.0*)?$') THEN TRY_CAST(regexp_replace(trim({c}), '\\.0*$', '') AS BIGINT) END"
_CLOCK = r"^PT(\d+)M(\d+(\.\d{1,3})?)S$"
_REMAIN = (f"(CAST(regexp_extract(trim(clock), '{_CLOCK}', 1) AS DECIMAL(12,3)) * 60 "
           f"+ CAST(regexp_extract(trim(clock), '{_CLOCK}', 2) AS DECIMAL(12,3)))")
_ELAPSED = (f"CASE WHEN regexp_matches(trim(clock), '{_CLOCK}') AND period >= 1 THEN CAST("
            f"(CASE WHEN period <= 4 THEN (period - 1) * 720.0 ELSE 2880.0 + (period - 5) * 300.0 END) "
            f"+ (CASE WHEN period <= 4 THEN 720.0 ELSE 300.0 END) - {_REMAIN} AS DOUBLE) END")

TIMELINE_CTE = f"""
pl AS (
  SELECT game_id, action_number, {_ELAPSED} AS elapsed,
         {_NUM.format(c='score_home')} AS h0, {_NUM.format(c='score_away')} AS a0
  FROM game_plays
),
pm AS (
  SELECT *, CASE WHEN coalesce(h0 = 0 AND a0 = 0, false) THEN NULL ELSE h0 END AS h,
            CASE WHEN coalesce(h0 = 0 AND a0 = 0, false) THEN NULL ELSE a0 END AS a
  FROM pl
),
pf AS (
  SELECT *, coalesce(last_value(h IGNORE NULLS) OVER w, 0) AS home_score,
            coalesce(last_value(a IGNORE NULLS) OVER w, 0) AS away_score
  FROM pm WINDOW w AS (PARTITION BY game_id ORDER BY action_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pp AS (
  SELECT *, greatest(home_score - coalesce(lag(home_score) OVER w, 0), 0) AS home_points,
            greatest(away_score - coalesce(lag(away_score) OVER w, 0), 0) AS away_points
  FROM pf WINDOW w AS (PARTITION BY game_id ORDER BY action_number)
),
kept AS (SELECT *, max(elapsed) OVER (PARTITION BY game_id) AS game_length FROM pp WHERE elapsed IS NOT NULL),
events AS (
  SELECT game_id, action_number, elapsed, CAST(home_points AS INTEGER) AS home_points,
         CAST(away_points AS INTEGER) AS away_points, CAST(home_score AS INTEGER) AS home_score,
         CAST(away_score AS INTEGER) AS away_score, CAST(home_score - away_score AS INTEGER) AS margin, game_length
  FROM kept WHERE home_points > 0 OR away_points > 0
),
lengths AS (SELECT DISTINCT game_id, game_length FROM events)"""

GAME_TIMELINES_SQL = f"""
WITH {TIMELINE_CTE}
SELECT * FROM events
"""

FINALS_CTE = """
g AS (
  SELECT substr(game_id, 1, 2) AS league, season_id, game_id, CAST(game_date AS DATE) AS game_date, team_id,
         team_abbreviation, matchup, wl
  FROM game_log
),
last_game AS (
  SELECT league, season_id, arg_max(game_id, (game_date, game_id)) AS last_id FROM g GROUP BY 1, 2
),
finalists AS (
  SELECT g.league, g.season_id, g.team_id, g.wl = 'W' AS is_champion
  FROM g JOIN last_game l ON g.league = l.league AND g.season_id = l.season_id AND g.game_id = l.last_id
),
fg AS (
  SELECT g.*, f.is_champion FROM g JOIN finalists f USING (league, season_id, team_id)
),
finals_ids AS (SELECT league, season_id, game_id FROM fg GROUP BY 1, 2, 3 HAVING count(*) = 2),
finals AS (
  SELECT c.league, c.season_id, c.game_id, c.game_date, c.team_abbreviation AS champion,
         o.team_abbreviation AS opponent, contains(c.matchup, 'vs.') AS champion_is_home, c.wl = 'W' AS champion_won
  FROM fg c JOIN fg o ON c.game_id = o.game_id AND c.league = o.league AND c.season_id = o.season_id
                     AND c.is_champion AND NOT o.is_champion
  WHERE (c.league, c.season_id, c.game_id) IN (SELECT * FROM finals_ids)
)"""

FINAL_SERIES_SQL = f"""
WITH {FINALS_CTE}
SELECT * FROM finals
"""

LEAD_CTE = f"""
{TIMELINE_CTE}, {FINALS_CTE},
steps AS (
  SELECT game_id, CAST(round(elapsed * 100) AS BIGINT) AS t, sum(home_points - away_points) AS d
  FROM events GROUP BY 1, 2
),
cum AS (SELECT game_id, t, sum(d) OVER (PARTITION BY game_id ORDER BY t) AS m FROM steps),
seg AS (
  SELECT game_id, 0 AS t, 0 AS m, 0 AS ord FROM lengths
  UNION ALL SELECT game_id, t, m, 1 FROM cum
),
seg2 AS (
  SELECT s.game_id, s.t, s.m, CAST(round(l.game_length * 100) AS BIGINT) AS total,
         coalesce(lead(s.t) OVER (PARTITION BY s.game_id ORDER BY s.t, s.ord), CAST(round(l.game_length * 100) AS BIGINT)) AS nt
  FROM seg s JOIN lengths l USING (game_id)
),
split AS (
  SELECT s.game_id, f.champion_is_home,
         sum(CASE WHEN s.m * (CASE WHEN f.champion_is_home THEN 1 ELSE -1 END) > 0 THEN least(s.nt, s.total) - s.t ELSE 0 END) / 100 AS lead_s,
         sum(CASE WHEN s.m * (CASE WHEN f.champion_is_home THEN 1 ELSE -1 END) < 0 THEN least(s.nt, s.total) - s.t ELSE 0 END) / 100 AS trail_s,
         sum(CASE WHEN s.m = 0 THEN least(s.nt, s.total) - s.t ELSE 0 END) / 100 AS tie_s
  FROM seg2 s JOIN finals f USING (game_id) WHERE least(s.nt, s.total) - s.t > 0
  GROUP BY 1, 2
),
last_ev AS (SELECT game_id, arg_max(home_score, (elapsed, action_number)) AS hs,
                   arg_max(away_score, (elapsed, action_number)) AS aws FROM events GROUP BY 1),
lts AS (
  SELECT s.game_id, l.game_length, s.lead_s, s.trail_s, s.tie_s,
         CAST(CASE WHEN s.champion_is_home THEN e.hs ELSE e.aws END AS INTEGER) AS champion_points,
         CAST(CASE WHEN s.champion_is_home THEN e.aws ELSE e.hs END AS INTEGER) AS opponent_points
  FROM split s JOIN lengths l USING (game_id) JOIN last_ev e USING (game_id)
)"""

LEAD_TIME_SPLIT_SQL = f"""
WITH {LEAD_CTE}
SELECT * FROM lts
"""

SERIES_SHARES_SQL = f"""
WITH {LEAD_CTE}
SELECT f.league, f.season_id, min(f.champion) AS champion, count(*) AS games, count(*) FILTER (WHERE f.champion_won) AS wins,
       count(*) FILTER (WHERE NOT f.champion_won) AS losses, count(*) FILTER (WHERE l.game_length > 2880) AS overtime_games,
       100 * sum(l.lead_s) / sum(l.game_length) AS lead_pct, 100 * sum(l.trail_s) / sum(l.game_length) AS trail_pct,
       100 * sum(l.tie_s) / sum(l.game_length) AS tie_pct
FROM finals f JOIN lts l USING (game_id) GROUP BY 1, 2
"""

LEAD_EXTREMES_SQL = f"""
WITH {LEAD_CTE},
s AS (SELECT game_id, lead_s / game_length AS lead_share FROM lts)
(SELECT 'max' AS which, game_id, lead_share FROM s ORDER BY lead_share DESC, game_id LIMIT 1)
UNION ALL
(SELECT 'min', game_id, lead_share FROM s ORDER BY lead_share ASC, game_id LIMIT 1)
"""

# M(t) by direct lookup: the sum of net points of events at or before t.
MARGIN_AS_OF_SQL = f"""
WITH {TIMELINE_CTE},
probes AS (
  SELECT game_id, CAST(t.t AS INTEGER) AS t FROM lengths, range(0, CAST(floor(game_length) AS BIGINT) + 1, 60) AS t(t)
)
SELECT p.game_id, p.t,
       CAST(coalesce((SELECT sum(e.home_points - e.away_points) FROM events e
                      WHERE e.game_id = p.game_id AND e.elapsed <= p.t), 0) AS INTEGER) AS margin,
       (SELECT count(*) FROM events e WHERE e.game_id = p.game_id AND e.elapsed <= p.t) AS events_before
FROM probes p
"""

CENTERED_PROFILE_SQL = f"""
WITH {TIMELINE_CTE},
centers AS (SELECT CAST(c AS DOUBLE) AS c FROM range(120, 2761, 10) AS r(c)),
pairs AS (SELECT l.game_id, c.c FROM lengths l JOIN centers c ON c.c + 120 <= l.game_length),
nets AS (
  SELECT p.c, (SELECT coalesce(sum(e.home_points - e.away_points), 0) FROM events e
               WHERE e.game_id = p.game_id AND e.elapsed > p.c - 120 AND e.elapsed <= p.c + 120) AS net
  FROM pairs p
)
SELECT centers.c AS center_s, count(nets.net) AS games, coalesce(avg(nets.net), 0) AS avg_net
FROM centers LEFT JOIN nets USING (c) GROUP BY 1
"""

ROLLING_GRID_SHARE_SQL = f"""
WITH {TIMELINE_CTE},
steps(step_s) AS (VALUES (30), (10), (5), (1)),
starts AS (
  SELECT l.game_id, s.step_s, a.k * s.step_s AS a
  FROM lengths l, steps s, range(0, CAST(floor((l.game_length - 240) / s.step_s) AS BIGINT) + 1) AS a(k)
  WHERE l.game_length >= 240
),
nets AS (
  SELECT st.step_s, (SELECT coalesce(sum(e.home_points - e.away_points), 0) FROM events e
                     WHERE e.game_id = st.game_id AND e.elapsed > st.a AND e.elapsed <= st.a + 240) AS net
  FROM starts st
)
SELECT CAST(step_s AS INTEGER) AS step_s, count(*) AS positions, 100 * count(*) FILTER (WHERE net > 0) / count(*) AS win_pct
FROM nets GROUP BY 1
"""


def _sweep(window_cs: str, extra_keys: str = "") -> str:
    k = f", {extra_keys}" if extra_keys else ""
    return f"""
base AS (
  SELECT l.game_id{k}, CAST(round(l.game_length * 100) AS BIGINT) AS T, {window_cs} AS L
  FROM lens l WHERE CAST(round(l.game_length * 100) AS BIGINT) > {window_cs}
),
marks AS (
  SELECT b.game_id{', b.' + extra_keys if extra_keys else ''}, b.T - b.L AS S,
         least(greatest(x.p, 0), b.T - b.L) AS p, x.d
  FROM base b JOIN (SELECT game_id, CAST(round(elapsed * 100) AS BIGINT) AS t, home_points - away_points AS d
                    FROM events) e USING (game_id),
       LATERAL (SELECT e.t - b.L AS p, e.d AS d UNION ALL SELECT e.t, -e.d) AS x
  UNION ALL SELECT game_id{k}, T - L, 0, 0 FROM base
  UNION ALL SELECT game_id{k}, T - L, T - L, 0 FROM base
),
pts AS (SELECT game_id{k}, S, p, sum(d) AS d FROM marks GROUP BY ALL),
run AS (
  SELECT *, sum(d) OVER (PARTITION BY game_id{k} ORDER BY p) AS net,
         coalesce(lead(p) OVER (PARTITION BY game_id{k} ORDER BY p), S) - p AS len
  FROM pts
),
per_game AS (
  SELECT game_id{k}, min(S) / 100 AS starts, sum(CASE WHEN net > 0 THEN len ELSE 0 END) / 100 AS win_s,
         sum(CASE WHEN net = 0 THEN len ELSE 0 END) / 100 AS tie_s, sum(CASE WHEN net < 0 THEN len ELSE 0 END) / 100 AS loss_s
  FROM run GROUP BY ALL
)"""


ROLLING_SIGN_SHARE_SQL = f"""
WITH {TIMELINE_CTE}, lens AS (SELECT * FROM lengths), {_sweep('24000')}
SELECT game_id, starts, win_s, tie_s, loss_s FROM per_game
"""

ROLLING_SWEEP_SQL = f"""
WITH {TIMELINE_CTE},
lens AS (SELECT l.*, m.window_min FROM lengths l, (VALUES (1), (2), (3), (4), (6), (8), (12)) AS m(window_min)),
{_sweep('CAST(l.window_min * 6000 AS BIGINT)', 'window_min')},
tagged AS (
  SELECT *, CASE substr(game_id, 6, 3) WHEN '001' THEN 'R1' WHEN '002' THEN 'ConfSemis' WHEN '003' THEN 'ConfFinals'
                 WHEN '004' THEN 'Finals' ELSE substr(game_id, 6, 3) END AS round
  FROM per_game
)
SELECT round, CAST(window_min AS INTEGER) AS window_min, count(*) AS games, 100 * sum(win_s) / sum(starts) AS win_pct,
       100 * sum(tie_s) / sum(starts) AS tie_pct, 100 * sum(loss_s) / sum(starts) AS loss_pct
FROM tagged GROUP BY 1, 2
UNION ALL
SELECT 'All', CAST(window_min AS INTEGER), count(*), 100 * sum(win_s) / sum(starts), 100 * sum(tie_s) / sum(starts),
       100 * sum(loss_s) / sum(starts)
FROM tagged GROUP BY 2
"""
