"""Reference SQL (DuckDB dialect) stating what the bond trade queries return.

Each constant is one self-contained statement over the landed ``bond_trades`` table; tests
run it beside the Spark job and compare the results as multisets.
"""

# Time of day 'HH:mm:ss[.ffffff]' to microseconds since midnight, null when malformed.
_TIME_PATTERN = r"^(\d{1,2}):(\d{2}):(\d{2})(\.(\d{1,6}))?$"


def _micros(c: str) -> str:
    t = f"trim({c})"
    p = _TIME_PATTERN
    h = f"CAST(regexp_extract({t}, '{p}', 1) AS BIGINT)"
    m = f"CAST(regexp_extract({t}, '{p}', 2) AS BIGINT)"
    s = f"CAST(regexp_extract({t}, '{p}', 3) AS BIGINT)"
    f = f"CAST(rpad(regexp_extract({t}, '{p}', 5), 6, '0') AS BIGINT)"
    return (f"CASE WHEN regexp_matches({t}, '{p}') AND {h} < 24 AND {m} < 60 AND {s} < 60 "
            f"THEN (({h} * 60 + {m}) * 60 + {s}) * 1000000 + {f} END")


def _date(c: str) -> str:
    return (f"CAST(coalesce(try_strptime(trim({c}), '%Y/%m/%d'), try_strptime(trim({c}), '%Y-%m-%d')) AS DATE)")


ACCEPTED_TRADES_CTE = r"""
raw_pos AS (
  SELECT *, row_number() OVER () AS _pos FROM bond_trades
),
screened AS (
  SELECT *, CASE WHEN regexp_matches(substr(trade_date, 1, 4), '^\d{4}$')
                 THEN CAST(substr(trade_date, 1, 4) AS INTEGER) END AS year
  FROM raw_pos
),
accepted AS (
  SELECT * FROM screened
  WHERE rtrs_control_number IS NOT NULL AND trim(rtrs_control_number) <> ''
    AND year BETWEEN 1990 AND 2100
)"""

KEPT_TRADES_CTE = ACCEPTED_TRADES_CTE + f""",
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rtrs_control_number, version_number
                                 ORDER BY source_file, _pos) AS _rn
    FROM accepted) WHERE _rn = 1
),
trades AS (
  SELECT rtrs_control_number, version_number, cusip, trade_type_indicator, security_description,
         {_date('trade_date')} AS trade_date,
         {_micros('time_of_trade')} AS time_of_trade,
         {_date('maturity_date')} AS maturity_date,
         {_date('dated_date')} AS dated_date,
         {_date('rtrs_publish_date')} AS rtrs_publish_date,
         CAST(coupon AS DOUBLE) AS coupon, CAST(par_traded AS DOUBLE) AS par_traded,
         CAST(dollar_price AS DOUBLE) AS dollar_price, CAST(yield AS DOUBLE) AS yield,
         source_file, year
  FROM firsts
)"""

BOND_TRADE_LOAD_SQL = f"""
WITH {KEPT_TRADES_CTE}
SELECT rtrs_control_number, version_number, cusip, trade_type_indicator, trade_date, time_of_trade,
       maturity_date, coupon, par_traded, dollar_price, yield, year
FROM trades
"""

BOND_ACTIVITY_STATS_SQL = f"""
WITH {KEPT_TRADES_CTE},
g AS (
  SELECT cusip, min(security_description) AS security_description, min(maturity_date) AS maturity_date,
         min(dated_date) AS dated_date, min(coupon) AS coupon,
         count(*) AS num_trades,
         count(*) FILTER (WHERE trade_type_indicator = 'D') AS d_trades,
         count(*) FILTER (WHERE trade_type_indicator = 'P') AS p_trades,
         count(*) FILTER (WHERE trade_type_indicator = 'S') AS s_trades,
         count(DISTINCT trade_date) AS num_dates_traded,
         min(trade_date) AS first_trade, max(trade_date) AS last_trade,
         avg(dollar_price) AS avg_price, stddev_samp(dollar_price) AS stddev_price,
         avg(yield) AS avg_yield, stddev_samp(yield) AS stddev_yield,
         count(*) FILTER (WHERE dollar_price IS NULL) AS null_price,
         count(*) FILTER (WHERE yield IS NULL) AS null_yield
  FROM trades WHERE cusip IS NOT NULL AND trade_date IS NOT NULL
  GROUP BY cusip
)
SELECT cusip, security_description, maturity_date, dated_date, coupon, num_trades, d_trades, p_trades,
       s_trades, num_dates_traded, first_trade, last_trade,
       CAST(last_trade - first_trade + 1 AS INTEGER) AS days_available,
       num_dates_traded / (last_trade - first_trade + 1) AS fraction_days_traded,
       avg_price, stddev_price, avg_yield, stddev_yield,
       null_price / num_trades AS null_price_pct, null_yield / num_trades AS null_yield_pct
FROM g
"""

BOND_ACTIVE_UNIVERSE_SQL = f"""
WITH {KEPT_TRADES_CTE},
g AS (
  SELECT cusip, min(security_description) AS security_description, min(maturity_date) AS maturity_date,
         min(dated_date) AS dated_date, min(coupon) AS coupon, count(*) AS num_trades,
         count(DISTINCT trade_date) AS num_dates_traded,
         count(DISTINCT trade_date) / (max(trade_date) - min(trade_date) + 1) AS fraction_days_traded
  FROM trades WHERE cusip IS NOT NULL GROUP BY cusip
)
SELECT * FROM g WHERE num_trades > 100 AND num_dates_traded > 10 AND fraction_days_traded > 0.1
"""

BOND_DAILY_HISTORY_SQL = f"""
WITH {KEPT_TRADES_CTE}
SELECT cusip, trade_date, avg(dollar_price) AS avg_price, stddev_samp(dollar_price) AS stddev_price,
       avg(yield) AS avg_yield, stddev_samp(yield) AS stddev_yield, count(*) AS num_trades
FROM trades
WHERE trade_type_indicator = 'D' AND cusip IS NOT NULL AND trade_date IS NOT NULL
GROUP BY cusip, trade_date
"""

BOND_PRICE_PANEL_SQL = f"""
WITH {KEPT_TRADES_CTE},
top AS (
  SELECT cusip, row_number() OVER (ORDER BY count(*) DESC, cusip) AS rk
  FROM trades WHERE trade_type_indicator = 'D' AND cusip IS NOT NULL
  GROUP BY cusip ORDER BY count(*) DESC, cusip LIMIT 5
),
daily AS (
  SELECT t.trade_date, top.rk, avg(t.dollar_price) AS price
  FROM trades t JOIN top USING (cusip)
  WHERE t.trade_type_indicator = 'D' AND t.trade_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT trade_date,
       max(price) FILTER (WHERE rk = 1) AS b1, max(price) FILTER (WHERE rk = 2) AS b2,
       max(price) FILTER (WHERE rk = 3) AS b3, max(price) FILTER (WHERE rk = 4) AS b4,
       max(price) FILTER (WHERE rk = 5) AS b5
FROM daily GROUP BY trade_date
"""

BOND_BASELINE_ERRORS_SQL = f"""
WITH {KEPT_TRADES_CTE},
d AS (
  SELECT cusip, trade_date, time_of_trade, rtrs_control_number, version_number, dollar_price, yield
  FROM trades
  WHERE trade_type_indicator = 'D' AND dollar_price IS NOT NULL AND cusip IS NOT NULL AND trade_date IS NOT NULL
),
p AS (
  SELECT *,
    first_value(dollar_price) OVER day_w AS p_first,
    first_value(yield) OVER day_w AS y_first,
    avg(dollar_price) OVER (PARTITION BY cusip, trade_date) AS p_best,
    avg(yield) OVER (PARTITION BY cusip, trade_date) AS y_best,
    lag(dollar_price) OVER all_w AS lag_p,
    lag(yield) OVER all_w AS lag_y,
    lag(trade_date) OVER all_w AS lag_d
  FROM d
  WINDOW day_w AS (PARTITION BY cusip, trade_date
                   ORDER BY time_of_trade NULLS FIRST, rtrs_control_number, version_number
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
         all_w AS (PARTITION BY cusip
                   ORDER BY trade_date, time_of_trade NULLS FIRST, rtrs_control_number, version_number)
)
SELECT cusip, trade_date, count(*) AS num_trades,
       avg(abs(dollar_price - p_first)) AS price_mae_first,
       avg(abs(dollar_price - p_best)) AS price_mae_best,
       avg(abs(dollar_price - CASE WHEN lag_d < trade_date THEN lag_p END)) AS price_mae_last,
       avg(abs(yield - y_first)) AS yield_mae_first,
       avg(abs(yield - y_best)) AS yield_mae_best,
       avg(abs(yield - CASE WHEN lag_d < trade_date THEN lag_y END)) AS yield_mae_last
FROM p GROUP BY cusip, trade_date HAVING count(*) >= 20
"""

BOND_YIELD_CURVE_SQL = f"""
WITH {KEPT_TRADES_CTE}
SELECT CAST(year(maturity_date) - year(trade_date) AS INTEGER) AS years_to_maturity,
       avg(yield) AS avg_yield, count(*) AS num_trades
FROM trades
WHERE trade_date = DATE '2024-12-31' AND yield IS NOT NULL AND maturity_date IS NOT NULL
  AND year(maturity_date) - year(trade_date) BETWEEN 0 AND 30
GROUP BY 1
"""

BOND_PAIRWISE_CORRELATION_SQL = f"""
WITH {KEPT_TRADES_CTE},
universe AS (
  SELECT cusip FROM trades WHERE cusip IS NOT NULL GROUP BY cusip
  HAVING count(*) > 100 AND count(DISTINCT trade_date) > 10
     AND count(DISTINCT trade_date) / (max(trade_date) - min(trade_date) + 1) > 0.1
),
s AS (
  SELECT cusip, trade_date, avg(dollar_price) AS price FROM trades
  WHERE trade_type_indicator = 'D' AND dollar_price IS NOT NULL AND trade_date IS NOT NULL
    AND cusip IN (SELECT cusip FROM universe)
  GROUP BY 1, 2
),
pairs AS (
  SELECT a.cusip AS cusip_a, b.cusip AS cusip_b, a.price AS x, b.price AS y
  FROM s a JOIN s b ON a.trade_date = b.trade_date AND a.cusip < b.cusip
)
SELECT a.cusip AS cusip_a, b.cusip AS cusip_b, count(x) AS shared_days,
       CASE WHEN count(x) >= 50 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN greatest(least(covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)), 1.0), -1.0) END AS correlation
FROM universe a JOIN universe b ON a.cusip < b.cusip
LEFT JOIN pairs p ON p.cusip_a = a.cusip AND p.cusip_b = b.cusip GROUP BY 1, 2
"""

BOND_SECURITY_LOOKUP_SQL = f"""
WITH {KEPT_TRADES_CTE},
others AS (
  SELECT cusip FROM trades WHERE cusip IS NOT NULL AND cusip <> '7Q4M2RAK3'
  GROUP BY cusip ORDER BY count(*) DESC, cusip LIMIT 10
),
ids AS (
  SELECT '7Q4M2RAK3' AS cusip UNION SELECT 'ZZZZZZZZ0' UNION SELECT cusip FROM others
)
SELECT cusip, min(security_description) AS security_description, min(maturity_date) AS maturity_date,
       min(dated_date) AS dated_date, min(coupon) AS coupon,
       count(DISTINCT security_description) AS descriptions
FROM trades WHERE cusip IN (SELECT cusip FROM ids)
GROUP BY cusip
"""

BOND_PRICE_DESCRIBE_SQL = f"""
WITH {KEPT_TRADES_CTE},
long AS (
  SELECT 'dollar_price' AS measure, dollar_price AS value FROM trades
  UNION ALL SELECT 'yield', yield FROM trades
  UNION ALL SELECT 'par_traded', par_traded FROM trades
)
SELECT measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY measure
"""

BOND_TRADE_COUNT_HISTOGRAM_SQL = f"""
WITH {KEPT_TRADES_CTE},
c AS (SELECT cusip, CAST(count(*) AS DOUBLE) AS v FROM trades WHERE cusip IS NOT NULL GROUP BY cusip),
b AS (SELECT min(v) AS vmin, max(v) AS vmax, count(*) AS total, (max(v) - min(v)) / 100 AS width FROM c),
guess AS (
  SELECT c.v, b.*, CASE WHEN vmax = vmin THEN 1
                        ELSE least(CAST(floor((c.v - vmin) / width) AS INTEGER) + 1, 100) END AS g
  FROM c, b
),
binned AS (
  SELECT CASE WHEN g > 1 AND v < vmin + (g - 1) * width THEN g - 1
              WHEN g < 100 AND v >= vmin + g * width THEN g + 1
              ELSE g END AS bin
  FROM guess
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
spine AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 101))
SELECT spine.bin, b.vmin + (spine.bin - 1) * b.width AS lo, b.vmin + spine.bin * b.width AS hi,
       coalesce(counts.n, 0) AS bonds,
       sum(coalesce(counts.n, 0)) OVER (ORDER BY spine.bin) / b.total AS cumulative_share
FROM spine CROSS JOIN b LEFT JOIN counts ON counts.bin = spine.bin
"""

BOND_SQL_QUERY_SQL = f"""
WITH {KEPT_TRADES_CTE},
ranked AS (
  SELECT cusip, row_number() OVER (ORDER BY count(*) DESC, cusip) AS rk
  FROM trades WHERE cusip IS NOT NULL GROUP BY cusip
),
ids AS (SELECT '7Q4M2RAK3' AS cusip UNION SELECT cusip FROM ranked WHERE rk BETWEEN 2 AND 5)
SELECT cusip, count(*) AS num_trades, sum(par_traded) AS total_par, avg(dollar_price) AS avg_price
FROM trades
WHERE trade_type_indicator = 'D' AND par_traded >= 100000 AND cusip IN (SELECT cusip FROM ids)
GROUP BY cusip
"""

BOND_EXTREME_TRADES_SQL = f"""
WITH {KEPT_TRADES_CTE},
hi AS (SELECT 'max' AS which, * FROM trades WHERE dollar_price IS NOT NULL
       ORDER BY dollar_price DESC, rtrs_control_number, version_number LIMIT 1),
lo AS (SELECT 'min' AS which, * FROM trades WHERE dollar_price IS NOT NULL
       ORDER BY dollar_price ASC, rtrs_control_number, version_number LIMIT 1)
SELECT which, rtrs_control_number, version_number, cusip, trade_date, dollar_price FROM hi
UNION ALL
SELECT which, rtrs_control_number, version_number, cusip, trade_date, dollar_price FROM lo
"""

BOND_SIMILAR_SERIES_SQL = f"""
WITH {KEPT_TRADES_CTE},
s AS (
  SELECT cusip, trade_date, avg(dollar_price) AS price FROM trades
  WHERE trade_type_indicator = 'D' AND dollar_price IS NOT NULL AND cusip IS NOT NULL AND trade_date IS NOT NULL
  GROUP BY 1, 2
),
tgt AS (SELECT trade_date, price AS y FROM s WHERE cusip = '7Q4M2RAK3'),
thr AS (SELECT greatest(CAST(floor(count(*) * 0.25) AS BIGINT), 100) AS t FROM tgt),
c AS (
  SELECT s.cusip, count(tgt.y) AS n, covar_samp(s.price, tgt.y) AS cov,
         stddev_samp(s.price) FILTER (WHERE tgt.y IS NOT NULL) AS sx, stddev_samp(tgt.y) AS sy
  FROM s LEFT JOIN tgt USING (trade_date) WHERE s.cusip <> '7Q4M2RAK3' GROUP BY s.cusip
),
sim AS (
  SELECT cusip, CASE WHEN n >= (SELECT t FROM thr) AND sx > 0 AND sy > 0
                     THEN greatest(least(cov / (sx * sy), 1.0), -1.0) END AS similarity
  FROM c
),
top AS (
  SELECT cusip, similarity FROM sim ORDER BY similarity DESC NULLS LAST, cusip LIMIT 10
),
res AS (SELECT * FROM top UNION ALL SELECT '7Q4M2RAK3', 1.0),
details AS (
  SELECT cusip, min(security_description) AS security_description, min(maturity_date) AS maturity_date,
         min(coupon) AS coupon
  FROM trades GROUP BY cusip
)
SELECT res.cusip, res.similarity, details.security_description, details.maturity_date, details.coupon
FROM res LEFT JOIN details USING (cusip)
"""

BOND_VERSION_MERGE_SQL = f"""
WITH {ACCEPTED_TRADES_CTE},
tagged AS (
  SELECT *, coalesce(NOT contains(source_file, '.1.')
                     AND {_date('rtrs_publish_date')} < DATE '2024-01-01', false) AS is_existing
  FROM accepted
),
existing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rtrs_control_number, version_number
                                               ORDER BY source_file, _pos) AS rn
                 FROM tagged WHERE is_existing) WHERE rn = 1
),
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rtrs_control_number, version_number
                                               ORDER BY source_file, _pos) AS rn
                 FROM tagged WHERE NOT is_existing) WHERE rn = 1
)
SELECT rtrs_control_number, version_number, source_file, CAST(dollar_price AS DOUBLE) AS dollar_price, year
FROM existing
UNION ALL
SELECT rtrs_control_number, version_number, source_file, CAST(dollar_price AS DOUBLE) AS dollar_price, year
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM existing e
                  WHERE e.rtrs_control_number = b.rtrs_control_number AND e.version_number = b.version_number)
"""
