"""DuckDB SQL that states what the grid-load queries return."""

GRID_LOAD_OVERLAY_SQL = r"""
WITH lines AS (SELECT * FROM file_lines WHERE dataset = 'grid_load'),
headers AS (SELECT source_file, string_split(line, ',') AS names FROM lines WHERE line_number = 1),
records AS (SELECT string_split(line, ',') AS f, names FROM lines JOIN headers USING (source_file) WHERE line_number > 1),
texts AS (
  SELECT regexp_replace(trim(f[coalesce(
           nullif(list_position(names, 'hour_end'), 0), nullif(list_position(names, 'hourending'), 0),
           list_position(names, 'hour_ending'))]), '\s+DST$', '') AS t,
         try_cast(f[list_position(names, 'total')] AS DOUBLE) AS total
  FROM records),
times AS (
  SELECT total, CASE WHEN t LIKE '% 24:00' THEN try_strptime(replace(t, ' 24:00', ' 00:00'), '%m/%d/%Y %H:%M') + INTERVAL 1 DAY
                     ELSE coalesce(try_strptime(t, '%m/%d/%Y %H:%M'), try_cast(t AS TIMESTAMP)) END AS ts
  FROM texts),
hours AS (
  SELECT make_timestamp(CAST(round_even(epoch_us(ts) / 3600000000.0, 0) AS BIGINT) * 3600000000) AS h, total
  FROM times WHERE ts IS NOT NULL AND total IS NOT NULL),
loads AS (
  SELECT year(h) AS year, dayofyear(h) AS day_of_year, hour(h) AS hour, avg(total) AS load_mw FROM hours GROUP BY ALL)
SELECT a.year, a.day_of_year, a.hour, a.load_mw, b.load_mw AS previous_year_mw
FROM loads a LEFT JOIN loads b ON b.year = a.year - 1 AND b.day_of_year = a.day_of_year AND b.hour = a.hour
"""
