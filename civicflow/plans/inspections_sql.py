"""Reference SQL (DuckDB dialect) for the restaurant inspection queries."""

_KEPT = r"""
raw_pos AS (SELECT row_number() OVER () AS _pos, * FROM inspection_rows),
typed AS (
  SELECT *, CAST(try_strptime(trim(inspection_date), '%m/%d/%Y') AS DATE) AS d, TRY_CAST(trim(score) AS INTEGER) AS s
  FROM raw_pos
),
kept AS (
  SELECT * FROM typed
  WHERE coalesce(inspection_type IN ('Cycle Inspection / Initial Inspection', 'Cycle Inspection / Re-inspection'), false)
    AND NOT (boro IS NULL OR boro = '0')
    AND NOT (building IS NULL OR street IS NULL OR zipcode IS NULL)
    AND NOT coalesce(d < DATE '2016-01-01', false)
    AND NOT (action IS NULL OR starts_with(action, 'Establishment re-opened') OR starts_with(action, 'Establishment re-closed'))
    AND NOT coalesce(s < 0, false)
    AND NOT coalesce(s > 0 AND starts_with(action, 'No violations'), false)
    AND NOT coalesce(s = 0 AND starts_with(action, 'Violations cited'), false)
    AND NOT coalesce((grade = 'A' AND s > 13) OR (grade = 'B' AND NOT s BETWEEN 14 AND 27) OR (grade = 'C' AND s < 28), false)
    AND NOT coalesce(grade IN ('Z', 'P', 'N', 'Not Yet Graded'), false)
    AND NOT coalesce(contains(lower(violation_description), 'calorie'), false)
),
insp_raw AS (
  SELECT camis, d AS inspection_date, inspection_type, max(s) AS score, min(grade) AS grade FROM kept GROUP BY 1, 2, 3
),
inspections AS (
  SELECT row_number() OVER (ORDER BY camis, inspection_date, inspection_type) - 1 AS inspection_id, camis,
         inspection_date, regexp_replace(inspection_type, '^Cycle Inspection / ', '') AS inspection_type,
         inspection_type AS full_type, score, grade
  FROM insp_raw
),
restaurants AS (
  SELECT camis, arg_min(dba, _pos) FILTER (WHERE dba IS NOT NULL) AS dba,
         arg_min(boro, _pos) FILTER (WHERE boro IS NOT NULL) AS boro,
         arg_min(cuisine_description, _pos) FILTER (WHERE cuisine_description IS NOT NULL) AS cuisine_description
  FROM kept GROUP BY camis
),
violations AS (
  SELECT DISTINCT i.inspection_id, k.violation_code
  FROM kept k JOIN inspections i ON i.camis = k.camis AND i.inspection_date IS NOT DISTINCT FROM k.d
                                AND i.full_type = k.inspection_type
  WHERE k.violation_code IS NOT NULL
),
codes AS (
  SELECT violation_code,
         arg_min(violation_description, _pos) FILTER (WHERE violation_description IS NOT NULL) AS violation_description,
         arg_min(critical_flag, _pos) FILTER (WHERE critical_flag IS NOT NULL) AS critical_flag
  FROM kept WHERE violation_code IS NOT NULL GROUP BY violation_code
)"""

INSPECTION_TABLES_SQL = f"""
WITH {_KEPT}
SELECT inspection_id, camis, inspection_date, inspection_type, score, grade FROM inspections
"""

INSPECTION_LATEST_PER_RESTAURANT_SQL = f"""
WITH {_KEPT},
latest AS (
  SELECT *, max(inspection_date) OVER (PARTITION BY camis) AS m FROM inspections
)
SELECT l.camis, r.dba, r.boro, r.cuisine_description, l.inspection_date, l.inspection_type, l.score, l.grade
FROM latest l JOIN restaurants r USING (camis) WHERE l.inspection_date = l.m
"""

INSPECTION_SCORE_BY_CUISINE_SQL = f"""
WITH {_KEPT}
SELECT r.cuisine_description, count(DISTINCT i.camis) AS restaurant_count, round(avg(i.score), 1) AS avg_score
FROM inspections i JOIN restaurants r USING (camis) WHERE i.score IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT i.camis) >= 100
"""

TOP_VIOLATIONS_SQL = f"""
WITH {_KEPT},
c AS (SELECT violation_code, count(*) AS n FROM violations GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, violation_code) AS INTEGER) AS rank, c.violation_code,
       codes.violation_description AS description, codes.critical_flag AS critical, n AS violation_count
FROM c LEFT JOIN codes USING (violation_code)
ORDER BY n DESC, c.violation_code LIMIT 20
"""

INSPECTION_PANEL_SQL = f"""
WITH {_KEPT}
SELECT v.inspection_id, v.violation_code, i.camis, r.dba, r.cuisine_description, i.inspection_date, i.score, i.grade
FROM violations v JOIN inspections i USING (inspection_id) JOIN restaurants r ON r.camis = i.camis
"""
