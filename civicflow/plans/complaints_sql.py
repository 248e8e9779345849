"""Reference SQL (DuckDB dialect) for the complaint queries."""

from civicflow.plans.collisions_sql import num, point_hits_cte, zone_edges_cte

COMPLAINT_BOROUGH_COUNTS_SQL = """
WITH b AS (
  SELECT CASE WHEN trim(boro_nm) <> '' AND trim(boro_nm) <> '(null)' THEN trim(boro_nm) END AS boro_nm
  FROM complaint_reports
)
SELECT boro_nm, count(*) AS complaints, count(*) / (SELECT count(*) FROM b) AS share_all,
       CASE WHEN boro_nm IS NOT NULL THEN count(*) / (SELECT count(boro_nm) FROM b) END AS share_known
FROM b GROUP BY boro_nm
"""

COMPLAINT_TOP_OFFENSE_TREND_SQL = """
WITH f AS (
  SELECT CASE WHEN trim(prem_typ_desc) <> '(null)' THEN trim(prem_typ_desc) END AS prem_typ_desc,
         CAST(date_trunc('month', CAST(try_strptime(trim(rpt_dt), '%m/%d/%Y') AS DATE)) AS DATE) AS month
  FROM complaint_reports
  WHERE ofns_desc ILIKE '%larceny%' AND CAST(try_strptime(trim(rpt_dt), '%m/%d/%Y') AS DATE) >= DATE '2022-01-01'
),
top AS (
  SELECT prem_typ_desc FROM f WHERE prem_typ_desc IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, prem_typ_desc LIMIT 5
)
SELECT prem_typ_desc, month, count(*) AS complaints FROM f WHERE prem_typ_desc IN (SELECT * FROM top) GROUP BY 1, 2
"""

_ID = "TRY_CAST(NULLIF(regexp_replace(cmplnt_num, '[^0-9]', '', 'g'), '') AS BIGINT)"

COMPLAINT_KEY_CHECK_SQL = f"""
WITH ids AS (SELECT {_ID} AS id FROM complaint_reports),
pairs AS (
  SELECT 'ky_cd' AS code_col, ky_cd AS code, NULLIF(ofns_desc, '(null)') AS d FROM complaint_reports
  UNION ALL SELECT 'pd_cd', pd_cd, NULLIF(pd_desc, '(null)') FROM complaint_reports
  UNION ALL SELECT 'jurisdiction_code', jurisdiction_code, NULLIF(juris_desc, '(null)') FROM complaint_reports
),
per_code AS (
  SELECT code_col, code, count(*) AS rows, count(DISTINCT d) AS descriptions FROM pairs
  WHERE code IS NOT NULL GROUP BY 1, 2
)
SELECT 'duplicate_id' AS "check", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM ids WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'code_without_description', code_col || '=' || code, rows FROM per_code WHERE descriptions = 0
UNION ALL
SELECT 'code_many_descriptions', code_col || '=' || code, descriptions FROM per_code WHERE descriptions >= 2
"""


def _clean(c: str) -> str:
    return f"NULLIF({c}, '(null)')"


def _date(c: str) -> str:
    fixed = f"regexp_replace(trim({_clean(c)}), '^(\\d{{1,2}})/(\\d{{1,2}})/10(\\d{{2}})$', '\\1/\\2/20\\3')"
    return fixed


def _time(c: str) -> str:
    return f"regexp_replace(trim({_clean(c)}), '^24:00(:00)?$', '00:00\\1')"


def _ts(d: str, t: str) -> str:
    return f"try_strptime({_date(d)} || ' ' || {_time(t)}, '%m/%d/%Y %H:%M:%S')"


def _age(c: str) -> str:
    return f"CASE WHEN {c} IN ('<18', '18-24', '25-44', '45-64', '65+') THEN {c} END"


COMPLAINT_TABLES_SQL = f"""
WITH c AS (
  SELECT *, {_ID} AS id FROM complaint_reports
),
singles AS (SELECT id FROM c WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1),
pts AS (
  SELECT row_number() OVER () AS rid, c.*,
         CASE WHEN {num('latitude')} <> 0 AND {num('longitude')} <> 0 THEN {num('latitude')} END AS py,
         CASE WHEN {num('latitude')} <> 0 AND {num('longitude')} <> 0 THEN {num('longitude')} END AS px
  FROM c WHERE id IN (SELECT id FROM singles)
),
{zone_edges_cte('nta')},
{point_hits_cte('pts', 'zone_edges', 'px', 'py', 'hits')},
boro AS (
  SELECT h.rid, min(z.boro_name) AS borough FROM hits h JOIN zone_shapes z ON z.layer = 'nta' AND z.zone_id = h.zone_id
  WHERE h.inside OR h.on_edge GROUP BY h.rid
)
SELECT id AS cmplnt_num,
       {_ts('cmplnt_fr_dt', 'cmplnt_fr_tm')} AS from_ts,
       {_ts('cmplnt_to_dt', 'cmplnt_to_tm')} AS to_ts,
       CAST(CAST(try_strptime({_date('rpt_dt')}, '%m/%d/%Y') AS DATE) AS TIMESTAMP) AS reported_ts,
       {_clean('ky_cd')} AS ky_cd, {_clean('pd_cd')} AS pd_cd, {_clean('jurisdiction_code')} AS jurisdiction_code,
       {_clean('law_cat_cd')} AS law_cat_cd, {_clean('boro_nm')} AS boro_nm, boro.borough,
       {_age('susp_age_group')} AS susp_age_group, {_age('vic_age_group')} AS vic_age_group,
       CASE WHEN coalesce(boro.borough = {_clean('boro_nm')}, false) THEN {num('latitude')} END AS latitude,
       CASE WHEN coalesce(boro.borough = {_clean('boro_nm')}, false) THEN {num('longitude')} END AS longitude
FROM pts LEFT JOIN boro USING (rid)
"""

COMPLAINT_CODE_LOOKUP_SQL = """
WITH trimmed AS (
  SELECT trim(ky_cd) AS ky, trim(ofns_desc) AS ofns, trim(pd_cd) AS pd, trim(pd_desc) AS pdd,
         trim(jurisdiction_code) AS ju, trim(juris_desc) AS jud
  FROM complaint_reports),
pairs AS (
  SELECT 'ky_cd' AS code_column, ky AS code, CASE
      WHEN ky = '120' THEN 'CHILD ABANDONMENT/NON SUPPORT'
      WHEN ky = '125' THEN 'NYS LAWS-UNCLASSIFIED FELONY'
      WHEN ofns IN ('KIDNAPPING', 'KIDNAPPING AND RELATED OFFENSES') THEN 'KIDNAPPING & RELATED OFFENSES'
      WHEN ofns IN ('OTHER STATE LAWS (NON PENAL LA', 'AGRICULTURE & MRKTS LAW-UNCLASSIFIED') THEN 'OTHER STATE LAWS (NON PENAL LAW)'
      WHEN ofns = 'ENDAN WELFARE INCOMP' THEN 'OFFENSES RELATED TO CHILDREN'
      WHEN ofns = 'THEFT OF SERVICES' THEN 'OTHER OFFENSES RELATED TO THEF'
      WHEN ofns = 'NYS LAWS-UNCLASSIFIED VIOLATION' THEN 'OTHER STATE LAWS'
      WHEN ofns = 'FELONY SEX CRIMES' THEN 'SEX CRIMES'
      ELSE ofns END AS description FROM trimmed
  UNION ALL
  SELECT 'pd_cd', pd, CASE
      WHEN pd = '694' THEN 'INCEST'
      WHEN pd = '234' THEN 'BURGLARY,UNKNOWN TIME'
      WHEN pdd IN ('CRIMINAL DISPOSAL FIREARM 1 &', 'UNFINSH FRAME 2', 'WEAPONS POSSESSION 1 & 2', 'CRIM POS WEAP 4') THEN NULL
      ELSE pdd END FROM trimmed
  UNION ALL
  SELECT 'jurisdiction_code', ju, jud FROM trimmed)
SELECT code_column, code, min(nullif(nullif(description, ''), '(null)')) AS description, count(*) AS complaints
FROM pairs WHERE code NOT IN ('', '(null)') GROUP BY 1, 2
"""
