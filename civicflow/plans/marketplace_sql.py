"""DuckDB SQL that states what the marketplace jobs return."""

MARKETPLACE_REWARD_BANDS_SQL = """
WITH g AS (
  SELECT CASE WHEN reward_cents = 0 THEN 1 WHEN reward_cents <= 1 THEN 2 WHEN reward_cents <= 5 THEN 3
              WHEN reward_cents <= 10 THEN 4 WHEN reward_cents <= 50 THEN 5 WHEN reward_cents <= 100 THEN 6
              WHEN reward_cents <= 500 THEN 7 ELSE 8 END AS position
  FROM marketplace_groups WHERE reward_cents >= 0
)
SELECT CAST(position AS INTEGER) AS position,
       ['0.00', '0.01', '0.02-0.05', '0.06-0.10', '0.11-0.50', '0.51-1.00', '1.01-5.00', 'over 5.00'][position] AS band,
       count(*) AS groups
FROM g GROUP BY position
"""

MARKETPLACE_KEYWORD_COUNTS_SQL = """
SELECT keyword, count(*) AS count
FROM (SELECT lower(trim(unnest(keywords))) AS keyword FROM marketplace_groups)
WHERE keyword <> '' GROUP BY keyword
"""

MARKETPLACE_FLOWS_SQL = """
WITH seen AS (
  SELECT DISTINCT group_id, o.observation_time AS seen_at, o.hits_available AS hits
  FROM (SELECT group_id, unnest(observations) AS o FROM marketplace_groups)
  WHERE o.hits_available IS NOT NULL
),
steps AS (SELECT group_id, seen_at, hits - lag(hits) OVER (PARTITION BY group_id ORDER BY seen_at, hits) AS change FROM seen),
flows AS (
  SELECT group_id, seen_at, CASE WHEN change IS NOT NULL THEN greatest(change, 0) END AS arrived,
         CASE WHEN change IS NOT NULL THEN greatest(-change, 0) END AS completed
  FROM steps
)
SELECT 'crawl' AS period, group_id, seen_at AS starts_at, arrived, completed FROM flows
UNION ALL
SELECT 'hour', NULL, date_trunc('hour', seen_at), CAST(coalesce(sum(arrived), 0) AS BIGINT), CAST(coalesce(sum(completed), 0) AS BIGINT)
FROM flows GROUP BY 3
UNION ALL
SELECT 'day', NULL, CAST(date_trunc('day', seen_at) AS TIMESTAMP), CAST(coalesce(sum(arrived), 0) AS BIGINT),
       CAST(coalesce(sum(completed), 0) AS BIGINT)
FROM flows GROUP BY 3
"""
