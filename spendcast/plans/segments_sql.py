"""Reference SQL (DuckDB dialect) for the tier and report jobs.

Quartile edges come from ``quantile_cont`` (linear interpolation at
position q(n-1)); bins are closed on the right with the minimum in Low.
"""

from spendcast.plans.customer_tables_sql import ANCHORS_CTE, CLEAN_LINES_CTE, FEATURES_CTE

TIERS_CTE = """
scores AS (
  SELECT CustomerID, CASE WHEN isnan(score) THEN NULL ELSE score END AS score FROM customer_scores
),
edges AS (
  SELECT quantile_cont(score, [0, 0.25, 0.5, 0.75, 1]) AS e FROM scores WHERE score IS NOT NULL
),
tiered AS (
  SELECT s.CustomerID, s.score,
    CASE WHEN s.score IS NULL THEN NULL
         WHEN s.score >= e[1] AND s.score <= e[2] THEN 'Low'
         WHEN s.score > e[2] AND s.score <= e[3] THEN 'Mid'
         WHEN s.score > e[3] AND s.score <= e[4] THEN 'High'
         WHEN s.score > e[4] AND s.score <= e[5] THEN 'VIP' END AS Segment
  FROM scores s, edges
),
tier_list AS (
  SELECT * FROM (VALUES ('Low', 1), ('Mid', 2), ('High', 3), ('VIP', 4)) t(Segment, SegmentRank)
)"""

PLAYBOOK_CTE = """
playbook AS (
  SELECT t.Segment, arg_max(p.objective, p.updated_at) AS objective, arg_max(p.action, p.updated_at) AS action
  FROM tier_playbook p JOIN tier_list t
    ON trim(regexp_replace(lower(trim(p.segment_label)), '(^|\\s+)value$', '')) = lower(t.Segment)
  GROUP BY t.Segment
)"""

VALUE_SEGMENTS_SQL = f"WITH {TIERS_CTE} SELECT CustomerID, score, Segment FROM tiered"

TIER_EDGES_SQL = f"""
WITH {TIERS_CTE}
SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS q, unnest(e) AS edge FROM edges WHERE e IS NOT NULL
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH {TIERS_CTE},
counts AS (SELECT Segment, count(*) AS n FROM tiered WHERE Segment IS NOT NULL GROUP BY Segment)
SELECT t.Segment, coalesce(c.n, 0) AS customers,
  coalesce(c.n, 0) / (SELECT sum(n) FROM counts) AS share
FROM tier_list t LEFT JOIN counts c USING (Segment) ORDER BY t.SegmentRank
"""

SEGMENT_PLAYBOOK_SQL = f"""
WITH {TIERS_CTE}, {PLAYBOOK_CTE}
SELECT x.CustomerID, x.Segment, p.objective, p.action
FROM tiered x LEFT JOIN playbook p USING (Segment) WHERE x.Segment IS NOT NULL
"""

_MATCHED = f"""
WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE}, {TIERS_CTE},
matched AS (SELECT t.*, x.score, x.Segment FROM training t JOIN tiered x USING (CustomerID) WHERE x.Segment IS NOT NULL)"""

SEGMENT_SUMMARY_SQL = f"""
{_MATCHED}
SELECT t.Segment, avg(m.score) AS PredictedCLV, avg(m.Frequency) AS Frequency,
  avg(m.MonetaryValue) AS MonetaryValue, avg(m.Recency) AS Recency
FROM tier_list t LEFT JOIN matched m USING (Segment)
GROUP BY t.Segment, t.SegmentRank ORDER BY t.SegmentRank
"""

SEGMENT_OUTCOMES_SQL = f"""
{_MATCHED}
SELECT t.Segment, count(m.CustomerID) AS customers,
  count(m.CustomerID) FILTER (WHERE m.FutureCLV > 0) AS retained,
  CASE WHEN count(m.CustomerID) > 0 THEN 100.0 * count(m.CustomerID) FILTER (WHERE m.FutureCLV > 0) / count(m.CustomerID) END AS retention_pct,
  avg(m.score) AS mean_score, avg(m.FutureCLV) AS mean_future_clv
FROM tier_list t LEFT JOIN matched m USING (Segment)
GROUP BY t.Segment, t.SegmentRank ORDER BY t.SegmentRank
"""

VIP_ACTION_LIST_SQL = f"""
{_MATCHED}, {PLAYBOOK_CTE}
SELECT m.CustomerID, m.score, m.MonetaryValue, m.Recency, p.action
FROM matched m LEFT JOIN playbook p USING (Segment) WHERE m.Segment = 'VIP'
"""

SCORED_CUSTOMER_TABLE_SQL = f"""
WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE}, {TIERS_CTE}
SELECT t.CustomerID, t.Recency, t.TenureDays, t.Frequency, t.MonetaryValue, t.AOV, t.FutureCLV, t.FutureCLV_Log,
  x.score AS PredictedCLV, x.Segment
FROM training t LEFT JOIN tiered x USING (CustomerID)
"""

_METRICS_COLUMNS = """
  count(*) AS n,
  avg(abs(y - p)) AS MAE,
  sqrt(avg((y - p) * (y - p))) AS RMSE,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS R2"""

PREDICTION_METRICS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM model_predictions),
u AS (SELECT model, label AS y, prediction AS p FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT model AS Model, {_METRICS_COLUMNS}
FROM u GROUP BY model
"""

PREDICTION_METRICS_LOG_SCALE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM model_predictions),
u AS (
  SELECT model, ln(1 + label) AS y, CASE WHEN prediction > -1 THEN ln(1 + prediction) END AS p
  FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL
),
ok AS (SELECT * FROM u WHERE p IS NOT NULL AND NOT isinf(p) AND NOT isnan(p)),
skips AS (SELECT model, count(*) FILTER (WHERE p IS NULL OR isinf(p) OR isnan(p)) AS skipped FROM u GROUP BY model),
m AS (SELECT model, {_METRICS_COLUMNS} FROM ok GROUP BY model)
SELECT s.model AS Model, coalesce(m.n, 0) AS n, s.skipped, m.MAE, m.RMSE, m.R2
FROM skips s LEFT JOIN m USING (model)
"""
