"""SQL specification (DuckDB dialect) stating what the evidence queries return."""

from citypulse.operators.signals_sql import CURRENT_PANEL_CTE, FACTS_CTE, SIGNALS_CTE
from citypulse.operators.records_sql import BRIEFS_CTE

# Signals and the fact table in one chain: the facts part of FACTS_CTE follows SIGNALS_CTE,
# which already defines current_rows.
SIGNALS_FACTS_CTE = SIGNALS_CTE + FACTS_CTE[len(CURRENT_PANEL_CTE):]

# Signals, facts and per-driver shifts of every triggered city-day.
_FINDINGS = """,
long AS (
  SELECT city_id, dt, 'stockout_product_rate' AS driver, CAST(stockout_product_rate AS DOUBLE) AS v FROM facts
  UNION ALL SELECT city_id, dt, 'avg_discount', CAST(avg_discount AS DOUBLE) FROM facts
  UNION ALL SELECT city_id, dt, 'activity_product_rate', CAST(activity_product_rate AS DOUBLE) FROM facts
  UNION ALL SELECT city_id, dt, 'precpt', CAST(precpt AS DOUBLE) FROM facts
  UNION ALL SELECT city_id, dt, 'avg_temperature', CAST(avg_temperature AS DOUBLE) FROM facts
),
shifts AS (
  SELECT city_id, dt, driver,
         CASE WHEN count(v) OVER w >= 3 AND stddev_samp(v) OVER w > 0
              THEN (v - avg(v) OVER w) / stddev_samp(v) OVER w END AS z
  FROM long
  WINDOW w AS (PARTITION BY city_id, driver ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
trig AS (SELECT * FROM signals WHERE signal_label IN ('drop', 'lift')),
findings AS (
  SELECT t.city_id, t.dt, s.driver, s.z,
         coalesce(abs(s.z) >= 1 AND sign(CASE s.driver WHEN 'stockout_product_rate' THEN -1
                                                     WHEN 'avg_discount' THEN -1
                                                     WHEN 'activity_product_rate' THEN 1
                                                     ELSE 0 END * s.z) = sign(t.deviation_pct),
                  false) AS agrees,
         CAST(row_number() OVER (PARTITION BY t.city_id, t.dt ORDER BY floor(abs(s.z) * 1e9 + 0.5 + 1e-9) DESC NULLS LAST,
                                 s.driver) AS INTEGER) AS rank
  FROM trig t JOIN shifts s ON s.city_id = t.city_id AND s.dt = t.dt
),
base AS (
  SELECT city_id, dt, total_sales,
    avg(total_sales) OVER (PARTITION BY city_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS r,
    avg(total_sales) OVER (PARTITION BY city_id, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS s
  FROM facts
),
gapped AS (
  SELECT t.city_id, t.dt,
    list_sort(list_filter([
      CASE WHEN r > 0 AND s > 0 AND sign((b.total_sales - r) / r) * sign((b.total_sales - s) / s) < 0
           THEN 'baseline_conflict' END,
      CASE WHEN (SELECT count(*) FROM findings f WHERE f.city_id = t.city_id AND f.dt = t.dt AND f.agrees) = 0
           THEN 'weak_causal_link' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM news_events n WHERE n.city_id = t.city_id AND n.dt = t.dt)
           THEN 'missing_external_context' END], lambda g: g IS NOT NULL)) AS gaps,
    (SELECT count(*) FROM findings f WHERE f.city_id = t.city_id AND f.dt = t.dt AND f.agrees) AS agreeing
  FROM trig t JOIN base b ON b.city_id = t.city_id AND b.dt = t.dt
),
gaps AS (
  SELECT city_id, dt, gaps,
         CASE WHEN agreeing = 0 THEN 'low'
              WHEN agreeing >= 2 AND len(list_filter(gaps, lambda g: g <> 'missing_external_context')) = 0
                THEN 'high'
              ELSE 'medium' END AS ceiling
  FROM gapped
)"""

EVIDENCE_CTE = SIGNALS_FACTS_CTE + _FINDINGS

DRIVER_FINDINGS_SQL = "WITH" + EVIDENCE_CTE + """
SELECT city_id, dt, driver, z, agrees, rank FROM findings
"""

EVIDENCE_GAPS_SQL = "WITH" + EVIDENCE_CTE + """
SELECT city_id, dt, gaps, ceiling FROM gaps
"""

RELEVANT_DOMAINS_SQL = "WITH" + EVIDENCE_CTE + """
SELECT t.city_id, t.dt, unnest(list_filter([
    'statistics', 'sales', 'calendar',
    CASE WHEN f.stockout_product_rate > 0 THEN 'inventory' END,
    CASE WHEN f.discounted_product_rate > 0 THEN 'pricing' END,
    CASE WHEN f.activity_product_rate > 0 THEN 'promotions' END,
    CASE WHEN EXISTS (SELECT 1 FROM news_events n WHERE n.city_id = t.city_id AND n.dt = t.dt)
         THEN 'news' END], lambda d: d IS NOT NULL)) AS domain
FROM trig t JOIN facts f ON f.city_id = t.city_id AND f.dt = t.dt
"""

DAILY_SIGNAL_REPORT_SQL = "WITH" + EVIDENCE_CTE + "," + BRIEFS_CTE + """,
scores AS (
  SELECT run_id,
    100 - 25 * (CAST(NOT no_currency_terms AS INT) + CAST(NOT no_product_store_root_cause AS INT))
    - 10 * (CAST(NOT evidence_non_empty AS INT) + CAST(NOT headline_non_empty AS INT)
            + CAST(NOT confidence_calibration AS INT) + CAST(NOT external_not_sole_source AS INT))
    - 5 * (CAST(NOT unknowns_when_thin_evidence AS INT) + CAST(NOT monitoring_plan_populated AS INT))
      >= 50 AS passed
  FROM checks
),
latest AS (
  SELECT city_id, dt, run_id FROM outcomes
  QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY generated_at DESC, run_id DESC) = 1
)
SELECT t.city_id, t.dt, t.signal_label, t.priority_score,
       coalesce((SELECT list(f.driver ORDER BY f.rank) FROM findings f
                 WHERE f.city_id = t.city_id AND f.dt = t.dt AND f.agrees), []::VARCHAR[])
         AS agreeing_drivers,
       g.gaps, g.ceiling, l.run_id AS latest_run, s.passed AS audit_passed
FROM trig t LEFT JOIN gaps g ON g.city_id = t.city_id AND g.dt = t.dt
LEFT JOIN latest l ON l.city_id = t.city_id AND l.dt = t.dt
LEFT JOIN scores s ON s.run_id = l.run_id
"""
