"""SQL specification (DuckDB dialect) stating what the table-writing jobs leave behind."""

from citypulse.operators.signals_sql import CURRENT_PANEL_CTE, GOALS_CTE

BUILD_CITY_DAY_FACTS_SQL = "WITH" + GOALS_CTE + """,
s AS (
  SELECT city_id, dt, count(DISTINCT store_id) AS store_count, count(*) AS product_count,
         count(*) FILTER (WHERE sale_amount > 0) AS active_product_count
  FROM current_rows GROUP BY city_id, dt
)
SELECT g.city_id, g.dt, g.total_sales, s.store_count, s.product_count, s.active_product_count,
       g.expected_sales, g.goal_method, g.recent_7d_avg_sales, g.same_weekday_4w_avg_sales
FROM goals g JOIN s USING (city_id, dt)
"""

UPSERT_FORECAST_SQL = """
SELECT city_id, dt, forecast_sales, submitted_at FROM forecast_feed
QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY submitted_at DESC) = 1
"""

UPSERT_OUTCOMES_SQL = """
SELECT run_id, city_id, dt, signal_label, confidence, headline, status, round_count, generated_at
FROM outcomes
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY generated_at DESC) = 1
"""

PURGE_CITY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE city_id = 0) AS deleted_rows, "
    f"count(*) FILTER (WHERE city_id IS DISTINCT FROM 0) AS remaining_rows FROM {t}"
    for t in ("outcomes", "evidence_items", "analyst_memos", "run_log", "completions", "lessons",
              "reviews"))

VALIDATE_PANEL_SQL = """
SELECT store_id, product_id, dt, ingested_at, problems FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN NOT regexp_full_match(coalesce(dt, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR try_strptime(dt, '%Y-%m-%d') IS NULL THEN 'bad_date' END,
      CASE WHEN city_id IS NULL OR city_id NOT BETWEEN 0 AND 17 THEN 'out_of_scope' END,
      CASE WHEN hours_sale IS NULL THEN 'null_hours_sale' END,
      CASE WHEN hours_sale IS NOT NULL AND len(hours_sale) <> 24 THEN 'bad_hours_sale' END,
      CASE WHEN hours_stock_status IS NULL THEN 'null_stock_status' END,
      CASE WHEN hours_stock_status IS NOT NULL AND len(hours_stock_status) <> 24
           THEN 'bad_stock_status' END], lambda p: p IS NOT NULL)) AS problems
  FROM store_panel
) WHERE len(problems) > 0
"""

VALIDATE_COVERAGE_SQL = "WITH" + CURRENT_PANEL_CTE + """
SELECT count(DISTINCT dt) AS distinct_dates, min(dt) AS first_dt, max(dt) AS last_dt,
       90 AS expected_days, count(DISTINCT dt) = 90 AS passed
FROM current_rows
"""

def _breaks(table: str, record: str, rule: str, broken: str) -> str:
    return f"SELECT '{table}' AS table_name, {record} AS record, '{rule}' AS rule FROM {table} WHERE {broken}"


VALIDATE_RECORDS_SQL = " UNION ".join(
    [_breaks("outcomes", "run_id", field, f"coalesce({field} NOT IN ({allowed}), true)") for field, allowed in (
        ("signal_label", "'drop', 'lift', 'neutral', 'insufficient_history'"), ("confidence", "'low', 'medium', 'high'"),
        ("brief.confidence", "'low', 'medium', 'high'"), ("brief.urgency", "'low', 'medium', 'high'"),
        ("status", "'completed', 'failed', 'partial'"))]
    + [_breaks("outcomes", "run_id", f"brief.{field}", f"brief.{field} IS NULL") for field in (
        "headline", "situation", "business_impact", "most_likely_explanation", "recommended_action", "owner_function",
        "expected_benefit")]
    + [_breaks("evidence_items", "run_id || '/' || id", "evidence_type",
               "coalesce(evidence_type NOT IN ('observation', 'inference', 'external', 'memory', 'statistical'), true)"),
       _breaks("evidence_items", "run_id || '/' || id", "id",
               "(run_id, id) IN (SELECT (run_id, id) FROM evidence_items GROUP BY run_id, id HAVING count(*) > 1)"),
       _breaks("reviews", "run_id", "alignment_label", "alignment_label NOT IN ('aligned', 'partial', 'misaligned')")])
