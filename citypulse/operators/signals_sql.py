"""SQL specification (DuckDB dialect) stating what the fact, baseline and signal jobs return.

Each constant is a complete query over the stored tables registered as views under their
own names. The tests run them in DuckDB and compare with the Spark jobs.
"""

# Current panel rows: strict dates, cities 0-17, the latest delivery per store, product and
# date, NaN read as null. NaN is recognised by its text form: DuckDB's comparisons and
# isnan() miss NaN values read straight from Parquet.
CURRENT_PANEL_CTE = """
current_rows AS (
  SELECT city_id, store_id, product_id, d AS dt,
         CASE WHEN lower(CAST(sale_amount AS VARCHAR)) = 'nan' THEN NULL ELSE sale_amount END AS sale_amount,
         list_transform(hours_sale, lambda x: CASE WHEN lower(CAST(x AS VARCHAR)) = 'nan' THEN NULL ELSE x END) AS hours_sale,
         stock_hour6_22_cnt, hours_stock_status,
         CASE WHEN lower(CAST(discount AS VARCHAR)) = 'nan' THEN NULL ELSE discount END AS discount,
         holiday_flag, activity_flag,
         CASE WHEN lower(CAST(precpt AS VARCHAR)) = 'nan' THEN NULL ELSE precpt END AS precpt,
         CASE WHEN lower(CAST(avg_temperature AS VARCHAR)) = 'nan' THEN NULL ELSE avg_temperature END AS avg_temperature,
         CASE WHEN lower(CAST(avg_humidity AS VARCHAR)) = 'nan' THEN NULL ELSE avg_humidity END AS avg_humidity,
         CASE WHEN lower(CAST(avg_wind_level AS VARCHAR)) = 'nan' THEN NULL ELSE avg_wind_level END AS avg_wind_level
  FROM (
    SELECT *, CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS d
    FROM store_panel
    WHERE city_id BETWEEN 0 AND 17 AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  )
  WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id, d ORDER BY ingested_at DESC) = 1
)"""

# One aggregate per hour (DuckDB cannot aggregate inside a list comprehension): element h
# sums, or averages, only rows whose array has all 24 elements.
HOURLY_SALES_LIST = "[" + ", ".join(
    f"coalesce(sum(CASE WHEN len(hours_sale) = 24 THEN hours_sale[{h + 1}] END), 0.0)"
    for h in range(24)) + "]"
HOURLY_STOCKOUT_LIST = "[" + ", ".join(
    f"avg(CASE WHEN len(hours_stock_status) = 24 THEN CAST(hours_stock_status[{h + 1}] AS DOUBLE) END)"
    for h in range(24)) + "]"

SALES_FACTS_SQL = "WITH" + CURRENT_PANEL_CTE + """
SELECT city_id, dt, sum(sale_amount) AS total_sales, count(DISTINCT store_id) AS store_count,
       count(*) AS product_count, count(*) FILTER (WHERE sale_amount > 0) AS active_product_count,
       sum(sale_amount) / count(*) AS avg_sales_per_product,
       """ + HOURLY_SALES_LIST + """ AS hourly_sales
FROM current_rows GROUP BY city_id, dt
"""

INVENTORY_FACTS_SQL = "WITH" + CURRENT_PANEL_CTE + """
SELECT city_id, dt, avg(stock_hour6_22_cnt) AS avg_stockout_hours,
       count(*) FILTER (WHERE stock_hour6_22_cnt > 0) AS stockout_product_count,
       (count(*) FILTER (WHERE stock_hour6_22_cnt > 0)) / count(*) AS stockout_product_rate,
       count(*) FILTER (WHERE stock_hour6_22_cnt >= 8) AS severe_stockout_product_count,
       (count(*) FILTER (WHERE stock_hour6_22_cnt >= 8)) / count(*) AS severe_stockout_product_rate,
       count(*) FILTER (WHERE stock_hour6_22_cnt = 16) AS full_stockout_product_count,
       (count(*) FILTER (WHERE stock_hour6_22_cnt = 16)) / count(*) AS full_stockout_product_rate,
       """ + HOURLY_STOCKOUT_LIST + """ AS hourly_stockout_rate
FROM current_rows GROUP BY city_id, dt
"""

PRICING_FACTS_SQL = "WITH" + CURRENT_PANEL_CTE + """
SELECT city_id, dt, avg(discount) AS avg_discount, min(discount) AS min_discount,
       count(*) FILTER (WHERE discount < 0.999) AS discounted_product_count,
       (count(*) FILTER (WHERE discount < 0.999)) / count(*) AS discounted_product_rate,
       count(*) FILTER (WHERE discount < 0.5) AS deep_discounted_product_count,
       (count(*) FILTER (WHERE discount < 0.5)) / count(*) AS deep_discounted_product_rate
FROM current_rows GROUP BY city_id, dt
"""

PROMOTION_FACTS_SQL = "WITH" + CURRENT_PANEL_CTE + """
SELECT city_id, dt, sum(activity_flag) AS activity_product_count,
       avg(activity_flag) AS activity_product_rate,
       coalesce(sum(sale_amount) FILTER (WHERE activity_flag = 1), 0.0) AS activity_sales,
       CASE WHEN sum(sale_amount) <> 0
            THEN coalesce(sum(sale_amount) FILTER (WHERE activity_flag = 1), 0.0) / sum(sale_amount)
            ELSE 0.0 END AS activity_sales_share
FROM current_rows GROUP BY city_id, dt
"""

WEATHER_FACTS_SQL = "WITH" + CURRENT_PANEL_CTE + """
SELECT city_id, dt, avg(precpt) AS precpt, avg(avg_temperature) AS avg_temperature,
       avg(avg_humidity) AS avg_humidity, avg(avg_wind_level) AS avg_wind_level
FROM current_rows GROUP BY city_id, dt
"""

# Holiday names per date: smallest holiday_id among ranges containing the date.
HOLIDAY_DAYS_CTE = """
holiday_days AS (
  SELECT CAST(g.d AS DATE) AS dt, arg_min(lower(trim(holiday_name)), holiday_id) AS holiday_name,
         min(holiday_id) AS holiday_id
  FROM holiday_ranges,
       LATERAL (SELECT unnest(generate_series(start_date::TIMESTAMP, end_date::TIMESTAMP,
                                              INTERVAL 1 DAY)) AS d) g
  WHERE start_date <= end_date
  GROUP BY 1
)"""

CALENDAR_FACTS_SQL = "WITH" + CURRENT_PANEL_CTE + "," + HOLIDAY_DAYS_CTE + """
SELECT f.city_id, f.dt, f.holiday_flag, lower(dayname(f.dt)) AS weekday,
       isodow(f.dt) >= 6 AS is_weekend,
       coalesce(h.holiday_name, CASE WHEN isodow(f.dt) >= 6 THEN 'weekend' ELSE 'normal_weekday' END)
         AS holiday_name_inferred
FROM (SELECT city_id, dt, max(holiday_flag) = 1 AS holiday_flag FROM current_rows GROUP BY 1, 2) f
LEFT JOIN holiday_days h ON h.dt = f.dt
"""

TAG_HOLIDAYS_SQL = "WITH" + HOLIDAY_DAYS_CTE + """,
dates AS (
  SELECT DISTINCT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS dt FROM store_panel
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT d.dt,
       coalesce(h.holiday_name, CASE WHEN isodow(d.dt) >= 6 THEN 'weekend' ELSE 'normal_weekday' END)
         AS holiday_name,
       h.holiday_id
FROM dates d LEFT JOIN holiday_days h ON h.dt = d.dt WHERE d.dt IS NOT NULL
"""

DAILY_CTE = CURRENT_PANEL_CTE + """,
daily AS (SELECT city_id, dt, sum(sale_amount) AS total_sales FROM current_rows GROUP BY 1, 2)"""

GOALS_CTE = DAILY_CTE + """,
framed AS (
  SELECT *,
    count(total_sales) OVER (PARTITION BY city_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rn,
    avg(total_sales) OVER (PARTITION BY city_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS ra,
    count(total_sales) OVER (PARTITION BY city_id, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS sn,
    avg(total_sales) OVER (PARTITION BY city_id, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS sa
  FROM daily
),
goals AS (
  SELECT city_id, dt, total_sales,
         coalesce(CASE WHEN sn >= 3 THEN sa END, CASE WHEN rn >= 3 THEN ra END) AS expected_sales,
         CASE WHEN sn >= 3 THEN 'same_weekday_4w' WHEN rn >= 3 THEN 'recent_7d'
              ELSE 'insufficient_history' END AS goal_method,
         CASE WHEN rn >= 3 THEN ra END AS recent_7d_avg_sales,
         CASE WHEN sn >= 3 THEN sa END AS same_weekday_4w_avg_sales
  FROM framed
)"""

EXPECTED_SALES_SQL = "WITH" + GOALS_CTE + """
SELECT city_id, dt, expected_sales, goal_method, recent_7d_avg_sales, same_weekday_4w_avg_sales
FROM goals
"""

SIGNALS_CTE = GOALS_CTE + "," + HOLIDAY_DAYS_CTE + """,
dev AS (
  SELECT g.*, CASE WHEN expected_sales > 0
                   THEN (total_sales - expected_sales) / expected_sales * 100 END AS deviation_pct,
         h.dt IS NOT NULL AS in_range
  FROM goals g LEFT JOIN holiday_days h ON h.dt = g.dt
),
labelled AS (
  SELECT *, abs(deviation_pct) AS abs_deviation_pct,
         CASE WHEN expected_sales IS NULL THEN 'insufficient_history'
              WHEN deviation_pct <= -10 THEN 'drop' WHEN deviation_pct >= 25 THEN 'lift'
              ELSE 'neutral' END AS signal_label
  FROM dev
),
graded AS (
  SELECT *, CASE WHEN signal_label NOT IN ('drop', 'lift') THEN 'none'
                 WHEN abs_deviation_pct < 15 THEN 'weak' WHEN abs_deviation_pct < 25 THEN 'moderate'
                 WHEN abs_deviation_pct < 40 THEN 'strong' ELSE 'extreme' END AS signal_strength
  FROM labelled
),
signals AS (
  SELECT city_id, dt, total_sales, expected_sales, goal_method, deviation_pct, abs_deviation_pct,
         signal_label, signal_strength,
         CASE WHEN deviation_pct IS NULL THEN 0.0
              ELSE floor((abs_deviation_pct
                          + CASE WHEN signal_strength IN ('strong', 'extreme') THEN 10.0 ELSE 0.0 END
                          + CASE WHEN in_range THEN 5.0 ELSE 0.0 END) * 10000 + 0.5 + 1e-9) / 10000 END
           AS priority_score,
         'build-0001' AS build_version
  FROM graded
)"""

BUILD_SIGNALS_SQL = "WITH" + SIGNALS_CTE + "\nSELECT * FROM signals\n"

TRIGGERED_DAYS_SQL = "WITH" + SIGNALS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY priority_score DESC, city_id, dt) AS INTEGER) AS rank,
       city_id, dt, signal_label, deviation_pct, priority_score
FROM signals WHERE signal_label IN ('drop', 'lift')
"""

MATERIALITY_SQL = "WITH" + SIGNALS_CTE + """
SELECT city_id, dt, abs_deviation_pct,
       CASE WHEN abs_deviation_pct >= 10 THEN 'pass' ELSE 'warn_borderline' END AS status
FROM signals
"""

SIGNAL_EVIDENCE_SQL = "WITH" + SIGNALS_CTE + """
SELECT s.city_id, s.dt, s.signal_label, s.deviation_pct, CAST(-10.0 AS DOUBLE) AS drop_threshold,
       CAST(25.0 AS DOUBLE) AS lift_threshold
FROM signals s WHERE (s.city_id, s.dt) IN (SELECT city_id, dt FROM scenarios)
"""

CITY_TIMELINE_SQL = "WITH" + SIGNALS_CTE + """
SELECT city_id, dt, total_sales AS actual,
       CASE WHEN expected_sales IS NULL OR expected_sales = 0 THEN total_sales ELSE expected_sales END
         AS goal, signal_label
FROM signals
"""

FORECAST_SIGNALS_SQL = "WITH" + DAILY_CTE + """,
fc AS (
  SELECT city_id, dt, forecast_sales FROM forecast_feed
  QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY submitted_at DESC) = 1
),
j AS (
  SELECT d.city_id, d.dt, d.total_sales, fc.forecast_sales,
         CASE WHEN fc.forecast_sales > 0
              THEN (d.total_sales - fc.forecast_sales) / fc.forecast_sales * 100 END AS deviation_pct
  FROM daily d LEFT JOIN fc ON fc.city_id = d.city_id AND fc.dt = d.dt
)
SELECT *, CASE WHEN forecast_sales IS NULL OR forecast_sales = 0 THEN 'insufficient_history'
               WHEN deviation_pct <= -10 THEN 'drop' WHEN deviation_pct >= 25 THEN 'lift'
               ELSE 'neutral' END AS signal_label
FROM j
"""

RECENT_BASELINE_SQL = "WITH" + DAILY_CTE + """,
b AS (
  SELECT city_id, dt, total_sales,
    avg(total_sales) OVER (PARTITION BY city_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
    CAST(count(total_sales) OVER (PARTITION BY city_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS INTEGER) AS history_rows
  FROM daily
)
SELECT city_id, dt, total_sales, baseline,
       CASE WHEN baseline > 0 THEN (total_sales - baseline) / baseline * 100 END AS pct_change, history_rows
FROM b
"""

SAME_WEEKDAY_BASELINE_SQL = "WITH" + DAILY_CTE + """,
b AS (
  SELECT city_id, dt, total_sales,
    avg(total_sales) OVER (PARTITION BY city_id, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline,
    CAST(count(total_sales) OVER (PARTITION BY city_id, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS INTEGER) AS history_rows
  FROM daily
)
SELECT city_id, dt, total_sales, baseline,
       CASE WHEN baseline > 0 THEN (total_sales - baseline) / baseline * 100 END AS pct_change, history_rows
FROM b
"""

PERIOD_CHANGES_SQL = "WITH" + DAILY_CTE + """,
b AS (
  SELECT city_id, dt, total_sales,
    lag(total_sales) OVER (PARTITION BY city_id ORDER BY dt) AS p,
    avg(total_sales) OVER (PARTITION BY city_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS r,
    avg(total_sales) OVER (PARTITION BY city_id, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS s
  FROM daily
)
SELECT city_id, dt, total_sales,
       CASE WHEN p > 0 THEN (total_sales - p) / p * 100 END AS pct_vs_prev,
       CASE WHEN r > 0 THEN (total_sales - r) / r * 100 END AS pct_vs_7row,
       CASE WHEN s > 0 THEN (total_sales - s) / s * 100 END AS pct_vs_same_weekday
FROM b
"""

# Every city-day fact column the profile, evidence and investigation queries read.
FACTS_CTE = CURRENT_PANEL_CTE + """,
facts AS (
  SELECT city_id, dt, sum(sale_amount) AS total_sales, count(DISTINCT store_id) AS store_count,
         count(*) AS product_count,
         (count(*) FILTER (WHERE stock_hour6_22_cnt > 0)) / count(*) AS stockout_product_rate,
         avg(discount) AS avg_discount,
         (count(*) FILTER (WHERE discount < 0.999)) / count(*) AS discounted_product_rate,
         avg(activity_flag) AS activity_product_rate,
         avg(precpt) AS precpt, avg(avg_temperature) AS avg_temperature,
         max(holiday_flag) = 1 AS holiday_flag
  FROM current_rows GROUP BY city_id, dt
)"""

TRIGGERED_OLDEST_FIRST_SQL = "WITH" + SIGNALS_CTE + """
SELECT city_id, dt, row_number() OVER (PARTITION BY city_id ORDER BY dt) AS position, signal_label,
       deviation_pct
FROM signals WHERE signal_label IN ('drop', 'lift')
"""

# The panel as it stood a day after each date, rebuilt in full for every date.
RESTATED_SIGNALS_SQL = "WITH" + SIGNALS_CTE + """,
versions AS (
  SELECT city_id, store_id, product_id, CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS dt, ingested_at,
         CASE WHEN lower(CAST(sale_amount AS VARCHAR)) = 'nan' THEN NULL ELSE sale_amount END AS sale_amount
  FROM store_panel
  WHERE city_id BETWEEN 0 AND 17 AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
seen AS (
  SELECT c.day, v.* FROM (SELECT DISTINCT dt AS day FROM versions) c
  JOIN versions v ON v.dt <= c.day AND CAST(v.ingested_at AS DATE) <= c.day + 1
  QUALIFY row_number() OVER (PARTITION BY c.day, store_id, product_id, v.dt ORDER BY ingested_at DESC) = 1
),
series AS (SELECT day, city_id, dt, sum(sale_amount) AS total_sales FROM seen GROUP BY ALL),
history AS (
  SELECT *, count(total_sales) OVER recent AS rn, avg(total_sales) OVER recent AS ra,
         count(total_sales) OVER same AS sn, avg(total_sales) OVER same AS sa
  FROM series
  WINDOW recent AS (PARTITION BY day, city_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         same AS (PARTITION BY day, city_id, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
firsts AS (
  SELECT city_id, dt, total_sales, CASE WHEN sn >= 3 THEN sa WHEN rn >= 3 THEN ra END AS goal
  FROM history WHERE dt = day
),
labels AS (
  SELECT city_id, dt, total_sales AS first_sales,
         CASE WHEN goal IS NULL THEN 'insufficient_history'
              WHEN goal > 0 AND (total_sales - goal) / goal * 100 <= -10 THEN 'drop'
              WHEN goal > 0 AND (total_sales - goal) / goal * 100 >= 25 THEN 'lift' ELSE 'neutral' END AS first_label
  FROM firsts
)
SELECT s.city_id, s.dt, first_sales, s.total_sales AS current_sales, first_label, s.signal_label AS current_label,
       first_label IS DISTINCT FROM s.signal_label AS restated
FROM signals s LEFT JOIN labels l ON l.city_id = s.city_id AND l.dt = s.dt
"""

STOCKOUT_IMPACT_SQL = "WITH" + CURRENT_PANEL_CTE + """,
rated AS (
  SELECT r.city_id, r.dt, r.stock_hour6_22_cnt / 16 AS share,
         (SELECT avg(e.sale_amount) FROM current_rows e
          WHERE e.store_id = r.store_id AND e.product_id = r.product_id AND e.dt < r.dt AND e.stock_hour6_22_cnt = 0) AS velocity
  FROM current_rows r
)
SELECT city_id, dt, count(velocity) AS rated_rows, avg(share) FILTER (WHERE velocity IS NOT NULL) AS stockout_share,
       CASE WHEN sum(velocity) > 0 THEN sum(velocity * share) / sum(velocity) END AS weighted_stockout_share,
       coalesce(sum(velocity * share), 0) AS sales_at_risk
FROM rated GROUP BY city_id, dt
"""
