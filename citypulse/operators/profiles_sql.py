"""SQL specification (DuckDB dialect) stating what the profile queries return.

Each constant is a complete query over the stored tables registered as views under their
own names; the tests run them in DuckDB and compare with the Spark jobs.
"""

from citypulse.operators.signals_sql import DAILY_CTE, FACTS_CTE, HOLIDAY_DAYS_CTE, SIGNALS_CTE

FLEET_SUMMARY_SQL = "WITH" + DAILY_CTE + """
SELECT count(DISTINCT city_id) AS city_count, count(DISTINCT dt) AS day_count,
       min(dt) AS first_dt, max(dt) AS last_dt, avg(total_sales) AS mean_daily_sales
FROM daily
"""

WEEKDAY_PATTERN_SQL = "WITH" + DAILY_CTE + """
SELECT lower(dayname(dt)) AS "group", avg(total_sales) AS mean_sales, count(*) AS days
FROM daily GROUP BY 1
UNION ALL
SELECT CASE WHEN isodow(dt) >= 6 THEN 'weekend' ELSE 'weekday' END, avg(total_sales), count(*)
FROM daily GROUP BY 1
"""

HOLIDAY_CALENDAR_SQL = "WITH" + FACTS_CTE + "," + HOLIDAY_DAYS_CTE + """
SELECT DISTINCT f.dt,
       coalesce(h.holiday_name, CASE WHEN isodow(f.dt) >= 6 THEN 'weekend' ELSE 'normal_weekday' END)
         AS holiday_name
FROM facts f LEFT JOIN holiday_days h ON h.dt = f.dt
WHERE f.holiday_flag
"""

CITY_NORMALS_SQL = "WITH" + DAILY_CTE + """
SELECT city_id, avg(total_sales) AS mean_sales, stddev_samp(total_sales) AS std_sales,
       min(total_sales) AS min_sales, max(total_sales) AS max_sales, count(*) AS days
FROM daily GROUP BY city_id
"""

DENSITY_TIERS_SQL = "WITH" + FACTS_CTE + """
SELECT CASE WHEN store_count > 100 THEN 'tier_1' WHEN store_count >= 20 THEN 'tier_2'
            ELSE 'tier_3' END AS tier,
       avg(total_sales) AS mean_sales, count(*) AS days
FROM facts GROUP BY 1
"""

CITY_QUANTILES_SQL = "WITH" + DAILY_CTE + """,
q AS (
  SELECT city_id, quantile_cont(total_sales, 0.25) AS p25, quantile_cont(total_sales, 0.5) AS p50,
         quantile_cont(total_sales, 0.75) AS p75, avg(total_sales) AS m
  FROM daily GROUP BY city_id
),
w AS (
  SELECT d.city_id, CAST(isodow(d.dt) - 1 AS INTEGER) AS wd,
         CASE WHEN q.m <> 0 THEN avg(d.total_sales) / q.m END AS ratio
  FROM daily d JOIN q USING (city_id) GROUP BY d.city_id, wd, q.m
)
SELECT q.city_id, p25, p50, p75,
       (SELECT map(list(wd ORDER BY wd), list(ratio ORDER BY wd)) FROM w WHERE w.city_id = q.city_id)
         AS weekday_index
FROM q
"""

CITY_OVERVIEW_SQL = "WITH" + SIGNALS_CTE + """
SELECT city_id, avg(total_sales) AS mean_sales, stddev_pop(total_sales) AS std_pop_sales,
       count(*) FILTER (WHERE signal_label IN ('drop', 'lift')) AS triggered_days
FROM signals GROUP BY city_id
"""

SIGNAL_HEATMAP_SQL = "WITH" + SIGNALS_CTE + """,
ranks AS (
  SELECT city_id, CAST(row_number() OVER (ORDER BY avg(total_sales) DESC, city_id) AS INTEGER)
           AS city_rank
  FROM signals GROUP BY city_id
),
grid AS (SELECT r.city_id, r.city_rank, d.dt FROM ranks r, (SELECT DISTINCT dt FROM signals) d)
SELECT g.city_id, g.dt, g.city_rank, coalesce(s.signal_label, 'neutral') AS signal_label,
       s.deviation_pct
FROM grid g LEFT JOIN signals s ON s.city_id = g.city_id AND s.dt = g.dt
"""

TRIGGER_RATES_SQL = "WITH" + SIGNALS_CTE + """,
c AS (
  SELECT city_id, count(*) FILTER (WHERE signal_label <> 'insufficient_history') AS eligible_days,
         count(*) FILTER (WHERE signal_label = 'drop') AS drop_days,
         count(*) FILTER (WHERE signal_label = 'lift') AS lift_days
  FROM signals GROUP BY ROLLUP (city_id)
)
SELECT *, CASE WHEN eligible_days > 0 THEN (drop_days + lift_days) / eligible_days END
  AS trigger_rate
FROM c
"""

BASELINE_STABILITY_SQL = "WITH" + DAILY_CTE + """,
b AS (
  SELECT city_id, dt, total_sales,
    lag(total_sales) OVER (PARTITION BY city_id ORDER BY dt) AS p,
    avg(total_sales) OVER (PARTITION BY city_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS r,
    avg(total_sales) OVER (PARTITION BY city_id, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS s
  FROM daily
)
SELECT city_id, avg(total_sales) AS mean_sales, stddev_samp(total_sales) AS std_sales,
       stddev_samp(CASE WHEN p > 0 THEN (total_sales - p) / p * 100 END) AS std_vs_prev,
       stddev_samp(CASE WHEN r > 0 THEN (total_sales - r) / r * 100 END) AS std_vs_7row,
       stddev_samp(CASE WHEN s > 0 THEN (total_sales - s) / s * 100 END) AS std_vs_same_weekday
FROM b GROUP BY city_id
"""

DRIVER_CORRELATIONS_SQL = "WITH" + FACTS_CTE + """,
base AS (
  SELECT *, total_sales / nullif(avg(total_sales) OVER (PARTITION BY city_id), 0) AS norm_sales,
         count(*) OVER (PARTITION BY city_id) AS days
  FROM facts
),
long AS (
  UNPIVOT (SELECT city_id, dt, norm_sales, days, stockout_product_rate, avg_discount,
                  activity_product_rate, precpt, avg_temperature FROM base)
  ON stockout_product_rate, avg_discount, activity_product_rate, precpt, avg_temperature
  INTO NAME driver VALUE v
),
agg AS (
  SELECT city_id, driver, regr_sxy(norm_sales, v) AS sxy, regr_sxx(norm_sales, v) AS sxx,
         regr_syy(norm_sales, v) AS syy, regr_count(norm_sales, v) AS pairs
  FROM long WHERE days >= 7 GROUP BY city_id, driver
)
SELECT city_id, driver,
       CASE WHEN pairs >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS correlation,
       CAST(pairs AS BIGINT) AS pairs
FROM agg
UNION ALL
SELECT DISTINCT b.city_id, d.driver, NULL, 0
FROM base b, (VALUES ('stockout_product_rate'), ('avg_discount'), ('activity_product_rate'),
                     ('precpt'), ('avg_temperature')) d(driver)
WHERE b.days >= 7 AND NOT EXISTS (SELECT 1 FROM agg a WHERE a.city_id = b.city_id AND a.driver = d.driver)
"""

SEGMENT_FEATURES_SQL = "WITH" + FACTS_CTE + """,
raw AS (
  SELECT city_id, avg(total_sales) AS a, stddev_samp(total_sales) AS b,
         avg(stockout_product_rate) AS c, avg(discounted_product_rate) AS d,
         avg(activity_product_rate) AS e
  FROM facts GROUP BY city_id
),
s AS (
  SELECT avg(a) ma, stddev_pop(a) sa, avg(b) mb, stddev_pop(b) sb, avg(c) mc, stddev_pop(c) sc,
         avg(d) md, stddev_pop(d) sd, avg(e) me, stddev_pop(e) se
  FROM raw
)
SELECT city_id,
       CASE WHEN coalesce(sa, 0) = 0 THEN 0.0 ELSE (a - ma) / sa END AS z_mean_sales,
       CASE WHEN coalesce(sb, 0) = 0 THEN 0.0 ELSE (b - mb) / sb END AS z_std_sales,
       CASE WHEN coalesce(sc, 0) = 0 THEN 0.0 ELSE (c - mc) / sc END AS z_stockout_rate,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (d - md) / sd END AS z_discounted_rate,
       CASE WHEN coalesce(se, 0) = 0 THEN 0.0 ELSE (e - me) / se END AS z_activity_rate
FROM raw, s
"""
