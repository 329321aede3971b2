"""SQL specification (DuckDB dialect) stating what the hourly and residual queries return."""

from citypulse.operators.signals_sql import (CURRENT_PANEL_CTE, DAILY_CTE, HOURLY_SALES_LIST,
                                            HOURLY_STOCKOUT_LIST)

HOURLY_CTE = CURRENT_PANEL_CTE + """,
hourly AS (
  SELECT city_id, dt, sum(sale_amount) AS total_sales, """ + HOURLY_SALES_LIST + """ AS hs, """ + HOURLY_STOCKOUT_LIST + """ AS hr
  FROM current_rows GROUP BY city_id, dt
),
hours AS (
  SELECT city_id, dt, CAST(h AS INTEGER) AS hour, hs[h + 1] AS sales, hr[h + 1] AS rate,
         list_sum(hs) AS total, total_sales
  FROM hourly, range(24) t(h)
)"""

INTRADAY_PROFILE_SQL = "WITH" + HOURLY_CTE + """
SELECT city_id, dt, hour, sales,
       CASE WHEN total > 0 THEN floor(sales / total * 100 * 100 + 0.5 + 1e-9) / 100 ELSE 0.0 END AS share_pct,
       rate AS stockout_rate
FROM hours
"""

INTRADAY_SHIFT_SQL = "WITH" + HOURLY_CTE + """,
sh AS (
  SELECT city_id, dt, hour, CASE WHEN total_sales > 0 THEN sales / total_sales * 100 ELSE 0.0 END AS share
  FROM hours
),
b AS (
  SELECT *, coalesce(avg(share) OVER (PARTITION BY city_id, hour ORDER BY dt
                                      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0) AS baseline
  FROM sh
),
d AS (SELECT *, floor((share - baseline) * 100 + 0.5 + 1e-9) / 100 AS delta FROM b)
SELECT city_id, dt,
       CAST(row_number() OVER (PARTITION BY city_id, dt ORDER BY abs(delta) DESC, hour) AS INTEGER)
         AS rank,
       hour, floor(share * 100 + 0.5 + 1e-9) / 100 AS share_pct, floor(baseline * 100 + 0.5 + 1e-9) / 100 AS baseline_pct,
       delta AS delta_pct
FROM d
QUALIFY rank <= 4
"""

INTRADAY_ZSCORES_SQL = "WITH" + HOURLY_CTE + """,
s AS (SELECT city_id, dt, hour, sales / CASE WHEN total > 0 THEN total ELSE 1.0 END AS share,
             rate FROM hours),
m AS (
  SELECT *, median(share) OVER (PARTITION BY city_id, hour) AS med,
         stddev_pop(share) OVER (PARTITION BY city_id, hour) AS sd
  FROM s
)
SELECT city_id, dt, hour, share,
       CASE WHEN sd = 0 THEN 0.0 ELSE (share - med) / sd END AS zscore, rate AS stockout_rate
FROM m
"""

RESIDUAL_SIGNALS_SQL = "WITH" + DAILY_CTE + """,
t AS (
  SELECT city_id, dt,
         total_sales - avg(total_sales) OVER (PARTITION BY city_id ORDER BY dt
                                              ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS detrended,
         row_number() OVER (PARTITION BY city_id ORDER BY dt) AS pos
  FROM daily
),
r AS (
  SELECT *, detrended - avg(detrended) OVER (PARTITION BY city_id, isodow(dt)) AS residual FROM t
),
m AS (SELECT *, median(residual) OVER (PARTITION BY city_id) AS med FROM r),
a AS (SELECT *, median(abs(residual - med)) OVER (PARTITION BY city_id) AS mad FROM m)
SELECT city_id, dt, residual,
       CASE WHEN mad <> 0 THEN 0.6745 * (residual - med) / mad END AS robust_z,
       coalesce(abs(CASE WHEN mad <> 0 THEN 0.6745 * (residual - med) / mad END) > 3.5, false)
         AS is_outlier
FROM a WHERE pos > 7
"""
