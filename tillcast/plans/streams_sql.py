"""DuckDB batch reference queries for the final state of the ``streams`` jobs."""

from tillcast.plans.shared_sql import (
    BY_STORE,
    FORECASTS_WITH_ACTUALS,
    union_all_sql,
    daily_sales,
    error_metrics,
    lags,
    listed,
    as_double,
    rolling,
    with_columns,
)
from tillcast.plans.uploads_sql import (
    CONTRACT_VIOLATIONS_SQL,
    CONTRACT_COLUMNS,
    TYPED_UPLOADS,
)

STREAM_FEATURE_REFRESH_SQL = "SELECT * FROM " + with_columns(
    daily_sales("store_id"), lags() | rolling(["mean"]), BY_STORE
)

STREAM_LAND_SALES_SQL = f"""
SELECT date, count(*) AS row_count, count(*) - count(DISTINCT sale_id) AS duplicate_rows,
       count(*) FILTER (received_at::DATE - date > 1) AS late_rows, coalesce(sum({as_double("revenue")}), 0) AS revenue
FROM store_sales GROUP BY date
"""

STREAM_UPLOAD_QUARANTINE_SQL = f"""
WITH failures AS (
    SELECT row_id, string_agg(column_name, ',' ORDER BY list_position({list(CONTRACT_COLUMNS)}, column_name)) AS failed
    FROM ({CONTRACT_VIOLATIONS_SQL}) GROUP BY row_id
)
SELECT row_id, upload_id, CASE WHEN failed IS NULL THEN 'accepted' ELSE 'quarantined' END AS status,
       coalesce(failed, '') AS failed_columns,
       {listed(f"CASE WHEN failed IS NULL THEN typed_{name} END AS {name}" for name in CONTRACT_COLUMNS)}
FROM {TYPED_UPLOADS} LEFT JOIN failures USING (row_id)
"""

STREAM_MEAN_SHIFT_SQL = union_all_sql(f"""
    SELECT product_id, week_start, '{name}' AS column_name, value_count, current_mean, train_mean, train_std,
           coalesce(abs(current_mean - train_mean) > 3 * train_std + 1e-9, false) AS shifted
    FROM (SELECT product_id, date_trunc('week', date)::DATE AS week_start, count(*) AS value_count,
                 avg({name}) AS current_mean
          FROM store_sales WHERE date >= DATE '2024-01-01' AND product_id IS NOT NULL AND {name} IS NOT NULL
          GROUP BY ALL)
    LEFT JOIN (SELECT product_id, avg({name}) AS train_mean, stddev_samp({name}) AS train_std
               FROM store_sales WHERE date < DATE '2024-01-01' GROUP BY ALL) USING (product_id)
    """ for name in ("quantity_sold", "unit_price"))

STREAM_PERFORMANCE_MONITOR_SQL = f"""
SELECT * EXCLUDE (mse), coalesce(rmse > 1000 OR mae > 500 OR mape > 0.2 OR r2 < 0.8, false) AS alert
FROM (SELECT model_name, date_trunc('week', date)::DATE AS week_start, count(*) AS pair_count,
             {error_metrics("predicted_sales")}
      FROM {FORECASTS_WITH_ACTUALS} WHERE actual IS NOT NULL GROUP BY model_name, week_start)
"""
