"""DuckDB reference queries for the ``monitoring`` jobs that produce exact results."""

from collections.abc import Sequence

from tillcast.plans.shared_sql import (
    FORECASTS_WITH_ACTUALS,
    MEASURES,
    union_all_sql,
    error_metrics,
    as_double,
)


def _ks_distance_sql(columns: Sequence[str], group_keys: str) -> str:
    unpivoted = union_all_sql(
        f"""SELECT product_id, '{name}' AS column_name, {as_double(name)} AS x,
                   date > (SELECT max(date) - 30 FROM store_sales) AS is_current
            FROM store_sales WHERE date IS NOT NULL""" for name in columns
    )
    return f"""
    SELECT {group_keys}, baseline_count, current_count,
           max(abs(baseline_below * current_count - current_below * baseline_count)) AS gap,
           gap / nullif(baseline_count * current_count, 0) AS ks_distance,
           10 * gap > nullif(baseline_count * current_count, 0) AS drift
    FROM (SELECT {group_keys},
                 (sum(earlier) OVER (PARTITION BY {group_keys}))::BIGINT AS baseline_count,
                 (sum(recent) OVER (PARTITION BY {group_keys}))::BIGINT AS current_count,
                 sum(earlier) OVER up_to_x AS baseline_below, sum(recent) OVER up_to_x AS current_below
          FROM (SELECT {group_keys}, x, count(*) FILTER (NOT is_current) AS earlier, count(*) FILTER (is_current) AS recent
                FROM ({unpivoted}) WHERE x IS NOT NULL GROUP BY ALL)
          WINDOW up_to_x AS (PARTITION BY {group_keys} ORDER BY x ROWS UNBOUNDED PRECEDING))
    GROUP BY {group_keys}, baseline_count, current_count
    """


REGRESSION_METRICS_SQL = f"""
SELECT model_name, store_id, count(*) AS pair_count, {error_metrics("predicted_sales")}
FROM {FORECASTS_WITH_ACTUALS} WHERE actual IS NOT NULL GROUP BY model_name, store_id
"""

PERFORMANCE_ALERTS_SQL = f"WITH errors AS ({REGRESSION_METRICS_SQL}) " + union_all_sql(
    f"""SELECT model_name, store_id, '{metric}' AS metric, {metric} AS value, {threshold}::DOUBLE AS threshold
        FROM errors WHERE {metric} {operator} {threshold}"""
    for metric, operator, threshold in (
        ("rmse", ">", 1000),
        ("mae", ">", 500),
        ("mape", ">", 0.2),
        ("r2", "<", 0.8),
    )
)

PREDICTION_INTERVALS_SQL = f"""
WITH forecasts AS (
    SELECT *, date > max(date) OVER () - 30 AS is_recent FROM {FORECASTS_WITH_ACTUALS}
), residuals AS (
    SELECT model_name, quantile_cont(actual - predicted_sales, [0.1, 0.9, 0.025, 0.975]) AS q
    FROM forecasts WHERE NOT is_recent GROUP BY model_name
)
SELECT forecast_id, model_name, store_id, date, predicted_sales, actual,
       predicted_sales + q[1] AS lower_80, predicted_sales + q[2] AS upper_80,
       predicted_sales + q[3] AS lower_95, predicted_sales + q[4] AS upper_95
FROM forecasts LEFT JOIN residuals USING (model_name) WHERE is_recent
"""

KS_DRIFT_SQL = f"""
SELECT column_name, coalesce(baseline_count, 0) AS baseline_count, coalesce(current_count, 0) AS current_count,
       ks_distance, drift
FROM (SELECT unnest({list(MEASURES)}) AS column_name)
LEFT JOIN ({_ks_distance_sql(MEASURES, "column_name")}) USING (column_name)
"""

KS_DRIFT_BY_PRODUCT_SQL = f"""
SELECT * EXCLUDE (gap) FROM ({_ks_distance_sql(["quantity_sold", "revenue"], "product_id, column_name")})
WHERE product_id IS NOT NULL AND baseline_count > 0 AND current_count > 0
"""
