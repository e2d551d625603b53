"""DuckDB reference query for the naive backtest, the only ``forecasting`` job that does not fit a model."""

from tillcast.plans.shared_sql import daily_sales, error_metrics

NAIVE_BACKTEST_FOLDS_SQL = f"""
WITH days AS (
    SELECT store_id, date, round(sales, 2) AS actual FROM {daily_sales("store_id")} WHERE sales IS NOT NULL
), blocks AS (
    SELECT *, min(date) OVER (PARTITION BY fold) AS test_start, max(date) OVER (PARTITION BY fold) AS test_end
    FROM (SELECT date, (ntile(6) OVER (ORDER BY date) - 1)::INT AS fold FROM (SELECT DISTINCT date FROM days))
)
SELECT fold, test_start, test_end, count(*) AS scored_rows, {error_metrics("repeated")}
FROM days JOIN blocks USING (date)
JOIN (SELECT store_id, date + 7 AS date, actual AS repeated FROM days) USING (store_id, date)
WHERE fold > 0 GROUP BY fold, test_start, test_end
"""
