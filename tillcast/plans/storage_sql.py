"""DuckDB reference queries for the ``storage`` jobs."""

from tillcast.plans.shared_sql import listed, as_double

LAND_RETAIL_DATASET_SQL = """
WITH landed(table_name, folder, date) AS (
    SELECT 'store_sales', strftime(date, 'year=%Y/month=%m/day=%d'), date FROM store_sales
    UNION ALL SELECT 'store_traffic', strftime(date, 'year=%Y/month=%m/day=%d'), date FROM store_traffic
    UNION ALL SELECT 'inventory', printf('year=%04d/week=%02d', isoyear(date), week(date)), date
              FROM inventory WHERE isodow(date) = 7
    UNION ALL SELECT 'promotions', '', date FROM promotions
    UNION ALL SELECT 'store_events', '', date FROM store_events
)
SELECT table_name, folder, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM landed WHERE folder IS NOT NULL GROUP BY ALL
"""

WEEKLY_INVENTORY_SNAPSHOT_SQL = """
SELECT isoyear(date)::INT AS year, week(date)::INT AS week, * FROM inventory WHERE isodow(date) = 7
"""

REPLACE_DAILY_PARTITIONS_SQL = f"""
SELECT date, CASE WHEN bool_or(received_at::DATE - date > 1) THEN 2 ELSE 1 END AS load_no,
       count(*) AS row_count, coalesce(sum({as_double("revenue")}), 0) AS revenue
FROM store_sales WHERE date IS NOT NULL GROUP BY date
"""

FIRST_N_PARTITIONS_SQL = f"""
SELECT sale_id, date, store_id, product_id, category, quantity_sold, unit_price,
       {listed(f"{as_double(name)} AS {name}" for name in ("discount_percent", "revenue", "cost", "profit"))}
FROM store_sales
WHERE date IN (SELECT DISTINCT date FROM store_sales WHERE date IS NOT NULL ORDER BY date LIMIT 50)
"""

ORDER_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY store_id NULLS LAST, product_id NULLS LAST, date NULLS LAST, sale_id) - 1
           AS position,
       sale_id, store_id, product_id, date, {as_double("revenue")} AS revenue
FROM store_sales
"""
