"""DuckDB reference queries for the ``rollups`` jobs."""

from tillcast.plans.shared_sql import DAILY_TRAFFIC, as_double

PRODUCT_DAILY_SALES_SQL = f"""
SELECT date, store_id, product_id, category,
       coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold,
       coalesce(sum({as_double("revenue")}), 0) AS sales,
       coalesce(sum({as_double("cost")}), 0) AS cost,
       coalesce(sum({as_double("profit")}), 0) AS profit,
       avg({as_double("discount_percent")}) AS discount_percent,
       avg(unit_price) AS unit_price
FROM store_sales
WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
"""

PROMOTION_SUMMARY_SQL = f"""
SELECT date, product_id, max({as_double("discount_percent")}) AS discount_percent, 1 AS has_promotion
FROM promotions WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY date, product_id
"""

TRAFFIC_SUMMARY_SQL = f"SELECT * FROM {DAILY_TRAFFIC}"

ENRICHED_PRODUCT_DAYS_SQL = f"""
SELECT date, store_id, product_id, category, sales, quantity_sold,
       EXISTS (SELECT 1 FROM promotions p WHERE p.date = d.date AND p.product_id = d.product_id)::INT
           AS has_promotion,
       customer_traffic, is_holiday
FROM ({PRODUCT_DAILY_SALES_SQL}) d LEFT JOIN {DAILY_TRAFFIC} USING (date, store_id)
"""

TRAINING_TABLE_SQL = f"""
SELECT date, store_id, sum(sales) AS sales, avg(has_promotion) AS has_promotion,
       sum(quantity_sold)::BIGINT AS quantity_sold, sum(profit) AS profit,
       max(customer_traffic) AS customer_traffic, bool_or(is_holiday) AS is_holiday
FROM ({ENRICHED_PRODUCT_DAYS_SQL})
JOIN (SELECT date, store_id, product_id, category, profit FROM ({PRODUCT_DAILY_SALES_SQL}))
     USING (date, store_id, product_id, category)
GROUP BY ALL
"""

DENSE_PANEL_SQL = f"""
WITH pairs AS (
    SELECT store_id, product_id FROM store_sales UNION SELECT store_id, product_id FROM inventory
), panel AS (
    SELECT unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM store_sales))::DATE AS date, *
    FROM pairs WHERE store_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT date, store_id, product_id, coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold,
       coalesce(sum({as_double("revenue")}), 0) AS sales, count(sale_id) > 0 AS observed
FROM panel LEFT JOIN store_sales USING (date, store_id, product_id) GROUP BY ALL
"""
