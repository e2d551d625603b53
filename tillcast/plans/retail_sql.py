"""DuckDB reference queries for the ``retail`` jobs."""

from tillcast.plans.shared_sql import HOLIDAYS, DAILY_TRAFFIC, as_double

_EFFECTIVE_PROMOTIONS = f"""(
    SELECT date, product_id, promotion_id, {as_double("discount_percent")} AS discount FROM promotions
    QUALIFY row_number() OVER (PARTITION BY date, product_id ORDER BY promotion_id) = 1
)"""

_EFFECTIVE_EVENTS = f"""(
    SELECT date, store_id, event_id, event_type, {as_double("impact")} AS impact FROM store_events
    QUALIFY row_number() OVER (
        PARTITION BY date, store_id ORDER BY event_type IS DISTINCT FROM 'closure', event_id) = 1
)"""

_WEEKDAY_FACTOR = "[0.9, 0.85, 0.85, 0.9, 1.1, 1.3, 1.2][isodow(date)]::DOUBLE"

_SEASONALITY_FACTOR = f"""CASE
    WHEN date IS NULL THEN NULL
    WHEN seasonality = 'summer' THEN 1 + 0.4 * sin(2 * pi() * (dayofyear(date) - 80) / 365)
    WHEN seasonality = 'winter' THEN 1 + 0.3 * sin(2 * pi() * (dayofyear(date) + 90) / 365)
    WHEN seasonality = 'spring' THEN 1 + 0.3 * sin(2 * pi() * (dayofyear(date) - 20) / 365)
    WHEN seasonality = 'back_to_school' THEN CASE WHEN month(date) IN (8, 9) THEN 1.4 ELSE 0.9 END
    WHEN seasonality = 'fitness' AND month(date) = 1 THEN 1.5
    WHEN seasonality = 'fitness' AND month(date) IN (5, 6) THEN 1.3
    WHEN seasonality = 'holiday' AND month(date) >= 11 THEN 1.5 + 0.3 * sin(2 * pi() * (dayofyear(date) - 300) / 60)
    WHEN seasonality = 'holiday' AND date IN {HOLIDAYS} THEN 1.3
    ELSE 1 END"""

JOIN_DIMENSIONS_SQL = f"""
SELECT sale_id, date, store_id, product_id, p.category, price, {as_double("margin")} AS margin, seasonality,
       location, size, base_traffic
FROM store_sales LEFT JOIN products p USING (product_id) LEFT JOIN stores USING (store_id)
"""

SALES_ECONOMICS_SQL = f"""
SELECT sale_id, product_id, quantity_sold,
       quantity_sold::DOUBLE * price * (1 - coalesce({as_double("discount_percent")}, 0)) AS list_revenue,
       quantity_sold::DOUBLE * price * (1 - {as_double("margin")}) AS list_cost,
       list_revenue - list_cost AS list_profit
FROM store_sales LEFT JOIN products USING (product_id) WHERE quantity_sold > 0
"""

DAYS_OF_SUPPLY_SQL = """
SELECT i.*, coalesce(sold, 0)::BIGINT AS quantity_sold,
       inventory_level / greatest(1, coalesce(sold, 0)::BIGINT) AS days_of_supply
FROM inventory i
LEFT JOIN (SELECT date, store_id, product_id, sum(quantity_sold) AS sold FROM store_sales GROUP BY ALL)
     USING (date, store_id, product_id)
"""

PROMOTION_UPLIFT_SQL = f"""
SELECT sale_id, date, product_id, promotion_id, coalesce(discount, 0) AS promotion_discount,
       1 + 3 * promotion_discount AS promotion_factor
FROM store_sales LEFT JOIN {_EFFECTIVE_PROMOTIONS} USING (date, product_id)
"""

STORE_EVENT_IMPACT_SQL = f"""
SELECT date, store_id, event_id, event_type, 1 + coalesce(impact, 0) AS event_factor
FROM {DAILY_TRAFFIC} LEFT JOIN {_EFFECTIVE_EVENTS} USING (date, store_id)
"""

SEASONALITY_FACTOR_SQL = f"""
SELECT sale_id, date, product_id, seasonality, {_SEASONALITY_FACTOR} AS seasonality_factor,
       {_WEEKDAY_FACTOR} AS day_of_week_factor
FROM store_sales LEFT JOIN products USING (product_id)
"""

BASELINE_TRAFFIC_SQL = f"""
SELECT date, store_id, customer_traffic,
       trunc(base_traffic::DOUBLE * {_WEEKDAY_FACTOR} * (CASE WHEN is_holiday THEN 1.3 ELSE 1 END)::DOUBLE
             * least(1.2, greatest(0.5, coalesce({as_double("weather_impact")}, 1)))
             * (1 + coalesce(impact, 0)))::BIGINT AS expected_traffic
FROM store_traffic LEFT JOIN stores USING (store_id) LEFT JOIN {_EFFECTIVE_EVENTS} USING (date, store_id)
"""

BASELINE_DEMAND_SQL = f"""
SELECT *, CASE WHEN demand IS NOT NULL THEN greatest(0, floor(demand + 1e-9))::BIGINT END AS expected_quantity
FROM (
    SELECT date, store_id, product_id,
           customer_traffic::DOUBLE * 0.001
           * CASE size WHEN 'large' THEN 1 WHEN 'medium' THEN 0.7 WHEN 'small' THEN 0.5 END
           * {_SEASONALITY_FACTOR} * (1 + 3 * coalesce(discount, 0)) / nullif(1 + price / 100, 0) AS demand
    FROM {DAILY_TRAFFIC}
    JOIN (SELECT DISTINCT store_id, product_id FROM inventory WHERE product_id IS NOT NULL) USING (store_id)
    LEFT JOIN stores USING (store_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN {_EFFECTIVE_PROMOTIONS} USING (date, product_id)
)
"""

PROMOTION_CALENDAR_SQL = f"""
WITH days AS (
    SELECT range::DATE AS date FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
), anchored AS (
    SELECT r.*, date AS anchor_date, CASE WHEN anchor = 'fixed' THEN 0 ELSE coalesce(offset_days, 0) END AS shift
    FROM promotion_rules r JOIN days ON month(date) = start_month
    WHERE (anchor = 'fixed' AND day(date) = start_day)
       OR (anchor = 'fourth_thursday' AND dayname(date) = 'Thursday' AND day(date) BETWEEN 22 AND 28)
), offers AS (
    SELECT rule_id, date AS start_date, duration_days, unnest(product_ids) AS product_id, promotion_type,
           discount_percent
    FROM anchored JOIN days ON date - anchor_date = shift
)
SELECT DISTINCT rule_id, start_date, date, product_id, promotion_type,
       {as_double("discount_percent")} AS discount_percent
FROM offers JOIN days ON date >= start_date AND date - start_date < duration_days
WHERE product_id IS NOT NULL
"""

EXPAND_STORE_EVENTS_SQL = f"""
SELECT plan_id, store_id, date, event_type, {as_double("impact")} AS impact
FROM (SELECT *, unnest(generate_series(start_date, DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date
      FROM planned_events)
WHERE date - start_date < CASE WHEN event_type = 'closure' THEN 1 ELSE duration_days END
"""
