"""DuckDB reference queries for the ``preparation`` jobs."""

from tillcast.plans.rollups_sql import TRAINING_TABLE_SQL
from tillcast.plans.shared_sql import (
    BY_STORE,
    BY_STORE_AND_PRODUCT,
    CYCLICAL_FEATURES,
    DATE_PARTS,
    HOLIDAYS,
    TREND_AND_DIFFERENCES,
    daily_sales,
    lags,
    listed,
    as_double,
    rolling_mean_ratio_sql,
    rolling,
    ewm_sql,
    with_columns,
    with_filled_columns,
    with_split,
)

_HISTORY_FEATURES = lags() | rolling()
_FEATURES = f"{DATE_PARTS}, {listed(_HISTORY_FEATURES)}, {CYCLICAL_FEATURES}"

_SALES_AND_PROFIT = f"""(
    SELECT store_id, date, sum({as_double("revenue")}) AS sales, sum({as_double("profit")}) AS profit
    FROM store_sales WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)"""

_SALES_AND_PROMOTION_SHARE = f"""(
    SELECT store_id, date, coalesce(sum({as_double("revenue")}), 0) AS sales,
           count(DISTINCT p.product_id) / count(DISTINCT s.product_id) AS has_promotion
    FROM store_sales s LEFT JOIN (SELECT DISTINCT date, product_id FROM promotions) p USING (date, product_id)
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND s.product_id IS NOT NULL GROUP BY store_id, date
)"""

_ADVANCED_HISTORY_FEATURES = (
    {f"sales_ewm_{span}": ewm_sql(span) for span in (7, 14)}
    | TREND_AND_DIFFERENCES
    | {
        f"sales_ratio_to_{size}d{suffix}": rolling_mean_ratio_sql(size)
        for suffix in ("_avg", "")
        for size in (7, 30)
    }
)


def _split_with_history(table: str, leak_free: bool = False) -> str:
    history_features = lags() | rolling(skip=int(leak_free))
    return with_split(
        with_filled_columns(table, history_features, BY_STORE, backward=not leak_free),
        "date, store_id",
    )


ALL_FEATURES_SQL = f"""
SELECT store_id, date, coalesce(sales, avg(sales) OVER ()) AS sales,
       coalesce(profit, avg(profit) OVER ()) AS profit, {_FEATURES}
FROM {with_filled_columns(_SALES_AND_PROFIT, _HISTORY_FEATURES, BY_STORE)}
"""

ADVANCED_FEATURES_SQL = f"""
SELECT *, day(date)::INT AS day_of_month, day(date)::INT AS days_since_month_start,
       (day(date) <= 5)::INT AS is_month_start, (day(date) >= 25)::INT AS is_month_end,
       ((day(date) + 6) // 7)::INT AS week_of_month, ((month(date) + 2) % 3 + 1)::INT AS quarter_progress,
       (month(date) % 3 = 0)::INT AS is_quarter_end,
       CASE WHEN isodow(date) > 5 THEN has_promotion ELSE 0 END AS promotion_weekend
FROM {with_columns(_SALES_AND_PROMOTION_SHARE, _ADVANCED_HISTORY_FEATURES, BY_STORE)}
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT * FROM {with_split(daily_sales("store_id", "product_id"), "date, store_id, product_id")}
WHERE sales IS NOT NULL
"""

PREPARE_TRAINING_DATA_SQL = f"""
SELECT store_id, date, split, sales, {_FEATURES}
FROM {_split_with_history(daily_sales("store_id"))} WHERE sales IS NOT NULL
"""

RAW_TO_TRAINING_SETS_SQL = f"""
SELECT date, store_id, split, sales, has_promotion, quantity_sold, profit,
       coalesce(customer_traffic, avg(customer_traffic) OVER ()) AS customer_traffic, is_holiday, {_FEATURES},
       coalesce(location, 'nan') || '_' || coalesce(size, 'nan') AS location_size_interaction
FROM {_split_with_history(f"({TRAINING_TABLE_SQL})")} LEFT JOIN stores USING (store_id)
"""

_LAGGED_OUTCOMES = {
    f"{name}_lag_1": f"lag({name}::DOUBLE) OVER w"
    for name in ("quantity_sold", "profit", "customer_traffic")
}
_WITH_LAGGED_OUTCOMES = with_filled_columns(
    f"({TRAINING_TABLE_SQL})", _LAGGED_OUTCOMES, BY_STORE, backward=False
)

LEAK_FREE_TRAINING_SETS_SQL = f"""
WITH days AS MATERIALIZED {_split_with_history(_WITH_LAGGED_OUTCOMES, leak_free=True)}, carried AS (
    SELECT store_id, product_id, min(date) AS since FROM store_sales
    WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT store_id, date, count(offers.product_id) / count(*) AS share
    FROM days JOIN carried USING (store_id)
    LEFT JOIN (SELECT DISTINCT date, product_id FROM promotions) offers USING (date, product_id)
    WHERE since < date GROUP BY store_id, date
)
SELECT date, store_id, split, sales, coalesce(share, 0) AS has_promotion, date IN {HOLIDAYS} AS is_holiday,
       {listed(_LAGGED_OUTCOMES)}, {_FEATURES}
FROM days LEFT JOIN shares USING (store_id, date)
"""

# The shared SQL fragments expect the target column to be named `sales`.
_UNITS_PER_PRODUCT_DAY = """(
    SELECT store_id, product_id, date, sum(quantity_sold)::BIGINT AS units, units::DOUBLE AS sales,
           coalesce(avg(unit_price), avg(avg(unit_price)) OVER ()) AS unit_price
    FROM store_sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
    GROUP BY store_id, product_id, date
)"""
_UNITS_WITH_HISTORY = with_filled_columns(
    _UNITS_PER_PRODUCT_DAY, _HISTORY_FEATURES, BY_STORE_AND_PRODUCT
)

STORE_PRODUCT_TRAINING_SETS_SQL = f"""
SELECT store_id, product_id, date, split, units AS quantity_sold, unit_price, category, {DATE_PARTS},
       {listed(f"{name} AS {name.replace('sales', 'quantity_sold')}" for name in _HISTORY_FEATURES)}, {CYCLICAL_FEATURES},
       store_id || '_' || coalesce(category, 'nan') AS store_id_category_interaction
FROM {with_split(_UNITS_WITH_HISTORY, "date, store_id, product_id")} LEFT JOIN products USING (product_id)
WHERE units IS NOT NULL
"""
