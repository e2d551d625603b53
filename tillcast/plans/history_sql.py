"""DuckDB reference queries for the ``history`` jobs."""

from tillcast.plans.shared_sql import (
    BY_STORE,
    BY_STORE_AND_PRODUCT,
    TREND_AND_DIFFERENCES,
    daily_sales,
    lags,
    rolling_mean_ratio_sql,
    rolling,
    ewm_sql,
    with_columns,
    with_filled_columns,
)

_PRODUCT_DAYS = daily_sales("store_id", "product_id")
_UNGROUPED_WINDOW = "ORDER BY date, store_id, product_id"
_EWM_COLUMNS = {f"sales_ewm_{span}": ewm_sql(span) for span in (7, 14)}

_DENSE_PRODUCT_DAYS = f"""(
    SELECT store_id, product_id, date, coalesce(sales, 0) AS sales
    FROM (SELECT store_id, product_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM {_PRODUCT_DAYS} GROUP BY store_id, product_id)
    LEFT JOIN {_PRODUCT_DAYS} USING (store_id, product_id, date)
)"""


def _product_features_sql(columns: dict[str, str], table: str = _PRODUCT_DAYS) -> str:
    return f"SELECT * FROM {with_columns(table, columns, BY_STORE_AND_PRODUCT)}"


LAG_FEATURES_SQL = _product_features_sql(lags())

ROLLING_FEATURES_SQL = _product_features_sql(rolling(["mean", "std", "min", "max"]))

ROLLING_MEDIAN_SQL = _product_features_sql(rolling(["median"]))

EWM_FEATURES_SQL = _product_features_sql(_EWM_COLUMNS)

TREND_VELOCITY_FEATURES_SQL = _product_features_sql(TREND_AND_DIFFERENCES)

RATIO_TO_ROLLING_MEAN_SQL = _product_features_sql(
    {f"sales_ratio_to_{size}d_avg": rolling_mean_ratio_sql(size) for size in (7, 30)}
)

CALENDAR_DAY_FEATURES_SQL = _product_features_sql(
    lags() | rolling(["mean"]), _DENSE_PRODUCT_DAYS
)

FILL_FORWARD_BACKWARD_SQL = "SELECT * FROM " + with_filled_columns(
    _PRODUCT_DAYS, lags() | rolling(["std"], [3]), BY_STORE_AND_PRODUCT
)

UNGROUPED_SERIES_FEATURES_SQL = "SELECT * FROM " + with_columns(
    _PRODUCT_DAYS,
    {"trend": "row_number() OVER w - 1"} | lags() | rolling(["mean"]),
    _UNGROUPED_WINDOW,
)


def _closed_form_ewm_sql(span: int) -> str:
    """Build SQL for the EWM at each row of ``known`` using cumulative sums, since a per-row fold would be quadratic.

    The first value's remaining weight is ``exp(-faded)``. To avoid double overflow, the sums restart in a new
    partition (``era``) each time ``faded`` increases by 50; contributions from two partitions back are negligible.
    """
    alpha = f"(2 / {span + 1})"
    return f"""(
        WITH terms AS (
            SELECT place, coalesce(sales * {alpha} / ((1 - {alpha}) ** gap + {alpha}), sales) AS term,
                   coalesce(fsum(ln((1 - {alpha}) ** gap + {alpha}) - gap * ln(1 - {alpha})) OVER (ORDER BY place), 0) AS faded
            FROM known
        ), sums AS (
            SELECT place, floor(faded / 50) AS era, exp(faded - 50 * era) AS growth,
                   sum(term * growth) OVER (PARTITION BY era ORDER BY place) AS so_far
            FROM terms
        ), ends AS (
            SELECT era + 1 AS next_era, arg_max(so_far, place) * exp(-50) AS carried FROM sums GROUP BY era
        )
        SELECT place, (so_far + coalesce(carried, 0)) / growth AS sales_ewm_{span}
        FROM sums LEFT JOIN ends ON era = next_era
    )"""


UNGROUPED_SMOOTHED_FEATURES_SQL = f"""
WITH filled AS (
    SELECT *, row_number() OVER ({_UNGROUPED_WINDOW}) AS place
    FROM {with_filled_columns(_PRODUCT_DAYS, lags(), _UNGROUPED_WINDOW)}
), known AS (
    SELECT place, sales, place - lag(place) OVER (ORDER BY place) AS gap FROM filled WHERE sales IS NOT NULL
)
SELECT filled.* EXCLUDE (place), sales_ewm_7, sales_ewm_14
FROM filled
ASOF LEFT JOIN {_closed_form_ewm_sql(7)} week ON filled.place >= week.place
ASOF LEFT JOIN {_closed_form_ewm_sql(14)} fortnight ON filled.place >= fortnight.place
"""

LEAK_FREE_FEATURES_SQL = "SELECT * FROM " + with_filled_columns(
    daily_sales("store_id"), lags() | rolling(skip=1), BY_STORE, backward=False
)

CHAIN_DAILY_FEATURES_SQL = "SELECT * FROM " + with_columns(
    daily_sales(), lags() | rolling(), "ORDER BY date"
)
