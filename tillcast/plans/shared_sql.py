"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries hard-code the default settings and share no code with the Spark jobs, so they verify them independently.
"""

from collections.abc import Iterable

LAGS = (1, 2, 3, 7, 14, 21, 30)
WINDOWS = (3, 6, 14, 21, 30)
STATISTICS = {
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
    "median": "median",
}
MEASURES = (
    "quantity_sold",
    "unit_price",
    "discount_percent",
    "revenue",
    "cost",
    "profit",
)


def as_double(column: str) -> str:
    """Build an expression that casts the column to double and converts NaN to null."""
    return f"(CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END)"


def listed(fragments: Iterable[str]) -> str:
    """Join SQL fragments with commas."""
    return ", ".join(fragments)


def union_all_sql(queries: Iterable[str]) -> str:
    """Combine queries with ``UNION ALL``."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def daily_sales(*keys: str) -> str:
    """Build a subquery that sums revenue as ``sales``, grouped by ``keys`` and date."""
    keys = (*keys, "date")
    return f"""(
        SELECT {listed(keys)}, sum({as_double("revenue")}) AS sales FROM store_sales
        WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)} GROUP BY ALL
    )"""


def lags() -> dict[str, str]:
    """Return lag expressions for ``sales`` over window ``w``, keyed by output column name."""
    return {f"sales_lag_{offset}": f"lag(sales, {offset}) OVER w" for offset in LAGS}


def rolling(
    statistics: Iterable[str] = STATISTICS,
    windows: Iterable[int] = WINDOWS,
    skip: int = 0,
) -> dict[str, str]:
    """Return rolling aggregate expressions for ``sales`` over window ``w``, keyed by output column name.

    Each window frame ends ``skip`` rows before the current row.
    """
    return {
        f"sales_rolling_{window_size}_{stat}": f"{STATISTICS[stat]}(sales) OVER "
        f"(w ROWS BETWEEN {window_size - 1 + skip} PRECEDING AND {skip} PRECEDING)"
        for window_size in windows
        for stat in statistics
    }


def with_columns(table: str, columns: dict[str, str], window: str) -> str:
    """Build a subquery that adds ``columns`` to the table. Their expressions reference ``window`` as ``w``."""
    select_list = listed(f"{expr} AS {name}" for name, expr in columns.items())
    return f"(SELECT *, {select_list} FROM {table} WINDOW w AS ({window}))"


def with_filled_columns(
    table: str, columns: dict[str, str], window: str, backward: bool = True
) -> str:
    """Like ``with_columns``, but forward-fill nulls in the new columns, then backward-fill if ``backward`` is set."""
    bfill = "first_value({0} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    fill_exprs = listed(
        f"coalesce(last_value({name} IGNORE NULLS) OVER w, {bfill.format(name) if backward else 'NULL'}) AS {name}"
        for name in columns
    )
    return f"(SELECT * REPLACE ({fill_exprs}) FROM {with_columns(table, columns, window)} WINDOW w AS ({window}))"


def with_split(table: str, order_by: str) -> str:
    """Build a subquery that adds a train/validation/test ``split`` column, assigned in ``order_by`` order."""
    return f"""(
        SELECT * EXCLUDE (place, train_rows, validation_rows),
               CASE WHEN place <= train_rows THEN 'train'
                    WHEN place <= train_rows + validation_rows THEN 'validation' ELSE 'test' END AS split
        FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS place,
                     floor(count(*) OVER () * (1 - 0.2::DOUBLE - 0.1::DOUBLE)) AS train_rows,
                     floor(count(*) OVER () * 0.1::DOUBLE) AS validation_rows
              FROM {table})
    )"""


def ewm_sql(span: int) -> str:
    """Build the exponentially weighted mean of ``sales`` over window ``w`` as a fold over (average, weight)."""
    alpha = f"(2 / {span + 1})"
    return f"""list_reduce(
        list([sales, 1 - {alpha}]) OVER w,
        lambda y, x: CASE WHEN y[1] IS NULL THEN x
                          WHEN x[1] IS NULL THEN [y[1], y[2] * (1 - {alpha})]
                          ELSE [(y[2] * y[1] + {alpha} * x[1]) / (y[2] + {alpha}), 1 - {alpha}] END)[1]"""


def rolling_mean_ratio_sql(window_size: int) -> str:
    """Build an expression for ``sales / (rolling mean + 1)`` over window ``w``."""
    denominator = f"(avg(sales) OVER (w ROWS {window_size - 1} PRECEDING) + 1)"
    return f"CASE WHEN abs({denominator}) >= 1e-9 THEN sales / {denominator} END"


def error_metrics(prediction_expr: str) -> str:
    """Build RMSE, MSE, MAE, MAPE and R-squared aggregates for ``prediction_expr`` against ``actual``."""
    error = f"(actual - {prediction_expr})"
    return f"""sqrt(avg({error} ** 2)) AS rmse, avg({error} ** 2) AS mse, avg(abs({error})) AS mae,
        avg(abs({error} / nullif(actual, 0))) AS mape,
        CASE WHEN min(actual) < max(actual) THEN 1 - avg({error} ** 2) / var_pop(actual) END AS r2"""


BY_STORE = "PARTITION BY store_id ORDER BY date"
BY_STORE_AND_PRODUCT = "PARTITION BY store_id, product_id ORDER BY date"

TREND_AND_DIFFERENCES = {
    "trend": "row_number() OVER w - 1",
    "trend_squared": "(row_number() OVER w - 1) * (row_number() OVER w - 1)",
    "sales_velocity": "sales - lag(sales) OVER w",
    "sales_acceleration": "sales - 2 * lag(sales) OVER w + lag(sales, 2) OVER w",
}

DATE_PARTS = """year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    (isodow(date) - 1)::INT AS dayofweek, dayofyear(date)::INT AS dayofyear, quarter(date)::INT AS quarter,
    weekofyear(date)::INT AS weekofyear, coalesce(isodow(date) > 5, false)::INT AS is_weekend"""

CYCLICAL_FEATURES = """sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
    sin(2 * pi() * day(date) / 31) AS day_sin, cos(2 * pi() * day(date) / 31) AS day_cos,
    sin(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_sin,
    cos(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_cos"""

DAILY_TRAFFIC = """(
    SELECT date, store_id, coalesce(sum(customer_traffic), 0)::BIGINT AS customer_traffic,
           bool_or(is_holiday) AS is_holiday
    FROM store_traffic WHERE date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL
)"""

# Actual and observed US federal holidays from 1900 through 2099.
HOLIDAYS = """(
    WITH days AS (
        SELECT range::DATE AS d, (day(range) + 6) // 7 AS nth
        FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY)
    ), fixed AS (
        SELECT d FROM days
        WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
           OR (strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021)
    )
    SELECT d FROM fixed
    UNION SELECT d - 1 FROM fixed WHERE dayname(d) = 'Saturday'
    UNION SELECT d + 1 FROM fixed WHERE dayname(d) = 'Sunday'
    UNION SELECT d FROM days WHERE dayname(d) = 'Thursday' AND month(d) = 11 AND nth = 4
    UNION SELECT d FROM days WHERE dayname(d) = 'Monday' AND (
        (month(d) = 1 AND nth = 3 AND year(d) >= 1986) OR (month(d) = 2 AND nth = 3)
        OR (month(d) = 5 AND month(d + 7) = 6) OR (month(d) = 9 AND nth = 1) OR (month(d) = 10 AND nth = 2))
)"""

# Valid issued forecasts, left-joined to actual daily store revenue rounded to two decimals.
FORECASTS_WITH_ACTUALS = f"""(
    SELECT forecast_id, model_name, store_id, date, predicted_sales, round(sales, 2) AS actual
    FROM issued_forecasts LEFT JOIN {daily_sales("store_id")} USING (store_id, date)
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND {as_double("predicted_sales")} IS NOT NULL
)"""
