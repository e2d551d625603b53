"""DuckDB SQL equivalents of the exact (non-approximate) ``validation`` jobs."""

from tillcast.plans.shared_sql import (
    MEASURES,
    DAILY_TRAFFIC,
    union_all_sql,
    listed,
    as_double,
)

_REQUIRED_COLUMNS = ("date", "store_id", "product_id", "quantity_sold", "revenue")

# Source tables with promotion_id, event_id and row_id dropped and NaN converted to null.
_FEEDS = {
    "store_sales": f"""(SELECT * REPLACE ({listed(f"{as_double(name)} AS {name}" for name in MEASURES[2:])})
                        FROM store_sales)""",
    "store_traffic": f"(SELECT * REPLACE ({as_double('weather_impact')} AS weather_impact) FROM store_traffic)",
    "inventory": "inventory",
    "promotions": f"(SELECT date, product_id, promotion_type, {as_double('discount_percent')} FROM promotions)",
    "store_events": f"(SELECT store_id, date, event_type, {as_double('impact')} FROM store_events)",
    "sales_uploads": f"""(SELECT * EXCLUDE (row_id) REPLACE ({as_double("discount_percent")} AS discount_percent)
                          FROM sales_uploads)""",
}


def _duplicate_count_sql(table: str) -> str:
    return f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"


def _profile_sql(table: str, column: str, is_numeric: bool) -> str:
    value_expr = f"{column}::DOUBLE" if is_numeric else "NULL::DOUBLE"
    outlier_count_expr = (
        "count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))"
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows, {_duplicate_count_sql(table)} AS duplicate_rows,
           count(*) - count(cell) AS null_count, 100 * null_count / nullif(count(*), 0) AS null_percentage,
           count(DISTINCT cell) AS unique_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
           max(x) AS max, {outlier_count_expr if is_numeric else "NULL::BIGINT"} AS outliers
    FROM (SELECT {column} AS cell, {value_expr} AS x,
                 quantile_cont({value_expr}, 0.25) OVER () AS q1, quantile_cont({value_expr}, 0.75) OVER () AS q3
          FROM {table})
    """


def _date_coverage_sql(table: str) -> str:
    return f"""
    SELECT min(date) AS start_date, max(date) AS end_date, (max(date) - min(date))::INT AS days,
           count(*) FILTER (step > 1) AS gap_count, coalesce(max(step) FILTER (step > 1), 0)::INT AS max_gap_days,
           coalesce(string_agg(date::VARCHAR, ',' ORDER BY date) FILTER (step > 1), '') AS gap_dates
    FROM (SELECT date, date - lag(date) OVER (ORDER BY date) AS step
          FROM (SELECT DISTINCT date FROM {table} WHERE date IS NOT NULL))
    """


def _metrics_sql(
    section: str,
    column: str,
    source: str,
    metrics: dict[str, str],
    condition: str = "true",
) -> str:
    return f"""
    SELECT '{section}' AS section, '{column}' AS column_name, unnest({list(metrics)}) AS metric,
           unnest([{listed(f"({expr})::DOUBLE" for expr in metrics.values())}]) AS value
    FROM ({source}) WHERE {condition}
    """


def _column_metrics_sql(
    table: str, column: str, is_numeric: bool, condition: str = "true"
) -> str:
    metric_names = ["null_count", "null_percentage", "unique_values"]
    metric_names += ["mean", "std", "min", "max", "outliers"] if is_numeric else []
    range_checks = (
        {"below_minimum": "min < 0", "above_maximum": "max > 1000000"}
        if column == "sales"
        else {}
    )
    metrics = {name: name for name in metric_names} | range_checks
    return _metrics_sql(
        "quality", column, _profile_sql(table, column, is_numeric), metrics, condition
    )


def _id_metrics_sql(column: str) -> list[str]:
    """Build queries that profile an ID column as a string if it has a type error, and as a number otherwise."""
    has_type_error = f"(SELECT {column}_error FROM errors)"
    numeric_source = f"(SELECT try_cast({column} AS BIGINT) AS {column} FROM booked)"
    return [
        _metrics_sql(
            "schema", column, "SELECT * FROM errors", {"type_error": f"{column}_error"}
        ),
        _column_metrics_sql("booked", column, False, has_type_error),
        _column_metrics_sql(numeric_source, column, True, f"NOT {has_type_error}"),
    ]


def _id_type_error_sql(column: str) -> str:
    is_integer = f"regexp_full_match({column}, ' *[+-]?[0-9]+ *') AND try_cast({column} AS BIGINT) IS NOT NULL"
    return f"count(*) FILTER ({column} IS NOT NULL AND NOT ({is_integer})) > 0 AS {column}_error"


def _coerce_id_sql(column: str) -> str:
    has_type_error = f"(SELECT {column}_error FROM errors)"
    return f"CASE WHEN {has_type_error} THEN {column} ELSE try_cast({column} AS BIGINT)::VARCHAR END AS {column}"


_TIME_METRICS = {
    "start": "start_date - DATE '1970-01-01'",
    "end": "end_date - DATE '1970-01-01'",
    "days": "days",
    "gap_count": "gap_count",
    "max_gap_days": "max_gap_days",
}

_REPORT_SECTIONS = [
    _metrics_sql(
        "dataset",
        "*",
        "SELECT count(*) AS n FROM booked",
        {"rows": "n", "columns": "10"},
    ),
    _metrics_sql(
        "schema",
        "*",
        "SELECT * FROM errors",
        {"is_valid": "NOT (store_id_error OR product_id_error)"},
    ),
    _metrics_sql(
        "quality",
        "*",
        f"SELECT {_duplicate_count_sql('booked')} AS n",
        {"duplicate_rows": "n"},
    ),
    *_id_metrics_sql("store_id"),
    *_id_metrics_sql("product_id"),
    *[_column_metrics_sql("booked", name, False) for name in ("date", "category")],
    *[
        _column_metrics_sql("booked", name.replace("revenue", "sales"), True)
        for name in MEASURES
    ],
    _metrics_sql("time_series", "date", _date_coverage_sql("booked"), _TIME_METRICS),
]

VALIDATION_REPORT_SQL = f"""
WITH errors AS (
    SELECT {_id_type_error_sql("store_id")}, {_id_type_error_sql("product_id")} FROM store_sales
), booked AS (
    SELECT date, {_coerce_id_sql("store_id")}, {_coerce_id_sql("product_id")}, category, quantity_sold,
           unit_price, discount_percent, revenue AS sales, cost, profit
    FROM {_FEEDS["store_sales"]}
)
{union_all_sql(_REPORT_SECTIONS)}
"""

AUDIT_SALES_FILES_SQL = f"""
SELECT file_id, file_path, coalesce(n, 0) AS row_count, n IS NULL AS is_empty,
       concat_ws(',', {listed(f"CASE WHEN n > 0 AND '{name}' NOT IN header THEN '{name}' END" for name in _REQUIRED_COLUMNS)})
           AS missing_columns,
       coalesce(least_quantity < 0, false) AND 'quantity_sold' IN header AS negative_quantity,
       coalesce(least_revenue < 0, false) AND 'revenue' IN header AS negative_revenue,
       is_empty::INT + (missing_columns <> '')::INT + negative_quantity::INT + negative_revenue::INT AS issue_count
FROM (SELECT *, list_distinct(coalesce(column_names, [])) AS header FROM sales_files)
LEFT JOIN (SELECT file_id, count(*) AS n, min(quantity_sold) AS least_quantity, min(revenue) AS least_revenue
           FROM store_sales GROUP BY file_id) USING (file_id)
"""

AUDIT_SUMMARY_SQL = f"""
WITH audit AS ({AUDIT_SALES_FILES_SQL}), issues AS (
    SELECT file_path, file_id, 'empty' AS issue FROM audit WHERE is_empty
    UNION ALL SELECT file_path, file_id, 'missing_columns' FROM audit WHERE missing_columns <> ''
    UNION ALL SELECT file_path, file_id, 'negative_quantity' FROM audit WHERE negative_quantity
    UNION ALL SELECT file_path, file_id, 'negative_revenue' FROM audit WHERE negative_revenue
)
SELECT count(*) AS total_files_validated, coalesce(sum(row_count), 0)::BIGINT AS total_rows,
       (SELECT count(*) FROM issues) AS issues_found,
       (SELECT coalesce(string_agg(issue || ':' || file_path, ';' ORDER BY file_path, file_id, issue), '')
        FROM (SELECT * FROM issues ORDER BY ALL LIMIT 5)) AS first_issues
FROM audit
"""

TABLE_SHAPES_SQL = union_all_sql(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, count(*)::INT AS column_count,
               string_agg(name, ',' ORDER BY cid) AS column_names
        FROM pragma_table_info('{table}')"""
    for table in ("promotions", "store_events", "store_traffic")
)

QUALITY_REPORT_SQL = union_all_sql(
    f"SELECT '{table}' AS table_name, * FROM ({_profile_sql(_FEEDS[table], column, column in numeric_columns)})"
    for table, non_numeric_columns, numeric_columns in (
        (
            "store_traffic",
            ["date", "store_id", "is_holiday"],
            ["customer_traffic", "weather_impact"],
        ),
        (
            "inventory",
            ["date", "store_id", "product_id"],
            ["inventory_level", "reorder_point"],
        ),
    )
    for column in non_numeric_columns + numeric_columns
)

COLUMN_PROFILE_SQL = union_all_sql(
    f"""SELECT column_name, total_rows, null_count, null_percentage, unique_values
        FROM ({_profile_sql(_FEEDS["store_sales"], name, False)})"""
    for name in (
        "sale_id",
        "date",
        "store_id",
        "product_id",
        "category",
        *MEASURES,
        "file_id",
        "received_at",
    )
)

NUMERIC_PROFILE_SQL = union_all_sql(
    f"""SELECT product_id, '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min, max(x) AS max
        FROM (SELECT product_id, {as_double(name)} AS x FROM store_sales WHERE product_id IS NOT NULL) GROUP BY ALL"""
    for name in MEASURES
)

DUPLICATE_ROWS_SQL = union_all_sql(
    f"SELECT '{name}' AS table_name, count(*) AS total_rows, {_duplicate_count_sql(feed)} AS duplicate_rows FROM {feed}"
    for name, feed in _FEEDS.items()
)

OUTLIERS_IQR_SQL = union_all_sql(
    f"""SELECT '{name}' AS column_name, count(*) AS value_count, q1, q3, lower_bound, upper_bound,
               count(*) FILTER (x < lower_bound OR x > upper_bound) AS outliers
        FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3,
                     q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
              FROM (SELECT {as_double(name)} AS x FROM store_sales) WHERE x IS NOT NULL)
        GROUP BY ALL"""
    for name in MEASURES
)

OUTLIERS_IQR_BY_PRODUCT_SQL = """
WITH revenues AS (
    SELECT product_id, revenue FROM store_sales WHERE product_id IS NOT NULL AND NOT isnan(revenue)
), bounds AS (
    SELECT product_id, count(*) AS value_count, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM revenues GROUP BY product_id
)
SELECT bounds.*, count(*) FILTER (revenue < lower_bound - 1e-9 OR revenue > upper_bound + 1e-9) AS outliers
FROM bounds JOIN revenues USING (product_id) GROUP BY ALL
"""

ZSCORE_OUTLIERS_SQL = union_all_sql(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
               count(*) FILTER (spread > 0 AND abs(x - centre) > 3 * spread) AS outliers
        FROM (SELECT {as_double(name)} AS x, avg(x) OVER () AS centre, stddev_samp(x) OVER () AS spread
              FROM store_sales)"""
    for name in MEASURES
)

GAPS_BY_GROUP_SQL = """
SELECT store_id, product_id, count(*) AS gap_count, max(step)::INT AS max_gap_days
FROM (SELECT *, date - lag(date) OVER (PARTITION BY store_id, product_id ORDER BY date) AS step
      FROM store_sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL)
WHERE step > 1 GROUP BY ALL
"""

GAPS_OVERALL_SQL = """
SELECT date, (date - lag(date) OVER (ORDER BY date))::INT AS gap_days FROM store_sales QUALIFY gap_days > 1
"""

DATE_RANGE_AND_GAPS_SQL = union_all_sql(
    f"SELECT '{table}' AS table_name, * FROM ({_date_coverage_sql(table)})"
    for table in ("store_sales", "store_traffic", "inventory")
)

EXPLAIN_STORE_GAPS_SQL = f"""
WITH traded AS (
    SELECT DISTINCT store_id, date FROM store_sales WHERE store_id IS NOT NULL AND date IS NOT NULL
), missing AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM traded GROUP BY store_id
    EXCEPT SELECT * FROM traded
)
SELECT store_id, date,
       EXISTS (SELECT 1 FROM store_events e
               WHERE e.store_id = m.store_id AND e.date = m.date AND event_type = 'closure') AS is_closure,
       date NOT IN (SELECT date FROM traded) AS is_chain_wide, customer_traffic
FROM missing m LEFT JOIN {DAILY_TRAFFIC} USING (store_id, date)
"""
