"""DuckDB reference queries for the ``uploads`` jobs."""

from tillcast.plans.shared_sql import union_all_sql, listed, as_double

CONTRACT_COLUMNS = ("date", "store_id", "product_id", "sales")

# Uploaded rows with each contract column cast to its declared type as typed_<column> (null if the cast fails).
TYPED_UPLOADS = r"""(
    SELECT *,
           CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d *') AND trim(date) >= '0001'
                THEN try_cast(trim(date) AS DATE) END AS typed_date,
           CASE WHEN regexp_full_match(store_id, ' *[+-]?\d+ *')
                THEN try_cast(trim(store_id) AS BIGINT) END AS typed_store_id,
           CASE WHEN regexp_full_match(product_id, ' *[+-]?\d+ *')
                THEN try_cast(trim(product_id) AS BIGINT) END AS typed_product_id,
           CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(trim(sales) AS DOUBLE))
                THEN try_cast(trim(sales) AS DOUBLE) END AS typed_sales
    FROM sales_uploads
)"""

_CELLS = union_all_sql(
    f"""SELECT row_id, upload_id, '{name}' AS column_name, {name} AS value,
               {name} IS NOT NULL AND typed_{name} IS NULL AS is_invalid,
               {"typed_sales" if name == "sales" else "NULL::DOUBLE"} AS amount
        FROM {TYPED_UPLOADS}""" for name in CONTRACT_COLUMNS
)


def _is_convertible_sql(name: str) -> str:
    return f"count({name}) OVER upload = count(typed_{name}) OVER upload"


def _mean_shift_check_sql(
    name: str, upload_col: str, train_col: str, condition: str = "true"
) -> str:
    return f"""CASE WHEN {condition} AND abs(avg({as_double(upload_col)}) - (SELECT avg({as_double(train_col)}) FROM store_sales))
                         > 3 * (SELECT stddev_samp({as_double(train_col)}) FROM store_sales) THEN '{name}' END"""


VALIDATE_UPLOAD_SCHEMA_SQL = f"""
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY upload_id) AS upload_is_valid
FROM (SELECT upload_id, column_name, count(value) AS filled_values, count(*) FILTER (is_invalid) AS invalid_values,
             CASE WHEN filled_values = 0 THEN 'missing' WHEN invalid_values > 0 THEN 'unconvertible'
                  ELSE 'ok' END AS status
      FROM ({_CELLS}) GROUP BY upload_id, column_name)
"""

COERCE_TYPES_SQL = f"""
SELECT row_id, upload_id,
       {listed(f"CASE WHEN {_is_convertible_sql(name)} THEN typed_{name} END AS {name}" for name in CONTRACT_COLUMNS)},
       {listed(f"CASE WHEN NOT ({_is_convertible_sql(name)}) THEN {name} END AS {name}_text" for name in CONTRACT_COLUMNS)}
FROM {TYPED_UPLOADS} WINDOW upload AS (PARTITION BY upload_id)
"""

CONTRACT_VIOLATIONS_SQL = f"""
SELECT row_id, upload_id, column_name,
       CASE WHEN is_invalid THEN 'type' WHEN amount < 0 THEN 'min' ELSE 'max' END AS rule, value
FROM ({_CELLS}) WHERE is_invalid OR amount NOT BETWEEN 0 AND 1000000
"""

RANGE_CHECK_SQL = f"""
SELECT upload_id, 'below_minimum' AS issue, min(typed_sales) AS observed, 0::DOUBLE AS bound
FROM {TYPED_UPLOADS} GROUP BY upload_id HAVING observed < 0
UNION ALL
SELECT upload_id, 'above_maximum', max(typed_sales) AS observed, 1000000
FROM {TYPED_UPLOADS} GROUP BY upload_id HAVING observed > 1000000
"""

VALIDATE_PREDICTION_DATA_SQL = f"""
WITH errors AS (
    SELECT upload_id, (count(*) FILTER (status <> 'ok'))::INT AS schema_errors
    FROM ({VALIDATE_UPLOAD_SCHEMA_SQL}) GROUP BY upload_id
), shifts AS (
    SELECT upload_id, count(*) AS row_count,
           concat_ws(',', {_mean_shift_check_sql("discount_percent", "discount_percent", "discount_percent")},
                          {_mean_shift_check_sql("quantity_sold", "quantity_sold", "quantity_sold")},
                          {_mean_shift_check_sql("sales", "typed_sales", "revenue", "count(sales) = count(typed_sales)")})
               AS shifted_columns
    FROM {TYPED_UPLOADS} GROUP BY upload_id
)
SELECT upload_id, row_count, schema_errors, shifted_columns, schema_errors = 0 AND shifted_columns = '' AS is_valid
FROM errors JOIN shifts USING (upload_id)
"""


def _mean_shift_details_sql(
    name: str, upload_col: str, train_col: str, condition: str = "true"
) -> str:
    return f"""
        SELECT upload_id, '{name}', 'shifted', NULL, (SELECT avg({as_double(train_col)}) FROM store_sales) AS train_mean,
               (SELECT stddev_samp({as_double(train_col)}) FROM store_sales) AS train_std, avg({as_double(upload_col)}) AS mean
        FROM {TYPED_UPLOADS} GROUP BY upload_id HAVING {_mean_shift_check_sql(name, upload_col, train_col, condition)} IS NOT NULL"""


UPLOAD_REFUSAL_REASONS_SQL = f"""
SELECT upload_id, column_name, status AS reason, nullif(invalid_values, 0) AS invalid_values,
       NULL::DOUBLE AS train_mean, NULL::DOUBLE AS train_std, NULL::DOUBLE AS upload_mean
FROM ({VALIDATE_UPLOAD_SCHEMA_SQL}) WHERE status <> 'ok'
UNION ALL {_mean_shift_details_sql("discount_percent", "discount_percent", "discount_percent")}
UNION ALL {_mean_shift_details_sql("quantity_sold", "quantity_sold", "quantity_sold")}
UNION ALL {_mean_shift_details_sql("sales", "typed_sales", "revenue", "count(sales) = count(typed_sales)")}
"""

PARSE_TEXT_DATES_SQL = r"""
WITH formats(name, form, as_iso) AS (VALUES
    ('YYYY-MM-DD', ' *(\d{4})-(\d\d?)-(\d\d?) *', '\1-\2-\3'),
    ('MM/DD/YYYY', ' *(\d\d?)/(\d\d?)/(\d{4}) *', '\3-\1-\2'),
    ('DD.MM.YYYY', ' *(\d\d?)\.(\d\d?)\.(\d{4}) *', '\3-\2-\1')
), rewritten AS (
    SELECT row_id, upload_id, date AS date_text, name, regexp_replace(date, form, as_iso) AS iso
    FROM sales_uploads LEFT JOIN formats ON regexp_full_match(date, form)
)
SELECT row_id, upload_id, date_text, CASE WHEN iso >= '0001' THEN try_cast(iso AS DATE) END AS date,
       CASE WHEN date IS NOT NULL THEN name WHEN date_text IS NOT NULL THEN 'unparsed' END AS date_format
FROM rewritten
"""
