"""DuckDB reference queries for the ``columns`` jobs."""

from tillcast.plans.shared_sql import (
    CYCLICAL_FEATURES,
    DATE_PARTS,
    HOLIDAYS,
    MEASURES,
    listed,
    as_double,
)

_CATEGORICAL_COLS = ("store_id", "product_id", "category")
_HOLDOUT_START_DATE = "(SELECT max(date) - 29 FROM store_sales)"


def _target_encoding_sql(
    passthrough_cols: str, fit_filter: str, apply_filter: str
) -> str:
    global_mean = "(SELECT avg(target) FROM history)"
    encodings = listed(
        f"""coalesce((SELECT (count(*) * avg(target) + {global_mean}) / (count(*) + 1)
                      FROM history h WHERE h.{name} = s.{name}), {global_mean}) AS {name}_target_encoded"""
        for name in _CATEGORICAL_COLS
    )
    return f"""
    WITH history AS (SELECT *, {as_double("revenue")} AS target FROM store_sales WHERE {fit_filter})
    SELECT {passthrough_cols}, {listed(_CATEGORICAL_COLS)}, {encodings} FROM store_sales s WHERE {apply_filter}
    """


DATE_FEATURES_SQL = (
    f"SELECT sale_id, date, {DATE_PARTS}, {CYCLICAL_FEATURES} FROM store_sales"
)

HOLIDAY_FLAG_SQL = f"""
SELECT date, store_id, customer_traffic, coalesce(date IN {HOLIDAYS}, false)::INT AS is_holiday FROM store_traffic
"""

INTERACTION_FEATURES_SQL = """
SELECT sale_id,
       coalesce(store_id, 'nan') || '_' || coalesce(category, 'nan') AS store_id_category_interaction,
       coalesce(store_id, 'nan') || '_' || coalesce(size, 'nan') AS store_id_size_interaction,
       coalesce(category, 'nan') || '_' || coalesce(size, 'nan') AS category_size_interaction
FROM store_sales LEFT JOIN stores USING (store_id)
"""

IMPUTE_MEAN_SQL = f"""
SELECT sale_id, date, store_id, product_id,
       {listed(f"coalesce({as_double(name)}, avg({as_double(name)}) OVER ()) AS {name}" for name in MEASURES)}
FROM store_sales
"""

LABEL_ENCODE_SQL = f"""
SELECT sale_id, {listed(_CATEGORICAL_COLS)},
       {listed(f"dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1 AS {name}_code" for name in _CATEGORICAL_COLS)}
FROM store_sales
"""

TARGET_ENCODING_SQL = _target_encoding_sql("sale_id", "true", "true")

TARGET_ENCODING_HOLDOUT_SQL = _target_encoding_sql(
    "sale_id, date", f"date < {_HOLDOUT_START_DATE}", f"date >= {_HOLDOUT_START_DATE}"
)
