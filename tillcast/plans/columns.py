"""Row-level feature engineering jobs: date parts, interactions, imputation and categorical encoding."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULTS, Settings
from tillcast.operators import encoding
from tillcast.operators.features import add_cycles, add_date_parts
from tillcast.operators.missing import impute_means
from tillcast.operators.retail import add_store_attributes
from tillcast.operators.splits import split_recent
from tillcast.plans.outputs import resolve_output_dir
from tillcast.sources.tables import SALES_MEASURES, read_table, read_tables, write_table

_CATEGORICAL_COLS = ("store_id", "product_id", "category")


def date_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return date parts and their cyclical encodings for each sales row.

    Cyclical encoding keeps December adjacent to January and Sunday to Monday. Rows with a null date get null
    features, except for ``is_weekend``, which is 0.
    """
    sales = read_table(spark, data_dir, "store_sales").select("sale_id", "date")
    return add_cycles(add_date_parts(sales, settings.features.date_parts))


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the store-reported holiday flag on each traffic row with a US federal holiday flag.

    Stores define holidays inconsistently; a shared calendar makes them comparable and also covers future dates.
    """
    return add_date_parts(
        read_table(spark, data_dir, "store_traffic").drop("weather_impact"),
        ["is_holiday"],
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise interactions of store, category and store size for each sales row.

    Interactions let a model learn category effects that vary by store or store size.
    """
    sales, stores = read_tables(spark, data_dir, "store_sales", "stores")
    input_cols = ["store_id", "category", "size"]
    sales_with_size = add_store_attributes(sales, stores, "size").select(
        "sale_id", *input_cols
    )
    return encoding.add_interactions(sales_with_size, input_cols).drop(*input_cols)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sales measures with each column's global mean.

    This supports models that cannot handle nulls and preserves the column means.
    """
    sales = read_table(spark, data_dir, "store_sales")
    return impute_means(
        sales.select("sale_id", "date", "store_id", "product_id", *SALES_MEASURES),
        SALES_MEASURES,
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the store, product and category of each sales row as consecutive integers.

    Tree-based models need numeric inputs. Codes are assigned lexicographically, so they do not depend on row order.
    """
    sales = read_table(spark, data_dir, "store_sales").select(
        "sale_id", *_CATEGORICAL_COLS
    )
    return encoding.add_label_codes(sales, _CATEGORICAL_COLS)


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the store, product and category of each sales row using smoothed mean revenue.

    One numeric column replaces thousands of one-hot columns. Each row's own revenue leaks into its encoding;
    use ``target_encoding_holdout`` to avoid this.
    """
    sales = read_table(spark, data_dir, "store_sales").select(
        "sale_id", *_CATEGORICAL_COLS, "revenue"
    )
    return encoding.add_target_encodings(sales, "revenue", _CATEGORICAL_COLS).drop(
        "revenue"
    )


def target_encoding_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit target encodings on historical rows, save them, and apply them to recent rows without target leakage."""
    sales = read_table(spark, data_dir, "store_sales")
    history, recent = split_recent(sales, settings.monitoring.recent_days)
    encodings = encoding.fit_target_encodings(history, "revenue", _CATEGORICAL_COLS)
    saved_encodings = write_table(
        encodings,
        f"{resolve_output_dir(spark, output_dir, 'encodings')}/target_encodings",
    )
    return encoding.apply_target_encodings(
        recent.select("sale_id", "date", *_CATEGORICAL_COLS),
        saved_encodings,
        _CATEGORICAL_COLS,
    )
