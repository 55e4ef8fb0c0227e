"""Dense one-hot encoding and integer downcasting for ID columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.sql import assign, literal
from panelrank.operators.cleaning import downcast_integers
from panelrank.operators.encoding import one_hot_expr, fit_categories
from panelrank.operators.joins import union_with_source
from panelrank.plans.search.columns import ID_COLUMNS, KEYS
from panelrank.plans.search.results import deduplicate_results
from panelrank.sources import files
from panelrank.sources.tables import (
    Source,
    load_source,
    read_table,
    require_columns,
    write_table,
)
from panelrank.sources.workspace import new_scratch_path

# ID columns with low enough cardinality for dense one-hot encoding, mapped to their output column names.
FLAG_NAMES = {
    "site_id": "site_flags",
    "visitor_location_country_id": "visitor_country_flags",
    "prop_country_id": "prop_country_flags",
}

_VALUE_LISTS = "value_lists.json"


def run_one_hot_fit(
    spark: SparkSession,
    table: Source,
    state_dir: str,
    columns: Sequence[str] = tuple(FLAG_NAMES),
    values: Mapping[str, Sequence] | None = None,
) -> dict[str, list]:
    """Save each integer or string column's categories and their count, taken from `values` or fitted from the data."""
    df = load_source(spark, table)
    predefined = {
        name: list(dict.fromkeys(levels)) for name, levels in (values or {}).items()
    }
    require_columns(df, columns)
    categories = (
        fit_categories(df, [name for name in columns if name not in predefined])
        | predefined
    )
    state = {
        name: {"size": len(levels), "values": levels}
        for name, levels in categories.items()
    }
    files.write_json(spark, files.join_path(state_dir, _VALUE_LISTS), state)
    return categories


def with_one_hot_flags(df: DataFrame, state_dir: str) -> DataFrame:
    """Add ``COLUMN_flags`` for each column with saved categories. Null and unseen values encode as all zeros."""
    spark = df.sparkSession
    path = files.join_path(state_dir, _VALUE_LISTS)
    if not files.exists(spark, path):
        raise files.MissingStateError(
            f"{state_dir} holds no value lists. Run the one-hot fit first."
        )
    state = files.read_json(spark, path)
    require_columns(df, state)
    return assign(
        df,
        {
            f"{name}_flags": one_hot_expr(name, encoding["values"])
            for name, encoding in state.items()
        },
    )


def run_one_hot(
    spark: SparkSession, table: Source, state_dir: str, output_dir: str
) -> DataFrame:
    """Add dense one-hot flags to a table using the saved categories and write it as ``one_hot``."""
    return write_table(
        with_one_hot_flags(load_source(spark, table), state_dir),
        files.join_path(output_dir, "one_hot"),
    )


def run_narrow_ids(
    spark: SparkSession,
    table: Source,
    output_dir: str,
    columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Downcast each ID column to the smallest integer type that fits and write the distinct rows as ``narrow_ids``."""
    df = load_source(spark, table)
    require_columns(df, columns)
    return write_table(
        downcast_integers(df, columns).distinct(),
        files.join_path(output_dir, "narrow_ids"),
    )


def search_dense_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the site and country IDs of the train and test results, using categories fitted on train."""
    logs = {
        source: read_table(spark, data_dir, f"search_{source}")
        for source in ("train", "test")
    }
    state_dir = new_scratch_path(spark, "state")
    run_one_hot_fit(spark, logs["train"], state_dir)
    results = deduplicate_results(
        union_with_source(logs, "source_name"), ["source_name", *FLAG_NAMES]
    )
    flag_exprs = [f"{column}_flags AS {alias}" for column, alias in FLAG_NAMES.items()]
    return with_one_hot_flags(results, state_dir).selectExpr(
        "source_name", *KEYS, *flag_exprs
    )


def search_narrow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six IDs of every labelled result, read back after downcasting, along with their storage types."""
    downcast_df = run_narrow_ids(
        spark,
        read_table(spark, data_dir, "search_train"),
        new_scratch_path(spark, "search"),
    )
    dtypes = dict(downcast_df.dtypes)
    return downcast_df.selectExpr(
        *[f"bigint({name}) AS {name}" for name in ID_COLUMNS],
        *[f"{literal(dtypes[name])} AS {name}_type" for name in ID_COLUMNS],
    )
