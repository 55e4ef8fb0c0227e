"""Search log preparation: CSV ingestion, deduplication, labelling, train/validation splitting and resampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.draws import split_name
from panelrank.functions.labels import GRADED, LabelRule
from panelrank.operators.sampling import downsample, upsample, with_class_weights
from panelrank.operators.skew import materialize_if_needed
from panelrank.plans.search.columns import KEYS
from panelrank.sources.delimited import SEARCH_TEST_CSV, SEARCH_TRAIN_CSV
from panelrank.sources.logs import IngestResult, ingest_lines
from panelrank.sources.tables import Source, read_table
from panelrank.sources.workspace import new_scratch_path

# Hold out 20% of searches for validation, keeping each search's rows together. All jobs share this split.
SPLIT_NAME = split_name(["srch_id"], {"validation": 0.2})

# Upsample clicked results 4x and booked results 20x.
UPSAMPLE_FACTORS = {1: 4, 5: 20}


def deduplicate_results(
    log: DataFrame, columns: Sequence[str] = (), label: LabelRule | None = None
) -> DataFrame:
    """Return distinct rows of the keys and `columns`, including ``label`` if a label rule is given."""
    label_exprs = [f"{label.of()} AS label"] if label else []
    return log.selectExpr(*KEYS, *columns, *label_exprs).distinct()


def with_split(df: DataFrame) -> DataFrame:
    """Add a ``split_name`` column containing 'train' or 'validation'."""
    return df.selectExpr("*", f"{SPLIT_NAME} AS split_name")


def run_csv_ingest(
    spark: SparkSession, lines: Source, output_dir: str, labelled: bool = True
) -> IngestResult:
    """Parse labelled or unlabelled search CSV lines into a typed table, quarantining invalid lines."""
    return ingest_lines(
        spark, lines, SEARCH_TRAIN_CSV if labelled else SEARCH_TEST_CSV, output_dir
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_if_needed(
        deduplicate_results(read_table(spark, data_dir, "search_train"), label=GRADED)
    )


def search_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input line with its status and, if it is valid, its 54 typed values."""
    return run_csv_ingest(
        spark,
        read_table(spark, data_dir, "search_csv_lines"),
        new_scratch_path(spark, "search"),
    ).lines


def search_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all clicked and booked results and downsample ignored results to exactly four times that count."""
    return downsample(_load_labels(spark, data_dir), KEYS)


def search_upsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all ignored results and upsample clicked and booked results by `UPSAMPLE_FACTORS`."""
    return upsample(_load_labels(spark, data_dir), KEYS, UPSAMPLE_FACTORS)


def search_sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each result by the inverse of its class size."""
    return with_class_weights(_load_labels(spark, data_dir))
