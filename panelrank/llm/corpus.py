"""Corpus table readers and fold assignment for train/evaluation splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators.skew import ensure_parallelism
from panelrank.sources import files
from panelrank.sources.workspace import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``: documents, labels, embeddings or pages."""
    return spark.read.parquet(files.join_path(data_dir, f"{table_name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few files to use every core."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def read_documents_for_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for repeated scans, shuffling at most once and only if there are fewer files than cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    repartitioned_docs = ensure_parallelism(docs, "doc_id")
    if (
        repartitioned_docs is docs
        or len(docs.inputFiles()) >= spark.sparkContext.defaultParallelism
    ):
        return docs
    return materialize(repartitioned_docs)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for rows whose `doc_id` string has CRC-32 mod `n_folds` == `fold`. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
