"""Schema-aware table readers and writers."""

import secrets
from collections.abc import Iterable, Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from panelrank.session import map_concurrently
from panelrank.sources import files, outputs, schemas

# A job input: a DataFrame, or a path to a Parquet table or delimited text files.
Source = DataFrame | str

# Jobs detect complete output by its _SUCCESS marker, so write it even on clusters that disable markers.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``DATA_DIR/NAME.parquet`` with the schema declared for that table."""
    return spark.read.schema(schemas.TABLES[name]).parquet(
        files.join_path(data_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def load_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return a DataFrame unchanged, or read Parquet from a path or glob, using each output's current version."""
    return (
        source
        if isinstance(source, DataFrame)
        else spark.read.parquet(*outputs.resolve_read_paths(spark, source))
    )


def is_text(spark: SparkSession, source: Source) -> bool:
    """Return whether the source is a path to non-Parquet files."""
    if isinstance(source, DataFrame):
        return False
    file_name = next(
        filter(
            None,
            (
                files.find_first_data_file(spark, path)
                for path in outputs.resolve_read_paths(spark, source)
            ),
        ),
        None,
    )
    if file_name is None:
        raise FileNotFoundError(f"There are no data files at {source}.")
    return not file_name.endswith(".parquet")


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(
            f"The input lacks the columns {', '.join(missing)}; it has {', '.join(rows.columns)}."
        )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Order and cast columns to match the schema, replacing NaN with null in nullable doubles so aggregates skip it."""
    require_columns(rows, schema.names)
    select_exprs = []
    for field in schema:
        cast_expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        can_be_nan = field.nullable and field.dataType == DoubleType()
        select_exprs.append(
            f"{f'nanvl({cast_expr}, NULL)' if can_be_nan else cast_expr} AS {field.name}"
        )
    return rows.selectExpr(*select_exprs)


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side records, such as metrics or parameters."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def write_parquet(
    rows: DataFrame,
    folder: str,
    compression: str = "snappy",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write Parquet files to a directory that is new or owned by this application, and read them back."""
    writer = rows.write.options(**_SUCCESS_MARKER_OPTIONS)
    if files.claim_folder(rows.sparkSession, folder):
        writer.mode("overwrite")
    else:
        # Use a unique attempt ID to avoid committing task output left over from an interrupted write.
        writer.mode("append").option(_ATTEMPT_ID_KEY, 1 + secrets.randbits(30))
    writer.parquet(
        folder, partitionBy=list(partition_by) or None, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_table(rows: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Publish a Parquet table as the current version of the output at `path`, and read it back."""
    with outputs.publishing(rows.sparkSession, path) as version_dir:
        return write_parquet(rows, version_dir, compression)


def write_splits(rows: DataFrame, folder: str, splits: Sequence[str]) -> DataFrame:
    """Write one table per ``split_name`` under `folder`, and read them back as a single DataFrame.

    No split is committed until all splits have been written.
    """
    spark = rows.sparkSession
    with ExitStack() as stack:
        paths = {
            name: stack.enter_context(
                outputs.publishing(spark, files.join_path(folder, name))
            )
            for name in splits
        }
        map_concurrently(
            spark,
            lambda name: write_parquet(
                rows.where(rows.split_name == name), paths[name]
            ),
            splits,
        )
    return spark.read.schema(rows.schema).parquet(*paths.values())


def read_required_table(spark: SparkSession, path: str, upstream_job: str) -> DataFrame:
    """Read an upstream job's output table, or raise MissingStateError naming the job to run first."""
    version_dir = outputs.current(spark, path)
    if version_dir is None:
        raise files.MissingStateError(
            f"Nothing complete is stored at {path}. Run {upstream_job} first."
        )
    return spark.read.parquet(version_dir)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Publish CSV files with headers as the current version of the output at `path`, and read them back."""
    with outputs.publishing(rows.sparkSession, path) as version_dir:
        rows.write.csv(version_dir, header=True)
    return rows.sparkSession.read.csv(version_dir, schema=rows.schema, header=True)


def list_versions(spark: SparkSession, path: str) -> DataFrame:
    """List an output's version directories with their status: current, superseded or unfinished."""
    return create_local_dataframe(
        spark,
        outputs.get_version_statuses(spark, path).items(),
        "folder string, state string",
    )
