"""Streaming token counts over ad impression lines."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators.encoding import count_tokens
from panelrank.plans.adverts.encoding import MIN_TOKEN_COUNT, parse_impressions
from panelrank.sources import files
from panelrank.sources.keyed_table import KeyedTable
from panelrank.sources.workspace import new_scratch_path
from panelrank.streaming.runner import replayed, upsert_stream

_SCHEMA = "field_no int, token string, n_lines long"


def maintain_token_counts(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert counts for all tokens into ``token_counts``, so that a vocabulary can be built at any frequency cutoff."""
    table = KeyedTable(
        lines.sparkSession,
        files.join_path(output_dir, "token_counts"),
        ["field_no", "token"],
        _SCHEMA,
    )
    return upsert_stream(
        count_tokens(parse_impressions(lines), "tokens"), table, output_dir, interval
    )


def stream_ad_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the training lines as a stream and return the tokens that meet `MIN_TOKEN_COUNT`."""
    with replayed(spark, data_dir, "ad_train_lines") as lines:
        counts = maintain_token_counts(lines, new_scratch_path(spark, "stream"))
    return counts.filter(f"n_lines >= {MIN_TOKEN_COUNT}")
