"""Parse ad impression logs and encode their categorical tokens by frequency rank."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.sql import array, literal, to_aliased_columns
from panelrank.operators.encoding import count_tokens, encode_tokens, build_vocabulary
from panelrank.operators.joins import union_all
from panelrank.operators.profiling import approx_quantiles
from panelrank.operators.reshape import stack_columns
from panelrank.operators.skew import ensure_parallelism
from panelrank.session import map_concurrently
from panelrank.sources import files, outputs
from panelrank.sources.logs import load_lines
from panelrank.sources.tables import Source, read_table, read_tables, write_table
from panelrank.sources.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

N_NUMBERS, N_TOKENS = 13, 26
NUMBERS = [f"number{field}" for field in range(1, N_NUMBERS + 1)]

# Minimum number of training lines a token must appear in to be included in its field's vocabulary.
MIN_TOKEN_COUNT = 200

# Clipping threshold for each numeric field, roughly its 95th percentile.
NUMBER_CAPS = (20, 600, 100, 50, 64000, 500, 100, 50, 500, 10, 10, 10, 50)
CAP_QUANTILE = 0.95


def parse_impressions(lines_df: DataFrame, has_label: bool = True) -> DataFrame:
    """Parse valid lines into ``line_no``, ``label``, the `NUMBERS` columns (null if empty) and a ``tokens`` array.

    A valid line is tab-separated and contains a 0 or 1 label (if `has_label`), 13 integers and 26 tokens.
    """
    field_patterns = (
        ["[01]"] * has_label
        + [r"(?:-?\d{1,15})?+"] * N_NUMBERS
        + [r"[^\t]*+"] * N_TOKENS
    )
    valid_df = ensure_parallelism(lines_df, "line_no").filter(
        "line_text RLIKE " + literal(r"\A" + r"\t".join(field_patterns) + r"\z")
    )
    return valid_df.selectExpr(
        "line_no", r"split(line_text, '\t', -1) AS fields"
    ).selectExpr(
        "line_no",
        f"int({'fields[0]' if has_label else 'NULL'}) AS label",
        *[
            f"bigint(nullif(fields[{index}], '')) AS {name}"
            for index, name in enumerate(NUMBERS, int(has_label))
        ],
        f"slice(fields, -{N_TOKENS}, {N_TOKENS}) AS tokens",
    )


def fit_vocabulary(
    impressions_df: DataFrame, cutoff: int = MIN_TOKEN_COUNT
) -> DataFrame:
    """Assign 1-based ids to each field's frequent tokens, reserving 0 for out-of-vocabulary tokens."""
    return build_vocabulary(count_tokens(impressions_df, "tokens"), cutoff)


def encode_impressions(
    impressions_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Encode tokens as ``token_ids`` and fill null numeric fields with 0."""
    return encode_tokens(
        impressions_df.fillna(0, NUMBERS), "line_no", "tokens", N_TOKENS, vocabulary_df
    )


def feature_sizes(
    impressions_df: DataFrame, cutoff: int = MIN_TOKEN_COUNT
) -> DataFrame:
    """Return the embedding table size and the counts of empty and rare values for each of the 39 fields."""
    null_markers = array(f"if({name} IS NULL, '', NULL)" for name in NUMBERS)
    exploded_df = impressions_df.selectExpr(
        f"posexplode(concat({null_markers}, tokens)) AS (place, token)"
    ).filter("token IS NOT NULL")
    counts_df = exploded_df.groupBy(F.expr("place + 1 AS feature_no"), "token").count()
    all_fields_df = impressions_df.sparkSession.range(
        1, N_NUMBERS + N_TOKENS + 1, 1, 1
    ).selectExpr("int(id) AS feature_no")
    agg_exprs = {
        "feature_size": f"1 + count_if(token != '' AND count >= {cutoff})",
        "empty_lines": "sum(if(token = '', count, 0))",
        "rare_lines": f"sum(if(token != '' AND count < {cutoff}, count, 0))",
    }
    return (
        union_all([counts_df, all_fields_df])
        .groupBy("feature_no")
        .agg(*to_aliased_columns(agg_exprs))
    )


def run_encoding(
    spark: SparkSession,
    train_lines: Source,
    test_lines: Source,
    output_dir: str,
    cutoff: int = MIN_TOKEN_COUNT,
) -> DataFrame:
    """Encode raw lines from tables or text files, using a vocabulary fitted on the training lines.

    The ``train`` and ``test`` text outputs preserve input order. Each line contains the comma-separated
    numeric values, token ids and label, if present. ``vocabulary``, ``feature_sizes.txt`` and
    ``ignored_lines.json`` are also written to `output_dir`.
    """
    raw_dfs = {
        "train": load_lines(spark, train_lines),
        "test": load_lines(spark, test_lines),
    }
    parsed_dfs = {
        "train": materialize(parse_impressions(raw_dfs["train"])),
        "test": parse_impressions(raw_dfs["test"], False),
    }
    vocabulary_df = materialize(fit_vocabulary(parsed_dfs["train"], cutoff))
    write_table(vocabulary_df, files.join_path(output_dir, "vocabulary"))

    def encode_and_write(split: str) -> tuple[DataFrame, int]:
        encoded_df = encode_impressions(parsed_dfs[split], vocabulary_df)
        text_expr = f"concat_ws(',', CAST(concat({array(NUMBERS)}, token_ids, array(label)) AS ARRAY<STRING>))"
        output_df = materialize(
            encoded_df.selectExpr(
                f"'{split}' AS source_name",
                "line_no",
                "label",
                f"{text_expr} AS encoded_text",
            )
        )
        with outputs.publishing(spark, files.join_path(output_dir, split)) as split_dir:
            output_df.orderBy("line_no").select("encoded_text").write.text(split_dir)
        return output_df, raw_dfs[split].count() - output_df.count()

    output_dfs, invalid_counts = zip(
        *map_concurrently(spark, encode_and_write, raw_dfs)
    )
    invalid_by_split = dict(zip(raw_dfs, invalid_counts))
    logger.info("Ignored invalid lines: %s", invalid_by_split)
    files.write_json(
        spark, files.join_path(output_dir, "ignored_lines.json"), invalid_by_split
    )

    vocabulary_sizes = dict(vocabulary_df.groupBy("field_no").count().collect())
    sizes = [1] * N_NUMBERS + [
        vocabulary_sizes.get(field, 0) + 1 for field in range(1, N_TOKENS + 1)
    ]
    files.write_text(
        spark,
        files.join_path(output_dir, "feature_sizes.txt"),
        ",".join(map(str, sizes)) + "\n",
    )
    return union_all(output_dfs)


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_impressions(read_table(spark, data_dir, "ad_train_lines"))


def ad_log_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all valid training and test lines."""
    return run_encoding(
        spark,
        *read_tables(spark, data_dir, "ad_train_lines", "ad_test_lines"),
        new_scratch_path(spark, "adverts"),
    )


def ad_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's frequent tokens with their counts and ids."""
    return fit_vocabulary(_read_impressions(spark, data_dir))


def ad_feature_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's embedding table size and out-of-vocabulary line counts."""
    return feature_sizes(_read_impressions(spark, data_dir))


def ad_index_value_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build aligned index and value arrays for factorization models, with both raw and clipped numeric values."""
    impressions_df = materialize(_read_impressions(spark, data_dir))
    clipped_exprs = [f"least({name}, {cap})" for name, cap in zip(NUMBERS, NUMBER_CAPS)]

    def build_values_expr(numeric_exprs: list[str]) -> str:
        return f"concat(CAST({array(numeric_exprs)} AS ARRAY<DOUBLE>), array_repeat(1D, {N_TOKENS}))"

    return encode_impressions(
        impressions_df, fit_vocabulary(impressions_df)
    ).selectExpr(
        "line_no",
        "label",
        f"concat(array_repeat(0, {N_NUMBERS}), token_ids) AS feature_indices",
        f"{build_values_expr(NUMBERS)} AS feature_values",
        f"{build_values_expr(clipped_exprs)} AS capped_values",
    )


def approx_ad_clip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each numeric field's clipping threshold as the approximate 95th percentile of its non-null values."""
    agg_exprs = {
        "n_values": "count(*)",
        "max_value": "max(value)",
        "clip_point": f"{approx_quantiles('value', [CAP_QUANTILE], 'bigint')}[0]",
    }
    unpivoted_df = stack_columns(_read_impressions(spark, data_dir), NUMBERS)
    thresholds_df = unpivoted_df.groupBy(F.expr("column_no + 1 AS field_no")).agg(
        *to_aliased_columns(agg_exprs)
    )
    all_fields_df = spark.range(1, N_NUMBERS + 1, 1, 1).selectExpr(
        "int(id) AS field_no"
    )
    return all_fields_df.join(thresholds_df, "field_no", "left").fillna(0, ["n_values"])
