"""SimHash document fingerprints and neighbor search within a Hamming radius, in pure Spark SQL.

The search follows Manku, Jain and Das Sarma (2007). The 64 bits are split into more blocks than the radius, so two
nearby fingerprints match exactly on several blocks. One table is built for each combination of that many leading
blocks, and fingerprints are compared only if they share the leading blocks of some table.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.functions.sql import array, to_aliased_columns
from panelrank.operators.skew import repartition_by_keys
from panelrank.sources.workspace import materialize

N_BITS = 64

# Longer words are more informative, but cap the weight so one very long token cannot dominate the fingerprint.
MAX_WEIGHT = 16


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_words: int = 2
) -> DataFrame:
    """Return each document's `keys` and the 64-bit SimHash `fingerprint` of its full `text`.

    Terms are lowercased shingles of `shingle_words` words. Each occurrence is weighted by the byte length of its
    first word, capped at `MAX_WEIGHT`. The weight is added for every bit set in the term's hash and subtracted for
    every other bit. A fingerprint bit is set if its sum is positive, so ties give 0, and null or blank text has
    fingerprint 0. The result depends only on the text.

    Weights are partially aggregated before the shuffle. The output has one row per distinct combination of keys
    (including nulls) and text. Other columns are ignored, and empty input returns no rows.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    words = docs.select(
        *[
            F.col(key).alias(alias)
            for key, alias in zip(keys, key_aliases, strict=True)
        ],
        F.xxhash64("text").alias("text_hash"),
        F.split(F.lower("text"), r"\s+").alias("words"),
    )
    next_words_sql = "".join(
        f", get(words, place + {offset})" for offset in range(1, shingle_words)
    )
    terms = words.selectExpr(
        "*", "posexplode_outer(words) AS (place, word)"
    ).selectExpr(
        *key_aliases,
        "text_hash",
        f"xxhash64(word{next_words_sql}) AS term",
        f"least(coalesce(octet_length(word), 0), {MAX_WEIGHT}L) AS weight",
    )
    # Sum weights only where the bit is set. The negative contribution is the total minus that sum.
    bit_weight_exprs = {
        f"ayes_{bit}": f"sum(shiftright(shiftleft(term, {63 - bit}), 63) & weight)"
        for bit in range(N_BITS)
    }
    bit_weights = terms.groupBy(*key_aliases, "text_hash").agg(
        *to_aliased_columns({"total": "sum(weight)", **bit_weight_exprs})
    )
    fingerprint_expr = f"aggregate({array(reversed(bit_weight_exprs))}, 0L, (bits, n) -> shiftleft(bits, 1) | int(n > total - n))"
    return bit_weights.selectExpr(*key_aliases, fingerprint_expr).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    left, right = (
        F.col(column) if isinstance(column, str) else column for column in (left, right)
    )
    return 1 - F.bit_count(left.bitwiseXOR(right)) / N_BITS


def find_fingerprint_neighbors(
    df: DataFrame, radius: int = 3, leading_blocks: int = 3, cell_size: int = 1024
) -> DataFrame:
    """Return each distinct `fingerprint` with its sorted `neighbors` within Hamming distance `radius`.

    The input is deduplicated, and fingerprints that are null or have no neighbors are omitted. Increasing
    `leading_blocks` gives more tables with smaller buckets. Every bucket is searched exhaustively: it is salted into
    cells of about `cell_size` fingerprints, and cell pairs are compared in parallel. Neither option affects the result.
    """
    distinct_df = df.select("fingerprint").dropna().distinct()
    table_masks = _build_table_masks(radius, leading_blocks)
    prefixes_expr = array(
        f"fingerprint & {_to_long_literal(prefix_mask)}"
        for prefix_mask, _ in table_masks
    )
    entries = materialize(distinct_df).selectExpr(
        "fingerprint", f"posexplode({prefixes_expr}) AS (table, prefix)"
    )
    bucket_keys = ["table", "prefix"]
    cell_keys = ["table", "prefix", "cell"]
    candidate_buckets = entries.groupBy(*bucket_keys).count().filter("count > 1")
    cell_counts = materialize(
        candidate_buckets.selectExpr(
            *bucket_keys, f"ceil(count / {cell_size}) AS n_cells"
        )
    )
    # Repartitioning by cell also lets Spark split skewed buckets in the preceding join.
    salted_entries = repartition_by_keys(
        entries.join(cell_counts, bucket_keys).selectExpr(
            "*", "pmod(xxhash64(fingerprint), n_cells) AS cell"
        ),
        cell_keys,
    )
    cells = materialize(
        salted_entries.groupBy(*cell_keys, "n_cells").agg(
            F.collect_list("fingerprint").alias("members")
        )
    )
    all_cells_expr = "explode(sequence(0L, n_cells - 1))"
    join_keys = [*bucket_keys, "left_cell", "right_cell"]
    left = cells.selectExpr(
        *bucket_keys,
        "members AS probes",
        "cell AS left_cell",
        f"{all_cells_expr} AS right_cell",
    )
    right = cells.selectExpr(
        *bucket_keys, "members", f"{all_cells_expr} AS left_cell", "cell AS right_cell"
    )

    # To avoid duplicates, emit a pair only from its first matching table: it must differ in every skipped block.
    skipped_masks_expr = array(
        f"CAST({array(map(_to_long_literal, skipped_masks))} AS ARRAY<BIGINT>)"
        for _, skipped_masks in table_masks
    )
    is_first_match = "other != fingerprint AND forall(skipped, block -> ((fingerprint ^ other) & block) != 0)"
    neighbors_expr = f"filter(members, other -> bit_count(fingerprint ^ other) <= {radius} AND {is_first_match})"
    return (
        repartition_by_keys(left, join_keys)
        .join(repartition_by_keys(right, join_keys), join_keys)
        .selectExpr(
            "members",
            f"{skipped_masks_expr}[table] AS skipped",
            "explode(probes) AS fingerprint",
        )
        .groupBy("fingerprint")
        .agg(
            F.expr(f"sort_array(flatten(collect_list({neighbors_expr}))) AS neighbors")
        )
        .filter("size(neighbors) > 0")
    )


def _build_table_masks(radius: int, leading_blocks: int) -> list[tuple[int, list[int]]]:
    """Return each table's prefix bitmask and the bitmasks of the earlier blocks it skips."""
    n_blocks = radius + leading_blocks
    if radius < 0 or leading_blocks < 1 or n_blocks > N_BITS:
        raise ValueError(
            f"A radius of {radius} with {leading_blocks} leading blocks does not fit {N_BITS} bits."
        )
    boundaries = [N_BITS * block // n_blocks for block in range(n_blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return [
        (
            sum(masks[block] for block in prefix),
            [masks[block] for block in range(prefix[-1]) if block not in prefix],
        )
        for prefix in combinations(range(n_blocks), leading_blocks)
    ]


def _to_long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL BIGINT literal."""
    return f"({bits - (bits >> (N_BITS - 1) << N_BITS)}L)"
