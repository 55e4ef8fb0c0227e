"""Class rebalancing. Sample sizes are exact, and sampling is deterministic for a given seed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelrank.functions.draws import DEFAULT_SEED, random_int_below, random_bits
from panelrank.functions.sql import assign, listed, to_aliased_columns
from panelrank.operators.joins import union_all
from panelrank.operators.ordering import with_row_number

_N_SAMPLING_BUCKETS = 1024


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Return the number of rows per class."""
    return dict(sorted(df.groupBy(label).count().collect()))


def with_class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``class_rows`` and its inverse, ``sample_weight``, so that the weights of each class sum to 1."""
    class_sizes = (
        df.groupBy(label)
        .count()
        .selectExpr(f"map_from_entries(collect_list(({label}, count)))")
        .scalar()
    )
    with_sizes_df = df.withColumn("_sizes", class_sizes).selectExpr(
        *df.columns, f"_sizes[{label}] AS class_rows"
    )
    return assign(with_sizes_df, {"sample_weight": "1 / class_rows"})


def downsample(
    df: DataFrame,
    keys: Sequence[str],
    ratio: float = 4,
    seed: int = DEFAULT_SEED,
    replace: bool = False,
    label: str = "label",
) -> DataFrame:
    """Keep every row with a non-zero label and sample `ratio` times as many rows labelled 0.

    Without replacement, each row is assigned to one of a fixed number of random buckets. Full buckets are
    selected with a filter, so only the final, partially sampled bucket has to be sorted.
    """
    positives_df = df.filter(f"{label} != 0")
    if replace:
        return positives_df.unionByName(
            draw_with_replacement(
                df, keys, {0: int(ratio * positives_df.count())}, seed, label
            )
        )

    bucket_expr = f"if({label} != 0, -1, {random_int_below(_N_SAMPLING_BUCKETS, keys, 'downsample lot', seed)})"
    bucket_sizes = dict(
        df.selectExpr(f"{bucket_expr} AS lot").groupBy("lot").count().collect()
    )
    n_remaining = int(ratio * bucket_sizes.get(-1, 0))
    cutoff_bucket = 0
    while (
        cutoff_bucket < _N_SAMPLING_BUCKETS
        and bucket_sizes.get(cutoff_bucket, 0) <= n_remaining
    ):
        n_remaining -= bucket_sizes.get(cutoff_bucket, 0)
        cutoff_bucket += 1

    full_buckets_df = df.filter(f"{bucket_expr} < {cutoff_bucket}")
    if not n_remaining or cutoff_bucket == _N_SAMPLING_BUCKETS:
        return full_buckets_df
    order_by = ["_draw", *keys]
    cutoff_df = df.filter(f"{bucket_expr} = {cutoff_bucket}").selectExpr(
        "*", f"{random_bits(keys, 'downsample', seed)} AS _draw"
    )
    remainder_df = with_row_number(cutoff_df, [label], order_by, "_place").filter(
        f"_place <= {n_remaining}"
    )
    return full_buckets_df.unionByName(remainder_df.select(*df.columns))


def upsample(
    df: DataFrame,
    keys: Sequence[str],
    factors: Mapping[int, float],
    seed: int = DEFAULT_SEED,
    label: str = "label",
) -> DataFrame:
    """Resample each class in `factors` with replacement, multiplying its size by the given factor."""
    class_sizes = class_counts(df, label)
    sample_sizes = {
        class_id: int(factor * class_sizes.get(class_id, 0))
        for class_id, factor in factors.items()
    }
    other_classes_df = df.filter(f"{label} NOT IN ({listed(map(str, factors))})")
    return other_classes_df.unionByName(
        draw_with_replacement(df, keys, sample_sizes, seed, label, class_sizes)
    )


def draw_with_replacement(
    df: DataFrame,
    keys: Sequence[str],
    sample_sizes: Mapping[int, int],
    seed: int = DEFAULT_SEED,
    label: str = "label",
    class_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Sample exactly ``sample_sizes[class]`` rows uniformly with replacement from each non-empty class."""
    class_sizes = class_counts(df, label) if class_sizes is None else class_sizes
    classes = [
        class_id
        for class_id, count in sample_sizes.items()
        if count and class_sizes.get(class_id)
    ]
    if not classes:
        return df.limit(0)
    draws_df = union_all(
        df.sparkSession.range(sample_sizes[class_id]).selectExpr(
            f"{class_id} AS {label}",
            f"1 + {random_int_below(class_sizes[class_id], ['id'], f'draw from {class_id}', seed)} AS _place",
        )
        for class_id in classes
    )
    draw_counts_df = draws_df.groupBy(label, "_place").agg(
        *to_aliased_columns({"_times": "int(count(*))"})
    )
    numbered_df = with_row_number(
        df.filter(f"{label} IN ({listed(map(str, classes))})"), [label], keys, "_place"
    )
    sampled_df = numbered_df.join(draw_counts_df, [label, "_place"]).selectExpr(
        *df.columns, "explode(sequence(1, _times)) AS _copy"
    )
    return sampled_df.drop("_copy")
