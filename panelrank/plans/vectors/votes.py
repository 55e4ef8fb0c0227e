"""k-nearest-neighbour classification of high-dimensional vectors, also useful for detecting label noise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators.joins import join_lookup
from panelrank.operators.wide_neighbors import HashingConfig, approximate_neighbors
from panelrank.sources import files
from panelrank.sources.tables import Source, load_source, read_table, write_table
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)


def classify_by_approx_knn(
    vectors: DataFrame, k: int = 5, hashing: HashingConfig = HashingConfig()
) -> DataFrame:
    """Return each valid embedding's ``label``, approximate `k` nearest neighbours and their most frequent label.

    The neighbour search ignores labels and excludes the vector itself. Null labels are excluded from the vote,
    and ties resolve to the lowest label.
    """
    neighbors_df = materialize(
        approximate_neighbors(vectors, "vec_id", "embedding", k, hashing)
    )
    # Prepend the vector's own id at position 0 so the same join also looks up its label.
    exploded_df = neighbors_df.selectExpr(
        "vec_id",
        "posexplode(array_prepend(neighbors, struct(0D AS distance, vec_id AS id)))",
    )
    pairs_df = exploded_df.select("vec_id", "pos", "col.*")
    labelled_df = join_lookup(
        pairs_df, vectors.selectExpr("vec_id AS id", "label"), ["id"]
    )
    votes_df = labelled_df.groupBy("vec_id").agg(
        F.expr("min_by(label, pos) AS label"),
        F.expr(
            "sort_array(collect_list(if(pos > 0, struct(pos, id, distance), NULL))) AS neighbors"
        ),
        F.mode(F.when(F.col("pos") > 0, F.col("label")), deterministic=True).alias(
            "predicted_label"
        ),
    )
    return votes_df.selectExpr(
        "vec_id",
        "label",
        "neighbors.id AS neighbor_ids",
        "neighbors.distance AS distances",
        "predicted_label",
    )


@dropping_intermediates()
def run_neighbor_vote(
    spark: SparkSession,
    vectors: Source,
    output_dir: str,
    k: int = 5,
    recall: float = HashingConfig.recall,
    bucket_rows: int = HashingConfig.bucket_rows,
) -> DataFrame:
    """Write ``neighbor_votes`` for a (vec_id, embedding, label) table, finding neighbours at the target `recall`."""
    votes_df = classify_by_approx_knn(
        load_source(spark, vectors), k, HashingConfig(recall, bucket_rows)
    )
    return write_table(votes_df, files.join_path(output_dir, "neighbor_votes"))


def approx_wide_neighbor_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each embedding by its five approximate nearest neighbours."""
    return run_neighbor_vote(
        spark,
        read_table(spark, data_dir, "embeddings"),
        new_scratch_path(spark, "vectors"),
    )
