"""Recommendations from implicit feedback using alternating least squares (ALS)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.sql import assign
from panelrank.learning.least_squares import fit_implicit_factors
from panelrank.operators.inner_products import top_inner_products
from panelrank.operators.joins import join_lookup
from panelrank.operators.metrics import with_hit_metrics
from panelrank.plans.ratings.negatives import Interactions, rank_held_out
from panelrank.plans.ratings.popularity import TOP_K
from panelrank.plans.ratings.split import PAIR, latest_ratings
from panelrank.session import map_concurrently, run_concurrently
from panelrank.sources.tables import read_table
from panelrank.sources.workspace import materialize

N_FACTORS = 8


def fit_latent_factors(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit latent factors for the users and items with at least one positive rating."""
    return fit_implicit_factors(ratings.filter("rating > 0").select(*PAIR), N_FACTORS)


def recommend_unseen(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each user's top `k` unrated items, along with their total number of unrated items.

    Users and items with no positive rating get zero factor vectors.
    """
    ratings = materialize(latest_ratings(log))

    def fill_missing_factors(factors: DataFrame) -> DataFrame:
        id_col = factors.columns[0]
        joined = (
            ratings.groupBy(id_col)
            .agg(F.expr("count(*) AS n_ratings"))
            .join(factors, id_col, "left")
        )
        return materialize(
            assign(
                joined,
                {"factors": f"coalesce(factors, array_repeat(float(0), {N_FACTORS}))"},
            )
        )

    users, items = map_concurrently(
        log.sparkSession, fill_missing_factors, fit_latent_factors(ratings)
    )
    unseen_counts = users.selectExpr(
        "user_id", f"{items.count()} - n_ratings AS n_unseen"
    )
    return top_inner_products(users, items, ratings.select(*PAIR), N_FACTORS, k).join(
        unseen_counts, "user_id"
    )


def evaluate_least_squares(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Fit ALS on the training split and rank each held-out item among its evaluation candidates."""
    interactions = Interactions(log)
    candidates, (users, items) = run_concurrently(
        log.sparkSession,
        lambda: materialize(interactions.evaluation_candidates()),
        lambda: fit_latent_factors(
            materialize(interactions.training.select(*PAIR, "rating"))
        ),
    )
    joined = join_lookup(candidates, users.toDF("user_id", "taste"), ["user_id"])
    joined = join_lookup(joined, items, ["item_id"], probe=candidates)
    dot_product = " + ".join(
        f"double(taste[{i}]) * factors[{i}]" for i in range(N_FACTORS)
    )
    ranks = rank_held_out(
        joined.selectExpr("*", f"coalesce({dot_product}, 0D) AS score")
    )
    return with_hit_metrics(materialize(ranks), "test_rank", k)


def recommender_least_squares_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit ratio@10 and NDCG@10 for the ALS recommender, per user and overall."""
    return evaluate_least_squares(read_table(spark, data_dir, "rating_log"))


def recommender_top_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recommendations for each user."""
    return recommend_unseen(read_table(spark, data_dir, "rating_log"))
