"""Optimisation of the no-action, click and booking weights used to rank the validation searches.

The driver holds only the populations, a few weight vectors per model. Each iteration evaluates
all of them, for all models, in one pass over the packed searches.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.draws import DEFAULT_SEED
from panelrank.functions.labels import GRADES, PROBABILITIES
from panelrank.functions.sql import assign
from panelrank.operators.joins import join_lookup
from panelrank.operators.ranking import (
    NDCG_AT_5,
    OFFSET_GAIN,
    PackedGroups,
    ndcg_per_group,
)
from panelrank.plans.ranking.scores import (
    SEARCH_KEYS,
    VALIDATION_TABLES,
    labelled_scores,
    rows_per_model,
)
from panelrank.sources import files
from panelrank.sources.tables import (
    Source,
    load_source,
    create_local_dataframe,
    read_tables,
    write_table,
)
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)

logger = logging.getLogger(__name__)

WEIGHT_NAMES = ("w0", "w1", "w5")
GRID_CANDIDATES = (*product((-1, 0, 1), repeat=3), GRADES)

# Per-search fitness metrics: offset gain of the top four results, NDCG@5, or tie-averaged NDCG@5. The last one
# depends on more than the top-k results, so it requires a shuffle in every iteration.
METRICS = {"offset": OFFSET_GAIN, "ndcg": NDCG_AT_5, "tied_ndcg": None}

POPULATION_SIZE = 10
LOWEST_WEIGHT, HIGHEST_WEIGHT = -1.0, 1.0

# Particle swarm inertia weight, cognitive coefficient (personal best) and social coefficient (global best).
INERTIA, OWN_PULL, SWARM_PULL = 0.5, 1.0, 2.0

# Maps weights of shape (models, candidates, 3) to fitness of shape (models, candidates).
Fitness = Callable[[np.ndarray], np.ndarray]
Generations = Iterator[tuple[np.ndarray, np.ndarray]]

_HISTORY_SCHEMA = "model_name string, iteration int, member int, w0 double, w1 double, w5 double, fitness double, best_fitness double"


class ValidationFitness:
    """Objective function mapping candidate weights to each model's mean fitness over its validation searches."""

    def __init__(self, scores: DataFrame, labelled: DataFrame, metric: str = "offset"):
        """`labelled` holds the distinct rows of `scores` with their ``label``, and `metric` is one of `METRICS`."""
        if metric not in METRICS:
            raise ValueError(
                f"Unknown metric {metric!r}; choose among {', '.join(METRICS)}."
            )
        self.spark = scores.sparkSession
        if gain := METRICS[metric]:
            packed = PackedGroups(
                labelled, SEARCH_KEYS, "prop_id", PROBABILITIES, gain, probe=scores
            )
            searches = packed.groups()
            self._per_search = partial(packed.fitness, on=["model_name"])
        else:
            results = materialize(labelled)
            searches = results.select(*SEARCH_KEYS).distinct()
            self._per_search = partial(_tied_ndcg, results)
        self.n_searches = rows_per_model(searches)
        self.models = list(self.n_searches)

    def __call__(self, weights: np.ndarray) -> np.ndarray:
        records = zip(self.models, weights.tolist()) if weights.size else []
        schema = "model_name string, weights array<array<double>>"
        candidates = create_local_dataframe(self.spark, records, schema)
        # Fixed-point sums do not depend on row order, so equal rankings get exactly equal fitness.
        scaled_sum = F.expr("sum(CAST(bigint(fitness * 1e15D) AS DECIMAL(18)))")
        totals = (
            self._per_search(candidates)
            .groupBy("model_name", "candidate")
            .agg(scaled_sum)
        )
        fitness = np.zeros(weights.shape[:2])
        for model, candidate, total in totals.collect():
            fitness[self.models.index(model), candidate] = int(total) / (
                10**15 * self.n_searches[model]
            )
        return fitness


def _tied_ndcg(results: DataFrame, candidates: DataFrame) -> DataFrame:
    joined = join_lookup(results, candidates, ["model_name"], "inner")
    exploded = joined.selectExpr(
        *results.columns, "posexplode(weights) AS (candidate, weight)"
    )
    scored = assign(
        exploded,
        {
            "score": " + ".join(
                f"weight[{i}] * {name}" for i, name in enumerate(PROBABILITIES)
            )
        },
    )
    search_ndcg = ndcg_per_group(
        scored, [*SEARCH_KEYS, "candidate"], "prop_id", probe=scored
    )
    return search_ndcg.withColumnRenamed("tied_ndcg", "fitness")


def grey_wolf(
    fitness: Fitness, n_models: int, rng: np.random.Generator, n_iterations: int = 7
) -> Generations:
    """Run grey wolf optimisation (Mirjalili et al., 2014), accepting only moves that improve fitness."""
    positions = rng.uniform(
        LOWEST_WEIGHT, HIGHEST_WEIGHT, (n_models, POPULATION_SIZE, len(WEIGHT_NAMES))
    )
    scores = fitness(positions)
    yield positions, scores
    for step_factor in np.linspace(2, 0, n_iterations, endpoint=False):
        leader_indices = np.argsort(-scores, axis=1, kind="stable")[:, :3, None]
        leaders = np.take_along_axis(positions, leader_indices, axis=1)[:, :, None]
        shape = (n_models, 3, *positions.shape[1:])
        distances = np.abs(rng.uniform(0, 2, shape) * leaders - positions[:, None])
        proposals = (
            leaders - rng.uniform(-step_factor, step_factor, shape) * distances
        ).mean(axis=1)
        proposals = proposals.clip(LOWEST_WEIGHT, HIGHEST_WEIGHT)
        new_scores = fitness(proposals)
        positions = np.where((new_scores > scores)[..., None], proposals, positions)
        scores = np.maximum(new_scores, scores)
        yield positions, scores


def particle_swarm(
    fitness: Fitness, n_models: int, rng: np.random.Generator, n_iterations: int = 6
) -> Generations:
    """Run particle swarm optimisation (Kennedy and Eberhart, 1995), with all particles starting at the origin."""
    positions = np.zeros((n_models, POPULATION_SIZE, len(WEIGHT_NAMES)))
    velocities = rng.uniform(-1, 1, positions.shape)
    personal_best = positions
    best_scores = fitness(positions)
    yield positions, best_scores
    for _ in range(n_iterations):
        global_best = np.take_along_axis(
            personal_best, best_scores.argmax(axis=1)[:, None, None], axis=1
        )
        r1, r2 = rng.random((2, *positions.shape))
        acceleration = OWN_PULL * r1 * (personal_best - positions) + SWARM_PULL * r2 * (
            global_best - positions
        )
        velocities = INERTIA * velocities + acceleration
        positions = (positions + velocities).clip(LOWEST_WEIGHT, HIGHEST_WEIGHT)
        scores = fitness(positions)
        personal_best = np.where(
            (scores > best_scores)[..., None], positions, personal_best
        )
        best_scores = np.maximum(scores, best_scores)
        yield positions, scores


METHODS = {"grey_wolf": grey_wolf, "particle_swarm": particle_swarm}


@dropping_intermediates()
def evaluate_candidates(
    scores: DataFrame,
    log: DataFrame,
    candidates: Sequence[Sequence[float]],
    metric: str = "offset",
) -> DataFrame:
    """Compute the fitness of each candidate weight triple for every model."""
    fitness = ValidationFitness(scores, labelled_scores(scores, log), metric)
    weights = np.array(candidates, float).reshape(-1, len(WEIGHT_NAMES))
    fitness_matrix = fitness(
        np.broadcast_to(weights, (len(fitness.models), *weights.shape))
    )
    records = [
        (model, *triple, fitness.n_searches[model], value)
        for model, values in zip(fitness.models, fitness_matrix)
        for triple, value in zip(weights, values)
    ]
    schema = "model_name string, w0 double, w1 double, w5 double, n_searches long, fitness double"
    return create_local_dataframe(scores.sparkSession, records, schema)


@dropping_intermediates()
def run_weight_search(
    spark: SparkSession,
    scores: Source,
    log: Source,
    output_dir: str,
    method: str = "grey_wolf",
    seed: int = DEFAULT_SEED,
    metric: str = "offset",
) -> DataFrame:
    """Maximise one of `METRICS` for every model using one of `METHODS`, and report the best weights.

    Output goes to a subdirectory named after the method. ``iteration_N.json`` is written after each iteration with
    each model's population, best weights and best fitness. The ``history`` table records all iterations.
    """
    scores = load_source(spark, scores)
    fitness = ValidationFitness(
        scores, labelled_scores(scores, load_source(spark, log)), metric
    )
    return optimize_weights(fitness, output_dir, method, seed)[0]


def optimize_weights(
    fitness: ValidationFitness,
    output_dir: str,
    method: str = "grey_wolf",
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, dict[str, dict]]:
    """Run the optimiser and return its saved history and each model's ``best_weights`` and ``best_fitness``."""
    spark = fitness.spark
    method_dir = files.join_path(output_dir, method)
    generations = METHODS[method](
        fitness, len(fitness.models), np.random.default_rng(seed)
    )
    records, best = [], {}
    for iteration, (populations, fitness_matrix) in enumerate(generations):
        summary = {}
        for model, population, values in zip(
            fitness.models, populations.tolist(), fitness_matrix.tolist()
        ):
            if model not in best or max(values) > best[model]["best_fitness"]:
                best[model] = {
                    "best_weights": population[values.index(max(values))],
                    "best_fitness": max(values),
                }
            summary[model] = {
                **best[model],
                "population": population,
                "fitness": values,
            }
            best_fitness = best[model]["best_fitness"]
            records += [
                (model, iteration, i, *population[i], values[i], best_fitness)
                for i in range(len(population))
            ]
        files.write_json(
            spark, files.join_path(method_dir, f"iteration_{iteration}.json"), summary
        )
    for model, result in best.items():
        logger.info(
            "Best weights of %s: %s with fitness %.6f",
            model,
            result["best_weights"],
            result["best_fitness"],
        )
    return (
        write_table(
            create_local_dataframe(spark, records, _HISTORY_SCHEMA).coalesce(1),
            files.join_path(method_dir, "history"),
        ),
        best,
    )


def ranking_weight_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitness of every weight triple over {-1, 0, 1} and of the default weights."""
    evaluated = evaluate_candidates(
        *read_tables(spark, data_dir, *VALIDATION_TABLES), GRID_CANDIDATES
    )
    return assign(evaluated, {name: f"int({name})" for name in WEIGHT_NAMES})


def ranking_weights_grey_wolf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grey wolf optimisation history, with one row per model, iteration and wolf."""
    history = run_weight_search(
        spark,
        *read_tables(spark, data_dir, *VALIDATION_TABLES),
        new_scratch_path(spark, "ranking"),
        "grey_wolf",
    )
    return history.withColumnRenamed("member", "wolf").drop("best_fitness")


def ranking_weights_particle_swarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the particle swarm optimisation history, with one row per model, iteration and particle."""
    history = run_weight_search(
        spark,
        *read_tables(spark, data_dir, *VALIDATION_TABLES),
        new_scratch_path(spark, "ranking"),
        "particle_swarm",
    )
    return history.withColumnRenamed("member", "particle")
