"""Command-line interface: ``python -m panelrank job|stream|query NAME ...``.

Each command's options are generated from its function signature, so the two stay in sync. String options are
passed through unchanged; numbers, lists and mappings are parsed as JSON.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from panelrank import plans, streaming
from panelrank.plans.adverts import encoding, models
from panelrank.plans.mood import forecast, ingest, lookback, panel, temporal
from panelrank.plans.ranking import ensemble, evaluation, submission, weights
from panelrank.plans.ratings import neural, split
from panelrank.plans.search import (
    boosting,
    chain,
    classifiers,
    cleaning,
    features,
    ids,
    linear,
    margins,
    matrices,
    networks,
    results,
    spreading,
    stays,
    submissions,
)
from panelrank.plans.vectors import votes
from panelrank.session import build_session
from panelrank.sources import files
from panelrank.sources.tables import list_versions, write_table
from panelrank.streaming import adverts, mood, search
from panelrank.streaming.runner import FILES_PER_BATCH, read_parquet_stream

JOBS = {
    "mood-ingest": ingest.run_csv_ingest,
    "mood-merge": ingest.run_upload_merge,
    "mood-panel": panel.run_daily_panel,
    "mood-lookback": lookback.run_lookback_table,
    "mood-matrix": lookback.run_model_matrix,
    "mood-trees": forecast.run_tree_forecast,
    "mood-kernel": forecast.run_kernel_forecast,
    "mood-arima": temporal.run_temporal_forecast,
    "search-ingest": results.run_csv_ingest,
    "search-fit-cleaning": cleaning.run_cleaning_fit,
    "search-pair-distances": cleaning.run_pair_distances,
    "search-location-quartiles": cleaning.run_location_quartiles,
    "search-train-features": features.run_train_features,
    "search-test-features": features.run_test_features,
    "search-matrices": matrices.run_scaled_matrices,
    "search-sparse": matrices.run_sparse_matrix,
    "search-standardize": matrices.run_standardized_split,
    "search-fit-one-hot": ids.run_one_hot_fit,
    "search-one-hot": ids.run_one_hot,
    "search-narrow-ids": ids.run_narrow_ids,
    "search-classifiers": classifiers.run_classifiers,
    "search-tune": classifiers.run_grid_search,
    "search-train": classifiers.run_training,
    "search-score": classifiers.run_scoring,
    "search-histogram-boosting": boosting.run_histogram_boosting,
    "search-adaboost": boosting.run_adaboost,
    "search-calibrated-svm": linear.run_calibrated_svm,
    "search-kernel-svm": margins.run_kernel_svm,
    "search-online-classifiers": margins.run_online_classifiers,
    "search-ridge-path": linear.run_ridge_path,
    "search-sparse-classifier": linear.run_sparse_classifier,
    "search-label-spreading": spreading.run_label_spreading,
    "search-label-propagation": spreading.run_label_propagation,
    "search-stay-overlaps": stays.run_stay_overlaps,
    "search-network": networks.run_network,
    "search-to-ranking": chain.run_log_to_ranking,
    "search-submissions": submissions.run_submissions,
    "ranking-leaderboard": evaluation.run_leaderboard,
    "ranking-weights": weights.run_weight_search,
    "ranking-submission": submission.run_submission,
    "ranking-ensemble": ensemble.run_ensemble,
    "advert-encode": encoding.run_encoding,
    "advert-clicks": models.run_click_model,
    "rating-split": split.run_rating_split,
    "rating-factors": neural.run_factorization,
    "rating-fusion": neural.run_fusion,
    "rating-score-checkpoint": neural.run_checkpoint_scoring,
    "vector-neighbors": votes.run_neighbor_vote,
    "output-versions": list_versions,
}

# Stream name -> (streaming job, table that defines the schema of its input files).
STREAMS = {
    "mood-totals": (mood.maintain_daily_totals, "mood_log"),
    "mood-sleeps": (mood.maintain_sleeps, "mood_log"),
    "search-cleaning": (search.maintain_cleaned_results, "search_test"),
    "property-prices": (search.maintain_property_prices, "search_train"),
    "top-results": (search.maintain_top_results, "test_scores"),
    "advert-tokens": (adverts.maintain_token_counts, "ad_train_lines"),
}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public query functions with the signature ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    queries[name] = function
    return dict(sorted(queries.items()))


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job, stream and query."""
    parser = argparse.ArgumentParser(prog="panelrank", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark option",
    )
    subparsers = parser.add_subparsers(dest="kind", required=True)

    job_parsers = subparsers.add_parser("job", help="run a batch job").add_subparsers(
        required=True, metavar="NAME"
    )
    for name, function in jobs.items():
        _add_subcommand(job_parsers, name, function)

    stream_parsers = subparsers.add_parser(
        "stream", help="keep a table current"
    ).add_subparsers(required=True, metavar="NAME")
    for name, (function, table_name) in STREAMS.items():
        command = _add_subcommand(stream_parsers, name, function)
        command.add_argument(
            "--inbox",
            required=True,
            help=f"folder where {table_name} Parquet files arrive",
        )
        command.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        command.set_defaults(table_name=table_name)

    query_parsers = subparsers.add_parser("query", help="run a query").add_subparsers(
        required=True, metavar="NAME"
    )
    for name, function in find_queries().items():
        _add_subcommand(query_parsers, name, function).add_argument(
            "--output-dir", help="store the result here, under its name"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> object:
    """Call the selected command's function with the parsed options."""
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_option_parameters(args.function)
    }
    if args.kind == "stream":
        return args.function(
            read_parquet_stream(
                spark, args.inbox, args.table_name, args.files_per_batch
            ),
            **options,
        )
    result = args.function(spark, **options)
    if args.kind == "query" and args.output_dir:
        return write_table(
            result, files.join_path(args.output_dir, args.function.__name__)
        )
    return result


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one command in its own Spark session and show the first rows of its result."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelrank").setLevel(logging.INFO)
    with build_session(
        args.master, dict(option.split("=", 1) for option in args.conf)
    ) as spark:
        try:
            result = run(spark, args)
        except (FileExistsError, FileNotFoundError, ValueError) as error:
            parser.exit(1, f"panelrank: {error}\n")
        if isinstance(result, DataFrame):
            result.show(truncate=100)


def _get_option_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _add_subcommand(
    subparsers, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.set_defaults(function=function)
    for parameter in _get_option_parameters(function):
        is_string = str in get_args(parameter.annotation | None)
        required = parameter.default is parameter.empty
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=str if is_string else json.loads,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
    return command
