"""An append-only log of model scores, shared by all runs that write to the same directory.

Each append writes a separate JSON Lines file, so concurrent runs cannot conflict.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from panelrank.sources import files

logger = logging.getLogger(__name__)

SCHEMA = "logged_at timestamp, run_name string, model_name string, scores map<string, double>"


def append_scores(
    spark: SparkSession,
    output_dir: str,
    records: Iterable[tuple[str, str, Mapping[str, float | None]]],
) -> None:
    """Log (run, model, scores by metric) records and append them to ``score_log``."""
    now, payload = datetime.now(timezone.utc), ""
    for run_name, model_name, scores in records:
        logger.info("Scores of %s (%s): %s", model_name, run_name, scores)
        entry = {
            "logged_at": now.isoformat(),
            "run_name": run_name,
            "model_name": model_name,
            "scores": dict(scores),
        }
        payload += json.dumps(entry) + "\n"
    files.write_text(
        spark,
        files.join_path(
            output_dir, "score_log", f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.jsonl"
        ),
        payload,
    )


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all records from the score log in `output_dir`."""
    return spark.read.json(files.join_path(output_dir, "score_log"), schema=SCHEMA)
