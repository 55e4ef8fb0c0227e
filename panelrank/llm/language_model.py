"""Document scoring with a hashed maximum-entropy language model.

A text is tokenized into ASCII-lowercased words followed by one end-of-text token. `maxent` predicts each frequent word
from its context. A rare word gets its add-one smoothed share of the probability predicted for the rare words in its
class. All out-of-vocabulary words are treated as one event, with the probability given by the add-one unigram model.
The model therefore sums to one over the same vocabulary as that baseline.

The full token counts stay in a DataFrame. Only the counts of frequent tokens are broadcast; the rest are joined.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.arrays import find_runs
from panelrank.llm.corpus import in_fold, read_documents_for_passes
from panelrank.llm.maxent import (
    REACH,
    MaxEntropyModel,
    Run,
    initial_weights,
    apply_gradient_step,
)
from panelrank.llm.tasks import (
    PIECE_BYTES,
    Columns,
    keep,
    map_batches,
    small_batches,
    iter_text_batches,
    tidying,
)
from panelrank.llm.word_classes import WordClasses, build_classes
from panelrank.llm.words import Words, batch_chunks_with_text_ids
from panelrank.operators.skew import input_bytes
from panelrank.sources.workspace import materialize

logger = logging.getLogger(__name__)

HOLDOUT_FOLD = (7, 2)

# Maximum number of tokens that are modeled individually and broadcast. Each takes 27 bytes, including tree overhead.
MAX_FREQUENT_TOKENS = 1 << 17

# One in this many texts goes to a separate validation batch, which tracks progress and is trained on last.
_MEASURING_ONE_IN, _MEASURING_BATCH = 64, -1

# Each task emits a full gradient, so it should read about this much stored input to amortize the cost.
_GRADIENT_TASK_BYTES = 8 << 20
_WEIGHT_BLOCKS = 6
_GRADIENTS_PER_SUM = 64

# A float32 accumulator can count this many tokens, but would lose increments over all the tokens of a large task.
_TOKENS_PER_SUM = 1 << 22

_GRADIENT_SCHEMA = "task int, block int, counts binary, gain double, n_measured bigint"
_PARTIAL_SCORE_SCHEMA = "row bigint, doc_id bigint, token binary, n bigint, n_frequent bigint, log_counts double, gain double"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` holds each training `token` and its count `n`; the end-of-text token is empty.

    `gains` holds the validation log-likelihood gain from context before each step, in nats per token.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    classes: WordClasses
    weights: np.ndarray
    gains: list[float]


def fit_language_model(
    docs: DataFrame,
    n_batches: int = 8,
    tolerance: float = 0.01,
    max_epochs: int = 10,
    hash_bits: int = 14,
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> LanguageModel:
    """Count the tokens in every `text`, then train the context weights on all of them.

    Texts are hash-partitioned into materialized mini-batches, so a step reads only its own training batch. After one
    full epoch, training continues until a step gains less than `tolerance` nats per token, which is roughly the
    relative drop in perplexity. Within a step, all tasks use the same weights and their gradients are summed, so the
    model does not depend on the partitioning. The weights take 576 * 2 ** `hash_bits` bytes.

    Null texts are treated as empty, and duplicate rows are counted each time they occur. Long texts are processed in
    1 MB chunks. If the corpus is too small to have a validation batch, training runs for a single epoch.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    with tidying(spark):
        hash_bucket = F.pmod(F.xxhash64("text"), _MEASURING_ONE_IN * n_batches).cast(
            "int"
        )
        batch_id = F.when(hash_bucket < n_batches, _MEASURING_BATCH).otherwise(
            hash_bucket % n_batches
        )
        batched_texts = materialize(texts.withColumn("batch", batch_id), ["batch"])
        partial_counts = map_batches(
            batched_texts.select("text"), _count_tokens, "token binary, n bigint"
        )
        counts = keep(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
        classes, n_tokens, n_distinct = build_classes(counts, frequent_tokens)
        trainer = _Trainer(batched_texts, n_batches, classes, hash_bits)
        for step in range(max_epochs * n_batches):
            trainer.learn(step % n_batches)
            if step + 1 >= n_batches and trainer.last_progress() < tolerance:
                break
        trainer.learn(_MEASURING_BATCH)
        trainer.classes.destroy()
    return LanguageModel(
        counts, n_tokens, n_distinct, classes, trainer.weights, trainer.gains
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities of the full `text` for each input row.

    `score` comes from the model and `base_score` from the add-one unigram baseline. A null or empty text is a single
    end-of-text token, and long texts are processed in 1 MB chunks. Rows with null or duplicate ids are scored normally,
    other columns are ignored, and empty input returns no rows. A model fitted on no rows scores every text 0.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    model_broadcasts = broadcast(vars(model.classes)), broadcast(model.weights)
    indexed_docs = docs.selectExpr(
        "monotonically_increasing_id() AS row", "bigint(doc_id) AS doc_id", "text"
    )
    with small_batches(docs.sparkSession):
        partial_scores = materialize(
            map_batches(
                indexed_docs,
                partial(_compute_partial_scores, *model_broadcasts),
                _PARTIAL_SCORE_SCHEMA,
            )
        )
    rare_token_scores = (
        partial_scores.join(
            model.counts.withColumnRenamed("n", "count").hint("shuffle_hash"), "token"
        )
        .groupBy("row")
        .agg(
            F.sum("n").alias("n_rare"),
            F.expr("sum(n * log10(count + 1)) AS rare_log_counts"),
            F.sum("gain").alias("rare_gain"),
        )
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    base_score = (
        F.col("log_counts") + F.zeroifnull("rare_log_counts") - F.col("n") * log_total
    )
    return (
        partial_scores.filter("token IS NULL")
        .join(rare_token_scores, "row", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_tokens"),
            (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain") + F.zeroifnull("rare_gain")).alias("score"),
        )
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with one seventh held out."""
    docs = read_documents_for_passes(spark, data_dir)
    model = fit_language_model(docs.filter(~in_fold(*HOLDOUT_FOLD)))
    return score_documents(docs, model).select(
        "doc_id",
        in_fold(*HOLDOUT_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


class _Trainer:
    """Runs mini-batch gradient steps over texts partitioned by `batch`."""

    def __init__(
        self, texts: DataFrame, n_batches: int, classes: WordClasses, hash_bits: int
    ):
        self.texts = texts
        self.n_tasks = input_bytes(texts) // (n_batches * _GRADIENT_TASK_BYTES) + 1
        self.classes = texts.sparkSession.sparkContext.broadcast(vars(classes))
        self.weights = initial_weights(hash_bits)
        self.evidence = initial_weights(hash_bits)
        self.gains: list[float] = []

    def last_progress(self) -> float:
        """Return the latest change in validation gain: 0 with no measurements, and infinity with only one."""
        return np.diff([-math.inf, *self.gains])[-1] if self.gains else 0.0

    def learn(self, batch_id: int) -> None:
        """Run one step. Executors tree-aggregate the gradients by block, so the driver fetches each block once."""
        weights_broadcast = self.texts.sparkSession.sparkContext.broadcast(self.weights)
        n_partials = self.n_tasks
        texts = self.texts.filter(
            F.col("batch").isin(batch_id, _MEASURING_BATCH)
        ).coalesce(n_partials)
        gradients = map_batches(
            texts,
            partial(_compute_gradient, self.classes, weights_broadcast, batch_id),
            _GRADIENT_SCHEMA,
        )
        while n_partials > 1:
            n_partials = math.ceil(n_partials / _GRADIENTS_PER_SUM)
            partition_id = F.col("task") % n_partials * _WEIGHT_BLOCKS + F.col("block")
            gradients = map_batches(
                gradients.repartitionById(n_partials * _WEIGHT_BLOCKS, partition_id),
                _sum_gradients,
                _GRADIENT_SCHEMA,
            )
        with small_batches(texts.sparkSession):
            totals = gradients.toArrow()
        weights_broadcast.destroy()

        weights, curvature = (
            np.array_split(array.reshape(-1), _WEIGHT_BLOCKS)
            for array in (self.weights, self.evidence)
        )
        for block, counts in zip(
            totals["block"].to_pylist(), totals["counts"], strict=True
        ):
            apply_gradient_step(
                weights[block],
                curvature[block],
                *np.frombuffer(counts.as_buffer(), np.float32).reshape(2, -1),
            )
        if n_measured := totals["n_measured"].to_numpy().sum():
            self.gains.append(float(totals["gain"].to_numpy().sum() / n_measured))
            logger.info(
                "Before step %d, the context saves %.4f nats per token.",
                len(self.gains),
                self.gains[-1],
            )


class _TokenBatch(NamedTuple):
    """Dictionary-encoded consecutive tokens and their row indices. The last entry of `distinct` is end-of-text."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def _tokenize(texts: pa.Array) -> Iterator[_TokenBatch]:
    for rows, text_batch in iter_text_batches(texts, 3 * PIECE_BYTES):
        for chunks, text_ids, is_last_chunk in batch_chunks_with_text_ids(text_batch):
            words = Words([chunk.lower() for chunk in chunks])
            codes, distinct = words.encode()
            codes = np.insert(codes, words.bounds[1:][is_last_chunk], len(distinct))
            vocabulary = pa.concat_arrays([distinct, pa.array([b""])])
            yield _TokenBatch(
                np.repeat(rows.start + text_ids, words.counts + is_last_chunk),
                codes,
                vocabulary,
            )


def _tokenize_with_context(
    texts: pa.Array, classes: WordClasses
) -> Iterator[tuple[_TokenBatch, np.ndarray, Run]]:
    """Yield each token batch, the training counts of its distinct tokens (0 unless frequent), and the model input."""
    run = None
    for tokens in _tokenize(texts):
        *token_attributes, counts = classes.look_up(tokens.distinct)
        codes = np.append([len(counts) - 1] * REACH, tokens.codes)
        previous_run = run
        run = Run(
            *(column[codes] for column in token_attributes), codes == len(counts) - 1
        )
        for column, previous_column in zip(run, previous_run or ()):
            column[:REACH] = previous_column[-REACH:]
        yield tokens, counts, run


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        partial_counts = (
            (distinct, np.bincount(codes, minlength=len(distinct)))
            for _, codes, distinct in _tokenize(batch["text"])
        )
        tokens, counts = zip(*partial_counts, strict=True)
        merged = pa.concat_arrays(tokens).dictionary_encode()
        yield {
            "token": merged.dictionary,
            "n": np.bincount(merged.indices, np.concatenate(counts)).astype(np.int64),
        }


def _compute_gradient(
    classes: Broadcast,
    weights: Broadcast,
    learned: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield observed and expected counts per weight block for batch `learned`, with the gain on the other texts."""
    tree = WordClasses(**classes.value)
    model = MaxEntropyModel(tree.parents, tree.log_priors, weights.value)
    counts = np.zeros((2, *model.weights.shape), np.float32)
    flushed_counts = n_buffered = gain = n_measured = 0
    for batch in batches:
        is_training = batch["batch"].to_numpy() == learned
        for tokens, _, run in _tokenize_with_context(
            batch["text"].filter(is_training), tree
        ):
            model.add_counts(run, counts)
            n_buffered += len(tokens.codes)
            if n_buffered > _TOKENS_PER_SUM:
                flushed_counts = flushed_counts + counts
                counts = np.zeros_like(counts)
                n_buffered = 0
        for tokens, _, run in _tokenize_with_context(
            batch["text"].filter(~is_training), tree
        ):
            gain = gain + model.log_ratios(run).sum()
            n_measured = n_measured + len(tokens.codes)
    counts += flushed_counts
    for block, block_counts in enumerate(
        np.array_split(counts.reshape(2, -1), _WEIGHT_BLOCKS, axis=1)
    ):
        yield _gradient_row(
            TaskContext.get().partitionId(), block, block_counts, gain, n_measured
        )


def _sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = gain = n_measured = 0
    for batch in batches:
        counts = sum(
            (
                np.frombuffer(partial_counts.as_buffer(), np.float32)
                for partial_counts in batch["counts"]
            ),
            counts,
        )
        gain = gain + batch["gain"].sum().as_py()
        n_measured = n_measured + batch["n_measured"].sum().as_py()
    if np.ndim(counts):
        yield _gradient_row(
            *divmod(TaskContext.get().partitionId(), _WEIGHT_BLOCKS),
            counts,
            gain,
            n_measured,
        )


def _gradient_row(
    task: int, block: int, counts: np.ndarray, gain: float, n_measured: int
) -> Columns:
    return {
        "task": [task],
        "block": [block],
        "counts": [counts.tobytes()],
        "gain": [gain],
        "n_measured": [n_measured],
    }


def _compute_partial_scores(
    classes: Broadcast, weights: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per text with totals for its frequent tokens, plus separate rows for its other tokens.

    `gain` is the contribution of the context to the log10 probability, assuming the token is in the vocabulary.
    """
    tree = WordClasses(**classes.value)
    model = MaxEntropyModel(tree.parents, tree.log_priors, weights.value)
    for batch in batches:
        sums = np.zeros((4, batch.num_rows))
        for (rows, codes, distinct), counts, run in _tokenize_with_context(
            batch["text"], tree
        ):
            gains = model.log_ratios(run) / math.log(10)
            is_frequent = (counts > 0)[codes]
            (starts, lengths), rare_indices = find_runs(rows), np.flatnonzero(
                ~is_frequent
            )
            metrics = is_frequent, np.log10(counts + 1)[codes], gains * is_frequent
            sums[:, rows[starts]] += [
                lengths,
                *(np.add.reduceat(metric, starts, dtype=float) for metric in metrics),
            ]
            row_token_keys = rows[rare_indices] * len(distinct) + codes[rare_indices]
            unique_keys, inverse, n = np.unique(
                row_token_keys, return_inverse=True, return_counts=True
            )
            yield {
                "row": batch["row"].take(unique_keys // len(distinct)),
                "token": distinct.take(unique_keys % len(distinct)),
                "n": n,
                "gain": np.bincount(inverse, gains[rare_indices]),
                **dict.fromkeys(
                    ("doc_id", "n_frequent", "log_counts"), pa.nulls(len(unique_keys))
                ),
            }
        totals = dict(zip(("n", "n_frequent", "log_counts", "gain"), sums, strict=True))
        yield {
            "row": batch["row"],
            "doc_id": batch["doc_id"],
            "token": pa.nulls(batch.num_rows),
            **totals,
        }
