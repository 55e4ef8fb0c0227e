"""Test the language model against reference counts and per-token scores, for normalization, and on held-out text."""

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from panelrank.llm import language_model, words
from panelrank.llm.arrays import hash_columns
from panelrank.llm.language_model import fit_language_model, score_documents
from panelrank.llm.maxent import MaxEntropyModel, Run, initial_weights
from panelrank.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)


def make_synthetic_text(seed: int, n_words: int) -> str:
    """Generate text that alternates a predictable cycle of words with rare words."""
    rng = random.Random(seed)
    rare_words = prose(seed, n_words).split()
    start = rng.randrange(20)
    return " ".join(
        f"Word{(start + step) % 20} {rare_words[step]}" for step in range(n_words // 2)
    )


def reference_tokens(text: str | None) -> list[bytes]:
    return [*(word.lower() for word in split_words(text)), b""]


TRAINING_ROWS = [
    *((doc_id, make_synthetic_text(doc_id, 80)) for doc_id in range(300)),
    *EDGE_CASE_ROWS,
]
TOKEN_COUNTS = Counter(
    token for _, text in TRAINING_ROWS for token in reference_tokens(text)
)

# Keep frequent_tokens low so that most words go through the join path.
SETTINGS = {"n_batches": 4, "hash_bits": 11, "frequent_tokens": 2000}


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS), **SETTINGS)


def reference_log_probability(model, context: list[bytes], token: bytes) -> float:
    """Return a token's log10 probability given three context tokens, applying each softmax from leaf to root."""
    log_prob = math.log(
        (TOKEN_COUNTS[token] + 1) / (TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1)
    )
    hashes, classes, leaves, _ = model.classes.look_up(pa.array([*context, token]))
    (lag3, lag2, lag1, _), word_hash, size = (
        classes.tolist(),
        int(hashes[2]),
        2 ** SETTINGS["hash_bits"],
    )
    trigram, bigram = (
        int(hash_columns(*np.array(history)[:, None])[0])
        for history in ([lag2, lag1], [lag1 + 1])
    )
    branch = int(leaves[3]) if TOKEN_COUNTS[token] else -1
    while branch >= 0:
        node, child = divmod(branch, 16)
        class_rows = [
            n * size + key * 17 % size + node
            for n, key in enumerate([word_hash, lag1, trigram, lag2, lag3])
        ]
        rows = (
            class_rows
            if node <= 16
            else [5 * size + (key + node) % (4 * size) for key in (word_hash, bigram)]
        )
        log_priors = model.classes.log_priors[node].astype(float)
        logits = log_priors + model.weights[rows].sum(axis=0)
        log_prob += logits[child] - math.log(np.exp(logits).sum()) - log_priors[child]
        branch = int(model.classes.parents[node])
    return log_prob / math.log(10)


def test_counts_and_base_scores_match_reference(spark, model):
    rows = [
        *TRAINING_ROWS[280:],
        (500, make_synthetic_text(500, 600_000)),
        (501, "NEVER seen word3 before"),
    ]
    total = TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1
    expected = sort_rows(
        (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 1) / total) for count in counts),
        )
        for doc_id, counts in (
            (doc_id, [TOKEN_COUNTS[token] for token in reference_tokens(text)])
            for doc_id, text in rows
        )
    )
    actual = collect_sorted_rows(score_documents(documents(spark, rows), model))
    assert model.n_tokens == TOKEN_COUNTS.total() and [row[:3] for row in actual] == [
        row[:3] for row in expected
    ]
    np.testing.assert_allclose([row[3] for row in actual], [row[3] for row in expected])
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_scores_match_per_token_reference_for_any_chunk_size(spark, model):
    texts = [
        *(text for _, text in TRAINING_ROWS[295:]),
        make_synthetic_text(900, 300),
        "NEVER seen word3 before",
    ]
    expected = []
    for text in texts:
        tokens = [b""] * 3 + reference_tokens(text)
        log_probs = (
            reference_log_probability(model, tokens[i - 3 : i], tokens[i])
            for i in range(3, len(tokens))
        )
        expected.append(sum(log_probs))
    for chunk_bytes in (words.CHUNK_BYTES, 5):
        with mock.patch.object(words, "CHUNK_BYTES", chunk_bytes):
            scored = (
                score_documents(documents(spark, enumerate(texts)), model)
                .orderBy("doc_id")
                .collect()
            )
        np.testing.assert_allclose([row.score for row in scored], expected, rtol=1e-5)


def test_vocabulary_and_oov_probabilities_sum_to_one(model):
    assert 0 < len(model.classes.hashes) < len(TOKEN_COUNTS)
    for context in ([b""] * 3, [b"word3", b"unheard", b"word4"]):
        assert sum(
            10 ** reference_log_probability(model, context, token)
            for token in [*TOKEN_COUNTS, b"?"]
        ) == pytest.approx(1)


def test_context_distinguishes_words_in_same_class(spark):
    fillers = [prose(seed, 100, n_distinct=100) for seed in range(600)]
    texts = [
        f"new york {first} roast pork {second}"
        for first, second in zip(fillers[::2], fillers[1::2])
    ]
    model = fit_language_model(
        documents(spark, enumerate(texts)), n_batches=4, max_epochs=1, hash_bits=12
    )
    assert len(set(model.classes.look_up(pa.array([b"york", b"pork"]))[1])) == 1
    york, pork = sorted(
        score_documents(
            documents(spark, enumerate(["new york", "new pork"])), model
        ).collect()
    )
    assert york.base_score == pork.base_score and york.score > pork.score + 1


def test_held_out_text_scores_above_baseline_and_shuffled_text(spark, model):
    tokens = make_synthetic_text(700, 200).split()
    texts = [" ".join(tokens), " ".join(random.Random(0).sample(tokens, len(tokens)))]
    fluent, shuffled = (
        score_documents(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert (
        fluent.score > fluent.base_score + 0.4 * fluent.n_tokens
        and shuffled.score < shuffled.base_score
    )


def test_training_continues_past_first_epoch_until_early_stopping(model):
    *earlier_deltas, last_delta = np.diff(model.gains[2:])
    assert (
        earlier_deltas
        and min(earlier_deltas) >= 0.01 > last_delta
        and len(model.gains) < 40
    )


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(1)
    tree = (model.classes.parents, model.classes.log_priors)
    hashes, classes, leaves, _ = model.classes.look_up(
        pa.array(reference_tokens(make_synthetic_text(5, 80)))
    )
    run = Run(hashes, classes, leaves, np.zeros(81, bool))
    weights = initial_weights(5)
    counts = np.zeros((2, *weights.shape), np.float32)
    perturbation = rng.normal(0, 1e-2, weights.shape)
    MaxEntropyModel(*tree, weights).add_counts(run, counts)
    forward, backward = (
        MaxEntropyModel(*tree, np.float32(sign * perturbation)).log_ratios(run)
        for sign in (1, -1)
    )
    assert (forward - backward).sum() / 2 == pytest.approx(
        ((counts[0] - counts[1]) * perturbation).sum(), rel=1e-2
    )


def test_weights_are_independent_of_task_count(spark, monkeypatch):
    train_df = create_local_dataframe(
        spark, TRAINING_ROWS, "doc_id bigint, text string"
    )
    overrides = {"n_batches": 2, "max_epochs": 1}
    baseline_model = fit_language_model(train_df, **SETTINGS | overrides)
    monkeypatch.setattr(language_model, "_GRADIENT_TASK_BYTES", 20_000)
    monkeypatch.setattr(language_model, "_GRADIENTS_PER_SUM", 3)
    repartitioned_model = fit_language_model(
        train_df.repartition(11), **SETTINGS | overrides
    )
    np.testing.assert_allclose(
        repartitioned_model.weights, baseline_model.weights, atol=1e-3
    )


def test_empty_tables(spark, model):
    assert not score_documents(documents(spark, []), model).collect()
    untrained = fit_language_model(documents(spark, []), n_batches=1, hash_bits=4)
    scored = score_documents(documents(spark, [(1, "a b"), (2, None)]), untrained)
    assert collect_sorted_rows(scored) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]


@pytest.mark.parametrize("has_many_files", [False, True])
def test_document_passes_do_not_shuffle(spark, tmp_path, monkeypatch, has_many_files):
    monkeypatch.setattr("panelrank.operators.skew._MIN_TASK_BYTES", 1)
    n_files = spark.sparkContext.defaultParallelism if has_many_files else 1
    source_df = spark.range(500, numPartitions=n_files).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs = language_model.read_documents_for_passes(spark, str(tmp_path))
    assert (
        docs.count() == 500
        and "Exchange" not in docs._jdf.queryExecution().executedPlan().toString()
    )
    assert not has_many_files or all(
        "documents.parquet" in name for name in docs.inputFiles()
    )
