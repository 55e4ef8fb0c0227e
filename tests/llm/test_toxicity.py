"""Test the toxicity tagger against brute-force enumeration and on a corpus with synthetic insults."""

import random
from itertools import product
from unittest import mock

import numpy as np
import pytest

from panelrank.llm import chain_crf, toxicity, words
from panelrank.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, collect_sorted_rows
from tests.support import to_pandas, sample_dir

INSULTS = ["zorgwux", "vuxtrozz", "quzzyx"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed: int, n_words: int) -> str:
    tokens = prose(seed, n_words).split()
    rng = random.Random(seed)
    for _ in range(2):
        tokens.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on document-level labels, including 40 duplicates of one toxic text and edge-case labels."""
    rows = [
        (doc_id, (prose if doc_id % 4 else insulting)(doc_id, 60))
        for doc_id in range(400)
    ]
    duplicates = [
        (1000 + i, insulting(5000, 30) + " harmless rarity") for i in range(40)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9007, 0),
        (9008, 0),
        (123456, 1),
    ]
    return toxicity.fit_toxicity(
        documents(spark, rows + duplicates + EDGE_CASE_ROWS),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize("lengths", [[1], [7], [3, 1, 4, 2]])
def test_marginals_match_brute_force_enumeration(lengths):
    emissions = np.random.default_rng(0).normal(0, 3, sum(lengths))
    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    taggings = np.array(list(product([0, 1], repeat=len(emissions))))
    pairs = taggings[:, 1:] * taggings[:, :-1] * ~is_first[1:]
    weights = np.exp(taggings @ emissions + 1.7 * pairs.sum(axis=1))
    for actual, indicators in zip(
        chain_crf.marginals(emissions, is_first, 1.7), (taggings, pairs)
    ):
        np.testing.assert_allclose(actual, weights @ indicators / weights.sum())


def test_marginals_stay_finite_on_long_chain_with_extreme_emissions():
    emissions = np.random.default_rng(1).choice([-500.0, 500.0], 1_000_001)
    token_marginals, _ = chain_crf.marginals(
        emissions, np.arange(len(emissions)) == 0, 5.0
    )
    np.testing.assert_allclose(token_marginals, emissions > 0, atol=1e-6)


def test_predicts_labels_and_toxic_spans_for_unseen_texts(spark, model):
    toxic = [insulting(900, 60), f"é😀 {prose(901, 30)}, ZorgWux! {prose(1, 9)}"]
    toxic.append(prose(902, 200_000) + " quzzyx vuxtrozz")
    clean = [prose(903, 60), prose(904, 200_000), prose(905, 10) + " harmless rarity"]
    scored = toxicity.score_toxicity(
        documents(spark, [*enumerate(toxic + clean), *EDGE_CASE_ROWS]), model
    ).collect()
    assert len(scored) == 6 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.toxic == "extra" for row in scored
    )
    assert {row.doc_id for row in scored if row.score >= toxicity.THRESHOLD} == {
        0,
        1,
        2,
    }
    tagged = [row for row in scored if row.toxic_spans]
    spans = {
        row.doc_id: [row.text[span.start : span.end] for span in row.toxic_spans]
        for row in tagged
    }
    assert spans == {
        0: [word for word in toxic[0].split() if word in INSULTS],
        1: ["ZorgWux"],
        2: ["quzzyx vuxtrozz"],
    }


def test_unicode_punctuation_and_whitespace_do_not_affect_predictions(spark, model):
    delimiters = [
        '""',
        "“”",
        "‘’",
        "«»",
        "——",
        "……",
        "\u00a0\u00a0",
        "\u200b\u3000",
        "「」",
        "¡!",
        "\ufe0f😀",
    ]
    texts = [
        f"{prose(1, 20)}{before}{INSULTS[0]}{after}{prose(2, 20)}"
        for before, after in delimiters
    ]
    scored = toxicity.score_toxicity(
        documents(spark, enumerate(texts)), model
    ).collect()
    assert [row.score for row in scored] == [pytest.approx(scored[0].score)] * len(
        delimiters
    ) and scored[0].score > 0.3
    assert all(
        [row.text[span.start : span.end] for span in row.toxic_spans] == INSULTS[:1]
        for row in scored
    )


def test_tokenizer_lowercases_unicode_and_tolerates_invalid_utf8():
    tokens = toxicity.Tokens(
        ["ÉCOLE—Дурак हिन्दी İx".encode(), b"a\xe2\x80", b"\xff\xc3 b\xc3"]
    ).words
    actual = [tokens.data[start:end] for start, end in zip(tokens.starts, tokens.ends)]
    assert actual == [
        *"école дурак हिन्दी İx".encode().split(),
        b"a\xe2\x80",
        b"\xff\xc3",
        b"b\xc3",
    ]


def test_document_score_matches_brute_force_enumeration(spark, model):
    text = f"{prose(3, 5)} {INSULTS[1]} {prose(4, 4)}"
    tokens = toxicity.Tokens([text.encode()])
    feature_weights = dict(zip(model.features.tolist(), model.weights))
    *token_weights, prev_weights, next_weights = np.vectorize(
        lambda feature: feature_weights.get(feature, 0.0)
    )(tokens.features[:, tokens.codes])
    emissions = (
        model.bias
        + sum(token_weights)
        + np.append(0, prev_weights[:-1])
        + np.append(next_weights[1:], 0)
    )
    taggings = np.array(list(product([0, 1], repeat=10)))
    weights = np.exp(
        taggings @ emissions
        + model.coupling * (taggings[:, 1:] * taggings[:, :-1]).sum(axis=1)
    )
    surprisals = -np.log(1 - 0.9999 * (weights @ taggings / weights.sum()) ** 2)
    log_odds = model.curve @ [
        1,
        surprisals.max(),
        np.log1p(surprisals.sum()),
        np.log1p(100 * surprisals.sum() / 11),
    ]
    score = toxicity.score_toxicity(documents(spark, [(1, text)]), model).first().score
    assert 1 - score == pytest.approx(1 / (1 + np.exp(log_odds)), rel=1e-4)


def test_chunking_long_text_preserves_score_and_spans(spark, model):
    text = (
        " é ".join(insulting(seed, 50) for seed in range(100)) + f" {INSULTS[0]}" * 200
    )
    (unchunked,) = toxicity.score_toxicity(
        documents(spark, [(1, text)]), model
    ).collect()
    with mock.patch.object(words, "CHUNK_BYTES", 700):
        (chunked,) = toxicity.score_toxicity(
            documents(spark, [(1, text)]), model
        ).collect()
    assert (
        chunked.score == pytest.approx(unchunked.score)
        and len(unchunked.toxic_spans) > 150
    )
    np.testing.assert_allclose(chunked.toxic_spans, unchunked.toxic_spans)


def test_filter_returns_non_toxic_rows_unchanged(spark, model):
    docs = documents(spark, [(1, insulting(1, 40)), *EDGE_CASE_ROWS])
    assert collect_sorted_rows(toxicity.drop_toxic(docs, model)) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert not toxicity.drop_toxic(documents(spark, []), model).collect()


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    phrases = ["rotten turnip", "rotten luck", "fresh turnip"]
    rows = [
        (doc_id, f"é {phrases[doc_id % 3]} {prose(doc_id, 10)}")
        for doc_id in range(150)
    ]
    labels = [
        (doc_id, int(doc_id % 3 == 0), [{"start": 2, "end": 15}] * (doc_id % 3 == 0))
        for doc_id in range(150)
    ]
    labels_df = create_local_dataframe(
        spark,
        labels,
        f"{LABEL_SCHEMA}, toxic_spans array<struct<start: int, end: int>>",
    )
    tagger = toxicity.fit_toxicity(documents(spark, rows), labels_df)
    unseen = documents(
        spark, enumerate(f"é {phrase} {prose(777, 5)}" for phrase in phrases)
    )
    scored = toxicity.score_toxicity(unseen, tagger)
    predictions_df = scored.selectExpr(
        "doc_id", "score > 0.3", "toxic_spans.start", "toxic_spans.end"
    )
    assert collect_sorted_rows(predictions_df) == [
        (0, True, [2], [15]),
        (1, False, [], []),
        (2, False, [], []),
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, [(1, prose(1, 50)), (2, insulting(2, 50_000)), (3, None)])
    assert (
        toxicity.drop_toxic(
            docs,
            toxicity.fit_toxicity(
                docs, create_local_dataframe(spark, labels, LABEL_SCHEMA)
            ),
        ).count()
        == 3
    )


def test_f1_score_on_held_out_sample(spark):
    labels_df = spark.read.parquet(f"{sample_dir('sf0.1')}/labels.parquet")
    results = to_pandas(
        toxicity.document_toxicity(spark, sample_dir("sf0.1"))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        2
        * (results.toxic & results.predicted).sum()
        / (results.toxic.sum() + results.predicted.sum())
        > 0.9
    )
