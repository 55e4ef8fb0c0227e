"""Test the queries against reference implementations on a sample corpus, and the pipeline on a synthetic one."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelrank.llm import (
    byte_bpe,
    language_model,
    languages,
    packing,
    pivots,
    simhash,
    substrings,
    toxicity,
)
from panelrank.llm.corpus import in_fold, read_corpus_table
from panelrank.llm.vocabularies import tokenizer_file
from panelrank.sources.tables import create_local_dataframe
from panelrank.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_components,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)
from tests.llm.test_simhash import reference_groups
from tests.llm.test_substrings import reference_removal
from tests.llm.test_tokens import plain_encoding
from tests.llm.test_toxicity import LABEL_SCHEMA, insulting
from tests.support import assert_rows, to_pandas, to_sorted_records, sample_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = prose(4000, 60)
INJECTED_TEXTS = {
    300: insulting(300, 60),
    301: prose(301, 60, "αβγδεζηθ"),
    302: prose(1, 60).upper(),
    303: f"{prose(303, 90)} {PASSAGE}",
    304: f"{PASSAGE} {prose(304, 90)}",
}


@pytest.fixture(scope="module")
def sample() -> list[tuple]:
    table = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [
        (doc_id, (prose if doc_id % 4 else insulting)(doc_id, 60))
        for doc_id in range(200)
    ]
    labeled_rows = [(doc_id, text, "aa", "web", len(text)) for doc_id, text in texts]
    return labeled_rows + [
        (doc_id, text, None, None, None)
        for doc_id, text in [*INJECTED_TEXTS.items(), texts[2], *EDGE_CASE_ROWS]
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, rows, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_local_dataframe(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA
    ).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_substring_dedup_digests_match_reference(spark, sample):
    assert collect_sorted_rows(
        substrings.document_repeated_words(spark, sample_dir("sf0.001"))
    ) == sort_rows(
        (*counts, sha256(b" ".join(retained_words)))
        for *counts, retained_words in reference_removal(sample, 13)
    )


def test_token_id_digests_match_reference(spark, sample):
    encoded = [
        (doc_id, text, plain_encoding().encode_ordinary(text))
        for doc_id, text in sample
    ]
    assert collect_sorted_rows(
        byte_bpe.document_token_digests(spark, sample_dir("sf0.001"))
    ) == sort_rows(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, text, ids in encoded
    )


def test_hex_fingerprints_match_reference(spark, sample):
    assert collect_sorted_rows(
        simhash.document_near_duplicates(spark, sample_dir("sf0.001"))
    ) == sort_rows(
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_groups(sample, 2)
    )


def test_language_model_excludes_holdout_from_training_and_beats_baseline(
    spark, sample
):
    holdout_ids = {
        doc_id for doc_id, _ in sample if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    holdout_pdf = to_pandas(
        language_model.document_likelihoods(spark, sample_dir("sf0.001")).where(
            "held_out"
        )
    )
    assert (
        set(holdout_pdf.doc_id) == holdout_ids
        and (holdout_pdf.score > holdout_pdf.base_score).mean() > 0.9
    )
    n_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text in sample
        if doc_id not in holdout_ids
    )
    assert set(holdout_pdf.train_tokens) == {n_tokens}


def test_packed_piece_checksums_match_reference_tokenization(spark, sample):
    tokenizer = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER_FILE))
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in sample
    }
    pieces = packing.packed_document_pieces(spark, sample_dir("sf0.001")).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


def test_near_duplicate_embedding_groups_match_brute_force(spark, tmp_path):
    embeddings_df = read_corpus_table(spark, sample_dir("sf0.001"), "embeddings")
    perturb_expr = "transform(embedding, (x, i) -> float(x + sin(i * vec_id) / 200))"
    duplicates_df = embeddings_df.where("vec_id % 5 = 0").selectExpr(
        "vec_id + 10000", perturb_expr, "label + int(vec_id % 15 = 0)"
    )
    embeddings_df.select("vec_id", "embedding", "label").union(
        duplicates_df
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    pdf = to_pandas(read_corpus_table(spark, str(tmp_path), "embeddings"))
    vectors = np.stack(pdf.embedding).astype(float)
    ids = pdf.vec_id.to_numpy()
    labels = pdf.label.to_numpy()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = [
        min(group)
        for group in reference_components(
            ids.tolist(), ids[np.argwhere(adjacency)].tolist()
        ).values()
    ]
    assert adjacency.any() and collect_sorted_rows(
        pivots.embedding_near_duplicates(spark, str(tmp_path))
    ) == sort_rows(
        zip(
            ids.tolist(), adjacency.sum(axis=1).tolist(), roots, (ids == roots).tolist()
        )
    )


def test_holdout_labels_do_not_leak_into_toxicity_or_language_predictions(
    spark, corpus_dir, tmp_path
):
    corrupted_labels = {
        "documents": {
            "lang": F.when(in_fold(*languages.HOLDOUT_FOLD), "zz").otherwise(
                F.col("lang")
            )
        },
        "labels": {
            "toxic": F.when(in_fold(*toxicity.HELD_OUT), 1 - F.col("toxic")).otherwise(
                F.col("toxic")
            )
        },
    }
    for name, overrides in corrupted_labels.items():
        read_corpus_table(spark, corpus_dir, name).withColumns(overrides).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    for query in (toxicity.document_toxicity, languages.document_languages):
        expected_df, actual_df = (
            query(spark, data_dir).drop("toxic_spans")
            for data_dir in (corpus_dir, str(tmp_path))
        )
        assert_rows(actual_df, to_sorted_records(expected_df))


def test_pipeline_stages_filter_deduplicate_and_pack_documents(spark, rows, corpus_dir):
    results = [documents(spark, rows, SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    ids = [
        {row.doc_id for row in result.where("doc_id BETWEEN 0 AND 999").collect()}
        for result in results
    ]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [{300, *range(0, 200, 4)}, {301}, {302}, set(), set()]
    assert collect_sorted_rows(
        results[4].where("doc_id IN (2, 303, 304)"), "text", "n_chars"
    ) == sort_rows(
        (text, len(text))
        for text in (prose(2, 60), INJECTED_TEXTS[303], prose(304, 90))
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir).where("start = 0")
    assert collect_sorted_rows(
        packed_df, "doc_id", "doc_tokens"
    ) == collect_sorted_rows(results[-1].where("start = 0"), "doc_id", "doc_tokens")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_accepts_empty_input(spark, corpus_dir, stage):
    assert not stage(spark, documents(spark, [], SCHEMA), corpus_dir).collect()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[2:]])
def test_downstream_stages_accept_unfiltered_null_rows(spark, corpus_dir, stage):
    assert (
        len(stage(spark, documents(spark, [(None,) * 5], SCHEMA), corpus_dir).collect())
        == 1
    )
