"""Test the corpus jobs through the CLI on a synthetic corpus."""

from datetime import UTC, datetime

import pytest

from panelrank import cli
from panelrank.llm import alignment, byte_bpe, packing
from panelrank.llm.jobs import JOBS
from panelrank.llm.vocabularies import tokenizer_file
from panelrank.llm.warc import write_archives
from panelrank.sources.tables import create_local_dataframe
from tests.llm.support import prose, collect_sorted_rows
from tests.llm.test_tokens import plain_encoding
from tests.llm.test_toxicity import insulting

N_ORDINARY = 200
COPY, FOREIGN = 300, 301
ROWS = [
    *(
        (n, (prose if n % 4 else insulting)(n, 60), "aa", int(n % 4 == 0))
        for n in range(N_ORDINARY)
    ),
    (COPY, prose(1, 60), "aa", 0),
    (FOREIGN, prose(2, 60, "αβγδεζηθ"), "bb", 0),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    create_local_dataframe(
        spark, ROWS, "doc_id bigint, text string, lang string, toxic int"
    ).write.parquet(path)
    return path


@pytest.fixture
def job(spark, tmp_path):
    def run_job(name: str, **options: object):
        flags = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
        return cli.run(
            spark,
            cli.build_parser(JOBS).parse_args(
                ["job", name, *flags, f"--output-dir={tmp_path}"]
            ),
        )

    return run_job


def test_toxicity_and_language_filter_jobs(job, corpus):
    assert (
        job("toxicity", documents=corpus, labels=corpus)
        .filter("int(score >= 0.3) != toxic")
        .isEmpty()
    )
    assert collect_sorted_rows(
        job("language-filter", documents=corpus, training=corpus, wanted='["bb"]'),
        "doc_id",
    ) == [(FOREIGN,)]


def test_dedup_and_fingerprint_jobs_detect_duplicate(job, corpus):
    assert collect_sorted_rows(
        job("near-dedup", documents=corpus).filter(f"doc_id IN (1, {COPY})"), "doc_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        job("substring-dedup", documents=corpus, window=50).filter("n_removed > 0"),
        "doc_id",
    ) == [(COPY,)]
    fingerprints = dict(job("fingerprints", documents=corpus).collect())
    assert fingerprints[COPY] == fingerprints[1] != fingerprints[2]


def test_scoring_tokenization_packing_and_alignment_jobs(job, corpus):
    assert job("likelihoods", documents=corpus, training=corpus).filter(
        "n_known = n_tokens"
    ).count() == len(ROWS)
    encoded_df = job(
        "encode", documents=corpus, rank_file=tokenizer_file(byte_bpe.RANK_FILE)
    )
    assert encoded_df.filter(
        "doc_id = 1"
    ).first().token_ids == plain_encoding().encode_ordinary(prose(1, 60))
    sequences_df = job(
        "pack",
        documents=corpus,
        tokenizer=tokenizer_file(packing.TOKENIZER_FILE),
        length=100,
    )
    assert sequences_df.filter("n_tokens != 100").count() <= 1 < sequences_df.count()
    best_fit_df = job(
        "best-fit-pack",
        documents=corpus,
        tokenizer=tokenizer_file(packing.TOKENIZER_FILE),
        length=1000,
    )
    assert best_fit_df.selectExpr("inline(boundaries)").count() == len(ROWS)
    a_file, b_file = map(tokenizer_file, (alignment.A_FILE, alignment.B_FILE))
    assert (
        job(
            "align-tokens",
            documents=corpus,
            byte_level_file=a_file,
            sentencepiece_file=b_file,
        ).count()
        > 100
    )


def test_embedding_and_fixity_audit_jobs(spark, job, tmp_path):
    vectors_dir = str(tmp_path / "vectors")
    archives_dir = str(tmp_path / "archives")
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.3], 0)]
    create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).write.parquet(vectors_dir)
    assert collect_sorted_rows(
        job("embedding-groups", vectors=vectors_dir, min_cosine=0.9)
    ) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert collect_sorted_rows(
        job("cluster", vectors=vectors_dir, dimensions=2, n_clusters=1)
    ) == [(1, 0, 153**2), (2, 0, 154**2)]

    pages_df = create_local_dataframe(
        spark,
        [(1, "https://example.org/", "<p>a page")],
        "page_id bigint, url string, html string",
    )
    write_archives(pages_df, archives_dir, datetime(2024, 1, 1, tzinfo=UTC))
    assert collect_sorted_rows(
        job("fixity-audit", primary_dir=archives_dir, replica_dir=archives_dir),
        "finding",
    ) == [("identical",)]


def test_missing_column_error_includes_column_name(job, corpus):
    with pytest.raises(ValueError, match="vec_id"):
        job("embedding-groups", vectors=corpus)
