"""Test rank-order n-gram profiles against a reference implementation on three synthetic languages."""

from collections import Counter
from itertools import groupby

import pytest

from panelrank.llm import languages, words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import to_pandas, sample_dir

ALPHABETS = {"aa": "aeiklmnst", "bb": "aeiouäöüßnrch", "cc": "абвгдеклмн𠀀"}
SCHEMA = "doc_id bigint, text string, lang string"


def reference_profile(texts: list[str], size: int) -> list[str]:
    padded_words = [
        f" {''.join(run)} "
        for text in texts
        for is_word, run in groupby(text.lower(), str.isalpha)
        if is_word
    ]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(
    text: str | None, profiles: dict[str, list[str]]
) -> tuple[str, float]:
    doc_profile = reference_profile([text or ""], 50)
    distances = {
        lang: sum(
            abs(profile.index(ngram) - rank) if ngram in profile else 200
            for rank, ngram in enumerate(doc_profile)
        )
        for lang, profile in sorted(profiles.items())
    }
    best_lang = min(distances, key=distances.get)
    return (
        (best_lang, 1 - distances[best_lang] / (200 * len(doc_profile)))
        if doc_profile
        else ("und", 0.0)
    )


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rows = [
        (doc_id, prose(doc_id, 200, ALPHABETS[lang]).title(), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 5)
    ]
    return [
        *rows,
        rows[0],
        (50, "unlabelled text", None),
        (51, None, "aa"),
        (52, "123 ...", "digits"),
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    return languages.fit_profiles(documents(spark, training, SCHEMA), profile_size=200)


def test_profiles_list_most_frequent_ngrams(profiles, training):
    texts = {
        lang: [text or "" for _, text, label in training if label == lang]
        for lang in ALPHABETS
    }
    assert profiles == {lang: reference_profile(texts[lang], 200) for lang in ALPHABETS}


def test_predictions_match_reference(spark, profiles, monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 20_000)
    unseen = [
        (i, prose(100 + i, 3**i, ALPHABETS[lang]))
        for i, lang in enumerate([*ALPHABETS] * 4)
    ]
    rows = [*unseen, (20, "42 + 7"), *EDGE_CASE_ROWS]
    actual = collect_sorted_rows(
        languages.identify_languages(documents(spark, rows), profiles, 50),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual == sort_rows(
        (doc_id, *reference_prediction(text, profiles)) for doc_id, text in rows
    )
    assert all(
        lang == [*ALPHABETS][doc_id % 3]
        for doc_id, lang, _ in actual
        if doc_id in range(2, 12)
    )


def test_filter_drops_unknown_scripts_unwanted_languages_and_non_alphabetic_texts(
    spark, profiles
):
    texts = [
        prose(7, 80, ALPHABETS["aa"]),
        prose(7, 80, ALPHABETS["cc"]),
        prose(7, 80, "αβγδεζηθ"),
        "1 2 3",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    assert collect_sorted_rows(
        languages.filter_by_language(docs, profiles), "doc_id", "score"
    ) == [(0, "extra"), (1, "extra")]
    assert collect_sorted_rows(
        languages.filter_by_language(docs, profiles, wanted=["cc"]), "doc_id"
    ) == [(1,)]


def test_ties_missing_profiles_and_empty_tables(spark):
    docs = documents(spark, [(1, "ab")])
    empty_df = documents(spark, [], SCHEMA)
    assert (
        languages.identify_languages(docs, {"y": ["a"], "x": ["a"]}).first().lang_pred
        == "x"
    )
    undetermined_df = languages.identify_languages(
        docs, languages.fit_profiles(empty_df)
    )
    assert collect_sorted_rows(undetermined_df, "lang_pred", "score") == [("und", 0)]
    assert not languages.identify_languages(empty_df, {"x": ["a"]}).collect()


@pytest.mark.parametrize("known, wanted", [({}, None), ({"x": ["a"]}, ["x", "y"])])
def test_filter_raises_on_missing_profiles(spark, known, wanted):
    with pytest.raises(ValueError, match="needs training texts"):
        languages.filter_by_language(documents(spark, [(1, "ab")]), known, wanted)


def test_language_accuracy_on_held_out_sample(spark):
    labels_df = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet").select(
        "doc_id", "lang"
    )
    results = to_pandas(
        languages.document_languages(spark, sample_dir("sf0.01"))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert len(results) > 150 and (results.lang == results.lang_pred).mean() > 0.98
