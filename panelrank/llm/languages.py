"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a language or document by descending frequency, with ties
broken by code point. N-grams are 1 to 3 characters long and come from lowercased runs of letters padded with a space
on each side. A document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.arrays import find, ranges, find_runs
from panelrank.llm.corpus import in_fold, read_documents
from panelrank.llm.tasks import (
    Columns,
    map_batches,
    cache_per_worker,
    make_text_udf,
    iter_text_batches,
    with_struct_fields,
)
from panelrank.llm.words import batch_chunks_with_text_ids
from panelrank.operators.ordering import top_rows

Profiles = Mapping[str, Sequence[str]]

UNDETERMINED = "und"
HOLDOUT_FOLD = (5, 0)

# Profiles are collected and broadcast, so reject label columns with more distinct values than this.
MAX_LANGUAGES = 2000

# Every letter's code point fits in 18 bits, so one integer can pack three of them plus the text's index in its batch.
_CHAR_BITS = 18
_NGRAM_BITS = 3 * _CHAR_BITS
_CHAR_MASK = (1 << _CHAR_BITS) - 1
_NGRAM_MASK = (1 << _NGRAM_BITS) - 1
_SPACE_CODE_POINT = ord(" ")


def fit_profiles(docs: DataFrame, profile_size: int = 1000) -> Profiles:
    """Return the most frequent n-grams for each `lang`, counted over the full `text` of every row with that label.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time they occur.
    """
    labelled_docs = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    counts = map_batches(
        labelled_docs, _count_by_language, "lang string, gram bigint, n bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = top_rows(totals, ["lang"], [F.desc("n"), "gram"], profile_size, "rank")
    ngrams_by_lang = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram"))).gram
    )
    profiles = ngrams_by_lang.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it cannot hold languages."
        )
    return {
        lang: [_decode_ngram(ngram) for ngram in ngrams] for lang, ngrams in profiles
    }


def identify_languages(
    docs: DataFrame, profiles: Profiles, document_size: int = 300
) -> DataFrame:
    """Add `lang_pred` (the language with the nearest profile) and `score` (0 to 1) without a shuffle.

    The distance sums the rank differences of the `document_size` most frequent n-grams in the full `text`, using the
    profile size as the penalty for n-grams missing from the language. `score` is 1 - distance / maximum distance.
    Ties go to the language that sorts first. Null texts, texts with no letters, and all texts when there are no
    profiles get 'und' and 0. Long texts are processed in 1 MB chunks. All rows are preserved, including duplicates,
    as are all columns other than an existing `lang_pred` or `score`. Empty input returns no rows.
    """
    return with_struct_fields(
        docs, _nearest_profile(docs.sparkSession, profiles, document_size)
    )


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Filter to rows in a `wanted` language (by default, any with a profile) that score at least `min_score`.

    Raises ValueError if a wanted language has no profile, or if there are no profiles, which would drop every row.
    """
    if not profiles or set(wanted or ()) - set(profiles):
        required = ", ".join(wanted or ["any language"])
        available = ", ".join(profiles) or "none"
        raise ValueError(
            f"Filtering needs training texts whose lang labels them as {required}; the labels are {available}."
        )
    prediction = _nearest_profile(docs.sparkSession, profiles)
    return docs.filter(
        prediction.lang_pred.isin(list(profiles if wanted is None else wanted))
        & (prediction.score >= min_score)
    )


def learn_corpus_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    """Fit profiles on the labelled documents in `data_dir`, holding out one fifth."""
    return fit_profiles(read_documents(spark, data_dir).filter(~in_fold(*HOLDOUT_FOLD)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out of training."""
    predictions = identify_languages(
        read_documents(spark, data_dir), learn_corpus_profiles(spark, data_dir)
    )
    return predictions.select(
        "doc_id", in_fold(*HOLDOUT_FOLD).alias("held_out"), "lang_pred", "score"
    )


def _decode_ngram(ngram: int) -> str:
    return "".join(
        chr(ngram >> shift & _CHAR_MASK) for shift in (2 * _CHAR_BITS, _CHAR_BITS, 0)
    ).rstrip("\0")


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << (2 - position) * _CHAR_BITS for position, char in enumerate(ngram)
    )


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts for each run of consecutive equal keys."""
    starts, _ = find_runs(keys)
    return keys[starts], np.add.reduceat(counts, starts)


def _count_ngrams(
    texts: Sequence[bytes], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of group ids, n-grams and counts, sorted by group and n-gram. Group ids must be below 1024."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for chunks, text_ids, _ in batch_chunks_with_text_ids(texts):
        keys, counts = map(
            np.concatenate,
            zip(
                (keys, counts),
                *_count_ngrams_by_type(chunks, group_ids[text_ids]),
                strict=True,
            ),
        )
        order = np.argsort(keys)
        keys, counts = _sum_by_sorted_key(keys[order], counts[order])
    return (
        (keys >> _NGRAM_BITS).astype(np.int64),
        (keys & _NGRAM_MASK).astype(np.int64),
        counts,
    )


def _count_ngrams_by_type(
    texts: Sequence[bytes], group_ids: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return packed (group id, n-gram) keys and their counts for each n-gram type."""
    lowercased = [text.decode(errors="replace").lower() for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *lowercased, " "]).encode("utf-32-le"), "<u4"
    )
    alphabet = np.arange(code_points.max() + 1, dtype="<u4")
    chars = np.where(
        np.strings.isalpha(alphabet.view("<U1")), alphabet, _SPACE_CODE_POINT
    ).astype(np.uint64)[code_points]

    # Pack each letter with its right and left neighbours, so a single sort counts n-grams of all sizes.
    windows = np.repeat(
        group_ids.astype(np.uint64) << _NGRAM_BITS,
        [len(text) + 1 for text in lowercased],
    )
    windows |= (chars[1:-1] << _CHAR_BITS | chars[2:]) << _CHAR_BITS | chars[:-2]
    windows, counts = np.unique(
        windows[chars[1:-1] != _SPACE_CODE_POINT], return_counts=True
    )
    left = windows & _CHAR_MASK
    trigrams = (
        (windows >> _NGRAM_BITS << _NGRAM_BITS)
        | left << 2 * _CHAR_BITS
        | (windows & _NGRAM_MASK) >> _CHAR_BITS
    )
    return [
        _sum_by_sorted_key(windows >> 2 * _CHAR_BITS << 2 * _CHAR_BITS, counts),
        _sum_by_sorted_key(windows ^ left, counts),
        _sum_by_sorted_key(
            trigrams[left == _SPACE_CODE_POINT] >> _CHAR_BITS << _CHAR_BITS,
            counts[left == _SPACE_CODE_POINT],
        ),
        (trigrams, counts),
    ]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        partial_counts = []
        for rows, texts in iter_text_batches(batch["text"]):
            unique_lang_ids, lang_ids = np.unique(
                langs.indices[rows].to_numpy(), return_inverse=True
            )
            lang_ids, ngrams, counts = _count_ngrams(texts, lang_ids)
            partial_counts.append((unique_lang_ids[lang_ids], ngrams, counts))
        lang_ids, ngrams, counts = map(
            np.concatenate, zip(*partial_counts, strict=True)
        )
        order = np.lexsort([ngrams, lang_ids])
        starts, _ = find_runs(lang_ids[order], ngrams[order])
        lang = langs.dictionary.take(lang_ids[order[starts]])
        yield {
            "lang": lang,
            "gram": ngrams[order[starts]],
            "n": np.add.reduceat(counts[order], starts),
        }


def _nearest_profile(
    spark: SparkSession, profiles: Profiles, document_size: int = 300
) -> Column:
    get_rank_table = cache_per_worker(
        spark, dict(profiles), partial(_RankTable, document_size=document_size)
    )
    return make_text_udf(
        lambda texts: get_rank_table().nearest(texts), "lang_pred string, score double"
    )("text")


class _RankTable:
    """Lookup table of n-gram ranks per language. Missing n-grams get a sentinel rank that incurs the full penalty."""

    def __init__(self, profiles: Profiles, document_size: int):
        self.names = [*sorted(profiles), UNDETERMINED]
        self.document_size = document_size
        self.penalty = max([document_size, *map(len, profiles.values())])
        encoded = [
            np.array([_encode_ngram(ngram) for ngram in profiles[lang]], np.int64)
            for lang in sorted(profiles)
        ]
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *encoded]))
        self.ranks = np.full(
            (len(encoded), len(self.grams) + 1),
            2 * self.penalty,
            np.min_scalar_type(2 * self.penalty),
        )
        for ranks, ngrams in zip(self.ranks, encoded, strict=True):
            ranks[find(self.grams, ngrams)] = np.arange(len(ngrams))

    def nearest(self, texts: Sequence[bytes]) -> Columns:
        text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
        starts, lengths = find_runs(text_ids)
        lengths = np.minimum(lengths, self.document_size)
        top_indices = np.argsort((text_ids << 32) - counts, kind="stable")[
            ranges(starts, lengths)
        ]
        text_ids = text_ids[top_indices]
        ngram_ids = find(self.grams, ngrams[top_indices])
        doc_ranks = ranges(np.zeros_like(starts), lengths)

        max_distance = np.bincount(text_ids, minlength=len(texts)) * self.penalty
        best_lang_ids, min_distance = np.full(len(texts), -1), np.where(
            max_distance > 0, np.inf, 0.0
        )
        for lang_id, ranks in enumerate(self.ranks):
            distance = np.bincount(
                text_ids,
                np.minimum(np.abs(ranks[ngram_ids] - doc_ranks), self.penalty),
                len(texts),
            )
            best_lang_ids, min_distance = np.where(
                distance < min_distance, lang_id, best_lang_ids
            ), np.minimum(distance, min_distance)
        score = np.where(
            best_lang_ids >= 0, 1 - min_distance / np.maximum(max_distance, 1), 0.0
        )
        return {
            "lang_pred": [self.names[lang_id] for lang_id in best_lang_ids],
            "score": score,
        }
