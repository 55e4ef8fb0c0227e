"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

Tokens are lowercased runs of letters, marks and digits in any script, so they never include quotes, dashes or spaces.
The tagger uses each token's word, prefixes, suffix and neighbours as features and is trained on token labels. When
only document labels are available, `infer_token_labels` derives the token labels. The CRF marginals determine the
toxic span offsets, and a logistic regression on their peak and total surprisal produces the document score.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.functions.draws import uniform
from panelrank.functions.sql import array, literal
from panelrank.llm import chain_crf
from panelrank.llm.arrays import find, hash_columns, offsets, find_runs
from panelrank.llm.components import find_component_roots
from panelrank.llm.corpus import in_fold, read_corpus_table, read_documents
from panelrank.llm.tasks import Columns, make_text_udf, with_struct_fields
from panelrank.llm.words import Words, find_chunk_offsets, hash_words
from panelrank.operators.joins import union_all
from panelrank.operators.ordering import top_rows
from panelrank.sources.workspace import materialize

THRESHOLD = 0.3
HELD_OUT = (4, 2)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PREFIX_BYTES = (4, 6, 8)
_SUFFIX_BYTES = 4
_SCORE_SCHEMA = (
    "score double, toxic_spans array<struct<start: int, end: int, probability: double>>"
)

# A word or affix is a toxicity cue if documents containing it have at least this multiple of the baseline toxic odds.
_MIN_ODDS_RATIO = 8.0
_MIN_TOXIC_TEXTS = 3
_MAX_VOTES_PER_TEXT = 6

# Context on each side of a chunk of a long text. The effect of more distant tokens is below rounding error.
_MARGIN_BYTES = 1 << 13

_MAX_PROBABILITY = 0.9999
_RIDGE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their CRF weights, and the logistic regression coefficients for document scoring."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    curve: np.ndarray | None = None

    def marginals(self, tokens: "Tokens") -> np.ndarray:
        emissions = (
            tokens.emissions(
                np.append(self.weights, 0.0)[find(self.features, tokens.features)]
            )
            + self.bias
        )
        return chain_crf.marginals(emissions, tokens.is_first, self.coupling)[0]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_bytes: int = 6 << 20,
    max_steps: int = 40,
) -> ToxicityModel:
    """Train a model on the `text` of `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    If `labels` has `toxic_spans` (code point offsets `start` and `end`), they provide the token labels. Training runs
    on the driver, on a stratified sample selected by id hash: at most `max_documents` documents and `max_bytes` of
    untruncated text per class, excluding texts larger than a quarter of `max_bytes`. Rows with a null id, text or
    label are skipped, and conflicting labels for an id resolve to toxic. A model trained without toxic examples
    flags nothing as toxic.
    """
    has_spans = "toxic_spans" in labels.columns
    label_sql = f"named_struct('toxic', int(toxic), 'spans', {'toxic_spans' if has_spans else 'false'})"
    deduped = (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr(f"max({label_sql}) AS label"))
    )
    labelled = materialize(
        deduped.join(docs.select("doc_id"), "doc_id", "left_semi").select(
            "doc_id", "label.*"
        )
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    # Downsample first so that only about twice the target rows per class are ranked, regardless of input size.
    sample_rates = array(
        literal(2 * max_documents / class_counts.get(label, 1)) for label in (0, 1)
    )
    downsampled = labelled.filter(
        f"{uniform(['doc_id'], 'sample')} < {sample_rates}[toxic]"
    )
    sample = _sample_documents(docs, downsampled, max_documents, max_bytes)

    tokens = Tokens([bytes(row.text) for row in sample])
    is_toxic = np.array([row.toxic for row in sample], bool)
    tags = (
        tokens.within([row.spans or [] for row in sample])
        if has_spans
        else infer_token_labels(tokens, is_toxic)
    )
    tagger = _fit_tagger(tokens, tags, max_steps)
    class_weights = np.array(
        [
            class_counts.get(label, 0) / max(np.sum(is_toxic == label), 1)
            for label in (0, 1)
        ]
    )
    weights = (
        class_weights[is_toxic.astype(int)]
        * len(sample)
        / max(sum(class_counts.values()), 1)
    )
    features = _document_features(
        [
            _aggregate_surprisal(
                tokens.words.text_numbers, tagger.marginals(tokens), len(sample)
            )
        ]
    )
    return replace(tagger, curve=_fit_logistic_regression(features, is_toxic, weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that `text` is toxic) and `toxic_spans` columns without a shuffle.

    A span is a maximal run of tokens with marginals above 0.5, reported as code point offsets [start, end) and its
    highest marginal. Null and empty texts get no spans and a low score; long texts are tagged in one-megabyte chunks.
    All rows are preserved, including duplicates. Existing `score` and `toxic_spans` columns are overwritten and all
    others are kept. Empty input produces empty output.
    """
    return with_struct_fields(docs, _toxicity_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(_toxicity_column(model).score < threshold)


def learn_corpus_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the documents and labels in `data_dir`, holding out a quarter of them."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~in_fold(*HELD_OUT))
        .select("doc_id", "toxic")
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score, predicted label, toxic spans and holdout flag."""
    scored = score_toxicity(
        read_documents(spark, data_dir), learn_corpus_toxicity(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(*HELD_OUT).alias("held_out"),
        "score",
        predicted,
        "toxic_spans",
    )


class Tokens:
    """A tokenized batch of texts, with one column of feature hashes per distinct word.

    The last two rows of `features` are the context features a word contributes to the next and previous token.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.unfolded = b" ".join([b"", *texts])
        self.words = Words(_folded(texts), _SEPARATORS)
        self.codes, distinct_words = self.words.encode()
        self.is_first = self.words.places == 0
        self.hashes = hash_words(distinct_words)
        values = [self.hashes, *_affixes(distinct_words), self.hashes, self.hashes]
        self.features = np.stack(
            [
                hash_columns(value, np.full(len(value), kind))
                for kind, value in enumerate(values)
            ]
        )

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Compute each token's emission score from `weights`, which has the same shape as `features`."""
        scores = weights[:-2].sum(axis=0)[self.codes]
        scores[1:] += weights[-2][self.codes[:-1]] * ~self.is_first[1:]
        scores[:-1] += weights[-1][self.codes[1:]] * ~self.is_first[1:]
        return scores

    def feature_sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each feature of each word. This is the transpose of `emissions`."""
        word_sums, next_sums, prev_sums = (
            np.bincount(codes, values, len(self.hashes))
            for codes, values in (
                (self.codes, token_values),
                (self.codes[:-1], token_values[1:] * ~self.is_first[1:]),
                (self.codes[1:], token_values[:-1] * ~self.is_first[1:]),
            )
        )
        return np.stack([word_sums] * (len(self.features) - 2) + [next_sums, prev_sums])

    def offsets(self, token_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given tokens, relative to their texts."""
        continuations = np.flatnonzero(_is_utf8_continuation(self.unfolded))
        text_starts = self.words.text_starts[self.words.text_numbers[token_idx]]
        byte_offsets = (
            text_starts,
            self.words.starts[token_idx],
            self.words.ends[token_idx],
        )
        base, starts, ends = (
            offset - np.searchsorted(continuations, offset) for offset in byte_offsets
        )
        return starts - base, ends - base

    def within(self, spans: Sequence[Sequence]) -> np.ndarray:
        """Return a mask of the tokens that overlap any span of their text."""
        (starts, ends), tags = self.offsets(np.arange(len(self.codes))), np.zeros(
            len(self.codes), bool
        )
        for text_idx, text_spans in enumerate(spans):
            token_slice = slice(*self.words.bounds[text_idx : text_idx + 2])
            for span in text_spans:
                tags[token_slice] |= (starts[token_slice] < span["end"]) & (
                    ends[token_slice] > span["start"]
                )
        return tags


def infer_token_labels(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Infer token labels from document-level labels.

    A token in a toxic text is labelled toxic if its word or an affix is strongly overrepresented in toxic texts,
    beyond what chance would explain among equally frequent features. Each text contributes one vote per distinct
    word with the affix, capped at `_MAX_VOTES_PER_TEXT`. Near-duplicates count as one text; otherwise every rare
    word in a heavily duplicated text would look toxic.
    """
    is_canonical = _near_dedup_mask(tokens)
    prior = (np.sum(is_toxic & is_canonical) + 0.5) / (is_canonical.sum() + 1)
    text_ids = tokens.words.text_numbers
    n_words = max(len(tokens.hashes), 1)
    text_ids, codes = np.divmod(
        _distinct((text_ids * n_words + tokens.codes)[is_canonical[text_ids]]), n_words
    )
    is_cue = np.zeros(len(tokens.hashes), bool)
    for hashes in tokens.features[:-2]:
        distinct, feature_ids = np.unique(hashes, return_inverse=True)
        pairs, votes = np.unique(
            text_ids * n_words + feature_ids[codes], return_counts=True
        )
        (text, feature), votes = np.divmod(pairs, n_words), np.minimum(
            votes, _MAX_VOTES_PER_TEXT
        )
        n_total, n_toxic, n_toxic_texts = (
            np.bincount(feature, weights, len(distinct))
            for weights in (votes, votes * is_toxic[text], is_toxic[text])
        )
        rate = (n_toxic + 1e-9) / (n_total + 2e-9)
        log_lik_ratio = n_total * (
            rate * np.log(rate / prior) + (1 - rate) * np.log((1 - rate) / (1 - prior))
        )
        n_comparisons = len(n_total) - np.searchsorted(np.sort(n_total), n_total)
        is_strong = (rate * (1 - prior) >= _MIN_ODDS_RATIO * prior * (1 - rate)) & (
            n_toxic_texts >= _MIN_TOXIC_TEXTS
        )
        # True cues gain evidence with more toxic texts, so raise the threshold accordingly to reduce false positives.
        is_cue |= (
            is_strong & (log_lik_ratio >= np.log(n_comparisons * (is_toxic.sum() + 1)))
        )[feature_ids]
    return is_cue[tokens.codes] & is_toxic[tokens.words.text_numbers]


def _sample_documents(
    docs: DataFrame, labelled: DataFrame, max_documents: int, max_bytes: int
) -> list[Row]:
    hashed = labelled.withColumn("draw", F.struct(F.xxhash64("doc_id"), "doc_id"))
    sampled = union_all(
        hashed.filter(F.col("toxic") == label).orderBy("draw").limit(max_documents)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary")).filter(
        F.length("text") <= max_bytes // 4
    )
    deduped = top_rows(
        texts.join(F.broadcast(sampled), "doc_id"), ["doc_id"], ["text"], 1, "copy"
    )
    with_size = deduped.withColumn(
        "size",
        F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy("draw")),
    )
    return sorted(
        with_size.filter(F.col("size") <= max_bytes)
        .select("toxic", "draw", "text", "spans")
        .collect()
    )


def _is_utf8_continuation(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int8) < -64


def _folded(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase the texts and replace non-ASCII, non-word characters with spaces.

    Byte offsets are preserved, so the few letters whose lowercase form has a different byte length are left as is.
    """
    data = np.frombuffer(bytearray(b" ".join([*texts, bytes(3)]).lower()), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    uint32_view = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    distinct, inverse = np.unique(
        uint32_view[lead_offsets] & (1 << 8 * sizes) - 1, return_inverse=True
    )
    lowercased = (
        _lowercase_character(code.to_bytes(4, "little").rstrip(b"\0"))
        for code in distinct.tolist()
    )
    folded = np.array(
        [int.from_bytes(char_bytes, "little") for char_bytes in lowercased], np.int64
    )
    for byte in range(4):
        changed = np.flatnonzero((folded != distinct)[inverse] & (sizes > byte))
        data[lead_offsets[changed] + byte] = folded[inverse[changed]] >> 8 * byte & 0xFF
    return [
        data[start : end - 1].tobytes()
        for start, end in pairwise(offsets([len(text) + 1 for text in texts]))
    ]


def _lowercase_character(char_bytes: bytes) -> bytes:
    character = char_bytes.decode(errors="replace")
    if len(character) != 1 or character.encode() != char_bytes:
        return char_bytes
    # Variation selectors are Unicode marks, but they mostly modify emoji, so treat them as separators.
    if unicodedata.category(character)[
        0
    ] not in "LMN" or "VARIATION SELECTOR" in unicodedata.name(character, ""):
        return b" " * len(char_bytes)
    lower = character.lower().encode()
    return lower if len(lower) == len(char_bytes) else char_bytes


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_runs(values)[0]]


def _affixes(words: pa.Array) -> list[np.ndarray]:
    """Return the prefixes and suffix of each word, packed into integers."""
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    starts = offsets(lengths)[:-1]
    data = (words.buffers()[2] or pa.py_buffer(b"")).to_pybytes() + bytes(8)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    suffix_starts = starts + np.maximum(lengths - _SUFFIX_BYTES, 0)
    ranges = [(starts, size) for size in _PREFIX_BYTES] + [
        (suffix_starts, _SUFFIX_BYTES)
    ]
    return [
        uint64_view[idx] << (64 - 8 * np.minimum(lengths, size)).astype(np.uint64)
        for idx, size in ranges
    ]


def _near_dedup_mask(tokens: Tokens, n_bands: int = 6) -> np.ndarray:
    """Mark the first text of each near-duplicate cluster, using MinHash LSH on word trigrams (two hashes per band)."""
    text_ids = np.flatnonzero(tokens.words.counts >= 3)
    hashes = tokens.hashes[tokens.codes]
    trigrams = hash_columns(hashes, np.roll(hashes, 1), np.roll(hashes, 2))[
        tokens.words.places >= 2
    ]
    starts = offsets(tokens.words.counts[text_ids] - 2)[:-1]
    minhashes = [
        np.minimum.reduceat(
            hash_columns(trigrams, np.full(len(trigrams), seed)), starts
        )
        for seed in range(2 * n_bands)
    ]
    bands = hash_columns(
        np.concatenate(minhashes[::2]), np.concatenate(minhashes[1::2])
    )
    _, first_idx, buckets = np.unique(bands, return_index=True, return_inverse=True)
    text_ids = np.tile(text_ids, n_bands)
    n_texts = len(tokens.words.counts)
    return find_component_roots(
        n_texts, text_ids, text_ids[first_idx[buckets]]
    ) == np.arange(n_texts)


def _fit_tagger(tokens: Tokens, tags: np.ndarray, max_steps: int) -> ToxicityModel:
    """Fit the CRF by L2-regularized maximum likelihood, using only features seen on at least two toxic tokens."""
    supports = tokens.feature_sums(tags.astype(float))
    features, inverse = np.unique(tokens.features[supports > 0], return_inverse=True)
    features = features[np.bincount(inverse, supports[supports > 0]) >= 2]
    indices = find(features, tokens.features)
    n_pairs = np.sum(tags[1:] & tags[:-1] & ~tokens.is_first[1:])
    prior = np.append(
        np.zeros(len(features) + 1), np.log((tags.sum() + 0.1) / (len(tags) + 100))
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        weights = np.append(params[:-2], 0.0)
        coupling = params[-2]
        bias = params[-1]
        unary, pairs = chain_crf.marginals(
            tokens.emissions(weights[indices]) + bias, tokens.is_first, coupling
        )
        weight_grad = np.bincount(
            indices.ravel(), tokens.feature_sums(tags - unary).ravel(), len(weights)
        )[:-1]
        return np.append(
            weight_grad, [n_pairs - pairs.sum(), tags.sum() - unary.sum()]
        ) - _RIDGE * (params - prior)

    *weights, coupling, bias = chain_crf.maximize(gradient, prior, max_steps)
    return ToxicityModel(features, np.array(weights), bias, coupling)


def _aggregate_surprisal(
    text_ids: np.ndarray, marginals: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the token count, peak surprisal and total surprisal of the given tokens for each text.

    Surprisal is the negative log probability that a token is non-toxic. Marginals are squared first so that small
    probabilities on many non-toxic words do not accumulate in long texts.
    """
    surprisals = -np.log1p(-_MAX_PROBABILITY * marginals**2)
    peak = np.zeros(n_texts)
    np.maximum.at(peak, text_ids, surprisals)
    return np.stack(
        [
            np.bincount(text_ids, minlength=n_texts),
            peak,
            np.bincount(text_ids, surprisals, n_texts),
        ]
    )


def _document_features(partials: Sequence[np.ndarray]) -> np.ndarray:
    """Merge `_aggregate_surprisal` results into per-text features: intercept, peak, log total and log density."""
    (n_tokens, _, total), (_, peak, _) = np.sum(partials, axis=0), np.max(
        partials, axis=0
    )
    return np.stack(
        [
            np.ones(len(peak)),
            peak,
            np.log1p(total),
            np.log1p(100 * total / (n_tokens + 1)),
        ],
        axis=1,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression. With no data, the prior flags a text roughly when any token is toxic."""
    prior = np.array([-4.0, 1.0, 3.0, 0.0])

    def gradient(coefs: np.ndarray) -> np.ndarray:
        return (
            weights * (is_toxic - _sigmoid(features @ coefs))
        ) @ features - _RIDGE * (coefs - prior)

    return chain_crf.maximize(gradient, prior, max_steps=2000, tolerance=1e-4)


def _iter_token_windows(
    texts: Sequence[bytes],
) -> Iterator[tuple[Tokens, np.ndarray, int]]:
    """Yield each window's tokens, the indices of its non-margin tokens, and its starting code point offset.

    A long text always arrives in its own batch, so only single-text batches are split into windows.
    """
    if len(texts) > 1:
        yield (tokens := Tokens(texts)), np.arange(len(tokens.codes)), 0
        return
    (text,), char_offset = texts, 0
    for start, stop in pairwise([*find_chunk_offsets(text), len(text)]):
        margin = text[max(start - _MARGIN_BYTES, 0) : start]
        tokens = Tokens([margin + text[start : stop + _MARGIN_BYTES]])
        token_idx = np.arange(
            *np.searchsorted(tokens.words.starts - 1 - len(margin), [0, stop - start])
        )
        yield tokens, token_idx, char_offset - np.sum(~_is_utf8_continuation(margin))
        char_offset += np.sum(~_is_utf8_continuation(text[start:stop]))


def _toxicity_column(model: ToxicityModel) -> Column:
    def score_batch(texts: Sequence[bytes]) -> Columns:
        partials, flagged, n_tagged = [], [], 0
        for tokens, token_idx, offset in _iter_token_windows(texts):
            marginals = model.marginals(tokens)[token_idx]
            text_ids = tokens.words.text_numbers[token_idx]
            partials.append(_aggregate_surprisal(text_ids, marginals, len(texts)))
            toxic = np.flatnonzero(marginals > 0.5)
            starts, ends = tokens.offsets(token_idx[toxic])
            flagged.append(
                (
                    text_ids[toxic],
                    n_tagged + toxic,
                    offset + starts,
                    offset + ends,
                    marginals[toxic],
                )
            )
            n_tagged += len(token_idx)
        text_ids, positions, starts, ends, marginals = map(
            np.concatenate, zip(*flagged, strict=True)
        )
        run_starts, run_lengths = find_runs(
            text_ids, positions - np.arange(len(positions))
        )
        bounds = [
            starts[run_starts].astype(np.int32),
            ends[run_starts + run_lengths - 1].astype(np.int32),
        ]
        peaks = np.maximum.reduceat(marginals, run_starts)
        spans = pa.StructArray.from_arrays(
            [*bounds, peaks], ["start", "end", "probability"]
        )
        return {
            "score": _sigmoid(_document_features(partials) @ model.curve),
            "toxic_spans": pa.ListArray.from_arrays(
                np.searchsorted(text_ids[run_starts], np.arange(len(texts) + 1)), spans
            ),
        }

    return make_text_udf(score_batch, _SCORE_SCHEMA)("text")
