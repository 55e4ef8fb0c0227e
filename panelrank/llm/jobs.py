"""Table-to-table batch jobs for the corpus operators. Run with ``python -m panelrank.llm job NAME ...``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrank.llm import (
    alignment,
    best_fit,
    byte_bpe,
    centroids,
    fingerprints,
    fixity,
    language_model,
    languages,
    packing,
    pivots,
    simhash,
    toxicity,
)
from panelrank.llm.substrings import remove_repeated_spans
from panelrank.sources import files, outputs
from panelrank.sources.tables import Source, load_source, require_columns, write_table
from panelrank.sources.workspace import dropping_intermediates


@dropping_intermediates()
def run_toxicity(
    spark: SparkSession, documents: Source, labels: Source, output_dir: str
) -> DataFrame:
    """Train on the labeled documents, then write all documents with their scores and toxic spans to ``toxicity``."""
    docs = _read_documents(spark, documents)
    model = toxicity.fit_toxicity(docs, _read_table(spark, labels, "doc_id", "toxic"))
    return write_table(
        toxicity.score_toxicity(docs, model), files.join_path(output_dir, "toxicity")
    )


@dropping_intermediates()
def run_language_filter(
    spark: SparkSession,
    documents: Source,
    training: Source,
    output_dir: str,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Write documents in the `wanted` languages (default: all languages in `training`) to ``in_language``."""
    profiles = languages.fit_profiles(_read_table(spark, training, "text", "lang"))
    filtered_docs = languages.filter_by_language(
        _read_documents(spark, documents), profiles, wanted
    )
    return write_table(filtered_docs, files.join_path(output_dir, "in_language"))


@dropping_intermediates()
def run_near_dedup(
    spark: SparkSession,
    documents: Source,
    output_dir: str,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Write one document per near-duplicate group to ``near_deduplicated``."""
    deduplicated_docs = simhash.drop_near_duplicates(
        _read_documents(spark, documents), shingle_words, max_distance
    )
    return write_table(
        deduplicated_docs, files.join_path(output_dir, "near_deduplicated")
    )


@dropping_intermediates()
def run_substring_dedup(
    spark: SparkSession, documents: Source, output_dir: str, window: int = 13
) -> DataFrame:
    """Remove word spans that appear in earlier documents and write the result to ``substring_deduplicated``."""
    deduplicated_docs = remove_repeated_spans(_read_documents(spark, documents), window)
    return write_table(
        deduplicated_docs, files.join_path(output_dir, "substring_deduplicated")
    )


@dropping_intermediates()
def run_embedding_groups(
    spark: SparkSession,
    vectors: Source,
    output_dir: str,
    min_cosine: float = 0.98,
    exact: bool = False,
) -> DataFrame:
    """Write each vector's near-duplicate group and keep flag to ``embedding_groups``."""
    index_config = pivots.EXHAUSTIVE if exact else pivots.PivotIndexConfig()
    groups = pivots.embedding_groups(
        _read_table(spark, vectors, "vec_id", "embedding", "label"),
        min_cosine,
        index_config,
    )
    return write_table(groups, files.join_path(output_dir, "embedding_groups"))


@dropping_intermediates()
def run_fingerprints(
    spark: SparkSession, documents: Source, output_dir: str, radius: int = 3
) -> DataFrame:
    """Write document SimHashes to ``fingerprints`` and their neighbors within `radius` to ``fingerprint_neighbors``."""
    fingerprints_df = fingerprints.fingerprint_texts(_read_documents(spark, documents))
    written_df = write_table(
        fingerprints_df, files.join_path(output_dir, "fingerprints")
    )
    write_table(
        fingerprints.find_fingerprint_neighbors(written_df, radius),
        files.join_path(output_dir, "fingerprint_neighbors"),
    )
    return written_df


@dropping_intermediates()
def run_likelihoods(
    spark: SparkSession, documents: Source, training: Source, output_dir: str
) -> DataFrame:
    """Fit a language model on `training` and write each document's log10 probability to ``likelihoods``."""
    model = language_model.fit_language_model(_read_table(spark, training, "text"))
    scores = language_model.score_documents(_read_documents(spark, documents), model)
    return write_table(scores, files.join_path(output_dir, "likelihoods"))


def run_encoding(
    spark: SparkSession, documents: Source, rank_file: str, output_dir: str
) -> DataFrame:
    """Replace each document's text with byte-level BPE token ids and write the result to ``encoded``."""
    encoded_docs = byte_bpe.encode_texts(
        _read_documents(spark, documents), rank_file
    ).drop("text")
    return write_table(encoded_docs, files.join_path(output_dir, "encoded"))


@dropping_intermediates()
def run_packing(
    spark: SparkSession,
    documents: Source,
    tokenizer: str,
    output_dir: str,
    length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack tokens into fixed-length sequences and write them, with document boundaries, to ``sequences``."""
    pieces = packing.pack_documents(
        _read_documents(spark, documents), tokenizer, length
    )
    return write_table(
        packing.assemble_sequences(pieces, length),
        files.join_path(output_dir, "sequences"),
    )


@dropping_intermediates()
def run_best_fit_packing(
    spark: SparkSession,
    documents: Source,
    tokenizer: str,
    output_dir: str,
    length: int = best_fit.SEQUENCE_LENGTH,
) -> DataFrame:
    """Bin-pack tokens into as few ``best_fit_sequences`` as possible, splitting only documents longer than `length`."""
    pieces = best_fit.assign_pieces_to_sequences(
        best_fit.split_documents(_read_documents(spark, documents), tokenizer, length),
        length,
    )
    return write_table(
        packing.assemble_sequences(pieces, length),
        files.join_path(output_dir, "best_fit_sequences"),
    )


def run_alignment(
    spark: SparkSession,
    documents: Source,
    byte_level_file: str,
    sentencepiece_file: str,
    output_dir: str,
) -> DataFrame:
    """Write the ``alignments`` between two tokenizers, and document counts per token id pair to ``link_counts``."""
    aligned_df = alignment.align_tokens(
        _read_documents(spark, documents), byte_level_file, sentencepiece_file
    )
    written_df = write_table(aligned_df, files.join_path(output_dir, "alignments"))
    return write_table(
        alignment.count_links(written_df), files.join_path(output_dir, "link_counts")
    )


@dropping_intermediates()
def run_clustering(
    spark: SparkSession,
    vectors: Source,
    output_dir: str,
    dimensions: int,
    n_clusters: int = 8,
    n_rounds: int = 10,
) -> DataFrame:
    """Run k-means, writing centroids and stats to ``clusters`` and each vector's cluster to ``cluster_assignments``."""
    clustering = centroids.cluster_vectors(
        _read_table(spark, vectors, "vec_id", "embedding"),
        dimensions,
        n_clusters,
        n_rounds,
    )
    write_table(clustering.clusters, files.join_path(output_dir, "clusters"))
    return write_table(
        clustering.assignments, files.join_path(output_dir, "cluster_assignments")
    )


@dropping_intermediates()
def run_fixity_audit(
    spark: SparkSession, primary_dir: str, replica_dir: str, output_dir: str
) -> DataFrame:
    """Compare two directories of WARC archives, and write their Merkle ``trees`` and the audit ``findings``."""
    with outputs.publishing(spark, files.join_path(output_dir, "trees")) as tree_dir:
        findings = fixity.audit_replicas(spark, primary_dir, replica_dir, tree_dir)
    return write_table(findings, files.join_path(output_dir, "findings"))


JOBS = {
    "toxicity": run_toxicity,
    "language-filter": run_language_filter,
    "near-dedup": run_near_dedup,
    "substring-dedup": run_substring_dedup,
    "embedding-groups": run_embedding_groups,
    "fingerprints": run_fingerprints,
    "likelihoods": run_likelihoods,
    "encode": run_encoding,
    "pack": run_packing,
    "best-fit-pack": run_best_fit_packing,
    "align-tokens": run_alignment,
    "cluster": run_clustering,
    "fixity-audit": run_fixity_audit,
}


def _read_table(
    spark: SparkSession, source: Source, *required_columns: str
) -> DataFrame:
    df = load_source(spark, source)
    require_columns(df, required_columns)
    return df


def _read_documents(spark: SparkSession, source: Source) -> DataFrame:
    return _read_table(spark, source, "doc_id", "text")
