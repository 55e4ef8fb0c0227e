"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory, whose labelled documents
are used to train the two filters. Every stage but the last preserves its input columns. All stages accept empty
DataFrames and extra columns. Long texts are processed in one-megabyte chunks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm import languages, packing, simhash, substrings, toxicity
from panelrank.llm.corpus import read_documents
from panelrank.llm.tasks import keep, tidying
from panelrank.llm.vocabularies import tokenizer_file
from panelrank.session import build_session
from panelrank.sources.workspace import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher. Null and empty texts are kept.

    The score depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, toxicity.learn_corpus_toxicity(spark, sf_dir))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text matches no learned language profile, is null or contains no letters.

    Duplicate rows are either all kept or all dropped, and a tie between languages does not drop a row.
    Raises an error if the corpus has no labels.
    """
    return languages.filter_by_language(
        docs, languages.learn_corpus_profiles(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a lower id, and recompute `n_chars`.

    All rows are kept, even with null or empty text. Rows that share an id, including exact duplicates, are not
    deduplicated against each other.
    """
    return substrings.without_repeated_spans(docs, window=13).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the document segments with their tokens.

    Rows are packed in storage order, including duplicates. A null or empty text yields only the end-of-text token.
    """
    return packing.with_checksums(
        packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER_FILE))
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the results as Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with tidying(spark):
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(packing_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and store it as training sequences."
    )
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    with build_session() as spark:
        packing.assemble_sequences(run(spark, args.corpus_dir)).write.parquet(
            args.output_dir
        )


if __name__ == "__main__":
    main()
