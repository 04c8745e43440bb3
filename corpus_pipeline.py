"""Convert a raw text corpus into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains ``documents.parquet`` (doc_id, text, lang and any other columns) and ``benchmark.parquet``
(item_id, text). Every stage except the last preserves the input columns, regardless of their names. Empty input
produces empty output, and rows with the same id and text are either all kept or all dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetwake.llm.decontamination import drop_contaminated
from fleetwake.llm.frames import read_corpus_table
from fleetwake.llm.jaccard_join import drop_near_duplicates
from fleetwake.llm.language_id import LanguageIdentifier
from fleetwake.llm.line_dedup import drop_duplicate_lines
from fleetwake.llm.packing import assemble_sequences, pack_documents
from fleetwake.session import build_session
from fleetwake.workspace import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in ``lang`` or contain no letters. A null ``lang`` is allowed."""
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one character or word edit of an earlier line, dropping documents that become empty."""
    return drop_duplicate_lines(docs, word_edit=True)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Documents with no words are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's token ids into 1024-token sequences. Null or empty text yields only the end token."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, checkpointing each result as Parquet in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    pieces = run(build_session("corpus pipeline"), arguments.corpus_folder)
    assemble_sequences(pieces).write.parquet(arguments.output_folder)
