"""Queries that run each operator on a corpus directory of ``<name>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.llm import chat, pii, quality
from fleetwake.llm.decontamination import find_contamination
from fleetwake.llm.frames import read_corpus_table
from fleetwake.llm.html_extraction import extract_main_text
from fleetwake.llm.jaccard_join import similarity_classes
from fleetwake.llm.language_id import LanguageIdentifier
from fleetwake.llm.line_dedup import remove_repeated_lines
from fleetwake.llm.packing import pack_documents
from fleetwake.llm.ppm import PpmModel
from fleetwake.llm.unigram import UnigramModel
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.workspace import checkpoint_to_parquet

# Approximate number of documents to label by pattern matching. The tagger's training excerpts are sampled from them.
PII_TRAINING_DOCUMENTS = 20_000


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token training sequences and return the position of each piece."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash their turns and the text selected by the loss mask.

    Formatting and parsing run per segment. SHA-256 needs the whole conversation in one row, so multi-segment
    conversations are regrouped afterwards, only to compute the digest.
    """
    segment_counts = (
        turns.select(F.col("conv_id").alias("id"), chat.turn_segment())
        .distinct()
        .groupBy("id")
        .count()
    )
    split_ids = broadcast_or_shuffle(
        checkpoint_to_parquet(segment_counts.where("count > 1").select("id"))
    )
    join_cond = turns.conv_id.eqNullSafe(split_ids.id)
    unsplit = _round_trip_segments(
        turns.join(split_ids, join_cond, "left_anti")
    ).withColumn("read", F.array("read"))
    segments = _round_trip_segments(turns.join(split_ids, join_cond, "left_semi"))
    regrouped = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("read")).alias("read"),
        *(
            F.sum(name).alias(name)
            for name in ("formatted_chars", "n_attachments", "attachment_tokens")
        ),
    )
    return unsplit.unionByName(regrouped).selectExpr(
        "conv_id",
        "bigint(size(flatten(read.turns))) AS n_turns",
        "sha2(concat_ws('', flatten(read.turns)), 256) AS turns_sha256",
        "bigint(length(concat_ws('', read.loss))) AS loss_chars",
        "sha2(concat_ws('', read.loss), 256) AS loss_sha256",
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that differ from an earlier line by at most one character or one word."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), word_edit=True
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models, both fitted on a 90% training split.

    Every row is scored on its own text, even when ids are null or duplicated.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=10)
    train_df = docs.where(~is_held_out)
    unigram = UnigramModel.fit(train_df)
    # A struct join key compares null fields as equal, so rows with a null id or text still match their scores.
    keyed_docs = docs.withColumn(
        "document", F.struct("doc_id", F.sha2("text", 256).alias("digest"))
    )
    base_scores = unigram.score(
        keyed_docs, carried=["doc_id", "document"]
    ).withColumnRenamed("score", "base_score")
    ppm_scores = (
        PpmModel.fit(train_df)
        .score(keyed_docs, carried=["document"])
        .dropDuplicates(["document"])
    )
    return base_scores.join(ppm_scores, "document").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the pattern matches, plus all detected spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_df = docs.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(docs.count() + 1)) < PII_TRAINING_DOCUMENTS
    )
    detections = pii.find_personal_data(
        docs, pii.train_tagger(pii.label_by_patterns(train_df))
    )
    spans_sql = "concat_ws(',', transform({}, span -> concat_ws(':', span.kind, span.start, span.end)))".format
    count_sql = (
        "bigint(size(filter(pattern_spans, span -> span.kind = '{0}'))) AS n_{0}".format
    )
    return detections.selectExpr(
        "doc_id",
        *map(count_sql, ("email", "ip", "card", "phone")),
        f"sha2({spans_sql('pattern_spans')}, 256) AS base_sha256",
        f"{spans_sql('spans')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and those learned from ``labels``."""
    stats_df = checkpoint_to_parquet(
        quality.text_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    results = quality.apply_rules(
        stats_df,
        quality.learn_rules(stats_df, read_corpus_table(spark, data_dir, "labels")),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap ``benchmark`` passages, and summarize the matched items."""
    matches = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on two thirds of the labelled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predicted = LanguageIdentifier.fit(docs.where(~is_held_out)).predict(docs)
    return predicted.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def _round_trip_segments(turns: DataFrame) -> DataFrame:
    """Format and reparse each segment, returning its sizes and a ``read`` struct of sort key, turns and loss text."""
    formatted = F.col("formatted")
    lines = F.transform(
        chat.parse_turns(formatted),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    return chat.format_conversations(turns).select(
        "conv_id",
        F.struct(
            F.isnull("segment"),
            "segment",
            lines.alias("turns"),
            chat.extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
        ).alias("read"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
