"""Ready-made jobs over the ``documents`` table of an input folder.

Each takes a session and the folder. Vocabulary files are found in the folder
that TOKENIZER_DIR names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import exact_dedup, language_id, main_text, manifest, packing, pieces, quality_model, quality_rules, repeated_spans, sharding, simhash, spelling, token_counts
from podium.llm.tables import fold, read_table, stored


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; ``held_out`` marks the last third."""
    docs, folds = read_table(spark, data_dir, "documents"), fold("doc_id", 3)
    model = language_id.fit(docs, folds != 1)
    return language_id.predict(docs, model).withColumn("held_out", folds == 1)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels; ``held_out`` marks the last quarter."""
    docs, folds = read_table(spark, data_dir, "documents"), fold("doc_id", 4)
    model = quality_model.fit(docs, read_table(spark, data_dir, "labels"), folds != 2)
    return quality_model.score(docs, model).withColumn("held_out", folds == 2)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return packing.packed(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), keep_ids=False)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return pieces.round_trip(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def find_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, and the one of each that stays."""
    return exact_dedup.copies(read_table(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints within three bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with equal texts together and equal numbers of documents in each shard."""
    placed = sharding.assigned(read_table(spark, data_dir, "documents"))
    return placed.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that also stand earlier in the corpus, and a digest of the rest."""
    done = repeated_spans.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select(
        "document.doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def certify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and proof of every document under one root, checked against a delivery in which some ``n_chars`` are one too high."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    delivered = {"n_chars": F.when(altered, F.col("n_chars").cast("bigint") + 1).otherwise(F.col("n_chars"))}
    proven = manifest.manifest(read_table(spark, data_dir, "documents"), delivered)
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, after one letter was dropped from about one run in a hundred."""
    run = F.col("run")
    h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (h % F.length(run)).cast("int")
    typo = F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))
    vocabulary = spelling.words(read_table(spark, data_dir, "documents"), 5, 3, F.when(h % 97 == 0, typo).otherwise(run))
    return spelling.variants(stored(vocabulary, "vocabulary"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract(pages, main_text.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))
