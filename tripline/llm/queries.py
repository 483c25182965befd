"""The document operators applied to a folder of tables.

Each function takes the session and the folder, reads the whole `documents`
table and returns one row for each document (or piece). Tokenizer files are
read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import (
    bpe, fingerprints, license_scan, lm_scoring, mixing, ngram_join, packing, quality_model, quality_rules, secret_scan, substring_dedup,
    whitening,
)

LEAST_QUALITY = 0.7


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_is(rest: int, folds: int) -> Column:
    """Whether a document is in one of the folds into which a checksum of its id deals all documents."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == rest


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shingle count and the group of near copies that it belongs to."""
    return ngram_join.document_components(documents(spark, base))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are."""
    return fingerprints.edited_fingerprints(documents(spark, base))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, base), tokenizer_file("byte_bpe_50k.json"))


def found_secrets(spark: SparkSession, base: str) -> DataFrame:
    """How many secrets of each kind every text has, and where."""
    docs = documents(spark, base)
    found = secret_scan.scan_secrets(docs, secret_scan.train_field(docs))
    fixed = F.filter("spans", lambda s: s["kind"] != "field")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(told(fixed), 256).alias("base_sha256"),
        told(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every text's quality score, from a classifier that has not seen the labels of the held-out quarter."""
    docs, held_out = documents(spark, base), fold_is(2, 4)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    machine = quality_model.train_quality(docs, labels.where(~held_out))
    scored = quality_model.score_quality(docs.select("doc_id", "text"), machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int")
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every text lie in passages that an earlier document has, and a digest of the others."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, runs in zip(frame["doc_id"], frame["text"], frame["runs"]):
                count, kept = substring_dedup.kept_words(text or "", runs)
                rows.append((doc_id, count, count - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])

    cut = substring_dedup.with_runs(documents(spark, base).select("doc_id", "text")).select("doc.*", "runs")
    return cut.mapInPandas(run, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def encoded_texts(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every text's ids under a word-level BPE vocabulary and of what they decode to."""
    return bpe.encoded_digests(documents(spark, base), bpe.read_tokenizer(tokenizer_file("word_bpe_49k.json")))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every text's counts, its distances from usual text, and whether the quality rules keep it."""
    return quality_rules.judged(documents(spark, base))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every text's log probability under models of six sevenths of the documents."""
    return lm_scoring.score_documents(documents(spark, base), "pmod(crc32(cast(cast(doc_id as string) as binary)), 7) <> 2")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices in every text."""
    return license_scan.scan_licenses(documents(spark, base))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 1, 2 and 3 in turn."""
    return mixing.words_taken(mixing.mix_sources(documents(spark, base), "(number - 1) % 3 + 1"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's coordinates along the four leading components, scaled to unit variance."""
    return whitening.whiten(spark.read.parquet(f"{base}/embeddings.parquet"))
