"""Jobs over a folder of tables, one function of (spark, root) each.

``root`` holds ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding) as Parquet. Tokenizer files
are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    collocations, lattice, line_index, merkle, mixing, packing, passages, quality, routing, simhash, surrogates, token_files, word_table,
)
from marquee.workspace import new_run_dir

SEQUENCE_TOKENS = 2048
MOST_REPEATS = 2.0


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with surrogates in the place of personal data.

    Set SURROGATE_KEY to get the same surrogates again; else each run draws a key of its own.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex()
    return surrogates.replace_personal_data(_table(spark, root, "documents"), key)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to each one whose id is divisible by 100."""
    return routing.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's links at cosine 0.9 or more, and its group."""
    return lattice.vector_groups(_table(spark, root, "embeddings"), min_cosine=0.9)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many lie in strings of 200 that occur elsewhere, and a digest of the rest."""
    kept = passages.without_repeats(_table(spark, root, "documents"), width=200, keep_first=False)
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def frequent_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped as frequent, and a digest of the rest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    index = line_index.LineIndex(new_run_dir(spark, "line-index"))
    index.insert(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes when packed for training."""
    docs = _table(spark, root, "documents")
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, root, "documents"), words=3, max_bits=3)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, root, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(spark, folder)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The training order that evens out the sources without reading any more than twice."""
    mixed = mixing.mix(_table(spark, root, "documents"), max_repeats=MOST_REPEATS)
    return mixed.select("doc_id", "source", "pass_no", "block", "place")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, from a model that never saw the held-out fold's labels."""
    docs = _table(spark, root, "documents")
    model = quality.train(docs, _table(spark, root, "labels"))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def tamper_checks(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in the manifest, and whether it still proves its membership after some documents were altered.

    The check adds 1 to ``n_chars`` of those whose doc_id has a crc32 divisible by 7.
    """
    record = lambda n_chars: merkle.record_hash(*[F.col(c) for c in ("doc_id", "source", "lang")], n_chars, F.col("text"))
    altered = F.col("n_chars").isNotNull() & (F.crc32(F.col("doc_id").cast("string")) % 7 == 0)
    records = _table(spark, root, "documents").select(
        "doc_id", "lang", record(F.col("n_chars")).alias("leaf"), F.when(altered, record(F.col("n_chars") + 1)).alias("altered")
    )
    proofs = merkle.manifest(records, group="lang", order="doc_id", leaf="leaf")
    subroot = merkle.fold(F.coalesce("record.altered", "record.leaf"), F.col("at"), F.col("siblings"))
    folded = proofs.withColumn("folded_root", merkle.fold(subroot, F.col("tree_at"), F.col("tree_siblings")))
    return folded.select(
        "record.doc_id", "record.leaf", "subroot", "root", F.sha2(F.array_join(F.concat("siblings", "tree_siblings"), ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that go together most."""
    return collocations.phrases(_table(spark, root, "documents"))


def encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text they decode to."""
    return word_table.encode(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), decoded=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
