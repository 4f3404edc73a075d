"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Between stages
they are written as Parquet, so a lost executor never costs more than the
stage at work, and no stage plans over the history of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import line_index, mixing, packing, quality, simhash
from marquee.llm.queries import MOST_REPEATS, SEQUENCE_TOKENS, tokenizer_file
from marquee.llm.staging import staged
from marquee.workspace import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out what the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model).where(f"quality_score >= {quality.KEEP_SCORE}").select(*docs.columns)


def without_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, but for their last occurrence."""
    index = line_index.LineIndex(new_run_dir(spark, "line-index"))
    index.insert(docs)
    return index.clean(docs).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id."""
    groups = simhash.near_duplicates(docs, words=3, max_bits=3)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mixing.mix(docs, max_repeats=MOST_REPEATS).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)


STAGES = [
    ("quality", good_documents),
    ("lines", without_frequent_lines),
    ("near_duplicates", one_of_each_group),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
