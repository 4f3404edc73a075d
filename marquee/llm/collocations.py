"""Phrases whose words go together more often than chance would have it.

The longest word runs of the corpus are the edges of a weighted graph: a run of
three words leads from the node of its first two to the node of its last two.
Only edges are counted in the texts. What flows out of a node, and what ends in
it where a piece of text ends, is the count of the shorter run, so each shorter
length follows from the one above it. A node whose flow runs through one edge
lies on a path without branches; it is folded into that edge, as a part of the
longer phrase and none of its own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged

KNOWN_RUNS = 300_000  # counted in a task's memory before they are handed on
_PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
NODE_PARTS = 4096  # into which nodes are dealt; each part is counted by one task
_RUNS = "lang string, part int, n long, phrases binary"


def _hand_on(counts: dict[str, Counter]) -> pd.DataFrame:
    rows = defaultdict(list)
    for lang, runs in counts.items():
        for run, n in runs.items():
            if run[0] != b".":
                node = b" ".join(run[:-1]).partition(b" .")[0]
                rows[lang, zlib.crc32(node) % NODE_PARTS, n].append(node if run[-1] == b"." else node + b" " + run[-1])
    counts.clear()
    return pd.DataFrame([(*key, b"\n".join(sorted(phrases))) for key, phrases in rows.items()], columns=["lang", "part", "n", "phrases"])


def longest_runs(docs: DataFrame, words: int) -> DataFrame:
    """(lang, part, phrase, n): each run of ``words`` words within a piece, and the shorter runs at the pieces' ends.

    Every word begins exactly one run. Runs are added up in each task first.
    They travel as lists of those that occur equally often, and all that leave
    the same node meet in one part.
    """
    ends = b" ." * (words - 1) + b" "  # a full stop is never a word, so it can fill a run up

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found = _PIECE_END.sub(ends, text.encode().lower() + b".").split()
                counts.setdefault(lang, Counter()).update(zip(*(found[k:] for k in range(words))))
                if sum(map(len, counts.values())) > KNOWN_RUNS:
                    yield _hand_on(counts)
        yield _hand_on(counts)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lists = texts.mapInPandas(count, _RUNS).repartition("lang", "part")
    return lists.select("lang", "part", F.explode(F.split(F.col("phrases").cast("string"), "\n")).alias("phrase"), "n")


def _add_up(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*[c for c in runs.columns if c != "n"]).agg(F.sum("n").alias("n"))


def _flow_on(runs: DataFrame, words: int, min_count: int) -> DataFrame:
    """Let the runs of up to ``words`` words flow into their nodes, and keep the frequent ones of that length.

    ``words`` is null in what still flows, and the length of the runs kept.
    """
    row = lambda phrase, size: F.struct(phrase.alias("phrase"), size.cast("int").alias("words"))
    kept, node = row(F.col("phrase"), F.lit(words)), row(_first("phrase", words - 1), F.lit(None))
    frequent = (F.col("n") >= min_count) & (F.size(F.split("phrase", " ")) == words)
    to = F.when(F.col("words").isNotNull(), F.array(row(F.col("phrase"), F.col("words")))).when(frequent, F.array(kept, node)).otherwise(F.array(node))
    others = [c for c in runs.columns if c not in ("phrase", "words")]
    return runs.select(*others, F.explode(to).alias("to")).select(*others, "to.*")


def _first(phrase: str, k: Column | int) -> Column:
    return F.substring_index(phrase, " ", k) if isinstance(k, int) else F.call_function("substring_index", F.col(phrase), F.lit(" "), k)


def phrases(docs: DataFrame, most_words: int = 3, min_count: int = 10, part_share: int = 50, k: int = 2000) -> DataFrame:
    """Each language's first ``k`` phrases of two to ``most_words`` words (at least 2).

    Columns: lang, rank, phrase, a (how often it occurs), l and r (how often
    its two parts do, cut where they say least for it), n (words of the
    language) and score, a million times a² / (l r) without its fraction.
    Phrases count from ``min_count`` occurrences on, and not if ``part_share``
    percent of them lie within one longer phrase that counts.

    Texts end pieces at . , ; : ! ? and line breaks; case matters only beyond A
    to Z. Null texts count as empty, null languages as ``und``, and repeated
    rows as often as they occur. Other columns are not read.
    """
    runs = longest_runs(docs, most_words).withColumn("words", F.lit(None).cast("int"))
    for words in range(most_words, 0, -1):
        runs = _flow_on(_add_up(runs), words, min_count)
        if words == most_words - 1:  # shorter runs leave nodes of several parts
            runs = staged(_add_up(runs).drop("part"), "word-runs")
    runs = staged(_add_up(runs), "frequent-runs")
    frequent, totals = runs.where("words is not null"), runs.where("words is null").select("lang", F.col("n").alias("total"))
    found = frequent.where("words > 1").withColumnRenamed("n", "a")

    longer = found.where("words > 2").withColumn("parts", F.split("phrase", " ")).select(
        "lang", "a", "parts", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    ).select("lang", "a", "parts", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    within = longer.groupBy("lang", F.array_join(F.slice("parts", F.col("start"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    own = found.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * part_share))

    cuts = own.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", _first("phrase", F.col("cut")))
    cuts = cuts.withColumn("rest", F.substring("phrase", F.char_length("first") + 2, F.char_length("phrase")))
    part = lambda column, count: frequent.select("lang", F.col("phrase").alias(column), F.col("n").alias(count))
    wide = lambda column: F.col(column).cast("decimal(15,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide("a") * wide("a"), wide("l") * wide("r"))
    weakest = (
        cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
