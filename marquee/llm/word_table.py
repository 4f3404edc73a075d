"""Encoding and decoding whole corpora by a table of distinct words.

Documents are dealt into blocks of some megabytes. Each block names its
distinct words. Together they make one table for the corpus, shared out by word,
in which every word is encoded once. Its ids then go back to the blocks that
asked and take the places of the word in their texts.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.encoding import WORDS, byte_letters

BLOCK_BYTES = 8 << 20
AT_ONCE = 1000  # words encoded or documents decoded together


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(path: str) -> list[bytes]:
    """The bytes that each id stands for; the table has a row for each id of the vocabulary."""
    tokenizer, hidden = _tokenizer(path), {chr(letter): byte for byte, letter in byte_letters().items()}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(hidden.get(c, ord(c)) for c in token) for token in tokens]


def words_of(text: str, marks: list[str]) -> list[str]:
    """The words of a text, each with the blank before it.

    A text that holds the mark of a special token is one word, as such marks change how blanks beside them are cut.
    """
    return [text] if any(mark in text for mark in marks) else WORDS.findall(text)


def _shut(things) -> bytes:
    """Rows travel compressed, as the distinct words of a corpus take nearly as much room as its texts."""
    return zstandard.compress(pickle.dumps(things, 5))


def _open(data: bytes):
    return pickle.loads(zstandard.decompress(data))


def _dealt(words: set[str], shares: int) -> dict[int, list[str]]:
    """Words by the share of the table that encodes them, in order."""
    dealt = defaultdict(list)
    for word in sorted(words):
        dealt[crc32(word.encode()) % shares].append(word)
    return dealt


def _text(ids: bytes, pieces: list[bytes]) -> str:
    """What some ids stand for. Bytes that are no text become replacement characters."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """(doc_id, ids): the ids of each whole text, as little-endian unsigned 32-bit integers.

    With ``decoded``, ``text`` is added as ``decode`` gives it, to check the ids while they are at hand.

    ``tokenizer`` is the file of a byte-level vocabulary whose tokens lie within
    a word and the blank before it. Null texts count as empty, rows that repeat
    stay, and so do null doc_ids. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = -(-(texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // BLOCK_BYTES) or 1
    marks = [t.content for t in _tokenizer(tokenizer).get_added_tokens_decoder().values()]
    pieces = _pieces(tokenizer) if decoded else []

    def shut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), text=batch["text"].map(_shut))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, words = 0, set()
        rows = lambda: pd.DataFrame([(now, share, _shut(some)) for share, some in _dealt(words, blocks).items()], columns=["block", "share", "words"])
        for batch in batches:
            for block, text in zip(batch["block"].tolist(), batch["text"], strict=True):
                if block != now:
                    yield rows()
                    now, words = block, set()
                words.update(words_of(_open(text), marks))
        yield rows()

    def encode_share(asked: pd.DataFrame) -> pd.DataFrame:
        words, table = list({word for some in asked["words"] for word in _open(some)}), {}
        for k in range(0, len(words), AT_ONCE):
            some = words[k:k + AT_ONCE]
            found = _tokenizer(tokenizer).encode_batch_fast(some, add_special_tokens=False)
            table.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(some, found, strict=True))
        return asked[["block", "share"]].assign(ids=[_shut([table[word] for word in _open(some)]) for some in asked["words"]])

    def put_back(texts: pd.DataFrame, encoded: pd.DataFrame) -> pd.DataFrame:
        dealt = _dealt({word for text in texts["text"] for word in words_of(_open(text), marks)}, blocks)
        table = {}
        for share, ids in zip(encoded["share"].tolist(), encoded["ids"], strict=True):
            table.update(zip(dealt.pop(share), _open(ids), strict=True))
        ids = [b"".join(map(table.__getitem__, words_of(_open(text), marks))) for text in texts["text"]]
        text = {"text": pd.Series([_text(i, pieces) for i in ids], dtype=object)} if decoded else {}
        return pd.DataFrame({"doc_id": texts["doc_id"].astype("Int64"), "ids": ids} | text)

    blocked = (
        texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
        .mapInPandas(shut, "doc_id long, text binary, block long").repartition("block").sortWithinPartitions("block")
    )
    encoded = blocked.mapInPandas(ask, "block long, share long, words binary").groupBy("share").applyInPandas(encode_share, "block long, share long, ids binary")
    return blocked.groupBy("block").cogroup(encoded.groupBy("block")).applyInPandas(put_back, "doc_id long, ids binary" + ", text string" * decoded)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text): the text that each row's ids stand for.

    Every task joins ids to the table of pieces, which has the size of the
    vocabulary.
    """

    pieces = _pieces(tokenizer)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (rows[k:k + AT_ONCE] for rows in batches for k in range(0, len(rows), AT_ONCE)):
            text = pd.Series([_text(ids, pieces) for ids in batch["ids"]], batch.index, object)
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), text=text)

    return encoded.select("doc_id", "ids").mapInPandas(join, "doc_id long, ids binary, text string")
