"""Token ids as flat binary files that training jobs map into memory.

A folder holds for each partition of the corpus, in ascending order of
doc_id:

- ``tokens-<part>.bin``: the ids of all its documents, little-endian unsigned
  integers of 16 bits (32 for vocabularies of more than 65,536 ids);
- ``offsets-<part>.bin``: for each document its doc_id and the number of ids
  before it in the file, as pairs of signed 64-bit integers.

The table ``parts`` beside them names each partition's files and its base, the
number of ids in all partitions before it.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.encoding import encoder


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    if re.match(r"file:|/", folder):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", folder)
    return fs.FileSystem.from_uri(folder)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode whole texts into ``folder``, each with ``end_id`` added; returns the table of parts.

    A task writes under a name of its own and renames its files when they are
    whole, so one that is repeated leaves no half-written file. Null texts
    count as empty. Rows with a null doc_id can't be addressed and are left
    out; of rows that share a doc_id, all are written, in order of their text.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encode, offsets, at = TaskContext.get().partitionId(), encoder(tokenizer), [], 0
        width = "<u2" if encode.vocabulary_size <= 1 << 16 else "<u4"
        files, path = _files(folder)
        files.create_dir(path, recursive=True)
        own = f"{path}/.{uuid.uuid4().hex}"
        with files.open_output_stream(f"{own}-tokens") as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    ids = np.frombuffer(encode.encode(text) + end, "<u4")
                    out.write(ids.astype(width).tobytes())
                    offsets.append((doc_id, at))
                    at += len(ids)
        with files.open_output_stream(f"{own}-offsets") as out:
            out.write(np.array(offsets, "<i8").tobytes())
        for kind in ("tokens", "offsets"):
            files.move(f"{own}-{kind}", f"{path}/{kind}-{part:06}.bin")
        yield pd.DataFrame({"part": [part], "width": [width], "documents": [len(offsets)], "ids": [at]})

    parts = (
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInPandas(write, "part int, width string, documents long, ids long")
    )
    parts.write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    bases = docs.sparkSession.read.parquet(f"{folder}/written").withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    bases.write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold: one row for each document.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with
    the end id) and ids_crc32 (of the ids as unsigned 32-bit integers).
    Local files are mapped into memory, others read as streams.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = _files(folder)
        for batch in batches:
            for row in batch[batch["documents"] > 0].itertuples():
                with files.open_input_file(f"{path}/offsets-{row.part:06}.bin") as f:
                    doc_id, start = np.frombuffer(f.read(), "<i8").reshape(-1, 2).T
                ends = np.append(start[1:], row.ids)
                name = f"{path}/tokens-{row.part:06}.bin"
                local = isinstance(files, fs.LocalFileSystem)
                ids = np.memmap(name, row.width, "r") if local else np.frombuffer(files.open_input_file(name).read(), row.width)
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(start.tolist(), ends.tolist(), strict=True)]
                yield pd.DataFrame({"doc_id": doc_id, "start": start + row.base, "n_tokens": ends - start, "ids_crc32": crc})

    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartition(max(1, parts.count()), "part").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
