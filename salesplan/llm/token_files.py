"""Token-id files for training: flat unsigned integers plus 64-bit document offsets.

A data set is a folder of shards.  Shard ``s`` has three files:

* ``s.tokens``: the ids of its documents in a row, as little-endian unsigned
  integers of 2 bytes (vocabularies up to 65,536 ids) or 4 bytes,
* ``s.offsets``: n + 1 unsigned 64-bit integers; document i holds the ids from
  ``offsets[i]`` up to ``offsets[i + 1]`` of the shard,
* ``s.docs``: the n document ids as signed 64-bit integers.

``bases`` holds the prefix sums of the shards' token counts, so the place of a
document in the whole data set is ``bases[s] + offsets[i]``.  Every file can be
memory-mapped and read at any place without parsing.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.llm.common import arrow_schema, file_system, put_file, text_slices
from salesplan.llm.tokens import encoder

#: Stands for a missing document id in a ``.docs`` file.
NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class TokenFiles:
    """A written data set: its folder, the bytes per id, and the token count before each shard."""

    folder: str
    width: int
    shards: list[int]
    bases: list[int]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> TokenFiles:
    """Tokenize every document and write the data set in ascending order of ``doc_id``.

    Each document ends with ``end_id``; a missing or empty text is that id
    alone.  Documents without an id come first; rows that share an id are
    separate documents, ordered by their text's hash.  An empty table gives a
    data set of zero tokens.  Only one row per shard (its token count) reaches
    the driver.
    """
    schema = "shard int, tokens long"
    rows = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .withColumn("tie", F.xxhash64("text"))
            .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))

    def write(batches):
        task = TaskContext.get()
        shard, fs_path = task.partitionId(), file_system(folder)
        dtype, ids, ends = np.dtype(f"<u{id_bytes}"), [], [0]

        def tokens(out):
            for part in text_slices(batches, "text"):
                ids.append(part.column("doc_id").fill_null(int(NO_ID)).to_numpy())
                for own in encoder(tokenizer).encode(part.column("text").to_pylist()):
                    if len(own) and own.max() >= 1 << 8 * id_bytes:
                        raise ValueError(f"token id {own.max()} needs more than {id_bytes} bytes")
                    out.write(np.append(own, np.uint32(end_id)).astype(dtype).tobytes())
                    ends.append(ends[-1] + len(own) + 1)

        def put(kind, fill):
            put_file(fs_path[0], f"{fs_path[1]}/{shard}.{kind}", task.taskAttemptId(), fill)

        put("tokens", tokens)
        put("offsets", lambda out: out.write(np.array(ends, "<u8").tobytes()))
        put("docs", lambda out: out.write(np.concatenate([np.empty(0, "<i8"), *ids]).astype("<i8").tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([ends[-1]], pa.int64())],
                                         schema=arrow_schema(schema))

    totals = dict(map(tuple, rows.drop("tie").mapInArrow(write, schema).collect()))
    counts = [totals.get(s, 0) for s in range(max(totals, default=-1) + 1)]
    bases = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype("<u8")
    fs, path = file_system(folder)
    put_file(fs, f"{path}/bases", 0, lambda out: out.write(bases.tobytes()))
    return TokenFiles(folder, id_bytes, sorted(totals), bases.tolist())


def mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file of the data set as an array: memory-mapped on a mounted file system, else read."""
    fs, path = file_system(folder)
    local = fs.type_name == "local"
    with (pa.memory_map(f"{path}/{name}") if local else fs.open_input_file(f"{path}/{name}")) as source:
        return np.frombuffer(source.read_buffer() if local else source.read(), dtype=dtype)


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """One row per stored document, in a task per shard: where its ids start, how many, and their checksum.

    ``ids_crc32`` is the unsigned crc32 of the ids as little-endian unsigned
    32-bit integers, whatever width the files use.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches):
        for batch in batches:
            for shard in (files.shards[i] for i in batch.column(0).to_pylist()):
                tokens = mapped(files.folder, f"{shard}.tokens", f"<u{files.width}")
                ends = mapped(files.folder, f"{shard}.offsets", "<u8").astype(np.int64)
                docs = mapped(files.folder, f"{shard}.docs", "<i8")
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=docs == NO_ID), pa.array(ends[:-1] + files.bases[shard]),
                     pa.array(np.diff(ends)), pa.array(sums, pa.int64())], schema=arrow_schema(schema))

    return spark.range(0, len(files.shards), 1, max(1, len(files.shards))).mapInArrow(read, schema)
