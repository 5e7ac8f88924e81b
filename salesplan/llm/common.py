"""Shared pieces of the corpus operators: staged tables, shared files and bounded text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.session import new_work_dir

#: Text handled at once by a Python worker; longer texts form a batch of their own.
BATCH_BYTES = 8 << 20


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder once and read it back.

    This cuts the lineage like a reliable checkpoint but computes the rows only
    once, and the files outlive any executor.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size_limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one slice stay near ``size_limit`` bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(size.astype(np.int64)) // size_limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def identified(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **more: str) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``text`` of a table of documents, and ``more`` columns by their new names.

    An id and the hash of its text tell rows apart where ids are missing or
    repeated.  Other columns are left out, whatever they are called.
    """
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text).cast("string")).alias("text_hash"),
                       F.col(text).cast("string").alias("text"),
                       *(F.col(old).cast("string").alias(new) for new, old in more.items()))


def matching_rows(docs: DataFrame, chosen: DataFrame, how: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` that are (``left_semi``) or aren't (``left_anti``) among ``chosen (doc_id, text_hash)``."""
    keys = chosen.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = docs[doc_id].cast("long").eqNullSafe(keys["_id"]) & (F.xxhash64(docs[text].cast("string")) == keys["_hash"])
    return docs.join(keys, same, how)


def map_rows(rows: DataFrame, schema: str, found: Callable[[pa.RecordBatch], list[tuple]], text: str = "text") -> DataFrame:
    """Apply ``found`` to bounded slices of ``rows``; it returns tuples in the order of ``schema``."""
    def run(batches):
        target = None
        for part in text_slices(batches, text):
            result = found(part)
            if result:
                target = target or arrow_schema(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*result), target.types)], schema=target)

    return rows.mapInArrow(run, schema)


ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
               "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a flat ``name type, name type`` declaration."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (part.split() for part in ddl.split(", "))])


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The store behind a folder's address, and the folder's path within it.

    Spark's names for stores that Arrow calls otherwise are translated; a
    mounted store is opened as files.
    """
    scheme, _, rest = uri.partition(":") if urlparse(uri).scheme else ("", "", uri)
    if scheme in ("", "file"):
        return pafs.LocalFileSystem(), urlparse(uri).path if scheme else uri
    if scheme == "dbfs":
        return pafs.LocalFileSystem(), "/dbfs/" + rest.lstrip("/")
    renamed = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}.get(scheme, scheme)
    return pafs.FileSystem.from_uri(f"{renamed}:{rest}")


def put_file(fs: pafs.FileSystem, path: str, attempt: int, write: Callable) -> None:
    """Write a file under an attempt's own name, then move it into place.

    Repeated or speculative tasks produce the same bytes, so whichever attempt
    moves last leaves the same file, and readers never see half of one.
    """
    part = f"{path}.attempt-{attempt}"
    with fs.open_output_stream(part, compression=None) as out:
        write(out)
    fs.move(part, path)
