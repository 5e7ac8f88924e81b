"""Parquet table helpers for jobs that update their outputs in place.

Parquet has no MERGE, so an update is: write the next content of the touched
partitions to a folder of its own (``_next/<table>`` beside the table), then
overwrite just those partitions with it.  Overwriting deletes old files before
the new ones are in place, so a job that stops in between leaves a gap.  The
next content is still there then, and :func:`finish_replacement` puts it in
place; jobs and streams that go on from a stored table call it first.

Keyed tables and staged stream input are partitioned by a hash bucket of
their key.  A micro-batch lists the buckets its keys fall in (at most
``buckets`` small integers) and reads only those partitions, so its cost
follows the keys it touches, not the history of the table.  Choose
``buckets`` with :func:`bucket_count` so one bucket of the grown table is
about a gigabyte.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from salesplan.session import checkpoint_root

BUCKETS = 64


def bucket_of(key: Column, buckets: int = BUCKETS) -> Column:
    """Stable bucket number of a key, used to partition upserted tables."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_count(table_bytes: int, bucket_bytes: int = 1 << 30, minimum: int = BUCKETS) -> int:
    """Buckets for a keyed table expected to reach ``table_bytes``: about ``bucket_bytes`` each."""
    return max(minimum, -(-table_bytes // bucket_bytes))


def touched_buckets(keys: DataFrame, key: str, buckets: int = BUCKETS) -> list[int]:
    """The bucket numbers of ``keys`` (distinct, so at most ``buckets`` integers reach the driver).

    They become a partition filter, which prunes the files a batch reads
    before any task starts.
    """
    return sorted(r[0] for r in keys.select(bucket_of(F.col(key), buckets).alias("b")).distinct().collect())


def none_yet(error: AnalysisException) -> None:
    """Pass over a missing path, which means an empty table; any other failure to read is raised again."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def read_buckets(spark: SparkSession, path: str, schema: StructType, buckets: list[int],
                 partition_cols: tuple[tuple[str, str], ...] = (("bucket", "int"),)) -> DataFrame:
    """The rows of a bucket-partitioned table in ``buckets`` only (empty when nothing was written yet)."""
    names = [c for c, _ in partition_cols]
    data = StructType([f for f in schema.fields if f.name not in names])
    try:
        df = spark.read.schema(data).parquet(path)
    except AnalysisException as error:
        none_yet(error)
        df = spark.createDataFrame([], data)
    # A folder that holds no data files yet (only empty batches) has no partition columns to discover.
    for name, kind in partition_cols:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return df.filter(F.col("bucket").isin(buckets))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        none_yet(error)
        return spark.createDataFrame([], schema)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for several uses within the block: computed by the first, read from the executors' disks by the others.

    It takes no storage memory, however large it is, and leaves the disks when the block ends.
    """
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def next_version(path: str) -> str:
    """Where the next content of the table at ``path`` is kept while it is being put in place."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_next/{name}"


def _file(spark: SparkSession, path: str):
    """A path of any file system Spark can reach, with that file system."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file


def _note(spark: SparkSession, path: str, text: str = "") -> None:
    files, file = _file(spark, path)
    out = files.create(file, True)
    out.write(bytearray(text.encode()))
    out.close()


def _replace(df: DataFrame, path: str, partition_col: str | None) -> None:
    spark, following = df.sparkSession, next_version(path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(following)
    _note(spark, f"{following}/_ready", json.dumps({"partition_col": partition_col, "schema": df.schema.jsonValue()}))
    put_in_place(spark, path, partition_col, df.schema)


def put_in_place(spark: SparkSession, path: str, partition_col: str | None, schema: StructType) -> None:
    """Overwrite the table, or the partitions that have next content, with that content."""
    following = next_version(path)
    writer = spark.read.schema(schema).parquet(following).write.mode("overwrite")
    if partition_col:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
    writer.parquet(path)
    _note(spark, f"{following}/_in_place")


def finish_replacement(spark: SparkSession, path: str) -> bool:
    """Finish an overwrite of ``path`` that an earlier run began and didn't end; returns whether there was one.

    Only for the job that writes the table, before it reads it.
    """
    following = next_version(path)
    files, ready = _file(spark, f"{following}/_ready")
    if not files.exists(ready) or files.exists(_file(spark, f"{following}/_in_place")[1]):
        return False
    source = files.open(ready)
    plan = json.loads(source.readAllBytes())
    source.close()
    put_in_place(spark, path, plan["partition_col"], StructType.fromJson(plan["schema"]))
    return True


def read_to_update(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table for a job that will replace it, after finishing an overwrite that was cut short."""
    finish_replacement(spark, path)
    return read_or_empty(spark, path, schema)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df`` (which may read ``path`` itself)."""
    _replace(df, path, None)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (which may read them); others stay as they are.

    Rows are rebalanced by the partition column first, so each rewritten
    partition gets a few advisory-sized files rather than one per task.
    """
    _replace(df.hint("rebalance", partition_col), path, partition_col)


def append_new(spark: SparkSession, fresh: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows of ``fresh`` whose key is not stored yet, so repeating it adds nothing."""
    stored = read_or_empty(spark, path, fresh.schema)
    new = fresh.join(stored.select(*key).distinct(), key, "left_anti")
    materialize(new).write.mode("append").parquet(path)


def stage_batch(df: DataFrame, path: str, batch_id: int, key: str | None = None, buckets: int = BUCKETS) -> None:
    """Write a micro-batch's raw rows under its batch id; a replay rewrites the same folders.

    With ``key`` the rows go to ``bucket=b/batch_id=N`` folders (bucket of the
    key first), overwriting only this batch's folders, so later batches list
    and read back only the buckets of the keys they touch.
    """
    if key is None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        return
    (df.withColumn("bucket", bucket_of(F.col(key), buckets)).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch_id").parquet(path))


def read_staged(spark: SparkSession, path: str, schema: StructType, buckets: list[int],
                up_to_batch: int) -> DataFrame:
    """Staged rows of batches ``<= up_to_batch`` in ``buckets``, with their ``batch_id``.

    The touched buckets are named in a path pattern (``bucket={3,17,...}``), so
    only their folders are listed, however many batches the stream has seen.
    """
    data = StructType([f for f in schema.fields if f.name not in ("bucket", "batch_id")])
    source = f"{path}/bucket={{{','.join(str(b) for b in buckets)}}}"
    try:
        df = spark.read.schema(data).option("basePath", path).parquet(source) if buckets else None
    except AnalysisException as error:
        none_yet(error)
        df = None
    if df is None:
        df = spark.createDataFrame([], data)
    for name in ("bucket", "batch_id"):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("int"))
    return (df.filter(F.col("bucket").isin(buckets) & (F.col("batch_id") <= F.lit(up_to_batch)))
            .drop("bucket"))


def read_batch_keys(spark: SparkSession, path: str, key: StructField, batch_id: int) -> DataFrame:
    """The keys that one batch staged; no other batch's folders are listed, and no other column is read."""
    try:
        return (spark.read.schema(StructType([key])).option("basePath", path)
                .parquet(f"{path}/bucket=*/batch_id={batch_id}").select(key.name))
    except AnalysisException as error:
        none_yet(error)
        return spark.createDataFrame([], StructType([key]))


def upsert_by_key(spark: SparkSession, path: str, fresh: DataFrame, touched: DataFrame, key: str,
                  schema: StructType, buckets: int = BUCKETS, touched_list: list[int] | None = None) -> None:
    """Replace the rows of the ``touched`` keys in a bucket-partitioned table by ``fresh``.

    Only the buckets holding touched keys are read and rewritten.  Each
    rewritten bucket also gets one placeholder row (NULL key), so a bucket
    whose every row went away is still overwritten rather than left as it
    was; :func:`read_keyed` leaves placeholders out.
    """
    touched_keys = touched.select(key).distinct()
    if touched_list is None:
        touched_list = touched_buckets(touched_keys, key, buckets)
    if "bucket" not in schema.names:
        schema = StructType(schema.fields + [StructField("bucket", IntegerType())])
    kept = (read_buckets(spark, path, schema, touched_list)
            .filter(F.col(key).isNotNull())
            .join(touched_keys, key, "left_anti"))
    new = fresh.withColumn("bucket", bucket_of(F.col(key), buckets))
    placeholders = spark.createDataFrame([(b,) for b in touched_list], "bucket int")
    rows = kept.unionByName(new.select(*kept.columns)).unionByName(placeholders, allowMissingColumns=True)
    replace_partitions(rows, path, "bucket")


def read_keyed(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """A table kept by :func:`upsert_by_key`, without its placeholder rows."""
    return read_or_empty(spark, path, schema).filter(F.col(key).isNotNull())
