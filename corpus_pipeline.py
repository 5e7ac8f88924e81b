"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables)``,
with the folder of the Parquet tables, works on all documents that the step
before kept, and returns the documents it keeps with their own columns; the
last returns the packed pieces.

The quality rules write each document beside its measures and then filter.
What a later step drops is written first, as ids and text hashes.  Its size is
then known, so Spark sends it to the texts while it is small, and only shuffles
the texts when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesplan.llm import decontaminate, packing, quality_rules, secret_scan, simhash
from salesplan.llm.common import matching_rows, staged
from salesplan.llm.tokens import tokenizer_file


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.good_documents(docs, tokenizer_file(None, "piece_bpe_32k.model"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    A document without an id stays only if none of its group has one; of rows
    that repeat the chosen id, the one with the smallest text hash stays.
    """
    grouped = simhash.near_duplicates(docs, shingle=3, radius=2)
    return simhash.first_of_each_group(docs, grouped)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontaminate.benchmark_matches(docs, benchmark).select("doc_id", "text_hash").distinct()
    return matching_rows(docs, staged(found, "benchmark-copies"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in the texts and count their characters anew; other documents stay as they are."""
    return secret_scan.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into training sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file(None, "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
