"""The corpus operators applied to the tables of a folder, with production parameters.

Each function takes ``(spark, tables)``, where ``tables`` holds the Parquet
tables ``documents``, ``pages``, ``benchmark`` and ``labels``, covers its whole
table, and returns the operator's rows.  Tokenizer files come from the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.llm import (decontaminate, html_text, lexical_search, packing, passages, quality_model, quality_rules,
                           secret_scan, sharding, simhash, token_files, warc)
from salesplan.llm.tokens import tokenizer_file
from salesplan.session import new_work_dir


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, up to small edits."""
    return decontaminate.benchmark_matches(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents as token-id files in the shared folder and read back where each one lies."""
    files = token_files.write_token_files(table(spark, tables, "documents"), new_work_dir(spark, "token-ids"),
                                          tokenizer_file(None, "word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, files)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(table(spark, tables, "documents"), shingle=3, radius=2)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack(table(spark, tables, "documents"), tokenizer_file(None, "byte_bpe_50k.json"), end_id=1)


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, tokenizer fertility and the verdict of the quality rules for each document."""
    return quality_rules.quality_rules(table(spark, tables, "documents"), tokenizer_file(None, "piece_bpe_32k.model"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document, multipart ones included."""
    return secret_scan.secrets(table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's probability of being marked as good text."""
    return quality_model.classify(table(spark, tables, "documents"), table(spark, tables, "labels"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.repeated_passages(table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of each web page."""
    return html_text.visible_text(table(spark, tables, "pages"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write the pages as WARC archives in the shared folder and read their records back."""
    folder = new_work_dir(spark, "warc")
    archives = warc.write_archives(table(spark, tables, "pages"), folder, min_revisit_bytes=0)
    return warc.read_archives(spark, folder, archives)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents as eight shards of near equal bytes in the shared folder, and where each one lies there."""
    stored = sharding.write_shards(table(spark, tables, "documents"), new_work_dir(spark, "shards"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return stored.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, by its terms."""
    return lexical_search.search(table(spark, tables, "documents"), table(spark, tables, "benchmark"), top=50)
