"""WARC archives of web pages: one gzip member per record, written and read back sequentially.

A page is a ``response`` record holding an HTTP response, or a ``revisit``
record that names an earlier capture with the same payload instead of repeating
it.  Every record carries the SHA-1 of its block and of the full payload.  The
ids of pages stand in header fields of their own, as record ids must be unique
even where page ids are missing or repeated.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.llm.common import arrow_schema, file_system, put_file, text_slices

#: Bytes taken from the archive, and inflated, at a time.
CHUNK = 1 << 16
#: Names the record ids of archives are derived from.
RECORDS = uuid.uuid5(uuid.NAMESPACE_URL, "salesplan/page-archives")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """What the block carries after its own HTTP header, if it has one."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(b"\r\n\r\n")[2]
        return self.block


def one_line(value: str | None) -> str:
    return "".join(c for c in value or "" if c.isprintable())


def record_bytes(record_id: str, date: str, page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None = None, refers_to_url: str | None = None) -> bytes:
    """One record as a gzip member of its own; with ``refers_to`` it revisits that page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(RECORDS, record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": one_line(url),
        "WARC-Refers-To-Target-URI": None if refers_to is None else one_line(refers_to_url),
        "WARC-Refers-To-Date": None if refers_to is None else date,
        "Page-ID": None if page_id is None else str(page_id),
        "Refers-To-Page-ID": None if refers_to is None else str(refers_to),
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def read_records(read: Callable[[int], bytes]) -> Iterator[Record]:
    """Records of an archive in order, inflating a chunk at a time.

    ``read(n)`` returns up to n further bytes, none at the end.  Only one
    record is held.  Raises ValueError where a member is cut short, a length
    doesn't frame its record, or a digest differs from the bytes read.
    """
    rest = read(CHUNK)
    while rest:
        inflate, data, size = zlib.decompressobj(wbits=31), bytearray(), None
        head: dict[str, str] = {}
        while not inflate.eof:
            more = inflate.decompress(rest, CHUNK)
            data += more
            rest = inflate.unused_data if inflate.eof else inflate.unconsumed_tail or read(CHUNK)
            if not (more or rest or inflate.eof):
                raise ValueError("the archive ends inside a record")
            if size is None and (end := data.find(b"\r\n\r\n")) >= 0:
                version, *lines = data[:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"not a WARC record: {version[:40]!r}")
                head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                del data[:end + 4]
                size = int(head["content-length"])
            if size is not None and len(data) > size + 4:
                raise ValueError("a record is longer than its Content-Length")
        if size is None or len(data) != size + 4 or data[size:] != b"\r\n\r\n":
            raise ValueError("a record's Content-Length doesn't match its block")
        record = Record(head, bytes(data[:size]))
        digests = [("warc-block-digest", record.block)]
        if head.get("warc-type") == "response":
            digests.append(("warc-payload-digest", record.payload()))
        for name, content in digests:
            if name in head and head[name] != f"sha1:{sha1_base32(content)}":
                raise ValueError(f"{name} of {head.get('warc-record-id')} doesn't match")
        yield record
        rest = rest or read(CHUNK)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, captured_at: datetime | None = None) -> list[int]:
    """Write every page to ``folder``, an archive per partition; returns the archives' numbers.

    ``pages`` has ``page_id``, ``url`` and ``html`` (a missing one is an empty
    payload).  Of the pages with one payload of at least ``min_revisit_bytes``,
    the one with the largest ``page_id`` keeps it and the others revisit that
    one.  A page without an id can't be referred to; rows that repeat the
    largest id all keep their payload.  Payload copies are found on digests
    alone, summed up before they are shuffled.  All records are dated
    ``captured_at``, by default the time of the call.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    copies = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max(F.struct("page_id", "url")).alias("kept"), F.count("*").alias("n")).where("n > 1")
              .select("digest", F.col("kept.page_id").alias("kept"), F.col("kept.url").alias("kept_url")))
    rows = rows.join(copies, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"),
        "kept_url")

    def write(batches):
        task = TaskContext.get()
        fs, path = file_system(folder)

        def records(out):
            number = 0
            for part in text_slices(batches, "html"):
                for page_id, url, html, refers_to, kept_url in zip(*(c.to_pylist() for c in part.columns)):
                    payload = html.encode()
                    out.write(record_bytes(f"{folder} {task.partitionId()} {number}", date, page_id, url, payload,
                                           sha1_base32(payload), refers_to, kept_url))
                    number += 1

        put_file(fs, f"{path}/{task.partitionId()}.warc.gz", task.taskAttemptId(), records)
        yield pa.RecordBatch.from_arrays([pa.array([task.partitionId()])], names=["archive"])

    return sorted(r[0] for r in rows.mapInArrow(write, "archive long").collect())


def read_archives(spark: SparkSession, folder: str, archives: list[int]) -> DataFrame:
    """One row per record of the numbered archives, a task for each archive."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

    def page(value: str | None) -> int | None:
        return int(value) if value else None

    def read(batches):
        fs, path = file_system(folder)
        for batch in batches:
            for archive in (archives[i] for i in batch.column(0).to_pylist()):
                rows = []
                with fs.open_input_stream(f"{path}/{archive}.warc.gz", compression=None) as source:
                    for r in read_records(source.read):
                        http = r.block.partition(b"\r\n\r\n")[0].decode().lower()
                        rows.append((page(r.headers.get("page-id")), int(http.rpartition("content-length:")[2]),
                                     r.headers["warc-payload-digest"].removeprefix("sha1:"), r.headers["warc-type"],
                                     page(r.headers.get("refers-to-page-id")), r.headers["warc-target-uri"]))
                if rows:
                    target = arrow_schema(schema)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), target.types)],
                                                     schema=target)

    numbers = spark.range(0, len(archives), 1, max(1, len(archives)))
    return numbers.mapInArrow(read, schema)
