"""Write pages as WARC archives: sharded, deterministic, safe to repeat.

Pages are sorted by id and cut into shards of about equal payload; the cuts depend only on ids and
sizes, so the same pages always give the same files.  Within a shard, files roll over by compressed
size.  Headers and digests are made anew for every record.  Of equal payloads one page holds the
content and the others refer to it.  A file is written under a temporary name and then renamed;
what belongs to an archive is what its manifest lists, and the manifest appears last, as a whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.text import utf8
from stratus.session import new_run_dir, reliable_checkpoint
from stratus.sources.files import read_table

MANIFEST = "file string, shard int, records long, bytes long, sha1 string"


def open_storage(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path of a folder that driver and executors share."""
    if location.startswith("file:"):
        location = "/" + location[len("file:"):].lstrip("/")
    return arrow_fs.FileSystem.from_uri(location)


def sha1_label(hexadecimal: str) -> str:
    """A SHA-1 digest the way WARC headers write it."""
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record(page_id: str, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None,
           date: str) -> bytes:
    """One compressed record; a page that refers to another is a ``revisit`` without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": sha1_label(digest),
        "WARC-Block-Digest": sha1_label(hashlib.sha1(block).hexdigest()),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


@dataclass
class _File:
    """An archive file being written under a temporary name."""

    storage: arrow_fs.FileSystem
    path: str
    shard: int

    def __post_init__(self):
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
        self.stream = self.storage.open_output_stream(self.temporary, compression=None)
        self.digest, self.records, self.bytes = hashlib.sha1(), 0, 0

    def add(self, data: bytes) -> None:
        self.stream.write(data)
        self.digest.update(data)
        self.records += 1
        self.bytes += len(data)

    def publish(self) -> tuple:
        """Give the file its name.  A repeated task finds its own file there and replaces it by an equal one."""
        self.stream.close()
        self.storage.move(self.temporary, self.path)
        return self.path.rsplit("/", 1)[1], self.shard, self.records, self.bytes, self.digest.hexdigest()


def shard_starts(sizes: DataFrame, shard_bytes: int) -> list:
    """First keys of all shards but the first, for ``key`` and ``size`` rows cut every ``shard_bytes``.

    One key per shard comes back, whatever the number of rows.
    """
    ordered = reliable_checkpoint(sizes.groupBy("key").agg(F.sum("size").alias("size")).orderBy("key")
                                  .withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("part").agg(F.sum("size").alias("part_size"))
    before = parts.withColumn("before", F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size"))
    after = F.col("before") + F.sum("size").over(Window.partitionBy("part").orderBy("key"))
    cut = F.floor((F.col("after") - F.col("size")) / shard_bytes)
    starts = ordered.join(before, "part").withColumn("after", after) \
        .groupBy(cut.alias("shard")).agg(F.min("key").alias("start")).filter("shard > 0 and start is not null")
    return sorted(row.start for row in starts.select("start").collect())


def revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of each payload that a page with a larger id has too."""
    large = payloads.filter(F.col("size") >= min_bytes).select("page_id", "digest")
    holders = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    return large.join(holders, "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, location: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 1000,
                   shard_bytes: int = 64 << 20, file_bytes: int = 32 << 20) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into the new folder ``location``.

    Returns the manifest: file name, shard, records, bytes and SHA-1 of every file.  ``date`` is
    stamped on all records.  Equal payloads of ``min_revisit_bytes`` or more are stored once, with
    the largest page id.  Null pages have an empty payload; repeated rows are written repeatedly.
    A page without id is a response of its own.
    """
    raw = utf8(F.col("html"))
    payloads = reliable_checkpoint(pages.select("page_id", F.length(raw).alias("size"), F.sha1(raw).alias("digest")))
    starts = np.array(shard_starts(payloads.select(F.col("page_id").alias("key"), "size"), shard_bytes), np.int64)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(), side="right"), dtype="int32")

    storage, folder = open_storage(location)
    storage.create_dir(folder, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, _ = open_storage(location)
        names = [part.split()[0] for part in MANIFEST.split(", ")]
        current, number = None, 0
        noted, refers = None, {}  # a page, and what its payloads refer to by their digests
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.page != noted:
                    noted, refers = row.page, {}
                if row.raw is None:  # a note about a payload of the page that follows
                    refers[row.digest] = row.refers_to
                    continue
                if current and (current.shard != row.shard or current.bytes >= file_bytes):
                    number = number + 1 if current.shard == row.shard else 0
                    done.append(current.publish())
                    current = None
                if current is None:
                    current = _File(target, f"{folder}/pages-{row.shard:06d}-{number:04d}.warc.gz", row.shard)
                payload = bytes(row.raw)
                digest = hashlib.sha1(payload).hexdigest()
                current.add(record(row.page, row.url, payload, len(payload), digest, refers.get(digest), date))
            if done:
                yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.publish()], columns=names)

    # Notes travel with the pages and sort before them, so the page texts are moved only once.
    notes = revisits(payloads, min_revisit_bytes).select("page_id", F.lit(None).cast("string").alias("url"),
                                                         F.lit(None).cast("binary").alias("raw"), "refers_to", "digest")
    rows = pages.select("page_id", "url", raw.alias("raw"), F.lit(None).cast("long").alias("refers_to"),
                        F.lit(None).cast("string").alias("digest")).unionByName(notes) \
        .withColumn("shard", shard_of("page_id"))
    rows.repartitionById(len(starts) + 1, "shard") \
        .sortWithinPartitions("shard", "page_id", F.col("raw").isNotNull(), "url", "raw") \
        .select("shard", F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page"), "url", "raw",
                F.col("refers_to").cast("string").alias("refers_to"), "digest") \
        .mapInPandas(write, MANIFEST).write.parquet(f"{location}/manifest")
    return pages.sparkSession.read.parquet(f"{location}/manifest")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of every record in an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


RECORDS = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"


def read_archives(manifest: DataFrame, location: str, with_payload: bool = True) -> DataFrame:
    """Records of all files that the manifest lists, one file at a time per task.

    Size and digest of a response are measured on its payload and checked against the header; a
    revisit, which has no payload, reports those of the page it refers to.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, folder = open_storage(location)
        names = [part.split()[0] for part in RECORDS.split(", ")]
        page = lambda value: value.removeprefix("<urn:page:").removesuffix(">") or None
        for batch in batches:
            for name in batch.file:
                found, held = [], 0
                with storage.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in parse_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        response = headers["WARC-Type"] == "response"
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        if response and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"{name}: payload of {headers['WARC-Record-ID']} is damaged")
                        found.append((page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, digest, headers["WARC-Type"],
                                      None if response else page(headers["WARC-Refers-To"]), payload if response and with_payload else None))
                        held += len(payload) * with_payload + 200
                        if held > 16 << 20:
                            yield pd.DataFrame(found, columns=names)
                            found, held = [], 0
                yield pd.DataFrame(found, columns=names)

    files = manifest.select("file")
    return files.repartition(max(1, files.count())).mapInPandas(read, RECORDS) \
        .withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    location = new_run_dir(spark, "page-archives")
    manifest = write_archives(read_table(spark, tables_dir, "pages"), location)
    return read_archives(manifest, location, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
