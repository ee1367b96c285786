"""WARC archives: write web pages to sharded archive files and read them back.

Pages are sorted by id and cut into shards of similar size by fixed rules, so
the same pages always give the same files. Each task writes its shards' records
to files of bounded compressed size. A file gets its final name when it is
complete, and counts only once the manifest, written last, names it: a task
that runs twice or dies leaves nothing that a reader would see.

The archive folder must be storage that all executors share and that Arrow can
open (a mounted path, ``s3://``, ``hdfs://`` or the like).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.functions.frames import materialize
from salegrain.llm.words import flat_map
from salegrain.session import scratch_path

# Uncompressed payload of a shard, and the compressed size at which a file ends.
SHARD_BYTES = 64 * 1024 * 1024
FILE_BYTES = 16 * 1024 * 1024
# Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "2000-01-01T00:00:00Z"


def _record(kind: str, headers: dict[str, object], block: bytes, date: str) -> bytes:
    """One record as a gzip member of its own, with fresh lengths and digests."""
    lines = {"WARC-Type": kind, "WARC-Date": date, **headers,
             "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
             "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A page in full, or a reference to the page ``response`` that has the same payload."""
    revisit = response is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Target-URI": quote(url, safe="/:?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response", "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{response}>" if revisit else None,
    }
    return _record("revisit" if revisit else "response", headers, http.encode() + (b"" if revisit else payload), date)


def _shards(pages: DataFrame, shard_bytes: int) -> tuple[int, int, list[int]]:
    """First id, width of an id range, and the shard of each range.

    Ranges of equal width are far narrower than a shard. Their exact sizes,
    added up in order, say where a new shard begins.
    """
    low, high, total = pages.agg(F.min("page_id"), F.max("page_id"), F.sum("size")).first()
    if low is None:
        return 0, 1, [0]
    ranges = min(high - low + 1, 256 + 8 * (total // shard_bytes))
    width = -(-(high - low + 1) // ranges)
    sizes = dict(pages.groupBy(F.expr(f"(page_id - {low}) div {width}").alias("r")).agg(F.sum("size")).collect())
    shards, before = [], 0
    for r in range(ranges):
        shards.append(before // shard_bytes)
        before += sizes.get(r) or 0
    return low, width, shards


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, date: str = _DATE) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``folder`` and return the manifest: file, records, bytes.

    Of pages with the same payload of ``min_revisit_bytes`` or more, the one
    with the largest page_id is stored and the others refer to it; rows that
    repeat its id are stored too. A null html is an empty payload. Pages
    without an id come first, each stored in full.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("size"))
    # Only the ids of payloads that occur twice are kept, so most pages meet no match.
    copied = materialize(rows.where((F.col("size") >= min_revisit_bytes) & F.col("page_id").isNotNull())
                         .groupBy("digest").agg(F.max("page_id").alias("response"), F.min("page_id").alias("least"))
                         .where("response > least").select("digest", "response"), "copied-pages")
    low, width, shards = _shards(rows, shard_bytes)
    bin_ = F.coalesce(F.expr(f"cast((page_id - {low}) div {width} as int)"), F.lit(0))
    rows = (rows.join(copied, "digest", "left")
            .withColumn("response", F.when(F.col("page_id") != F.col("response"), F.col("response")))
            .withColumn("shard", F.element_at(F.lit(shards), bin_ + 1))
            .repartition(shards[-1] + 1, "shard").sortWithinPartitions("shard", F.col("page_id").asc_nulls_first(), "url", "digest")
            .select("shard", "page_id", "url", "payload", "response"))

    def write(records: Iterable[tuple]) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, shard, number = None, None, 0
        for at, page_id, url, body, response in records:
            if out and (at != shard or out.size >= file_bytes):
                yield out.close()
                number, out = (number + 1 if at == shard else 0), None
            if not out:
                number = number if at == shard else 0
                shard, out = at, _ArchiveFile(store, root, f"pages-{at:06d}-{number:04d}.warc.gz", date)
            out.add(_page_record(page_id, url, body, response, date))
        if out:
            yield out.close()

    manifest = flat_map(rows, write, "file string, records bigint, bytes bigint", 1)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


class _ArchiveFile:
    """An archive file that gets its name when it is complete."""

    def __init__(self, store: fs.FileSystem, root: str, name: str, date: str):
        self.store, self.root, self.name = store, root, name
        self.draft = f"{root}/.{name}.{uuid.uuid4().hex}"
        self.stream, self.size, self.records = store.open_output_stream(self.draft, compression=None), 0, 0
        self._write(_record("warcinfo", {"WARC-Record-ID": f"<urn:file:{name}>", "WARC-Filename": name,
                                         "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n", date))

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def add(self, record: bytes) -> None:
        self._write(record)
        self.records += 1

    def close(self) -> tuple[str, int, int]:
        self.stream.close()
        self.store.move(self.draft, f"{self.root}/{self.name}")
        return self.name, self.records, self.size


def _parsed(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        yield headers, block


def _page_number(record_id: str | None) -> int | None:
    value = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value.lstrip("-").isdigit() else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of all files in the manifest of ``folder``.

    page_id, url, payload (null for a revisit), payload_bytes, payload_digest
    (hexadecimal SHA-1), record_type and refers_to (page_id of the stored
    copy). A payload that doesn't fit its digest is an error.
    """
    def read(names: Iterable[tuple]) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(folder)
        for (name,) in names:
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, \
                    gzip.GzipFile(fileobj=io.BufferedReader(raw)) as stream:
                for headers, block in _parsed(stream):
                    if headers["warc-type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b":")[2])
                    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                    full = headers["warc-type"] == "response"
                    if full and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"damaged payload of {headers['warc-record-id']} in {name}")
                    yield (_page_number(headers["warc-record-id"]), headers.get("warc-target-uri"),
                           payload if full else None, size, digest, headers["warc-type"],
                           _page_number(headers.get("warc-refers-to")))

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    # A name is small but its file isn't: one task each.
    return flat_map(files.repartition(max(1, files.count())), read,
                    "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
                    "record_type string, refers_to bigint", 64)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new archives and list what the archives hold."""
    target = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archives(spark, target).drop("payload")
