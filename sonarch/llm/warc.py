"""Deterministic sharded WARC archives.

Pages are dealt to shards by ranges of page_id, cut so that each shard holds
about the same number of payload bytes, and written in order of page_id.  A
file is closed once its compressed size reaches a limit.  Headers, digests and
record ids are made anew from the data alone, so the same pages always give the
same files, whichever executors wrote them.

A task writes under a temporary name; only the attempts that Spark accepted
appear in the staged list, and only these files get their final names.  A file
left behind by a lost executor keeps its temporary name and is never read.

Of pages with equal payloads the one with the smallest page_id holds it and the
others refer to it.  A null html is an empty payload and a null url leaves out
the target; extra columns are ignored, and no pages give no files.  Pages with a
null page_id are named by a digest of their url and payload, come in shards of
their own and always hold their payloads.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.session import work_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"


def _storage(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a folder: a local path or a URI."""
    return pa.fs.FileSystem.from_uri(folder) if re.match(r"\w+:/", folder) else (pa.fs.LocalFileSystem(), folder)


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, repeat: int = 0) -> bytes:
    """One compressed record; a revisit keeps the HTTP headers but not the payload.

    ``repeat`` tells equal pages without an id apart.
    """
    name = f"page:{page_id}" if page_id is not None else f"sha1:{_sha1(repr(url).encode('utf-8', 'replace') + payload)}:{repeat}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:{name}>", f"WARC-Date: {_DATE}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{_sha1(payload)}", f"WARC-Block-Digest: sha1:{_sha1(block)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def shard_bounds(pages: DataFrame, shard_bytes: int) -> list[int]:
    """First page_id of every shard but the first.

    The ids' range is cut into equal cells, several for each shard to come; a cell that holds more than a shard is cut again.
    """
    sizes = pages.select("page_id", (F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("size"))
    low, high, total = sizes.agg(F.min("page_id"), F.max("page_id"), F.sum("size")).first()
    if low is None:
        return []
    open_, cells = [(low, high, total)], []
    while open_:
        low, high, total = open_.pop()
        width = max(1, -(-(high - low + 1) // (8 * (1 + total // shard_bytes))))
        found = (sizes.where(F.col("page_id").between(low, high)).groupBy(F.floor((F.col("page_id") - low) / width).alias("cell"))
                 .agg(F.sum("size"), F.min("page_id"), F.max("page_id")).collect())
        for _, size, first, last in found:
            (open_ if size > shard_bytes and first < last else cells).append((first, last, size))
    bounds, size = [], 0
    for first, _, more in sorted(cells):
        if size and size + more > shard_bytes:
            bounds.append(first)
            size = 0
        size += more
    return bounds


def shard_of(bounds: list[int]):
    """A function from page_id columns to shards, by binary search in the sorted bounds; only the ids go to Python."""
    firsts = np.array(bounds, dtype=np.int64)

    @F.pandas_udf("int")
    def find(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, ids.to_numpy(), side="right"))

    return find


def _references(pages: DataFrame, least_bytes: int, salts: int = 16) -> DataFrame:
    """page_id and refers_to of every page whose payload a page with a smaller id holds."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            payloads = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([hashlib.sha1(p).digest() for p in payloads], pa.binary()),
                                              pa.array([len(p) for p in payloads], pa.int64())], ["page_id", "digest", "size"])

    digests = pages.select("page_id", "html").mapInArrow(digest, "page_id long, digest binary, size long").where(F.col("size") >= least_bytes).checkpoint()
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    firsts = firsts.drop("last").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (digests.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(salts))).join(firsts, ["digest", "salt"])
            .where("page_id > refers_to").select("page_id", "digest", "refers_to"))


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 32 << 20, file_bytes: int = 16 << 20, least_bytes: int = 0) -> DataFrame:
    """Write all pages below ``folder`` and return the manifest: file, records, size, first and last page_id, sha256.

    Payloads of fewer than ``least_bytes`` are stored each time they occur.
    """
    work_dir(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    named, unnamed = pages.where("page_id is not null"), pages.where("page_id is null")
    bounds = shard_bounds(named, shard_bytes)
    shard = shard_of(bounds)(F.coalesce("page_id", F.lit(0)))
    more = -(-(unnamed.agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 500)).first()[0] or 0) // shard_bytes)
    if more:
        own = F.pmod(F.xxhash64("url", F.coalesce("html", F.lit(""))), F.lit(more)).cast("int")
        shard = F.when(F.col("page_id").isNull(), own + len(bounds) + 1).otherwise(shard)
    # a page's reference comes just before the page itself
    told = _references(named, least_bytes).select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to", "digest")
    rows = (pages.withColumn("refers_to", F.lit(None).cast("long")).withColumn("digest", F.lit(None).cast("binary")).unionByName(told)
            .withColumn("shard", shard).repartition(len(bounds) + 1 + more, "shard").sortWithinPartitions("shard", "page_id", F.col("refers_to").isNull(), "url", "html"))
    names = ["file", "staged", "records", "size", "first_id", "last_id", "sha256"]
    kinds = [pa.string(), pa.string(), *[pa.int64()] * 4, pa.string()]
    shape = "file string, staged string, records long, size long, first_id long, last_id long, sha256 string"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)
        attempt = TaskContext.get().taskAttemptId()
        out, about, check, at, serial, told, last, repeat = None, [], None, None, 0, {}, None, 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip((*about, check.hexdigest()), kinds)], names)

        for b in batches:
            for page_id, url, html, refers_to, digest, shard in zip(*(c.to_pylist() for c in b.columns)):
                if refers_to is not None:
                    told[digest] = (page_id, refers_to)
                    continue
                payload = (html or "").encode()
                _, known = told.get(hashlib.sha1(payload).digest(), (None, None))
                if page_id is None:
                    told, known = {}, None
                    repeat = repeat + 1 if last == (url, payload) else 0
                    last = url, payload
                elif told and max(told.values())[0] < page_id:
                    told, known = {}, None
                if out is not None and (shard != at or about[3] >= file_bytes):
                    yield close()
                    out, serial = None, serial + 1 if shard == at else 0
                if out is None:
                    at, name = shard, f"pages-{shard:06d}-{serial:04d}.warc.gz"
                    about, check = [name, f"_{attempt}-{name}", 0, 0, page_id, page_id], hashlib.sha256()
                    out = store.open_output_stream(f"{root}/{about[1]}", compression=None)
                record = page_record(page_id, url, payload, known, repeat)
                out.write(record)
                check.update(record)
                about[2:4], about[5] = [about[2] + 1, about[3] + len(record)], page_id
        if out is not None:
            yield close()

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)
        for b in batches:
            for name, staged in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if store.get_file_info(f"{root}/{staged}").type != pa.fs.FileType.NotFound:  # else an earlier attempt did it
                    store.move(f"{root}/{staged}", f"{root}/{name}")
            yield b

    store, root = _storage(folder)
    store.create_dir(root, recursive=True)
    staged = rows.select("page_id", "url", "html", "refers_to", "digest", "shard").mapInArrow(write, shape).checkpoint()
    staged.mapInArrow(commit, shape).drop("staged").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """WARC headers, HTTP headers and payload of each record of a file."""
    at = 0
    while at < len(data):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof and at < len(data):
            part = data[at : at + (1 << 16)]
            parts.append(unpack.decompress(part))
            at += len(part) - len(unpack.unused_data)
        record = b"".join(parts)
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[: int(fields["Content-Length"])]
        if fields["WARC-Block-Digest"] != f"sha1:{_sha1(block)}":
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        yield fields, http, payload


def read_archives(spark: SparkSession, folder: str, with_html: bool = False, most_tasks: int = 50_000) -> DataFrame:
    """One row per record of the files in the manifest; ``with_html`` adds the payloads that are stored.

    Files are dealt to as many tasks as there are files, or to ``most_tasks`` with several files each.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
        page = lambda uri: int(uri[10:-1]) if uri and uri.startswith("<urn:page:") else None
        for b in batches:
            for name in b.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                    rows = [(page(f["WARC-Record-ID"]), f.get("WARC-Target-URI"), int(re.search(rb"Content-Length: (\d+)", http)[1]),
                             f["WARC-Payload-Digest"][5:], f["WARC-Type"], page(f.get("WARC-Refers-To")),
                             payload.decode() if with_html and f["WARC-Type"] == "response" else None) for f, http, payload in parse_records(file.read())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # a stated number, since the names are so small that Spark would merge them into one task
    tasks = max(1, min(files.count(), most_tasks))
    out = files.repartition(tasks, "file").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
    return out if with_html else out.drop("html")
