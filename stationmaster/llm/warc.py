"""Web archives (WARC 1.1) of page tables, the same files whenever and wherever they are written.

1. Of pages with equal payloads the one with the largest key is stored; the others become `revisit` records,
   which name it and hold no payload.  Small payloads are all stored.
2. Every page becomes one record with new headers and digests, compressed by itself.
3. Records are ordered by key.  A new file begins whenever the compressed sizes add up to `file_mb` more, so
   the files depend on the pages alone and not on how Spark deals them out.
4. A task writes a file under a temporary name and renames it when it is whole.  The archive is there once the
   table `manifest` beside the files is; it lists each file with its records and bytes.  A task that runs again
   writes the same files again, and files that the manifest doesn't list don't count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmaster.llm.text import whole
from stationmaster.operators.ordering import positions
from stationmaster.operators.relational import split_join
from stationmaster.session import ensure_checkpoint_dir

MANIFEST = "manifest"
#: Tables of up to so many revisits are sent to every task; larger ones are joined by a shuffle.
SENT_REVISITS = 500_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _id(key: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {digest}')}>"


def _packed(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own; headers without a value are left out."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)  # no file name and no time in the member's header
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


def page_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """The compressed record of a page: a response, or a revisit of the page with the key `refers_to`."""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else "about:blank"
    return _packed({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _id(key, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Profile": _PROFILE if refers_to is not None else None,
        "WARC-Refers-To": _id(refers_to, digest) if refers_to is not None else None,
        "Page-Key": key,
        "Refers-To-Page-Key": refers_to,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
    }, block)


def _revisits(pages: DataFrame, least: int) -> DataFrame:
    """`_key`, `_sha1` and `_to` of the pages whose payload is stored with another page."""
    known = pages.where(F.octet_length("_html") >= least).select("_key", F.sha1("_html").alias("_sha1")).checkpoint()
    groups = known.groupBy("_sha1").agg(F.max("_key").alias("_to"), F.count(F.lit(1)).alias("_n"))
    groups = groups.where("_n > 1 and _to is not null").select("_sha1", "_to").checkpoint()
    return split_join(known, groups, "_sha1").where("not _key <=> _to").select("_key", "_sha1", "_to").distinct().checkpoint()


def write_warc(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
    file_mb: float = 1024, least_shared: int = 1000, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row below `path`, a folder that does not exist yet.

    NULL pages have an empty payload.  Only payloads of `least_shared` bytes or more are shared.  Pages
    without a URL stand under about:blank.  Rows that repeat a key are all written, into one file.  Rows
    without a key come first; others never refer to them.  All records bear the same `date`.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), whole(html).cast("binary").alias("_html"))
    revisits = _revisits(rows, least_shared)
    if revisits.count() <= SENT_REVISITS:
        revisits = F.broadcast(revisits)
    same = F.expr("p._key <=> r._key and sha1(p._html) = r._sha1")

    @F.arrow_udf("binary")
    def record(keys: pa.Array, urls: pa.Array, payloads: pa.Array, to: pa.Array) -> pa.Array:
        columns = (keys.to_pylist(), urls.to_pylist(), (x.as_py() for x in payloads), to.to_pylist())
        return pa.array([page_record(k, u, p, t, date) for k, u, p, t in zip(*columns, strict=True)], pa.binary())

    joined = rows.alias("p").join(revisits.alias("r"), same, "left").select("p._key", "_url", "_html", "_to")
    packed = joined.select("_key", record(F.col("_key").cast("string"), "_url", "_html", F.col("_to").cast("string")).alias("_record"))
    # The place of a record depends on the sizes of all before it.  They are compressed once to be measured and
    # once to be written, since keeping them would take as much disk as the archive.
    sizes = packed.groupBy("_key").agg(F.sum(F.octet_length("_record")).alias("_size"))
    placed = positions(sizes, [F.col("_key").asc_nulls_first()], running=["_size"])
    number = F.floor((F.col("_cum__size") - F.col("_size")) / int(file_mb * (1 << 20)))
    # One row per file.
    firsts = placed.where("_key is not null").groupBy(number.alias("file")).agg(F.min("_key").alias("first")).orderBy("file").collect()
    bounds = spark.sparkContext.broadcast(np.array([r["first"] for r in firsts[1:]]))

    @F.arrow_udf("bigint")
    def file_of(keys: pa.Array) -> pa.Array:
        at = np.searchsorted(bounds.value, keys.drop_null().to_numpy(zero_copy_only=False), side="right") if len(bounds.value) else 0
        out = np.zeros(len(keys), dtype=np.int64)
        out[keys.is_valid().to_numpy(zero_copy_only=False)] = at
        return pa.array(out)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        current = out = None
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if number != current:
                    if out is not None:
                        yield out.close()
                    current, out = number, _File(store, folder, f"pages-{number:06d}.warc.gz", date)
                out.add(data.as_py())
        if out is not None:
            yield out.close()

    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder)
    dealt = packed.select(file_of("_key").alias("_file"), "_key", "_record").repartition("_file")
    dealt = dealt.sortWithinPartitions("_file", F.col("_key").asc_nulls_first(), "_record").select("_file", "_record")
    dealt.mapInArrow(write, "file string, records bigint, bytes bigint").write.parquet(f"{path}/{MANIFEST}")


class _File:
    """An archive file that gets its name when it is closed."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str, date: str) -> None:
        self._store, self._folder, self._name = store, folder, name
        self._draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self._out = store.open_output_stream(self._draft, compression=None)
        self._records = self._bytes = 0
        about = b"software: stationmaster\r\nformat: WARC File Format 1.1\r\n"
        head = {"WARC-Type": "warcinfo", "WARC-Record-ID": _id(name, _digest(about)), "WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}
        self._out.write(_packed(head, about))

    def add(self, record: bytes) -> None:
        self._out.write(record)
        self._records += 1
        self._bytes += len(record)

    def close(self) -> pa.RecordBatch:
        self._out.close()
        self._store.move(self._draft, f"{self._folder}/{self._name}")
        return pa.RecordBatch.from_pydict({"file": [self._name], "records": [self._records], "bytes": [self._bytes]})


def records(stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut off")
        yield headers, block


def _page(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    stored = headers["WARC-Type"] == "response"
    if _digest(block) != headers["WARC-Block-Digest"] or stored and _digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(f"record {headers['WARC-Record-ID']} doesn't match its digests")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    return {
        "key": headers.get("Page-Key"), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
        "payload_bytes": size, "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex(),
        "refers_to": headers.get("Refers-To-Page-Key"), "html": payload.decode() if stored else None,
    }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record of the archive below `path`, keys as text; `html` is NULL for revisits.

    All digests are checked.  Files are read as streams, each by one task.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        for name in (name for x in batches for name in x["file"]):
            found, size = [], 0
            with store.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for headers, block in records(stream):
                    if headers["WARC-Type"] != "warcinfo":
                        found.append(_page(headers, block))
                        size += len(block)
                    if size >= 4 << 20 or len(found) >= 1000:
                        yield pd.DataFrame(found)
                        found, size = [], 0
            if found:
                yield pd.DataFrame(found)

    schema = "key string, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to string, html string"
    files = spark.read.parquet(f"{path}/{MANIFEST}").select("file")
    return files.coalesce(1).repartition(max(1, files.count())).mapInPandas(read, schema)
