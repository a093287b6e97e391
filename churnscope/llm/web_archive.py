"""Web archives with a two-level index from addresses to stored records.

Pages are written as WARC records, each a gzip member of its own, so that one
record can be read without the rest of its file. Captures are indexed by the
address with its host reversed, which keeps a site's pages together. Sorted
captures are stored in compressed blocks (first level); a sparse directory
holds where each block starts and its last key (second level). A look-up
searches the directory by bisection, reads the blocks that can hold the key,
and then only the byte ranges of the wanted records.

Files are written through ``pyarrow.fs``, which reaches the shared folder on
local disks, HDFS and object stores. A task that runs again writes new files;
only files named by the stored manifest belong to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import corpus

#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED_BYTES = 0
#: Captures in one block of the index.
BLOCK_CAPTURES = 1000
#: Ranges of a file that are at most so many bytes apart are read together, up to a size.
RANGE_GAP, RANGE_BYTES = 1 << 16, 1 << 24

RECORD_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES = "key string, page_id long, path string, at long, size long"
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    """Rows of the named and typed columns, with exact integers also beside NULLs."""
    names, types = zip(*(column.split() for column in columns.split(", ")), strict=True)
    values = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(v, _ARROW[t]) for v, t in zip(values, types, strict=True)], names)


def sort_key(url: str | None) -> str:
    """An address with its host reversed: ``http://a.b.org:8080/x`` becomes ``org,b,a:8080)/x``; usual ports are left out."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        if parts.port not in (None, {"http": 80, "https": 443}.get(parts.scheme)):
            host += f":{parts.port}"
    except ValueError:
        return url
    return f"{host}){parts.path}{'?' + parts.query if parts.query else ''}"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: the response itself, or a reference to an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": RECORD_DATE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """(page_id, url, bytes, digest, type, refers_to, payload); length and digest of a response are measured."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda x: int(x[10:-1]) if len(x) > 11 else None
    page, url = number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "revisit":
        length = int(http.rpartition(b": ")[2])
        return page, url, length, fields["WARC-Payload-Digest"][5:], "revisit", number(fields["WARC-Refers-To"]), None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page, url, len(payload), digest, "response", None, payload


def arrow_address(path: str) -> str:
    """An address as ``pyarrow.fs`` knows it; Spark names S3 after its connectors."""
    scheme, separator, rest = path.partition("://")
    return f"s3://{rest}" if separator and scheme in ("s3a", "s3n") else path


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path within it."""
    return fs.FileSystem.from_uri(arrow_address(path))


def _new_file(folder: str, suffix: str):
    """An output stream to a new file in ``folder``, and the file's address."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, inner = _located(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None), path


def _read_range(path: str, at: int, size: int) -> bytes:
    system, inner = _located(path)
    with system.open_input_file(inner) as file:
        return file.read_at(size, at)


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html) and returns the stored captures.

    Of rows with equal payloads that with the smallest page_id is stored in
    full and the others refer to it. A NULL ``html`` is an empty payload, and
    a NULL ``url`` has an empty key. Rows that repeat both id and payload are
    all stored in full when theirs is the smallest id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    firsts = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("sha")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    placed = rows.join(firsts, "sha", "left").select("page_id", "url", "payload", refers.alias("refers_to"))
    archive = f"{folder}/archive"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, at = None, "", 0
        for batch in batches:
            if out is None:
                out, path = _new_file(archive, ".warc.gz")
            found = []
            for row in zip(*batch.columns, strict=True):
                page, url, payload, first = (value.as_py() for value in row)
                member = gzip.compress(record(page, url, payload, first), 6, mtime=0)
                out.write(member)
                found.append((sort_key(url), page, path, at, len(member)))
                at += len(member)
            yield _batch(found, _CAPTURES)
        if out is not None:
            out.close()

    return corpus.store(placed.mapInArrow(write, _CAPTURES), folder, "captures")


def build_index(captures: DataFrame, folder: str) -> list[dict]:
    """Writes sorted index files and returns one entry per file: its first and last key and where its directory is.

    There are as many files as shuffle partitions, whatever the number of
    captures; each file's block directory is stored beside it.
    """
    index = f"{folder}/index"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, path, at, directory, lines, first, last = None, "", 0, [], [], None, ""

        def flush() -> None:
            nonlocal at, lines
            block = gzip.compress("\n".join(lines).encode("utf-8", "surrogatepass"), mtime=0)
            out.write(block)
            directory.append((last, at, len(block)))
            at, lines = at + len(block), []

        for batch in batches:
            if out is None:
                out, path = _new_file(index, ".idx.gz")
            for row in zip(*(batch[c] for c in ("key", "path", "at", "size")), strict=True):
                last = row[0]
                first = last if first is None else first
                lines.append(json.dumps([row[0], row[1], int(row[2]), int(row[3])]))
                if len(lines) == BLOCK_CAPTURES:
                    flush()
        if out is not None:
            if lines:
                flush()
            out.close()
            system, inner = _located(path + ".directory")
            with system.open_output_stream(inner, compression=None) as stream:
                stream.write(json.dumps(directory).encode())
            yield pd.DataFrame({"first": [first], "last": [last], "path": [path]})

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_captures = captures.repartitionByRange(parts, "key", "path", "at").sortWithinPartitions("key", "path", "at")
    files = corpus.store(sorted_captures.mapInPandas(write, "first string, last string, path string"), folder, "index-files")
    return in_order([row.asDict() for row in files.collect()])


def in_order(files: list[dict]) -> list[dict]:
    """Index files in the order of their captures.

    A frequent address can end one file and fill the next: of files with the same last key, that with smaller keys
    comes first.
    """
    return sorted(files, key=lambda file: (file["last"], file["first"]))


def find_blocks(keys: Iterator[str], files: list[dict]) -> Iterator[tuple[str, str, int, int]]:
    """(key, path, at, size) of every block that can hold each of the sorted ``keys``."""
    lasts = [f["last"] for f in files]
    opened: tuple[str, list] = ("", [])
    for key in keys:
        for file in files[bisect_left(lasts, key) :]:
            if opened[0] != file["path"]:
                system, inner = _located(file["path"] + ".directory")
                with system.open_input_stream(inner, compression=None) as stream:
                    opened = file["path"], json.loads(stream.read())
            directory = opened[1]
            for last, at, size in directory[bisect_left(directory, key, key=lambda x: x[0]) :]:
                yield key, file["path"], at, size
                if last > key:
                    break
            if file["last"] > key:
                break


def read_records(captures: list[tuple[str, int, int]]) -> Iterator[tuple]:
    """Parsed records of (path, at, size) entries; neighbours in a file are read together."""
    captures = sorted(captures)
    start = 0
    while start < len(captures):
        path, first, size = captures[start]
        stop, end = start + 1, first + size
        while stop < len(captures) and captures[stop][0] == path and captures[stop][1] - end <= RANGE_GAP and end - first < RANGE_BYTES:
            end = captures[stop][1] + captures[stop][2]
            stop += 1
        data = _read_range(path, first, end - first)
        for _, at, size in captures[start:stop]:
            yield parse_record(gzip.decompress(data[at - first : at - first + size]))
        start = stop


def look_up(urls: DataFrame, files: list[dict]) -> DataFrame:
    """The archived records of every address in ``urls`` (url), each once."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": [sort_key(x) for x in batch["url"]]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(find_blocks(batch["key"], files), columns=["key", "path", "at", "size"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, lines = None, []
        for batch in (b.to_pandas() for b in batches):
            for (path, at, size), wanted in batch.groupby(["path", "at", "size"], sort=False)["key"]:
                if block != (path, at):
                    text = gzip.decompress(_read_range(path, int(at), int(size))).decode("utf-8", "surrogatepass")
                    block, lines = (path, at), [json.loads(x) for x in text.split("\n")]
                wanted = set(wanted)
                found = read_records([tuple(x[1:]) for x in lines if x[0] in wanted])
                for part in _chunks(found):
                    yield _batch(part, _RECORDS)

    # A reference to a block is small but stands for megabytes of records, so the number of tasks is given.
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sought = urls.select("url").mapInPandas(keys, "key string").distinct()
    return (
        sought.repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInPandas(blocks, "key string, path string, at long, size long")
        .repartition(tasks, "path", "at")
        .sortWithinPartitions("path", "at", "key")
        .mapInArrow(records, _RECORDS)
    )


def _chunks(found: Iterator[tuple], rows: int = 200) -> Iterator[list[tuple]]:
    part = []
    for x in found:
        part.append(x)
        if len(part) == rows:
            yield part
            part = []
    if part:
        yield part


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all of ``pages`` and returns what the archive holds for every address."""
    pages = corpus.table(spark, data_dir, "pages")
    folder = corpus.run_folder(spark, "archive")
    files = build_index(write_archive(pages, folder), folder)
    return look_up(pages, files).drop("payload", "url")
