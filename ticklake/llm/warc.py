"""Web pages as WARC archives with an index, and reads of selected records by byte range.

Each task writes one archive of gzip members, a member for every record, and
reports where each record lies. That index is a table; it names only archives
of tasks that ended well, so what a lost task left behind is never read. A
reader sorts the selected records by position, joins neighbouring byte ranges
and fetches each joined range once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import saved, table
from ticklake.session import fresh_subdir

INDEX = "file string, offset long, length long, url string, payload_digest string, record_type string"
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "payload binary"
)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GAP_BYTES = 64 << 10
RANGE_BYTES = 8 << 20


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, sha1, is_revisit, refers_to``: which pages repeat another one's payload.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is a response and the others revisit it. Repeated rows
    with that id are all responses, and so are equal pages none of which has
    an id.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    same = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1")
    last = same.agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(last, "sha1", "left").select(
        "page_id",
        "url",
        "payload",
        "sha1",
        (F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last"))).alias("is_revisit"),
        F.col("last").alias("refers_to"),
    )


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit, which has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'none' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def write_archives(marked: DataFrame, folder: str) -> DataFrame:
    """Writes the rows of ``mark_revisits`` as archives in ``folder`` and returns their stored index.

    ``folder`` is a path or URI that every executor can write to.
    """
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        name, offset, out = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    page_id, url, payload, sha1, is_revisit, refers_to = row
                    data = record(page_id, url, payload, sha1, refers_to if is_revisit else None, date)
                    packed = gzip.compress(data, 6, mtime=0)
                    out = out or files.open_output_stream(name, compression=None)
                    out.write(packed)
                    kind = "revisit" if is_revisit else "response"
                    index.append((name, offset, len(packed), url, sha1, kind))
                    offset += len(packed)
                if index:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*index, strict=True), INDEX_TYPES, strict=True)],
                        names=[c.split()[0] for c in INDEX.split(", ")],
                    )
        finally:
            if out:
                out.close()

    return saved(marked.mapInArrow(write, INDEX), "warc-index")


INDEX_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]


def joined_ranges(records: Iterable[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted ``(offset, length)`` pairs in groups that lie close enough to be read at once."""
    group: list[tuple[int, int]] = []
    for offset, length in records:
        if group and (
            offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > RANGE_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def parse(data: bytes) -> tuple:
    """The fields of ``RECORD`` of one record; the payload of a response is checked against its digest."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(v) if (v := fields.get(name, ":none>")[:-1].rpartition(":")[2]) != "none" else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    url = fields.get("WARC-Target-URI")
    return page("WARC-Record-ID"), url, fields["WARC-Type"], page("WARC-Refers-To"), digest, size, payload


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point to, read from the archives in ``folder``.

    A revisit has no payload of its own; its size and digest are those of the
    page it revisits.
    """
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            by_file: dict[str, list[tuple[int, int]]] = {}
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_file.setdefault(name, []).append((offset, length))
            for name, places in by_file.items():
                with files.open_input_file(name) as archive:
                    for group in joined_ranges(places):
                        first = group[0][0]
                        data = archive.read_at(sum(group[-1]) - first, first)
                        found = [parse(zlib.decompress(data[o - first : o - first + n], 31)) for o, n in group]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=names
                        )

    # A given number of tasks: Spark would merge them by the size of the index, not of the archives.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("file", "offset", "length").repartition(tasks, "file").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page written to WARC archives and read back from them.

    A null page text is an empty payload. Repeated rows give repeated records;
    an empty table gives none.
    """
    folder = fresh_subdir(spark, "warc")
    index = write_archives(mark_revisits(table(spark, root, "pages")), folder)
    return read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
