"""WARC archives of web pages, with an index of their records.

Each task writes archives of compressed records to the shared folder and
returns one index row for each record: archive, offset, length, URL, payload
digest. Records are read back through the index only: the selected rows are
sorted by place, and neighbouring records come with a single read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.shared_files import new_folder

ARCHIVE_BYTES = 1 << 28
#: One read spans at most so many bytes, and skips at most so many between two records.
READ_BYTES, SKIPPED_BYTES = 1 << 23, 1 << 16
LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, record_type string, archive string, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that names another page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": refers_to is not None and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to is not None and f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, False, ""))
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORD`` from the bytes of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x[1]) if (x := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"The payload of record {fields['WARC-Record-ID']} differs from its digest")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(re.search(rb"\r\nContent-Length: (\d+)", http)[1]),
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    system, path = fs.FileSystem.from_uri(folder)
    names = [field.split(" ")[0] for field in INDEX.split(", ")]
    file, archive = None, ""
    for batch in batches:
        rows = []
        for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
            if file is None or file.tell() >= ARCHIVE_BYTES:
                if file is not None:
                    file.close()
                archive = f"{uuid.uuid4().hex}.warc.gz"
                file = system.open_output_stream(f"{path}/{archive}", compression=None)
            payload, refers_to = (html.as_py() or "").encode(), refers_to.as_py()
            packed = gzip.compress(warc_record(page_id.as_py(), url.as_py(), payload, refers_to, date), mtime=0)
            kind = "response" if refers_to is None else "revisit"
            digest = hashlib.sha1(payload).hexdigest()
            rows.append((page_id.as_py(), url.as_py(), digest, kind, f"{folder}/{archive}", file.tell(), len(packed)))
            file.write(packed)
        if rows:
            kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
    if file is not None:
        file.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id, url, html``) and return the index of all records.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id holds the payload and the others are revisits of it. Null html
    counts as empty. Pages with a null id are always written in full, without
    an id to refer to. ``folder`` is the URI of a new folder that all
    executors share; the index is kept there as well.
    """
    sized = pages.select("page_id", "url", "html", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    shared = (
        sized.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = (
        sized.join(shared, ["digest", "size"], "left")
        .select("page_id", "url", "html", refers_to.alias("refers_to"))
        .mapInArrow(partial(_write, folder=folder, date=date), INDEX)
    )
    written.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema([(field.split(" ")[0], kind) for field, kind in zip(RECORD.split(", "), kinds, strict=True)])
    rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns), strict=True))
    for archive, places in groupby(rows, key=lambda row: row[0]):
        system, path = fs.FileSystem.from_uri(archive)
        with system.open_input_file(path) as file:
            for run in neighbours((offset, length) for _, offset, length in places):
                begin = run[0][0]
                file.seek(begin)
                data = file.read(sum(run[-1]) - begin)
                records = (gzip.decompress(data[at - begin : at - begin + length]) for at, length in run)
                yield pa.RecordBatch.from_pylist([parse_record(x) for x in records], schema)


def neighbours(places: Iterator[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted places (offset, length), in groups that are worth a single read."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and (offset - sum(run[-1]) > SKIPPED_BYTES or offset + length - run[0][0] > READ_BYTES):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def read_records(index: DataFrame) -> DataFrame:
    """The records of the selected index rows, parsed, with payloads checked against their digests."""
    places = index.select("archive", "offset", "length")
    return places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(_read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the table ``pages`` and describe each record as read back from the archives."""
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_folder(spark, "archives"))
    return read_records(index).drop("url", "payload")
