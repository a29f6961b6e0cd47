"""WARC archives: written through Spark, and read back by tasks that each own a range of bytes.

Every record is a gzip member of its own. A reading task looks for gzip's magic bytes in its range, takes those
where a member with a WARC header really starts, and reads each such record to its end, past the range if need
be. Records are found from any byte on, so one large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.llm.common import NO_ID, stored, whole_id
from belated.session import new_work_dir

_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, newest: int | None, date: str) -> bytes:
    """A response, or a revisit without its payload when ``newest`` names another page with the same one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = newest is not None and newest != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if page_id is not None:
        fields.append(("Page-ID", str(page_id)))
    if revisit:
        fields += [("WARC-Profile", _PROFILE), ("Refers-To-Page-ID", str(newest))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, page_id: str = "page_id",
                   url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to WARC files in the new folder ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the largest page id is a
    response and the others refer to it. A null ``html`` is an empty payload; a null page id refers to the
    largest one as well, or is a response where all are null.
    """
    rows = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    digest = F.sha1("payload")
    repeated = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(digest.alias("digest"))
                .agg(F.max("page_id").alias("newest"), F.count("*").alias("copies")).where("copies > 1")
                .drop("copies"))
    joined = rows.withColumn("digest", digest).join(stored(repeated, "repeated-payloads"), "digest", "left").drop("digest")

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, newest = ([None if i == NO_ID else i for i in batch[c].tolist()] for c in ("page_id", "newest"))
            out = []
            for i, u, p, n in zip(ids, batch.url, batch.payload, newest):
                member = _member(_record(i, u, p, n, date))
                # A member ends with its length, low byte first: zero for all but the longest records. The text
                # writer ends each row with that zero byte; longer records get an empty member after them.
                out.append((member if member[-1] == 0 else member + _member(b""))[:-1])
            yield pd.DataFrame({"value": out})

    (joined.withColumns({c: whole_id(c) for c in ("page_id", "newest")}).mapInPandas(members, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\x00").text(path))


def _open(path: str):
    from pyarrow import fs

    if path.startswith(("s3a:", "s3n:")):
        path = "s3" + path[3:]  # the names of one store in Spark and in pyarrow
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def _member_at(file, at: int) -> tuple[bytes, int] | None:
    """The record that starts at byte ``at`` and the byte after it; None if no WARC record starts there."""
    unpack, parts, start, checked = zlib.decompressobj(31), [], at, b""
    while not unpack.eof:
        chunk = file.read_at(4096 if at == start else _CHUNK, at)
        if not chunk:
            return None
        at += len(chunk)
        try:
            parts.append(unpack.decompress(chunk))
        except zlib.error:
            return None
        if len(checked) < 5:
            checked = (checked + parts[-1])[:5]
            if not b"WARC/".startswith(checked[:5]):
                return None
    return (b"".join(parts), at - len(unpack.unused_data)) if checked == b"WARC/" else None


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """Every record that starts at a byte from ``start`` up to ``end``."""
    at, held, data = start, start, b""
    while at < end:
        if at < held or at + len(_MAGIC) > held + len(data):
            held, data = at, file.read_at(min(_CHUNK, end - at + len(_MAGIC) - 1), at)
        found = data.find(_MAGIC, at - held)
        if found < 0:
            step = held + len(data) - len(_MAGIC) + 1
            if step <= at:
                return
            at = step
            continue
        at = held + found
        if at >= end:
            return
        member = _member_at(file, at)
        if member:
            yield member[0]
        at = member[1] if member else at + 1


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"(?i)content-length: (\d+)", http)[1]) if revisit else len(payload)
    digest = (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
    number = lambda name: int(fields[name]) if name in fields else None
    return (number("Page-ID"), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
            number("Refers-To-Page-ID"), None if revisit else payload)


_COLUMNS = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]


def read_archives(spark: SparkSession, path: str, range_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """The response and revisit records below ``path``, each with its digest and length, and its payload if asked.

    There is one task for each ``range_bytes`` of a file. Digests and lengths of responses are computed from the payload.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.where("length > 0").select("path", "length", starts.alias("start"))
    columns = _COLUMNS if payloads else _COLUMNS[:-1]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, length, start in zip(batch.path, batch.length, batch.start):
                rows, size = [], 0
                with _open(name) as file:
                    for record in records_in(file, start, min(start + range_bytes, length)):
                        rows.append(_parsed(record)[:len(columns)])
                        size += len(record) if payloads else 200
                        if size > 8 << 20:
                            yield _frame(rows, columns)
                            rows, size = [], 0
                yield _frame(rows, columns)

    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint" + (", payload binary" if payloads else ""))
    # Rows are few but stand for much work, so their number sets the tasks, not their size.
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, schema)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns, dtype=object)
    return frame.assign(**{c: pd.array(frame[c], "Int64") for c in ("page_id", "refers_to")})


def archive_round_trip(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) written to archives in the shared scratch folder and read back.

    One record per row: repeated rows give repeated records, an empty table gives none, other columns are ignored.
    """
    spark = pages.sparkSession
    path = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(pages, path, min_revisit_bytes)
    return read_archives(spark, path, payloads=False)
