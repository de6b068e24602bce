"""Web archives: WARC files written by Spark tasks, and a splittable reader of them.

Each record is a gzip member of its own. The reader gives every task a range of bytes.
The task looks for gzip headers in its range, takes those for records that decode to a
WARC header and end where another member or the file ends, and owns the records that
start in its range.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.batches import slices
from ratingfx.runtime import checkpoint_root, counted_lookup, materialize

SPLIT_BYTES = 16 * 1024 * 1024
FILE_BYTES = 1024 * 1024 * 1024
MOST_TASKS = 20_000
# Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000

_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1024 * 1024
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: dict, written: str) -> bytes:
    """The gzip member of a page: a response, or a revisit without the payload."""
    payload = page["payload"] or b""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    sha1 = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{uuid.uuid4().urn}>"), ("WARC-Date", written),
        ("WARC-Target-URI", quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=~")),
        ("WARC-Payload-Digest", f"sha1:{sha1}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if revisit:
        fields += [("WARC-Profile", _IDENTICAL), ("Refers-To-Page", str(page["refers_to"]))]
    if page["page_id"] is not None:
        fields.append(("Page", str(page["page_id"])))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, name, size, done = None, "", 0, []
        for part in slices(batches, 64):
            for page in part.to_pylist():
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = record(page, written)
                out.write(member)
                size += len(member)
                if size >= file_bytes:
                    out.close()
                    done.append((name, size))
                    out = None
        if out is not None:
            out.close()
            done.append((name, size))
        yield pa.RecordBatch.from_pydict({"name": pa.array([n for n, _ in done], pa.string()), "bytes": pa.array([s for _, s in done], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` below ``folder`` and return ``(name, bytes)`` of the files.

    ``folder`` is a path or an address that Arrow's file systems can open, shared by the
    cluster. Of the pages with equal payloads of at least 1000 bytes, the one with the
    largest page_id is stored and the others refer to it. Pages without an id, and repeats
    of the largest one, are stored. A null html is an empty payload.

    Only the returned files count: a task that is lost and run again leaves a file that
    is not listed.
    """
    store, root = pafs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                         F.octet_length(payload).cast("long").alias("size"))
    groups = materialize(known.where(f"size >= {REVISIT_BYTES} and page_id is not null").groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    count = groups.agg(F.count("*").alias("groups"), F.sum("n").alias("pages")).first()
    other = F.when((F.col("first") != F.col("page_id")), F.col("first"))
    # Payloads stay where they are unless the list of repeated digests is too large to broadcast.
    rows = counted_lookup(known, groups, "digest", ["first"], rows=count["groups"], fact_rows=count["pages"] or 0, row_bytes=128,
                          spread_by=["page_id", "url"]).withColumn("refers_to", other).withColumn(
        "payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("first")
    return materialize(rows.mapInArrow(_write(folder, file_bytes), "name string, bytes long"))


class _Window:
    """A file read forwards in pieces, from any position."""

    def __init__(self, source, size: int):
        self.source, self.size, self.at, self.data = source, size, 0, b""

    def piece(self, start: int) -> bytes:
        """Bytes from ``start`` on, at least three unless the file ends."""
        if not self.at <= start <= self.at + len(self.data) - 3:
            self.source.seek(start)
            self.at, self.data = start, self.source.read(_READ_BYTES)
        return self.data[start - self.at:]


def _member(window: _Window, start: int) -> tuple[bytes, int] | None:
    """The contents of the record that starts at ``start`` and where it ends, or None."""
    unpacker, parts, at, known = zlib.decompressobj(31), [], start, 0
    try:
        while not unpacker.eof:
            piece = window.piece(at)
            if not piece:
                return None
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
            known += len(parts[-1])
            if known >= 5 and not b"".join(parts[:6]).startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    # An archive stored inside a record holds members too, but no member follows the last.
    if at < window.size and not window.piece(at).startswith(_MAGIC):
        return None
    return b"".join(parts), at


def members(source, size: int, start: int, end: int) -> Iterator[bytes]:
    """The records of a file of ``size`` bytes that begin at ``start`` or later but before ``end``."""
    window = _Window(source, size)
    while start < end:
        piece = window.piece(start)
        if len(piece) < 3:
            return
        found = piece.find(_MAGIC)
        if found < 0:
            # A header may begin in the last two bytes.
            start += len(piece) - 2
            continue
        start += found
        record_found = _member(window, start) if start < end else None
        if record_found is None:
            start += 1
        else:
            yield record_found[0]
            start = record_found[1]


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by their lower-case names; of repeated ones the first."""
    found, last = {}, None
    for line in head.decode("utf-8", "replace").split("\n")[1:]:
        name, colon, value = line.partition(":")
        if line[:1] in (" ", "\t"):
            if last:
                found[last] += " " + line.strip()
        elif colon:
            name = name.strip().lower()
            last = name if name not in found else None
            found.setdefault(name, value.strip())
    return found


def _joined_chunks(body: bytes) -> bytes | None:
    """A body sent in chunks, put together; None if it is not in chunks."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not size or size.strip(b"0123456789abcdefABCDEF"):
            return None
        length = int(size, 16)
        if not length:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + length])
        at = end + 2 + length + 2


def _unpacked(body: bytes) -> bytes | None:
    """A gzip or deflate body unpacked, also when it was cut off; None if it is neither."""
    for wbits in (47, -15):
        unpacker = zlib.decompressobj(wbits)
        try:
            return unpacker.decompress(body)
        except zlib.error:
            continue
    return None


def _plain(fields: dict[str, str], body: bytes) -> bytes:
    """The payload of an HTTP message; crawlers may keep the fields but store it plain already."""
    if "chunked" in fields.get("transfer-encoding", "").lower():
        joined = _joined_chunks(body)
        body = body if joined is None else joined
    if body and fields.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        unpacked = _unpacked(body)
        body = body if unpacked is None else unpacked
    return body


def _number(text: str | None) -> int | None:
    """A whole number that fits 64 bits; None for anything else."""
    digits = (text or "").removeprefix("-")
    found = int(text) if digits.isascii() and digits.isdigit() and len(digits) < 20 else None
    return found if found is not None and -(2**63) <= found < 2**63 else None


def _sha1_hex(digest: str | None) -> str | None:
    """A labelled SHA-1 digest in either usual spelling as hex; None for other digests."""
    label, _, value = (digest or "").partition(":")
    try:
        raw = bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value.upper())
    except ValueError:
        return None
    return raw.hex() if label.lower() in ("sha1", "sha-1") and len(raw) == 20 else None


def parse(data: bytes) -> dict:
    """Ids, type, payload, payload digest and payload size of a record of any type.

    The payload of an HTTP message is its body, put together and unpacked; that of other
    records is their whole block. A revisit has none, its digest and size are as declared
    (null if they are not). ``page_id`` and ``refers_to`` are null in archives of others,
    where ``record_id`` and ``refers_to_record`` link records.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = _number(fields.get("content-length"))
    block = rest.removesuffix(b"\r\n\r\n") if length is None else rest[:length]
    kind, http = fields.get("warc-type", "").lower(), {}
    payload = block
    if fields.get("content-type", "").lower().startswith("application/http") or block.startswith(b"HTTP/"):
        top, _, body = block.partition(b"\r\n\r\n")
        http = _fields(top)
        payload = _plain(http, body)
    if kind == "revisit":
        payload, size, digest = None, _number(http.get("content-length")), _sha1_hex(fields.get("warc-payload-digest"))
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {"page_id": _number(fields.get("page")), "url": fields.get("warc-target-uri"), "record_type": kind, "payload_bytes": size,
            "payload_digest": digest, "refers_to": _number(fields.get("refers-to-page")), "record_id": fields.get("warc-record-id"),
            "refers_to_record": fields.get("warc-refers-to"), "payload": payload}


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("record_id", pa.string()),
                     ("refers_to_record", pa.string()), ("payload", pa.binary())])


def _read(folder: str, columns: list[str]):
    schema = pa.schema([_RECORD.field(c) for c in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        for part in slices(batches, 1):
            split = part.to_pylist()[0]
            with store.open_input_file(f"{root}/{split['name']}") as source:
                rows, held = [], 0
                for data in members(source, split["bytes"], split["start"], split["start"] + split["length"]):
                    found = parse(data)
                    rows.append({c: found[c] for c in columns})
                    held += len(data)
                    if held > 4 * _READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def read_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES, payload: bool = True) -> DataFrame:
    """Every record of ``files(name, bytes)`` below ``folder``, with its payload unless told otherwise.

    Reads the archives of any crawler that compresses each record for itself, as is usual;
    ``parse`` tells what each record gives. Files are read in ranges of ``split_bytes`` by
    different tasks.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes))
    splits = files.select("name", "bytes", F.explode(starts).alias("start"), F.lit(split_bytes).alias("length"))
    # The list is tiny, so without a number Spark would hand all ranges to one task.
    tasks = max(1, min(splits.count(), MOST_TASKS))
    columns = [f for f in _RECORD.names if payload or f != "payload"]
    types = {"page_id": "long", "payload_bytes": "long", "refers_to": "long", "payload": "binary"}
    return splits.repartition(tasks, "name", "start").mapInArrow(_read(folder, columns), ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table in the shared folder and list the records read back from there."""
    folder = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    files = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(files, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
