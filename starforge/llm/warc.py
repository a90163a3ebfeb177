"""Web archives: WARC 1.1 files written from pages, and read back whole.

Each record is a gzip member of its own, as archive readers expect. HTTP
bodies carry chunked transfer framing. A record longer than the segment size
is split: the first part keeps the record's type, the others are continuation
records that name it as their origin, and the last states the total length.
Reading groups those parts by origin, orders them by segment number, checks
the total length and removes the framing. Unsplit records need no shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.storage import file_system

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
FILE_BYTES = 64 * 1024 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "path string, records long"
_PARTS = (
    "page_id long, url string, record_id string, record_type string, payload_digest string, refers_to long, "
    "segment int, total_length long, block binary"
)
_RECORDS = "page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, the usual digest of archive payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Apply HTTP chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Remove HTTP chunked transfer framing; raises ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(body[at : at + size])
        at += size + 2


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def page_records(
    page_id: int | None, url: str | None, payload: bytes, first_id: int | None, revisit: bool, segment_bytes: int
) -> Iterator[bytes]:
    """The packed WARC records of one page."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    shared = {
        "WARC-Record-ID": record_id,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Page-ID": None if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        extra = {"WARC-Profile": REVISIT_PROFILE, "X-Refers-To-Page-ID": str(first_id)}
        yield _record({"WARC-Type": "revisit", **shared, **extra}, b"HTTP/1.1 200 OK\r\n\r\n")
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", **shared}, block)
        return
    count = -(-len(block) // segment_bytes)
    for i in range(count):
        part = block[i * segment_bytes : (i + 1) * segment_bytes]
        if i == 0:
            yield _record({"WARC-Type": "response", **shared, "WARC-Segment-Number": "1"}, part)
        else:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                "WARC-Date": shared["WARC-Date"],
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": str(i + 1),
                "WARC-Segment-Total-Length": str(len(block)) if i == count - 1 else None,
            }
            yield _record(headers, part)


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write one archive record per row of `pages` (page_id, url, html).

    Of the pages with equal html, those with the smallest page_id become
    responses; the others are revisits that refer to it and carry no payload.
    A null html counts as empty, a null page_id as larger than any other.
    Returns the written files (path, records). A file counts only if it is
    listed there, so a task that ran twice does no harm.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("same"))
    first = keyed.groupBy("same").agg(F.min("page_id").alias("first_id"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    rows = keyed.join(first, "same").select("page_id", "url", "html", "first_id", revisit.alias("revisit"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        out, name, records = None, "", 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, records = store.open_output_stream(f"{root}/{name}", compression=None), 0
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                first_id = None if pd.isna(row.first_id) else int(row.first_id)
                for record in page_records(page_id, row.url, bytes(row.html), first_id, row.revisit, segment_bytes):
                    out.write(record)
                    records += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    return rows.mapInPandas(write, _MANIFEST)


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a packed archive, one at a time."""
    unpacker, data = zlib.decompressobj(wbits=31), bytearray()
    while piece := stream.read(1 << 18):
        while piece:
            data += unpacker.decompress(piece)
            piece = unpacker.unused_data
            if unpacker.eof:
                head, _, rest = bytes(data).partition(b"\r\n\r\n")
                lines = head.decode().split("\r\n")[1:]
                headers = dict(line.split(": ", 1) for line in lines)
                length = int(headers["Content-Length"])
                if len(rest) != length + 4:
                    raise ValueError(f"{headers['WARC-Record-ID']}: the block is not {length} bytes long")
                yield headers, rest[:length]
                unpacker, data = zlib.decompressobj(wbits=31), bytearray()


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP response, without transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Records of the listed archives, split ones put together again.

    Returns page_id, url, record_type, payload_digest, refers_to and payload
    (null for revisits). Fails if a part is missing, a length or a digest
    doesn't match.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _PARTS.split(", ")]
        for batch in batches:
            for path in batch.path:
                store, place = file_system(path)
                rows, held = [], 0
                with store.open_input_stream(place, compression=None) as stream:
                    for h, block in parse_records(stream):
                        number = lambda key: int(h[key]) if key in h else None
                        rows.append((
                            number("X-Page-ID"), h.get("WARC-Target-URI"),
                            h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]), h["WARC-Type"],
                            h.get("WARC-Payload-Digest", "").removeprefix("sha1:"), number("X-Refers-To-Page-ID"),
                            number("WARC-Segment-Number"), number("WARC-Segment-Total-Length"), block,
                        ))
                        held += len(block)
                        if held > 1 << 22:
                            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "segment": "Int64", "total_length": "Int64"})
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "segment": "Int64", "total_length": "Int64"})

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads = []
            for row in batch.itertuples(index=False):
                if row.record_type == "revisit":
                    payloads.append(None)
                    continue
                payload = payload_of(b"".join(bytes(p["block"]) for p in row.parts))
                if payload_digest(payload) != row.payload_digest:
                    raise ValueError(f"page {row.page_id}: the payload doesn't match its digest")
                payloads.append(payload)
            yield batch.drop(columns="parts").assign(payload=payloads)

    parts = files.select("path").mapInPandas(parse, _PARTS)
    kept = ["page_id", "url", "record_type", "payload_digest", "refers_to"]
    part = F.struct("segment", "block")
    whole = parts.where("segment IS NULL").select(*kept, F.array(part).alias("parts"))
    first = {c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept}
    split = (
        parts.where("segment IS NOT NULL")
        .groupBy("record_id")
        .agg(*first.values(), F.max("total_length").alias("total"), F.sort_array(F.collect_list(part)).alias("parts"))
    )
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    complete = (F.size("parts") == F.element_at("parts", -1)["segment"]) & (length == F.col("total"))
    split = split.where(F.coalesce(complete, F.lit(False)) | F.raise_error(F.concat(F.lit("incomplete record "), "record_id")).cast("boolean"))
    return whole.unionByName(split.select(*kept, "parts")).mapInPandas(decode, _RECORDS)
