"""Web pages as WARC archives: writing them in segments, and putting the segments together again.

Follows WARC 1.1 (ISO 28500:2017).  A record is a head, an empty line, a block
of Content-Length bytes and two line ends.  Long blocks are split over a first
record and `continuation` records, which name its id and their number.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.llm.frames import few_rows, lookup_side

#: Each record starts with this line.
VERSION = b"WARC/1.1\r\n"
LINE_END, HEAD_END = b"\r\n", b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes of payload in an HTTP chunk, and of a record's block, at most.
CHUNK_BYTES = 8192
SEGMENT_BYTES = 16_384

RECORD = "headers map<string,string>, block binary"
PAGE = """record_id string, record_type string, target_uri string, refers_to string, payload_digest string,
    payload_bytes long, payload binary, complete boolean"""


def digest_of(payload: bytes) -> str:
    """The payload's SHA-1 as archives write it: in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunks that nowhere hold the first line of a record.

    A chunk ends within each such line of the payload, so that archives can be
    cut at these lines without reading them from the start.
    """
    cuts = {*range(0, len(payload), CHUNK_BYTES), len(payload)}
    at = payload.find(VERSION)
    while at >= 0:
        cuts.add(at + 4)
        at = payload.find(VERSION, at + 4)
    ends = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(ends, ends[1:])]
    return b"".join(parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if its framing is broken or lacks the last chunk."""
    parts, at = [], 0
    while True:
        end = body.find(LINE_END, at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if body[at : at + 2] != LINE_END:
            return None
        parts.append(body[end + 2 : at])
        at += 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """A record without its two closing line ends, which the text writer adds."""
    given = {**headers, "Content-Length": len(block)}
    lines = [f"{k}: {v}".replace("\r", "%0D").replace("\n", "%0A") for k, v in given.items() if v is not None]
    return VERSION + "\r\n".join(lines).encode() + HEAD_END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str, segment: int) -> list[bytes]:
    """The records of a page: a revisit of page `first`, or a response in as many segments as it needs."""
    digest = digest_of(payload)
    name = "<urn:page:{}:{}>".format
    common = {"WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
    kind = {"Content-Type": "application/http;msgtype=response"}
    own = name("" if page_id is None else page_id, digest)
    if first is not None and first != page_id:
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
        refers = {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": name(first, digest)}
        return [_record({"WARC-Type": "revisit", "WARC-Record-ID": own, **common, **refers, **kind}, head)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    lead = {"WARC-Type": "response", "WARC-Record-ID": own, **common, **kind}
    if len(block) <= segment:
        return [_record(lead, block)]
    records = [_record({**lead, "WARC-Segment-Number": 1}, block[:segment])]
    for start in range(segment, len(block), segment):
        n = start // segment + 1
        part = {"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{n}>", "WARC-Date": date}
        part |= {"WARC-Segment-Origin-ID": own, "WARC-Segment-Number": n}
        if start + segment >= len(block):
            part["WARC-Segment-Total-Length"] = len(block)
        records.append(_record(part, block[start : start + segment]))
    return records


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, revisit_bytes: int = 0) -> None:
    """Store `pages` (page_id, url, html) as WARC files in a new folder, one per task.

    Of pages with equal html of at least `revisit_bytes` bytes, the one with the
    smallest id is stored whole as a response and the others as revisits of it.

    A NULL html counts as empty.  A page without an id revisits the first page
    with an id, if there is one.  Repeated rows each get a record; those of the
    smallest id are all responses.  An empty table gives an archive without
    records.  Other columns are not stored.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    payloads = pages.select("page_id", "url", html.alias("payload"), F.unhex(F.sha1(html)).alias("digest"))
    long_enough = payloads.filter(F.octet_length("payload") >= revisit_bytes)
    firsts = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    repeated = lookup_side(firsts.filter("pages > 1").select("digest", "first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        for batch in few_rows(batches):
            rows = zip(*(c.to_pylist() for c in batch.columns))
            records = [r for row in rows for r in page_records(*row, date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    linked = payloads.join(repeated, "digest", "left").select("page_id", "url", "payload", "first")
    records = linked.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", HEAD_END.decode()).text(path)


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Heads and blocks from the text between first lines of records.

    A block may hold such a line itself.  It is then shorter than its head
    says, and the next pieces belong to it.
    """
    for piece in pieces:
        head, _, block = piece.partition(HEAD_END)
        lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")]
        headers = {k.strip(): v.strip() for k, colon, v in lines if colon}
        if "WARC-Type" not in headers or not headers.get("Content-Length", "").isdigit():
            continue
        length = int(headers["Content-Length"])
        parts, got = [block], len(block)
        while got < length and (more := next(pieces, None)) is not None:
            parts += [VERSION, more]
            got += len(VERSION) + len(more)
        yield headers, b"".join(parts)[:length]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed WARC files at `path`: headers and block.

    Large files are read in parts by many tasks.  Text that is no record is
    passed over.  A block that holds the first line of a record is put together
    again unless it also crosses the end of a part; it then stays short.
    """

    def split(batches):
        pieces = (p for b in few_rows(batches) for p in b.column(0).to_pylist())
        rows, held = [], 0
        kinds = [pa.map_(pa.string(), pa.string()), pa.binary()]
        for headers, block in split_records(pieces):
            rows.append((list(headers.items()), block))
            held += len(block)
            if len(rows) == 1000 or held > 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["headers", "block"])
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["headers", "block"])

    text = spark.read.option("lineSep", VERSION.decode()).text(path)
    return text.select(F.col("value").cast("binary")).mapInArrow(split, RECORD)


def http_payload(block: bytes) -> tuple[int | None, bytes | None]:
    """Length and bytes of an HTTP response's payload; a response without its body has only the length."""
    head, _, body = block.partition(HEAD_END)
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(LINE_END)[1:])}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        payload = dechunked(body)
        return (None, None) if payload is None else (len(payload), payload)
    length = fields.get(b"content-length", b"")
    if not length.isdigit():
        return len(body), body
    return int(length), body if len(body) == int(length) else None


def reassemble(records: DataFrame) -> DataFrame:
    """One row per response or revisit record, with its HTTP payload.

    Segments are grouped by the id of their first record and joined in the
    order of their numbers; whole records are not shuffled.  `complete` says
    that no segment is missing, that they have the total length they should,
    that the chunk framing is whole and that the payload has its digest.  The
    payload of other records is NULL, and so is that of revisits, which only
    have its length and digest.  A record archived several times gives as many
    rows.  Segments without a first record give none.
    """
    h = F.col("headers")
    number = h["WARC-Segment-Number"].try_cast("long")
    wanted = F.coalesce(h["WARC-Type"].isin("response", "revisit", "continuation"), F.lit(False))
    given = records.filter(wanted).withColumn("number", F.coalesce(number, F.lit(1))).withColumn("segmented", number.isNotNull())
    part = F.struct("number", F.col("block").cast("string").alias("block"))
    whole = given.filter("NOT segmented").select(
        "headers", F.octet_length("block").cast("long").alias("total"), F.array(part).alias("parts"), F.lit(1).cast("long").alias("copies")
    )
    joined = given.filter("segmented").groupBy(F.coalesce(h["WARC-Segment-Origin-ID"], h["WARC-Record-ID"])).agg(
        F.first(F.when(F.col("number") == 1, h), ignorenulls=True).alias("headers"),
        F.max(h["WARC-Segment-Total-Length"].try_cast("long")).alias("total"),
        F.collect_set(part).alias("parts"),
        F.count_if(F.col("number") == 1).alias("copies"),
    )
    every = whole.unionByName(joined.drop(joined.columns[0]).filter("copies > 0")).withColumn("parts", F.array_sort("parts"))
    gapless = F.transform("parts", lambda p, i: p["number"] - i) == F.array_repeat(F.lit(1).cast("long"), F.size("parts"))
    blocks = F.transform("parts", lambda p: p["block"].cast("binary"))
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.bool_()]
    names = [c.split()[0] for c in PAGE.split(",")]

    def decode(batches):
        for batch in few_rows(batches, 64):
            rows = []
            for headers, total, parts, copies, gapless in zip(*(c.to_pylist() for c in batch.columns)):
                block = b"".join(parts)
                rows += [_page(dict(headers), block if gapless and len(block) == total else None)] * copies
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return every.select("headers", "total", blocks.alias("blocks"), "copies", gapless.alias("gapless")).mapInArrow(decode, PAGE)


def _page(headers: dict[str, str], block: bytes | None) -> tuple:
    """The result row of a record; `block` is None if segments are missing."""
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    size, payload = (None, None) if block is None else http_payload(block)
    revisit = headers["WARC-Type"] == "revisit"
    complete = size is not None if revisit else payload is not None and digest in (None, digest_of(payload))
    if payload is not None and not revisit:
        digest = digest_of(payload)
    return (
        headers.get("WARC-Record-ID"),
        headers["WARC-Type"],
        headers.get("WARC-Target-URI"),
        headers.get("WARC-Refers-To"),
        digest,
        size if complete else None,
        payload if complete and not revisit else None,
        complete,
    )


def page_of(record_id) -> F.Column:
    """The page id in a record id that `write_archives` gave."""
    return F.split_part(F.col(record_id), F.lit(":"), F.lit(3)).try_cast("long")


ship_with_tasks(__name__)
