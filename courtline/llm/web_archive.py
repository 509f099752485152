"""Web pages written as WARC archives, and archives read back to whole payloads.

Spark's text writer and reader move the bytes, so archives may lie in any
storage that Spark reaches.  Each page is an HTTP response in chunked
transfer framing.  A block longer than a record may be goes on in
continuation records; reading groups these by the record they continue,
orders them by segment number, checks the stated total length, and takes the
framing off.  Pages with the payload of another page are written as revisits
of that page, without the payload.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.spread import join_group_values
from courtline.session import reliable_checkpoint, scratch_path

SEGMENT_BYTES = 1 << 14
CHUNK_BYTES = 1 << 12
LEAST_REVISITED = 100
# Every record begins with this and the minor version.
_MARK = b"WARC/1."
_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARTS = ("record_id string, record_type string, uri string, refers_to string, digest string, origin string, "
          "segment int, total bigint, block binary, problem string")


def _sized(items: Iterator, size_of: Callable[[object], int], most: int = 1 << 23) -> Iterator[list]:
    """Lists of successive items, each closed once it holds ``most`` bytes."""
    some, held = [], 0
    for item in items:
        some.append(item)
        held += size_of(item)
        if held >= most:
            yield some
            some, held = [], 0
    if some:
        yield some


def framed(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing."""
    cuts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cuts) + b"0\r\n\r\n"


def unframed(body: bytes) -> bytes | None:
    """The payload of a chunked body (chunk extensions and trailers are passed over), or None if the framing is broken."""
    at, found = 0, []
    while (line := body.find(b"\r\n", at)) >= 0:
        size = body[at:line].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return None
        n, at = int(size, 16), line + 2
        if n == 0:
            return b"".join(found)
        if body[at + n:at + n + 2] != b"\r\n":
            return None
        found.append(body[at:at + n])
        at += n + 2
    return None


def _record(kind: str, record_id: str, when: str, block: bytes, **fields) -> bytes:
    """A record without the two line ends that close it; fields that are None are left out."""
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": when,
             **{k.replace("_", "-"): v for k, v in fields.items() if v is not None}, "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items()).encode() + b"\r\n" + block


def page_records(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, when: str,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as its length calls for."""
    named = {"WARC_Target_URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
             "WARC_Payload_Digest": f"sha256:{digest}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    kind = {"Content_Type": "application/http;msgtype=response"}
    if refers_to is not None:
        yield _record("revisit", record_id, when, head, **named, **kind, WARC_Profile=_REVISIT_PROFILE,
                      WARC_Refers_To=f"<{refers_to}>")
        return
    block = head + framed(payload)
    cuts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield _record("response", record_id, when, cuts[0], **named, **kind, WARC_Segment_Number=1 if len(cuts) > 1 else None)
    for i, cut in enumerate(cuts[1:], 2):
        yield _record("continuation", f"{record_id}:{i}", when, cut, WARC_Segment_Origin_ID=f"<{record_id}>",
                      WARC_Segment_Number=i, WARC_Segment_Total_Length=len(block) if i == len(cuts) else None)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC archives into the new folder ``path``.

    Of equal payloads of 100 bytes or more, the page with the smallest id is
    the response and the others revisit it.  A null page has an empty
    payload.  Rows that repeat the smallest id with its payload are responses
    too, and rows without an id come after all others.  A record is named by
    the page's id and its payload's digest.
    """
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = (pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    first = (rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.max(F.octet_length("payload")).alias("size")))
    named = join_group_values(rows, first, "digest", spread_by="page_id")
    again = (F.col("size") >= LEAST_REVISITED) & ~F.col("page_id").eqNullSafe(F.col("first"))
    named = named.select(F.col("page_id").cast("string").alias("page"), "url", F.when(~again, F.col("payload")).alias("payload"),
                         "digest", F.when(again, F.col("first").cast("string")).alias("first"))

    def name(page: str | None, digest: str) -> str:
        return f"urn:page:{quote(page or '', safe='')}:{digest}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (record for batch in batches for page, url, body, digest, origin in batch.itertuples(index=False)
                   for record in page_records(name(page, digest), url, body or b"", digest,
                                              None if origin is None else name(origin, digest), when, segment_bytes))
        for some in _sized(records, len):
            yield pd.DataFrame({"record": some})

    (named.mapInPandas(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", _END.decode()).option("compression", "gzip").text(path))


def _parsed(raw: bytes) -> tuple[dict[str, str], int, int] | None:
    """Header fields of a record, and begin and end of its block; None while the header is not whole."""
    end = raw.find(_END)
    if end < 0:
        return None
    lines = raw[:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    return fields, end + 4, end + 4 + (int(length) if length.isdecimal() else 0)


def _part(raw: bytes) -> tuple:
    """One row of ``_PARTS`` for the bytes of a record, which may be cut short."""
    if (found := _parsed(raw)) is None:
        return (*[None] * 9, "header cut short")
    fields, begin, end = found

    def bare(key: str) -> str | None:
        return fields[key].strip("<>") if key in fields else None

    def number(key: str) -> int | None:
        return int(fields[key]) if fields.get(key, "").isdecimal() else None

    return (bare("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), bare("warc-refers-to"),
            fields.get("warc-payload-digest"), bare("warc-segment-origin-id"), number("warc-segment-number"),
            number("warc-segment-total-length"), raw[begin:end], None if len(raw) >= end else "block cut short")


def _stitched(pieces: Iterator[tuple[str, int, bytes]]) -> Iterator[bytes]:
    """Whole records from the pieces between marks, in file order; a mark inside a block does not end its record."""
    source, held = None, b""
    for file, begin, piece in pieces:
        if begin:
            raise ValueError(f"{file} is read in splits; archives must be compressed with gzip")
        if held and file == source:
            found = _parsed(held)
            if found and len(held) >= found[2]:
                yield held
                held = piece
            else:
                held += _MARK + piece
        else:
            if held:
                yield held
            held = piece
        source = file
    if held:
        yield held


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzipped WARC archives in ``path``, continuations joined to the record they continue.

    ``record_id, record_type, uri, refers_to, digest, payload, problem``.
    ``digest`` is the stated one.  ``payload`` is the body of an HTTP response
    without its framing, or the whole block of any other record.  ``problem``
    is null, or says what is wrong: a record cut short, missing segments, a
    total length that differs, broken framing, or a SHA-256 digest that does
    not fit.  Rows of problem records have what could be read.  Records that
    are there more than once are returned as often.
    """
    pieces = spark.read.option("lineSep", _MARK.decode()).text(path).select(
        "_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary").alias("value"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in _PARTS.split(", ")]
        raw = _stitched(r for b in batches for r in b.itertuples(index=False))
        for some in _sized(map(_part, raw), lambda part: len(part[8] or b"")):
            yield pd.DataFrame(some, columns=names, dtype=object)

    parts = pieces.mapInPandas(split, _PARTS)
    own = ["record_id", "record_type", "uri", "refers_to", "digest"]
    piece = F.struct("segment", "block")
    single = parts.where("segment IS NULL").select(*own, F.array(piece).alias("pieces"), "total", "problem", F.lit(1).alias("times"))
    first = F.col("segment") == 1
    # Equal segments count once, and the first tells how often the record is there.
    joined = (parts.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(*[F.max(F.when(first, F.col(c))).alias(c) for c in own[1:]], F.collect_set(piece).alias("pieces"),
                   F.max("total").alias("total"), F.max("problem").alias("problem"),
                   F.greatest(F.count_if(first), F.lit(1)).cast("int").alias("times")))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [_payload(*r) for r in batch[["record_type", "digest", "pieces", "total", "problem"]].itertuples(index=False)]
            yield batch[own].assign(payload=[d[0] for d in done], problem=[d[1] for d in done], times=batch["times"])

    rows = single.unionByName(joined).mapInPandas(
        whole, "record_id string, record_type string, uri string, refers_to string, digest string, payload binary, "
        "problem string, times int")
    return rows.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).drop("times")


def _payload(kind: str | None, digest: str | None, pieces: list, total: float | None, problem: str | None) -> tuple:
    """Payload of a record from its segments, and what is wrong with it."""
    pieces = sorted(((p["segment"], p["block"]) for p in pieces), key=lambda p: p[0] or 0)
    block = b"".join(p[1] or b"" for p in pieces)
    if pieces[0][0] is not None:
        if [p[0] for p in pieces] != list(range(1, len(pieces) + 1)) or pd.isna(total):
            problem = problem or "segments missing"
        elif len(block) != total:
            problem = problem or "total length differs"
    if kind not in ("response", "revisit") or not block.startswith(b"HTTP/"):
        return block, problem
    head, _, body = block.partition(_END)
    if kind == "revisit":
        return body, problem
    if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        plain = unframed(body)
        if plain is None:
            return body, problem or "framing broken"
        body = plain
    if digest and digest.startswith("sha256:") and digest[7:] != hashlib.sha256(body).hexdigest():
        problem = problem or "digest differs"
    return body, problem


def archived_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write pages to archives and read them back: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Length and digest are those of the payload as read; a revisit has those
    of the page it refers to.  Archives stay in ``path``, by default a new
    folder below the checkpoint folder.  A record that does not come back
    whole raises an error.
    """
    spark, kind = pages.sparkSession, pages.schema["page_id"].dataType
    path = path or scratch_path(spark, "archives")
    write_archives(pages, path)

    def page(column: str):
        name = F.regexp_extract(column, "^urn:page:(.*):", 1)
        return F.when(name != "", F.url_decode(name).cast(kind))

    read = reliable_checkpoint(read_archives(spark, path).select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "problem"))
    if bad := read.where("problem IS NOT NULL").first():
        raise ValueError(f"{bad.record_id}: {bad.problem}")
    origins = (read.where("record_type = 'response'")
               .select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct())
    again = join_group_values(read.where("record_type = 'revisit'").select("record_id", "record_type", "refers_to"), origins,
                              "refers_to", spread_by="record_id")
    return (read.where("record_type = 'response'").drop("problem").unionByName(again)
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))
