import gzip
import hashlib
import random
from collections import defaultdict
from pathlib import Path

import pytest

from courtline.llm.web_archive import archived_pages, framed, read_archives, unframed, write_archives

PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages(spark):
    """Invented pages: long, empty, null, equal, repeated, and with text that looks like an archive record."""
    rng = random.Random(9)
    long = "".join(rng.choice("abcdeé\n漢 <>") for _ in range(30_000))
    looks = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 999999\r\n\r\nWARC/1.WARC/1.0\r\n\r\n\r\n"
    rows = [(1, "http://a.example/?q=ü ö", long), (2, None, None), (3, "u", ""), (4, "http://a.example/\r\nX: y", "short"),
            (5, "u", "short"), (6, "u", looks * 40), (7, "WARC/1.1", looks * 40), (9, "u", long), (8, "v", long), (10, "w", "\n" * 100),
            (10, "w", "\n" * 100), (11, "w", "x" * 99), (12, "w", "x" * 99), (13, "w", long + "."), (13, "w", long + "."),
            (None, "u", long), (None, "u", "x" * 5000)]
    return spark.createDataFrame(rows, PAGES)


def check(pages, result):
    groups = defaultdict(list)
    for r in pages.collect():
        groups[(r.html or "").encode()].append(r.page_id)
    want = []
    for body, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        for i in ids:
            again = len(body) >= 100 and i != first
            want.append((i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first if again else None))
    assert sorted(map(str, map(tuple, result.collect()))) == sorted(map(str, want))


def test_pages_come_back_from_their_archives(spark, pages, data_dir):
    check(pages, archived_pages(pages))
    check(pages.limit(0), archived_pages(pages.limit(0)))
    stored = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    check(stored, archived_pages(stored))


def test_records_and_their_segments(spark, pages, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(pages.repartition(3), path, segment_bytes=700)
    raw = [gzip.decompress(f.read_bytes()) for f in Path(path).glob("*.gz")]
    assert any(b"WARC-Type: continuation" in r for r in raw)
    assert all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in raw if r)
    read = read_archives(spark, path).collect()
    assert len(read) == pages.count() and not [r.problem for r in read if r.problem]
    assert {bytes(r.payload) for r in read if r.record_type == "response"} == {(r.html or "").encode() for r in pages.collect()}


def test_broken_records_are_told(spark, tmp_path):
    # Records made up for the test, each with one fault.
    def record(fields, block, length=None):
        head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
        return f"WARC/1.0\r\n{head}Content-Length: {length or len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    first, more = {"WARC-Type": "response", "WARC-Segment-Number": 1}, {"WARC-Type": "continuation"}
    archive = b"".join([
        record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<info>"}, b"software: x"),
        record({"WARC-Type": "response", "WARC-Record-ID": "<frame>"}, http + b"zz\r\nabc\r\n0\r\n\r\n"),
        record({"WARC-Type": "response", "WARC-Record-ID": "<digest>", "WARC-Payload-Digest": "sha256:00"}, http + b"1\r\na\r\n0\r\n\r\n"),
        record({**more, "WARC-Segment-Origin-ID": "<good>", "WARC-Segment-Number": 2, "WARC-Segment-Total-Length": 56}, b"4;x=1\r\nabc"),
        record({**first, "WARC-Record-ID": "<good>"}, http[:-5]), record({**first, "WARC-Record-ID": "<lost>"}, http),
        record({**first, "WARC-Record-ID": "<long>"}, b"ab"),
        record({**more, "WARC-Segment-Origin-ID": "<long>", "WARC-Segment-Number": 2, "WARC-Segment-Total-Length": 9}, b"cd"),
        record({"WARC-Type": "resource", "WARC-Record-ID": "<cut>"}, b"abc", length=5000)])
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(archive))
    read = {r.record_id: r for r in read_archives(spark, str(tmp_path / "x.warc.gz")).collect()}
    problems = {k: r.problem for k, r in read.items()}
    assert problems == {"info": None, "frame": "framing broken", "digest": "digest differs", "good": "total length differs",
                        "lost": "segments missing", "long": "total length differs", "cut": "block cut short"}
    assert bytes(read["info"].payload) == b"software: x"


def test_archives_that_would_be_split_are_refused(spark, tmp_path):
    (tmp_path / "x.warc").write_bytes(b"WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 200_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        with pytest.raises(Exception, match="compressed with gzip"):
            read_archives(spark, str(tmp_path / "x.warc")).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_chunked_framing():
    for n in (0, 1, 4096, 4097, 10_000):
        assert unframed(framed(b"\r" * n)) == b"\r" * n
    assert unframed(b"3;name=x\r\nabc\r\n0\r\nTrailer: y\r\n\r\n") == b"abc"
    for broken in (b"", b"3\r\nabcd\r\n0\r\n\r\n", b"-1\r\n\r\n", b"2\r\nab\r\n"):
        assert unframed(broken) is None
