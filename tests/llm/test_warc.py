import gzip
import hashlib
import io
import os
import random
from types import SimpleNamespace

import pytest

from panelscope.llm import warc
from panelscope.llm.warc import encode_record, read_archives, read_records, with_record_types, write_archives
from panelscope.session import output_path, run_id

PAGES = "page_id long, url string, html string"


def round_trip(spark, rows):
    folder = output_path(spark, "tests", run_id())
    files = write_archives(with_record_types(spark.createDataFrame(rows, PAGES)), folder)
    return read_archives(files, folder).collect()


def test_equal_payloads_are_kept_once(spark):
    long, short = "ü" * 500, "x" * 999
    rows = [(1, "u1", long), (7, "u7", long), (3, None, long), (4, "u4", short), (5, "u5", short), (6, "a\r\nb", None)]
    found = {r.page_id: r for r in round_trip(spark, rows)}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 7),
        7: ("response", None),
        3: ("revisit", 7),
        4: ("response", None),
        5: ("response", None),
        6: ("response", None),
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == hashlib.sha1(payload).hexdigest()


def test_repeated_and_missing_ids_and_no_pages(spark):
    page = "z" * 3_000_000
    rows = [(None, None, None), (None, None, page), (2**60 + 1, "a", page), (2**60 + 1, "a", page)]
    found = sorted((str(r.page_id), r.record_type, r.payload_bytes, r.refers_to) for r in round_trip(spark, rows))
    top = 2**60 + 1
    assert found == [
        (str(top), "response", 3_000_000, None),
        (str(top), "response", 3_000_000, None),
        ("None", "response", 0, None),
        ("None", "revisit", 3_000_000, top),
    ]
    assert round_trip(spark, []) == []


def test_damage_is_an_error():
    payload = b"some page" * 50
    digest = hashlib.sha1(payload).hexdigest()
    good = encode_record("1", "u", payload, digest, None)
    assert len(list(read_records(io.BytesIO(good * 3)))) == 3
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(encode_record("1", "u", payload, digest[::-1], None))))
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(good[:-20])))


def test_equals_plain_reading(spark):
    """Made-up pages; the archives are unpacked whole and cut by their lengths."""
    rng = random.Random(9)
    bodies = ["".join(rng.choices("aü\r\n", k=rng.choice([0, 10, 999, 1000, 1500]))) for _ in range(12)]
    pages = {i: rng.choice([None, *bodies]) for i in range(200)}
    folder = output_path(spark, "tests", run_id())
    rows = [(i, f"u{i}", html) for i, html in pages.items()]
    files = write_archives(with_record_types(spark.createDataFrame(rows, PAGES).repartition(3)), folder)
    last = {html: i for i, html in pages.items() if len((html or "").encode()) >= 1000}
    want = {i: last[html] if last.get(html, i) != i else None for i, html in pages.items()}
    assert {r.page_id: r.refers_to for r in read_archives(files, folder).collect()} == want
    held = []
    for row in files.collect():
        with open(os.path.join(folder.removeprefix("file:"), row.file), "rb") as file:
            data = gzip.decompress(file.read())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            length = int(head.lower().split(b"content-length: ")[1].split(b"\r\n")[0])
            if b"WARC-Type: response" in head:
                held.append(rest[:length].partition(b"\r\n\r\n")[2].decode())
            data = rest[length + 4 :]
    assert sorted(held) == sorted(pages[i] or "" for i, other in want.items() if other is None)


def test_spark_names_of_s3_folders(monkeypatch):
    monkeypatch.setattr(warc, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=lambda uri: uri)))
    assert warc.file_store("s3a://bucket/a/s3a://b") == "s3://bucket/a/s3a://b"
    assert warc.file_store("hdfs://host/s3a") == "hdfs://host/s3a"
