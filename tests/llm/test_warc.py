"""Web archives: pages come back as they were, marks inside them notwithstanding. All pages are made up."""

import base64
import hashlib
import random

import pytest

from transit_analytics.llm import warc

FAKE = "\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: {}\r\n\r\ninside"


def made_pages():
    rng = random.Random(3)
    pages = [(i, f"http://a.example/{i}", "".join(rng.choices("abc é\r\n<>", k=rng.randint(0, 300)))) for i in range(120)]
    for i in range(0, 120, 3):  # pages that hold marks, and whole records, of their own
        text = pages[i][2]
        pages[i] = (i, pages[i][1], text + FAKE.format(rng.choice([0, 6, 40, 10**9])) + text + "\r\n\r\nWARC/1.0\r\n" + "x" * rng.randint(0, 900))
    copies = [(200 + i, None, pages[i % 7][2]) for i in range(20)]
    return pages + copies + [(300, "http://b.example/a b\r\nX: y", None), (301, None, ""), (302, "WARC/1.0", "\r\n"), (5, None, pages[5][2])]


def expected(pages, least):
    first = {}
    for i, _, html in pages:
        first[html or ""] = min(i, first.get(html or "", i))
    out = []
    for i, _, html in pages:
        data = (html or "").encode()
        again = len(data) >= least and i != first[html or ""]
        out.append((f"<urn:page:{i}>", len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if again else "response", f"<urn:page:{first[html or '']}>" if again else None,
                    None if again else data))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("block", "files", "least"), [("128m", 3, 0), ("700", 1, 100), ("1500", 2, 0)])
def test_pages_come_back(spark, tmp_path, block, files, least):
    pages = made_pages()
    path = str(tmp_path / "warc")
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, size string")
    warc.write_warc(df.coalesce(files), path, "2025-01-01T00:00:00Z", revisit_bytes=least)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = warc.read_warc(spark, path).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    rows = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
             None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(rows, key=repr) == expected(pages, least)


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "warc")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path, "2025-01-01T00:00:00Z")
    assert warc.read_warc(spark, path).count() == 0


def test_records_of_all_versions(spark, tmp_path):
    record = "WARC/{}\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:n:{}>\r\nContent-Length: 14\r\n\r\n\r\n\r\nWARC/1.1\r\n\r\n\r\n"
    with open(tmp_path / "a.warc", "w", newline="") as f:  # every payload looks like the start of a record
        f.write("".join(record.format(v, i) for i, v in enumerate(["1.1", "1.0", "1.1", "0.18", "1.1"])))
    assert sorted((r.record_id, r.payload_bytes) for r in warc.read_warc(spark, str(tmp_path)).collect()) == [(f"<urn:n:{i}>", 14) for i in range(5)]
