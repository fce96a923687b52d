"""Round trips of pages through archives, whole and by selected records."""

import base64
import gzip
import hashlib

from panelspark.llm import warc


def expected(pages, least=0):
    first = {}
    for i, _, html in sorted(pages):
        first.setdefault((html or "").encode(), i)
    out = {}
    for i, _, html in pages:
        data = (html or "").encode()
        copy = len(data) >= least and first[data] != i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[i] = (len(data), digest, "revisit" if copy else "response", first[data] if copy else None, None if copy else data)
    return out


def test_round_trip(spark, tmp_path):
    pages = [(i, f"http://h{i % 3}.example/{i}", f"<p>größer {i % 20}\r\n\r\n</p>" * (i % 7)) for i in range(200)]
    pages += [(900, None, None), (901, "http://a\r\nb", ""), (902, "u", "long " * 400_000), (903, "u", "long " * 400_000)]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    for least in (0, 50):
        folder = f"file://{tmp_path}/{least}"
        index = warc.write_archives(rows, folder, least)
        found = warc.read_records(index, folder).collect()
        assert len(found) == len(pages)
        assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found} == expected(pages, least)
        some = warc.read_records(index.where("url LIKE '%h1%' AND page_id < 50"), folder).collect()
        assert sorted(r.page_id for r in some) == [i for i in range(50) if i % 3 == 1]
        assert {r.url for r in some} == {f"http://h1.example/{i}" for i in range(1, 50, 3)}
    files = list((tmp_path / "0" / "archives").iterdir())
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in files)
    assert whole.count(b"WARC/1.1\r\n") == len(pages)


def test_neighbours_share_a_request(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    rows = spark.createDataFrame([(i, "u", f"page {i}") for i in range(40)], "page_id long, url string, html string").coalesce(1)
    index = [r.asDict() for r in warc.write_archives(rows, folder).orderBy("file", "offset").collect()]
    whole = list(warc.read_ranges(iter(index), folder))
    monkeypatch.setattr(warc, "GAP_BYTES", -1)
    assert list(warc.read_ranges(iter(index), folder)) == whole
    assert list(warc.read_ranges(iter([]), folder)) == []


def test_no_id_and_no_pages(spark, tmp_path):
    rows = spark.createDataFrame([(None, "u", "a")], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(rows, f"{tmp_path}/one"), f"{tmp_path}/one").first().page_id is None
    rows = rows.limit(0)
    assert warc.read_records(warc.write_archives(rows, f"{tmp_path}/none"), f"{tmp_path}/none").count() == 0


def test_one_id_on_several_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 300)  # read back by several tasks
    pages = [(3, "a"), (7, "a"), (7, "b"), (7, "c"), (8, "b"), (8, "b")]
    rows = spark.createDataFrame([(i, "u", t) for i, t in pages], "page_id long, url string, html string")
    found = warc.read_records(warc.write_archives(rows, str(tmp_path)), str(tmp_path))
    assert found.rdd.getNumPartitions() > 1
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"")) for r in found.collect()) == [
        (3, 0, b"a"), (7, 0, b"b"), (7, 0, b"c"), (7, 3, b""), (8, 7, b""), (8, 7, b"")
    ]
