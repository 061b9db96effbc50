"""Web archives against the zipfile module, vector search against brute force; all rows are made up."""

import base64
import hashlib
import io
import random
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import web_archive
from riskloom.llm.vector_search import nearest, quantised
from riskloom.session import scratch_path


def test_archives_return_every_page(spark):
    big = "é<p>" * 40_000
    rows = [(1, "http://a/ b\n", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", big), (5, "u", big),
            (None, "u", "same"), (6, "u", "a\r\n\r\nb"), (0, "http://é/?q=%20", "only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit("clash"))
    listed = web_archive.write_archives(pages.repartition(3), "page_id", "url", "html", scratch_path(spark, "test"))
    read = web_archive.read_archives(listed).collect()
    wanted = []
    for key, _, html in rows:
        data = (html or "").encode()
        first = min(k for k, _, h in rows if (h or "") == (html or "") and k is not None)
        wanted.append((str(key) if key is not None else None, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                       None if key == first else str(first), data if key == first else None))
    got = [(r.id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) if r.payload else r.payload) for r in read]
    order = lambda row: tuple(map(str, row[:4]))
    assert [tuple(x if not isinstance(x, bytearray) else bytes(x) for x in g) for g in sorted(got, key=order)] == sorted(wanted, key=order)
    assert {r.record_type for r in read if r.refers_to} == {"revisit"}
    assert all(zipfile.ZipFile(r.path.removeprefix("file:")).testzip() is None for r in listed.collect())


def test_small_payloads_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    listed = web_archive.write_archives(pages, "page_id", "url", "html", scratch_path(spark, "test"), least_bytes=3)
    assert {(r.id, r.refers_to) for r in web_archive.read_archives(listed).collect()} == {("1", None), ("2", None), ("3", None), ("4", "3")}
    none = web_archive.write_archives(pages.where("false"), "page_id", "url", "html", scratch_path(spark, "test"))
    assert none.count() == 0 and web_archive.read_archives(none).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_directory_of_plain_and_zip64_files(wide):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.comment = b"a note"
        for name, method in (("a/é.txt", zipfile.ZIP_STORED), ("b", zipfile.ZIP_DEFLATED)):
            info = zipfile.ZipInfo(name)
            info.compress_type = method
            with archive.open(info, "w", force_zip64=wide) as out:
                out.write(name.encode() * 50)
        if wide:  # more entries than the plain end record can count
            for i in range(70_000):
                archive.writestr(str(i), b"")
    found = web_archive.members(file, len(file.getvalue()))
    assert len(found) == (70_002 if wide else 2)
    at = web_archive.data_offset(file, found[0])
    assert file.getvalue()[at:at + found[0].size] == "a/é.txt".encode() * 50
    with pytest.raises(ValueError):
        web_archive.data_offset(file, found[1])
    with pytest.raises(ValueError):
        web_archive.members(io.BytesIO(b"text"), 4)


def test_search_equals_brute_force(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-1.0, -0.37, 0.0, 0.2, 0.9, 3.1]) for _ in range(5)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [float("nan")] * 5), (303, [float("inf")] * 5), (304, [1.0]),
             (None, [1.0] * 5), (7, rows[7][1]), (8, rows[9][1]), (305, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", quantised(F.col("embedding")).alias("x"))
    got = nearest(table, table.where("vec_id % 20 = 0"), "vec_id", "x", top=7).orderBy("query_id", "rank").collect()
    usable = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and len(v) == 5]
    wanted = []
    for q, x in usable:
        if q % 20 == 0:
            scores = sorted((-int(x @ y), i) for i, y in usable if i != q)[:7]
            wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert [tuple(r) for r in got] == sorted(wanted)
    assert nearest(table.where("false"), table, "vec_id", "x").count() == 0
    assert nearest(table, table.where("false"), "vec_id", "x").count() == 0
    assert nearest(table.where("vec_id < 3"), table.where("vec_id = 1"), "vec_id", "x").count() == 2
