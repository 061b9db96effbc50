"""Shards and Merkle manifests of made-up documents against plain versions."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskloom.llm import manifest
from riskloom.llm.manifest import document_manifest, prove
from riskloom.llm.sharding import document_shards, shard

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, slot int"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    rows = [(i, "é" * draw.randrange(400), draw.choice(["en"] * 6 + ["de", None, "ü", ""]), draw.choice(["a", None]),
             draw.choice([None, 7, -1]), "x", 0) for i in range(1500)]
    rows += [(2000 + i, "copied text", "en", "a", 11, "x", 0) for i in range(900)]
    rows += [(5000, None, "fr", None, None, None, None), (5001, "long " * 4000, "it", "a", 1, "x", 0), (5002, "", "it", "b", 0, "x", 0)]
    return rows + [(6000, "repeated row", "es", "a", 12, "x", 0)] * 300


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_shards_are_nearly_equal_and_do_not_depend_on_partitions(docs, rows):
    result = shard(docs, 7).collect()
    want = sorted((r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in result) == want
    slots, sizes = defaultdict(list), defaultdict(list)
    for r in result:
        slots[r.shard].append(r.slot)
        sizes[r.shard].append(r.size)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    average = sum(map(sum, sizes.values())) / 7
    assert all(abs(sum(s) - average) <= max(map(max, sizes.values())) for s in sizes.values())
    again = shard(docs.repartition(2, "n_chars"), 7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, result))


def test_few_and_no_records(docs):
    assert shard(docs.where("false")).count() == 0
    lone = shard(docs.where("doc_id = 5000")).collect()
    assert [(r.size, r.text_crc32, r.slot) for r in lone] == [(16, 0, 0)]


def test_registered_shards(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = document_shards(spark, str(tmp_path))
    assert result.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert result.agg(F.min("shard"), F.max("shard"), F.max("law"), F.count("grown_shard")).first()[:] == (0, 39, "bytes", 0)


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root and each leaf's siblings with their sides, by plain recursion over levels."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, node in enumerate(at):
            twin = node ^ 1
            if twin < len(nodes):
                paths[leaf].append((twin < node, nodes[twin]))
            else:
                paths[leaf].append((None, ""))
            at[leaf] = node // 2
        nodes = [_hash(*nodes[i: i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def _plain_manifest(rows):
    def leaf(r, extra=0):
        n_chars = None if r[4] is None else r[4] + extra
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], n_chars, r[1])])

    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: _tree([leaf(r) for r in sorted(groups[lang], key=lambda r: r[0])]) for lang in langs}
    root, upper = _tree([trees[lang][0] for lang in langs])
    for lang, above in zip(langs, upper):
        for r, path in zip(sorted(groups[lang], key=lambda r: r[0]), trees[lang][1]):
            own = leaf(r, extra=zlib.crc32(str(r[0]).encode()) % 7 == 0)
            for left, other in path + above:
                own = _hash(other, own) if left else _hash(own, other)
            yield r[0], leaf(r), trees[lang][0], root, _hash(*[other for _, other in path + above]), own, own == root


@pytest.mark.parametrize("levels", [10, 2])
def test_manifest_equals_plain_trees(spark, docs, rows, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    some = rows if levels == 10 else rows[:150]
    docs.sparkSession.createDataFrame(some, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    result = [tuple(r) for r in document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(result) == sorted(_plain_manifest(some))
    assert {r[-1] for r in result} == {True, False}


def test_manifest_of_one_and_no_records(spark):
    one = spark.createDataFrame([(1, None, "ab")], "id long, part string, digest string")
    assert [(r.subroot, r.root, r.path) for r in prove(one, "part", ["id"]).collect()] == [("ab", "ab", [])]
    assert prove(one.where("false"), "part", ["id"]).count() == 0
