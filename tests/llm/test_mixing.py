"""Mixing on made-up documents: targets, permutations and the texts taken."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.mixing import mix, permuted, with_targets


def test_targets_share_the_excess_by_weight(spark):
    def targets(sizes):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        return {r.source: r.target for r in with_targets(rows).collect()}

    assert targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}
    assert targets({"a": 0, None: 0}) == {"a": 0.0, None: 0.0}
    assert targets({}) == {}
    uneven = targets({"a": 10, "b": 1000, "c": 1000, "d": 5})
    assert (uneven["a"], uneven["d"]) == (20.0, 10.0)
    assert sum(uneven.values()) == pytest.approx(1.5 * 2015) and uneven["b"] == pytest.approx(1995)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(permuted(np.arange(size), size, [1, 2])) == list(range(size))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(draw.randrange(0, 120))), "en", "hot" if i % 2 else f"s{i % 5}", 1) for i in range(400)]
    rows += [(400, None, "en", "hot", 1), (401, "", "en", None, 1), (402, "  é \n b ", None, None, 1), (None, "one two", "en", "only", 1),
             (403, "word " * 9000, "en", "s1", 1), (404, "same row", "en", "s1", 1), (404, "same row", "en", "s1", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(4, "doc_id")


def test_each_source_comes_near_its_target(docs):
    mixture = mix(docs, ["doc_id", "text", "lang", "source", "size"], block_words=16, shard_words=4000)
    shares = mixture.shares().toPandas()
    assert len(shares) == docs.count() and (shares["taken"] <= 2 * shares["size"]).all()
    by_source = shares.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert np.allclose(by_source["target"], by_source["taken"], rtol=0.001, atol=17)
    again = mix(docs.repartition(7, "text"), ["doc_id"], block_words=16, shard_words=4000).shares().toPandas()
    assert sorted(map(str, again.itertuples(index=False))) == sorted(map(str, shares.itertuples(index=False)))
    texts = mixture.texts(["doc_id", "text", "size"]).toPandas()
    whole = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    words = Counter()
    for doc_id, text, _ in texts.itertuples(index=False):
        doc_id = None if doc_id != doc_id else doc_id
        assert text.encode() in whole[doc_id]
        words[doc_id] += len(text.encode().split())
    taken = Counter()
    for r in shares.itertuples():
        taken[None if r.doc_id != r.doc_id else r.doc_id] += r.taken
    assert +words == +taken
    assert mixture.slots.select("shard").distinct().count() > 1


def test_mix_of_nothing(docs):
    mixture = mix(docs.where("false"), ["text"])
    assert mixture.shares().count() == 0 and mixture.texts(["text"]).count() == 0
    silent = mix(docs.where(F.col("doc_id") == 401), ["text"])
    assert [tuple(r) for r in silent.shares().collect()] == [(401, 0, 0, 0.0, 0)] and silent.texts(["text"]).count() == 0


def test_a_source_smaller_than_a_block_comes_near_its_target(spark):
    rows = [(1, "word " * 1000, "a"), (2, "few " * 90, "b"), (3, "more " * 700, "c")]
    shares = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).shares().collect()
    assert all(r.taken == pytest.approx(r.target, abs=256 if r.size > 256 else 1) for r in shares)
