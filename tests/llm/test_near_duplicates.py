"""Near-duplicate groups against all pairs of a made-up corpus."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.graph import components
from riskloom.llm.near_duplicates import near_duplicate_components


def brute_components(sets, percent=80):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(sets))]


def word_sets(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_all_pairs(spark, size):
    draw = random.Random(size)
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two\n", "é É", "é é"]
    for _ in range(40):  # chains of copies, each a little further from the first
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(20, 200))]
        for _ in range(draw.randrange(1, 8)):
            texts.append(" ".join(words))
            for _ in range(max(1, len(words) // draw.choice([15, 25, 60]))):
                words[draw.randrange(len(words))] = f"n{draw.randrange(10_000)}"
    base = [f"b{i}" for i in range(150)]
    for _ in range(300):  # one large group
        words = list(base)
        for _ in range(draw.randrange(0, 6)):
            words[draw.randrange(150)] = f"n{draw.randrange(10_000)}"
        texts.append(" ".join(words))
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, node long").repartition(3)
    got = {r.doc_id: r for r in near_duplicate_components(table, size).collect()}
    sets = [word_sets(t, size) for t in texts]
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == brute_components(sets)


def test_pairs_within_a_crowd_of_filled_in_templates(spark):
    draw = random.Random(3)
    form = [f"f{i}" for i in range(60)]
    texts = []
    for _ in range(1500):  # forms filled in differently, alike by their common words only; every tenth has a close copy
        words = form + [f"n{draw.randrange(10**9)}" for _ in range(18)]
        texts.append(" ".join(words))
        if len(texts) % 11 == 10:
            texts.append(" ".join(words[:-5] + [f"n{draw.randrange(10**9)}" for _ in range(5)]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in near_duplicate_components(table, 2).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components([word_sets(t, 2) for t in texts])


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(5, "a b c"), (5, "a b c"), (3, "a b c"), (None, "a b c"), (None, None), (3, "x y"), (7, "p q r")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_components(table, 2).collect()), key=str)
    assert got == sorted([(5, 3), (5, 3), (3, 3), (None, 3), (None, None), (3, 3), (7, 7)], key=str)
    assert near_duplicate_components(table.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(
        spark.createDataFrame([(900, 901), (5, 5), (901, 950)], "a long, b long"))
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(300)}, 900: 900, 901: 900, 950: 900}
    assert components(edges.where("false")).count() == 0
