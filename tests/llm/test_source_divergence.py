"""Word-use divergence of made-up documents against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm import source_divergence
from riskloom.llm.source_divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term int"


def plain(rows, least, most):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        own = {source: counts[lang, source] for at, source in groups if at == lang}
        own[None] = sum(own.values(), Counter())
        totals = {source: sum(c[t] for t in kept) for source, c in own.items()}
        share = {source: {t: 1 + 10**9 * (c[t] + 1) // (totals[source] + len(kept)) for t in kept} for source, c in own.items()}
        for source in own.keys() - {None}:
            p = share[source]
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item) for item, q in share.items() if item not in (None, source)]
            terms = [((p[t] - share[None][t]) ** 2 // share[None][t], t) for t in kept if own[source][t] and p[t] > share[None][t]]
            for part, values, top in (("pair", pairs, None), ("term", terms, most)):
                best = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:top]
                found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(best, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["a", "The", "THE", "été", "ÉTÉ", "naïve", "eight888", "exactly", "eightchr", "ninechars", "sixteencharacter",
             "seventeencharacte", "x" * 40, "y" * 33, "語" * 30, "a_b", "don't", "ß", " ", "z`z"]
    rows = [(i, " ".join(draw.choices(words, range(1, len(words) + 1), k=draw.randrange(40))), draw.choice(["en", "de", None, ""]),
             draw.choice(["hot"] * 5 + ["a", "b", None]), 1) for i in range(300)]
    return rows + [(300, None, "fr", "a", 1), (301, "", "fr", "b", 1), (302, "alone", "it", "a", 1), (302, "alone", "it", "a", 1),
                   (303, "long text " * 3000, "en", "c", 1), (304, "w" * 5000 + " " + "v" * 70, "en", "c", 1)]


def test_equals_plain_counting(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    result = [tuple(r) for r in divergence(docs, most_terms=7).collect()]
    assert len(result) == len(set(result)) and set(result) == plain(rows, 3, 7)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = b"one two two " * 500 + b"z" * 900 + b" One"
    whole = {bytes(t).strip(b"\0"): (int(n), int(d)) for terms, _, n, d in source_divergence._count_chunk([text], np.zeros(1, int))
             for t, n, d in zip(terms, n, d)}
    monkeypatch.setattr(source_divergence, "CHUNK_BYTES", 100)
    pieces = {bytes(t).strip(b"\0"): (int(n), int(d)) for terms, _, n, d in source_divergence._count_chunk([text], np.zeros(1, int))
              for t, n, d in zip(terms, n, d)}
    assert whole == pieces == {b"one": (501, 1), b"two": (1000, 1), b"z" * 900: (1, 1)}


def test_no_documents(spark, rows):
    assert divergence(spark.createDataFrame(rows, SCHEMA).where("false")).count() == 0
