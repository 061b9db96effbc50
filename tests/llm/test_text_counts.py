"""Token counts, packing and repetition rules on small tables made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.packing import pack
from riskloom.llm.repetition import base_failed, passes, repetition
from riskloom.llm.token_counts import token_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length int, ids string, m int"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    alphabet = list("ab'sTé \n\t  \x1c\x85\xa0　!?#12İßΣ😀漢") + ["<|endoftext|>", "'ll", "\r\n", "  ", "the "]
    odd = ["".join(draw.choices(alphabet, k=draw.randint(0, 40))) for _ in range(300)]
    return [None, "", " ", "word", *odd, " ".join(draw.choices(["one", "two.", "Three"], k=30_000)), "x" * 50_000, "word"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i or None, t, None, None, None, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)


def encoded(name, texts):
    from tokenizers import Tokenizer
    return [e.ids for e in Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_whole_text_encoding(docs, texts, name):
    rows = docs.select("doc_id", token_count(F.col("text"), tokenizer_path(name)).alias("n")).collect()
    assert {r.doc_id or 0: r.n for r in rows} == {i: len(ids) for i, ids in enumerate(encoded(name, texts))}


def test_packed_pieces_rebuild_every_document_without_padding(docs, texts):
    rows = pack(docs.repartition(3, "doc_id"), tokenizer_path("word_bpe_49k.json"), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length * 4 == len(r.ids)
        pieces[r.doc_id or 0].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(encoded("word_bpe_49k.json", texts)):
        own = sorted(pieces[i])
        assert b"".join(p[1] for p in own) == np.array([*ids, 2], "<u4").tobytes()
        assert {p[2] for p in own} == {len(ids) + 1}
    short = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
        short += end < 256
    assert short <= 3 * 8


def test_packing_repeated_rows_and_no_rows(docs):
    path = tokenizer_path("word_bpe_49k.json")
    twice = docs.where("doc_id = 3").union(docs.where("doc_id = 3"))
    assert pack(twice, path).agg(F.sum("length")).head()[0] == 2 * pack(docs.where("doc_id = 3"), path).agg(
        F.sum("length")).head()[0]
    assert pack(docs.where("false"), path).count() == 0
    with pytest.raises(ValueError):
        pack(docs, path, capacity=1000)


def brute_repeats(text, least):
    words = text.encode().split()
    cover = {}
    for size in (3, least):
        counts = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
        cover[size] = {j for i in range(len(words) - size + 1) if counts[tuple(words[i:i + size])] > 1
                       for j in range(i, i + size)}
    longest = least - 1
    while any(n > 1 for n in Counter(tuple(words[i:i + longest + 1]) for i in range(len(words) - longest)).values()):
        longest += 1
    return len(cover[3]), len(cover[least]), longest if longest >= least else 0


def test_repetition_equals_brute_force(spark):
    draw = random.Random(7)
    texts = [" ".join(draw.choices("abcd", k=draw.randint(0, 60))) for _ in range(60)]
    texts += ["a " * 200, "x y z " * 40 + "\n\n|#é w\n|#é w \n|#é w", "", "a b", "q", "one\xa0word \x1c b"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for row in table.select("doc_id", repetition(F.col("text")).alias("m")).collect():
        text, m = texts[row.doc_id], row.m
        assert (m.n_repeat_words, m.covered_words, m.longest_repeat) == brute_repeats(text, 8), text
        words = text.encode().split()
        assert (m.n_words, m.word_chars) == (len(words), sum(len(w.decode()) for w in words))
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert m.n_dup_lines == len(lines) - len(set(lines))
        assert m.n_symbols == sum(text.count(c) for c in "#*$%&|<>")


def test_rules_keep_prose_and_reject_repetition(spark):
    draw = random.Random(9)
    prose = " ".join(f"w{draw.randrange(10_000)}" for _ in range(400))
    passage = " ".join(f"p{draw.randrange(10_000)}" for _ in range(250))
    notices = [" ".join(f"n{draw.randrange(10_000)}" for _ in range(20)) for _ in range(8)]
    rows = [(1, prose), (2, prose[:800] + " buy this now" * 300), (3, None), (4, "too short"),
            (5, f"{prose} {prose} {passage} {passage}"), (6, f"{prose} {passage} {prose[::-1]} {passage}"),
            (7, " ".join([prose, *notices, *notices[::-1]])), (8, f"{prose} {notices[0]} {prose[::-1]} {notices[0]}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    m = repetition(F.col("text"))
    kept = {r.doc_id: (r.k, r.b) for r in table.select("doc_id", passes(m).alias("k"), base_failed(m).alias("b")).collect()}
    assert kept == {1: (True, False), 2: (False, True), 3: (False, True), 4: (False, True), 5: (False, True),
                    6: (False, False), 7: (False, False), 8: (True, False)}
    many = table.where("doc_id = 7").select(m.alias("m")).head().m  # 320 of 720 words in repeats of 20: only their cover is too large
    assert (many.covered_words, many.n_words, many.longest_repeat) == (320, 720, 20)
    assert table.where("false").select(passes(m)).count() == 0


def test_checksum_is_unsigned_crc32(spark):
    ids = np.array([1, 2, 49407], "<u4").tobytes()
    got = spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).head()[0]
    assert got == zlib.crc32(ids)
