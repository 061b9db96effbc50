"""The jobs over whole tables against plain versions: columns, limits, held-out shares and query sets. All rows are made up."""

import base64
import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha1

import numpy as np
import pytest

from riskloom.llm import language_model, mixing, near_duplicates, packing, quality, repetition, token_counts, toxicity, vector_search, web_archive

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    known = [f"Word{i}" for i in range(300)] + ["#tag", "naïve", "語語", "\xa0"]
    texts = [" ".join(draw.choices(known, k=draw.choice([3, 60, 90, 700]))) for _ in range(90)]
    texts += [t.replace("Word7 ", "word8 ", 1) for t in texts[:25]] + texts[:10] + [None, "", " \n\t", "one", "One"]
    texts += ["\n".join(["same line here"] * 30), "a b c d " * 40]
    return [(3 * i, text, draw.choice(["en", "de"]), draw.choice(["a", "a", "b", None]), len(text or "")) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(4)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int("Word1" in (r[1] or "")), int(i % 3 == 0)) for i, r in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(i, f"http://site/{i}", draw.choice(["<p>é</p>", "<p>b</p>", "", None, f"<p>{i}</p>"])) for i in range(60)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{path}/pages.parquet")
    vectors = [(i, [draw.choice([draw.uniform(-1, 1), 0.5]) for _ in range(6)]) for i in range(350)] + [(400, None), (500, [float("nan")] * 6)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def _rows(table):
    return {r[0]: r for r in table.collect()}


def _remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def _tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts(spark, folder, rows):
    tokens = _tokenizer("byte_bpe_50k.json")
    got = _rows(token_counts.document_token_counts(spark, folder))
    for doc_id, text, *_ in rows:
        n = len(tokens.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[doc_id]) == (doc_id, len((text or "").encode()), n, n > 512)
    assert {r.over_limit for r in got.values()} == {True, False}


def test_source_mix(spark, folder, rows):
    got = _rows(mixing.document_mix(spark, folder))
    sizes = Counter()
    for doc_id, text, _, source, _ in rows:
        assert got[doc_id].size == len(_words(text)) and 0 <= got[doc_id].taken <= 2 * got[doc_id].size
        sizes[source] += got[doc_id].size
    for source in sizes:
        own = [got[r[0]] for r in rows if r[3] == source]
        assert {r.source_size for r in own} == {sizes[source]} and sum(r.taken for r in own) == pytest.approx(own[0].target, abs=257)


def test_web_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {payload: min(i for i, p in pages.items() if p == payload) for payload in pages.values()}
    want = {(i, len(p), base64.b32encode(sha1(p).digest()).decode(), "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
            for i, p in pages.items()}
    assert {tuple(r) for r in web_archive.archived_pages(spark, folder).collect()} == want


def test_near_duplicate_components(spark, folder, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    reach = {doc_id: doc_id for doc_id in sets}
    for _ in range(6):
        for a, own in sets.items():
            for b, other in sets.items():
                if own and other and 100 * len(own & other) >= 80 * len(own | other):
                    reach[a] = min(reach[a], reach[b])
    got = _rows(near_duplicates.document_components(spark, folder))
    assert {tuple(r) for r in got.values()} == {(i, len(s), reach[i], reach[i] == i) for i, s in sets.items()}


def test_quality_rules(spark, folder, rows):
    got = _rows(repetition.document_quality_rules(spark, folder))
    for doc_id, text, *_ in rows:
        words, seen, copies = _words(text), set(), 0
        for line in (text or "").split("\n"):
            copies += line in seen and bool(_words(line))
            seen.add(line)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated), failed)
        assert not (failed and r.kept)
    assert any(r.kept for r in got.values())


def test_packed_sequences(spark, folder, rows):
    tokens, pieces, sequences = _tokenizer("word_bpe_49k.json"), {}, {}
    for r in packing.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, text, *_ in rows:
        ids, at = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 4096


def test_nearest_embeddings(spark, folder):
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    vectors = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in stored.items() if v and not np.isnan(v).any()}
    want = set()
    for query in (i for i in vectors if i % 100 == 0):
        best = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)[:10]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.nearest_embeddings(spark, folder).collect()} == want


def test_language_model_scores(spark, folder, rows):
    tokens = {r[0]: [*_words(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in rows}
    counts = Counter(t for i, own in tokens.items() if _remainder(i, 7) != 2 for t in own)
    total = sum(counts.values())
    got = _rows(language_model.document_scores(spark, folder))
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (_remainder(i, 7) == 2, len(own), sum(counts[t] > 0 for t in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


@pytest.mark.parametrize("job, divisor, remainder", [(toxicity.document_toxicity, 4, 2), (quality.document_quality_scores, 5, 0)])
def test_classifiers_report_every_document(spark, folder, rows, job, divisor, remainder):
    got = _rows(job(spark, folder))
    assert sorted(got) == [r[0] for r in rows]
    for i, r in got.items():
        assert r.held_out == (_remainder(i, divisor) == remainder) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
