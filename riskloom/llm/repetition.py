"""Quality rules on repetition within a text, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import WordHashes, documents, utf8

#: Words that a repeated passage has at least, and the largest share of a text that such passages may cover.
LEAST_WORDS, MOST_COVERED = 8, 0.3
#: The longest single passage allowed, as a share of the text and in words.
LONGEST_SHARE, LONGEST_WORDS = 0.15, 200
MIN_DOCUMENT_WORDS = 50

_BLOCK_WORDS = 1 << 18
_SYMBOLS = b"#*$%&|<>"
_NOT_WORD_STARTS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def repetition(text: Column) -> Column:
    """Counts of words, symbols, repeated lines and repeated passages of each text, as a struct.

    ``covered_words`` counts the words inside any passage of at least
    ``LEAST_WORDS`` words that occurs twice in the text (overlaps and first
    occurrences included), ``longest_repeat`` the words of the longest such
    passage; ``n_repeat_words`` is the same cover for windows of three words.
    A null or empty text has zero everywhere.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in _FIELDS))
    def measure(texts: pa.Array) -> pa.Array:
        hashes, parts = WordHashes(), []
        for block in _blocks(utf8(texts)):
            words = [text.split() for text in block]
            sizes = np.array([len(w) for w in words], np.int64)
            lines = [[line for line in text.split(b"\n") if line.strip()] for text in block]
            parts.append(np.stack([
                sizes,
                [len(text.translate(None, _NOT_WORD_STARTS)) for text in block],
                [len(text) - len(text.translate(None, _SYMBOLS)) for text in block],
                [len(own) - len(set(own)) for own in lines],
                *repeats(hashes.of([w for own in words for w in own]), sizes, LEAST_WORDS)]))
        counts = np.concatenate(parts, axis=1) if parts else np.zeros((len(_FIELDS), 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(row, pa.int64()) for row in counts], names=list(_FIELDS))

    return measure(text)


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts whose suffixes are sorted together: about a quarter of a million words, or one longer text."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > 6 * _BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def repeats(hashes: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words in repeated 3-word windows, words in repeats of ``least`` words or more, longest repeat.

    ``hashes`` holds the words of all texts in a row. One suffix array sorts
    them; every text ends in a mark of its own and counts as its own alphabet,
    so passages shared by different texts are no repeats.
    """
    texts, total = len(sizes), int(sizes.sum()) + len(sizes)
    owner = np.repeat(np.arange(texts), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    codes = np.zeros(total, np.int64)
    inner = np.ones(total, bool)
    inner[ends] = False
    codes[inner] = np.unique(hashes, return_inverse=True)[1] + 1
    order, levels = _suffix_array(owner * (codes.max(initial=0) + 1) + codes)

    triple = np.flatnonzero(inner)
    triple = triple[triple + 2 < total]
    key = levels[1][triple].astype(np.int64) * total + levels[0][triple + 2]
    by_key = np.argsort(key)
    same = key[by_key][1:] == key[by_key][:-1]
    twice = np.zeros(len(triple), bool)
    twice[by_key[1:][same]] = twice[by_key[:-1][same]] = True
    windows = _covered(triple[twice], np.full(twice.sum(), 3), total)

    shared = _common_prefix(order[:-1], order[1:], levels)
    longest = np.zeros(total, np.int64)
    np.maximum.at(longest, order[:-1], shared)
    np.maximum.at(longest, order[1:], shared)
    long_enough = np.flatnonzero(longest >= least)
    passages = _covered(long_enough, longest[long_enough], total)
    per_text = lambda values: np.bincount(owner, values, texts).astype(np.int64)
    top = np.zeros(texts, np.int64)
    np.maximum.at(top, owner[long_enough], longest[long_enough])
    return per_text(windows), per_text(passages), top


def _suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in sorted order, by prefix doubling, and each doubling's ranks.

    In ``levels[k]`` two suffixes share a rank exactly when their first 2**k
    words agree. Only suffixes that still tie are sorted again.
    """
    order = np.argsort(codes, kind="stable")
    slots = np.arange(len(codes))
    rank = np.empty(len(codes), np.int32)
    key, levels, step, tied = codes[order], [], 0, order
    while True:
        first = np.ones(len(tied), bool)
        first[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(first)
        rank[tied] = slots[starts][np.cumsum(first) - 1]
        levels.append(rank.copy())
        alone = first & np.append(first[1:], True)
        tied, slots = tied[~alone], slots[~alone]
        step = 1 << len(levels) - 1
        if not len(tied) and len(levels) > 1:
            return order, levels
        key = rank[tied].astype(np.int64) * len(codes) + rank[tied + step]
        again = np.argsort(key, kind="stable")
        tied, key = tied[again], key[again]
        order[slots] = tied


def _common_prefix(left: np.ndarray, right: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes."""
    length = np.zeros(len(left), np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right, own = left[live], right[live], np.zeros(len(live), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        own += (levels[k][left + own] == levels[k][right + own]).astype(np.int64) << k
    length[live] = own
    return length


def _covered(starts: np.ndarray, lengths: np.ndarray, total: int) -> np.ndarray:
    """Whether each position lies in the union of the spans."""
    edges = np.bincount(starts, minlength=total + 1) - np.bincount(starts + lengths, minlength=total + 1)
    return np.cumsum(edges)[:total] > 0


def passes(measured: Column) -> Column:
    """Whether a text measured by ``repetition`` passes all rules."""
    return ~base_failed(measured) & (measured["covered_words"] <= MOST_COVERED * measured["n_words"]) \
        & (measured["longest_repeat"] <= F.least(F.lit(LONGEST_WORDS), LONGEST_SHARE * measured["n_words"]))


def base_failed(measured: Column) -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return (measured["n_words"] < MIN_DOCUMENT_WORDS) | (100 * measured["n_repeat_words"] > 50 * measured["n_words"])


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures of each document and whether the rules keep it."""
    measured = documents(spark, folder).select("doc_id", repetition(F.col("text")).alias("m"))
    return measured.select("doc_id", *[F.col("m")[name].alias(name) for name in _FIELDS],
                           base_failed(F.col("m")).alias("base_failed"), passes(F.col("m")).alias("kept"))
