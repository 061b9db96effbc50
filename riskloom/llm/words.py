"""Texts as words, hashes and tokenizer pieces, for use inside tasks.

A word is a run of bytes other than the six ASCII white-space characters, so
``bytes.split()`` finds exactly the words of a UTF-8 text, and ``bytes.lower()``
lower-cases A-Z only.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A worker forgets what it has memorised about words beyond this many, which bounds its memory.
MEMO_WORDS = 600_000
#: Hashes are cheap to compute again, so fewer are memorised, and none of words longer than this many bytes.
MEMO_HASHES, MEMO_LENGTH = 100_000, 64

_RUN_PIECES = 64
_UNICODE_SPACE = r"[^\S\x1c-\x1f]"
_PIECE = re.compile(rf"{_UNICODE_SPACE}*[\S\x1c-\x1f]+|{_UNICODE_SPACE}+")


def documents(spark, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def in_remainder(key: str, divisor: int, remainder: int) -> Column:
    """Whether crc32 of the key as text leaves this remainder; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor == remainder


def labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """The documents with a label, for at most ``most`` labels: those with the smallest hashes of their doc_id.

    That bound makes the labels small enough to broadcast, so no text is shuffled.
    """
    return docs.join(F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)), "doc_id")


def utf8(texts: pa.Array) -> list[bytes]:
    """Each text's UTF-8 bytes; a null text is empty."""
    return pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()


class WordHashes(dict):
    """64-bit hash of each word looked up; those of short words are remembered for the next time."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= MEMO_LENGTH:
            if len(self) >= MEMO_HASHES:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=2)
def tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return Tokenizer.from_file(path)


class PieceIds(dict):
    """Token ids of text pieces, as little-endian 32-bit bytes.

    Texts are split where white space begins, a boundary that byte-level and
    word-level BPE never merge across, so the pieces' ids in a row are the ids
    of the whole text. Each distinct piece is encoded once, in batches of about
    ``batch_bytes``, however long the text that it came from.
    """

    def __init__(self, path: str, batch_bytes: int = 1 << 20):
        super().__init__()
        self.tokenizer = tokenizer(path)
        self.batch_bytes = batch_bytes

    def encoded(self, texts: list[str]) -> Iterator[list[bytes]]:
        """The ids of each text's pieces. Known pieces are looked up only once, which is most of the work."""
        for group in _by_size(texts, self.batch_bytes):
            if len(self) >= MEMO_WORDS:
                self.clear()
            pieces = [_PIECE.findall(text) for text in group]
            found = [list(map(self.get, own)) for own in pieces]
            gaps = [[i for i, ids in enumerate(own) if ids is None] for own in found]
            for batch in _by_size({own[i] for own, places in zip(pieces, gaps) for i in places}, self.batch_bytes):
                self._encode(batch)
            for own, ids, places in zip(pieces, found, gaps):
                for i in places:
                    ids[i] = self[own[i]]
                yield ids

    def _encode(self, pieces: list[str]) -> None:
        """Encode pieces joined to runs, which is faster than one by one, and share out the ids.

        A piece that starts without white space or ends with it could merge
        with its neighbour, so it makes a run of its own.
        """
        joins = [piece for piece in pieces if piece[0].isspace() and piece[0] not in "\x1c\x1d\x1e\x1f"
                 and not piece[-1].isspace()]
        runs = [joins[i: i + _RUN_PIECES] for i in range(0, len(joins), _RUN_PIECES)]
        runs += [[piece] for piece in set(pieces).difference(joins)]
        for run, code in zip(runs, self.tokenizer.encode_batch(list(map("".join, runs)), add_special_tokens=False)):
            ids = np.array(code.ids, "<u4").tobytes()
            if len(run) == 1:
                self[run[0]] = ids
                continue
            starts = [start for start, _ in code.offsets]
            begin = 0
            for piece, end in zip(run, accumulate(map(len, run))):
                cut = 4 * bisect_left(starts, end)
                self[piece] = ids[begin:cut]
                begin = cut


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    """The piece ids that this Python worker has gathered; later tasks go on with them."""
    return PieceIds(path)


def _by_size(texts, most: int) -> Iterator[list[str]]:
    """Runs of texts with about the same total length; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch
