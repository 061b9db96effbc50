"""How the word use of each source differs from the other sources and from its whole language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.words import documents, utf8
from riskloom.session import scratch_path

#: Documents of its language that a term must occur in; ranks kept of a source's most telling terms.
LEAST_DOCUMENTS, MOST_TERMS = 3, 200
#: Shares are whole numbers of PARTS parts; its two factors keep products within 64 bits.
PARTS = 1_000_000_000
PART_FACTORS = 32_000, 31_250
#: Bytes of text whose terms are sorted at once, and cells (terms times sources) compared at once.
CHUNK_BYTES, BLOCK_CELLS = 8 << 20, 1 << 21

_BREAK = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
_IN_TERM = np.array([_BREAK.match(bytes([byte])) is None for byte in range(256)])
_COUNTS = "lang string, source string, term string, n long, docs long"


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of each term, per task, language and source.

    A term is a run of ASCII letters and characters beyond ASCII; only A-Z are
    lower-cased. Missing texts, languages and sources count as empty text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            names = sorted(set(keys))
            number = {key: i for i, key in enumerate(names)}
            group = np.fromiter((number[key] for key in keys), np.int64, len(keys))
            langs, sources = (pa.array(column, pa.string()) for column in zip(*names)) if names else (None, None)
            texts = utf8(batch.column(2))
            for own in _chunks(np.argsort(group, kind="stable"), texts):
                for terms, at, n, seen in _count_chunk([texts[i] for i in own], group[own]):
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(at)), sources.take(pa.array(at)), _strings(terms), pa.array(n), pa.array(seen)],
                        names=["lang", "source", "term", "n", "docs"])

    whole = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")]
    return docs.select(*whole).mapInArrow(count, _COUNTS)


def _chunks(order: np.ndarray, texts: list[bytes]) -> Iterator[np.ndarray]:
    """The texts' numbers in runs of about CHUNK_BYTES; a longer text stands alone."""
    ends = np.cumsum([len(texts[i]) for i in order])
    first = 0
    while first < len(order):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield order[first:last]
        first = last


def _count_chunk(texts: list[bytes], group: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per width of packed terms: the distinct terms of each group, with occurrences and documents."""
    if len(texts) > 1 or len(texts[0]) <= 2 * CHUNK_BYTES:
        for terms, doc in _packed(texts):
            yield _runs(terms, group[doc], doc, np.ones(len(doc), np.int64))
        return
    # One very long text: count its pieces, then add up what they found.
    found: dict[int, list] = {}
    for piece in _pieces(texts[0]):
        for terms, doc in _packed([piece]):
            terms, _, n, _ = _runs(terms, doc, doc, np.ones(len(doc), np.int64))
            found.setdefault(terms.shape[1], []).append((terms, n))
    for parts in found.values():
        terms, n = map(np.concatenate, zip(*parts))
        doc = np.zeros(len(n), np.int64)
        yield _runs(terms, group[doc], doc, n)


def _pieces(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        stop = _BREAK.search(text, start + CHUNK_BYTES)
        end = stop.start() if stop else len(text)
        yield text[start:end]
        start = end


def _packed(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Terms as rows of zero-padded bytes, with their text's number, a table for each width.

    Terms of up to 8 and up to 16 bytes fill one and two 64-bit words; longer
    ones go to tables whose widths double, so padding at most doubles them.
    """
    joined = b"\0".join(texts).lower()
    used = _IN_TERM[np.frombuffer(joined, np.uint8)]
    edges = np.flatnonzero(np.diff(used, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return
    doc = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, "right")
    width, longest, below = 8, lengths.max(), 0
    padded = np.frombuffer(joined + bytes(2 * int(longest) + 8), np.uint8)
    while below < longest:
        own = np.flatnonzero((lengths > below) & (lengths <= width))
        if len(own):
            terms = np.lib.stride_tricks.sliding_window_view(padded, width)[starts[own]]
            terms *= np.arange(width) < lengths[own, None]
            yield terms, doc[own]
        below, width = width, 2 * width


def _runs(terms: np.ndarray, group: np.ndarray, doc: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort the terms and count runs. The sort is stable, so groups and documents stay in order within a term."""
    if terms.shape[1] <= 16:
        words = terms.view(">u8").astype(np.uint64)
        order = _radix_order(words)
        words = words[order]
        new = (words[1:] != words[:-1]).any(axis=1)
    else:
        words = terms.view(f"S{terms.shape[1]}").ravel()
        order = np.argsort(words, kind="stable")
        words = words[order]
        new = words[1:] != words[:-1]
    group, doc = group[order], doc[order]
    new_run = np.append(True, new | (group[1:] != group[:-1]))
    new_doc = new_run | np.append(True, doc[1:] != doc[:-1])
    first = np.flatnonzero(new_run)
    return terms[order[first]], group[first], np.add.reduceat(times[order], first), np.add.reduceat(new_doc.astype(np.int64), first)


def _radix_order(words: np.ndarray) -> np.ndarray:
    """Stable order of rows of 64-bit words, from the lowest 16 bits up; numpy sorts 16-bit numbers by radix."""
    order = np.arange(len(words))
    for column in reversed(range(words.shape[1])):
        for shift in range(0, 64, 16):
            digit = (words[:, column] >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _strings(terms: np.ndarray) -> pa.Array:
    """Zero-padded rows as text; terms hold no zero bytes."""
    used = terms != 0
    ends = np.append(0, np.cumsum(used.sum(axis=1))).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(terms), pa.py_buffer(ends), pa.py_buffer(terms[used]))
    return text.cast(pa.string())


def _share(n: str, total: str, terms: str) -> Column:
    """1 + floor(PARTS * (n + 1) / (total + terms)), in whole numbers of any size."""
    whole = F.lit(PARTS).cast("decimal(10,0)") * (F.col(n) + 1).cast("decimal(20,0)")
    return F.call_function("div", whole, (F.col(total) + F.col(terms)).cast("decimal(20,0)")) + 1


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Compare each source's shares of the terms of its language with the other sources and the whole language.

    Rows with ``part`` = 'pair' give, for each other source of the language
    (``item``), the sum over all kept terms of (p - q)^2 / q, rounded down per
    term. Rows with ``part`` = 'term' give the terms that the source uses more
    than its language does, highest first, up to ``most_terms``. Shares are
    smoothed by one occurrence a term.

    A source without terms still gets its pair rows, all 0 if the language has
    no kept terms. Repeated rows count as separate documents; other columns
    are ignored; an empty table gives no rows.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "source-terms")
    term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")) \
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                                     F.collect_list(F.struct("source", "n")).alias("uses")) \
        .where(F.col("docs") >= least_documents).drop("docs").write.parquet(path)
    terms = spark.read.parquet(path)
    uses = terms.select("lang", "term", "lang_n", F.inline("uses"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]).distinct() \
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])

    p, q = F.col("p"), F.col("q")
    telling = uses.join(groups, ["lang", "source"]) \
        .withColumns({"p": _share("n", "total", "terms"), "q": _share("lang_n", "lang_total", "terms")}).where(p > q) \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                F.call_function("div", (p - q) * (p - q), q).alias("value"))
    return _ranked(telling).where(F.col("rank") <= most_terms).unionByName(_ranked(_pairs(terms, groups)))


def _ranked(rows: DataFrame) -> DataFrame:
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(best))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language, summed by blocks of terms.

    The groups go to every task; they are as many as the square root of the rows returned for them.
    """
    sizes: dict[str, dict[str, tuple]] = {}
    for row in groups.orderBy("lang", "source").collect():
        sizes.setdefault(row.lang, {})[row.source] = (row.total, row.terms)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, uses = np.array(batch.column(0).to_pylist(), object), batch.column(1)
            for lang in set(langs):
                own, sources = np.flatnonzero(langs == lang), sizes[lang]
                step = max(1, BLOCK_CELLS // len(sources))
                for i in range(0, len(own), step):
                    shares = _share_table(uses.take(pa.array(own[i: i + step])), sources)
                    for source, p in zip(sources, shares):
                        value = ((p - shares) ** 2 // shares).sum(axis=1)
                        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(sources), "source": [source] * len(sources),
                                                          "item": list(sources), "value": value})

    found = terms.select("lang", "uses").mapInArrow(compare, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    other = groups.select("lang", F.col("source").alias("item"))
    return groups.select("lang", "source").join(other, "lang").where("source != item") \
        .join(found, ["lang", "source", "item"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))


def _share_table(uses: pa.ListArray, sources: dict[str, tuple]) -> np.ndarray:
    """Share of each term (columns) in each source (rows); a source that lacks a term counts 0 occurrences."""
    place = {source: i for i, source in enumerate(sources)}
    flat = uses.flatten()
    term = np.repeat(np.arange(len(uses)), uses.value_lengths())
    counts = np.ones((len(sources), len(uses)), np.int64)
    names = flat.field("source").dictionary_encode()
    row = np.array([place[name] for name in names.dictionary.to_pylist()], np.int64)[names.indices]
    counts[row, term] += flat.field("n").to_numpy()
    size = np.array([total + terms for total, terms in sources.values()], np.int64)[:, None]
    whole, rest = np.divmod(counts * PART_FACTORS[0], size)
    return 1 + whole * PART_FACTORS[1] + rest * PART_FACTORS[1] // size


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources differ most in their words, and by which terms, within each language."""
    return divergence(documents(spark, folder))
