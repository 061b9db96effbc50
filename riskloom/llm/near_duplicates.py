"""Near-duplicate documents: a set similarity join along chosen paths of minwise hashes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.llm.graph import components, stored
from riskloom.llm.words import WordHashes, documents, utf8

SHINGLE_WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
#: Minwise hashes of a text, branches at each node, depth of the first nodes and of the last.
HASHES, BRANCHES, FIRST_DEPTH, LAST_DEPTH = 64, 2, 2, 16
#: Nodes up to this size are compared in one piece; blocks of about so many texts that larger ones are cut into.
SMALL_NODE, BLOCK = 64, 512
#: Estimates this many standard errors below the similarity sought are still confirmed on the full sets.
SLACK = 4.0

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS, _TERMS = (np.random.default_rng(5).integers(0, 1 << 64, (2, HASHES), np.uint64) | np.uint64(1))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MIX
    return (values ^ values >> np.uint64(29)) * _MIX


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the word n-grams; of a shorter text, one hash of all its words."""
    size = min(size, len(words))
    if not size:
        return words
    grams = words[:len(words) - size + 1].copy()
    for i in range(1, size):
        grams = _mixed(grams) + words[i:len(words) - size + 1 + i]
    return np.unique(_mixed(grams + np.uint64(size)))


def minwise(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 1 << 14):
        np.minimum(least, (grams[start:start + (1 << 14), None] * _FACTORS + _TERMS).min(axis=0), out=least)
    return least >> np.uint64(32)


def branched(paths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Children of each row's node: the node chooses hash functions, the row's values choose the branches."""
    rows, chosen = np.arange(len(paths)), _mixed(paths)
    first, stride = chosen % np.uint64(HASHES), np.uint64(1) + (chosen >> np.uint64(32)) % np.uint64(HASHES - 1)
    functions = [(first + np.uint64(i) * stride) % np.uint64(HASHES) for i in range(BRANCHES)]
    return np.stack([_mixed(chosen + (f << np.uint64(40)) + hashes[rows, f.astype(np.int64)]) for f in functions], axis=1)


def trees_for(recall: float, similarity: float) -> int:
    """Independent trees needed so that a pair just similar enough shares a node of any depth with this probability."""
    missed = 0.0
    for _ in range(LAST_DEPTH):
        missed = (1 - similarity + similarity * missed) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(missed))


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                              recall: float = RECALL) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose sets of word shingles have a Jaccard similarity of ``similarity`` or more.

    Texts with equal sets are one node of the join. In each of several trees a
    text follows, at every node, the branches named by its values of the hash
    functions which that node chose, so similar texts meet in many nodes and
    others in few. Nodes that are too large branch on; small ones are compared
    pair by pair on their minwise hashes, and likely pairs are confirmed on
    the full sets. A first pass links each text with one partner in each node.
    The second takes the likely pairs that are still in different components
    and compares their nodes on the full sets, so large groups of copies need
    few comparisons and lose no link. Nodes
    of texts so alike that branching does not thin them out are compared with
    their smallest member, then block against block, each two blocks in a task
    of their own.

    One row per document: ``doc_id``, ``text_hash`` (xxhash64 of the text),
    ``n_shingles``, ``component_id``, the smallest doc_id of its group, and
    ``kept``, true for one text of each group. A text without words is linked
    with nothing; a row without an id joins a group only as a copy of a text
    that has one; equal rows are copies with equal results.
    """
    sets = stored(_sketches(docs, shingle_words, trees_for(recall, similarity)), "sketches")
    linked = sets.where("n_shingles > 0 and doc_id is not null")
    nodes = stored(linked.groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("own"), F.first("paths").alias("paths"), F.first("hashes").alias("hashes"))
        .select("own.*", "fingerprint", "paths", "hashes").withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    small, crowded = _members(nodes)
    likely = similarity - SLACK * math.sqrt(similarity * (1 - similarity) / HASHES)

    first = _compared(small, likely).union(_with_smallest(crowded, likely)).distinct()
    first = stored(first, "pairs")
    links = stored(_confirmed(first, docs, nodes, shingle_words, similarity), "links")
    groups = components(links)
    small, crowded = (members.join(groups, "node", "left").select("path", "node", "hashes", F.coalesce("component", "node").alias("component"))
                      for members in (small, crowded))
    rest = stored(_apart(small.union(_block_pairs(stored(crowded, "crowded"))), likely), "apart")
    groups = components(links.union(_linked_within(rest, docs, nodes, shingle_words, similarity)))

    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("least"))
    found = sets.select("doc_id", "text_hash", "n_shingles", "fingerprint") \
        .join(named.join(least, "component").select("fingerprint", "least"), "fingerprint", "left")
    alone = (F.col("n_shingles") == 0) | F.col("least").isNull()
    return found.select(
        "doc_id", "text_hash", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        (alone | F.struct("doc_id", "text_hash").eqNullSafe(F.col("least"))).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one text of each near-duplicate group, all columns kept; equal rows become one."""
    kept = near_duplicate_components(docs).where("kept").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_hash"] == kept["text_hash"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def _sketches(docs: DataFrame, shingle_words: int, trees: int) -> DataFrame:
    schema = T.StructType([docs.schema["doc_id"], T.StructField("text_hash", T.LongType())]) \
        .add("n_shingles", "long").add("fingerprint", "binary").add("paths", T.ArrayType(T.LongType())).add("hashes", "binary")
    types = to_arrow_schema(schema)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sizes, prints, least = [], [], []
            for text in utf8(batch.column(2)):
                grams = shingles(known.of(text.lower().split()), shingle_words)
                sizes.append(len(grams))
                prints.append(np.array([grams.sum(), _mixed(grams).sum()], np.uint64).tobytes())
                least.append(minwise(grams))
            hashes = np.array(least, np.uint64).reshape(-1, HASHES)
            paths = np.tile(_mixed(np.arange(1, trees + 1, dtype=np.uint64)), (len(sizes), 1))
            for _ in range(FIRST_DEPTH):
                paths = branched(paths.reshape(-1), np.repeat(hashes, paths.shape[1], axis=0)).reshape(len(sizes), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(list(paths.view(np.int64)), types.field("paths").type),
                 pa.array([row.tobytes() for row in hashes.astype(np.uint8)], pa.binary())], schema=types)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string")).mapInArrow(sketch, schema)


def _members(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that share a tree node with others, as (``path``, ``node``, ``hashes``, ``size``): of small nodes, and of crowded ones.

    A large node branches on. A child with more than half of its texts is
    crowded: from there on, branching would add more rows than it saves.
    """

    def shared(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "path")

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            children = branched(paths, _matrix(batch.column(2)).astype(np.uint64)).view(np.int64).reshape(-1)
            own = np.repeat(np.arange(batch.num_rows), BRANCHES)
            yield pa.RecordBatch.from_arrays([pa.array(children), *[batch.column(i).take(own) for i in (1, 2, 3)]],
                                             names=["path", "node", "hashes", "parent"])

    start = shared(nodes.select(F.explode("paths").alias("path"), "node")).join(nodes.select("node", "hashes"), "node")
    level = stored(start.select("path", "node", "hashes", "size"), "tree-nodes")
    small, large = level.where(F.col("size") <= SMALL_NODE), level.where(F.col("size") > SMALL_NODE)
    crowded = level.where("false")
    for _ in range(FIRST_DEPTH, LAST_DEPTH):
        if large.isEmpty():
            break
        children = large.select("path", "node", "hashes", "size").mapInArrow(branch, "path long, node long, hashes binary, parent long")
        level = stored(shared(stored(children, "branches")), "tree-nodes")
        found, alike = level.select("path", "node", "hashes", "size"), 2 * level["size"] > level["parent"]
        small = small.union(found.where(level["size"] <= SMALL_NODE))
        crowded = crowded.union(found.where((level["size"] > SMALL_NODE) & alike))
        large = found.where((level["size"] > SMALL_NODE) & ~alike)
    return small, crowded.union(large)


def _block_pairs(crowded: DataFrame) -> DataFrame:
    """The members of crowded nodes once for each pair of blocks they are in, with a ``path`` for each pair.

    The texts of a node's largest component are linked already, so their blocks
    only meet those of the other texts.
    """
    main = crowded.groupBy("path", "component").agg(F.count("*").alias("n")).groupBy("path") \
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size")).where("size > main.n")
    linked, inner = F.col("component") == F.col("main.component"), F.ceil(F.col("main.n") / BLOCK)
    outer, draw = F.ceil((F.col("size") - F.col("main.n")) / BLOCK), F.xxhash64("node")
    return crowded.join(main, "path").select(
        "path", "node", "hashes", "component", F.when(linked, F.pmod(draw, inner)).otherwise(inner + F.pmod(draw, outer)).alias("block"),
        F.explode(F.sequence(F.when(linked, inner).otherwise(F.lit(0).cast("long")), inner + outer - 1)).alias("other")) \
        .where("block <> other").select(F.xxhash64("path", F.least("block", "other"), F.greatest("block", "other")).alias("path"),
                                        "node", "hashes", "component")


def _matrix(hashes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(hashes.to_pylist()), np.uint8).reshape(-1, HASHES)


def _likely_rows(table: pa.Table, likely: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of likely pairs within each tree node, by their distance in the table; the later row comes first."""
    paths, groups, hashes = table.column("path").to_numpy(), table.column("component").to_numpy(), _matrix(table.column("hashes"))
    shift = 1
    while len(rows := np.flatnonzero(paths[shift:] == paths[:-shift])):
        rows = rows[groups[rows] != groups[rows + shift]]
        rows = rows[(hashes[rows] == hashes[rows + shift]).mean(axis=1) >= likely]
        yield rows + shift, rows
        shift += 1


def _by_path(members: DataFrame) -> DataFrame:
    return members.repartition("path").sortWithinPartitions("path", "node")


def _compared(members: DataFrame, likely: float) -> DataFrame:
    """Each text of each tree node with its smallest likely partner there, as pairs ``a`` > ``b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            nodes, partner = table.column("node").to_numpy(), np.full(table.num_rows, -1)
            for later, earlier in _likely_rows(table, likely):
                partner[later] = earlier
            found = np.flatnonzero(partner >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(nodes[partner[found]])], names=["a", "b"])

    return _by_path(members.select("path", "node", "hashes", F.col("node").alias("component"))).mapInArrow(compare, "a long, b long") \
        .where("a <> b")


def _apart(members: DataFrame, likely: float) -> DataFrame:
    """The members (``path``, ``node``) with a likely partner of another component in their tree node."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            found = np.zeros(table.num_rows, bool)
            for later, earlier in _likely_rows(table, likely):
                found[later] = found[earlier] = True
            yield from table.select(["path", "node"]).filter(pa.array(found)).to_batches()

    return _by_path(members).mapInArrow(compare, "path long, node long")


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables that never part a tree node."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            paths = table.column(0).to_numpy()
            cut = int(np.flatnonzero(paths != paths[-1]).max(initial=-1)) + 1
            if cut:
                yield table.slice(0, cut).combine_chunks()
            rest = table.slice(cut)
    if rest is not None:
        yield rest.combine_chunks()


def _with_smallest(large: DataFrame, likely: float) -> DataFrame:
    """Likely pairs of each text and the smallest one in its tree node."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = pa.array((_matrix(batch.column(2)) == _matrix(batch.column(3))).mean(axis=1) >= likely)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(alike), batch.column(1).filter(alike)], names=["a", "b"])

    least = large.groupBy("path").agg(F.min(F.struct("node", "hashes")).alias("least"))
    return large.join(least, "path").where(F.col("node") > F.col("least.node")) \
        .select("node", F.col("least.node").alias("b"), "hashes", F.col("least.hashes").alias("other")) \
        .mapInArrow(compare, "a long, b long")


def _texts(wanted: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts (``node``, ``text``) of the wanted nodes."""
    keys = wanted.distinct().join(nodes.select("node", "doc_id", "text_hash"), "node")
    return stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
                  .join(keys, ["doc_id", "text_hash"]).select("node", "text"), "texts")


def _confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    texts, percent = _texts(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, nodes), round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = WordHashes(), (None, None)
        grams = lambda text: shingles(known.of(text.lower().split()), shingle_words)
        for batch in batches:
            similar = []
            for b, left, right in zip(batch.column(1).to_pylist(), utf8(batch.column(2)), utf8(batch.column(3))):
                last = last if last[0] == b else (b, grams(right))
                own, other = grams(left), last[1]
                both = len(np.intersect1d(own, other, assume_unique=True))
                similar.append(100 * both >= percent * (len(own) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(similar, pa.bool_())) for i in (0, 1)], names=["a", "b"])

    return pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b") \
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a") \
        .select("a", "b", "left", "right").mapInArrow(confirm, "a long, b long")


def _linked_within(members: DataFrame, docs: DataFrame, nodes: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """All members of each tree node compared on their full shingle sets; each is linked with the smallest it can reach there."""
    percent = round(100 * similarity)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for table in _whole_nodes(batches):
            paths, own = table.column("path").to_numpy(), table.column("node").to_numpy()
            starts = np.flatnonzero(np.append(True, paths[1:] != paths[:-1]))
            for start, end in zip(starts, np.append(starts[1:], len(paths))):
                sets = [shingles(known.of(text.lower().split()), shingle_words)
                        for text in utf8(table.column("text").slice(start, end - start).combine_chunks())]
                both, sizes = common_sizes(sets), np.array([len(s) for s in sets])
                linked, reach = 100 * both >= percent * (sizes[:, None] + sizes - both), np.arange(len(sets))
                while (nearer := np.where(linked, reach, len(sets)).min(axis=1)).sum() < reach.sum():
                    reach = nearer
                yield pa.RecordBatch.from_arrays([pa.array(own[start:end]), pa.array(own[start:end][reach])], names=["a", "b"])

    texts = _texts(members.select("node"), docs, nodes)
    return _by_path(members.join(texts, "node").select("path", "node", "text")).mapInArrow(link, "a long, b long").where("a <> b")


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets, as products of their incidence rows."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    values, owner, column = values[times > 1], owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order, width, total = np.argsort(column, kind="stable"), 1 << 14, np.zeros((len(sets), len(sets)))
    bounds = np.searchsorted(column[order], np.arange(0, len(values) + width, width))
    for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = np.zeros((len(sets), width), np.float32)
        part[owner[order[start:end]], column[order[start:end]] - i * width] = 1
        total += part @ part.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total.astype(np.int64)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document by word pairs; the smallest doc_id of a group is kept."""
    found = near_duplicate_components(documents(spark, folder), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
