"""Links documents whose sets of word n-grams have a Jaccard similarity above a bound, without comparing all pairs.

Similar sets must share one of their first tokens, in any order common to all sets, if enough of them are
looked at: the prefix. The order here puts rare tokens first. A rare token links few sets, so it is indexed
alone. Sets whose prefix runs into frequent tokens are copies of something common, and for these a single
token says little. Their prefix is extended to the whole set and dealt into more parts than two similar sets
can differ in, so that they agree in one part at least; the combination of tokens in each part is indexed. (All combinations of k tokens of a
prefix would be too many, and a few of them would lose links; the parts do neither.)

Copies of one set are joined first and appear once from then on. Sets under one index entry are compared
with a few of them, the centres, not with each other; only where that leaves an entry's sets in separate
components are they compared across these, so no link that joins components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.cell_counts import merged_counts
from adpulse.llm.components import connected_components
from adpulse.llm.textbytes import LOWER, in_parts, mixed, text_slices, window_hashes, word_hashes, word_starts
from adpulse.session import small_batches

#: Token frequencies are kept for 2**23 classes of tokens, by hash.
CLASS_BITS = 23

#: Least bits of a set's parity sketch; larger sets have one to two for each token. Two sets differ in at
#: least as many tokens as their sketches in bits.
SKETCH_BITS = 1024

#: Index entries are counted in 2**26 cells before they are shuffled; those alone in their cell are dropped.
FILTER_BITS = 26

#: Most ids of documents to compare that are sent to every executor, so that no other text is shuffled.
MAX_BROADCAST_ROWS = 2_000_000

#: Entries with more sets get several centres.
LARGE_ENTRY = 16

#: Sets under entries with more than this many are compared in blocks of sketches, not as rows of a join.
BLOCKED_ENTRY = 8
BLOCK = 1024

#: Orders of the nodes, each of which gives an entry another centre.
_TURNS = (0x7FFFFFFFFFFFFFFF, 0x5555555555555555, 0x3333333333333333)


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams; of a shorter text, its whole word sequence."""
    for first, end, data, offs in text_slices(column):
        data = LOWER[data]
        starts, first_word = word_starts(data, offs)
        words = word_hashes(data, starts)
        grams = window_hashes(words, size)
        for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else grams[:0]


def _size_class(n: int, percent: int) -> int:
    """Sets similar enough are in the same class or in neighbouring ones."""
    return int(np.log(n) / np.log(100 / percent) + 1e-9)


def _entries(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of a set: rare tokens of its prefix and, if that holds frequent ones, combinations."""
    n = len(tokens)
    prefix = n + (-percent * n // 100) + 1
    classes = (tokens >> np.uint64(64 - CLASS_BITS)).astype(np.int64)
    rare = tokens[~frequent[classes]][:prefix]
    if len(rare) == prefix:
        return rare
    entries = [rare]
    own = _size_class(n, percent)
    for size_class in (own, own + 1):  # one of the two is shared with every similar set
        largest = int((100 / percent) ** (size_class + 1)) + 1
        parts = (100 - percent) * 2 * largest // (100 + percent) + 1
        part = (mixed(tokens) % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mixed(tokens + np.uint64(1)))
        entries.append(mixed(sums + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size_class + 1)))
    return np.concatenate(entries)


def _parity(tokens: np.ndarray) -> np.ndarray:
    size = max(SKETCH_BITS, 1 << (len(tokens) - 1).bit_length())
    bits = np.bincount((mixed(tokens ^ np.uint64(0xABCDEF)) % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _node(tokens: np.ndarray) -> int | None:
    """A 64-bit hash of a set; null for an empty one."""
    return int(mixed(mixed(tokens).sum(keepdims=True) ^ tokens.sum())[0].view(np.int64)) if len(tokens) else None


def _described(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """For each document: its set's size n, its node and, once in a task for each node, index entries and parity sketch.

    The node is a 64-bit hash of the set, so copies share it.
    """

    seen: set[int] = set()  # starts empty in each task, like the counts

    def classes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        found = [np.zeros(0, np.int64)]
        for tokens in _sets(batch.column(1), size):
            if (node := _node(tokens)) is not None and node not in seen:
                seen.add(node)
                found.append((tokens >> np.uint64(64 - CLASS_BITS)).astype(np.int64))
        yield np.concatenate(found)

    counts = merged_counts(rows, classes, CLASS_BITS)
    mean = counts.mean()
    shared = rows.sparkSession.sparkContext.broadcast(counts > mean + 8 * np.sqrt(mean) + 8)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, seen = shared.value, set()
        for batch in in_parts(batches):
            n, nodes, entries, parity = [], [], [], []
            for tokens in _sets(batch.column(1), size):
                node = _node(tokens)
                new = node is not None and node not in seen
                seen.add(node)
                n.append(len(tokens))
                nodes.append(node)
                entries.append(_entries(tokens, frequent, percent).view(np.int64) if new else None)
                parity.append(_parity(tokens) if new else None)
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (entries, parity)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), pa.array(n, pa.int64()), *lists], ["doc", "node", "n", "entries", "parity"])

    with small_batches(rows.sparkSession):
        described = rows.mapInArrow(describe, "doc long, node long, n long, entries array<long>, parity array<long>").checkpoint()
    shared.destroy()
    return described


def _postings(described: DataFrame) -> tuple[DataFrame, Broadcast]:
    """Columns entry, node and n, without most of the entries that occur once; and the filter that this takes."""
    rows = described.where("entries IS NOT NULL").select("node", "n", "entries")
    cells_of = np.uint64((1 << FILTER_BITS) - 1)  # low bits: a set's prefix holds its least tokens, so their high bits are alike

    def cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield (batch.column(2).flatten().to_numpy().view(np.uint64) & cells_of).astype(np.int64)

    shared = described.sparkSession.sparkContext.broadcast(np.packbits(merged_counts(rows, cells, FILTER_BITS, most=2) > 1))

    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            entries = batch.column(2).flatten()
            found = entries.to_numpy().view(np.uint64) & cells_of
            keep = np.flatnonzero(shared.value[found >> np.uint64(3)] << (found & np.uint64(7)).astype(np.uint8) & 0x80)
            row = pa.array(np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())[keep])
            yield pa.RecordBatch.from_arrays([entries.take(pa.array(keep)), batch.column(0).take(row), batch.column(1).take(row)], ["entry", "node", "n"])

    return rows.mapInArrow(several, "entry long, node long, n long"), shared


def _similar(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of pairs(a, b) of nodes that are similar enough: first by size and sketch, then exactly."""

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("parity").alias(f"p_{name}"))

    def folded(name: str, other: str) -> Column:
        """The sketch at half its size where the other set's is smaller."""
        half = (F.size(name) / 2).cast("int")
        halves = F.zip_with(F.slice(name, 1, half), F.slice(name, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(name) > F.size(other), halves).otherwise(F.col(name))

    differing = F.aggregate(F.zip_with(folded("p_a", "p_b"), folded("p_b", "p_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    near = differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    # Sizes alone rule out most pairs, so only the others are shuffled together with a sketch.
    pairs = pairs.join(side("a").drop("p_a"), "a").join(side("b"), "b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    pairs = pairs.join(side("a").drop("n_a"), "a").where(near).select("a", "b").checkpoint()
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = wanted.join(nodes.select("node", "doc"), "node").checkpoint()
    texts = texts.join(F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_ROWS else wanted, "doc").select("node", "text")
    compared = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            keep = []
            for x, y in zip(_sets(batch.column(2), size), _sets(batch.column(3), size), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with small_batches(nodes.sparkSession):
        return compared.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long").checkpoint()


def _near_in_blocks(rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in different components whose sketches are near, for entries with very many nodes.

    Nodes outside an entry's main component are compared with all nodes that are found beside it, block by
    block, so a task holds two blocks however large the component is.
    """
    found = rows.select("main", "node", "component").distinct().join(nodes.select("node", "n", "parity"), "node").checkpoint()
    outside = found.where("component != main")
    blocks = found.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.ceil(F.count(F.when(F.col("component") != F.col("main"), 1)) / BLOCK).alias("o_blocks"))

    def dealt(side: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(own_blocks)).alias(own)
        return side.join(blocks.where("o_blocks > 0"), "main").select("main", "node", "component", "n", "parity", block, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1)).alias(other))

    def sketches(side: pa.Table) -> np.ndarray:
        return np.stack([np.bitwise_xor.reduce(p.values.to_numpy().reshape(-1, SKETCH_BITS // 64)) for p in side["parity"]]).view(np.uint64)

    def compare(all_: pa.Table, outer: pa.Table) -> pa.Table:
        pairs = [np.zeros((0, 2), np.int64)]
        if len(all_) and len(outer):
            bits, (n, node, component) = sketches(all_), (all_[c].to_numpy() for c in ("n", "node", "component"))
            for sketch, size, own, place in zip(sketches(outer), *(outer[c].to_numpy() for c in ("n", "node", "component")), strict=True):
                near = np.bitwise_count(bits ^ sketch).sum(1, dtype=np.int64) * (100 + percent) <= (n + size) * (100 - percent)
                other = node[near & (component != place)]
                pairs.append(np.stack([np.minimum(other, own), np.maximum(other, own)], 1))
        return pa.table(list(np.concatenate(pairs).T), names=["a", "b"])

    keys = ("main", "block", "o_block")
    left = dealt(found, "block", "blocks", "o_block", "o_blocks").groupBy(*keys)
    right = dealt(outside, "o_block", "o_blocks", "block", "blocks")
    right = right.toDF(*right.columns).groupBy(*keys)  # columns of its own, not those of `left`
    return left.cogroup(right).applyInArrow(compare, "a long, b long")


def _pair(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: its id, n_shingles and component_id, the least id that it is linked to over any number of links.

    Words are runs without ASCII white space, with A-Z in lower case; a document's set holds its distinct
    n-grams of `size` words, or its whole word sequence if it has fewer. Two documents are linked if their
    sets' Jaccard similarity is at least `percent` %. A null text, or one without words, has an empty set
    and is linked with nothing. Ids are integers; rows with a null id are left out.
    """
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    described = _described(texts, size, percent)

    sketches = described.where("parity IS NOT NULL").select("node", "n", "parity").dropDuplicates(["node"])
    nodes = sketches.join(described.groupBy("node").agg(F.min("doc").alias("doc")), "node").checkpoint()

    found, filter_ = _postings(described)
    centres = found.groupBy("entry").agg(F.count("*").alias("size"), F.min("node").alias("centre"), F.max("node").alias("last")).where("centre != last")
    with small_batches(docs.sparkSession):
        postings = found.join(centres.drop("last"), "entry").distinct().checkpoint()
    filter_.destroy()
    turned = [F.min(F.col("node").bitwiseXOR(F.lit(t))).bitwiseXOR(F.lit(t)) for t in _TURNS]
    more = postings.where(F.col("size") > LARGE_ENTRY).groupBy("entry").agg(F.array(*turned).alias("centres"))
    pairs = postings.select("node", "centre").union(postings.join(more, "entry").select("node", F.explode("centres")))
    links = _similar(pairs.where("node != centre").select(*_pair(F.col("node"), F.col("centre"))).distinct(), nodes, texts, size, percent)

    # Entries whose sets are in several components: compare those outside the largest one with the others.
    found = connected_components(links)
    placed = postings.select("entry", "node", "n", "size").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    groups = placed.groupBy("entry", "component").count().groupBy("entry").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("groups"))
    mixed_entries = groups.where("groups > 1").select("entry", F.col("most.component").alias("main")).checkpoint()
    in_blocks = _near_in_blocks(placed.where(F.col("size") > BLOCKED_ENTRY).join(mixed_entries, "entry"), nodes, percent)
    open_ = placed.where(F.col("size") <= BLOCKED_ENTRY).join(mixed_entries, "entry")
    outside = open_.where("component != main").select("entry", *[F.col(c).alias(f"o_{c}") for c in ("node", "n", "component")])
    across = (F.col("component") != F.col("o_component")) & F.expr(f"100 * least(n, o_n) >= {percent} * greatest(n, o_n)") & ((F.col("component") == F.col("main")) | (F.col("node") < F.col("o_node")))
    pairs = open_.join(outside, "entry").where(across).select(*_pair(F.col("node"), F.col("o_node"))).union(in_blocks).distinct()
    links = links.union(_similar(pairs, nodes, texts, size, percent))

    found = connected_components(links).join(nodes.select("node", "doc"), "node")
    least = found.groupBy("component").agg(F.min("doc").alias("least"))
    joined = nodes.select("node", "doc").join(found.join(least, "component").select("node", "least"), "node", "left").select("node", F.coalesce("least", "doc").alias("component"))
    return described.select("doc", "n", "node").join(joined, "node", "left").select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
