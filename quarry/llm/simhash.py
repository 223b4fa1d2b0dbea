"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``RADIUS`` of 64 bits are linked. Cut into
more blocks than that, two linked fingerprints agree in some of the blocks, so
fingerprints are dealt into shards by the values of a few blocks and each shard
is searched by itself. A shard's BK-tree keeps children by their Hamming distance
to the parent, and a search follows only the edges that the triangle inequality
leaves open. A shard with very many fingerprints is split: its parts each make a
tree, and each tree goes to the tasks that hold the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import map_texts, utf8
from quarry.llm.components import components
from quarry.session import cut_lineage

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in one tree; more are split over several.
TREE_SIZE = 20_000
#: Blocks are chosen so that a shard holds about this many on average.
SHARD_SIZE = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if over half the shingle hashes have it set."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - size]] if len(words) > size else [0]
    last = ends[size - 1 :] or ends[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):
        block = [digest(joined[a : b - 1], SEED) for a, b in zip(starts[at : at + 65536], last[at : at + 65536], strict=True)]
        ones += np.unpackbits(np.array(block, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row as a signed integer."""

    def run(batch: pa.RecordBatch) -> dict:
        bits = np.array([fingerprint(x, size) for x in utf8(batch)], np.uint64)
        return {"doc_id": batch.column("doc_id"), "bits": bits.view(np.int64)}

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, bits long")


class BkTree:
    """Integers by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, bits: int, item: int) -> None:
        node = self.root
        if node is None:
            self.root = bits, item, {}
            return
        while child := node[2].get(d := (node[0] ^ bits).bit_count()):
            node = child
        node[2][d] = bits, item, {}

    def within(self, bits: int, radius: int) -> Iterator[int]:
        """Items at most ``radius`` bits from ``bits``."""
        nodes = [self.root] if self.root else []
        while nodes:
            near, item, children = nodes.pop()
            d = (near ^ bits).bit_count()
            if d <= radius:
                yield item
            if children:
                nodes += [child for edge, child in children.items() if d - radius <= edge <= d + radius]


def _spanning_links(rows: list[tuple[int, int, bool, bool]], radius: int) -> list[tuple[int, int]]:
    """Links that join the documents of one shard as all their links would.
    rows: bits, document, whether it is in the tree, whether it searches."""
    tree, parent = BkTree(), {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    links = []
    same = all(r[2] and r[3] for r in rows)
    for bits, item, _, _ in () if same else (r for r in rows if r[2]):
        tree.add(bits, item)
    for bits, item, _, searches in rows:
        for other in tree.within(bits, radius) if searches else ():
            if (a := root(item)) != (b := root(other)):
                parent[max(a, b)] = min(a, b)
                links.append((item, other))
        if same:
            tree.add(bits, item)
    return links


def near_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): enough links between ``nodes`` (bits, node), whose bits are
    distinct, to connect all those within ``radius`` bits of each other."""
    total, blocks = nodes.count(), radius + 1
    while total > SHARD_SIZE << (64 * (blocks - radius) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(zip(edges, edges[1:], strict=False), blocks - radius)]
    keys = F.array(*(F.struct(F.lit(i).alias("i"), F.col("bits").bitwiseAND(m - (m >> 63 << 64)).alias("value")) for i, m in enumerate(masks)))
    dealt = nodes.select("bits", "node", F.explode(keys).alias("shard"))
    large = dealt.groupBy("shard").agg(F.ceil(F.count("*") / TREE_SIZE).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    pairs = dealt.join(large, "shard", "left").fillna(1, "parts").withColumn("own", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = pairs.select(
        F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        "bits",
        "node",
        (F.col("own") <= F.col("other")).alias("in_tree"),
        (F.col("own") >= F.col("other")).alias("searches"),
    )

    def as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = None, []
        for batch in batches:
            links: list[tuple[int, int]] = []
            for key, bits, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != task:
                    links += _spanning_links(rows, radius) if len(rows) > 1 else []
                    task, rows = key, []
                rows.append((bits % (1 << 64), *row))
            yield as_batch(links)
        yield as_batch(_spanning_links(rows, radius))

    return pairs.repartition("task").sortWithinPartitions("task").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``docs``; component_id is the
    least doc_id that its links reach, itself included.

    Null and empty texts have fingerprint zero, linked like any other. Rows that
    share an id count as one document. A row without an id links nothing; it gets
    the component of its fingerprint, or null if no other row has that.
    """
    marked = cut_lineage(fingerprints(docs, size))
    nodes = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("node")))
    shared = marked.dropna().distinct().join(nodes, "bits").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    several = marked.dropna().distinct().groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("a"))
    links = near_links(nodes.dropna(), radius).unionByName(shared.join(several, "a", "left_semi"))
    roots = components(links).withColumnRenamed("root", "component")
    of_bits = nodes.join(roots, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(of_bits, "bits", "left").select("doc_id", "bits", "component_id")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id.

    Of its rows, those that repeat a text are dropped. A row without an id stays
    only if its group has no row with one, and then as the only row of the group.
    """
    found = cut_lineage(near_duplicates(docs))
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    one = docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    nameless = docs.where("doc_id is null")
    if nameless.isEmpty():
        return one
    # Here a text's hash serves as its id, and a fingerprint as its own node.
    hashed = nameless.dropDuplicates(["text"]).withColumn("doc_id", F.xxhash64("text"))
    marked = fingerprints(hashed).select("bits", F.col("doc_id").alias("text_hash"), F.lit(False).alias("named"))
    named = found.where("doc_id is not null").select("bits", F.lit(None).cast("long").alias("text_hash"), F.lit(True).alias("named"))
    nodes = cut_lineage(marked.unionByName(named).groupBy("bits").agg(F.min("text_hash").alias("text_hash"), F.max("named").alias("named")))
    roots = components(near_links(nodes.select("bits", F.col("bits").alias("node")))).select(F.col("node").alias("bits"), "root")
    groups = nodes.join(roots, "bits", "left").groupBy(F.coalesce("root", "bits")).agg(F.min("text_hash").alias("doc_id"), F.max("named").alias("named"))
    alone = hashed.join(groups.where("not named"), "doc_id", "left_semi").withColumn("doc_id", F.lit(None).cast("long"))
    return one.unionByName(alone)
