"""Remove passages that occur more than once, by blockwise suffix sorting.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts
elsewhere, in the same or another document. Equal strings are neighbours in a
suffix array cut at that length. Building it over the whole corpus would take
many times the corpus in memory and on disk, so it is built in steps:

* A difference cover samples about a tenth of the positions such that any two
  equal strings have a pair of sampled positions at the same place inside them.
  Sampled substrings that occur once rule out the suffixes around them.
* Fingerprints of the suffixes that are left rule out most of the others.
* The rest are dealt into buckets with their bytes, equal strings into the same
  one, and one bucket is sorted at a time. Long ties are resolved by ranks of a
  second, denser cover sample. Only strings with equal bytes count as repeated.

Texts lie in blocks of bounded size. A block sends each value once, and is
answered with one byte for each, so a passage in every document costs no more
than one value for each block.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import pieces, utf8
from quarry.llm.words import mix
from quarry.session import cut_lineage, output_dir

LENGTH = 200
#: A perfect difference set: every difference modulo 133 occurs once.
CYCLE = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
#: The denser cover: every difference modulo 13 occurs once.
STEP = 13
DENSE = (0, 1, 3, 9)
BLOCK_BYTES = 1 << 20
#: Text of the corpus for each group of passages that are compared.
GROUP_BYTES = 1 << 20
#: Values sorted at a time.
BUCKET_VALUES = 2_000_000

_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: The lowest 16 bits of a value are free: 1 for repeated in its block, 15 for its
#: place there, in steps of ``PLACE_BYTES``.
PLACE_BYTES = 1 << 13
_VALUE = np.uint64((1 << 64) - (1 << 16))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: those alike compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(sent: bytes) -> np.ndarray:
    return np.frombuffer(sent, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


class Block:
    """Texts side by side. ``ends`` has the end of each byte's own text."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.n = int(self.sizes.sum())
        self.ends = np.repeat(self.starts + self.sizes, self.sizes)

    def fingerprints(self, at: np.ndarray, length: int) -> np.ndarray:
        """Of the strings of ``length`` bytes at positions ``at``: polynomials in
        ``_BASE``, from differences of running sums."""
        values = _BYTES[np.frombuffer(b"".join(self.texts), np.uint8)] * _powers(_BASE, self.n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return mix((sums[at + length] - sums[at]) * _powers(_INVERSE, self.n)[at]) & _VALUE

    def having(self, length: int, among: np.ndarray) -> np.ndarray:
        """Positions marked in ``among`` whose text goes on for ``length`` bytes."""
        return np.flatnonzero(among & (np.arange(self.n) + length <= self.ends))

    def spread(self, at: np.ndarray, before: int, after: int) -> np.ndarray:
        """Marks all positions from ``before`` bytes before to ``after`` bytes after each of ``at``."""
        change = np.zeros(self.n + 1, np.int32)
        np.add.at(change, np.maximum(at - before, 0), 1)
        np.add.at(change, np.minimum(at + after, self.n), -1)
        return np.cumsum(change[:-1]) > 0


def _answered(values: np.ndarray, answers: list[dict] | None) -> np.ndarray:
    """For each value, the bits that its bucket sent back: 1 repeated, 2 first seen here."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if not len(distinct):
        return np.zeros(0, np.uint8)
    return np.frombuffer(b"".join(a["bits"] for a in answers), np.uint8)[inverse]


def _groups(values: np.ndarray, answers: list[dict]) -> np.ndarray:
    """The groups that the strings of repeated ``values`` go to."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if not len(distinct):
        return np.zeros(0, np.uint8)
    found = b"".join(a["groups"] for a in answers)
    return np.frombuffer(found, f"u{len(found) // len(distinct)}")[inverse]


def _whole(block: Block) -> np.ndarray:
    """Four values for each text, parts of a cryptographic digest."""
    digests = b"".join(hashlib.blake2b(t, digest_size=32).digest() for t in block.texts)
    return np.frombuffer(digests, np.uint64) & _VALUE


def _copies(block: Block, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Texts that occur more than once, and those that aren't a later copy of another."""
    values = _whole(block)
    bits, first = _answered(values, answers).reshape(-1, 4), np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return (bits & 1 > 0).all(axis=1), (first.reshape(-1, 4) & (bits & 2 > 0)).any(axis=1)


def _sampled(block: Block, texts: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    cover = np.zeros(CYCLE, bool)
    cover[list(COVER)] = True
    kept = np.repeat(_copies(block, texts)[1], block.sizes)
    at = block.having(LENGTH - CYCLE + 1, np.resize(cover, block.n) & kept if block.n else kept)
    return at, block.fingerprints(at, LENGTH - CYCLE + 1)


def _suffixes(block: Block, texts: list[dict], samples: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    at, values = _sampled(block, texts)
    near = block.spread(at[_answered(values, samples) & 1 > 0], CYCLE - 1, 1)
    at = block.having(LENGTH, near & np.repeat(_copies(block, texts)[1], block.sizes))
    return at, block.fingerprints(at, LENGTH)


def _passages(block: Block, row: dict) -> dict[tuple[int, bytes], list[int]]:
    """Starts of the passages that these strings form, by group and bytes. All
    strings of one fingerprint are in one group."""
    at, values = _suffixes(block, row["whole"], row["sampled"])
    repeated, out = _answered(values, row["sorted"]) & 1 > 0, {}
    at, groups = at[repeated], _groups(values[repeated], row["groups"])
    if len(at):
        cuts = np.flatnonzero((np.diff(at) > 1) | (groups[1:] != groups[:-1])) + 1
        text, first, last = b"".join(block.texts), np.append(0, cuts), np.append(cuts, len(at)) - 1
        for a, b, g in zip(at[first].tolist(), at[last].tolist(), groups[first].tolist(), strict=True):
            out.setdefault((g, text[a : b + LENGTH]), []).append(a)
    return out


class Suffixes:
    """Texts of one bucket, with the ranks of their dense cover samples.

    ``ranks`` orders the samples by their first 182 bytes: by 13 bytes at first,
    then by the ranks of two samples that follow each other."""

    def __init__(self, text: bytes):
        text += bytes(STEP * 16)
        self.words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,)).astype(np.uint64)
        at = np.arange((len(text) - 7) // STEP - 1)[:, None] * STEP + np.array(DENSE)
        self.ranks = self._pairs(self._ranked(self.words[at]), self._ranked(self.words[at + STEP - 8]))
        for steps in (1, 2, 4, 6):
            self.ranks = self._pairs(self.ranks[:-steps], self.ranks[steps:])
        self.column = np.full(STEP, -1)
        self.column[list(DENSE)] = range(len(DENSE))
        both = [[next(k for k in range(STEP) if {(a + k) % STEP, (b + k) % STEP} <= set(DENSE)) for b in range(STEP)] for a in range(STEP)]
        self.shift = np.array(both)

    @staticmethod
    def _ranked(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1].reshape(values.shape)

    def _pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._ranked(first * (int(second.max()) + 1) + second)

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the strings of ``LENGTH`` bytes at ``a`` and ``b`` have equal bytes:
        up to the next place where both are sampled, by rank, and at the end."""
        shift = self.shift[a % STEP, b % STEP]
        x, y = a + shift, b + shift
        out = self.ranks[x // STEP, self.column[x % STEP]] == self.ranks[y // STEP, self.column[y % STEP]]
        for k in (0, STEP - 9, LENGTH - 18, LENGTH - 10, LENGTH - 8):
            out &= self.words[a + k] == self.words[b + k]
        return out


def occur_once(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, the starts of its strings that start nowhere else in ``texts``."""
    block = Block(texts)
    at = block.having(LENGTH, np.ones(block.n, bool))
    values = block.fingerprints(at, LENGTH)
    order = np.argsort(values, kind="stable")
    at, values, joined = at[order], values[order], b"".join(texts)
    tied = values[1:] == values[:-1]
    equal = tied.copy()
    equal[tied] = Suffixes(joined).equal(at[:-1][tied], at[1:][tied])
    repeated = np.append(equal, False) | np.insert(equal, 0, False)
    # Where different strings share a fingerprint, equal ones needn't be neighbours.
    mixed = np.flatnonzero(np.isin(values, values[1:][tied & ~equal]))
    strings = [joined[i : i + LENGTH] for i in at[mixed].tolist()]
    n = Counter(strings)
    repeated[mixed] = [n[x] > 1 for x in strings]
    once = np.sort(at[~repeated])
    return [x - start for x, start in zip(np.split(once, np.searchsorted(once, block.starts[1:])), block.starts, strict=True)]


def _in_blocks(docs: DataFrame) -> DataFrame:
    """(block, ids, texts), stored in buckets by block, so that answers reach
    their block without moving texts."""
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("texts", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 36
        for batch in batches:
            for piece in pieces(batch, "text", BLOCK_BYTES):
                yield pa.RecordBatch.from_pylist([{"block": block, "ids": piece.column("doc_id").to_pylist(), "texts": utf8(piece)}], schema)
                block += 1

    spark, name = docs.sparkSession, f"text_blocks_{uuid4().hex}"
    blocks = docs.select("doc_id", "text").mapInArrow(run, "block long, ids array<long>, texts array<binary>")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("path", f"{output_dir(spark, 'repeats')}/{name}").option("compression", "zstd").saveAsTable(name)
    table = spark.table(name)
    # The files stay; only the name is needed no more.
    spark.sql(f"DROP TABLE {name}")
    return table


def _ask(blocks: DataFrame, values: Callable[[Block, dict], tuple[np.ndarray, np.ndarray]], expected: int, name: str, groups: int = 0) -> DataFrame:
    """``blocks`` with a column ``name``: for the values of each block, sorted and
    distinct, which are repeated anywhere, and in which of ``groups`` groups, if any.
    ``values`` returns places and values. Buckets are ranges of values, sorted one at a time."""
    buckets = max(1, expected // BUCKET_VALUES)
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64) & _VALUE

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, found = values(Block(row["texts"]), row)
                if groups:
                    found = found | (at // PLACE_BYTES % (1 << 15) << 1).astype(np.uint64)
                found = np.sort(found)
                same = found[1:] & _VALUE == found[:-1] & _VALUE
                distinct = (found | np.append(same, False)[: len(found)])[np.insert(~same, 0, True)[: len(found)]]
                parts = {i: _packed(p) for i, p in enumerate(np.split(distinct, np.searchsorted(distinct, edges))) if len(p)}
                yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([row["block"]] * len(parts), pa.int64()), pa.array(list(parts.values()), pa.binary())], names=["bucket", "block", "sent"])

    def answer(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = [len(r[2]) // 8 for r in rows]
        sent = np.concatenate([_unpacked(r[2]) for r in rows])
        order = np.argsort(sent >> np.uint64(16), kind="stable")
        ranked = sent[order] >> np.uint64(16)
        same = ranked[1:] == ranked[:-1]
        new = np.insert(~same, 0, True)
        bits = np.zeros(len(sent), np.uint8)
        bits[order] = np.append(same, False) | ~new | new.astype(np.uint8) << 1
        bits |= (sent & np.uint64(1)).astype(np.uint8)
        cuts = np.cumsum(sizes)[:-1]
        back = {"block": [r[1] for r in rows], "bucket": pa.array([r[0] for r in rows], pa.int32()), "bits": [b.tobytes() for b in np.split(bits, cuts)]}
        if groups:
            # The group of a value depends on the place where it was seen first.
            place = np.repeat(np.array([r[1] for r in rows], np.uint64), sizes) << np.uint64(15) | sent >> np.uint64(1) & np.uint64(0x7FFF)
            group = np.zeros(len(sent), np.min_scalar_type(groups))
            group[order] = (mix(place[order[new]]) % np.uint64(groups))[np.cumsum(new) - 1]
            back["groups"] = [g[b & 1 > 0].tobytes() for b, g in zip(np.split(bits, cuts), np.split(group, cuts), strict=True)]
        return pa.RecordBatch.from_pydict(back)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, bucket in groupby(rows, lambda row: row[0]):
            yield answer(list(bucket))

    sent = blocks.mapInArrow(send, "bucket int, block long, sent binary").repartition(buckets, "bucket").sortWithinPartitions("bucket", "block")
    back = sent.mapInArrow(sort, "block long, bucket int, bits binary" + (", groups binary" if groups else ""))
    bits = [F.array_sort(F.collect_list(F.struct("bucket", x))).alias(c) for x, c in (("bits", name), ("groups", "groups")) if x in back.columns]
    answers = back.groupBy("block").agg(*bits)
    return blocks.join(cut_lineage(answers), "block", "left")


def _compare(blocks: DataFrame) -> DataFrame:
    """(block, unlike): starts of strings that share the fingerprint of others, but
    not their bytes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(group, text, row["block"], at[0], len(at)) for (group, text), at in _passages(Block(row["texts"]), row).items()]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names=["group", "text", "block", "at", "n"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, group in groupby(rows, lambda row: row[0]):
            n, place = Counter(), {}
            for _, text, block, at, times in group:
                n[text] += times
                place[text] = block, at
            # A passage that was sent twice is repeated as a whole.
            once = zip(n, occur_once(list(n)), strict=True)
            out = [(place[text][0], (place[text][1] + starts).tobytes()) for text, starts in once if n[text] == 1 and len(starts)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names=["block", "starts"])

    sent = blocks.mapInArrow(send, "group long, text binary, block long, at long, n long").repartition("group").sortWithinPartitions("group")
    return cut_lineage(sent.mapInArrow(sort, "block long, starts binary").groupBy("block").agg(F.collect_list("starts").alias("unlike")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept,
    the UTF-8 bytes that are left.

    Null and empty texts have no bytes, and texts shorter than ``LENGTH`` lose
    none. Of repeated passages no occurrence stays, so repeated rows lose all if
    they are long enough. Columns but doc_id and text are ignored.
    """
    blocks = _in_blocks(docs)
    n_bytes = F.aggregate("texts", F.lit(0).cast("long"), lambda a, x: a + F.octet_length(x))
    size, n_texts = (x or 0 for x in blocks.select(F.sum(n_bytes), F.sum(F.size("texts"))).first())
    blocks = _ask(blocks, lambda b, r: (np.zeros(4 * len(b.texts), np.int64), _whole(b)), 4 * n_texts, "whole")
    blocks = _ask(blocks, lambda b, r: _sampled(b, r["whole"]), size * len(COVER) // CYCLE, "sampled")
    blocks = _ask(blocks, lambda b, r: _suffixes(b, r["whole"], r["sampled"]), size // 8, "sorted", 1 + size // GROUP_BYTES)
    blocks = blocks.drop("groups").join(_compare(blocks), "block", "left")
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["texts"])
                at, values = _suffixes(block, row["whole"], row["sampled"])
                at = at[_answered(values, row["sorted"]) & 1 > 0]
                if row["unlike"]:
                    at = np.setdiff1d(at, np.frombuffer(b"".join(row["unlike"]), np.int64))
                gone = block.spread(at, 0, LENGTH)
                gone |= np.repeat(_copies(block, row["whole"])[0] & (block.sizes >= LENGTH), block.sizes)
                out = []
                for doc_id, text, start in zip(row["ids"], row["texts"], block.starts, strict=True):
                    own = gone[start : start + len(text)]
                    if own.any():
                        kept = np.frombuffer(text, np.uint8)[~own].tobytes()
                        runs = int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1]))
                        out.append((doc_id, len(text), len(text) - len(kept), runs, kept))
                    else:
                        out.append((doc_id, len(text), 0, 0, text))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    return blocks.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
