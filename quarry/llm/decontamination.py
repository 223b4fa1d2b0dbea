"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and each window is a
set of word shingles. A document holds a window only if it holds all its
shingles, so one of them, the prefix, is enough to find every candidate. The
rarest shingle over all documents makes the shortest candidate lists. Candidates
must then have room for the window before and after the shingle, and the words
there must be exactly those of the window.

Documents are filtered by a bitmap of fixed size before the join, so nothing
that is broadcast grows with the benchmark or the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import map_texts, utf8
from quarry.llm.words import WordHashes, gram_hashes, plain_words
from quarry.session import cut_lineage

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: log2 of the bits in the filter; 2048 rows of 4 kB.
FILTER_BITS = 26

_CANDIDATES = "candidates array<struct<shingle:long,position:int,before:int,context:string>>"


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, words, n_words, shingle, at): each shingle of each window; a
    shorter item is one window."""

    def cut(batch: pa.RecordBatch) -> dict:
        rows, hashes = [], WordHashes()
        for item, text in zip(batch.column("item_id").to_pylist(), utf8(batch), strict=True):
            words = plain_words(text)
            for i in range(max(1, len(words) - size + 1) if words else 0):
                window = words[i : i + size]
                shingles = gram_hashes(hashes.of(window), min(SHINGLE_WORDS, len(window))).view(np.int64).tolist()
                rows += [(item, b" ".join(window).decode(), len(window), x, at) for at, x in enumerate(shingles)]
        return dict(enumerate(zip(*rows, strict=True) if rows else [[]] * 5))

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return map_texts(items, cut, "item_id string, words string, n_words int, shingle long, at int")


def _filter_bit(shingle: Column) -> Column:
    return F.shiftrightunsigned(shingle, 64 - FILTER_BITS)


def shingle_filter(shingles: DataFrame) -> np.ndarray:
    """Bitmap of the ``shingle`` column, of the same size for any number of rows."""
    bit = _filter_bit(F.col("shingle")) + 1  # Spark numbers bits and buckets from 1
    parts = shingles.groupBy(F.bitmap_bucket_number(bit).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 32768 * 4096, np.uint8)
    for k, bits in parts.collect():
        out[(k - 1) * 4096 : k * 4096] = np.frombuffer(bits, np.uint8)
    return out


def _found(words: list[bytes], hashes: WordHashes, bits: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of a document that pass the filter, and their first words."""
    values, places, h = [], [], hashes.of(words)
    for size in sizes:
        grams = gram_hashes(h, size)
        bit = grams >> np.uint64(64 - FILTER_BITS)
        at = np.flatnonzero(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
        values.append(grams[at].view(np.int64))
        places.append(at)
    return np.concatenate(values), np.concatenate(places)


def shingle_counts(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """(shingle, n): how often each of ``shingles`` stands in all documents, if it does."""
    bits = docs.sparkSession.sparkContext.broadcast(shingle_filter(shingles))

    def count(batch: pa.RecordBatch) -> dict:
        hashes = WordHashes()
        found = [_found(plain_words(x), hashes, bits.value, sizes)[0] for x in utf8(batch)]
        return dict(enumerate(np.unique(np.concatenate(found), return_counts=True)))

    return map_texts(docs.select("text"), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document the words inside any occurrence of a benchmark window.

    Returns doc_id, text_hash, n_words, n_hit, items (distinct ids as strings,
    sorted) for every row of ``docs``; repeated rows are counted each by itself.
    Null and empty texts have no words; items without words match nothing, and
    an item without an id is searched for but not listed.
    """
    spark = docs.sparkSession
    windows = cut_lineage(item_windows(benchmark, window))
    sizes = sorted(min(SHINGLE_WORDS, r.n_words) for r in windows.select("n_words").distinct().collect())
    sizes = list(dict.fromkeys(sizes)) or [SHINGLE_WORDS]
    counts = shingle_counts(docs, windows, sizes)
    rarest = F.min_by(F.struct("shingle", "at"), F.struct(F.coalesce("n", F.lit(0)), "shingle", "at"))
    prefixes = windows.select("words", "n_words", "shingle", "at").distinct().join(counts, "shingle", "left")
    prefixes = prefixes.groupBy("words", "n_words").agg(rarest.alias("p")).select("words", "n_words", "p.*")
    prefixes = cut_lineage(prefixes)
    bits = spark.sparkContext.broadcast(shingle_filter(prefixes))

    def scan(batch: pa.RecordBatch) -> dict:
        hashes, n_words, candidates = WordHashes(), [], []
        for text in utf8(batch):
            words = plain_words(text)
            n_words.append(len(words))
            candidates.append([
                {"shingle": x, "position": i, "before": min(i, window), "context": b" ".join(words[max(0, i - window) : i + window]).decode()}
                for x, i in zip(*(a.tolist() for a in _found(words, hashes, bits.value, sizes)), strict=True)
            ])
        return {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_words": n_words, "candidates": candidates}

    scanned = map_texts(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), scan, f"doc_id long, text_hash long, n_words long, {_CANDIDATES}")
    scanned = cut_lineage(scanned.withColumn("row", F.monotonically_increasing_id()))

    start = F.col("position") - F.col("at")
    there = F.slice(F.split("context", " "), F.col("before") - F.col("at") + 1, F.col("n_words"))
    hits = (
        scanned.select("row", F.inline("candidates"))
        .join(prefixes, "shingle")
        .where((F.col("before") >= F.col("at")) & (F.array_join(there, " ") == F.col("words")))
        .select("row", "words", start.alias("start"), (start + F.col("n_words")).alias("end"))
    )
    hits = cut_lineage(hits)
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.least("end", F.coalesce(F.max("end").over(earlier), "start")))
    covered = hits.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    names = windows.select("words", "item_id").distinct()
    items = hits.select("row", "words").distinct().join(names, "words").groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return (
        scanned.drop("candidates")
        .join(covered, "row", "left")
        .join(items, "row", "left")
        .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window. Rows are
    told apart by id and text, so that null and repeated ids do no harm."""
    found = contamination(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), "text_hash").distinct()
    return docs.join(found, docs.doc_id.eqNullSafe(found.hit_id) & (F.xxhash64(docs.text) == found.text_hash), "left_anti")
