"""Find phrases whose words occur together more than their parts suggest.

Counting every phrase of a corpus would send most of the corpus several times,
though much of it repeats and most phrases are rare. So it is done in steps:

* Prefix-free parsing cuts each text into chunks where a hash of two neighbouring
  words has a certain remainder. Equal passages are thus cut alike, wherever they
  stand. A chunk is followed by the first words of the next, as many as a phrase
  can reach over, and each phrase belongs to the chunk that it starts in. Equal
  chunks are kept once, with their number.
* Phrases are counted in the distinct chunks, weighted by that number. Filters of
  fixed size (see ``count_filter``) first tell which phrases can be frequent at
  all, shorter ones before longer ones; only these are counted exactly. Of single
  words only those of frequent pairs are, as no other word is part of a phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import map_texts, utf8
from quarry.llm.count_filter import CountFilter, count_filter, occurrences
from quarry.llm.words import mix
from quarry.session import output_dir

LONGEST = 4
#: Stands for a place that no phrase crosses; this byte never occurs in UTF-8.
BREAK = b"\xff"
#: Average number of words of a chunk, a power of two.
CHUNK_WORDS = 64
#: Bytes of chunks that are counted together.
BATCH_BYTES = 8 << 20
SCORE_UNIT = 2_000_000

#: ASCII letters in lower case; punctuation and line ends part pieces, tabs part words.
_MARKS = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))


class _Hashes(dict):
    """64-bit hashes of words, computed once per word; it starts anew when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def chunks(text: bytes, hashes: dict[bytes, int]) -> Iterator[tuple[bytes, int]]:
    """(words, number of words that the chunk owns) of each chunk of a text."""
    words = text.translate(_MARKS).replace(b"\n", b" " + BREAK + b" ").split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    cuts = np.flatnonzero(mix(h[:-1] + mix(h[1:])) & np.uint64(CHUNK_WORDS - 1) == 0) + 1
    for a, b in zip([0, *cuts], [*cuts, len(words)], strict=True):
        if b > a:
            yield b" ".join(words[a : b + LONGEST - 1]), int(b - a)


def distinct_chunks(docs: DataFrame) -> DataFrame:
    """(lang, chunk, own, n): each distinct chunk of a language and how often it
    occurs, written to the shared folder."""
    hashes = _Hashes()

    def parse(piece: pa.RecordBatch) -> dict:
        found: Counter = Counter()
        for lang, text in zip(piece.column("lang").to_pylist(), utf8(piece), strict=True):
            found.update((lang, *c) for c in chunks(text, hashes))
        return dict(zip(("lang", "chunk", "own", "n"), zip(*((*k, n) for k, n in found.items()), strict=True), strict=True)) if found else {"lang": [], "chunk": [], "own": [], "n": []}

    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = map_texts(docs, parse, "lang string, chunk binary, own int, n bigint")
    path = output_dir(docs.sparkSession, "chunks")
    found.groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n")).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _hashes_of(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class _Words:
    """The words of many chunks side by side, with a break after each chunk."""

    def __init__(self, rows: pa.Table):
        texts = rows.column("chunk").to_pylist()
        joined = pa.array([(b" " + BREAK + b" ").join(texts)], pa.binary())
        words = pc.split_pattern(joined, " ").flatten().dictionary_encode()
        #: The distinct words, and which of them stands at each place.
        self.distinct, self.word = words.dictionary, words.indices.to_numpy().astype(np.int64)
        h = _hashes_of(self.distinct.to_numpy(zero_copy_only=False))[self.word]
        self.open = h != _hashes_of([BREAK])
        sizes = np.array([t.count(b" ") + 2 for t in texts])
        starts, total = np.cumsum(sizes) - sizes, int(sizes.sum())
        within = np.arange(total) - np.repeat(starts, sizes)
        times = np.where(within < np.repeat(rows.column("own").to_numpy(), sizes), np.repeat(rows.column("n").to_numpy(), sizes), 0)
        self.times = times[:-1]
        langs = rows.column("lang").to_pylist()
        names = {x: i for i, x in enumerate(dict.fromkeys(langs))}
        self.names = pa.array(list(names), pa.string())
        self.lang = np.repeat(np.array([names[x] for x in langs]), sizes)[:-1]
        self.first = mix(h + _hashes_of([x.encode() for x in names])[self.lang])
        self.h = h

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The ``size`` words from each place on."""
        return pc.binary_join_element_wise(*(self.distinct.take(pa.array(self.word[at + i])) for i in range(size)), pa.scalar(b" ", self.distinct.type))

    def frequent(self, seen: dict[int, CountFilter], most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, places, hashes) of the phrases of up to ``most`` words that pass
        the filters in ``seen``, by size, as all their parts do."""
        at = np.flatnonzero(self.open)
        h, known = self.first[at], 0
        passed = np.append(self.open, np.zeros(LONGEST, bool))
        for size in range(1, most + 1):
            if size > 1:
                on = passed[at + size - max(known, 1)]
                at, h = at[on], h[on]
                h = mix(h + self.h[at + size - 1])
            if size in seen:
                keep = seen[size].passes(h)
                at, h, known = at[keep], h[keep], size
                passed = np.zeros(len(passed), bool)
                passed[at] = True
            yield size, at, h


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together up to ``BATCH_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BATCH_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def phrase_counts(chunks: DataFrame, least: int) -> DataFrame:
    """(lang, size, phrase, f): phrases of 2 to ``LONGEST`` words that occur ``least``
    times or more, and the words in them. The phrase of no words stands at every word."""
    context, seen = chunks.sparkSession.sparkContext, {}
    limit = min(least, 255)

    for sizes in ((1, 2), (3, 4)):

        def send(batches: Iterator[pa.RecordBatch], sizes: tuple = sizes, known: dict = dict(seen)) -> Iterator[pa.RecordBatch]:
            filters = {k: v.value for k, v in known.items()}
            for rows in _together(batches):
                words = _Words(rows)
                for size, at, h in words.frequent(filters, sizes[-1]):
                    own = words.times[at] > 0
                    at, h = at[own], h[own]
                    if size in sizes:
                        yield occurrences(h, words.times[at], most=limit)
                    elif size == 2:  # both words of each pair that can be frequent
                        yield occurrences(words.first[np.append(at, at + 1)], np.tile(words.times[at], 2), most=limit)

        found = context.broadcast(count_filter(chunks, send, limit))
        seen |= {size: found for size in sizes}
    seen[1] = found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {k: v.value for k, v in seen.items()}
        for rows in _together(batches):
            words = _Words(rows)
            total = np.bincount(words.lang[words.open], words.times[words.open].astype(float), len(words.names))
            yield _counted(words.names, 0, pa.array([b""] * len(words.names), pa.binary()), total.astype(np.int64))
            code = words.lang
            for size, at, _ in words.frequent(filters, LONGEST):
                # Phrases are numbered exactly: by the number of all but the last word, and that word.
                _, first, number = np.unique(code[at] * len(words.distinct) + words.word[at + size - 1], return_index=True, return_inverse=True)
                code = np.zeros(len(words.word), np.int64)
                code[at] = number
                n = np.zeros(len(first), np.int64)
                np.add.at(n, number, words.times[at])
                first = at[first[n > 0]]
                yield _counted(words.names.take(pa.array(words.lang[first])), size, words.phrases(first, size), n[n > 0])

    found = chunks.mapInArrow(count, "lang string, size int, phrase binary, f bigint")
    return found.groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0))


def _counted(langs: pa.Array, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(n), size, np.int32)), phrases, pa.array(n)], names=["lang", "size", "phrase", "f"])


def _part(phrase: str, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(first) if isinstance(first, int) else first, F.lit(size) if isinstance(size, int) else size), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """Per language the ``top`` phrases of 2 to 4 words by score: lang, rank,
    phrase, a, l, r, n and score.

    ``a`` counts the phrase (``least`` or more), ``l`` and ``r`` the two parts of
    its weakest cut, ``n`` all words. The score is 2,000,000 * a / (l + r), rounded
    down. Phrases inside a longer one that accounts for ``absorbed`` percent of
    them are left out. Punctuation and line ends are never crossed. A language of
    null is ``und``; null texts have no words; repeated rows count each; columns
    but lang and text are ignored.
    """
    spark = docs.sparkSession
    path = output_dir(spark, "phrases")
    phrase_counts(distinct_chunks(docs), least).write.parquet(path)
    counts = spark.read.parquet(path)
    long = counts.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))

    # Every cut of every phrase, with the counts of both parts.
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", _part("phrase", 1, F.col("k")).alias("left"), _part("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    parts = counts.where("size between 1 and 3")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    score = F.expr(f"(cast({SCORE_UNIT} as decimal(7, 0)) * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Phrases inside longer ones.
    inner = [(size, first) for size in (2, 3) for first in range(1, LONGEST - size + 2)]
    held = F.array(*(F.when(F.col("size") >= max(first + size - 1, size + 1), _part("phrase", first, size)) for size, first in inner))
    within = long.select("lang", F.explode(held).alias("phrase"), F.col("a").alias("longer")).where("phrase is not null")
    longest = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(longest, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed} * a")

    # The first of each language are found among those of 64 shares of it.
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    n = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return kept.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
