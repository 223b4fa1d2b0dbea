"""Quality rules: repetition counts and compression bands.

Text that repeats itself compresses far better than prose, and random or
encoded data hardly compresses. Both show in the zstandard ratio (bytes before
by bytes after) of the whole text and of fixed chunks of it, the last of which may
be shorter. Short texts
compress less than long ones, so the accepted band depends on the length.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from quarry.llm.arrow import map_texts, utf8

#: From this many bytes on: the least and the largest ratio of acceptable text.
BANDS = ((0, 0.0, 2.2), (128, 0.9, 2.6), (256, 1.1, 2.9), (512, 1.2, 3.3), (1024, 1.35, 3.7), (8192, 1.4, 4.2), (65536, 1.4, 5.0))
CHUNK_BYTES = 2048
#: Largest share of a text's chunks that may lie outside their band.
BAD_CHUNKS = 0.3
WINDOW = 5

MEASURES = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double,
    n_chunks long, n_bad_chunks long, base_failed boolean, kept boolean"""


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur twice or more, first occurrences included."""
    grams = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(grams)) == len(grams):
        return 0
    counts, covered, end = Counter(grams), 0, 0
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def _outside(size: int, packed: int, bands: tuple) -> bool:
    low, high = next((low, high) for least, low, high in reversed(bands) if size >= least)
    return not low <= size / packed <= high


def measure(text: bytes, n_chars: int, packer: zstandard.ZstdCompressor, bands: tuple = BANDS) -> tuple:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    packed = len(packer.compress(text))
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    bad = sum(_outside(len(x), len(packer.compress(x)), bands) for x in chunks)
    kept = not failed and not _outside(len(text), packed, bands) and bad <= BAD_CHUNKS * len(chunks)
    return (
        len(words),
        n_chars - sum(map(text.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))),
        sum(map(text.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))),
        len(lines) - len(set(lines)),
        repeats,
        len(text) / packed,
        len(chunks),
        bad,
        failed,
        kept,
    )


def _measured(batch: pa.RecordBatch, bands: tuple) -> list[tuple]:
    packer = zstandard.ZstdCompressor(level=3)
    texts = utf8(batch)
    return [measure(x, len(x.decode()), packer, bands) for x in texts]


def quality_measures(docs: DataFrame, bands: tuple = BANDS) -> DataFrame:
    """Counts, compression ratio and verdict of every document.

    ``docs`` has doc_id and text; other columns are ignored. Null and empty
    texts have no words and fail. Repeated rows are judged alike, each by itself.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        lambda b: dict(enumerate([b.column("doc_id"), *map(list, zip(*_measured(b, bands), strict=True))])),
        f"doc_id long, {MEASURES}",
    )


def keep_good(docs: DataFrame, bands: tuple = BANDS) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    return map_texts(docs, lambda b: b.filter(pa.array([x[-1] for x in _measured(b, bands)], pa.bool_())), docs.schema)
