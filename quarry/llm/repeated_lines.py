"""Remove lines that many documents share, such as menus, notices and footers.

Most lines of a corpus occur once, so only the few that may repeat are compared
exactly:

* Two Bloom filters hold the hashes of lines seen in one document and in a second
  one. They are kept as counts that stop at two (see ``count_filter``).
* Lines that pass the second filter are sent on by their 128-bit BLAKE2 digests.
  Their documents are counted exactly, and the first of them is found.

A line counts by its key: without white space around it, ASCII letters in lower
case. Filters of fixed size fill up as the corpus grows (half full at some 370
million lines); then more lines are counted exactly, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import map_texts, pieces, utf8
from quarry.llm.count_filter import count_filter, occurrences
from quarry.session import cut_lineage

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Up to so many distinct lines to remove are sent to every task (some 100 MB);
#: beyond it, each document is joined with those of its own.
BROADCAST_LINES = 500_000


def line_keys(text: bytes) -> list[bytes]:
    """Key of each line."""
    return [line.strip() for line in text.translate(_LOWER).split(b"\n")]


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def repeated_lines(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Lines found in ``min_docs`` documents (two at least), as (digest, row, line)
    with the first place of each, and the rows that may have them, as (digest, row).
    Documents are in order of doc_id, nulls last; ``docs`` has them as (row, doc_id,
    text)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                distinct = [_hashes(list({*line_keys(t)} - {b""})) for t in utf8(piece)]
                yield occurrences(np.concatenate(distinct), most=2)

    seen_twice = docs.sparkSession.sparkContext.broadcast(count_filter(docs.select("text"), send, 2))

    def suspect(piece: pa.RecordBatch) -> dict:
        docs_with, lines, digests = [], [], []
        for i, text in enumerate(utf8(piece)):
            first: dict[bytes, int] = {}
            for at, key in enumerate(line_keys(text)):
                first.setdefault(key, at)
            first.pop(b"", None)
            keys = list(first)
            for k in np.flatnonzero(seen_twice.value.passes(_hashes(keys))):
                docs_with.append(i)
                lines.append(first[keys[k]])
                digests.append(_digest(keys[k]))
        at = pa.array(docs_with, pa.int64())
        return {"row": piece.column("row").take(at), "doc_id": piece.column("doc_id").take(at), "line": lines, "digest": digests}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    suspects = cut_lineage(map_texts(docs, suspect, f"row bigint, doc_id {id_type}, line int, digest binary"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "line")
    known = suspects.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where(F.col("n") >= min_docs)
    return cut_lineage(known.select("digest", "first.row", "first.line")), suspects.select("digest", "row")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped and text without the lines found
    in at least ``min_docs`` documents, joined by line breaks.

    With ``keep_first``, such a line stays once, at its first place in the first
    document (by doc_id). Lines of white space are never dropped. A null or empty
    text is one empty line. Repeated rows are documents of their own; columns but
    doc_id and text are ignored.
    """
    # Rows alike in id and text lose the same lines, so they can share a number.
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    known, suspects = repeated_lines(docs, max(2, min_docs))
    few = known.count() <= BROADCAST_LINES
    everywhere = docs.sparkSession.sparkContext.broadcast({bytes(r.digest): (r.row, r.line) for r in known.collect()} if few else {})
    if few:
        docs = docs.withColumn("own", F.lit(None).cast("array<struct<digest:binary,row:bigint,line:int>>"))
    else:
        own = suspects.join(known.withColumnRenamed("row", "first"), "digest")
        own = own.groupBy("row").agg(F.collect_set(F.struct("digest", F.col("first").alias("row"), "line")).alias("own"))
        docs = docs.join(own, "row", "left")

    def cut(piece: pa.RecordBatch) -> dict:
        sizes, dropped, kept = [], [], []
        for text, row, own in zip(utf8(piece), piece.column("row").to_pylist(), piece.column("own").to_pylist(), strict=True):
            gone = everywhere.value if few else {x["digest"]: (x["row"], x["line"]) for x in own or ()}
            lines = text.split(b"\n")
            sizes.append(len(lines))
            if gone:
                places = (gone.get(_digest(key)) if key else None for key in line_keys(text))
                lines = [x for at, (x, first) in enumerate(zip(lines, places, strict=True)) if first is None or (keep_first and first == (row, at))]
            dropped.append(sizes[-1] - len(lines))
            kept.append(b"\n".join(lines))
        return {"doc_id": piece.column("doc_id"), "n_lines": sizes, "n_dropped": dropped, "text": pa.array(kept, pa.binary()).cast(pa.string())}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, cut, f"doc_id {id_type}, n_lines bigint, n_dropped bigint, text string")
