"""Pack documents into training sequences together with their lexical neighbours.

A document's full windows become sequences of their own; its tail shares one
with other tails. Documents are dealt into shards by a min-hash of their tokens,
which brings like ones together, and each shard builds an inverted index with
BM25 weights. The longest unused tail is the seed of the next sequence; the
index returns its nearest unused neighbours, which fill the window greedily.
Inverse document frequencies are counted over all documents.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.arrow import map_texts, utf8
from quarry.session import cut_lineage

WINDOW = 4096
END = 2
#: Documents to one inverted index.
SHARD_DOCS = 4096
#: A seed is looked up by this many of its heaviest terms.
QUERY_TERMS = 24
#: Below this share of the window, the longest tail that fits is taken, to leave little padding.
CLOSE = 0.2
K1, B = 1.2, 0.75
#: Characters that part words for Python but not for tokenizers.
_ODD_SPACE = "\x1c\x1d\x1e\x1f"


class WordIds(dict):
    """Token ids of each word as bytes of unsigned 32-bit integers.

    The tokenizer first splits a lower-case text by a pattern. A word, such as
    one with a full stop, is put together from these parts, and each part is
    tokenized once. It starts anew when it holds ``limit`` words and parts.
    """

    def __init__(self, tokenizer: str, limit: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer), limit
        split = json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        #: A text with any of these is tokenized as a whole.
        self.odd = [*_ODD_SPACE, *(x.content for x in self.tokenizer.get_added_tokens_decoder().values())]

    def learn(self, words: set[str]) -> None:
        """Add new words, many at a time."""
        new = words - self.keys()
        if len(self) + len(new) > self.limit:
            self.clear()
            new = words
        parts = {w: self.parts(w) for w in new if not w.isalpha()}
        self._tokenize({x for found in [new - parts.keys(), *parts.values()] for x in found} - self.keys())
        self.update((w, b"".join(map(self.__getitem__, found))) for w, found in parts.items())

    def _tokenize(self, parts: set[str]) -> None:
        """Printable ASCII goes to the model as it is. The other parts share calls,
        many at a time, as white space always parts tokens."""
        plain = {x for x in parts if x.isascii() and x.isprintable()}
        model = self.tokenizer.model
        self.update((x, array("I", [t.id for t in model.tokenize(x)]).tobytes()) for x in plain)
        others = list(parts - plain)
        for at in range(0, len(others), 2000):
            some = others[at : at + 2000]
            starts = np.cumsum([0, *(len(w) + 1 for w in some)])
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            cuts = np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), starts)
            self.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, cuts, cuts[1:], strict=False))

    def of(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, followed by the end mark."""
        plain = [None if any(x in t for x in self.odd) else lower_case(t) for t in texts]
        split = pc.utf8_split_whitespace(pa.array(plain, pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn(set(distinct))
        found = [self[w] for w in distinct]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = words.indices.to_numpy()
        n = size[word]
        ends = np.cumsum(n)
        # Each token's place among the ids of the distinct words.
        shift = (np.cumsum(size) - size)[word] - (ends - n)
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shift, n) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.append(0, ends)[np.cumsum([0, *pc.fill_null(pc.list_value_length(split), 0).to_pylist()])]
        for text, lower, start, end in zip(texts, plain, cuts, cuts[1:], strict=False):
            yield np.append(ids[start:end] if lower is not None else self.tokenizer.encode(text, add_special_tokens=False).ids, END).astype("<u4")


def lower_case(text: str) -> str:
    """Composed characters in lower case, each by itself: a sigma that ends a
    word is no special case for tokenizers."""
    return unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}").lower()


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """One per Python worker, so that tasks share what it knows."""
    return WordIds(tokenizer)


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: number of tokens, a checksum of each window, its distinct
    tokens with their counts, and its place among like documents."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batch: pa.RecordBatch) -> dict:
        sizes, sums, terms, counts, places = [], [], [], [], []
        for ids in _word_ids(shared.value).of([x.decode() for x in utf8(batch)]):
            sizes.append(len(ids))
            sums.append([zlib.crc32(ids[i : i + WINDOW].tobytes()) for i in range(0, len(ids), WINDOW)])
            distinct, n = np.unique(ids.astype("<u2"), return_counts=True)
            terms.append(distinct.tobytes())
            counts.append(np.minimum(n, 255).astype(np.uint8).tobytes())
            places.append(int((distinct * np.uint32(0x9E3779B1) >> np.uint32(4)).min()))
        return {"doc_id": batch.column("doc_id"), "n": sizes, "sums": sums, "terms": terms, "counts": counts, "place": places}

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, n long, sums array<long>, terms binary, counts binary, place int")


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """In how many documents each token id stands; as long as the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<u2"), minlength=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n), pa.int32()), pa.array(n[n > 0], pa.int64())], names=["id", "n"])

    out = np.zeros(1 << 16)
    for token, n in tokens.select("terms").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n")).collect():
        out[token] = n
    return out


class Index:
    """Inverted index of one shard with BM25 weights."""

    def __init__(self, rows: list[dict], idf: np.ndarray, mean_size: float):
        self.terms = [np.frombuffer(r["terms"], "<u2") for r in rows]
        size = np.array([len(t) for t in self.terms])
        term, doc = np.concatenate(self.terms), np.repeat(np.arange(len(rows)), size)
        n = np.frombuffer(b"".join(r["counts"] for r in rows), np.uint8).astype(np.float32)
        length = np.array([r["n"] for r in rows], np.float32)[doc] / mean_size
        weight = (idf[term] * n * (K1 + 1) / (n + K1 * (1 - B + B * length))).astype(np.float32)
        self.own = np.split(weight, np.cumsum(size)[:-1])
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.at = np.searchsorted(term[order], np.arange((1 << 16) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for the heaviest terms of ``seed``."""
        out = np.zeros(len(self.terms), np.float32)
        for term in self.terms[seed][np.argsort(-self.own[seed], kind="stable")[:QUERY_TERMS]]:
            part = slice(self.at[term], self.at[term + 1])
            out[self.doc[part]] += self.weight[part]
        return out


def fill_windows(tails: np.ndarray, index: Index) -> Iterator[list[int]]:
    """Documents of each sequence: a seed, then the unused neighbours that fit."""
    left = np.where(tails > 0, tails, WINDOW + 1)  # what is used or empty never fits
    for seed in np.argsort(-tails, kind="stable"):
        if left[seed] > WINDOW:
            continue
        chosen, room, scores = [int(seed)], WINDOW - int(tails[seed]), None
        left[seed] = WINDOW + 1
        while len(fits := np.flatnonzero(left <= room)):
            if scores is None:
                scores = index.scores(seed)
            best = fits[np.lexsort((-scores[fits], -left[fits]))[0]] if room < CLOSE * WINDOW else fits[np.argmax(scores[fits])]
            chosen.append(int(best))
            room -= int(tails[best])
            left[best] = WINDOW + 1
        yield chosen


def packed(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id and offset in the sequence.

    Null and empty texts are a single end mark. Repeated rows are packed each by
    itself. Every token lies in exactly one piece, and columns but doc_id and
    text are ignored. ``tokenizer_file`` is a tokenizers file that lower-cases
    texts, splits them by a pattern and has at most 65,536 ids; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = cut_lineage(tokenized(docs, file.read()))
    total, mean_size = tokens.agg(F.count("*"), F.coalesce(F.avg("n"), F.lit(1.0))).first()
    found = document_frequencies(tokens)
    idf = docs.sparkSession.sparkContext.broadcast(np.log1p((total - found + 0.5) / (found + 0.5)).astype(np.float32))

    def pack(rows: list[dict], sequences: Iterator[int]) -> pa.RecordBatch:
        pieces = []

        def put(row: dict, window: int, sequence: int, offset: int) -> int:
            start = window * WINDOW
            size = min(WINDOW, row["n"] - start)
            pieces.append((row["doc_id"], start, size, row["sums"][window], row["n"], sequence, offset))
            return size

        for row in rows:
            for window in range(row["n"] // WINDOW):
                put(row, window, next(sequences), 0)
        for chosen in fill_windows(np.array([r["n"] % WINDOW for r in rows]), Index(rows, idf.value, mean_size)):
            sequence, offset = next(sequences), 0
            for i in chosen:
                offset += put(rows[i], rows[i]["n"] // WINDOW, sequence, offset)
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pieces, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _word_ids.cache_clear()  # this worker may have tokenized before
        sequences, rows = count(TaskContext.get().partitionId() << 36), []
        for batch in batches:
            rows += batch.to_pylist()
            while len(rows) >= 2 * SHARD_DOCS:
                yield pack(rows[:SHARD_DOCS], sequences)
                rows = rows[SHARD_DOCS:]
        if rows:
            yield pack(rows, sequences)

    shards = tokens.repartitionByRange(max(1, round(total / SHARD_DOCS)), "place", F.xxhash64("terms"), "doc_id")
    return shards.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
