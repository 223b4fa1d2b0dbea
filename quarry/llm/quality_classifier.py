"""Text quality by logistic regression on hashed word n-grams.

A word gives two tokens: its letters and digits in lower case, and its shape,
which is its case and the symbols around it. Shouting, markup debris and tables
show in the shapes. A word that repeats the one before it has a shape of its own.
A text's features are the shares of its word and shape n-grams, so long and
short texts compare.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quarry.llm.arrow import map_texts, utf8
from quarry.llm.logistic import Features, Rates, fit, held_out, labelled, probability
from quarry.llm.words import WordHashes, gram_hashes

#: Every fifth id is held out of the fit, by its checksum.
FOLD = (5, 0)
THRESHOLD = 0.3
RATES = Rates(alpha=2.0, beta=0.05, l1=0.01)
#: Slots that n-grams are hashed into; the last one is the intercept.
SLOTS = 1 << 18
WORD_GRAMS = (1, 2)
SHAPE_GRAMS = (1, 2, 3)
_SYMBOLS = re.compile(rb"[A-Za-z0-9\x80-\xff]+")


class WordTokens(WordHashes):
    """Two 32-bit hashes per word: letters above, shape below."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        text = word.decode(errors="replace")
        case = "A" if text.isupper() and len(text) > 1 else "a" if text.islower() else "Aa" if text[:1].isupper() else "-"
        shape = xxhash.xxh32_intdigest(case.encode() + _SYMBOLS.sub(b"x", word))
        value = self[word] = xxhash.xxh32_intdigest(text.lower().strip("!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~")) << 32 | shape
        return value


def text_features() -> Features:
    tokens = WordTokens()

    def of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        both = tokens.of(text.split())
        words, shapes = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        shapes[1:][words[1:] == words[:-1]] = 1
        size = np.array([len(both)]).astype(np.uint64)
        grams = [gram_hashes(words, n) for n in WORD_GRAMS] + [gram_hashes(shapes + np.uint64(1 << 40), n) for n in SHAPE_GRAMS]
        slots = [(x % np.uint64(SLOTS - 1)).astype(np.int64) for x in (*grams, gram_hashes(np.uint64(1 << 41) + np.log2(size + np.uint64(1)).astype(np.uint64), 1))]
        values = [np.full(len(x), 1 / max(1, len(x))) for x in slots]
        return np.concatenate([*slots, [SLOTS - 1]]), np.concatenate([*values, [1.0]])

    return of


def quality_scores(docs: DataFrame, labels: DataFrame, target: str = "quality", fold: tuple[int, int] = FOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely each text is a good one.

    Fitted on a bounded sample of the labelled rows outside the held-out fold;
    without any, every score is 0.5. Null and empty texts have only the intercept
    and their length to go by. Equal texts get equal scores; columns but doc_id
    and text are ignored.
    """
    ids, fitted = fit(labelled(docs, labels, target, fold), text_features, RATES)
    dense = np.zeros(SLOTS)
    dense[ids] = fitted
    weights = docs.sparkSession.sparkContext.broadcast(dense)

    def score(batch: pa.RecordBatch) -> dict:
        of, scores = text_features(), []
        for text in utf8(batch):
            at, values = of(text)
            scores.append(probability(weights.value[at] @ values))
        return {"doc_id": batch.column("doc_id"), "score": scores, "predicted": [int(x >= THRESHOLD) for x in scores]}

    scored = map_texts(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int")
    return scored.select("doc_id", held_out("doc_id", *fold).alias("held_out"), "score", "predicted")
