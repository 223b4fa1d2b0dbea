"""Toxicity of texts whose words may be disguised.

Writers hide words as ``1d10t``, ``i d i o t`` or ``idiiiot``. A noisy channel
undoes this: each character seen may stand for itself, for a letter that it
resembles, for a repeat, or for a mere separator. The Viterbi algorithm finds
the likeliest letters in this lattice under a character language model that is
counted over all documents. Words without such characters have one reading and
are taken as they are. A logistic regression then scores the restored words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import map_texts, utf8
from quarry.llm.logistic import Features, Rates, fit, held_out, labelled, probability

#: Every fourth id is held out of the fit, by its checksum.
FOLD = (4, 2)
THRESHOLD = 0.3
RATES = Rates(alpha=1.0, beta=1.0, l1=2.0, l2=0.01, passes=8)

#: A regression of many features for each word takes fewer rows.
MAX_ROWS = 6_000
#: Lengths of the beginnings that stand for a stem, as endings vary.
STEMS = (3, 4, 5, 6, 7)

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
#: Log-probabilities of the channel: a look-alike, a repeat, a separator inside a
#: word, a digit that means itself.
LOOKALIKE, REPEAT, SEPARATOR, DIGIT = -3.0, -2.0, -2.0, -3.0
#: Symbols of the language model: a to z, and one for everything else.
SYMBOLS = 27
ORDER = 4
_CODES = bytes(0 if not chr(c).isascii() or not chr(c).isalpha() else (c | 32) - 96 for c in range(256))
#: A letter beside a look-alike, twice, or parted by separators from another character.
_DISGUISED = re.compile(r"[a-z][0-9@$!|+*]|[0-9@$!|+*][a-z]|([a-z])\1|[a-z][^\w@$!|+*]+[0-9]|[a-z][\W_]+[a-z]|[0-9@$!|+*][\W_]+[a-z]")
_SPELT = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
_EDGES = "\"#%&'()*,-./:;<=>?[\\]^_`{}~"


def count_letters(docs: DataFrame) -> DataFrame:
    """(gram, n): runs of four symbols in all texts; at most 27^4 rows."""

    def count(batch: pa.RecordBatch) -> dict:
        codes = np.frombuffer(b"\0\0\0".join([b"", *utf8(batch), b""]).translate(_CODES), np.uint8).astype(np.int32)
        grams = codes[:-3]
        for i in range(1, ORDER):
            grams = grams * SYMBOLS + codes[i : len(codes) - ORDER + 1 + i]
        n = np.bincount(grams, minlength=1)
        return {"gram": np.flatnonzero(n), "n": n[n > 0]}

    return map_texts(docs.select("text"), count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def letter_model(counts: DataFrame) -> np.ndarray:
    """Log-probability of a symbol after three others, smoothed by shorter contexts."""
    n = np.zeros(SYMBOLS**ORDER)
    for gram, count in counts.collect():
        n[gram] = count
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        seen = n.reshape(-1, SYMBOLS**order).sum(0).reshape(-1, SYMBOLS)
        shorter = np.tile(p.reshape(-1, SYMBOLS), (SYMBOLS if order > 1 else 1, 1))
        p = (seen + 5 * shorter) / (seen.sum(1, keepdims=True) + 5)
    return np.log(p).ravel()


def restore(seen: str, model: Sequence[float], as_letters: bool = False) -> str:
    """The likeliest reading of lower-case ``seen``; words are parted by spaces.
    With ``as_letters`` every look-alike stands for a letter."""
    size = SYMBOLS ** (ORDER - 1)
    paths = {(0, ""): (0.0, None)}  # (context, last letter) -> log-probability, letters as a linked list
    for c in f"{seen} ":
        longer: dict = {}
        if "a" <= c <= "z":
            symbol = ord(c) - 96
            for (context, last), (score, letters) in paths.items():
                gram = context * SYMBOLS + symbol
                state, total = (gram % size, c), score + model[gram]
                if state not in longer or longer[state][0] < total:
                    longer[state] = total, (letters, c)
                if c == last:
                    state, total = (context, last), score + REPEAT
                    if state not in longer or longer[state][0] < total:
                        longer[state] = total, letters
            paths = longer
            continue

        found = []
        itself = not (as_letters and c in LOOKALIKES)
        for (context, last), (score, letters) in paths.items():
            for x in LOOKALIKES.get(c, ""):
                gram = context * SYMBOLS + ord(x) - 96
                found.append(((gram % size, x), score + LOOKALIKE + model[gram], (letters, x)))
            if itself:
                if last and c.isascii():
                    found.append(((context, last), score + SEPARATOR, letters))
                gram = context * SYMBOLS
                found.append(((gram % size, ""), score + DIGIT * c.isdigit() + model[gram], (letters, c if c.isalnum() else " ")))
        for state, total, path in found:
            if state not in longer or longer[state][0] < total:
                longer[state] = total, path
        paths = longer
    letters, out = max(paths.values(), key=lambda x: x[0])[1], []
    while letters:
        letters, x = letters
        out.append(x)
    return "".join(reversed(out)).strip()


class RestoredWords(dict):
    """Features of each word as seen, without the punctuation around it: its restored
    words and how they begin. Starts anew at ``limit`` words, so its memory is bounded."""

    def __init__(self, model: np.ndarray, weights: dict[int, float] | None = None, limit: int = 500_000):
        super().__init__()
        # A view gives plain floats, which are faster one by one than those of an array.
        self.model, self.weights, self.limit = memoryview(model), weights, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        readings = [word.strip("!$+|@")]
        if _DISGUISED.search(word):
            readings += restore(word, self.model).split()
            if not LOOKALIKES.keys().isdisjoint(word):  # at a word's end they are likelier passed over
                readings += restore(word, self.model, as_letters=True).split()
        features = [x for r in {*readings} if r for x in (r, *[f"{r[:k]}-" for k in STEMS if k < len(r)])]
        ids = {x >> 1 for x in map(xxhash.xxh3_64_intdigest, features)}
        value = self[word] = tuple(ids if self.weights is None else [x for x in ids if x in self.weights])
        return value

    def of(self, text: str) -> set[int]:
        text = text.lower()
        words = {seen.strip(_EDGES) for seen in {*text.split(), *_SPELT.findall(text)}}
        return set().union(*map(self.__getitem__, words))


def toxicity_scores(docs: DataFrame, labels: DataFrame, target: str = "toxic", fold: tuple[int, int] = FOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely each text is toxic.

    The language model is counted over all of ``docs``; the regression is fitted
    on a bounded sample of the labelled rows outside the held-out fold (without
    any, every score is 0.5). Null and empty texts have only the intercept to go
    by. Equal texts get equal scores; columns but doc_id and text are ignored.
    """
    context = docs.sparkSession.sparkContext
    model = context.broadcast(letter_model(count_letters(docs)))

    def features() -> Features:
        words = RestoredWords(model.value)

        def of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
            ids = np.fromiter({0} | words.of(text.decode()), np.int64)
            return ids, np.ones(len(ids))

        return of

    ids, fitted = fit(labelled(docs, labels, target, fold, MAX_ROWS), features, RATES)
    weights = context.broadcast(dict(zip(ids.tolist(), fitted.tolist(), strict=True)))

    def score(batch: pa.RecordBatch) -> dict:
        known = weights.value
        words = RestoredWords(model.value, known)
        scores = [probability(known.get(0, 0.0) + sum(map(known.__getitem__, sorted(words.of(x.decode()))))) for x in utf8(batch)]
        return {"doc_id": batch.column("doc_id"), "score": scores, "predicted": [int(x >= THRESHOLD) for x in scores]}

    scored = map_texts(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int")
    return scored.select("doc_id", held_out("doc_id", *fold).alias("held_out"), "score", "predicted")
