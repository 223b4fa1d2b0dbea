"""Collocations against a plain count of every phrase."""

import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import phrases


def plain(rows, least, top, absorbed=80):
    f, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        found = []
        long = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for p, a in long.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= absorbed * a for q, b in long.items() if inside(q)):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    words = np.array(["New", "york", "the", "été", "city", "of", "a.b", "c,", "x\ty", "  big", "end!", "\n"])
    texts = [" ".join(rng.choice(words, size)) for size in rng.integers(0, 200, 60)]
    passage = " ".join(f"w{i % 37}" for i in range(300))
    texts += [passage] * 5 + [f"start {passage} end", "", None, "one", "ha " * 3000, "the new york times of the new york city"]
    return [([None, "en", "fr"][i % 3], t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("least, top", [(3, 2000), (12, 5)])
def test_collocations(spark, rows, least, top):
    docs = spark.createDataFrame([(a, b, "extra", 1) for a, b in rows], "lang string, text string, phrase string, n int").repartition(5)
    found = phrases.collocations(docs, least, top)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, least, top)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "a b"), ("en", None)], "lang string, text string")
    assert phrases.collocations(docs).count() == phrases.collocations(docs.limit(0)).count() == 0


def test_chunks_own_every_word_once():
    hashes = phrases._Hashes()
    words = [f"w{i * i % 501}".encode() for i in range(5000)]
    parts = list(phrases.chunks(b" ".join(words), hashes))
    assert b" ".join(b" ".join(c.split()[:own]) for c, own in parts).split() == words
    assert len(parts) > 20
    # Equal passages are cut alike, whatever stands around them.
    other = {c for c, _ in phrases.chunks(b"before it " + b" ".join(words) + b" after it", hashes)}
    assert len({c for c, _ in parts} - other) <= 2


def test_words_outside_frequent_phrases_are_not_counted(spark):
    texts = ["new york", "new york", "new york is big", "alone", "alone", "alone. york", None, ""]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    found = phrases.phrase_counts(phrases.distinct_chunks(docs), 3)
    assert sorted(tuple(r) for r in found.collect()) == [("en", 0, "", 12), ("en", 1, "new", 3), ("en", 1, "york", 4), ("en", 2, "new york", 3)]
