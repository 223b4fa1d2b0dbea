"""Lines shared by many documents, against a plain count of lines."""

import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import repeated_lines
from quarry.llm.count_filter import CountFilter, count_filter, occurrences
from quarry.llm.repeated_lines import drop_repeated_lines

# Invented pages with a shared menu and footer.
TEXTS = [f"Home | News\nstory {i}\n  SHARED footer\t\nseen by {i // 4}\n\nstory {i}" for i in range(12)]
TEXTS += ["", None, "\n \n", "shared FOOTER", "Ärger\nHome | News\r", "x\n" * 30_000 + "home | news"]


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))


def expected(texts, least, keep_first):
    held = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    seen, out = set(), []
    for text in texts:
        lines, kept = (text or "").split("\n"), []
        for x in lines:
            if held[key(x)] < least or (keep_first and key(x) not in seen):
                kept.append(x)
            seen.add(key(x))
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("least, keep_first, sent", [(10, False, 100), (4, False, 0), (4, True, 0), (4, True, 100)])
def test_lines_of_many_documents_go(spark, monkeypatch, least, keep_first, sent):
    monkeypatch.setattr(repeated_lines, "BROADCAST_LINES", sent)
    rows = [(i, t, "gone", -1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string, row int").repartition(4)
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(docs, least, keep_first).collect()}
    assert [found[i] for i in range(len(TEXTS))] == expected(TEXTS, least, keep_first)


def test_repeated_rows_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "a\nc"), (None, None)], "doc_id long, text string")
    rows = sorted(((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs, 3).collect()))
    assert rows == [(0, ""), (0, "c"), (1, "b"), (1, "b")]
    assert drop_repeated_lines(docs.limit(0), 3).count() == 0


def test_filter_finds_all_that_occur_often(spark):
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 3000, np.uint64)
    often = hashes[:200]

    def send(batches):
        for batch in batches:
            yield occurrences(np.concatenate([hashes, often]) if batch.column(0)[0].as_py() % 2 else often, most=4)

    seen = count_filter(spark.range(4).repartition(4), send, 4)
    assert isinstance(seen, CountFilter) and seen.passes(often).all()
    assert seen.passes(hashes[200:]).mean() < 0.01
