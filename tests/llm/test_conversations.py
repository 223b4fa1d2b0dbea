"""Repaired conversations against a search over all edits. All turns are made up."""

import hashlib
import heapq
import re

import numpy as np
import pytest

from quarry.llm import conversations

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "robot"}


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        if not text.strip(" \t\n\r\x0b\x0c"):
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if text.rstrip(" \t\n\r\x0b\x0c")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Least (cost, audit) of a legal conversation, by trying edits in order of cost."""
    found, queue, done = faults(turns), [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, shape, out = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, audit, list(out)
        # Only the end of the shape matters for what may follow.
        key = (at, shape[-1:], bool(shape))
        if not re.fullmatch("s?(ua)*u?", shape) or key in done:
            continue
        done.add(key)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, shape + role[0], (*out, (role, ""))))
        if at < len(turns):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, shape, out))
            if found[at] not in ("blank", "duplicate"):
                role, text = turns[at]
                extra = 5 * (found[at] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, shape + role[:1], (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, shape + other[0], (*out, (other, text))))


def made_up(seed, size):
    rng = np.random.default_rng(seed)
    roles = ["s" if rng.random() < 0.5 else "u", *("ua"[i % 2] if rng.random() < 0.8 else rng.choice(list("suax")) for i in range(size))]
    texts = [("", " \t", "Same.", f"cut off {i}")[rng.integers(4)] if rng.random() < 0.3 else f"Turn {i}!" for i in range(size + 1)]
    return [(ROLES[r], t) for r, t in zip(roles, texts)][: max(1, size)]


@pytest.mark.parametrize("part_turns", [10_000, 3])
def test_cheapest_edits_are_found(spark, monkeypatch, part_turns):
    monkeypatch.setattr(conversations, "PART_TURNS", part_turns)
    talks = {i: made_up(i, i % 23) for i in range(120)}
    rows = [(i, 2 * at + (at > 4), role, text, "more") for i, talk in talks.items() for at, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    assert len(found) == len(talks)
    for i, talk in talks.items():
        cost, audit, out = cheapest(talk)
        shape = "".join(r[0] for r, _ in talk)
        illegal = sum(shape[k : k + 2] not in ("su", "ua", "au") for k in range(len(shape) - 1))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        kinds = faults(talk)
        gaps = len(talk) - 1 + (len(talk) > 5)
        r = found[i]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, digest), (talk, r)
        assert (r.blank, r.duplicate, r.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        assert (r.illegal, r.gaps) == (illegal, gaps)


def test_odd_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 3, None, "So?"), (2, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.audit, r.cost, r.gaps, r.duplicate, r.blank) for r in conversations.repair_report(turns).collect()}
    assert found == {1: ("KDR", 3, 0, 1, 0), 2: ("D", 2, 0, 0, 1), None: ("KK", 0, 0, 0, 0)}
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_a_missing_turn_is_mended_across_parts(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 50)
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1000) if i != 501]
    r = conversations.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (r.cost, r.gaps, r.audit.count("K"), r.audit.count("D")) == (2, 1, 998, 1)
