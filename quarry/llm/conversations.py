"""Repair the turns of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user and
assistant in turn, the assistant last. Turns are kept, given the other role,
deleted or inserted, each at its cost; blank and repeated turns must go, and
keeping a text that breaks off costs extra. The cheapest edits are found by
Viterbi's algorithm, from the last turn to the first.

One conversation may hold much of the data, so it is cut into parts that are worked
on side by side (rank convergence): each part starts from a guess of what the rest
costs in each state, namely that the conversation goes on in order. After a few
faults, costs from different guesses differ only by a constant, which decides
nothing. Parts whose guess proves wrong by more than that run again, until none is
left. Then the edits are traced from the first turn on; where several are cheapest,
the first in order of their letters is taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce
from hashlib import blake2b, sha256
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.operators.relational import broadcast_if_small
from quarry.session import cut_lineage, output_dir

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Extra cost of a text that breaks off and isn't deleted.
BROKEN_OFF = 5

BEGIN, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn by the one whose turn it is.
_IN_TURN = (USER, USER, ASSISTANT, USER)
_KEPT = {("s", BEGIN): SYSTEM, ("u", BEGIN): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}
#: Cost to complete a conversation in each state.
AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)

#: Turns of a part at most, and bytes of text after which it ends.
PART_TURNS = 10_000
PART_BYTES = 8 << 20
_SPACE = " \t\n\r\x0b\x0c"
#: A turn as a letter: its role's initial, in upper case if the text breaks off;
#: ``x`` if it must go, ``o`` for other roles.
GONE, OTHER = "x", "o"


@cache
def _edits(turn: str, after: tuple[int, ...], state: int) -> dict[str, tuple[int, int]]:
    """For each edit of a turn but insertion: total cost, and the state it leads to."""
    found = {DELETE: (COST[DELETE] + after[state], state)}
    if turn != GONE:
        extra = BROKEN_OFF if turn.isupper() else 0
        kept, given = _KEPT.get((turn.lower(), state)), _IN_TURN[state]
        if kept is not None:
            found[KEEP] = (extra + after[kept], kept)
        found[REROLE] = (COST[REROLE] + extra + after[given], given)
    return found


@cache
def _costs(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state on, ``after`` being the costs behind the turn."""
    cost = [min(c for c, _ in _edits(turn, after, s).values()) for s in range(4)]
    for _ in range(3):
        cost = [min(c, COST[INSERT] + cost[_IN_TURN[s]]) for s, c in enumerate(cost)]
    return tuple(cost)


@cache
def before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """``_costs`` less their least, as a constant decides nothing."""
    cost = _costs(turn, after)
    return tuple(c - min(cost) for c in cost)


@cache
def _chosen(turn: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first of the cheapest edits at a turn, insertions before it included,
    and the state behind it."""
    letters = ""
    while True:
        cost, edits = _costs(turn, after), _edits(turn, after, state)
        edits = {**edits, INSERT: (COST[INSERT] + cost[_IN_TURN[state]], _IN_TURN[state])}
        letter = min(x for x, (c, _) in edits.items() if c == cost[state])
        letters, state = letters + letter, edits[letter][1]
        if letter != INSERT:
            return letters, state


def costs_before(turns: str, after: tuple[int, ...]) -> tuple[int, ...]:
    return reduce(lambda costs, turn: before(turn, costs), reversed(turns), after)


def trace(turns: str, after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits at each turn, and the state behind the last."""
    costs = [after]
    for turn in reversed(turns[1:]):
        costs.append(before(turn, costs[-1]))
    edits = []
    for turn in turns:
        letters, state = _chosen(turn, costs.pop(), state)
        edits.append(letters)
    return edits, state


#: Costs if the conversation goes on in order behind a user's turn, and behind others.
_GUESS = {True: costs_before("auaua", AT_END), False: costs_before("uauaua", AT_END)}


def _digest(role: str, text: str) -> bytes:
    return blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else OTHER


def as_letters(roles: list[str], texts: list[str], seen: set[int]) -> tuple[str, dict[str, int]]:
    """Each turn as a letter, and how many are blank, repeated or broken off.
    ``seen`` has the places of turns known from earlier parts."""
    known, letters = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for at, (role, text) in enumerate(zip(roles, texts, strict=True)):
        stripped, turn = text.rstrip(_SPACE), _initial(role)
        if not stripped:
            faults["blank"], turn = faults["blank"] + 1, GONE
        elif at in seen or (role, text) in known:
            faults["duplicate"], turn = faults["duplicate"] + 1, GONE
        elif stripped[-1] not in ".!?":
            faults["truncated"], turn = faults["truncated"] + 1, turn.upper()
        known.add((role, text))
        letters.append(turn)
    return "".join(letters), faults


def _mapped(rows: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """``function`` over the rows of each partition; both sides are rows by name."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in function(row for batch in batches for piece in _slices(batch) for row in piece.to_pylist()):
            held.append(row)
            size += 100 + sum(map(len, row.get("texts") or ()))
            if size >= PART_BYTES:
                yield pa.RecordBatch.from_pylist(held, schema=arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=arrow)

    return rows.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``PART_BYTES``."""
    rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, 1))
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def conversation_parts(turns: DataFrame) -> DataFrame:
    """Turns in order, in parts, written to the shared folder: conv_id, place (in
    order of the parts of a conversation), roles, texts, numbers (of the turns), and
    alone if the conversation surely has no other part."""
    text, role = (F.coalesce(x, F.lit(" ")).alias(x) for x in ("text", "role"))
    # Turns of one number are in order of role and text; the last column only divides copies.
    order = ["conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 100), F.xxhash64("text"), "copy"]
    rows = turns.select("conv_id", "turn", role, text, F.monotonically_increasing_id().alias("copy"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")

    def cut(rows: Iterator[dict]) -> Iterator[dict]:
        place = TaskContext.get().partitionId() << 32
        held, size, begun = [], 0, False  # the first conversation may have begun in the partition before

        def part(alone: bool) -> dict:
            return {"conv_id": held[0]["conv_id"], "place": place, "alone": alone} | {f"{x}s": [r[x] for r in held] for x in ("role", "text", "turn")}

        for row in rows:
            new = bool(held) and held[0]["conv_id"] != row["conv_id"]
            if new or len(held) >= PART_TURNS or size >= PART_BYTES:
                yield part(begun and new)
                held, size, begun, place = [], 0, new, place + 1
            held.append(row)
            size += len(row["text"])
        if held:
            yield part(False)  # the next partition may go on with it

    id_type = turns.schema["conv_id"].dataType.simpleString()
    path = output_dir(turns.sparkSession, "conversations")
    _mapped(rows, cut, f"conv_id {id_type}, place bigint, alone boolean, roles array<string>, texts array<string>, turns array<bigint>").write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def _repeated_across(parts: DataFrame) -> DataFrame:
    """(place, seen): turns of each part that an earlier part has too."""

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for at, turn in enumerate(zip(row["roles"], row["texts"], strict=True)):
                yield {"place": row["place"], "conv_id": row["conv_id"], "at": at, "digest": _digest(*turn)}

    id_type = parts.schema["conv_id"].dataType.simpleString()
    turns = cut_lineage(_mapped(parts.select("conv_id", "place", "roles", "texts"), digests, f"place bigint, conv_id {id_type}, at int, digest binary"))
    first = turns.groupBy("conv_id", "digest").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("last > first")
    same = turns.conv_id.eqNullSafe(first.conv_id) & (turns.digest == first.digest)
    return turns.join(first, same).where("place > first").groupBy("place").agg(F.collect_list("at").alias("seen"))


def joined_parts(parts: DataFrame) -> DataFrame:
    """(place, seen, after, last, state) of the parts of conversations that may have
    several: turns known from earlier parts, costs behind the part, whether it is the
    last, and the state before it."""
    id_type = parts.schema["conv_id"].dataType.simpleString()
    known = parts.select("conv_id", "place", "roles", "texts").join(_repeated_across(parts), "place", "left")

    def guess(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            letters, _ = as_letters(row["roles"], row["texts"], set(row["seen"] or ()))
            after = _GUESS[letters[-1].lower() == "u"]
            yield {"conv_id": row["conv_id"], "place": row["place"], "seen": row["seen"], "letters": letters, "after": after, "before": costs_before(letters, after)}

    def again(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if row["after"] != row["next"]:
                row |= {"after": row["next"], "before": costs_before(row["letters"], tuple(row["next"]))}
            yield {k: v for k, v in row.items() if k != "next"}

    schema = f"conv_id {id_type}, place bigint, seen array<int>, letters string, after array<int>, before array<int>"
    costs = cut_lineage(_mapped(known, guess, schema))
    in_order = Window.partitionBy("conv_id").orderBy("place")
    behind = F.lead("before").over(in_order)
    while True:
        linked = costs.withColumn("next", F.coalesce(behind, F.array(*map(F.lit, AT_END))))
        if linked.where(~F.col("after").eqNullSafe(F.col("next"))).isEmpty():
            break
        costs = cut_lineage(_mapped(linked, again, schema))

    # Where each part leads from each state, then from the first part on.
    def exits(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield {k: row[k] for k in ("conv_id", "place", "seen", "after", "last")} | {"exits": [trace(row["letters"], tuple(row["after"]), s)[1] for s in range(4)]}

    def enter(rows: Iterator[dict]) -> Iterator[dict]:
        of, state = object(), BEGIN
        for row in rows:
            if row["conv_id"] != of:
                of, state = row["conv_id"], BEGIN
            yield {k: row[k] for k in ("place", "seen", "after", "last")} | {"state": state}
            state = row["exits"][state]

    costs = costs.withColumn("last", F.lead("place").over(in_order).isNull())
    ways = _mapped(costs, exits, f"conv_id {id_type}, place bigint, seen array<int>, after array<int>, last boolean, exits array<int>")
    ways = ways.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return cut_lineage(_mapped(ways, enter, "place bigint, seen array<int>, after array<int>, last boolean, state int"))


def repaired_parts(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation, in parts.

    Per part: conv_id, place (parts in order), roles and texts (the repaired turns),
    audit (letters of the edits), cost, the numbers of blank, duplicate and truncated
    turns (each counts by its first fault), and of the original turns ``numbers`` and
    ``initials`` of the roles.

    Turns are in order of their number, nulls first, then of role and text. A null
    role or text is taken as one space. Repeated rows are repeated turns. Columns but
    conv_id, turn, role and text are ignored.
    """
    parts = conversation_parts(turns)
    joined = joined_parts(parts.where("not alone"))
    parts = parts.join(broadcast_if_small(joined, 100_000), "place", "left")

    def repair(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            letters, faults = as_letters(row["roles"], row["texts"], set(row["seen"] or ()))
            after = AT_END if row["alone"] else tuple(row["after"])
            edits, state = trace(letters, after, row["state"] or BEGIN)
            if row["alone"] or row["last"]:
                edits.append(INSERT * (AT_END[state] // COST[INSERT]))
            roles, texts, cost = edited(row["roles"], row["texts"], edits, row["state"] or BEGIN)
            cost += BROKEN_OFF * sum(turn.isupper() and DELETE not in done for turn, done in zip(letters, edits))
            initials = "".join(map(_initial, row["roles"]))
            yield {"conv_id": row["conv_id"], "place": row["place"], "roles": roles, "texts": texts, "audit": "".join(edits), "cost": cost, **faults, "numbers": row["turns"], "initials": initials}

    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = "cost bigint, blank bigint, duplicate bigint, truncated bigint"
    return _mapped(parts, repair, f"conv_id {id_type}, place bigint, roles array<string>, texts array<string>, audit string, {counts}, numbers array<bigint>, initials string")


def edited(roles: list[str], texts: list[str], edits: list[str], state: int) -> tuple[list[str], list[str], int]:
    """Roles and texts after the edits of each turn, and the cost of these."""
    out, cost = [], 0
    for at, letters in enumerate(edits):
        for letter in letters:
            cost += COST[letter]
            if letter == DELETE:
                continue
            state = _KEPT[roles[at][0], state] if letter == KEEP else _IN_TURN[state]
            given = "assistant" if state == ASSISTANT else "user"
            out.append((roles[at] if letter == KEEP else given, "" if letter == INSERT else texts[at]))
    return [r for r, _ in out], [t for _, t in out], cost


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, gaps (numbers missing between the first and the
    last turn), blank, duplicate and truncated turns, illegal (neighbours whose roles
    can't follow each other), cost, audit, and the SHA-256 digest of the repaired
    turns as lines of ``role:text``.

    A digest needs its text in order, so each conversation's parts pass through one
    task, one at a time.
    """
    totals = ("blank", "duplicate", "truncated", "cost")

    def sum_up(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, lambda r: r["conv_id"]):
            found, digest, audit, sep = dict.fromkeys(totals, 0), sha256(), [], ""
            illegal, last, first_number, number, distinct = 0, "", None, None, 0
            for part in parts:
                found = {k: n + part[k] for k, n in found.items()}
                audit.append(part["audit"])
                for role, text in zip(part["roles"], part["texts"], strict=True):
                    digest.update(f"{sep}{role}:{text}".encode())
                    sep = "\n"
                initials = last + part["initials"]
                illegal += sum(pair not in ("su", "ua", "au") for pair in map("".join, pairwise(initials)))
                last = initials[-1]
                for n in part["numbers"]:
                    if n is not None and n != number:
                        first_number, number, distinct = n if number is None else first_number, n, distinct + 1
            gaps = number - first_number + 1 - distinct if distinct else 0
            yield {"conv_id": conv_id, "gaps": gaps, "illegal": illegal, "audit": "".join(audit), "repaired_sha256": digest.hexdigest(), **found}

    id_type = turns.schema["conv_id"].dataType.simpleString()
    parts = repaired_parts(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    counts = ", ".join(f"{x} bigint" for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _mapped(parts, sum_up, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")
