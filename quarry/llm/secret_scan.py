"""Secret scan with a battery of randomness tests, in DataFrame functions only.

Assignments such as ``token = "..."``, access keys and long hexadecimal strings
are found by pattern. Other keys have no pattern, but their characters look
drawn at random from the alphabet of their encoding. Each long token of mixed
characters is therefore tested for uniform use of that alphabet (chi-squared),
for runs of high and low symbols, and for correlation between neighbours. The
three p-values are combined by Fisher's method.

A token counts as random unless the tests reject it. Short tokens are harder to
tell apart than long ones, so rejection follows the Benjamini-Hochberg rule
within each class of lengths: of the tokens set aside as ordinary text, only a
set share may have been random. False alarms are limited by what ordinary text looks like: titles,
paths and identifiers use those of ordinary words, and case changes where words
begin, so a token is tested only if it is likelier at random.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: (kind, pattern, least length, group whose length counts)
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    ("access", r"AKIA[A-Z0-9]+", 16, 0),
    ("hex", r"[0-9a-f]+", 32, 0),
)
RANDOM = "random"
KINDS = (*(x[0] for x in PATTERNS), RANDOM)
TOKEN = r"[A-Za-z0-9+/_-]{20,}"

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings in the order they are tried: the characters that a token may have,
#: and that it must have. The last one also stands for its URL-safe variant.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + LOWER[:6]),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + UPPER[:6]),
    (r"^(?=.*[2-7])(?=.*[A-Z])[2-7A-Z]+$", UPPER + "234567"),
    (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", DIGITS + LOWER),
    (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", DIGITS + UPPER),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+$", UPPER + LOWER + DIGITS + "+/"),
)
#: Upper ends of the length classes, and the share of random tokens that may be
#: among the rejected ones.
LENGTHS = (31, 63)
FALSE_REJECTIONS = 0.05
#: Share in percent of each letter in English text.
LETTER_SHARES = {
    "a": 8.2, "b": 1.5, "c": 2.8, "d": 4.3, "e": 12.7, "f": 2.2, "g": 2.0, "h": 6.1, "i": 7.0, "j": 0.15, "k": 0.77, "l": 4.0, "m": 2.4,
    "n": 6.7, "o": 7.5, "p": 1.9, "q": 0.095, "r": 6.0, "s": 6.3, "t": 9.1, "u": 2.8, "v": 0.98, "w": 2.4, "x": 0.15, "y": 2.0, "z": 0.074,
}
#: Share of names and abbreviations in ordinary text, whose letters may be any.
NAMES = 0.25
#: Rough shares of the next character's class (lower case, upper case, digit, sign)
#: after each class in titles, paths and identifiers.
CLASSES = {"l": LOWER, "u": UPPER, "d": DIGITS, "s": "+/_-"}
NEXT_CLASS = {
    "l": {"l": 0.80, "u": 0.08, "d": 0.05, "s": 0.07},
    "u": {"l": 0.40, "u": 0.50, "d": 0.04, "s": 0.06},
    "d": {"l": 0.07, "u": 0.08, "d": 0.65, "s": 0.20},
    "s": {"l": 0.50, "u": 0.30, "d": 0.18, "s": 0.02},
}
#: How much likelier a token must be at random than as ordinary text to be tested.
LEAST_ODDS = 10
#: Matches of one text are placed in blocks of this many.
BLOCK = 256
#: p-values are ranked in this many steps to each power of ten, down to 1e-30.
STEPS = 20


def _bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _blocks(values: Column) -> Column:
    """The array in blocks of ``BLOCK``, so that appending to one stays cheap."""
    last = F.floor((F.size(values) - 1) / BLOCK).cast("int")
    return F.when(F.size(values) > 0, F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value), in code points, of all matches in order."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.filter(F.arrays_zip(between.alias("gap"), found.alias("value")), lambda x: x["value"].isNotNull())
    kind = "array<struct<start:int,end:int,value:string>>"
    empty = F.array().cast(kind)

    def add(done: Column, x: Column) -> Column:
        start = F.element_at(done, F.lit(-1))["end"] + F.length(x["gap"])
        return F.array_append(done, F.struct(start.alias("start"), (start + F.length(x["value"])).alias("end"), x["value"].alias("value")))

    def add_block(done: Column, block: Column) -> Column:
        """Places of a block of matches, counted from the end of the one before."""
        before = F.array(F.struct(done["at"].alias("start"), done["at"].alias("end"), F.lit("").alias("value"))).cast(kind)
        places = F.aggregate(block, before, add)
        return _bound(places, lambda p: F.struct(F.element_at(p, F.lit(-1))["end"].alias("at"), F.array_append(done["found"], F.slice(p, F.lit(2), F.lit(BLOCK))).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found")).cast(f"struct<at:int,found:array<{kind}>>")
    placed = _bound(sized, lambda x: F.aggregate(_blocks(x), start, add_block, lambda x: F.flatten(x["found"])))
    return F.when(text.rlike(pattern), F.coalesce(placed, empty)).otherwise(empty)


def _spans(found: Column, kind: str) -> Column:
    order = KINDS.index(kind)
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("kind"), x["end"].alias("end")))


def pattern_spans(text: Column) -> Column:
    """Spans (start, kind as an index into ``KINDS``, end) found by pattern, sorted."""

    def of(kind: str, pattern: str, least: int, group: int) -> Column:
        if group == 0:  # a run of one class of characters: a shorter run can't hold a longer one
            pattern = f"{pattern[:-1]}{{{least - (4 if kind == 'access' else 0)},}}"
            return _spans(_matches(text, pattern), kind)
        return _spans(F.filter(_matches(text, pattern), lambda x: F.length(F.regexp_extract(x["value"], pattern, group)) >= least), kind)

    return F.array_sort(F.concat(*(of(*x) for x in PATTERNS)))


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, by a logistic curve (error below 0.0002)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070565916 * z * z * z))


def randomness(token: Column, alphabet: Column) -> Column:
    """Combined p-value of the three tests, if the token is random over ``alphabet``."""
    n, size = F.length(token).cast("double"), F.length(alphabet)
    codes = F.transform(F.split(F.translate(token, "-_", "+/"), ""), lambda c: (F.instr(alphabet, c) - 1).cast("double"))
    number = lambda **values: F.struct(*(F.lit(float(v)).alias(k) if isinstance(v, int) else v.alias(k) for k, v in values.items()))

    def count_equal(a: Column, x: Column) -> Column:
        """Adds up the squared counts of equal symbols, which stand together."""
        run = F.when(a["last"] == x, a["run"] + 1).otherwise(1.0)
        return number(last=x, run=run, squares=a["squares"] + 2 * run - 1)

    def add(a: Column, x: Column) -> Column:
        half = size / 2
        changed = (a["last"] >= 0) & ((a["last"] >= half) != (x >= half))
        joint = F.when(a["last"] >= 0, a["last"] * x).otherwise(0.0)
        return number(last=x, total=a["total"] + x, squared=a["squared"] + x * x, joint=a["joint"] + joint, high=a["high"] + (x >= half).cast("double"), changes=a["changes"] + changed.cast("double"))

    def combined(code: Column, squares: Column, s: Column) -> Column:
        # Uniformity: Wilson and Hilferty's cube root makes chi-squared nearly normal.
        spread = 2 / (9 * (size - 1))
        uniform = (F.cbrt((squares * size / n - n) / (size - 1)) - (1 - spread)) / F.sqrt(spread)
        # Runs of symbols from the lower and the upper half of the alphabet.
        twice = 2 * s["high"] * (n - s["high"])
        run_spread = F.sqrt(F.greatest(twice * (twice - n) / (n * n * (n - 1)), F.lit(1e-9)))
        runs = F.abs(s["changes"] - twice / n) / run_spread
        # Correlation of neighbours.
        mean = s["total"] / n
        joint = s["joint"] - mean * (2 * s["total"] - F.get(code, F.lit(0)) - s["last"]) + (n - 1) * mean * mean
        serial = F.abs(joint / F.greatest(s["squared"] - n * mean * mean, F.lit(1e-9)) + 1 / n) * F.sqrt(n)
        tests = F.array(number(z=uniform, sides=1), number(z=runs, sides=2), number(z=serial, sides=2))
        halve = lambda half, t: half - F.log(F.greatest(F.least(t["sides"] * _upper_tail(t["z"]), F.lit(1.0)), F.lit(1e-30)))
        return F.aggregate(tests, F.lit(0.0), halve, lambda half: F.exp(-half) * (1 + half + half * half / 2))

    def test(code: Column) -> Column:
        sums = number(last=-1, total=0, squared=0, joint=0, high=0, changes=0)
        equal = F.aggregate(F.array_sort(code), number(last=-1, run=0, squares=0), count_equal, lambda a: a["squares"])
        return _bound(equal, lambda squares: F.aggregate(code, sums, add, lambda s: combined(code, squares, s)))

    return _bound(codes, test)


def ordinary(token: Column, encoding: Column) -> Column:
    """Logarithm of how much likelier a token is as ordinary text than at random, by
    its letters and by how upper case, lower case and digits follow each other."""
    letter = F.array(*(F.lit(math.log(NAMES + (1 - NAMES) * 26 * share / 100)) for share in LETTER_SHARES.values()))
    letters = F.split(F.regexp_replace(F.lower(token), "[^a-z]", ""), "")
    by_letter = F.aggregate(letters, F.lit(0.0), lambda a, c: a + F.coalesce(F.get(letter, F.ascii(c) - ord("a")), F.lit(0.0)))

    def steps(alphabet: str) -> Column:
        share = {c: sum(x in alphabet for x in chars) / len(alphabet) for c, chars in CLASSES.items()}
        odds = {a + b: math.log(p / share[b]) for a, after in NEXT_CLASS.items() for b, p in after.items() if share[b]}
        return F.create_map(*(F.lit(x) for pair in odds.items() for x in pair))

    step = F.get(F.array(*(steps(alphabet) for _, alphabet in ENCODINGS)), encoding)
    classes = F.translate(token, "".join(CLASSES.values()), "".join(c * len(chars) for c, chars in CLASSES.items()))
    pairs = F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: F.substring(classes, i, 2))
    return F.aggregate(pairs, by_letter, lambda a, pair: a + F.coalesce(F.try_element_at(step, pair), F.lit(0.0)))


def tested_tokens(text: Column) -> Column:
    """Array of (start, end, band, rank): each token with a known encoding whose
    letters aren't those of ordinary words, its class of lengths, and its p-value as a
    step on a logarithmic scale (0 is 1)."""
    alphabets = F.array(*(F.lit(alphabet) for _, alphabet in ENCODINGS))

    def encoding(token: Column) -> Column:
        return F.coalesce(*(F.when(token.rlike(pattern), i) for i, (pattern, _) in enumerate(ENCODINGS)))

    def test(x: Column) -> Column:
        p = randomness(x["value"], F.get(alphabets, x["encoding"]))
        band = reduce(lambda a, b: a + b, ((F.length(x["value"]) > most).cast("int") for most in LENGTHS))
        rank = F.floor(-F.log10(F.greatest(p, F.lit(1e-30))) * STEPS).cast("int")
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), band.alias("band"), rank.alias("rank"))

    found = F.transform(_matches(text, TOKEN), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), encoding(x["value"]).alias("encoding")))
    hexadecimal = len([a for _, a in ENCODINGS if len(a) == 16])
    odd = lambda x: x["encoding"].isNotNull() & ((x["encoding"] < hexadecimal) | (ordinary(x["value"], x["encoding"]) < -math.log(LEAST_ODDS)))
    return F.transform(F.filter(found, odd), test)


def rejection_ranks(docs: DataFrame) -> dict[int, int]:
    """Per class of lengths the least rank that the Benjamini-Hochberg rule
    rejects, from the p-values of all tokens in ``docs``."""
    tokens = docs.select(F.explode(tested_tokens(F.col("text"))).alias("t")).select("t.band", "t.rank")
    ranks = tokens.groupBy("band", "rank").agg(F.count("*").alias("n"))  # some hundred rows for each class
    below = Window.partitionBy("band").orderBy(F.desc("rank"))
    share = F.sum("n").over(below) / F.sum("n").over(Window.partitionBy("band"))
    rejected = ranks.withColumn("share", share).where(F.pow(F.lit(10.0), -F.col("rank") / STEPS) <= FALSE_REJECTIONS * F.col("share"))
    return {r.band: r.least for r in rejected.groupBy("band").agg(F.min("rank").alias("least")).collect()}


def secret_spans(text: Column, rejected: dict[int, int]) -> Column:
    """All spans of ``text``, sorted: those found by pattern, and random tokens
    apart from them."""
    text = F.coalesce(text, F.lit(""))
    never = 1_000_000
    ranks = F.array(*(F.lit(rejected.get(band, never)) for band in range(len(LENGTHS) + 1)))

    def both(base: Column) -> Column:
        apart = lambda x: ~F.exists(base, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
        random = F.filter(tested_tokens(text), lambda x: (x["rank"] < F.get(ranks, x["band"])) & apart(x))
        return F.array_sort(F.concat(base, _spans(random, RANDOM)))

    return _bound(pattern_spans(text), both)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every document, spans sorted by start and kind.

    Null and empty texts have none. Repeated rows are scanned each by itself;
    columns but doc_id and text are ignored.
    """
    return docs.select("doc_id", secret_spans(F.col("text"), rejection_ranks(docs)).alias("spans"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in text replaced by ``mark``; overlapping ones by
    a single mark. Other columns stay as they are, null texts stay null."""
    text = F.col("text")

    def cut(done: Column, s: Column, part: Column, at: Column) -> Column:
        """``part`` is the text from ``at`` on."""
        start = s["start"] - at
        piece = F.concat(F.substring(part, done["at"] + 1, start - done["at"]), F.lit(mark))
        out = F.array_append(done["out"], F.when(start >= done["at"], piece).otherwise(""))
        return F.struct(F.greatest(done["at"], s["end"] - at).alias("at"), out.alias("out"))

    def cut_block(done: Column, block: Column) -> Column:
        end = F.greatest(F.array_max(F.transform(block, lambda s: s["end"])), done["at"])
        part = F.substring(text, done["at"] + 1, end - done["at"])
        pieces = _bound(part, lambda part: F.aggregate(block, start, lambda d, s: cut(d, s, part, done["at"]), lambda d: F.array_join(d["out"], "")))
        return F.struct(end.alias("at"), F.array_append(done["out"], pieces).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    spans = next(name for i in count() if (name := f"spans_{i}") not in docs.columns)
    clean = F.aggregate(_blocks(F.col(spans)), start, cut_block, lambda x: F.concat(F.array_join(x["out"], ""), F.substring(text, x["at"] + 1, F.length(text))))
    marked = docs.withColumn(spans, secret_spans(text, rejection_ranks(docs)))
    return marked.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)
