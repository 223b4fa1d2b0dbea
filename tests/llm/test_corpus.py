"""Corpus operators against brute-force versions on small rows, odd ones included."""

import base64
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import decontamination, licenses, logistic, main_text, packing, quality_classifier, quality_rules, repeats, secret_scan, simhash, toxicity

PASSAGE = " ".join(f"word{i} and{i * i}" for i in range(40))
TEXTS = [
    PASSAGE,
    PASSAGE,
    f"Start here. {PASSAGE} The end.",
    " ".join(f"other{i * 7 % 101}" for i in range(90)),
    "",
    None,
    "one",
    "long " * 3000,
    f"été à {PASSAGE[40:330]}",
    " ".join(f"Fine prose {i}" for i in range(500)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Unusual texts, one row twice, and columns named like results."""
    rows = [(i, t, "en", 1.5, -1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_marks_every_word_of_a_window(spark, docs, empty):
    items = [(1, " ".join(plain(PASSAGE)[5:17])), (2, "One!"), (None, None), (10, "other0 other7"), (11, "not there at all")]
    benchmark = spark.createDataFrame([(a, b) for a, b in items], "item_id int, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, names = plain(text), set(), set()
        for item, x in items:
            w = plain(x)
            for window in [w[k : k + 10] for k in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(names))
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i in range(len(TEXTS)) if not found[i].n_hit}
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_near_duplicates_are_those_within_the_radius(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = {i: found[i].bits % (1 << 64) for i in range(len(TEXTS))}
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: found[i].component_id for i in bits} == group
    assert bits[4] == bits[5] == 0
    assert {r.doc_id for r in simhash.keep_one_each(docs).collect()} == set(group.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_one_document_stays_of_each_group(spark):
    other, third = (" ".join(f"{x}{i * 7 % 101}" for i in range(90)) for x in ("other", "third"))
    texts = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (None, PASSAGE.upper()), (None, other), (None, other), (None, other.upper()), (2, third)]
    kept = simhash.keep_one_each(spark.createDataFrame(texts, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [(0, other), (1, PASSAGE), (2, third)]


def test_trees_find_all_links_of_planted_neighbours(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 7)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.int64)
    bits = sorted({int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (9, 2))})
    links = simhash.near_links(spark.createDataFrame([(b, i) for i, b in enumerate(bits)], "bits long, node long"))
    from quarry.llm.components import components

    roots = {r.node: r.root for r in components(links).collect()}
    for i, a in enumerate(bits):
        for j, b in enumerate(bits[:i]):
            if (a ^ b).bit_count() <= 4:
                assert roots[i] == roots[j]


def test_removed_bytes_are_those_of_repeated_strings(docs, empty):
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    seen = {}
    for text in [*data.values(), data[3]]:
        for at in range(len(text) - 199):
            seen[text[at : at + 200]] = seen.get(text[at : at + 200], 0) + 1
    for row in repeats.remove_repeats(docs).collect():
        text = data[row.doc_id]
        gone = {k for at in range(len(text) - 199) if seen[text[at : at + 200]] > 1 for k in range(at, at + 200)}
        assert bytes(row.kept) == bytes(c for k, c in enumerate(text) if k not in gone)
        assert row.n_spans == sum(k - 1 not in gone for k in gone)
    assert repeats.remove_repeats(empty).count() == 0


def test_hashes_of_whole_texts_are_dealt_into_buckets(docs, monkeypatch):
    expected, ask, usual = {}, repeats._ask, repeats.BUCKET_VALUES

    def spy(blocks, values, n, name, *groups):
        expected[name] = n
        monkeypatch.setattr(repeats, "BUCKET_VALUES", 2 if name == "whole" else usual)
        return ask(blocks, values, n, name, *groups)

    monkeypatch.setattr(repeats, "_ask", spy)
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs.where("doc_id in (0, 1, 3, 6, 9)")).collect()}
    assert expected["whole"] == 4 * 6  # four values for each text
    assert removed[0] == removed[1] == len(PASSAGE) and removed[3] == len(TEXTS[3]) and removed[6] == 0


def test_strings_with_one_fingerprint_are_told_apart_by_their_bytes(monkeypatch):
    rng = np.random.default_rng(3)
    texts = [rng.choice([97, 98], n).astype(np.uint8).tobytes() for n in (200, 200, 230, 290)]
    texts += [texts[3][40:260], b"ab" * 150, texts[0][:199] + b"c", b"c" + texts[0][1:], texts[2][:100] + b"c" + texts[2][101:]]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    once = [[i for i in range(len(t) - 199) if seen[t[i : i + 200]] == 1] for t in texts]
    assert [x.tolist() for x in repeats.occur_once(texts)] == once
    # Fingerprints that are all the same, or one of three.
    for kinds in (1, 3):
        monkeypatch.setattr(repeats.Block, "fingerprints", lambda self, at, length, kinds=kinds: (at % kinds).astype(np.uint64))
        assert [x.tolist() for x in repeats.occur_once(texts)] == once


def test_texts_that_share_a_fingerprint_only_lose_nothing(spark):
    common = " ".join(map(str, range(100, 149)))[:193]
    # Found by trying 40 million endings.
    texts = [f"{common}{end}" for end in ("icglwnc", "nipdezf", "nyazusd", "yqilqjo", "nothing")]
    values = repeats.Block([t.encode() for t in texts]).fingerprints(np.arange(5) * 200, 200)
    assert values[0] == values[1] and values[2] == values[3] and len(set(values)) == 3
    texts += [f"Once more: {texts[2]}", f"{texts[4]} again"]
    removed = [r.n_removed for r in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert removed == [0, 0, 200, 0, 200, 200, 200]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("text_blocks")]


def test_dense_cover_samples_compare_whole_strings():
    text = bytes(np.random.default_rng(4).integers(97, 123, 260, np.uint8))
    for at in range(200):
        other = text[:30 + at] + b"-" + text[31 + at :]
        for gap in range(13):
            both = repeats.Suffixes(text + b"." * gap + other + text)
            a, b, c = (np.array([30 + n]) for n in (0, 260 + gap, 520 + gap))
            assert not both.equal(a, b)[0] and both.equal(a, c)[0]


def test_every_token_is_packed_once(docs, empty):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.packed(docs).collect()
    used = {}
    for r in rows:
        ids = np.array([*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in used.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.WINDOW
    sizes = {r.doc_id: r.doc_tokens for r in rows}
    assert sum(r.length for r in rows) == sum(sizes.values()) + sizes[3]
    assert packing.packed(empty).count() == 0


def test_secrets_by_pattern_and_by_randomness(spark, empty):
    # The keys are made up for the test.
    keys = ["kX9vQ2mZr7Lw4TbY8nHc3JdF6sGpA1eU5oRi0VtB", "q7Zt1XwN5cRk8PvB3mLh6YdJ9sFg2TaE4uQi0oCe"]
    texts = [
        'é Password: "hunter2hunter2", token=short, api_key = abcdefgh12',
        f"AKIA{'Q' * 12} AKIAQ {'0a' * 20}",
        f"use {keys[0]} and {keys[1]} with thisIsAnOrdinaryCamelCaseIdentifier2",
        "",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.s for r in secret_scan.find_secrets(docs).select("doc_id", secret_scan.written(secret_scan.F.col("spans")).alias("s")).collect()}
    assert spans[0] == "assign:2:27,assign:43:63"
    assert spans[1] == "access:0:16,hex:23:63"
    assert spans[2] == "random:4:44,random:49:89"
    assert spans[3] == spans[4] == ""
    clean = [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()]
    assert clean[0] == 'é [secret]", token=short, [secret]'
    assert clean[1] == "[secret] AKIAQ [secret]"
    assert clean[3:] == ["", None]
    assert secret_scan.find_secrets(empty).count() == 0


def test_titles_paths_and_identifiers_are_no_secrets(spark):
    texts = [
        "sha256-of-file_Report2023_Final_Version",
        "TheQuickBrownFox/JumpsOver13LazyDogs",
        "see /archive/2024/07/annual-report-of-the-northern-district.html",
        "getElementsByClassNameInDocument2 or MAX_CONNECTIONS_PER_CLIENT_V2",
        "wp-content/uploads/2019/11/Screenshot_20191104-Settings",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == texts


def test_a_text_with_many_secrets_is_scanned_in_proportion(spark):
    # Passwords made up for the test.
    text = "".join(f"é password=abcdefgh{i};" for i in range(30_000))
    docs = spark.createDataFrame([(0, text)], "doc_id long, text string")
    found = secret_scan.find_secrets(docs).first().spans
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer("password=[a-z0-9]+", text)]
    assert secret_scan.redact_secrets(docs).first().text == re.sub("password=[a-z0-9]+", "[secret]", text)


def test_random_keys_of_digits_and_one_case_are_found(spark):
    # The keys are made up for the test.
    keys = ["k7x9vq2mzr0lw4tby8nhc3jdf6sgpa1eu5oi", "Q8ZT1XWN05CRK9PVB3MLH6YDJ7SFG2TAE4UI"]
    docs = spark.createDataFrame([(i, f"use {k} here") for i, k in enumerate(keys)], "doc_id long, text string")
    assert [r.text for r in secret_scan.redact_secrets(docs).collect()] == ["use [secret] here"] * 2


def test_licences(docs, empty):
    assert licenses.evaluate("MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)") == ({"mit", "gpl"}, True)
    assert licenses.evaluate("GPL-2.0-only AND MIT") == ({"mit", "gpl"}, False)
    assert licenses.evaluate("(MIT") is licenses.evaluate("or MIT") is None
    text = b"MIT License, mit-license.\nSPDX-License-Identifier: Apache-2.0"
    assert licenses.scan(text, licenses._automaton())[:7] == (10, 2, 0, 2, "mit", "apache,mit", 1.0)
    rows = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    assert all(rows[i].n_words == len(plain(t)) and rows[i].first_word is None for i, t in enumerate(TEXTS))
    assert licenses.license_scan(empty).count() == 0


def test_quality_rules(docs, empty):
    rows = {r.doc_id: r for r in quality_rules.quality_measures(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)} if len(grams) < 2000 else set(range(len(words)))
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert rows[0].kept and not rows[7].kept and not rows[4].kept
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.quality_measures(empty).count() == 0


def test_encoded_data_at_the_end_of_a_text_is_found(spark):
    rng = np.random.default_rng(0)
    prose = " ".join("".join(rng.choice(list("etaoinshrdlu"), 5)) for _ in range(60))
    prose = " ".join(rng.permutation(prose.split() * 9))[: quality_rules.CHUNK_BYTES]
    # Made-up encoded data.
    encoded = base64.b64encode(rng.bytes(1200)).decode()
    rows = spark.createDataFrame([(0, prose), (1, f"{prose}{encoded}")], "doc_id long, text string")
    found = {r.doc_id: r for r in quality_rules.quality_measures(rows).collect()}
    assert (found[0].n_chunks, found[0].n_bad_chunks, found[0].kept) == (1, 0, True)
    assert (found[1].n_chunks, found[1].n_bad_chunks, found[1].kept) == (2, 1, False)


def test_main_text():
    tree = main_text.trained_tree()
    page = "<nav><a href=/>Home</a></nav><article><h1>Fish &amp;\n chips</h1><p>Good<b>!</b><p>Eat.<script>x='</p>'</script></article><footer>&copy; us</footer>"
    assert main_text.main_text(page, tree) == "Fish & chips\nGood!\nEat."
    assert main_text.main_text("", tree) == main_text.main_text("<foo", tree) == ""


def test_layout_classes_around_an_article_are_no_hints():
    tree = main_text.trained_tree()
    article = "<article><h1>Fish and chips</h1><p>Good!<p>Eat.</article>"
    others = "<div class=comments><article><p>Nice page</article></div>"
    for page in ("<body class='has-sidebar'>{}</body>", "<div class='no-comments'>{}</div>", "<html class=with-menu><main><div class='with-menu'>{}</div></main>"):
        assert main_text.main_text(page.format(article) + others, tree) == "Fish and chips\nGood!\nEat."


@pytest.mark.parametrize("page", [
    '<article data-title="The hidden cost of tea">{}</article>',
    '<article class="post comments-open category-search">{}</article><div class=comments><article><p>Nice page</article></div>',
    '<article id="share-prices-fall">{}</article>',
    '<article><section class="related-work">{}</section></article>',
    "<svg class=logo /><article>{}</article><svg><path/></svg>",
    "<nav><button>Menu</nav><article>{}</article><footer><button>Up</button></footer>",
    '<div data-class="sidebar"><article>{}</article></div>',
])
def test_names_and_open_elements_do_not_hide_an_article(page):
    tree = main_text.trained_tree()
    text = "<h1>Fish and chips</h1><p>Good!<p>Eat."
    assert main_text.main_text(page.format(text), tree) == "Fish and chips\nGood!\nEat."


def test_parts_of_an_article_that_are_not_text():
    page = "<article><p>Good!<div class='share-buttons'><p>Tell all</div><ul class=related-posts><li>More</ul><div hidden><p>No</div><div style='display: none'><p>No</div></article>"
    assert main_text.main_text(page, main_text.trained_tree()) == "Good!"


def test_deep_pages_are_read_in_proportion():
    page = "<div>" * 40_000 + "</section>" * 40_000
    assert main_text.text_blocks(page + "<p>End")[0].text == "End"


def test_disguised_words_are_restored(spark):
    docs = spark.createDataFrame([("an idiot is an idiot and a clown is a clown " * 20,)], "text string")
    model = toxicity.letter_model(toxicity.count_letters(docs))
    assert [toxicity.restore(x, model) for x in ("1d10t", "i.d.i.o.t", "idiiiot", "cl0wn")] == ["idiot", "idiot", "idiot", "clown"]


def test_all_disguises_lead_to_the_word(spark):
    docs = spark.createDataFrame([("an idiot is an idiot and an ass is worthless " * 20,)], "text string")
    words = toxicity.RestoredWords(toxicity.letter_model(toxicity.count_letters(docs)))
    # Disguised words, made up for the test.
    seen = {"ass": ["a55", "a$$"], "worthless": ["worthle55"], "idiot": ["idio7", "iddiioott", "1 d 1 0 t", "1.d.1.0.t", "i  d  i  o  t", "i\td\ti\to\tt"]}
    for word, disguises in seen.items():
        for x in disguises:
            assert words.of(word) <= words.of(f"you {x}"), x


def test_a_word_is_restored_once_whatever_punctuation_is_around_it(spark):
    docs = spark.createDataFrame([("an idiot is an idiot and an ass is worthless " * 20,)], "text string")
    words = toxicity.RestoredWords(toxicity.letter_model(toxicity.count_letters(docs)))
    # Insults, made up for the test.
    assert words.of("1d10t") == words.of('(1d10t) "1D10t," 1d10t...') >= words.of("idiot")
    assert len(words) == 2
    assert words.of("") == words.of(" \n") == words.of("... --") == set()


@pytest.mark.parametrize("scores, target, marks", [(toxicity.toxicity_scores, "toxic", ("vile", "kind")), (quality_classifier.quality_scores, "quality", ("good prose.", "|%%% |"))])
def test_held_out_rows_are_scored_right(spark, scores, target, marks):
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"w{x}" if x % 4 else marks[i % 2 == 0] for x in rng.integers(0, 400, 40)), int(i % 2)) for i in range(600)]
    docs = spark.createDataFrame([*((a, b) for a, b, _ in rows), (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(a, c) for a, _, c in rows], f"doc_id long, {target} int")
    found = {r.doc_id: r for r in scores(docs, labels).collect()}
    held = [(found[i], y) for i, _, y in rows if found[i].held_out]
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 602
    assert np.mean([r.predicted == y for r, y in held]) > 0.95
    assert scores(docs, labels.limit(0)).where("score <> 0.5").count() == 0


def test_ftrl_learns_a_separable_rule():
    model = logistic.Ftrl(3, logistic.Rates())
    for _ in range(50):
        model.learn(np.array([0, 2]), np.ones(2), 1)
        model.learn(np.array([1, 2]), np.ones(2), 0)
    w = model.weights()
    assert w[0] > 0 > w[1]


def test_token_ids_equal_the_tokenizers():
    """Odd spaces, marks of the tokenizer, sigmas, marks that compose and symbols."""
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    with open(file, encoding="utf-8") as text:
        known = packing.WordIds(text.read(), limit=20)
    tokenizer = Tokenizer.from_file(file)
    texts = ["", "ΟΔΟΣ Σ. ΑΣ!", "İstanbul été É", "a<|endoftext|>b A", "don't DON'T it's'll ''s", "a\x1cb a\x85b", "x²½Ⅷ_a1b22", "日本語 😀!'s", "Words, words. WORDS!!"]
    for text, ids in zip(texts, known.of(texts), strict=True):
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END]
