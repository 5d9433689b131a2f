"""Each corpus operator against a brute-force version or an exact round trip, on small and odd rows."""

import html
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from orderlens.llm import (decontamination, html_text, ngram_quality, piece_tokenizer, quality_rules,
                           sharding, simhash_dedup, suffix_dedup, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string"


def documents(spark, texts, lang="en"):
    """Rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", len(t or ""), "x", "y") for i, t in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "of", "and", "rain", "Über", "fern", "was", "a", "x\x00y", "night."]
    made = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 60, 200]))) for _ in range(60)]
    near = made[1] + " end"
    return list(enumerate([*made, made[1], made[1], near, None, "", " \n ", "漢字 " * 3000, "a" * 5000, "ab " * 400]))


def test_suffix_dedup_equals_brute_force(spark, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    first = {}
    for i, t in data:
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    expected = {}
    for i, t in data:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        expected[i] = (sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(t, gone) if not g))
    for block_bytes, range_bytes in ((4 << 20, 8 << 20), (2000, 1000)):
        rows = suffix_dedup.remove_repeats(documents(spark, texts), block_bytes=block_bytes, range_bytes=range_bytes)
        assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in rows.collect()} == expected


def test_suffix_dedup_deals_anchors_evenly_over_hash_ranges():
    text = np.random.default_rng(5).integers(0, 256, 1 << 20, dtype=np.uint8)
    sizes = np.bincount(suffix_dedup._ranged(suffix_dedup.anchors(text)[1], 50) >> np.uint64(32), minlength=50)
    assert sizes.min() > 0.8 * sizes.mean() and sizes.max() < 1.2 * sizes.mean()


def test_near_duplicates_equal_brute_force(spark, texts):
    def bits(text):
        words = re.findall(r"[^ \t-\r]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t in texts}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] < group[b]:
                    group[b], changed = group[a], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash_dedup.drop_near_duplicates(documents(spark, texts)).count() == len(set(group.values()))


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(1)
    start = rng.getrandbits(63)
    values = {start}
    while len(values) < 300:  # each differs by a few bits from one before
        value = rng.choice(sorted(values))
        for _ in range(rng.randint(1, 3)):
            value ^= 1 << rng.randrange(63)
        values.add(value)
    nodes = spark.createDataFrame([(v,) for v in values], "bits long")
    for full_key in (2, 1000):
        roots = simhash_dedup.connected(simhash_dedup.fingerprint_links(nodes, full_key))
        assert {r.node: r.root for r in roots.collect()} == {v: min(values) for v in values - {min(values)}}


def test_quality_counts_equal_plain_counting(spark, texts):
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    for i, text in texts:
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].base_failed) == (
            len(words), sum(map(len, words)), len(repeated), failed)
        assert not (failed and got[i].kept)


def test_long_texts_without_common_words_are_dropped(spark):
    rng = random.Random(7)

    def text(lang, common, n=150):
        return " ".join(rng.choice(quality_rules.COMMON_WORDS[lang]) if rng.random() < common else
                        "".join(rng.choice("etaoinshrd") for _ in range(6)) for _ in range(n))

    texts = [*(text("en", 0.4) for _ in range(40)), text("de", 0.4), text("en", 0), text("en", 0, 60)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(documents(spark, list(enumerate(texts)))).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[i] for i in (40, 41, 42))


def test_contamination_equals_plain_search(spark):
    rng = random.Random(2)
    vocabulary = "red Blue green 7 été no-yes".split()
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([20, 13, 5, 2, 30])]
    items += [(7, None), (8, "..."), (1, items[1][1])]
    docs = [(i, " ".join(rng.choice([*vocabulary, "other"]) for _ in range(60)) + " " + (items[i % 5][1] if i % 2 else ""))
            for i in range(40)] + [(50, None), (51, "")]

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    got = {r.doc_id: r for r in decontamination.contamination(
        documents(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in docs:
        doc, hit, found = words(text), set(), set()
        for item, passage in items:
            item_words = words(passage)
            for j in range(max(1, len(item_words) - 12) if item_words else 0):
                window = item_words[j:j + 13]
                for k in range(len(doc) - len(window) + 1):
                    if doc[k:k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(doc), len(hit), sorted(found))


def test_tokens_equal_the_library(spark, texts):
    odd = [(900, " lead"), (901, "two  gaps "), (902, "▁mark ▁"), (903, "<s> é \t\x00")]
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_tokenizer.MODEL))
    got = {r.doc_id: r for r in piece_tokenizer.tokenize(documents(spark, texts + odd)).collect()}
    for i, text in texts + odd:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].token_ids, dtype="<u4").tolist() == ids
        assert got[i].decoded == model.decode(ids)


def test_shards_are_even_and_slots_gapless(spark, texts):
    rows = [(i, "same text" if i % 3 else f"text {i} " * (i % 40)) for i in range(3000)] + [(5, None), (5, None)]
    got = sharding.assign_shards(documents(spark, rows), shards=7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    assert sharding.assign_shards(documents(spark, texts).limit(0)).count() == 0


def test_main_text_leaves_the_frame_out():
    page = """<title>T</title><body><header>Site</header><nav><a>Menu</a></nav><div class="content"><h1>A &amp; B</h1>
    <p>Long text, with <b>marks</b>. And more.<p>Short.<br>Line<ul><li>one<li>two</ul></div><div id=comments><p>I agree,
    truly.</p></div><script>var a="<p>no</p>"</script><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B Long text, with marks. And more. Short. Line one two"
    assert html_text.main_text(None) == html_text.main_text("<nav>x") == ""
    assert html_text.main_text("plain < text") == html.unescape("plain &lt; text")


def test_main_text_in_wrappers_named_like_frames_stays():
    text = "Long text, with marks. And more, as it goes on."
    for page in (f'<div class="content-sidebar-wrap"><p>{text}</div>', f'<div class="no-sidebar"><p>{text}</div>',
                 f"<form><nav>Menu</nav><div><p>{text}</div></form>",
                 f'<div class="sidebar"><nav>Menu</nav><article><p>{text}</article></div><div class="sidebar">Also</div>'):
        assert html_text.main_text(page) == text


def test_url_rules(spark):
    urls = ["http://a.Example.org/es/1", "http://example.org/en/12?x#y", "http://b.org/q", "http://b.org", None, "nothing",
            "https://shop.com/de/x", "https://my.net/de/3"] + [f"http://h{i}.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][2:] == ("org/", "allow") and got[3] == ("b.org", "", None, "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[7][2:] == (None, "block")  # learned from the decided pages
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_ngram_probabilities_add_up_and_junk_is_dropped(spark):
    rng = random.Random(3)
    words = "the rain was over and birds sang in all of old trees by night".split()
    good = [(i, " ".join(rng.choice(words) for _ in range(80)) + ".") for i in range(100)]
    junk = [(i, "".join(rng.choice("XQ#$%1 ") for _ in range(400))) for i in range(100, 110)]
    docs = documents(spark, [*good, *junk, (200, None), (201, "")])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(80)] + [(100, 0, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in ngram_quality.classify_quality(docs, labels).collect()}
    assert sum(kept[i] for i in range(80, 100)) >= 17  # held out
    assert not any(kept[i] for i, _ in junk) and kept[200] and kept[201]


def test_few_insults_in_a_fluent_text_are_noticed(spark):
    rng = random.Random(5)
    words = "дождь прошел и птицы пели в старых деревьях всю ночь до утра".split()
    # The insult is made up for this test.
    texts = [" ".join([*(rng.choice(words) for _ in range(150)), *["грымзл"] * (i % 4 == 0)]) for i in range(120)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in ngram_quality.classify_quality(documents(spark, list(enumerate(texts)), "ru"), labels).collect()}
    assert not any(kept[i] for i in range(80, 120, 4))
    assert sum(kept[i] for i in range(80, 120) if i % 4) >= 27


def test_short_texts_are_judged_too(spark):
    rng = random.Random(6)
    words = "the rain was over and birds sang in all of old trees by night".split()
    good = [(i, " ".join(rng.choice(words) for _ in range(12 if i % 2 else 80))) for i in range(200)]
    # Made-up junk of under 200 characters.
    junk = [(i, " ".join("".join(rng.choice("qxzvk") for _ in range(7)) for _ in range(12))) for i in range(200, 210)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(160)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in ngram_quality.classify_quality(documents(spark, [*good, *junk]), labels).collect()}
    assert not any(kept[i] for i, _ in junk) and sum(kept[i] for i in range(160, 200)) >= 34


FRAMES = "comment-list comments-area site-footer cookie-banner ad-slot sidebar-left related_posts".split()


@pytest.mark.parametrize("name", FRAMES)
def test_page_frames_with_compound_names_are_left_out(name):
    said = "<p>Long text, with marks. And more of it, too.</p>" * 3
    frame = f'<div class="{name}"><p>This is not, by far, a part. Of the text, I mean.</p></div>'
    expected = " ".join(["Long text, with marks. And more of it, too."] * 3)
    assert html_text.main_text(f'<body><div class="post">{said}</div>{frame}</body>') == expected
    assert html_text.main_text(f"<body><article>{said}{frame}</article></body>") == expected


def test_text_outside_a_marked_article_is_left_out():
    said = "<p>Long text, with marks. And more of it, too.</p>"
    assert html_text.main_text(f'<body><div class="x">{said}</div><article><div class="entry-header"><h1>Title</h1></div>{said}</article></body>') == (
        "Title Long text, with marks. And more of it, too.")


@pytest.mark.parametrize("piece", ["<b>a ", "<div>a ", "<nav>a ", "<ul><li>a ", "<p>a<b>"])
def test_time_grows_with_the_length_of_a_page(piece):
    started = time.process_time()
    html_text.main_text(piece * 20_000)
    assert time.process_time() - started < 5  # minutes, if each tag looked at all others


def test_urls_with_a_long_shared_path_are_mined_in_no_time(spark):
    path = "/".join(f"s{n}" for n in range(20))
    urls = [f"http://a.org/{path}/{i}" for i in range(40)] + [f"http://b{i % 3}.com/de/{i}" for i in range(400)]
    urls += [f"http://c.net/{path}/x", "http://d.net/s7", "http://b1.net/other", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_rules.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert rows[440].verdict == rows[441].verdict == "allow" and rows[440].rule is None


def test_url_rules_equal_those_of_all_combinations(spark):
    rng = random.Random(3)
    urls = [sorted(rng.sample(["a", "b", "c", "d"], rng.choice([1, 2, 3])) + (["x", "y"] if rng.random() < 0.5 else [])) for _ in range(200)]
    rows = [(tokens, "block" if "x" in tokens and rng.random() < 0.95 else "allow") for tokens in urls]
    labelled = spark.createDataFrame(rows, "tokens array<string>, label string")
    items = url_rules.token_items(labelled)
    assert {r.token: r.item for r in items.collect()} == {**{t: t for t in "abcd"}, "x": "x", "y": "x"}
    merged = labelled.join(url_rules.with_items(labelled, items), "tokens").select(F.col("items").alias("tokens"), "label")
    found = {(tuple(r.tokens), r.learned): r.confidence for r in url_rules.mine_rules(merged, 0.05, 0.7).collect()}
    expected = {}
    for size in range(1, 6):
        for tokens in itertools.combinations("abcdx", size):
            held = [label for url, label in rows if set(tokens) <= set(url)]
            for label in ("allow", "block"):
                if held and held.count(label) >= 0.05 * len(rows) and held.count(label) >= 0.7 * len(held):
                    expected[tokens, label] = held.count(label) / len(held)
    kept = {rule: c for rule, c in expected.items() if not any(
        set(other[0]) < set(rule[0]) and other[1] == rule[1] and expected[other] >= c for other in expected)}
    assert found == pytest.approx(kept)
