"""The perplexities of the quality classifier against a plain Kneser-Ney model on small and odd rows."""

import math
import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from orderlens.llm import ngram_quality

EDGE = None


def discounts(counts):
    n1, n2, n3, n4 = (sum(1 for n in counts if n == k) for k in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    found = [k - (k + 1) * share * more / here if here and more else 0.5 * k for k, here, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return [0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))]


def pairs_of(text):
    words = [*text.lower().split(), EDGE]
    return list(zip([EDGE, *words], words)) if len(words) > 1 else []


def plain_perplexity(text, trusted, own):
    """Of a text under the trusted ones; with ``own``, without what the text itself counts."""
    pairs = Counter(pair for other in trusted for pair in pairs_of(other))
    kinds, followers = Counter(w for _, w in pairs), defaultdict(list)
    for (v, _), n in pairs.items():
        followers[v].append(n)
    d_pair, d_word = discounts(pairs.values()), discounts(kinds.values())
    unknown = sum(d_word[min(n, 3)] for n in kinds.values()) / len(pairs) / (len(kinds) + 1)
    mine = Counter(pairs_of(text)) if own else Counter()
    mine_before = Counter(v for v, _ in pairs_of(text)) if own else Counter()
    total = 0
    for v, w in pairs_of(text):
        k = kinds[w] - sum(1 for (_, b), n in mine.items() if b == w and n == pairs[_, b])
        alone = (k - d_word[min(k, 3)]) / len(pairs) + unknown
        times, n = sum(followers[v]) - mine_before[v], pairs[v, w] - mine[v, w]
        spared = sum(d_pair[min(c, 3)] for c in followers[v]) / max(1, sum(followers[v]))
        total += math.log((n - d_pair[min(n, 3)]) / times + spared * alone if times > 0 else alone)
    return math.exp(-total / len(pairs_of(text))) if pairs_of(text) else None


@pytest.mark.parametrize(("block_words", "range_words"), [(1 << 20, 1 << 20), (50, 40)])
def test_perplexities_equal_those_of_a_plain_model(spark, block_words, range_words):
    rng = random.Random(2)
    words = ["rain", "Night", "of", "the", "über", "дождь", "sang", "x" * 300]
    texts = [" ".join(rng.choices(words, [9, 5, 20, 20, 2, 2, 1, 1], k=rng.choice([1, 4, 30]))) for _ in range(30)]
    texts += [texts[0], texts[0], "", None, " \n ", "never seen words", "the " * 500]
    docs = spark.createDataFrame([(i, text, "en", "x") for i, text in enumerate(texts)], "doc_id long, text string, lang string, size string").repartition(3)
    labels = spark.createDataFrame([(i, 1 if i < 20 else 2) for i in range(25)], "doc_id long, label int")
    trusted = texts[:20]
    found = {r.doc_id: r for r in ngram_quality.perplexities(docs, labels, block_words, range_words).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = plain_perplexity(text or "", trusted, i < 20)
        assert found[i].trusted == (i < 20)
        assert found[i].perplexity == (expected and pytest.approx(expected, rel=1e-9)), (i, text)


def test_tables_without_rows_labels_or_trusted_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None), (None, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0, None), (1, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert ngram_quality.classify_quality(docs.limit(0), labels).isEmpty()
    for known in (labels, labels.limit(0)):
        assert {(r.doc_id, r.kept) for r in ngram_quality.classify_quality(docs, known).collect()} == {(1, True), (None, True)}


def test_shuffle_files_of_the_steps_are_gone_at_the_end(spark):
    def files():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        return {file for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data")}

    docs = spark.createDataFrame([(i, f"word{i} of the text", "en") for i in range(40)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, label int")
    before = files()
    scored = ngram_quality.perplexities(docs, labels, 50, 40)
    deadline = time.monotonic() + 20  # Spark removes them in the background
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before
    assert scored.count() == 40
