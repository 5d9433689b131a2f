"""Chat formatting, spelling variants and the Merkle manifest against plain versions on small and odd rows."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderlens.llm import chat_format, merkle_manifest, spelling_variants

TURNS = "conv_id long, turn long, role string, text string, formatted string, ids string"

# Invented turns; some hold the marks of this or another template.
SAID = [
    (1, 0, "user", "Hello <turn>there</turn>"), (1, 1, "assistant", r"<\turn> and <\\text> \</turn>"),
    (2, 1, "assistant", ""), (2, 0, "user", None), (2, 2, "assistant", "漢字 \U0001f600\x00 \n\n  end\\"),
    (3, 5, "user", "same"), (3, 5, "user", "same"), (3, 5, "assistant", "ok"), (3, None, None, "first"),
    (None, 0, "assistant", "no id"), (4, 0, "a<text>b", "x" * 120_000 + "<" * 10), (5, 0, "assistant", "</turn"), (5, 1, "assistant", ">"),
]


def test_chats_read_back_as_they_were_said(spark):
    turns = spark.createDataFrame([(*row, "x", "y") for row in SAID], TURNS).repartition(3)
    expected = {}
    for conv, _, role, text in sorted(SAID, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    rows = {row.conv_id: row for row in chat_format.read_chats(chat_format.format_chats(turns)).collect()}
    assert {c: [tuple(t) for t in row.turns] for c, row in rows.items()} == expected
    assert {c: "".join(row.learned) for c, row in rows.items()} == {
        c: "".join(text for role, text in said if role == "assistant") for c, said in expected.items()}


def test_mask_covers_the_end_of_a_learned_turn_on_request(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn long, role string, text string")
    plain, ends = (chat_format.format_chats(turns, learn_end=end).first() for end in (False, True))
    assert plain.formatted == "<turn>user<text>a</turn><turn>assistant<text>b</turn>"
    assert plain.ids == ends.ids
    assert (sum(plain.loss_mask), sum(ends.loss_mask), ends.loss_mask[-1]) == (1, 2, True)


@pytest.mark.parametrize("text", ["<turn>", r"<\turn>", r"<\\\/turn> <<text>", "plain <", "\\"])
def test_escapes_come_off_again(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    assert not any(mark in escaped for mark in chat_format.MARKS)


def near_words(word, words):
    """All of ``words`` that one insertion, deletion or replacement makes of ``word``."""
    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(b) - len(a) > 1 or a == b:
            return False
        start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
        return a[start + (len(a) == len(b)):] == b[start + 1:]

    return [other for other in words if one_edit(word, other)]


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(8)
    known = ["letter", "lettre", "lettër", "meadow", "aaaaaa", "aaaaaaa", "aaaaaaaa", "abababab", "x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 150]
    known += ["".join(rng.choice("abé") for _ in range(rng.choice([6, 7, 8]))) for _ in range(150)]
    said = [word for word in known for _ in range(rng.choice([2, 5, 9, 60]))]
    said += ["planet"] * 5 + ["planets"] * 30 + ["planetas"] * 200  # forms that lead on to another
    said += ["letter"] * 400 + ["Éclair", "éclair"] * 6 + ["LETTER"] * 2
    rng.shuffle(said)
    texts = [" ".join(said[i::40]) for i in range(40)] + [None, "", "42 \n", "short"]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(3)
    counts = Counter("".join(c.lower() if c.isascii() else c for c in word) for word in said)
    words = {word: n for word, n in counts.items() if n >= 5}
    forms, expected = {}, set()
    for word, n in words.items():
        near = near_words(word, words)
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = (best if best and words[best] >= 5 * n else None, len(near))
    for word, n in words.items():
        form, root = forms[word][0], word
        while forms[root][0]:
            root = forms[root][0]
        expected.add((word, form, root, n, forms[word][1], words.get(form)))
    rows = [tuple(row) for row in spelling_variants.group_spellings(docs).collect()]
    assert len(rows) == len(words)
    assert set(rows) == expected
    assert any(row[1] and row[2] != row[1] for row in rows)


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes, fanout):
    """Root and, for each leaf, the joined digests on both sides of its way up."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place // fanout * fanout
            proofs[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + fanout])))
            places[i] = place // fanout
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize(("fanout", "block_levels"), [(2, 1), (2, 12), (3, 1), (4, 2)])
def test_proofs_equal_those_of_a_plain_tree(spark, fanout, block_levels):
    rows = [(i if i % 9 else None, lang, digest(f"{lang}{i}")) for lang, n in (("en", 37), (None, 5), ("", 1), ("de", 2), ("ß", 3)) for i in range(n)]
    rows += [rows[1]] * 3  # repeated rows
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[name] = plain_tree([row[2] for row in groups[name]], fanout)
    root, upper = plain_tree([trees[name][0] for name in names], fanout)
    expected = [(*row, trees[name][0], root, str(proof + above)) for name, above in zip(names, upper)
                for row, proof in zip(groups[name], trees[name][1])]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(3)
    proved = merkle_manifest.add_proofs(leaves, "lang", "doc_id", fanout, block_levels)
    assert proved.where(merkle_manifest.folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    found = [(r.doc_id, r.lang, r.leaf, r.subroot, r.root, str([tuple(p) for p in r.proof])) for r in proved.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_a_changed_document_does_not_verify(spark):
    docs = spark.createDataFrame([(1, "s", "en", 3, "abc", 3), (2, "s", "en", None, None, None), (3, None, None, 1, "x", 2)],
                                 "doc_id long, source string, lang string, n_chars long, text string, seen long")
    rows = {row.doc_id: row for row in merkle_manifest.check_documents(docs, {"n_chars": "seen"}).collect()}
    assert {i: row.verified for i, row in rows.items()} == {1: True, 2: True, 3: False}
    assert rows[1].leaf == digest("1:11:s2:en1:33:abc")
    assert rows[2].leaf == digest("1:21:s2:en--")


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert merkle_manifest.check_documents(docs, {}).isEmpty()
    assert spelling_variants.group_spellings(docs).isEmpty()
    assert chat_format.chat_digests(turns).isEmpty()
