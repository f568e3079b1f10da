"""SimHash groups, spelling variants and fill-in-the-middle texts against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cohortlens.llm import fill_in_middle, fingerprint_copies, spelling_variants

SCHEMA = "doc_id long, text string, output string, n int, row string"
#: Made up: null, empty and blank texts, repeated rows, markers, accents, and a very long text.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "The Cat sat"), (4, "The Cat sat"), (5, "the  cat\nsat"), (6, "ñandú éé\nÑandú\n\nend"),
    (7, "one two three four\n" * 90_000), (8, "a <P> marker\nin the text"), (9, "<S\n<\nM>\n<P"), (-3, "word"), (10, "\n"), (None, "no id\nhere"),
]


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)


def rows(frame):
    return sorted((tuple(x) for x in frame.collect()), key=str)


def simhash(text):
    words = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    words = [x for x in re.split(r"[\x20\x09-\x0D]+", words) if x]
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    counts = Counter(runs)
    hashes = {x: xxhash.xxh64_intdigest(x.encode(), 42) for x in counts}
    return sum(1 << k for k in range(64) if 2 * sum(n for x, n in counts.items() if hashes[x] >> k & 1) > len(runs))


def smallest_linked(ids, values):
    group = dict(zip(values, values))
    ordered = sorted(set(values))
    for k, a in enumerate(ordered):
        for b in ordered[:k]:
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {x: new if g == old else g for x, g in group.items()}
    least = {}
    for i, value in zip(ids, values):
        if i is not None:
            least[group[value]] = min(i, least.get(group[value], i))
    return [least.get(group[value]) for value in values]


def test_fingerprint_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = [f"w{x}" for x in rng.integers(0, 900, 400)]
    docs = [x for x in ODD if x[0] != 7]
    for k in range(80):
        words = list(base)
        for at in rng.integers(0, 400, k // 8):
            words[at] = f"v{k}{at}"
        docs.append((100 + k, " ".join(words)))
    values = [simhash(text) for _, text in docs]
    want = [(i, f"{v:016x}", g) for (i, _), v, g in zip(docs, values, smallest_linked([i for i, _ in docs], values))]
    assert rows(fingerprint_copies.fingerprint_groups(table(spark, docs))) == sorted(want, key=str)
    assert fingerprint_copies.fingerprint_groups(table(spark, [])).count() == 0


def test_pieces_of_a_long_text_vote_together(monkeypatch):
    text = " ".join(f"Word{k % 37} x{k % 11}" for k in range(3000)) + " \n "
    whole = fingerprint_copies.fingerprint(text.encode())
    assert whole == simhash(text)
    monkeypatch.setattr(fingerprint_copies, "PIECE_BYTES", 9)
    assert fingerprint_copies.fingerprint(text.encode()) == whole


@pytest.mark.parametrize("cell_rows", [3, 40, 1 << 16])
def test_close_links_join_a_crowded_trie(spark, cell_rows):
    rng = np.random.default_rng(4)
    near = [0x0123456789ABCDEF ^ sum(1 << int(b) for b in set(rng.integers(0, 20, 6))) for _ in range(150)]
    far = [int(x) for x in rng.integers(0, 1 << 63, 40)] + [(1 << 64) - 1, (1 << 64) - 8, 0, 7]
    values = sorted(set(near + far))
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, k) for k, v in enumerate(values)], "fingerprint long, doc_id long")
    group = list(range(len(values)))
    for a, b in rows(fingerprint_copies.close_links(frame, cell_rows)):
        assert a != b
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert group == smallest_linked(range(len(values)), values)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants(counts):
    out, forms = {}, {}
    for word, n in counts.items():
        found = [x for x in counts if near(word, x)]
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        out[word] = (n, len(found), counts[best] if forms[word] else None)
    for word in out:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (word, forms[word], root, *out[word])
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("leaf_words", [2, 9, 64])
def test_near_words_equal_brute_force(spark, leaf_words):
    rng = np.random.default_rng(6)
    words = {"".join(rng.choice(list("abé"), rng.integers(5, 9))) for _ in range(250)} | {"a" * k for k in range(5, 12)} | {"abc" * 30, "abc" * 30 + "a"}
    found = spelling_variants.near_words(spark.createDataFrame([(x,) for x in words], "word string"), leaf_words)
    assert rows(found) == sorted(((a, b) for a in words for b in words if near(a, b)), key=str)


def test_spelling_variants_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    names = ["colour", "color", "colours", "Ärger", "ärger", "straße", "receive", "recieve", "receiver", "tide", "tides", "x", "×÷×÷×"]
    docs = ODD + [(20 + k, " ".join(rng.choice(names, 60, p=np.arange(1, 14) / 91))) for k in range(60)]
    counts = Counter()
    for _, text in docs:
        counts.update(re.sub("[A-Z]", lambda x: x[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {x: n for x, n in counts.items() if len(x) >= 5 and n >= 3}
    assert rows(spelling_variants.spelling_variants(table(spark, docs))) == variants(counts) and "colours" in counts
    assert spelling_variants.spelling_variants(table(spark, [])).count() == 0


def cut_by_hand(i, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_cutting_by_hand(spark):
    docs = ODD + [(30 + k, "é line\n<S\n" * k + "<P") for k in range(40)]
    frame = table(spark, docs)
    want = [(i, *cut_by_hand(i, text)) for i, text in docs]
    made = fill_in_middle.rearranged_texts(frame)
    fields = ("n", "form", "prefix_chars", "middle_chars", "output")
    assert rows(made.select("row.doc_id", *fields)) == sorted(want, key=str)
    back = fill_in_middle.restored_texts(made).select("row.row.doc_id", "text")
    assert rows(back) == sorted(((i, text or "") for i, text in docs), key=str)
    digests = fill_in_middle.rearranged_texts(frame, digests=True).select("row.doc_id", "output_sha256", "restored_sha256")
    sha = lambda x: hashlib.sha256((x or "").encode()).hexdigest()
    assert rows(digests) == sorted(((w[0], sha(w[-1]), sha(text)) for w, (_, text) in zip(want, docs)), key=str)
    new = fill_in_middle.with_fill_in_middle(frame)
    assert new.columns == frame.columns and {x.output for x in new.collect()} == {"x"}
    assert fill_in_middle.with_fill_in_middle(table(spark, [])).count() == 0
    assert fill_in_middle.rearranged_texts(frame, rearranged=0).where("form != 'plain'").count() == 0
