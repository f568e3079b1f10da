"""Corpus operators on small made-up rows, against brute-force versions and exact laws."""

from __future__ import annotations

import datetime
import itertools
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import (
    benchmark_leaks, context_tree, exact_copies, licenses, near_copies, ngram_classifier, pseudonyms,
    recurring_lines, resharding, source_mix, toxicity,
)
from cohortlens.llm.components import components

SCHEMA = "doc_id long, text string, source string, extra int"
LOREM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen".split()
#: Made up: null, empty and blank texts, repeated rows, non-ASCII text and a very long one.
ODD = [
    (1, None, "a", 1), (2, "", None, 2), (3, " \n\t ", "a", 3), (4, "The Cat sat", "a", None), (4, "The Cat sat", "a", None),
    (5, "The  Cat\nsat", "b", 5), (6, "ñandú éé ñandú", "b", 6), (7, " ".join(LOREM * 3000), "a", 7), (-8, "thecatsat", "a", 8),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def in_duckdb(sql, **tables):
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame.toArrow())
    return sorted(con.sql(sql).fetchall(), key=str)


def rows(frame):
    return sorted((tuple(x) for x in frame.collect()), key=str)


def test_exact_copies_equal_the_statement(odd, empty):
    assert rows(exact_copies.copy_groups(odd)) == in_duckdb(exact_copies.EXACT_COPY_SQL, documents=odd)
    assert exact_copies.copy_groups(empty).count() == 0
    assert exact_copies.without_copies(odd).columns == odd.columns


def test_benchmark_leaks_equal_the_statement(spark, odd, empty):
    items = spark.createDataFrame(
        [(1, " ".join(LOREM[2:14])), (2, "THE cat, sat!"), (3, None), (4, "..."), (4, "ñandú"), (10, "ten eleven")], "item_id long, text string")
    docs = odd.dropDuplicates(["doc_id"]).where("doc_id != 7").union(
        spark.createDataFrame([(9, "x " + ", ".join(LOREM).upper(), "a", 0), (10, " ".join(LOREM[:11]), "a", 0)], SCHEMA))
    found = benchmark_leaks.benchmark_hits(docs, items).selectExpr("doc_id", "n_words", "size(hit)", "size(items)")
    want = in_duckdb(f"SELECT doc_id, n_words, n_hit, n_items FROM ({benchmark_leaks.BENCHMARK_LEAK_SQL})", documents=docs, benchmark=items)
    assert rows(found) == want
    clean = benchmark_leaks.without_benchmark(docs, items, most_covered=1.0)
    assert clean.columns == docs.columns and benchmark_leaks.benchmark_hits(clean, items).where("size(hit) > 0").count() == 0
    assert benchmark_leaks.benchmark_hits(docs, items.limit(0)).where("size(hit) > 0").count() == 0
    assert benchmark_leaks.without_benchmark(empty, items).count() == 0


@pytest.mark.parametrize("block_words", [20, 10_000])
def test_benchmark_report_equals_the_statement(spark, tmp_path, monkeypatch, block_words):
    # Made up: passages shared by items, repeated inside one, cut short by the text's end, and known words in other orders.
    draw = np.random.default_rng(11)
    items = [(k, " ".join(LOREM[k % 4:k % 4 + 12])) for k in range(6)] + [(20, " ".join(LOREM[:10] * 2)), (20, " ".join(LOREM[6:]))]
    texts = [" ".join(LOREM[a:b]) for a in range(0, 8, 2) for b in (9, 12, 16)] + [" ".join(draw.choice(LOREM, 60)) for _ in range(10)]
    texts += ["own words " + " ".join(LOREM[:10] * 3), " ".join(LOREM[:10]) + " own " + " ".join(LOREM[3:15]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    blocks = benchmark_leaks.item_blocks
    monkeypatch.setattr(benchmark_leaks, "item_blocks", lambda found: blocks(found, block_words))
    found = rows(benchmark_leaks.benchmark_leak_report(spark, str(tmp_path)))
    assert found == in_duckdb(benchmark_leaks.BENCHMARK_LEAK_SQL, documents=docs, benchmark=benchmark)


def test_benchmark_blocks_cut_as_one(spark, monkeypatch):
    # Made up: two items that overlap in the first text, and that cover 60 % of the second only together.
    items = spark.createDataFrame([(1, " ".join(LOREM[:11])), (2, " ".join(LOREM[5:]))], "item_id long, text string")
    apart = " ".join(LOREM[:11] + [f"own{k}" for k in range(14)] + LOREM[5:])
    docs = spark.createDataFrame([(1, "before " * 20 + " ".join(LOREM) + " after"), (2, apart)], "doc_id long, text string")
    whole = rows(benchmark_leaks.without_benchmark(docs, items))
    assert whole == [(1, "before " * 20 + " after")]
    blocks = benchmark_leaks.item_blocks
    monkeypatch.setattr(benchmark_leaks, "item_blocks", lambda found: blocks(found, 11))
    assert rows(benchmark_leaks.without_benchmark(docs, items)) == whole


def test_automaton_finds_every_window_of_random_sequences():
    rng = np.random.default_rng(3)
    for _ in range(40):
        items = [(str(k), rng.integers(1, 4, rng.integers(1, 12)).astype(np.uint64)) for k in range(4)]
        machine = benchmark_leaks.PassageAutomaton(items, window=4)
        text = rng.integers(1, 4, 40).astype(np.uint64)
        got = {(a, b, x) for a, b, names in machine.passages(np.searchsorted(machine.vocabulary, text).tolist()) for x in names} \
            if set(text.tolist()) <= set(machine.vocabulary.tolist()) else None
        if got is not None:
            assert got == {
                (a, a + size, name) for name, words in items for size in [min(4, len(words))] for k in range(len(words) - size + 1)
                for a in range(len(text) - size + 1) if (text[a:a + size] == words[k:k + size]).all()}


def test_near_copies_equal_brute_force(spark, odd, empty):
    rng = np.random.default_rng(5)
    base = [f"w{x}" for x in rng.integers(0, 500, 120)]
    texts = [row[1] for row in ODD if row[0] != 4]
    for k in range(60):
        words = list(base)
        for at in rng.integers(0, 120, k // 8):
            words[at] = f"v{k}{at}"
        texts.append(" ".join(words))
    docs = [(k, text) for k, text in enumerate(texts)]

    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text in docs]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if x == old else x for x in group]
    want = [(k, len(sets[k]), group[k], group[k] == k) for k in range(len(sets))]
    assert rows(near_copies.near_copy_groups(spark.createDataFrame(docs, "doc_id long, text string"))) == sorted(want, key=str)
    assert near_copies.near_copy_groups(empty).count() == 0
    assert near_copies.without_near_copies(odd).columns == odd.columns


def test_one_pair_joins_two_dense_families(spark):
    # Made-up texts: two families of 120 near copies, 67 % alike, and one off-centre member of each that are 79 % alike.
    words = lambda name, n: [f"{name}19x{k}" for k in range(n)]
    texts = [" ".join(words("p", 350) + words(side, 85) + [f"{side}{k}"]) for side in "ab" for k in range(120)]
    texts += [" ".join(words("p", 350) + words(side, 45)) for side in "ab"]
    groups = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {x.component_id for x in groups.collect()} == {0}


def test_components_of_paths_and_stars(spark):
    pairs = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(7, 7), (3, 39)]
    found = dict(components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 3 for k in [3, *range(5, 40)]}}


def test_classifier_holds_on_unseen_texts(spark, odd):
    rng = np.random.default_rng(1)
    text = lambda bad: " ".join(rng.permutation(LOREM * 2 + ["grumblefy"] * bad))  # a made-up bad word
    model = ngram_classifier.fit_ngram_model(spark.createDataFrame([(text(k % 2), k % 2) for k in range(200)], "text string, label int"))
    unseen = spark.createDataFrame([(k, text(k % 2)) for k in range(40)], "doc_id long, text string")
    assert all((x.score >= 0.5) == x.row.doc_id % 2 for x in toxicity.with_toxicity(unseen, model).collect())
    assert toxicity.with_toxicity(odd, model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert ngram_classifier.fit_ngram_model(spark.createDataFrame([], "text string, label int")).bias < 0


def test_few_labels_are_enough(spark):
    # Made-up bad words in half of twenty texts.
    rows = [(f"{' '.join(LOREM[k % 7:k % 7 + 6])} {'grumblefy' * (k % 2)}", k % 2) for k in range(20)]
    model = ngram_classifier.fit_ngram_model(spark.createDataFrame(rows, "text string, label int"))
    found = toxicity.with_toxicity(spark.createDataFrame([("some grumblefy text",), ("some other text",)], "`a text` string"), model, "a text").collect()
    assert found[0].score > 0.5 > found[1].score


def test_mixing_of_three_domains(spark):
    words = {"news": "minister election report", "code": "return lambda import", "chat": "hello thanks lol"}
    docs = spark.createDataFrame(
        [(k, f"{words[d]} {' '.join(LOREM[k % 9:k % 9 + 4])}") for k, d in enumerate(list(words) * 60)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, d) for k, d in enumerate(list(words) * 60)], "doc_id long, domain string")
    models = source_mix.fit_domains(docs, labels, "domain", list(words))
    found = source_mix.with_domains(docs, models).collect()
    assert all(int(np.argmax(x.domains)) == x.row.doc_id % 3 and abs(sum(x.domains) - 1) < 1e-9 for x in found)
    out = source_mix.mixed(docs, labels, (0.2, 0.3, 0.5), 1.0, "domain", list(words))
    share = [out.where(f"doc_id % 3 = {k}").count() / out.count() for k in range(3)]
    assert out.columns == docs.columns and np.allclose(share, (0.2, 0.3, 0.5), atol=0.06)


def test_mixing_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    data = [(k, int(n), [float(1 - p), float(p)]) for k, (n, p) in enumerate(zip(rng.integers(0, 90, 500), rng.random(500) ** 0.3))]
    docs = spark.createDataFrame(data, "doc_id long, n_tokens long, domains array<double>")
    # The first target is near the share of the corpus; the second drives many rates to the least one.
    for least, target in itertools.product((0.0, 1.0), (0.7, 0.9)):
        steps = source_mix.fit_rates(docs, (1 - target, target), least)
        found = source_mix.with_rates(docs, steps, least).collect()
        share = sum(x.n_tokens * x.rate * x.domains[1] for x in found) / sum(x.n_tokens * x.rate for x in found)
        assert abs(share - target) < 0.001 and min(x.rate for x in found) >= least and len(steps) <= 10
    assert source_mix.fit_rates(docs.limit(0), (0.3, 0.7)) == []


def test_transfers_move_no_more_than_the_surplus():
    flow = resharding.cheapest_transfers([50, 10, 0, 40], [25, 25, 25, 25])
    assert sum(x for (i, j), x in flow.items() if i != j) == 25 + 15
    assert [sum(x for (_, j), x in flow.items() if j == k) for k in range(4)] == [25] * 4
    with pytest.raises(ValueError):
        resharding.cheapest_transfers([5], [4])


def test_resharding_places_every_row_once(spark, odd, empty):
    docs = odd.where("doc_id != 7").union(spark.createDataFrame([(k, "x" * (k % 90), f"s{k % 3}", 0) for k in range(100, 3100)], SCHEMA))
    placed = resharding.resharded(docs, shards=5).collect()
    assert len(placed) == docs.count()
    for shard in range(5):
        assert sorted(x.slot for x in placed if x.shard == shard) == list(range(sum(x.shard == shard for x in placed)))
    sizes = [sum(len((x.text or "").encode()) + 1 for x in placed if x.shard == k) for k in range(5)]
    assert max(sizes) - min(sizes) <= 10 * 90
    assert resharding.resharded(empty).count() == 0


def test_only_changed_shards_are_written(spark, tmp_path):
    docs = spark.createDataFrame([(k, "x" * 9, k // 100, None) for k in range(400)], "doc_id long, text string, shard int, slot long")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    before = resharding.write_shards(resharding.resharded(docs, capacities=[1000] * 4), first)
    # The last two shards trade a fifth of their bytes; the others keep theirs.
    after = resharding.write_shards(resharding.resharded(before, capacities=[1000, 1000, 800, 1200]), second, first)
    assert sorted(x.name for x in (tmp_path / "second").glob("shard=*")) == ["shard=2", "shard=3"]
    assert after.columns == ["doc_id", "text", "slot", "shard"] or after.columns == ["doc_id", "text", "shard", "slot"]
    found = after.collect()
    assert sorted(x.doc_id for x in found) == list(range(400))
    for shard, n in enumerate((100, 100, 80, 120)):
        assert sorted(x.slot for x in found if x.shard == shard) == list(range(n))
    assert all(x.shard == x.doc_id // 100 for x in found if x.doc_id < 200)


def test_pseudonyms_keep_format_and_links(spark, odd):
    # Invented values: a card number with a right check digit and one without, and a date that does not exist.
    text = "Pay 4539 1488 0343 6467 or 4539148803436467, not 4539148803436468. Born 1984-02-29 or 1984-02-30, ip 10.0.300.1 and 10.0.30.1, call +1 (212) 555-0100 or ab.9@mail.example.com."
    docs = spark.createDataFrame([(1, text), (2, text), (3, "nothing 12 here"), (4, None), (5, "")], "doc_id long, text string")
    got = {x.doc_id: x for x in pseudonyms.with_pseudonyms(docs, "key").collect()}
    new = got[1].text
    assert re.sub("[a-z]", "a", re.sub(r"\d+", "9", new)) == re.sub("[a-z]", "a", re.sub(r"\d+", "9", text))[:len(new)] and new == got[2].text
    cards = re.findall(r"\d{4} ?\d{4} ?\d{4} ?\d{4}", new)
    assert cards[0].replace(" ", "") == cards[1] != "4539148803436467" and cards[2] == "4539148803436468"
    total = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(cards[1])))
    assert total % 10 == 0
    dates = re.findall(r"\d{4}-\d\d-\d\d", new)
    assert datetime.date.fromisoformat(dates[0]) != datetime.date(1984, 2, 29) and dates[1] == "1984-02-30"
    assert "10.0.300.1" in new and "10.0.30.1," not in new and "@mail.example.com" in new
    assert [got[k].text for k in (3, 4, 5)] == ["nothing 12 here", None, ""] and got[3].n_replaced == 0
    assert pseudonyms.with_pseudonyms(odd, "key").where("n_replaced > 0").count() == 0


def test_long_runs_of_letters_and_the_key(spark, capsys):
    # Invented addresses and numbers around a million letters without a space.
    text = f"first.one@mail.example.com {'Ab1' * 350_000} last@mail.example.com 123-45-6789 000-12-3456"
    docs = spark.createDataFrame([(1, text, 5)], "doc_id long, text string, n_replaced int")
    found = pseudonyms.with_pseudonyms(docs, "a-secret-of-the-test")
    found.explain(True)
    assert "a-secret-of-the-test" not in capsys.readouterr().out
    row = found.first()
    assert found.columns == docs.columns and row.n_replaced == 3 and len(row.text) == len(text)
    assert "first.one@" not in row.text and "last@" not in row.text and row.text.endswith(" 000-12-3456")
    numbers = spark.createDataFrame([(f"{k:03d}-{k % 99 + 1:02d}-{k + 1:04d}",) for k in range(1, 600)], "text string")
    new = [x.text for x in pseudonyms.with_pseudonyms(numbers, "key").collect()]
    assert len(set(new)) == 599 and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in new)
    assert pseudonyms.with_pseudonyms(docs.limit(0), "key").count() == 0


def test_card_numbers_next_to_other_numbers(spark):
    # Invented card numbers with right check digits, next to security codes, dates and other numbers.
    cards = ["4539148803436467", "4539 1488 0343 6467", "3782 822463 10005", "4539-1488-0343-6467"]
    texts = [f"{before}{card}{after}" for card in cards for before in ("", "12 ", "2024 ", "7-") for after in ("", " 123", " 12/25", " 1234", f" {cards[2]}")]
    found = pseudonyms.with_pseudonyms(spark.createDataFrame([(x,) for x in texts], "text string"), "key").collect()
    assert [x.text for x in found if any(card in x.text for card in cards)] == []
    assert [len(x.text) for x in found] == [len(x) for x in texts]


def test_recurring_lines_keep_their_first_place(spark, odd, empty):
    docs = spark.createDataFrame(
        [(k, f"own text number {'abcdefghijklmnopqrst'[k]}{k}x only here {k}\nSent by user {'abcdefghijklmnopqrst'[k] * 3} from the old office\nPage {k} of 20\nshort line", "a", 0) for k in range(20)], SCHEMA)
    got = {x.doc_id: x for x in recurring_lines.without_recurring_lines(docs, 10).collect()}
    assert "Sent by user" in got[0].text and "Page 0 of 20" in got[0].text
    assert all("Sent by" not in got[k].text and "Page" not in got[k].text and "short line" in got[k].text for k in range(1, 20))
    same = recurring_lines.without_recurring_lines(odd)
    assert rows(same.select("doc_id", "text")) == rows(odd.select("doc_id", "text"))
    assert recurring_lines.without_recurring_lines(empty).count() == 0


def test_headings_stay_and_equal_lines_go(spark):
    # Made-up headings of one form, and one line that two documents share.
    lands = "France Spain Italy Norway Greece Poland Sweden Ireland Iceland Austria Hungary Romania".split()
    docs = spark.createDataFrame([(k, f"History of {x}\n{'a line like this' if k < 2 else x}", 9) for k, x in enumerate(lands)], "doc_id long, text string, n_lines int")
    found = {x.doc_id: (x.text, x.n_lines, x.n_dropped) for x in recurring_lines.without_recurring_lines(docs).collect()}
    assert found[0] == ("History of France\na line like this", 2, 0) and found[1] == ("History of Spain", 2, 1)
    assert all(found[k] == (f"History of {lands[k]}\n{lands[k]}", 2, 0) for k in range(2, 12))


def test_a_template_goes_in_a_corpus_of_any_size(spark):
    # Made-up lines of one template in five documents, alone and among 100,000 documents without lines to drop.
    few = spark.createDataFrame([(k, f"Printed on page {k} by the old press") for k in range(5)], "doc_id long, text string")
    many = few.union(spark.range(5, 100_005).selectExpr("id", "'x'"))
    for docs in (few, many):
        found = recurring_lines.without_recurring_lines(docs).where("n_dropped > 0")
        assert sorted(x.doc_id for x in found.collect()) == [1, 2, 3, 4]


def test_common_values_are_no_part_of_a_template(spark):
    # Made-up lines: 20 names and 20 sections, each in 20 documents, every combination in one.
    names = "abcdefghijklmnopqrst"
    docs = spark.createDataFrame(
        [(20 * i + k, f"Posted by {a * 3} in {b * 4} of the forum", "a", 0) for i, a in enumerate(names) for k, b in enumerate(names)], SCHEMA)
    assert [x.doc_id for x in recurring_lines.without_recurring_lines(docs).where("n_dropped = 0").collect()] == [0]


def test_long_lines_stay_once(spark):
    # Made-up lines of 60 words: one in three documents, one that differs in a number.
    long = " ".join(f"{word}{'abcd'[k]}" for k in range(4) for word in LOREM[:15])
    docs = spark.createDataFrame([(k, f"{'xyz'[k]} own\n{long}\n{long} {k}", "a", 0) for k in range(3)], SCHEMA)
    got = {x.doc_id: x.text for x in recurring_lines.without_recurring_lines(docs).collect()}
    assert got == {0: f"x own\n{long}\n{long} 0", 1: f"y own\n{long} 1", 2: f"z own\n{long} 2"}


def test_licences():
    names = lambda text: licenses.licence_names(licenses.sentence_ids(text))
    assert names("Some prose.\nReleased under the MIT License.\nMore.") == ["MIT"]
    assert names("Licensed under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert names("under the GNU General Public License, version 3, or (at your option) any later version.") == ["GPL-3.0-or-later"]
    conditions = "Redistribution and use in source and binary forms are permitted. Redistributions of source code must retain this. Redistributions in binary form must reproduce this."
    assert names(conditions) == ["BSD-2-Clause"]
    assert names(conditions + " Neither the name of X nor the names of others may be used.") == ["BSD-3-Clause"]
    assert names("A driving licence was lost.") == []
    assert names("Licensed under either the Apache License, Version 2.0 or the MIT License.") == ["Apache-2.0", "MIT"]


#: How texts usually name each licence.
NOTICES = {
    "// SPDX-License-Identifier: MIT": ["MIT"], "# SPDX-License-Identifier: Apache-2.0 OR BSD-3-Clause": ["Apache-2.0", "BSD-3-Clause"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"], "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
    "MIT Licence": ["MIT"], "Distributed under GPLv3.": ["GPL-3.0"], "License: GPL-2.0": ["GPL-2.0"], "LGPL v2.1": ["LGPL-2.1"],
    "AGPLv3": ["AGPL-3.0"], "License: Apache-2.0": ["Apache-2.0"], "Apache License 2": ["Apache-2.0"], "MPL 2.0": ["MPL-2.0"],
    "GNU Lesser General Public License v3.0": ["LGPL-3.0"], "Mozilla Public License 1.1": ["MPL-1.1"], "New BSD License": ["BSD-3-Clause"],
    "Simplified BSD License, a 2-clause BSD license": ["BSD-2-Clause"], "Zero-Clause BSD": ["0BSD"], "Academic Free License v3.0": ["AFL-3.0"],
    "Artistic License 2.0": ["Artistic-2.0"], "THE BEER-WARE LICENSE": ["Beerware"], "Boost Software License - Version 1.0": ["BSL-1.0"],
    "Business Source License 1.1": ["BUSL-1.1"], "Common Development and Distribution License (CDDL) Version 1.0": ["CDDL-1.0"],
    "CeCILL Free Software License Agreement v2.1": ["CECILL-2.1"], "Common Public License Version 1.0": ["CPL-1.0"],
    "Educational Community License, Version 2.0": ["ECL-2.0"], "Elastic License 2.0": ["Elastic-2.0"], "Eclipse Public License - v 2.0": ["EPL-2.0"],
    "European Union Public Licence (EUPL) v1.2": ["EUPL-1.2"], "GNU Free Documentation License, Version 1.3": ["GFDL-1.3"],
    "IBM Public License Version 1.0": ["IPL-1.0"], "The Software shall be used for Good, not Evil. See the license": ["JSON"],
    "LaTeX Project Public License v1.3c": ["LPPL-1.3c"], "Microsoft Public License": ["MS-PL"], "Microsoft Reciprocal License": ["MS-RL"],
    "Licensed under Mulan PSL v2": ["MulanPSL-2"], "University of Illinois/NCSA Open Source License": ["NCSA"], "Open Database License (ODbL) v1.0": ["ODbL-1.0"],
    "Open Data Commons Attribution License v1.0": ["ODC-By-1.0"], "SIL Open Font License, Version 1.1": ["OFL-1.1"], "Open Software License 3.0": ["OSL-3.0"],
    "OpenSSL License": ["OpenSSL"], "Public Domain Dedication and License v1.0": ["PDDL-1.0"], "The PHP License, version 3.01": ["PHP-3.01"],
    "The PostgreSQL Licence": ["PostgreSQL"], "Python Software Foundation License Version 2": ["PSF-2"], "Q Public License version 1.0": ["QPL-1.0"],
    "Ruby's license": ["Ruby"], "Server Side Public License, version 1": ["SSPL-1"], "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "Universal Permissive License v 1.0": ["UPL-1.0"], "VIM LICENSE": ["Vim"], "WTFPL": ["WTFPL"], "X11 License": ["X11"],
    "Zope Public License (ZPL)": ["ZPL"], "zlib License": ["Zlib"], "Apache helicopters and the MIT campus": [], "My GPL 3 friends": ["GPL-3.0"],
}


def test_licences_by_their_usual_notices(spark):
    found = licenses.with_licenses(spark.createDataFrame([(x,) for x in NOTICES], "`the text` string"), "the text").collect()
    assert {x.row["the text"]: x.licenses for x in found} == NOTICES
    assert licenses.with_licenses(spark.createDataFrame([], "text string")).count() == 0


def test_every_licence_sentence_passes_the_search(spark):
    examples = {
        "spdx": "SPDX-License-Identifier:MIT", "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "mit-notice": "copyright notice and this permission notice shall be included in all copies",
        "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose", "as-is": 'provided "as is", without',
        "bsd-redistribute": "Redistribution and use in source and binary forms", "bsd-source": "Redistributions of source code must retain",
        "bsd-binary": "Redistributions in binary form must reproduce", "bsd-endorse": "Neither the name of X nor the names of others",
        "agpl": "GNU Affero General Public License", "lgpl": "GNU Lesser General Public License", "gpl": "GNU General Public License",
        "apache": "Apache License", "mozilla": "Mozilla Public License", "creative-commons": "This page is available under CC BY-SA 4.0",
        "cc0": "Released under CC0", "mit": "MIT License", "bsd": "BSD 3-Clause", "rights-reserved": "All rights\nreserved",
    }
    assert set(examples) == {name for name, _ in licenses.SENTENCES} - {"or-later"}
    found = licenses.with_licenses(spark.createDataFrame(list(examples.items()), "name string, text string")).collect()
    assert all(x.row.name in [y.split(":")[0] for y in x.sentences] for x in found)
    named = {x.row.name: x.licenses for x in found}
    assert (named["creative-commons"], named["cc0"], named["bsd"]) == (["CC-BY-SA-4.0"], ["CC0-1.0"], ["BSD-3-Clause"])


def test_licences_of_odd_rows(odd):
    assert licenses.with_licenses(odd).where("size(licenses) = 0").count() == len(ODD)


def test_language_model_is_a_distribution_and_learns(spark, odd, empty):
    docs = spark.createDataFrame([(k, " ".join(LOREM[k % 5:k % 5 + 9])) for k in range(80)], "doc_id long, text string")
    found = context_tree.score_documents(docs)
    assert found.count() == 80 and found.where("held_out AND bits_per_byte > 2").count() == 0
    # The chances of all bytes after one context add up to one.
    runs = np.array([(0x6162636465 << 8) | byte for byte in range(256)] + [(0x7A62636465 << 8) | 0x66], np.uint64)
    counts = np.array([byte % 7 if byte > 90 else 0 for byte in range(256)] + [5])
    table = pa.table({"key": runs.view(np.int64), "n": counts})
    inner = context_tree._inner_evidence(table)
    dense = np.zeros((256, 256))
    for key, value in zip(inner.column("key").to_pylist(), inner.column("value").to_pylist()):
        dense[key >> 8, key & 255] = value
    pairs = context_tree._counted(runs & np.uint64(0xFFFF), counts.astype(float))
    scores = context_tree._scored_runs(context_tree._shortest(pairs, dense))(table).column("value").to_numpy()
    assert abs((10 ** scores[:256]).sum() - 1) < 1e-9
    assert context_tree.score_documents(odd).where("isnan(score) OR score > 0").count() == 0
    assert context_tree.score_documents(empty).count() == 0


def test_near_copies_leave_documents_without_an_id(spark):
    text = " ".join(f"word{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (None, text), (3, None)], "doc_id long, text string")
    kept = near_copies.without_near_copies(docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 3]
