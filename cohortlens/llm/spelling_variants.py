"""Spelling variants: words that differ from a more frequent word in one letter.

The words of the corpus form a trie, stored as a table of edges for each level. A frontier of
states (word, node, rest of the word, edits so far) is joined with these edges level by level.
A state without an edit stands on the word's own path; from there the letters of all other
edges give states with one edit: a letter replaced, inserted or left out. Those go on only
where an edge has the very next letter, and become neighbours when they end at a word.

Two things keep the frontier small. The words are in the trie twice, forwards and backwards.
Two words that differ in one letter agree in the first or in the last half, so edits start
only below the first half of a path, where few words are left. And a node with few words is a
leaf that holds them whole: there the words are compared directly, so the number of levels
follows the density of the vocabulary, not the length of its longest word.

A word counts as a variant of its most frequent neighbour if that is at least twice as
frequent; following these steps leads to the root form. A null text has no words, rows that
repeat an id count each, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.stages import documents, stage

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: How many times as frequent as a word its form must be.
FORM_FACTOR = 2
#: Words up to which a node is a leaf.
LEAF_WORDS = 256
#: Different words that a task counts before it hands on its counts.
WORDS_AT_ONCE = 200_000

_LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))
FORWARDS, BACKWARDS, END = ">", "<", "."


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n) of all runs of Latin letters, A-Z in lower case, of ``least_letters`` or more."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [x for x in total if len(x) >= least_letters]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([total[x] for x in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                total.update(LETTERS.findall((text or "").encode().translate(_LOWER).decode()))
                if len(total) >= WORDS_AT_ONCE:
                    yield counted()
                    total.clear()
        yield counted()

    rows = docs.select(F.col(text).alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, leaf_words: int = LEAF_WORDS) -> DataFrame:
    """All pairs (word, near) of distinct words that differ in one letter, in both orders."""
    spelled = F.array(F.concat(F.lit(FORWARDS), "word", F.lit(END)), F.concat(F.lit(BACKWARDS), F.reverse("word"), F.lit(END)))
    paths = words.select("word", F.explode(spelled).alias("path"))
    # The first edit stands behind the first half, and the path begins with its direction.
    open_words = paths.withColumn("first_edit", F.floor(F.char_length("word") / 2) + 1)
    letter = lambda at: F.substring("path", at, 1)
    rest = lambda at: F.substring("path", at, 1 << 30)
    depth, edited, leaves, ends = 1, None, [], []
    while depth < 3 or not open_words.isEmpty():
        steps = open_words.withColumns({"node": F.substring("path", 1, depth), "child": F.substring("path", 1, depth + 1)})
        edges = stage(
            steps.groupBy("node", "child").agg((F.count(F.lit(1)) <= leaf_words).alias("leaf"))
            .withColumn("edge", F.substring("child", depth + 1, 1)), "trie-edges")
        own, after = letter(depth + 1), letter(depth + 2)
        rests = F.array(
            F.when((F.col("edge") != END) & (own != END), rest(depth + 2)),  # another letter
            F.when(F.col("edge") != END, rest(depth + 1)),  # one letter more
            F.when(F.col("edge") == after, rest(depth + 3)),  # one letter less
        )
        states = (
            steps.where(F.col("first_edit") <= depth).drop("child").join(edges.hint("merge"), "node").where(F.col("edge") != own)
            .select("word", F.col("child").alias("node"), F.explode(F.filter(rests, lambda x: x.isNotNull())).alias("rest"), "leaf")
        )
        if edited is not None:
            walked = edited.select("word", F.concat("node", F.substring("rest", 1, 1)).alias("child"), F.substring("rest", 2, 1 << 30).alias("rest"))
            states = states.union(walked.join(edges.hint("merge"), "child").select("word", F.col("child").alias("node"), "rest", "leaf"))
        states = stage(states, "trie-states")
        ends.append(states.where("leaf").select("word", F.concat("node", "rest").alias("path")))
        edited = states.where("NOT leaf").drop("leaf")
        steps = stage(steps.join(edges.select("child", "leaf").hint("merge"), "child"), "trie-paths")
        leaves.append(steps.where("leaf").select("word", "child"))
        open_words = steps.where("NOT leaf").select(*open_words.columns)
        depth += 1
    found, whole = ends[0], leaves[0]
    for more, most in zip(ends[1:], leaves[1:]):
        found, whole = found.union(more), whole.union(most)
    reached = found.join(paths.select("path", F.col("word").alias("near")).hint("merge"), "path").select("word", "near")
    alike = (F.abs(F.char_length("word") - F.char_length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    beside = whole.join(whole.select("child", F.col("word").alias("near")).hint("merge"), "child").where(alike).select("word", "near")
    return reached.union(beside).distinct()


def root_forms(links: DataFrame) -> DataFrame:
    """(word, root) for links (word, form) without cycles: where following them from each word ends."""
    roots = stage(links.toDF("word", "root"), "roots")
    while True:
        # Each round doubles the distance that all words have gone.
        ahead = roots.toDF("root", "next").hint("merge")
        moved = stage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_forms(words: DataFrame) -> DataFrame:
    """For each row (word, n): its form and root, n, the number of near words, and the form's n."""
    sizes = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (
        near_words(words).join(sizes.hint("merge"), "near").groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    )
    found = words.join(best.hint("merge"), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.col1")).alias("form_n"), F.col("best.near").alias("form"))
    is_form = F.col("form_n") >= FORM_FACTOR * F.col("n")
    found = stage(found.withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))}), "forms")
    roots = root_forms(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", least_count: int = LEAST_COUNT) -> DataFrame:
    """The words that occur ``least_count`` times or more, with the form that each is a variant of."""
    return spelling_forms(stage(word_counts(docs, text).where(F.col("n") >= least_count), "words"))


def spelling_report(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants of the corpus."""
    return spelling_variants(documents(spark, tables))
