"""How well a language model that is trained on the corpus predicts each document.

The model is context-tree weighting over bytes. Each byte is eight binary decisions, and
each decision is predicted from the 0 to 5 bytes before it: every context length has a
Krichevsky-Trofimov estimate from its counts of zeros and ones, and a length weighs as much
as it would have shortened the training text. A context that training never met leaves the
prediction to the next shorter one. A text is scored as its lower-cased words, joined by one
space and closed by an end mark, so it has a proper probability and code length.

Counts do not depend on the order of the text, so they are gathered in one pass: every
distinct run of six bytes of the corpus with its training count. The tree is then weighed in
groups of contexts that end alike; only tables of at most 256 x 256 entries for the two
shortest lengths meet on the driver. Scores are sums over the runs of a text, so where the
table of runs is too large for a task, documents are scored against one slice of it at a
time and the parts are added up. A plain word model is counted and scored the same way, as
the yardstick.

A null text counts as empty: it has the end mark alone. A seventh of the ids is held out.
Rows that repeat an id and its text are one document. Without training texts every byte has
the same chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.stages import documents, stage
from cohortlens.llm.wordscan import LOWER, NOT_SPACE, Texts, Words, find_words, text_slices, word_hashes

DEPTH = 5
#: Entries of a table that a task holds at a time.
SLICE_ROWS = 4_000_000
#: Byte runs that are weighed together, about; and distinct entries that a task gathers before it passes them on.
GROUP_RUNS, GATHERED = 250_000, 4_000_000
END = 10
BYTES, WORDS = 0, 1

_LOW = np.uint64(0xFF)


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def byte_runs(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the normalised texts with the five before it, as one number, and its text."""
    keep = NOT_SPACE[texts.data]
    last = np.zeros(len(words.start), bool)
    last[words.first[1:][words.counts > 0] - 1] = True
    data = LOWER[texts.data]
    gaps = words.end[~last]
    keep[gaps] = True
    data = np.where(NOT_SPACE[data], data, 32)[keep]
    sizes = np.diff(np.concatenate([[0], np.cumsum(keep)])[texts.offsets])
    text = np.repeat(np.arange(len(texts)), sizes)
    # Before each text stand end marks as its first context, and one after it ends it.
    stream = np.full(len(data) + (DEPTH + 1) * len(texts), END, np.uint64)
    stream[np.arange(len(data)) + text * (DEPTH + 1) + DEPTH] = data
    runs = stream[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        runs |= stream[DEPTH - k:len(stream) - k] << np.uint64(8 * k)
    owner = np.repeat(np.arange(len(texts)), sizes + DEPTH + 1)[:len(runs)]
    starts = np.cumsum(sizes + DEPTH + 1) - (sizes + DEPTH + 1)
    real = np.arange(len(runs)) - starts[owner] <= sizes[owner]
    return runs[real], owner[real]


def word_keys(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A 52-bit key of every word, and key 0 for the end of each text."""
    keys = np.concatenate([np.maximum(word_hashes(texts, words) >> np.uint64(12), np.uint64(1)), np.zeros(len(texts), np.uint64)])
    return keys, np.concatenate([np.repeat(np.arange(len(texts)), words.counts), np.arange(len(texts))])


def _counted(keys: np.ndarray, numbers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs, or the sums of ``numbers``."""
    if numbers is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, numbers = keys[order], numbers[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.intp)
    if numbers is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(numbers, first) if len(first) else numbers


def _gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words in training texts, and of byte runs; runs of held-out texts come with count 0."""
    parts: dict[int, list] = {BYTES: [], WORDS: []}

    def merged(kind: int) -> pa.RecordBatch:
        keys, numbers = _counted(*(np.concatenate(x) for x in zip(*parts[kind])))
        parts[kind] = []
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(numbers)], names=["kind", "key", "n"])

    for texts in text_slices(batches):
        words = find_words(texts, NOT_SPACE)
        trains = ~texts.rows.column("held_out").to_numpy(zero_copy_only=False)
        runs, owner = byte_runs(texts, words)
        known, others = _counted(runs[trains[owner]]), _counted(runs[~trains[owner]])
        keys, owner = word_keys(texts, words)
        parts[BYTES] += [known, (others[0], np.zeros(len(others[0]), np.int64))]
        parts[WORDS].append(_counted(keys[trains[owner]]))
        for kind in parts:
            if sum(len(x) for x, _ in parts[kind]) > GATHERED:
                yield merged(kind)
    for kind in parts:
        if parts[kind]:
            yield merged(kind)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5: Stirling's series after six steps up."""
    y = x + 6
    steps = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - steps


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _halves(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logaddexp(a, b) - np.log(2)


class _Decisions:
    """The binary decisions of one bit of each run, for one context length."""

    def __init__(self, runs: np.ndarray, numbers: np.ndarray, bit: int, depth: int):
        byte = runs & _LOW
        context = (runs >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
        self.keys, self.first, self.node = np.unique(
            (context << np.uint64(8)) | np.uint64(1 << bit) | (byte >> np.uint64(8 - bit)), return_index=True, return_inverse=True)
        one = ((byte >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
        self.ones = np.bincount(self.node, numbers * one, len(self.keys))
        self.all = np.bincount(self.node, numbers, len(self.keys))
        self.evidence = _evidence(self.all - self.ones, self.ones)
        hits = np.where(one, self.ones[self.node], (self.all - self.ones)[self.node])
        self.chance = (hits + 0.5) / (self.all[self.node] + 1)
        self.seen = self.all[self.node] > 0


def _weigh(runs: np.ndarray, numbers: np.ndarray, bit: int, least: int, children: np.ndarray | None = None,
           deepest: int = DEPTH) -> tuple[np.ndarray, np.ndarray, _Decisions, np.ndarray]:
    """Mix the context lengths from ``deepest`` up to ``least`` for one bit.

    Returns the chance of each run's bit, whether its context was seen, the decisions at
    length ``least`` and their weighted evidence.
    """
    below = _Decisions(runs, numbers, bit, deepest)
    weighted, chance, seen = below.evidence, below.chance, below.seen
    for depth in range(deepest - 1, least - 1, -1):
        here = _Decisions(runs, numbers, bit, depth)
        inside = np.bincount(here.node[below.first], weighted, len(here.keys))
        share = 1 / (1 + np.exp(np.clip(inside - here.evidence, -700, 700)))[here.node]
        chance = np.where(seen, share * here.chance + (1 - share) * chance, here.chance)
        weighted, seen, below = _halves(here.evidence, inside), here.seen, here
    return chance, seen, below, weighted


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy().astype(float)


def _inner_evidence(table: pa.Table) -> pa.Table:
    """Weighted evidence of all contexts of two bytes, added up for the byte nearest to the text."""
    runs, numbers = _columns(table)
    keys, values = [], []
    for bit in range(8):
        _, _, at, weighted = _weigh(runs, numbers, bit, 2)
        keys.append(at.keys & np.uint64(0xFFFF))
        values.append(weighted)
    keys, values = _counted(np.concatenate(keys), np.concatenate(values))
    return pa.table({"key": keys.view(np.int64), "value": values})


def _shortest(pairs: tuple[np.ndarray, np.ndarray], inner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Chance of a one and share of each decision after one byte of context (256 x 256) and after none (256)."""
    runs, numbers = pairs
    ones, total = np.zeros((256, 256)), np.zeros((256, 256))
    context, byte = (runs >> np.uint64(8)).astype(int), (runs & _LOW).astype(int)
    for bit in range(8):
        node = (1 << bit) | (byte >> (8 - bit))
        np.add.at(total, (context, node), numbers)
        np.add.at(ones, (context, node), numbers * ((byte >> (7 - bit)) & 1))
    evidence = _evidence(total - ones, ones)
    share = 1 / (1 + np.exp(np.clip(inner - evidence, -700, 700)))
    within = _halves(evidence, inner).sum(0)
    top_ones, top = ones.sum(0), total.sum(0)
    top_share = 1 / (1 + np.exp(np.clip(within - _evidence(top - top_ones, top_ones), -700, 700)))
    return (ones + 0.5) / (total + 1), share, total > 0, (top_ones + 0.5) / (top + 1), top_share


def _scored_runs(shortest: tuple[np.ndarray, ...]) -> Callable[[pa.Table], pa.Table]:
    chance_one, share, met, top_one, top_share = shortest

    def score(table: pa.Table) -> pa.Table:
        runs, numbers = _columns(table)
        total = np.zeros(len(runs))
        byte, before = (runs & _LOW).astype(int), ((runs >> np.uint64(8)) & _LOW).astype(int)
        for bit in range(8):
            chance, seen, _, _ = _weigh(runs, numbers, bit, 2)
            node, one = (1 << bit) | (byte >> (8 - bit)), ((byte >> (7 - bit)) & 1).astype(bool)
            own = np.where(one, chance_one[before, node], 1 - chance_one[before, node])
            chance = np.where(seen, share[before, node] * own + (1 - share[before, node]) * chance, own)
            own = np.where(one, top_one[node], 1 - top_one[node])
            chance = np.where(met[before, node], top_share[node] * own + (1 - top_share[node]) * chance, own)
            total += np.log10(chance)
        return pa.table({"key": table.column("key"), "value": total})

    return score


def run_scores(counts: DataFrame) -> DataFrame:
    """(key, value): log10 probability of the last byte of each run after the bytes before it."""
    runs = counts.where(F.col("kind") == BYTES).select("key", "n")
    groups = max(1, runs.count() // GROUP_RUNS)
    near = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    runs = runs.withColumn("part", F.pmod(F.xxhash64(near), F.lit(groups)))
    inner = np.zeros((256, 256))
    for key, value in runs.groupBy("part").applyInArrow(_inner_evidence, "key long, value double").groupBy("key").agg(F.sum("value")).collect():
        inner[key >> 8, key & 0xFF] = value
    pairs = runs.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    return runs.groupBy("part").applyInArrow(_scored_runs(_shortest(_columns(pairs), inner)), "key long, value double")


def _sums(kind: int, table) -> Callable:
    """Adds up the values of one slice of a table over the words or byte runs of each text."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = table.value
        for texts in text_slices(batches):
            words = find_words(texts, NOT_SPACE)
            found, owner = (byte_runs if kind == BYTES else word_keys)(texts, words)
            # Sorted by key, so that the search walks through the table once; the text is in the low bits.
            found = np.sort((found << np.uint64(12)) | owner.astype(np.uint64))
            text, found = (found & np.uint64(0xFFF)).astype(np.intp), found >> np.uint64(12)
            total, known = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hit = keys[at] == found
                total = np.bincount(text[hit], values[at[hit]], len(texts))
                known = np.bincount(text[hit], minlength=len(texts))
            n_bytes = np.bincount(text, minlength=len(texts)) if kind == BYTES else np.zeros(len(texts), np.int64)
            yield pa.RecordBatch.from_arrays([
                texts.rows.column("doc_id"), texts.rows.column("text_key"), pa.array(words.counts + 1), pa.array(known),
                pa.array(n_bytes), pa.array(total),
            ], names=["doc_id", "text_key", "n_tokens", "known", "n_bytes", "total"])

    return add_up


def _slices(table: DataFrame, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A (key, value) table, one bounded slice at a time, sorted by key."""
    number = max(1, -(-rows // SLICE_ROWS))
    for k in range(number):
        part = table.where(F.pmod(F.xxhash64("key"), F.lit(number)) == k).select("key", F.col("value").cast("float")).toArrow()
        keys = part.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        yield keys[order], part.column("value").to_numpy()[order]


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document under the context tree and under the word model."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"), held_out(F.col("doc_id")).alias("held_out"))
    counts = stage(rows.mapInArrow(_gather, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    words = counts.where((F.col("kind") == WORDS) & (F.col("n") > 0))
    size = words.agg(F.count("n").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("all")).first()
    runs = stage(run_scores(counts), "run-scores")

    context, parts = docs.sparkSession.sparkContext, []
    tables = ((BYTES, runs, runs.count()), (WORDS, words.select("key", F.log10(F.col("n") + 1).alias("value")), size["distinct"]))
    for kind, table, number in tables:
        for part in _slices(table, number):
            scored = rows.mapInArrow(_sums(kind, context.broadcast(part)),
                                     "doc_id long, text_key long, n_tokens long, known long, n_bytes long, total double")
            parts.append(scored.withColumn("kind", F.lit(kind)))
    passes = len(parts)
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.union(part)
    of = lambda kind, column: F.sum(F.when(F.col("kind") == kind, F.col(column)).otherwise(0))
    copies = F.count(F.lit(1)) / passes
    byte_passes = sum(1 for _ in range(max(1, -(-tables[0][2] // SLICE_ROWS))))
    unseen = float(np.log10(size["all"] + size["distinct"] + 1))
    return merged.groupBy("doc_id", "text_key").agg(
        F.max("n_tokens").alias("n_tokens"), (of(WORDS, "known") / copies).cast("long").alias("n_known"),
        (of(WORDS, "total") / copies).alias("known_score"), (of(BYTES, "total") / copies).alias("score"),
        (of(BYTES, "n_bytes") / copies / byte_passes).alias("n_bytes"),
    ).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(size["all"]).cast("long").alias("train_tokens"),
        (F.col("known_score") - F.col("n_tokens") * unseen).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def language_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of every document of the corpus."""
    return score_documents(documents(spark, tables))
