"""Benchmark passages in training documents.

The test items become one generalised suffix automaton over words: a machine whose states
stand for all passages of all items. The words of a document stream through it, and after
each word the automaton tells the longest passage of any item that ends there. Where that
is at least a window long, the words of the window are hit; an item shorter than a window
is a window of its own.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
Most passages of three words occur in no item, also where most words do, so only runs of
known triples that are long enough for a window enter the automaton. The items are taken in
blocks of bounded size. Each block is one pass over the documents without a shuffle, and what
it found is written before the next one begins, so neither the driver nor a task holds more
than one automaton.

A null text has no words. An item without words never occurs. Repeated items count once by
their id. With an empty benchmark no document is hit.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.stages import documents, stage
from cohortlens.llm.wordscan import ALPHANUMERIC, Texts, Words, find_words, text_slices, word_hashes

WINDOW = 10
#: Words of test items in one automaton, about 100 bytes each; a longer item has one of its own.
BLOCK_WORDS = 1_000_000
#: Consecutive words that are looked up together before a text enters the automaton.
LOOKED_UP = 3
#: A document with a larger share of its words in leaked passages is dropped, not cut.
MOST_COVERED = 0.5

BENCHMARK_LEAK_SQL = r"""
WITH items AS (
  SELECT item_id, words, len(words) AS n
  FROM (SELECT item_id, regexp_extract_all(
          translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark)
  WHERE len(words) > 0
),
windows AS (
  SELECT DISTINCT item_id, least(n, 10) AS size, list_slice(words, i, i + least(n, 10) - 1) AS part
  FROM items, LATERAL (SELECT unnest(generate_series(1, greatest(n - 9, 1))) AS i)
),
docs AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
),
hits AS (
  SELECT doc_id, item_id, i, size
  FROM (SELECT doc_id, i, s.size, list_slice(words, i, i + s.size - 1) AS part
        FROM docs, (SELECT DISTINCT size FROM windows) s,
             LATERAL (SELECT unnest(generate_series(1, len(words) - s.size + 1)) AS i))
  JOIN windows USING (size, part)
),
covered AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit
  FROM (SELECT doc_id, unnest(generate_series(i, i + size - 1)) AS place FROM hits) GROUP BY doc_id
),
found AS (
  SELECT doc_id, count(*) AS n_items, string_agg(id, ',' ORDER BY id) AS ids
  FROM (SELECT DISTINCT doc_id, CAST(item_id AS VARCHAR) AS id FROM hits) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN covered USING (doc_id) LEFT JOIN found USING (doc_id)
"""


def _joined(ids: np.ndarray, length: int, base: int) -> np.ndarray:
    """One number for every ``length`` consecutive ids below ``base``."""
    places = len(ids) - length + 1
    numbers = np.zeros(places, np.uint64)
    for k in range(length):
        numbers = numbers * np.uint64(base) + ids[k:k + places].astype(np.uint64)
    return numbers


def _among(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in a sorted table that is not empty, and whether they are there."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


class PassageAutomaton:
    """Suffix automaton of word sequences that knows which items hold each window.

    States are entries of flat arrays. Most have a single next word and a single item; only
    the others keep dictionaries.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.names = [name for name, _ in items]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]))
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.looked_up = min(LOOKED_UP, self.shortest)
        self.length, self.suffix = array("i", [0]), array("i", [-1])
        self.word, self.following = array("i", [-1]), array("i", [-1])
        self.branches: dict[int, dict[int, int]] = {}
        sequences = [np.searchsorted(self.vocabulary, words) for _, words in items]
        self.known = np.unique(np.concatenate(
            [np.zeros(0, np.uint64), *(_joined(words, self.looked_up, len(self.vocabulary)) for words in sequences)]))
        for words in sequences:
            state = 0
            for word in words.tolist():
                state = self._extend(state, word)
        self._label(sequences)

    def step(self, state: int, word: int) -> int:
        """The state after one more word, or -1 where no item goes on like this."""
        if self.word[state] == word:
            return self.following[state]
        return self.branches[state].get(word, -1) if state in self.branches else -1

    def _set_step(self, state: int, word: int, target: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.following[state] = word, target
        else:
            self.branches.setdefault(state, {})[word] = target

    def _state(self, length: int, suffix: int, like: int | None = None) -> int:
        """A new state, with the next words of the state ``like``."""
        self.length.append(length)
        self.suffix.append(suffix)
        self.word.append(-1 if like is None else self.word[like])
        self.following.append(-1 if like is None else self.following[like])
        if like in self.branches:
            self.branches[len(self.length) - 1] = dict(self.branches[like])
        return len(self.length) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """The state of the passage ``before`` + ``word`` alone, taken out of a state with longer ones."""
        if self.length[state] == self.length[before] + 1:
            return state
        part = self._state(self.length[before] + 1, self.suffix[state], like=state)
        self.suffix[state] = part
        while before >= 0 and self.step(before, word) == state:
            self._set_step(before, word, part)
            before = self.suffix[before]
        return part

    def _extend(self, last: int, word: int) -> int:
        target = self.step(last, word)
        if target >= 0:
            return self._split(last, word, target)
        new = self._state(self.length[last] + 1, 0)
        while last >= 0 and self.step(last, word) < 0:
            self._set_step(last, word, new)
            last = self.suffix[last]
        if last >= 0:
            self.suffix[new] = self._split(last, word, self.step(last, word))
        return new

    def _label(self, sequences: list[np.ndarray]) -> None:
        """Mark for each state the one of its window, the items there, and whole short items."""
        self.window_state = array("i", bytes(4 * len(self.length)))
        self.short_above = array("i", bytes(4 * len(self.length)))
        self.item = array("i", [-1]) * len(self.length)
        self.more_items: dict[int, set[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(sequences):
            if len(words) < self.window:
                state = 0
                for word in words.tolist():
                    state = self.step(state, word)
                self.short.setdefault(state, []).append((len(words), item))
        for state in np.argsort(np.array(self.length), kind="stable")[1:].tolist():
            above = self.suffix[state]
            self.short_above[state] = above if above in self.short else self.short_above[above]
            if self.length[state] >= self.window:
                self.window_state[state] = state if self.length[above] < self.window else self.window_state[above]
        for item, words in enumerate(sequences):
            state = 0
            for position, word in enumerate(words.tolist(), 1):
                state = self.step(state, word)
                if position >= self.window:
                    at = self.window_state[state]
                    if self.item[at] < 0:
                        self.item[at] = item
                    elif self.item[at] != item:
                        self.more_items.setdefault(at, set()).add(item)

    def _items(self, state: int) -> list[str]:
        return [self.names[k] for k in (self.item[state], *self.more_items.get(state, ()))]

    def passages(self, words: list[int]) -> Iterator[tuple[int, int, Iterable[str]]]:
        """(begin, end, items) of every window that occurs in a sequence of known words."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            following = self.step(state, word)
            while state and following < 0:
                state = self.suffix[state]
                matched = self.length[state]
                following = self.step(state, word)
            if following >= 0:
                state = following
                matched += 1
            if matched >= self.window:
                yield end - self.window, end, self._items(self.window_state[state])
            at = state
            while at:
                for size, item in self.short.get(at, ()):
                    if size <= matched:
                        yield end - size, end, (self.names[item],)
                at = self.short_above[at]

    def scan(self, texts: Texts, words: Words) -> Iterator[tuple[int, int, int, Iterable[str]]]:
        """(text, first word, end word, items) of every window in the texts; words count from the slice's first."""
        hashes, length = word_hashes(texts, words), self.looked_up
        if not len(self.vocabulary) or len(hashes) < length:
            return
        ids, known = _among(hashes, self.vocabulary)
        text = np.repeat(np.arange(len(texts)), words.counts)
        places = len(hashes) - length + 1
        # Where a passage of the looked-up length begins that stands in an item and within one text.
        begins = text[:places] == text[length - 1:]
        for k in range(length):
            begins &= known[k:k + places]
        open_places = np.flatnonzero(begins)
        begins[open_places] = _among(_joined(ids, length, len(self.vocabulary))[open_places], self.known)[1]
        # A run of such places ends where one is missing or the text changes.
        breaks = np.flatnonzero((begins[1:] != begins[:-1]) | (text[1:places] != text[:places - 1])) + 1
        firsts, ends = np.append(0, breaks), np.append(breaks, places) + length - 1
        for k in np.flatnonzero(begins[firsts] & (ends - firsts >= self.shortest)):
            first = int(firsts[k])
            for a, b, items in self.passages(ids[first:ends[k]].tolist()):
                yield int(text[first]), first + a, first + b, items


def item_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str, np.ndarray]]]:
    """(item_id, text) rows as hashed words, in blocks that the driver holds one at a time."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    for name, text in rows.toLocalIterator():
        batch = pa.RecordBatch.from_arrays([pa.array([text])], names=["text"])
        for texts in text_slices([batch]):
            hashes = word_hashes(texts, find_words(texts, ALPHANUMERIC))
            if len(hashes):
                if block and size + len(hashes) > block_words:
                    yield block
                    block, size = [], 0
                block.append((name or "", hashes))
                size += len(hashes)
    if block:
        yield block


def _hit_words(automaton) -> Callable:
    """Adds the hit words and the items found by one automaton to those of earlier ones."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            words = find_words(texts, ALPHANUMERIC)
            hit = [set(x) for x in texts.rows.column("hit").to_pylist()]
            found = [set(x) for x in texts.rows.column("items").to_pylist()]
            for text, begin, end, items in automaton.value.scan(texts, words):
                first = int(words.first[text])
                hit[text].update(range(begin - first, end - first))
                found[text].update(items)
            yield pa.RecordBatch.from_arrays([
                texts.rows.column(0), texts.rows.column("text"), pa.array(words.counts.astype(np.int64)),
                pa.array([sorted(x) for x in hit], pa.list_(pa.int32())),
                pa.array([sorted(x) for x in found], pa.list_(pa.string())),
            ], names=texts.rows.schema.names)

    return scan


def _with_hits(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``rows``, a column and the text, with the number of words, the hit positions and the items of all blocks."""
    found = rows.select(
        "*", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("array<int>").alias("hit"),
        F.lit(None).cast("array<string>").alias("items"),
    ).withColumns({"hit": F.coalesce("hit", F.array().cast("array<int>")), "items": F.coalesce("items", F.array().cast("array<string>"))})
    context, scanned = rows.sparkSession.sparkContext, False
    for block in item_blocks(items):
        if scanned:
            found = stage(found, "benchmark-hits")
        found, scanned = found.mapInArrow(_hit_words(context.broadcast(PassageAutomaton(block, window))), found.schema), True
    return found if scanned else found.mapInArrow(_hit_words(context.broadcast(PassageAutomaton([], window))), found.schema)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: number of words, positions of the hit words, and the items with occurring windows."""
    return _with_hits(docs.select("doc_id", "text"), items, window).drop("text")


def _cut_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches):
        words = find_words(texts, ALPHANUMERIC)
        clean = texts.rows.column("text").to_pylist()
        covered = np.zeros(len(texts))
        for text, places in enumerate(texts.rows.column("hit").to_pylist()):
            if not places:
                continue
            at = slice(words.first[text], words.first[text + 1])
            hit = np.zeros(words.counts[text], bool)
            hit[places] = True
            covered[text] = hit.mean()
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
            kept, last = [], texts.offsets[text]
            for begin, end in edges.reshape(-1, 2):
                kept.append(texts.data[last:words.start[at][begin]])
                last = words.end[at][end - 1]
            kept.append(texts.data[last:texts.offsets[text + 1]])
            clean[text] = np.concatenate(kept).tobytes().decode()
        yield pa.RecordBatch.from_arrays(
            [texts.rows.column("row"), pa.array(clean, pa.string()), pa.array(covered)], names=["row", "text", "covered"]
        )


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW, most_covered: float = MOST_COVERED) -> DataFrame:
    """The documents without leaked passages.

    Passages are cut out of the text once those of all items are known. A document of which they cover more than
    ``most_covered`` is dropped. All other texts and columns stay as they are.
    """
    # The text stands beside the other columns, not among them as well: tasks are handed it once.
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"] or [F.lit(None).cast("int").alias("none")]
    rows = _with_hits(docs.select(F.struct(*others).alias("row"), "text"), items, window).select("row", "text", "hit")
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_cut_passages, f"row {row_type}, text string, covered double").where(F.col("covered") <= most_covered).select(
        *[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    )


def benchmark_leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every document of the corpus, how much of it is benchmark text and from how many items."""
    found = benchmark_hits(documents(spark, tables), documents(spark, tables, "benchmark"))
    n_hit = F.size("hit").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
