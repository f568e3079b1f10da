"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in three bits or fewer.

The fingerprint is a majority vote: every run of three words is hashed, and a bit is 1 if it
is 1 in more than half of the hashes. Texts that share most of their runs differ in few bits.

Pairs are found by joining the binary trie of all fingerprints with itself: two nodes are
followed down together, their differing bits are added up, and a pair of nodes is given up
once more than three bits differ. Walking down from the root would visit a few thousand
partners for every node of a large trie. Two fingerprints with three differing bits agree in
at least one of their four 16-bit quarters, though. So there are four tries, each with
another quarter on top, and each is only followed where the top quarters are equal: every
fingerprint is dealt out four times, whatever the size of the corpus.

The nodes below one top quarter are a cell, which one task joins. Where near copies crowd a
cell, it is split into the pairs of nodes four bits further down, again and again, until no
cell is above its limit. A task returns the links that hold its groups together, not all
pairs, so large families of copies give one row for each member and cell.

A null text, or one without words, has fingerprint zero and is linked like any other. Equal
fingerprints are one node of the trie, so exact copies cost nothing there. Rows that share an
id are one document for the groups. A row without an id gets the group of its text. An empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortlens.llm.components import components
from cohortlens.llm.stages import documents, stage

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_DIFFERING = 3
QUARTER = 16
#: Fingerprints that one pair of trie nodes may hold before it is split over several tasks.
CELL_ROWS = 1 << 16
#: Rows whose cells are joined at a time, and node pairs that are followed at a time.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 1 << 18, 1 << 14
#: Text that is cut into words at a time.
PIECE_BYTES = 1 << 20

_LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))
_SPACE = re.compile(rb"[ \t-\r]")
CELL = ["turn", "depth", "low", "high"]


def _votes(words: list[bytes]) -> np.ndarray:
    """How many hashes of the runs of words have each bit set."""
    joined = b" ".join(words)
    ends = list(accumulate(len(x) + 1 for x in words))
    starts = [0, *ends]
    width = min(SHINGLE_WORDS, len(words))
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[width - 1:])), "<u8", len(words) - width + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return votes


def fingerprint(text: bytes) -> int:
    """SimHash of the runs of three words of a UTF-8 text; a shorter text is one run."""
    votes, runs, held, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(text):
        cut = _SPACE.search(text, at + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        words = held + text[at:end].translate(_LOWER).split()
        if len(words) >= SHINGLE_WORDS:
            votes += _votes(words)
            runs += len(words) - SHINGLE_WORDS + 1
        held, at = words[1 - SHINGLE_WORDS:], end
    if held and not runs:
        votes, runs = _votes(held), 1
    return int(np.packbits(2 * votes > runs, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in batch.column("text").cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in groups of whole cells."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= ROWS_AT_ONCE:
            rows = pa.concat_batches(held)
            last = np.ones(rows.num_rows, bool)
            for name in CELL:
                column = rows.column(name).to_numpy()
                last &= column == column[-1]
            cut = int(np.argmax(last))
            if cut:
                yield rows.slice(0, cut)
            held = [rows.slice(cut)]
    if held:
        yield pa.concat_batches(held)


def _products(first_a: np.ndarray, n_a: np.ndarray, first_b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pairs of the ranges ``first_a + n_a`` and ``first_b + n_b``, and the range pair of each."""
    number = n_a * n_b
    pair = np.repeat(np.arange(len(number)), number)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(number) - number, number)
    return pair, first_a[pair] + at // n_b[pair], first_b[pair] + at % n_b[pair]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows linked by the pairs (a, b) the same root, the smallest row of their group."""
    while True:
        of_a, of_b = root[a], root[b]
        apart = of_a != of_b
        if not apart.any():
            return
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        np.minimum.at(root, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while (root != root[root]).any():
            root[:] = root[root]


def trie_groups(value: np.ndarray, subtree: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each fingerprint the smallest row that close fingerprints link it with.

    ``subtree`` numbers the subtrees that the sorted rows belong to, and ``pairs`` are the
    subtrees to join; the fingerprints of such a pair agree in their first 16 bits.
    """
    n = len(value)
    root, levels = np.arange(n), []
    for level in range(QUARTER // 4, 17):
        prefix = value >> np.uint64(64 - 4 * level)
        new = np.ones(n, bool)
        new[1:] = (prefix[1:] != prefix[:-1]) | (subtree[1:] != subtree[:-1]) if level > QUARTER // 4 else subtree[1:] != subtree[:-1]
        levels.append(np.append(np.flatnonzero(new), n))
        if len(levels[-1]) == n + 1:
            break
    children = [np.searchsorted(below, above) for above, below in zip(levels, levels[1:])]
    open_pairs = [(0, *pairs, np.zeros(len(pairs[0]), np.uint8))]
    while open_pairs:
        level, a, b, differing = open_pairs.pop()
        if len(a) > PAIRS_AT_ONCE:
            open_pairs += [(level, a[k:k + PAIRS_AT_ONCE], b[k:k + PAIRS_AT_ONCE], differing[k:k + PAIRS_AT_ONCE])
                           for k in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        start = levels[level]
        n_a, n_b = start[a + 1] - start[a], start[b + 1] - start[b]
        small = n_a * n_b <= 16 if level < len(children) else np.ones(len(a), bool)
        _, x, y = _products(start[a[small]], n_a[small], start[b[small]], n_b[small])
        near = (x < y) & (np.bitwise_count(value[x] ^ value[y]) <= MOST_DIFFERING)
        _unite(root, x[near], y[near])
        if not small.all():
            a, b, differing, child = a[~small], b[~small], differing[~small], children[level]
            pair, x, y = _products(child[a], child[a + 1] - child[a], child[b], child[b + 1] - child[b])
            # Nodes are told apart by their first fingerprint; the next four bits of the two are compared.
            first, shift = levels[level + 1], np.uint64(64 - 4 * (QUARTER // 4 + level + 1))
            bits = ((value[first[x]] ^ value[first[y]]) >> shift) & np.uint64(15)
            differing = differing[pair] + np.bitwise_count(bits)
            good = (differing <= MOST_DIFFERING) & (x <= y)
            open_pairs.append((level + 1, x[good], y[good], differing[good]))
    return root


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _cells(batches):
        if not rows.num_rows:
            continue
        cell = np.stack([rows.column(name).to_numpy().astype(np.int64) for name in CELL])
        side = rows.column("side").to_numpy()
        new_cell = np.append(True, (cell[:, 1:] != cell[:, :-1]).any(0))
        subtree = np.cumsum(new_cell | np.append(True, side[1:] != side[:-1])) - 1
        start = np.flatnonzero(np.append(True, subtree[1:] != subtree[:-1]))
        alone = np.flatnonzero(cell[2, start] == cell[3, start])
        second = np.flatnonzero(~new_cell[start])
        pairs = np.concatenate([alone, second - 1]), np.concatenate([alone, second])
        root = trie_groups(rows.column("value").to_numpy().view(np.uint64), subtree, pairs)
        linked = np.flatnonzero(root != np.arange(len(root)))
        ids = rows.column("doc_id").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])


def _split(rows: DataFrame, depth: int) -> DataFrame:
    """Deal the rows of large cells to the pairs of nodes four bits below ``depth``."""
    node = F.expr(f"shiftrightunsigned(value, {60 - depth})")
    own = F.shiftright(node, 4) if depth < 60 else F.expr("shiftrightunsigned(value, 4)")
    partner = F.explode(F.filter(
        F.array(*[F.lit(x) for x in range(16)]),
        lambda x: F.bit_count(x) + F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= MOST_DIFFERING))
    other = F.shiftleft(own.bitwiseXOR(F.col("low")).bitwiseXOR(F.col("high")), 4)
    dealt = rows.withColumn("change", partner).withColumns({
        "node": node, "partner": other.bitwiseOR(node.bitwiseAND(F.lit(15)).bitwiseXOR(F.col("change").cast("long")))})
    low = F.least("node", "partner")
    return dealt.select(
        "turn", F.lit(depth + 4).alias("depth"), low.alias("low"), F.greatest("node", "partner").alias("high"),
        (F.col("node") != low).cast("int").alias("side"), "value", "doc_id")


def close_links(fingerprints: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Pairs (a, b) of ids that link all fingerprints (fingerprint, doc_id) with three or fewer differing bits.

    Fingerprints are distinct. Groups are linked as a whole, so not every close pair is a row.
    """
    turned = [f"shiftleft(fingerprint, {k}) | shiftrightunsigned(fingerprint, {64 - k})" if k else "fingerprint" for k in range(0, 64, QUARTER)]
    top = F.expr(f"shiftrightunsigned(value, {64 - QUARTER})")
    rows = fingerprints.select("doc_id", F.posexplode(F.array(*[F.expr(x) for x in turned])).alias("turn", "value")).select(
        "turn", F.lit(QUARTER).alias("depth"), top.alias("low"), top.alias("high"), F.lit(0).alias("side"), "value", "doc_id")
    parts, depth = [], QUARTER
    while True:
        large = stage(rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_rows), "large-cells")
        if large.isEmpty():
            break
        parts.append(rows.join(large.hint("merge"), CELL, "left_anti").select(*rows.columns))
        rows = stage(_split(rows.join(large.hint("merge"), CELL, "left_semi"), depth), "split-cells")
        depth += 4
    for part in parts:
        rows = rows.unionByName(part)
    return (
        rows.repartition(*CELL).sortWithinPartitions(*CELL, "side", "value").select(*CELL, "side", "value", "doc_id")
        .mapInArrow(_links, "a long, b long")
    )


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its fingerprint in hexadecimal and the smallest id of its group."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = stage(docs.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    classes = stage(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "equal-fingerprints")
    nodes = classes.where("first_id IS NOT NULL").select("fingerprint", F.col("first_id").alias("doc_id"))
    groups = components(close_links(nodes)).toDF("first_id", "component_id")
    classes = classes.join(groups.hint("merge"), "first_id", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return found.join(classes.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_close_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all its columns; rows without an id stay."""
    copies = fingerprint_groups(docs, doc_id, text).where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies.distinct(), docs[doc_id].cast("long") == copies["_copy"], "left_anti")


def fingerprint_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of every document of the corpus."""
    return fingerprint_groups(documents(spark, tables))
