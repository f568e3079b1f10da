"""Near duplicates: documents whose sets of 5-word shingles are at least 75 % alike.

Candidates come from an LSH forest. Each distinct shingle set has a MinHash signature, and
each tree of the forest sorts the signatures from another starting position. Sets that
agree on the longest prefix are neighbours in that order, whatever its length: where few
sets share the first hash one hash is enough, and where thousands share it the sort goes
on to the next ones, so the depth follows the density of each region. A range sort deals
every region to as many tasks as it needs.

A region of a few sets gives all its pairs. A larger one is first compared in blocks of
neighbours: each set with its best partners and with the sets that are most like the whole
block. Candidates are confirmed on the full shingle sets, and documents linked by confirmed
pairs, directly or through others, form one group. This joins dense families with few pairs.

Larger regions that then still hold several groups are compared once more and in full, and
every candidate pair between two groups is tested on the full sets too. Where more than a block
of sets share the first hash, a region is what shares the next two as well: two sets at the limit
still meet in one of the twelve trees in 998 of 1,000 cases, and more similar ones more often. Pairs within a group could change
nothing, so the groups are those of all candidate pairs. A region above the size of a block
is dealt to tasks as pairs of blocks, without those that lie in its largest group alone.

Equal sets are joined before the forest, so exact copies cost nothing there. A text of
fewer words than a shingle is one shingle; a null text, or one without words, has no
shingles and is linked with nothing. Rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.stages import documents, stage
from cohortlens.llm.wordscan import (
    NOT_SPACE, Texts, distinct_per_text, find_words, mix, shingle_hashes, text_slices, word_hashes,
)

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 75
HASHES = 48
TREES = 12
#: Neighbours in the sorted order that every set is compared with.
NEIGHBOURS = 8
#: Sets of a large region that are compared with each other at a time.
BLOCK = 1024
#: Hashes that the sets of a region share where one hash leaves more than a block.
DEEP_HASHES = 3
#: Partners that a set of a large region is paired with: the most similar, and the most central.
BEST, CENTRAL = 4, 4
#: Share of equal hashes from which a pair is confirmed on the full sets. An estimate from
#: 48 hashes of a pair at the limit is below this in about 1 of 10,000 cases, for each tree alike.
CANDIDATE_SHARE = 0.5

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts, NOT_SPACE)
    hashes, text = shingle_hashes(word_hashes(texts, words), words.first, SHINGLE_WORDS)
    return distinct_per_text(hashes, text, len(texts))


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches):
        shingles, first = _shingles(texts)
        number = np.diff(first)
        filled = np.flatnonzero(number)
        starts = first[:-1][filled]
        signature = np.zeros((len(texts), HASHES), ">u4")
        totals = np.zeros((2, len(texts)), np.uint64)
        if len(filled):
            for k, factor in enumerate(_FACTORS):
                hashed = ((shingles + np.uint64(k + 1)) * factor) >> np.uint64(32)
                signature[filled, k] = np.minimum.reduceat(hashed.astype(np.uint32), starts)
            spread = mix(shingles)
            totals[0, filled] = np.add.reduceat(spread, starts)
            totals[1, filled] = np.bitwise_xor.reduceat(spread, starts)
        yield pa.RecordBatch.from_arrays([
            texts.rows.column("doc_id"), pa.array(number.astype(np.int64)),
            pa.array(totals[0].view(np.int64)), pa.array(totals[1].view(np.int64)),
            pa.array([x.tobytes() for x in signature], pa.binary()),
        ], names=["doc_id", "n_shingles", "set_sum", "set_xor", "signature"])


def _pairs_of_block(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs of one block of a large region, as row numbers."""
    n = len(signature)
    equal = np.zeros((n, n), np.uint8)
    for column in signature.T:
        equal += column[:, None] == column[None, :]
    np.fill_diagonal(equal, 0)
    least = int(CANDIDATE_SHARE * HASHES)
    centre = np.argsort(-np.where(equal >= 2 * least * 3 // 4, equal, 0).sum(1, dtype=np.int64), kind="stable")[:CENTRAL]
    best = np.argpartition(equal, n - BEST, axis=1)[:, n - BEST:]
    partners = np.concatenate([best, np.broadcast_to(centre, (n, len(centre)))], axis=1)
    rows = np.repeat(np.arange(n), partners.shape[1])
    partners = partners.ravel()
    good = equal[rows, partners] >= least
    return rows[good], partners[good]


def _neighbour_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of sorted rows (tree, key, doc_id)."""
    kept: tuple[np.ndarray, ...] = ()
    for batch in batches:
        _, ends, data = batch.column("key").buffers()
        at = np.frombuffer(ends, np.int32, batch.num_rows + 1, batch.column("key").offset * 4)
        signature = np.frombuffer(data, np.uint32, batch.num_rows * HASHES, int(at[0])).reshape(-1, HASHES)
        columns = (batch.column("tree").to_numpy(), batch.column("doc_id").to_numpy(), signature)
        if kept:
            columns = tuple(np.concatenate(x) for x in zip(kept, columns))
        tree, ids, signature = columns
        n = len(ids)
        new_region = np.ones(n, bool)
        new_region[1:] = (tree[1:] != tree[:-1]) | (signature[1:, 0] != signature[:-1, 0])
        region = np.cumsum(new_region)
        left, right = [], []
        for lag in range(1, min(NEIGHBOURS, n - 1) + 1):
            rows = np.flatnonzero(region[lag:] == region[:-lag])
            alike = (signature[rows] == signature[rows + lag]).mean(1) >= CANDIDATE_SHARE
            left.append(rows[alike])
            right.append(rows[alike] + lag)
        edges = np.append(np.flatnonzero(new_region), n)
        for k in np.flatnonzero(np.diff(edges) > NEIGHBOURS + 1):
            for start in range(edges[k], edges[k + 1], BLOCK):
                # The last block is filled up from the one before, so that none is small.
                end = min(start + BLOCK, edges[k + 1])
                start = max(edges[k], end - BLOCK)
                a, b = _pairs_of_block(signature[start:end])
                left.append(a + start)
                right.append(b + start)
        # The next batch goes on with the region that this one ends in.
        tail = max(edges[-2], n - BLOCK // 2)
        kept = tuple(x[tail:].copy() for x in columns)
        if left:
            a, b = ids[np.concatenate(left)], ids[np.concatenate(right)]
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each cell, from batches sorted by cell."""
    open_cell: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        for start, end in zip(edges, edges[1:]):
            if open_cell and end > start and open_cell[0].column("cell")[0].as_py() != cell[start]:
                yield pa.concat_batches(open_cell)
                open_cell = []
            if end > start:
                open_cell.append(batch.slice(start, end - start))
    if open_cell:
        yield pa.concat_batches(open_cell)


def _near_other_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that form a candidate pair with a row of another group in their cell."""
    for rows in _cells(batches):
        group = rows.column("component_id").to_numpy()
        signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        equal = np.zeros((len(group), len(group)), np.uint8)
        for column in signature.T:
            equal += column[:, None] == column[None, :]
        near = ((equal >= CANDIDATE_SHARE * HASHES) & (group[:, None] != group[None, :])).any(1)
        yield rows.select(["cell", "doc_id", "component_id"]).filter(pa.array(near))


def _links_of_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups of which two full shingle sets in a cell are similar enough."""
    for rows in _cells(batches):
        group = rows.column("component_id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        # Only shingles of several sets count, and they are numbered anew.
        shared = uses[shingle] > 1
        row, shingle = row[shared], (np.cumsum(uses > 1) - 1)[shingle[shared]]
        order = np.argsort(shingle, kind="stable")
        row, shingle = row[order], shingle[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, BLOCK):
            at = slice(*np.searchsorted(shingle, [start, start + BLOCK]))
            held = np.zeros((len(sets), BLOCK), np.float32)
            held[row[at], shingle[at] - start] = 1
            common += held @ held.T
        alike = 100 * common.astype(np.int64) >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
        a, b = np.nonzero(alike & (group[:, None] < group[None, :]))
        links = np.unique(np.stack([group[a], group[b]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches):
        shingles, first = _shingles(texts)
        sets = [x.tobytes() for x in np.split(shingles, first[1:-1])]
        yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = []
        for x, y in zip(batch.column("a_set"), batch.column("b_set")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            good.append(100 * common >= SIMILAR_PERCENT * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the documents whose ids are ``wanted``."""
    # The ids have no size bound, so they are never broadcast.
    return stage(
        docs.join(wanted.distinct().hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .mapInArrow(_shingle_sets, "doc_id long, shingles binary"), "shingle-sets",
    )


def confirm_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = (
        pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b").select("a", "b", "a_set", "b_set")
    )
    return both.mapInArrow(_confirmed, "a long, b long")


def links_between_groups(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of groups linked in the larger regions of ``sets`` (doc_id, component_id, signature)."""
    step = 4 * HASHES // TREES
    places = sets.select("doc_id", "component_id", F.posexplode(F.array(*[
        F.substring("signature", tree * step + 1, 4 * DEEP_HASHES) for tree in range(TREES)])).alias("tree", "deep")
    ).withColumn("first", F.substring("deep", 1, 4))
    region = ["tree", "first"]
    large = places.groupBy(*region).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    places = places.join(large.hint("merge"), region, "left").select(
        "doc_id", "component_id", "tree", F.when(F.col("n").isNotNull(), F.col("deep")).otherwise(F.col("first")).alias("first"))
    regions = (
        places.groupBy(*region, "component_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*region).agg(F.sum("n").alias("n"), F.max("n").alias("n_main"), F.max_by("component_id", "n").alias("main"))
        .where((F.col("n") > NEIGHBOURS + 1) & (F.col("n_main") < F.col("n")))
        # Only a region of several blocks is worth taking its largest group apart.
        .withColumn("n_main", F.when(F.col("n") > BLOCK, F.col("n_main")).otherwise(0))
        .select(*region, "main", F.ceil(F.col("n_main") / BLOCK).alias("main_blocks"),
                F.ceil((F.col("n") - F.col("n_main")) / BLOCK).alias("blocks"))
    )
    in_main = (F.col("main_blocks") > 0) & (F.col("component_id") == F.col("main"))
    block = F.pmod(F.xxhash64("doc_id"), F.when(in_main, F.col("main_blocks")).otherwise(F.col("blocks")))
    numbers = lambda n: F.filter(F.sequence(F.lit(0).cast("long"), n), lambda x: x < n)
    partners = F.when(in_main, F.transform(numbers(F.col("blocks")), lambda x: F.struct(x.alias("i"), (-1 - F.col("block")).alias("j")))).otherwise(
        F.concat(
            F.transform(numbers(F.col("blocks")), lambda x: F.struct(F.least(x, "block").alias("i"), F.greatest(x, "block").alias("j"))),
            F.transform(numbers(F.col("main_blocks")), lambda x: F.struct(F.col("block").alias("i"), (-1 - x).alias("j"))),
        ))
    # Neither the regions nor the ids have a size bound, so they are never broadcast.
    cells = (
        places.join(regions.hint("merge"), region).withColumn("block", block)
        .select("doc_id", *region, F.explode(partners).alias("at")).select("doc_id", F.xxhash64(*region, "at.i", "at.j").alias("cell"))
    )
    near = stage(
        cells.join(sets.hint("merge"), "doc_id").select("cell", "doc_id", "component_id", "signature")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_near_other_groups, "cell long, doc_id long, component_id long"), "near-other-groups",
    )
    return (
        near.join(shingle_sets(docs, near.select("doc_id")).hint("merge"), "doc_id").select("cell", "component_id", "shingles")
        .repartition("cell").sortWithinPartitions("cell").mapInArrow(_links_of_cells, "a long, b long").distinct()
    )


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: size of its shingle set, and the smallest id of its group."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stage(docs.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_sum long, set_xor long, signature binary"), "sketches")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = stage(
        sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "equal-sets"
    )
    distinct = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    signature, step = F.col("signature"), 4 * HASHES // TREES
    trees = distinct.select("doc_id", F.explode(F.array(*[
        F.struct(
            F.lit(tree).alias("tree"),
            F.concat(F.substring(signature, tree * step + 1, 4 * HASHES), F.substring(signature, 1, tree * step)).alias("key"),
        ) for tree in range(TREES)
    ])).alias("at")).select("at.tree", "at.key", "doc_id")
    order = ["tree", "key", "doc_id"]
    pairs = stage(
        trees.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_neighbour_pairs, "a long, b long").distinct(), "candidate-pairs",
    )
    links = confirm_links(docs, pairs)
    groups = components(links)
    sets = stage(
        distinct.select("doc_id", "signature").join(groups.toDF("doc_id", "component_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"), "signature"), "grouped-sets",
    )
    between = stage(links_between_groups(docs, sets), "links-between-groups")
    if not between.isEmpty():
        groups = components(groups.toDF("a", "b").union(between))
    classes = classes.join(groups.toDF("first_id", "component_id"), "first_id", "left")
    classes = stage(classes.select(*same_set, F.coalesce("component_id", "first_id").alias("component_id")), "set-groups")
    found = sketches.select("doc_id", *same_set).join(classes, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    A document without an id stays.
    """
    copies = near_copy_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates of every document of the corpus."""
    return near_copy_groups(documents(spark, tables))
