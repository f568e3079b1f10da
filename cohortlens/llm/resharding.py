"""Moving a sharded corpus to new shard sizes with the fewest bytes moved.

The sizes of the old shards and the capacities of the new ones form a small flow problem:
bytes that stay in their shard cost nothing, bytes that change it cost their number. Its
cheapest solution says how many bytes go from where to where. Documents of a shard stand in
a fixed order, and each transfer takes one contiguous block of them, so a document's new
shard follows from the bytes before it. Those are counted in small groups of documents and
then over the groups, so no task sorts or numbers a whole shard.

Only shards that gain or lose documents are written again; the others are read where they are.

Sizes come out equal up to about one document for each transfer. A null text has size 1.
Rows that repeat a document are placed each on their own. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.stages import documents, stage

NEW_SHARDS = 16
#: Shards that a corpus is kept in when it is stored by source.
SOURCE_SHARDS = 12
#: Documents that are ordered and numbered together.
GROUP_ROWS = 2000
#: Documents that a file of a shard holds.
FILE_ROWS = 100_000


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes to take from each old shard to each new one, at the least number of bytes moved.

    Minimum-cost flow by cheapest augmenting paths. The capacities must hold all bytes.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError(f"{sum(sizes)} bytes do not fit capacities of {sum(capacities)}")
    left, room = list(sizes), list(capacities)
    flow: dict[tuple[int, int], int] = {}
    cost = lambda i, j: int(i != j)
    while any(left):
        # Cheapest way from any old shard with bytes left to each new shard, over taking back earlier flow.
        far = {("old", i): 0 for i, x in enumerate(left) if x}
        way: dict = {node: None for node in far}
        for _ in range(len(sizes) + len(capacities)):
            changed = False
            for i in range(len(sizes)):
                for j in range(len(capacities)):
                    for a, b, c, open_ in (
                        (("old", i), ("new", j), cost(i, j), True), (("new", j), ("old", i), -cost(i, j), flow.get((i, j), 0) > 0),
                    ):
                        if open_ and a in far and far[a] + c < far.get(b, 1 << 60):
                            far[b], way[b], changed = far[a] + c, a, True
            if not changed:
                break
        end = min((("new", j) for j, x in enumerate(room) if x), key=lambda node: (far[node], node))
        path = [end]
        while way[path[-1]] is not None:
            path.append(way[path[-1]])
        hops = list(zip(path[1:], path))
        back = [flow[b[1], a[1]] for a, b in hops if a[0] == "new"]
        amount = min([left[path[-1][1]], room[end[1]], *back])
        for a, b in hops:
            key, sign = ((a[1], b[1]), 1) if a[0] == "old" else ((b[1], a[1]), -1)
            flow[key] = flow.get(key, 0) + sign * amount
        left[path[-1][1]] -= amount
        room[end[1]] -= amount
    return {key: amount for key, amount in flow.items() if amount}


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (k < total % shards) for k in range(shards)]


def _numbered(rows: DataFrame, n_groups: int) -> DataFrame:
    """``rows`` with their group, and the rows and bytes before them in it."""
    within = Window.partitionBy("old_shard", "part").orderBy("doc_id", "text_crc32", "size")
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_groups))).withColumns({
        "rows_before": F.row_number().over(within) - 1,
        "bytes_before": F.coalesce(F.sum("size").over(before), F.lit(0)),
    })


def with_new_shards(rows: DataFrame, capacities: Sequence[int] | None = None, shards: int = NEW_SHARDS) -> DataFrame:
    """``rows`` with the shard that each goes to and its gapless place there.

    ``rows`` has doc_id, size, text_crc32 and old_shard (from 0), and any other columns.
    Without capacities, the new shards are equal.
    """
    narrow = stage(rows.select("doc_id", "size", "text_crc32", "old_shard"), "sizes")
    old = {x.old_shard: x for x in narrow.groupBy("old_shard").agg(F.sum("size").alias("size"), F.count("size").alias("rows")).collect()}
    if not old:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    sizes = [old[k].size if k in old else 0 for k in range(max(old) + 1)]
    flow = cheapest_transfers(sizes, capacities or equal_capacities(sum(sizes), shards))
    groups = -(-max(x.rows for x in old.values()) // GROUP_ROWS)

    numbered = _numbered(narrow, groups)
    earlier = Window.partitionBy("old_shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(
        numbered.groupBy("old_shard", "part").agg(F.count("size").alias("n"), F.sum("size").alias("bytes")).select(
            "old_shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_row"),
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
        ), "group-starts",
    )
    # What stays comes first in each shard, then the transfers; a document goes with its middle byte.
    transfers, upto = [], dict.fromkeys(range(len(sizes)), 0)
    for (i, j), amount in sorted(flow.items(), key=lambda x: (x[0][0], x[0][0] != x[0][1], x[0][1])):
        upto[i] += amount
        transfers.append((i, j, upto[i] if upto[i] < sizes[i] else 1 << 62))

    def dealt(frame: DataFrame) -> DataFrame:
        middle = F.col("first_byte") + F.col("bytes_before") + F.floor(F.col("size") / 2)
        transfer = F.lit(None).cast("int")
        for k, (i, _, end) in reversed(list(enumerate(transfers))):
            transfer = F.when((F.col("old_shard") == i) & (middle < end), k).otherwise(transfer)
        return _numbered(frame, groups).join(starts, ["old_shard", "part"]).withColumns(
            {"transfer": transfer, "row_in_shard": F.col("first_row") + F.col("rows_before")}
        )

    blocks = {x.transfer: x for x in dealt(narrow).groupBy("transfer").agg(
        F.min("row_in_shard").alias("first"), F.count(F.lit(1)).alias("n")).collect()}
    places, filled = [], {}
    for k, (_, j, _) in enumerate(transfers):
        if k in blocks:
            places.append((k, j, filled.get(j, 0) - blocks[k].first))
            filled[j] = filled.get(j, 0) + blocks[k].n
    table = rows.sparkSession.createDataFrame(places, "transfer int, shard int, shift long")
    return dealt(rows).join(F.broadcast(table), "transfer").select(
        *rows.columns, "shard", (F.col("row_in_shard") + F.col("shift")).alias("slot")
    )


def sized(docs: DataFrame, old_shard: Column) -> DataFrame:
    """``docs`` with the columns that resharding reads; ``old_shard`` tells where each row is now."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns({
        "size": F.octet_length(text).cast("long") + 1,
        "text_crc32": F.crc32(text.cast("binary")),
        "old_shard": F.coalesce(old_shard, F.lit(0)).cast("int"),
    })


def shard_of_source(source: str = "source") -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(source), F.lit(""))), F.lit(SOURCE_SHARDS))


def resharded(docs: DataFrame, shards: int = NEW_SHARDS, capacities: Sequence[int] | None = None) -> DataFrame:
    """Documents dealt anew to shards, equal ones if no capacities are given: all columns, old_shard, shard and slot.

    Where ``docs`` has a column ``shard``, it tells where each document is now; otherwise the
    documents are taken to be kept by ``source``. Columns with the names of the new ones are replaced.
    """
    now = F.col("row.shard") if "shard" in docs.columns else shard_of_source("row.source")
    rows = sized(docs.select(F.struct("*").alias("row"), "doc_id", "text"), now)
    return with_new_shards(rows, capacities, shards).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("old_shard", "shard", "slot")], "old_shard", "shard", "slot")


def write_shards(placed: DataFrame, folder: str, now_in: str | None = None) -> DataFrame:
    """Write resharded documents to ``folder``, one sub-folder for each shard, and return them as written.

    ``now_in`` is the folder that holds the old shards in this form. Then only shards that gain
    or lose documents are written, and the others are read from there. ``folder`` must not exist.
    """
    spark, kept = placed.sparkSession, []
    if now_in:
        moved = placed.where("old_shard != shard").select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
        changed = [x.shard for x in moved.collect()]
        kept = [x.shard for x in placed.where(~F.col("shard").isin(changed)).select("shard").distinct().collect()]
        placed = placed.where(F.col("shard").isin(changed))
    columns = [c for c in placed.columns if c != "old_shard"]
    # Each task writes a block of a shard, so that no shard has to fit a task.
    placed.select(columns).repartition("shard", F.floor(F.col("slot") / FILE_ROWS)).write.partitionBy("shard").parquet(folder)
    schema = placed.select(columns).schema
    found = spark.read.schema(schema).parquet(folder).select(columns)
    if kept:
        found = found.union(spark.read.schema(schema).parquet(now_in).where(F.col("shard").isin(kept)).select(columns))
    return found


def resharding_report(spark: SparkSession, tables: str) -> DataFrame:
    """New shard and place of every document of the corpus, when shards by source become equal ones."""
    docs = documents(spark, tables)
    rows = sized(docs, shard_of_source()).select("doc_id", "size", "text_crc32", "old_shard")
    return with_new_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )
