"""Streaming state from merged change logs, and the retention grid kept from it."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from cohortlens.streaming.change_log import ChangeLog, latest_rows, summed_rows

SCHEMA = "key string, value long"


def test_state_after_every_batch_equals_applying_the_changes_in_order(spark, tmp_path):
    draw = random.Random(3)
    batches = [{draw.choice(["a", "b", "c", None, ""]): draw.randint(-5, 5) for _ in range(3)} for _ in range(8)] + [{}]
    batches[2]["a"] = None
    latest = ChangeLog(spark, str(tmp_path / "latest"), latest_rows("key"), 2)
    expected, states = {}, []
    assert latest.state() is None
    for number, changes in enumerate(batches):
        latest.add(spark.createDataFrame(list(changes.items()), SCHEMA).coalesce(1), number)
        expected = expected | changes
        states.append(expected)
    assert [dict(latest.state(k).collect()) for k in range(len(batches))] == states
    assert len(latest._pieces(0, None)) == 2 and len(latest._pieces(0, 6)) == 3


def test_a_stop_while_pieces_are_merged_loses_nothing(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), summed_rows("key"), 2)
    rows = [spark.createDataFrame([("a", 1), ("b", k)], SCHEMA).coalesce(1) for k in range(4)]
    for k in range(3):
        log.add(rows[k], k)
    # The last batch is written, but the merges that it starts leave folders without a success mark.
    log._write(rows[3].withColumn("batch", F.lit(3).cast("long")), 3, 3)
    for name in ("2-3", "0-3"):
        os.makedirs(tmp_path / name / "_temporary")
    total = {"a": 4, "b": 6}
    assert dict(log.state().collect()) == total
    for _ in range(2):  # the batch is repeated, also after it was complete
        log.add(rows[3], 3)
        assert dict(log.state().collect()) == total and log._pieces(0, None) == [f"{tmp_path}/0-3"]
