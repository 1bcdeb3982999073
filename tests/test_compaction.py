"""Compacting a monitor's updates: at any moment the current rows are those of the latest batch."""

from __future__ import annotations

import os

from oeelens.streaming.compaction import compact_updates, current_updates

KEYS = ("tester_id",)


def write(spark, root, batch, rows):
    spark.createDataFrame(rows, "tester_id string, oee double").write.parquet(f"{root}/updates/batch_id={batch}")


def current(spark, root):
    return {r["tester_id"]: (r["oee"], r["batch_id"], r["updates"]) for r in current_updates(spark, root, KEYS).collect()}


def test_compaction_keeps_later_and_arriving_updates(spark, out_dir):
    assert current_updates(spark, out_dir, KEYS) is None
    compact_updates(spark, out_dir, KEYS)
    write(spark, out_dir, 0, [("T1", 0.5), ("T2", None), (None, 0.1)])
    compact_updates(spark, out_dir, KEYS)  # the only batch may still be in the making
    assert not os.path.exists(f"{out_dir}/compacted")
    write(spark, out_dir, 1, [("T1", 0.6)])
    write(spark, out_dir, 2, [("T2", 0.9)])
    wanted = {"T1": (0.6, 1, 2), "T2": (0.9, 2, 2), None: (0.1, 0, 1)}
    assert current(spark, out_dir) == wanted
    compact_updates(spark, out_dir, KEYS)
    assert os.listdir(f"{out_dir}/compacted") == ["through=1"]
    assert current(spark, out_dir) == wanted
    write(spark, out_dir, 3, [("T1", None)])
    wanted["T1"] = (None, 3, 3)
    assert current(spark, out_dir) == wanted
    for _ in range(2):
        compact_updates(spark, out_dir, KEYS, running=False)
        assert current(spark, out_dir) == wanted


def test_a_stopped_compaction_changes_nothing(spark, out_dir):
    write(spark, out_dir, 0, [("T1", 0.5)])
    write(spark, out_dir, 1, [("T1", 0.7)])
    # What a compaction leaves that ended before its write was complete.
    spark.createDataFrame([("T1", 0.0, 1, 1)], "tester_id string, oee double, batch_id int, updates long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{out_dir}/compacted/through=1")
    assert current(spark, out_dir) == {"T1": (0.7, 1, 2)}
    compact_updates(spark, out_dir, KEYS, running=False)
    assert current(spark, out_dir) == {"T1": (0.7, 1, 2)}
