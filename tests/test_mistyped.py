"""Unregistered ids and what they may mean, on ids made up for the test."""

from __future__ import annotations

from oeelens.operators.mistyped import mistyped_ids, with_corrected_ids

REGISTERED = ["T100", "T101", "T205", " t205", "X", "AB-9", None]
LOADED = ["T100", "t100 ", "T1O0", "T10", "T250", "ZZZ", "", "AB9", "AB-99", "BA-9", "AB_8", None, "t205", "t205"]


def test_edits_and_ambiguity(spark):
    fact = spark.createDataFrame([(i, n) for n, i in enumerate(LOADED)], "tester_id string, n int")
    registry = spark.createDataFrame([(i,) for i in REGISTERED], "tester_id string")
    matches = mistyped_ids(fact, registry, "tester_id", "tester_id")
    assert {r["id"]: tuple(r)[1:] for r in matches.collect()} == {
        "t100 ": (1, 0, 1, "T100"),
        "T1O0": (1, 1, 1, "T100"),
        "T10": (1, 1, 2, None),
        "T250": (1, 1, 1, " t205"),
        "ZZZ": (1, None, 0, None),
        "": (1, 1, 1, "X"),
        "AB9": (1, 1, 1, "AB-9"),
        "AB-99": (1, 1, 1, "AB-9"),
        "BA-9": (1, 1, 1, "AB-9"),
        "AB_8": (1, None, 0, None),
        None: (1, None, 0, None),
        "t205": (2, 0, 1, " t205"),
    }
    corrected = with_corrected_ids(fact, matches, "tester_id").orderBy("n").collect()
    assert [r.original_tester_id for r in corrected] == LOADED
    changed = {"t100 ": "T100", "t205": " t205"}
    assert [r.tester_id for r in corrected] == [changed.get(i, i) for i in LOADED]
