"""Folders of CSV files with different headers: columns by name, failures by file."""

from __future__ import annotations

import os
from datetime import date

from oeelens.plans.csv_folder import load_csv_folder
from oeelens.sources.csv_files import read_floor_csv, read_headed_csv

# Files made up for the test.
FILES = {
    "a/day1.csv": "date,tester_id,device,avg_test_time_sec,units_tested,units_out,planned_prod_min,unplanned_downtime_min\n"
    '2026-01-01,007, D1 , 2.5,20,7,"1000",0\n\n2026-01-01,007, D1 , 2.5,20,7,"1000",0\n',
    "a/day2.csv": "units_out,units_tested,note,tester_id,date,device\n7,20,\"a, \"\"b\"\"\",T2,2026-01-02,D1\n8,x,,T3\n",
    "b/broken.csv": "date,tester_id\n2026-01-03,T4\n2026-01-03,T5,\n",
    "b/no_lines.csv": "date,tester_id\n",
}


def write_files(root, names=FILES):
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as f:
            f.write(FILES[name])


def test_each_file_is_read_by_its_own_header_and_fails_alone(spark, tmp_path):
    write_files(tmp_path / "in")
    loaded = load_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = [(r["file"].rsplit("/", 1)[1], *r[1:]) for r in loaded.rows.collect()]
    day1 = ("day1.csv", date(2026, 1, 1), "007", "D1", 2.5, 20, 7, 1000.0, 0.0, [])
    day2 = ("day2.csv", date(2026, 1, 2), "T2", "D1", None, 20, 7, None, None, [])
    short = ("day2.csv", None, "T3", None, None, None, 8, None, None, ["units_tested"])
    assert sorted(rows, key=str) == sorted([day1, day1, day2, short], key=str)
    status = {r["file"].rsplit("/", 1)[1]: (r["data_lines"], r["status"], r["reason"]) for r in loaded.files.collect()}
    assert status == {
        "day1.csv": (2, "PASS", None),
        "day2.csv": (2, "PASS", None),
        "broken.csv": (2, "FAIL", "Load failed"),
        "no_lines.csv": (0, "PASS", None),
    }


def test_a_dataset_of_files_with_swapped_columns(spark, tmp_path):
    write_files(tmp_path, ["a/day1.csv", "a/day2.csv"])
    fact = read_floor_csv(spark, str(tmp_path))
    assert {(r["tester_id"], r["units_tested"], r["units_out"]) for r in fact.collect()} == {("007", 20, 7), ("T2", 20, 7), ("T3", None, 8)}
    write_files(tmp_path, ["b/broken.csv"])
    assert read_headed_csv(spark, str(tmp_path)) is None
