"""CSV ingest with lineage: round trip, redelivery, rejection, restarts and streaming.

All file contents below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.clean import clean_manual
from ledgerline.operators.versions import current_rows, latest_loads
from ledgerline.sources import ingest
from ledgerline.streaming.ingest_stream import ingest_available

MANUAL_HEADER = "date,marketing_source,operator,raw_earnings,visits,signups\n"
DEALS = "marketing_source,deal,comments\nDefault,D,total commision= raw_earnings\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def _delivery(root):
    _write(f"{root}/manual/2024-03-26_a.csv", MANUAL_HEADER
           + '2024-03-26,S1,"Op, Inc.",5,1,0\n'
           + ',S2,NULL,"",1,\n'
           + '2024-03-26,"S""3","multi\nline",7,1,0\n')
    _write(f"{root}/manual/2024-03-27_a.csv", MANUAL_HEADER + "2024-03-27,S1,Op,9,1,0\n")
    _write(f"{root}/manual/.hidden.csv", MANUAL_HEADER + "2024-03-27,S1,Op,1,1,0\n")
    _write(f"{root}/manual/broken.csv", MANUAL_HEADER + "2024-03-27,S1,Op,9,1\n")
    _write(f"{root}/deals.csv", DEALS)


def test_round_trip_and_rejection(spark, tmp_path):
    root, wh = str(tmp_path / "in"), str(tmp_path / "wh")
    _delivery(root)
    result = ingest.ingest_folder(spark, root, wh, now=dt.datetime(2024, 3, 28))
    loaded = {(r["dataset"], r["file_name"]): r["rows"] for r in result.loaded.collect()}
    assert loaded == {("manual", "2024-03-26_a.csv"): 3, ("manual", "2024-03-27_a.csv"): 1,
                      ("deals", "deals.csv"): 1}
    assert [tuple(r) for r in result.rejected.collect()] == [("manual", "broken.csv")]
    tables = ingest.read_warehouse(spark, wh)
    raw = {(r["marketing_source"], r["raw_earnings"]): r for r in tables.table("manual").collect()}
    raw = {key[0]: row for key, row in raw.items() if key != ("S1", "9")}
    assert raw["S1"]["operator"] == "Op, Inc."
    assert raw["S2"]["date"] is None and raw["S2"]["operator"] == "NULL"
    assert raw["S2"]["raw_earnings"] == "" and raw["S2"]["signups"] is None
    assert raw['S"3']["operator"] == "multi\nline"
    ids = [r["id"] for r in tables.log.orderBy("id").collect()]
    assert ids == sorted(set(ids)) and len(ids) == 3
    # Nothing new: a second run loads nothing.
    again = ingest.ingest_folder(spark, root, wh)
    assert again.loaded.count() == 0


def test_redelivery_header_only_and_restart(spark, tmp_path):
    root, wh = str(tmp_path / "in"), str(tmp_path / "wh")
    _delivery(root)
    ingest.ingest_folder(spark, root, wh)
    # A stopped attempt left an unlogged partition with a high id.
    orphan = spark.createDataFrame([("2024-03-27", "X", "Op", "1", "1", "1", 40)],
                                   "date string, marketing_source string, operator string, "
                                   "raw_earnings string, visits string, signups string, file_id bigint")
    ingest.write_loads(spark, wh, "manual", orphan)
    time.sleep(1.1)
    _write(f"{root}/manual/2024-03-27_a.csv", MANUAL_HEADER)   # correction without rows
    result = ingest.ingest_folder(spark, root, wh)
    assert [tuple(r) for r in result.loaded.collect()] == [("manual", "2024-03-27_a.csv", 0)]
    tables = ingest.read_warehouse(spark, wh)
    newest = tables.log.agg(F.max("id")).first()[0]
    assert newest > 40                                          # ids never reuse an orphan's id
    current = current_rows(tables, "manual").collect()
    assert {r["marketing_source"] for r in current} == {"S1", "S2", 'S"3'}   # 03-27 rows vanished, orphan hidden
    # The quoted empty measure of S2 is malformed: cleaning the current rows refuses it.
    with pytest.raises(Exception, match="malformed"):
        clean_manual(tables).collect()
    files = {(r["dataset"], r["file_name"]): r["rows"] for r in ingest.current_files(spark, wh).collect()}
    assert files[("manual", "2024-03-27_a.csv")] == 0


def test_stream_runs_equal_batch(spark, tmp_path):
    root, wh, cp = str(tmp_path / "in"), str(tmp_path / "wh"), str(tmp_path / "cp")
    _write(f"{root}/manual/d001/2024-03-26_a.csv", MANUAL_HEADER + "2024-03-26,S1,Op,5,1,0\n")
    _write(f"{root}/deals/d001/deals.csv", DEALS)
    ingest_available(spark, root, wh, cp)
    _write(f"{root}/manual/d002/2024-03-26_a.csv", MANUAL_HEADER)      # header-only correction
    ingest_available(spark, root, wh, cp)
    ingest_available(spark, root, wh, cp)                              # nothing new
    files = {(r["dataset"], r["file_name"]): r["rows"] for r in ingest.current_files(spark, wh).collect()}
    assert files == {("manual", "2024-03-26_a.csv"): 0, ("deals", "deals.csv"): 1}
    assert ingest.read_ingest_log(spark, wh).count() == 3


def test_broken_layouts_are_refused_once(spark, tmp_path):
    # Made-up broken files: an open quote in the last field, empty lines, and a name that Spark passes over.
    root, wh = str(tmp_path / "in"), str(tmp_path / "wh")
    line = "2024-03-26,S1,Op,5,1,0\n"
    _write(f"{root}/manual/open.csv", MANUAL_HEADER + line + '2024-03-26,S1,Op,5,1,"7\n')
    _write(f"{root}/manual/gap.csv", MANUAL_HEADER + line + "\n" + line)
    _write(f"{root}/manual/_x.csv", MANUAL_HEADER + line)
    _write(f"{root}/manual/good.csv", MANUAL_HEADER + '2024-03-26,S1,"two\n\nlines",5,1,0\n')
    for _ in range(2):
        result = ingest.ingest_folder(spark, root, wh)
        assert sorted(r["file_name"] for r in result.rejected.collect()) == ["_x.csv", "gap.csv", "open.csv"]
    assert spark.read.parquet(f"{wh}/{ingest.REJECTED_TABLE}").count() == 3
    assert [r["file_name"] for r in ingest.read_ingest_log(spark, wh).collect()] == ["good.csv"]


def test_restored_file_is_current_again(spark, tmp_path):
    root, wh = str(tmp_path / "in"), str(tmp_path / "wh")
    path = f"{root}/manual/2024-03-26_a.csv"
    for source, time_ in (("S1", 1_000), ("S22", 2_000), ("S1", 1_000)):
        _write(path, MANUAL_HEADER + f"2024-03-26,{source},Op,5,1,0\n")
        os.utime(path, (time_, time_))
        assert ingest.ingest_folder(spark, root, wh).loaded.count() == 1
    assert [r["marketing_source"] for r in current_rows(ingest.read_warehouse(spark, wh), "manual").collect()] == ["S1"]


def test_stream_takes_the_later_named_delivery(spark, tmp_path):
    root, wh, cp = str(tmp_path / "in"), str(tmp_path / "wh"), str(tmp_path / "cp")
    for delivery, source, time_ in (("d001", "S1", 2_000), ("d002", "S2", 1_000), ("d003", "S3", 1_000)):
        path = f"{root}/manual/{delivery}/2024-03-26_a.csv"
        _write(path, MANUAL_HEADER + f"2024-03-26,{source},Op,5,1,0\n")
        os.utime(path, (time_, time_))
        if delivery != "d001":   # the last correction equals its predecessor in size and time
            ingest_available(spark, root, wh, cp)
            assert [r["marketing_source"] for r in current_rows(ingest.read_warehouse(spark, wh), "manual").collect()] == [source]


def test_broken_files_match_the_rule_applied_to_whole_texts(spark, tmp_path):
    # Delivery texts made up for the test, many of them deliberately corrupted.
    pieces = ["a,b\n", "\n", "\r\n", '"', '"x\n\ny"', '""', "c"]
    texts = ["".join(chosen) for n in (1, 2, 3) for chosen in itertools.product(pieces, repeat=n)]
    for i, text in enumerate(texts):
        (tmp_path / f"f {i}.csv").write_bytes(text.encode())
    expected = {i for i, text in enumerate(texts)
                if text.count('"') % 2 or re.search(r"\A\r?\n|\n\r?\n", re.sub(r'"[^"]*"', "q", text))}
    found = ingest.broken_files(spark, [str(tmp_path)])
    assert found == {f"{tmp_path}/f%20{i}.csv" for i in expected}


def test_a_row_is_matched_to_its_load_without_taking_its_path_apart(spark, tmp_path):
    (tmp_path / "clicks").mkdir()
    (tmp_path / "clicks" / "2024-01-01 a.csv").write_text("date,brand,clicks\n2024-01-01,x,1\n")
    pending = ingest.discover_files(spark, str(tmp_path)).collect()
    rows = ingest.stage_files(spark, pending, 7, dt.datetime(2024, 1, 2))[0]["clicks"]
    assert [tuple(r) for r in rows.collect()] == [("2024-01-01", "x", "1", 7)]
    assert "regexp_extract" not in rows._jdf.queryExecution().optimizedPlan().toString()
