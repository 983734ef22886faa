"""Feed and lookup files are loaded as they were delivered. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tarmac.plans import lookups
from tarmac.sources.feed_files import stage_feed_files
from tarmac.sources.files import AVRO_FORMATS
from tarmac.sources.tables import STD_FEED_COLUMNS

HEADER = ("carrier_cd,included_robotic_flag,send_data_start_dt,send_data_end_dt,mi_flag,request_extract_ind,"
          "response_extract_ind,load_ts\n")


def test_lookup_values_come_back_as_delivered(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/carrier_config").write_text(HEADER + '007,true,2026-01-01,,false,,true,2026-02-01 01:02:03.000004\n')
    (tmp_path / "in/codes").write_text('lookup_key,lookup_value\nNA,null\n1E5,""\n007,\n" a ,b","say ""x"""\nNA,null\n')
    for _ in range(2):
        lookups.load_lookup_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), "v", ("codes",))
    rows = [tuple(r) for r in lookups.loaded_lookups(spark, str(tmp_path / "out"), ("codes",)).collect()]
    stamp = dt.datetime(2026, 2, 1, 1, 2, 3, 4)
    assert rows[0] == ("carrier_config", "007", None, True, dt.date(2026, 1, 1), None, False, None, True, stamp)
    assert sorted(r[1:3] for r in rows[1:] if r[2] is not None) == [(" a ,b", 'say "x"'), ("1E5", ""), ("NA", "null"), ("NA", "null")]
    assert [r[1] for r in rows[1:] if r[2] is None] == ["007"]


def test_a_bad_lookup_file_changes_no_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/carrier_config").write_text(HEADER + "AA,maybe,2026-01-01,,false,,true,\n")
    (tmp_path / "in/codes").write_text("lookup_key,lookup_value\na,b\n")
    with pytest.raises(Exception):
        lookups.load_lookup_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), "v", ("codes",))
    assert lookups.loaded_lookups(spark, str(tmp_path / "out"), ("codes",)).count() == 0


def test_every_listed_feed_file_gets_a_receipt(spark, tmp_path):
    old, new = "feeds/9100/standard_feed/2026020905/20260209060000", "feeds/9100/standard_feed/2026020905/20260209070000"
    body = json.dumps({"path": f"/{new}", "files": [{"name": f"{n}.avro"} for n in ("a", "b", "gone")]})
    superseded = json.dumps({"path": f"/{old}", "files": [{"name": "a.avro"}]})
    objects = [("manifests/standard_feed-9100-2026020905-20260209070000.json", body),
               ("manifests/standard_feed-9100-2026020905-20260209060000.json", superseded),
               *((f"{folder}/{name}.avro", None) for folder, name in ((old, "a"), (new, "a"), (new, "b")))]
    landing = spark.createDataFrame([(name, 1, None, text) for name, text in objects],
                                    "object_name string, size_bytes bigint, updated_ts timestamp, content string")
    schema = ", ".join(f"{c} bigint" for c in STD_FEED_COLUMNS)
    rows = [tuple(range(10)), tuple(range(10)), (None, None, *range(8))]
    for path, data in ((f"{old}/a", rows * 3), (f"{new}/a", rows), (f"{new}/b", [])):
        spark.createDataFrame(data, schema).coalesce(1).write.format(AVRO_FORMATS[1]).save(f"{tmp_path}/store/{path}.avro")
    for _ in range(2):
        found = stage_feed_files(landing, dt.date(2026, 2, 9), f"{tmp_path}/store", f"{tmp_path}/staging").collect()
        assert sorted((r.file_path[len(new) + 1:], r.status, r.row_count, r.null_count) for r in found) == [
            ("a.avro", "loaded", 3, 2), ("b.avro", "loaded", 0, 0), ("gone.avro", "missing", 0, 0)]
        assert spark.read.parquet(f"{tmp_path}/staging/standard_feed").count() == 3
