"""File sources: archives unpacked in tasks, Avro feeds, the landing listing (files made up for the tests)."""

from __future__ import annotations

import io
import json
import tarfile
import zipfile

from tarmac.sources import files, landing, optin_text, snapshot_text
from tarmac.sources.tables import STD_FEED_COLUMNS, STD_FEED_SCHEMA


def test_tar_members_become_lines(spark, tmp_path):
    folder = tmp_path / "reference"
    folder.mkdir()
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, text in {"Campaign.txt": "campaign_id|^campaign_name\r\n1|^a^b\r\n", "Campaign.txt.aud": "1\n"}.items():
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    (folder / "ADSERVER_PRD_20260201000000_REFERENCE.tar.gz").write_bytes(buf.getvalue())
    lines = snapshot_text.explode_tar(files.binary_files(spark, str(folder), "*.tar.gz"))
    got = sorted((r.member_name, r.line_no, r.line_txt) for r in lines.collect())
    assert got == [("Campaign.txt", 1, "campaign_id|^campaign_name\r"), ("Campaign.txt", 2, "1|^a^b\r"),
                   ("Campaign.txt.aud", 1, "1")]
    parsed = snapshot_text.parse_member(lines, "Campaign", "campaign_id bigint, campaign_name string").collect()
    assert [(r.campaign_id, r.campaign_name) for r in parsed] == [(1, "a^b")]


def test_zip_members_become_lines_and_non_zip_gives_none(spark, tmp_path):
    folder = tmp_path / "optin"
    folder.mkdir()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("AB12_20240105.csv", "REGION_CODE,COUNTRY_CODE\nNAM,US\n")
    (folder / "optin_1_list_20240105_csv.zip").write_bytes(buf.getvalue())
    (folder / "broken_csv.zip").write_bytes(b"not a zip")
    lines = optin_text.explode_zip(files.binary_files(spark, str(folder), "*.zip"))
    got = sorted((r.bundle_name, r.line_no, r.line_txt) for r in lines.collect())
    assert got == [("optin_1_list_20240105_csv.zip", 1, "REGION_CODE,COUNTRY_CODE"),
                   ("optin_1_list_20240105_csv.zip", 2, "NAM,US"), ("optin_1_list_20240105_csv.zip", 3, "")]


def test_avro_feed_round_trip_and_required_nulls(spark, tmp_path):
    rows = [tuple([1] * 10), tuple([2, 2, 1, 2, None, 2, 2, 2, 2, 0])]
    df = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in STD_FEED_COLUMNS))
    path = str(tmp_path / "feed")
    df.write.format(files.AVRO_FORMATS[1]).save(path)
    schema = STD_FEED_SCHEMA.__class__(STD_FEED_SCHEMA.fields[:-1])
    back = files.read_avro_feed(spark, [path], schema)
    assert back.count() == 2 and back.filter("file_name like '%.avro'").count() == 2
    assert [(r.column_name, r.null_count) for r in files.required_nulls(back, STD_FEED_COLUMNS).collect()] == [
        ("site_id", 1)]


def test_landing_folder_listing(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "manifests").mkdir(parents=True)
    (root / "reports").mkdir()
    (root / "optin").mkdir()
    body = {"path": "/feeds/9100/standard_feed/2026020100/20260201010000", "files": [{"name": "part-0.avro"}]}
    (root / "manifests" / "standard_feed-9100-2026020100-20260201010000.json").write_text(json.dumps(body))
    (root / "reports" / "delivery_totals_9100_20260201.csv").write_text("day,imps,clicks\n2026-02-01,5,1\n")
    (root / "optin" / "optin_1_list_20260201_csv.zip.done").write_bytes(b"")
    listing = landing.list_landing_folder(spark, str(root))
    got = {r.object_name: (r.size_bytes, r.content is not None) for r in listing.collect()}
    assert got["optin/optin_1_list_20260201_csv.zip.done"] == (0, False)
    assert got["manifests/standard_feed-9100-2026020100-20260201010000.json"][1]
    files_listed = landing.expand_manifests(landing.manifests(listing, with_content=True)).collect()
    assert [r.file_path for r in files_listed] == ["feeds/9100/standard_feed/2026020100/20260201010000/part-0.avro"]
