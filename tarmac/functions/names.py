"""Column expressions that parse the names of landed objects.

Names carry the metadata of every delivery (feed, member, data hour, delivery
stamp), so these parsers run as built-in expressions on the executors; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_FEED = "standard_feed"
KV_FEED = "auction_kv_labels_feed"
FEEDS = (STANDARD_FEED, KV_FEED)

# manifests/<feed>-<member>-<yyyyMMddHH>-<yyyyMMddHHmmss>.json
MANIFEST_NAME = (r"^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-"
                 r"([0-9]{10})-([0-9]{14})\.json$")
# reference/ADSERVER_<env>_<yyyyMMddHHmmss>_REFERENCE.tar.gz (base name part)
SNAPSHOT_NAME = r"^ADSERVER_([^_/]+)_([0-9]{14})_REFERENCE\.tar\.gz$"
# reports/delivery_totals_<member>_<yyyyMMdd>.csv
REPORT_NAME = r"^reports/delivery_totals_([0-9]+)_([0-9]{8})\.csv$"


def strict_timestamp(text: Column, pattern: str) -> Column:
    """Parse digits such as ``yyyyMMddHH`` into a timestamp; null if not a calendar time."""
    return F.try_to_timestamp(text, F.lit(pattern))


def strict_date(text: Column, pattern: str = "yyyyMMdd") -> Column:
    """Parse a date of a fixed digit pattern; null when malformed or not a real day."""
    return F.to_date(F.try_to_timestamp(text, F.lit(pattern)))


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def epoch_day(seconds: Column) -> Column:
    """UTC calendar day of whole epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def manifest_parts(name: Column) -> dict[str, Column]:
    """Feed, member, data day, hour and stamp of a manifest name (nulls if it does not parse)."""
    ok = name.rlike(MANIFEST_NAME)
    hour_ts = strict_timestamp(F.regexp_extract(name, MANIFEST_NAME, 3), "yyyyMMddHH")
    stamp_ts = strict_timestamp(F.regexp_extract(name, MANIFEST_NAME, 4), "yyyyMMddHHmmss")
    valid = ok & hour_ts.isNotNull() & stamp_ts.isNotNull()
    return {
        "feed": F.when(valid, F.regexp_extract(name, MANIFEST_NAME, 1)),
        "member_id": F.when(valid, F.regexp_extract(name, MANIFEST_NAME, 2).try_cast("bigint")),
        "transaction_dt": F.when(valid, F.to_date(hour_ts)),
        "transaction_hour": F.when(valid, F.hour(hour_ts)),
        "stamp_ts": F.when(valid, stamp_ts),
        "member_txt": F.when(valid, F.regexp_extract(name, MANIFEST_NAME, 2)),
        "hour_txt": F.when(valid, F.regexp_extract(name, MANIFEST_NAME, 3)),
        "stamp_txt": F.when(valid, F.regexp_extract(name, MANIFEST_NAME, 4)),
        "parsed": valid,
    }


def data_file_parts(file_name: Column) -> dict[str, Column]:
    """Member, feed, hour and stamp of ``feeds/<member>/<feed>/<yyyyMMddHH>/<stamp>/<file>``."""
    parts = F.split(file_name, "/")
    return {
        "file_member": F.get(parts, 1),
        "file_feed": F.get(parts, 2),
        "file_hour": F.get(parts, 3),
        "file_stamp": F.get(parts, 4),
    }
