"""Dimension snapshot archives as typed rows.

An archive holds ten ``.txt`` members (header line, fields split by the
two-character delimiter ``|^``) and a ``.txt.aud`` sidecar per member with
its data-row count. Members arrive as lines (``snapshot_name, member_name,
line_no, line_txt``); :func:`explode_tar` produces the same shape from the
archives themselves, in parallel across archives.

Parsing splits on ``|^`` itself, so a ``^`` inside a value stays in the value,
and drops one trailing carriage return per line (CRLF members).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.names import SNAPSHOT_NAME

# Columns of the ten snapshot members, as named by their header lines.
SNAPSHOT_FILES: dict[str, str] = {
    "Advertiser": "advertiser_cd string, advertiser_name string, status string",
    "AllCategories": ("category_cd string, category_name string, parent_cd string, "
                      "created_ts string, updated_ts string"),
    "Campaign": ("campaign_id bigint, campaign_name string, insertion_order_cd string, status string, "
                 "start_dt date, end_dt date"),
    "CampaignSite": "campaign_id bigint, site_cd string",
    "CampaignTargeting": ("campaign_cd string, targeting_type string, targeting_variable_cd string, "
                          "targeting_value string, targeting_operator string"),
    "Creative": "creative_id bigint, campaign_cd string, creative_name string, width bigint, height bigint",
    "CreativePosition": "creative_id bigint, site_cd string, page_cd string, position_cd string",
    "InsertionOrder": ("insertion_order_cd string, insertion_order_name string, "
                       "owning_advertiser_cd string, reseller_name string"),
    "SearchtermTargetingVars": "targeting_variable_cd string, variable_name string, data_type string",
    "Site": "site_cd string, site_name string, publisher_name string",
}
DELIMITER = r"\|\^"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _typed(value: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return value.try_cast("bigint")
    if dtype == "date":
        return F.when(value == "", F.lit(None).cast("date")).otherwise(
            F.to_date(F.try_to_timestamp(value, F.lit("yyyy-MM-dd"))))
    return value


def parse_member(lines: DataFrame, member: str, schema: str | None = None) -> DataFrame:
    """Typed data rows of one member (e.g. ``"Campaign"``) of every archive, with ``snapshot_name``.

    Line 1 is the header; the remaining lines are data rows. Missing fields
    are null; values are not trimmed.
    """
    fields = columns_of(schema or SNAPSHOT_FILES[member])
    parts = F.split(clean_line(F.col("line_txt")), DELIMITER, -1)
    rows = lines.filter((F.col("member_name") == f"{member}.txt") & (F.col("line_no") > 1))
    return rows.select("snapshot_name", *[
        _typed(F.get(parts, i), dtype).alias(name) for i, (name, dtype) in enumerate(fields)])


def columns_of(schema: str) -> list[tuple[str, str]]:
    """``"a bigint, b string"`` as ``[("a", "bigint"), ("b", "string")]``."""
    return [tuple(part.strip().split(" ", 1)) for part in schema.split(",")]


def snapshot_stamps(lines: DataFrame) -> DataFrame:
    """Archives named in ``lines`` with their stamp as a UTC timestamp and 14-digit integer."""
    name = F.col("snapshot_name")
    stamp = F.regexp_extract(name, SNAPSHOT_NAME, 2)
    return (lines.select("snapshot_name").distinct().filter(name.rlike(SNAPSHOT_NAME))
            .select("snapshot_name", F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")).alias("snapshot_ts"),
                    stamp.cast("bigint").alias("stamp")))


def used_snapshots(lines: DataFrame) -> DataFrame:
    """Archives applied to the dimensions: the greatest stamp per stamp date, numbered in stamp order.

    The archive list is tiny (one or two per day), so the un-partitioned
    window that numbers them is cheap.
    """
    stamps = snapshot_stamps(lines).filter(F.col("snapshot_ts").isNotNull())
    per_day = Window.partitionBy(F.to_date("snapshot_ts"))
    latest = stamps.withColumn("_max", F.max("stamp").over(per_day)) \
        .filter(F.col("stamp") == F.col("_max")).drop("_max")
    return latest.withColumn("snap_idx", F.row_number().over(Window.orderBy("stamp")))


def member_summaries(lines: DataFrame) -> DataFrame:
    """Per member: the number of newlines of its content and its first line.

    The content is the lines in order, each followed by a newline; counting
    per line (plus any newline inside a line) avoids reassembling the text.
    """
    return lines.groupBy("snapshot_name", "member_name").agg(
        F.sum(F.lit(1) + F.regexp_count(F.col("line_txt"), F.lit("\n"))).alias("newlines"),
        F.min_by(F.col("line_txt"), F.col("line_no")).alias("first_line"))


def explode_tar(archives: DataFrame, lines_per_batch: int = 50_000) -> DataFrame:
    """Lines of every regular member of ``.tar.gz`` archives read with ``binaryFile``.

    ``archives`` has ``path`` and ``content`` (the ``binaryFile`` columns). Each
    archive is unpacked inside one task (archives are not splittable), so the
    work spreads across archives; members are decoded as UTF-8 while they are
    read and given out in batches of a fixed number of lines.
    """
    import io
    import tarfile
    from itertools import islice

    import pyarrow as pa

    schema = T.StructType([T.StructField("snapshot_name", T.StringType()),
                           T.StructField("member_name", T.StringType()),
                           T.StructField("line_no", T.LongType()),
                           T.StructField("line_txt", T.StringType())])

    def members(blob: bytes):
        with tarfile.open(fileobj=io.BytesIO(blob), mode="r:gz") as tar:
            for member in tar:
                if member.isfile():
                    text = io.TextIOWrapper(tar.extractfile(member), "utf-8", newline="\n")
                    for number, line in enumerate(text, start=1):
                        yield member.name.rsplit("/", 1)[-1], number, line.removesuffix("\n")

    def unpack(batches):
        for batch in batches:
            for path, blob in zip(batch.column("path").to_pylist(), batch.column("content")):
                name, lines = path.rsplit("/", 1)[-1], members(blob.as_py())
                while rows := list(islice(lines, lines_per_batch)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(rows)), *map(pa.array, zip(*rows))], names=schema.names)

    return archives.select("path", "content").mapInArrow(unpack, schema)
