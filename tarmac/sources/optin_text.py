"""Opt-in rule files as numbered, split lines.

Bundles are zip archives of CSV members. Members arrive as physical lines
(``bundle_name, member_name, line_no, line_txt``); :func:`explode_zip` makes
the same shape from the archives themselves. Within a member, one trailing
carriage return per line is dropped and empty lines are skipped; the first
remaining line is the header and the rest are data rows numbered 1, 2, ...
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.numbering import dense_rank_within

MEMBER = ["bundle_name", "member_name"]
FIELD_NAMES = ["region_cd", "country_cd", "agency_cd", "vendor_type_cd", "vendor_cd", "action_cd"]


def non_empty_lines(lines: DataFrame) -> DataFrame:
    """Lines without their trailing carriage return, empty ones dropped, ranked from 1 per member."""
    cleaned = lines.withColumn("line_txt", F.regexp_replace("line_txt", r"\r\z", ""))
    return dense_rank_within(cleaned, MEMBER, "line_no", F.col("line_txt") != "", "rank")


def file_name(bundle="bundle_name", member="member_name"):
    """``<bundle>/<member>``, the name a member carries in ledgers and logs."""
    return F.concat_ws("/", F.col(bundle), F.col(member))


def numbered_rows(lines: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Data rows of every member: line id, text, field count and the first six fields, untrimmed."""
    ranked = non_empty_lines(lines) if ranked is None else ranked
    rows = ranked.filter(F.col("rank") > 1)
    parts = F.split(F.col("line_txt"), ",", -1)
    return rows.select(
        *MEMBER, file_name().alias("file_name"), (F.col("rank") - 1).alias("line_id"), "line_txt",
        F.size(parts).alias("field_count"),
        *[F.get(parts, i).alias(n) for i, n in enumerate(FIELD_NAMES)])


def member_headers(lines: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Per member: its header line (null when it has no non-empty line) and its data-row count."""
    members = lines.select(*MEMBER).distinct()
    ranked = non_empty_lines(lines) if ranked is None else ranked
    agg = ranked.groupBy(*MEMBER).agg(
        F.min_by("line_txt", "rank").alias("header"),
        (F.max("rank") - 1).alias("data_rows"))
    return members.join(agg, MEMBER, "left").select(
        *MEMBER, "header", F.coalesce("data_rows", F.lit(0)).alias("data_rows"))


def explode_zip(archives: DataFrame, lines_per_batch: int = 50_000) -> DataFrame:
    """Physical lines of every member of zip archives read with ``binaryFile``.

    ``archives`` has ``path`` and ``content``. A file that is not a zip gives no
    rows. Each archive is opened inside one task; archives are spread across
    tasks, and members are decoded while they are read and given out in batches
    of a fixed number of lines. What follows a member's last newline is a line
    too, so an empty member is one empty line.
    """
    import io
    import zipfile
    from itertools import islice

    import pyarrow as pa

    schema = T.StructType([T.StructField("bundle_name", T.StringType()),
                           T.StructField("member_name", T.StringType()),
                           T.StructField("line_no", T.LongType()),
                           T.StructField("line_txt", T.StringType())])

    def members(blob: bytes):
        if not zipfile.is_zipfile(io.BytesIO(blob)):
            return
        with zipfile.ZipFile(io.BytesIO(blob)) as archive:
            for info in archive.infolist():
                if info.is_dir():
                    continue
                name, number, line = info.filename.rsplit("/", 1)[-1], 0, "\n"
                for number, line in enumerate(io.TextIOWrapper(archive.open(info), "utf-8", "replace", "\n"), start=1):
                    yield name, number, line.removesuffix("\n")
                if line.endswith("\n"):
                    yield name, number + 1, ""

    def unpack(batches):
        for batch in batches:
            for path, blob in zip(batch.column("path").to_pylist(), batch.column("content")):
                name, lines = path.rsplit("/", 1)[-1], members(blob.as_py())
                while rows := list(islice(lines, lines_per_batch)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(rows)), *map(pa.array, zip(*rows))], names=schema.names)

    return archives.select("path", "content").mapInArrow(unpack, schema)
