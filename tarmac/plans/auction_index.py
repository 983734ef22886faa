"""An index from auctions to the files that hold their events and labels.

Labels may arrive any time before or after their events. To find the days that new
labels change, or all labels of a day, a load would have to search both feeds from their
first file on. The index holds one narrow row per auction, file and day, so that a load
reads only the files that it names. Files are added once; files of superseded deliveries
stay in the index and are left out when it is read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.names import KV_FEED, STANDARD_FEED, epoch_day
from tarmac.operators import dml, fact
from tarmac.session import cut_lineage
from tarmac.sources import landing
from tarmac.sources.tables import Tables

ENTRY_SCHEMA = "auction_id_64 bigint, file_name string, event_day date, batch string"
FILE_SCHEMA = "file_name string, batch string"


class AuctionIndex:
    """The index stored below ``root``."""

    def __init__(self, t: Tables, root: str):
        self.t, self.root = t, root

    def update(self) -> "AuctionIndex":
        """Add the data files that have landed since the last update.

        The list of files is written last: entries of an update that stopped before it
        don't count, and the next update reads those files again.
        """
        batch, name = uuid.uuid4().hex, F.col("file_name")
        landed = self.t.landing_files.select(F.col("object_name").alias("file_name")).where(name.startswith("feeds/")).distinct()
        new = cut_lineage(landed.join(self._files(), "file_name", "left_anti"))
        if new.isEmpty():
            return self
        for feed, rows in ((STANDARD_FEED, self.t.std_feed), (KV_FEED, self.t.kv_feed)):
            mine = new.where(name.contains(f"/{feed}/")).withColumnRenamed("file_name", "file_path")
            entries = fact.rows_of_files(rows, mine).select(
                "auction_id_64", "file_name", epoch_day(F.col("date_time")).alias("event_day"))
            if feed == KV_FEED:  # an auction has several labels in a file, but seldom two events
                entries = entries.distinct()
            dml.write_batch(entries, f"{self.root}/{feed}", batch)
        dml.write_batch(new, f"{self.root}/files", batch)
        return self

    def _files(self) -> DataFrame:
        return dml.read_or_empty(self.t.spark, f"{self.root}/files", FILE_SCHEMA)

    def _entries(self, feed: str, auctions: DataFrame) -> DataFrame:
        """Entries of some auctions in the current deliveries of a feed.

        A day's auctions take far more room in memory than in their files, so they are never broadcast.
        """
        rows = (dml.read_or_empty(self.t.spark, f"{self.root}/{feed}", ENTRY_SCHEMA)
                .join(self._files().select("batch").distinct(), "batch", "left_semi"))
        return (fact.current_feed_rows(rows, landing.manifests(self.t.landing_files), feed)
                .join(auctions.select("auction_id_64").hint("merge"), "auction_id_64", "left_semi"))

    def event_days(self, auctions: DataFrame, among: list[dt.date] | None = None) -> DataFrame:
        """``transaction_dt``: the days, or those ``among`` some days, on which the auctions have events."""
        entries = self._entries(STANDARD_FEED, auctions)
        if among is not None:
            entries = entries.where(F.col("event_day").isin(among))
        return entries.select(F.col("event_day").alias("transaction_dt")).distinct()

    def label_files(self, auctions: DataFrame) -> DataFrame:
        """All rows of the current label files that hold labels of the auctions."""
        files = cut_lineage(self._entries(KV_FEED, auctions).select(F.col("file_name").alias("file_path")).distinct())
        return fact.rows_of_files(self.t.kv_feed, files)

    def labels(self, auctions: DataFrame) -> DataFrame:
        """All current label rows of the auctions, read from the files that hold them."""
        return self.label_files(auctions).join(auctions.select("auction_id_64"), "auction_id_64", "left_semi")
