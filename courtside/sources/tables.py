"""Reading the stored input tables.

Each input table is one Parquet dataset under a folder (``<folder>/<name>.parquet``).
Reads are lazy: column pruning and filters reach the scan through Catalyst.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "box_lines", "salary_files", "line_snapshots", "minutes_feeds", "vendor_sheets",
    "rosters", "player_clusters", "name_aliases", "position_aliases", "raw_pages",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """The input tables of one archive folder, each read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def box_lines(self) -> DataFrame:
        return self.table("box_lines")

    @cached_property
    def salary_files(self) -> DataFrame:
        return self.table("salary_files")

    @cached_property
    def line_snapshots(self) -> DataFrame:
        return self.table("line_snapshots")

    @cached_property
    def minutes_feeds(self) -> DataFrame:
        return self.table("minutes_feeds")

    @cached_property
    def vendor_sheets(self) -> DataFrame:
        return self.table("vendor_sheets")

    @cached_property
    def rosters(self) -> DataFrame:
        return self.table("rosters")

    @cached_property
    def player_clusters(self) -> DataFrame:
        return self.table("player_clusters")

    @cached_property
    def name_aliases(self) -> DataFrame:
        return self.table("name_aliases")

    @cached_property
    def position_aliases(self) -> DataFrame:
        return self.table("position_aliases")

    @cached_property
    def raw_pages(self) -> DataFrame:
        return self.table("raw_pages")
