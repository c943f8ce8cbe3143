"""The Parquet tables a session folder holds, read with column pruning in mind.

Every job reads its inputs through :class:`Tables`; nothing is loaded
eagerly, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voxelmill.session import checkpoint_root
from voxelmill.sources.plane_index import plane_index


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def frame_pages(self) -> DataFrame:
        """One row per (file, page, channel) plane as read from a recording."""
        return self.read("frame_pages")

    @property
    def plane_index(self) -> DataFrame:
        """Place, extent and validity of every plane, without pixels; built when the frames are first met."""
        return plane_index(self.spark, f"{self.root.rstrip('/')}/frame_pages.parquet", checkpoint_root(self.spark))

    @property
    def scope_files(self) -> DataFrame:
        """One row per file found under the input folders."""
        return self.read("scope_files")

    @property
    def session_manifests(self) -> DataFrame:
        """One row per text line of a session's metadata.txt."""
        return self.read("session_manifests")

    @property
    def run_requests(self) -> DataFrame:
        """One row per submitted processing request."""
        return self.read("run_requests")

    @property
    def stored_backgrounds(self) -> DataFrame:
        """Backgrounds saved by earlier runs or calibrations."""
        return self.read("stored_backgrounds")

    @property
    def volume_writes(self) -> DataFrame:
        """Log of output files written by earlier runs."""
        return self.read("volume_writes")

    @property
    def page_arrivals(self) -> DataFrame:
        """One row per logged arrival of a page at the correcting stream."""
        return self.read("page_arrivals")

    @property
    def volume_emissions(self) -> DataFrame:
        """One row per logged emission of a corrected volume."""
        return self.read("volume_emissions")
