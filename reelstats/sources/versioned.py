"""A Parquet table kept as numbered versions under one folder.

Every write goes to a new folder ``v=<n>``; after the data is written, a small
commit marker ``committed/v=<n>`` is written. Readers take the highest version
with a marker, so they never see a half-written table, and nothing is ever
overwritten in place: a job that dies before its marker lands leaves the
previous version current, and rerunning it writes the same version again.

Versions are written in order without gaps (0, 1, 2, ...), so the latest one is
found by probing markers: a doubling search then a binary search, about
``2 * log2(n)`` existence checks on the driver. Old versions stay where they are;
nothing is deleted. One writer per table at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/committed/v={version}"

    def is_committed(self, version: int) -> bool:
        """True when ``version`` was written completely."""
        try:
            self.spark.read.parquet(self._marker(version))
        except AnalysisException:
            return False
        return True

    def latest_version(self) -> int | None:
        """The highest committed version, or None before the first write."""
        if not self.is_committed(0):
            return None
        low, high = 0, 1
        while self.is_committed(high):
            low, high = high, high * 2
        while high - low > 1:
            middle = (low + high) // 2
            if self.is_committed(middle):
                low = middle
            else:
                high = middle
        return low

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: latest), or None when nothing was written yet."""
        if version is None:
            version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def write(self, df: DataFrame, version: int, note: str | None = None) -> DataFrame:
        """Write ``df`` as ``version``, then mark it committed with ``note``; returns the written table.

        The note commits together with the version, e.g. the id of the batch that
        produced it.
        """
        path = self.version_path(version)
        df.write.mode("overwrite").parquet(path)
        marker = self.spark.createDataFrame([(int(version), note)], "version long, note string")
        marker.coalesce(1).write.mode("overwrite").parquet(self._marker(version))
        return self.spark.read.parquet(path)

    def notes(self) -> DataFrame | None:
        """``(version, note)`` of every committed version, or None before the first write."""
        try:
            return self.spark.read.parquet(f"{self.root}/committed").select("version", "note")
        except AnalysisException:
            return None
