"""Track which files of a table have not been processed yet, for incremental ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.sources.tables import list_file_statuses
from homesift.sources.versioned import VersionedTable


class FileTracker:
    """Compares a table's current files with the processed files recorded at ``manifest_path``.

    A file is pending if it is new or its size or modification time has changed. A table that is not
    a plain file scan is always pending in full.
    """

    def __init__(self, df: DataFrame, manifest_path: str):
        self._table = df
        self._ledger = VersionedTable(df.sparkSession, manifest_path)
        statuses_df = list_file_statuses(df)
        # Safe to collect: one small row per file, as many as Spark itself holds to plan a scan.
        self._present = None if statuses_df is None else statuses_df.toArrow()
        manifest_rows = self._ledger.read().collect() if self._ledger.head else []
        processed_files = {row.path: row.asDict() for row in manifest_rows}
        current_files = [] if statuses_df is None else self._present.to_pylist()
        self._pending = [
            file for file in current_files if processed_files.get(file["path"]) != file
        ]
        self.rewritten = [
            file["path"] for file in self._pending if file["path"] in processed_files
        ]

    def pending(self) -> DataFrame | None:
        """Return the rows of the pending files, or None if no files are pending.

        The filter is on modification time, so rows from already processed files may be included.
        """
        if self._present is None or not self._ledger.head:
            return self._table
        mtimes = {file["modified"] for file in self._pending}
        return (
            self._table.filter(
                F.unix_millis("_metadata.file_modification_time").isin(mtimes)
            )
            if mtimes
            else None
        )

    def record(self) -> None:
        """Mark the pending files as processed."""
        if self._present is not None and (self._pending or not self._ledger.head):
            self._ledger.replace(
                self._table.sparkSession.createDataFrame(self._present).coalesce(1)
            )
