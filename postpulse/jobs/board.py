"""Storage for the reports loaded by the dashboard."""

from pyspark.sql import DataFrame

from postpulse.operators.report import report_json
from postpulse.sources.folders import Folder
from postpulse.sources.logs import VersionedFolders


class ReportStore:
    """Versioned report store. Each version contains the report metrics as Parquet and as one JSON document."""

    def __init__(self, folder: Folder):
        self._versions = VersionedFolders(folder)

    def publish(self, report_df: DataFrame) -> DataFrame:
        """Write the report (a single nested row) as the latest version, and return it read back from storage."""
        reader = report_df.sparkSession.read.schema(report_df.schema)

        def write_version(staging_dir: Folder) -> None:
            report_df.write.parquet((staging_dir / "figures").path)
            report_json(reader.parquet((staging_dir / "figures").path)).write.text(
                (staging_dir / "document").path
            )

        return reader.parquet((self._versions.add(write_version) / "figures").path)

    def document(self) -> str | None:
        """Return the latest report as JSON, or None if no report has been published."""
        latest = self._versions.newest()
        return (
            latest.spark.read.text((latest / "document").path).first().value
            if latest
            else None
        )
