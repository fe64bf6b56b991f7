"""Ingestion jobs that load a text extract or Parquet parts into a snapshot and a rejects table."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.csv_files import read_csv_records
from tillwise.sources.extract import parse_records, read_extract, rejected_records
from tillwise.sources.parts import Parts
from tillwise.sources.snapshot import Loaded, Reader, Snapshot, part_records
from tillwise.sources.tables import read_lines
from tillwise.storage import (
    is_write_complete,
    with_scratch_cleanup,
    materialize_parquet,
)


@with_scratch_cleanup
def load_extract(
    spark: SparkSession, source: str, location: str, refresh: bool = False
) -> Loaded:
    """Load the snapshot at ``location``, rebuilding it from ``source`` if needed."""
    return Snapshot(spark, location).load_or_rebuild(
        source, _read_parsed_extract, refresh
    )


def rebuild_snapshot(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Overwrite the snapshot with the extract's valid records."""
    return load_extract(spark, source, location, refresh=True).lines


@with_scratch_cleanup
def quarantine_rejects(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Overwrite the ``location/rejects`` table with the records that cannot be loaded."""
    return materialize_parquet(
        rejected_records(read_extract(spark, source)), f"{location}/rejects"
    )


def run_ingestion(
    spark: SparkSession, source: str, output: str, *, refresh: bool = False
) -> DataFrame:
    """Load a text extract into ``output/snapshot``, the input for downstream jobs."""
    return load_snapshot_lines(spark, source, output, refresh, _read_parsed_extract)


def load_csv_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Rebuild the snapshot from CSV files, always treating each file's first record as a header."""
    return load_snapshot_lines(
        spark, folder, output, refresh=True, read=_read_parsed_csv
    )


@with_scratch_cleanup
def load_snapshot_lines(
    spark: SparkSession,
    source: str,
    output: str,
    refresh: bool = False,
    read: Reader = part_records,
) -> DataFrame:
    """Load or build ``output/snapshot`` and return its lines. Rejects go to ``output/rejects``."""
    snapshot = Snapshot(spark, f"{output}/snapshot")
    lines_df, rebuilt = snapshot.load_or_rebuild(source, read, refresh)
    if rebuilt or not is_write_complete(spark, f"{output}/rejects"):
        materialize_parquet(snapshot.rejects(), f"{output}/rejects")
    return lines_df


def load_current_lines(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Load the current lines at ``lines_path``, copying them only if the parts need conversion."""
    path = Snapshot(spark, lines_path).lines_path or lines_path
    parts = Parts.at(spark, path)
    if parts.are_standard:
        return read_lines(spark, path)
    return load_snapshot_lines(
        spark, path, output, refresh=True, read=lambda *_: parts.records()
    )


def _read_parsed_extract(spark: SparkSession, source: str) -> DataFrame:
    return parse_records(read_extract(spark, source))


def _read_parsed_csv(spark: SparkSession, folder: str) -> DataFrame:
    return parse_records(read_csv_records(spark, folder))
