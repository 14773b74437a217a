"""A dataset directory with one ``<name>.parquet`` file or directory per collector table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas

# The archive_ticks schema is inferred from the archive files.
TABLE_SCHEMAS = {
    "markets": schemas.MARKETS_SCHEMA,
    "local_ticks": schemas.TICKS_SCHEMA,
    "remote_ticks": schemas.TICKS_SCHEMA,
    "archive_ticks": None,
    "archive_files": schemas.ARCHIVE_FILES_SCHEMA,
    "feed_frames": schemas.FRAMES_SCHEMA,
    "stored_bars": schemas.BARS,
    "bar_history_lines": schemas.HISTORY_LINES_SCHEMA,
    "sync_requests": schemas.SYNC_REQUESTS_SCHEMA,
    "time_ranges": schemas.TIME_RANGES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def __getitem__(self, table_name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table_name]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table_name))
