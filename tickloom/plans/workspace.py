"""Scratch workspace for the output tables of a single plan run."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import new_work_folder
from tickloom.sources.dataset import Dataset
from tickloom.sources.feed import replay_frames
from tickloom.sources.stores import BarTable, ParquetTicks, TickTable

# The reference market that the plans quote cross rates against.
LEAD_MARKET = "VORQA_USD"


class Workspace:
    """A new directory in shared storage whose tables can be seeded from a data directory without copying files."""

    def __init__(self, spark: SparkSession, data_dir: str, prefix: str):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.folder = new_work_folder(spark, prefix)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def source(self, table: str) -> ParquetTicks:
        return ParquetTicks(self.spark, self.data.path(table))

    def tick_table(self, seed_table: str | None = None) -> TickTable:
        return TickTable(self.spark, self.path("ticks")).create(
            seed_table and self.data.path(seed_table)
        )

    def bar_table(self, seed_table: str | None = None) -> BarTable:
        return BarTable(self.spark, self.path("bars")).create(
            seed_table and self.data.path(seed_table)
        )

    def feed(self) -> DataFrame:
        """Replay the recorded feed as a stream of several micro-batches."""
        return replay_frames(self.data["feed_frames"], self.path("replay"))
