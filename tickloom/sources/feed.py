"""Streaming sources for raw feed frames: a landing directory, a Kafka topic or a recorded feed."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.schemas import FRAMES_SCHEMA
from tickloom.sources.files import Location

_MIN_FRAMES_PER_FILE = 10_000
_MAX_FRAMES_PER_FILE = 2_000_000
_MAX_TOPIC_PARTITIONS = 2**16


def read_frames(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the frame files that a feed client writes to ``folder``, oldest first."""
    reader = spark.readStream.format(file_format).schema(FRAMES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def frames_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records keyed by market to frames; ``seq`` preserves offset order within a market."""
    return records.select(
        (col("offset") * _MAX_TOPIC_PARTITIONS + col("partition")).alias("seq"),
        col("key").cast("string").alias("market_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("frame"),
    )


def replay_frames(
    recorded_frames: DataFrame, folder: str, min_batches: int = 2
) -> DataFrame:
    """Replay a recorded feed as a stream in ``seq`` order, regardless of input row order.

    Frames are range-partitioned by ``seq`` into files under ``folder``. Each micro-batch reads up to
    one file per core, so longer recordings produce more batches rather than larger ones.
    """
    spark = recorded_frames.sparkSession
    num_frames = recorded_frames.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_batches = max(
        min_batches, math.ceil(num_frames / (num_cores * _MAX_FRAMES_PER_FILE))
    )
    files_per_batch = max(
        1, min(num_cores, num_frames // (num_batches * _MIN_FRAMES_PER_FILE))
    )

    landing_dir = Location(spark, f"{folder}/landing")
    staging_dir = Location(spark, f"{folder}/cut")
    recorded_frames.repartitionByRange(
        num_batches * files_per_batch, "seq"
    ).write.parquet(staging_dir.path)
    file_names = sorted(staging_dir.names(), key=lambda name: int(name.split("-")[1]))

    # The file source orders by modification time. Object stores set it on move; other file systems need it set explicitly.
    def move_to_landing(mtime_ms: int, file_name: str) -> None:
        (staging_dir / file_name).move_to(landing_dir / file_name)
        (landing_dir / file_name).set_modified(mtime_ms)

    landing_dir.make_folder()
    first_mtime_ms = (int(time.time()) - num_batches) * 1000
    with ThreadPoolExecutor() as pool:
        for batch_index, batch_files in enumerate(batched(file_names, files_per_batch)):
            list(
                pool.map(
                    partial(move_to_landing, first_mtime_ms + batch_index * 1000),
                    batch_files,
                )
            )
    return read_frames(spark, landing_dir.path, files_per_batch=files_per_batch)
