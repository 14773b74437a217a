"""Spark session setup, shared scratch storage and size-aware DataFrame helpers."""

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Row limits that keep a broadcast hash table to tens of megabytes, for narrow key/numeric rows and paths respectively.
MAX_BROADCAST_ROWS = 500_000
_MAX_BROADCAST_LOOKUP_ROWS = 100_000

# Exceptions raised by a failed Spark job.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_SETTINGS_LOCK = threading.RLock()
_SINGLE_PROCESS_MASTER = re.compile(r"local(\[[^\]]*\])?")


def build_session(
    app_name: str = "tickloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; the master and resource settings come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                spark.conf.set(name, value)


def run_with_retries[T](func: Callable[[], T], attempts: int = 3) -> T:
    """Call an idempotent function, retrying on Spark errors and raising if the final attempt fails."""
    for _ in range(attempts - 1):
        try:
            return func()
        except SPARK_ERRORS:
            log.warning("a step failed and is tried again")
    return func()


def parallel_map[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T], threads: int = 8
) -> list[R]:
    """Apply ``func`` to each item in a thread pool; intended for calls that mostly block on storage I/O or Spark."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _SINGLE_PROCESS_MASTER.fullmatch(sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage for a single run's tables."""
    return f"{shared_folder(spark)}/tickloom/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for several actions; lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow join input and broadcast it if its row count is at most ``max_rows``.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows


def settings_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Convert a list of settings to a local relation so the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a lookup table of names or paths, broadcasting it if small to avoid shuffling the other join side."""
    rows = list(rows)
    lookup_df = settings_frame(spark, rows, schema)
    return (
        broadcast(lookup_df) if len(rows) <= _MAX_BROADCAST_LOOKUP_ROWS else lookup_df
    )
