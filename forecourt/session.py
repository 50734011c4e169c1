"""Spark session setup, and scratch storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import TemporaryFolder

_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feed payloads compress well and are expensive to parse, so allow input splits smaller than 4 MB.
    "spark.sql.files.openCostInBytes": "512k",
    # Tables have one partition folder per day, and by default Spark launches a listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# A price report takes 5 bytes in Parquet, 20 in a shuffle and over 100 in a sort, so the defaults give oversized tasks.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
}
_LOG_BYTES_PER_PARTITION = 4 << 20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# A task that reaches this many open file writers falls back to sorting its remaining rows.
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    app_name: str = "forecourt", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partition count come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def configure_task_sizes(spark: SparkSession, log_bytes: int) -> None:
    """Scale task count, rather than task size, with the price log for the rest of the session.

    Size settings already set on the session are preserved. The initial shuffle partition count is only
    ever increased, and AQE coalesces the partitions of small shuffles.
    """
    for key, value in _TASK_SIZE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    num_partitions = log_bytes // _LOG_BYTES_PER_PARTITION
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)


@contextmanager
def open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily let each task write to ``count`` partitions concurrently, to avoid sorting by partition."""
    previous_limit = spark.conf.get(_MAX_FILE_WRITERS_KEY)
    spark.conf.set(_MAX_FILE_WRITERS_KEY, count + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, previous_limit)


def _shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``. One machine needs none."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage. It is deleted when its scope or the application exits."""
    return _create_temp_folder(spark).path


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating lineage to avoid recomputation.

    Parquet lets downstream readers prune columns, and lets Spark plan joins from the actual
    data size rather than an estimate.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession))


def rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` function for loops, which deletes the previous result after writing a new one."""
    folders = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folders.append(_create_temp_folder(rows.sparkSession))
        materialized = _write_and_reload(rows, folders[-1].path)
        if len(folders) > 1:
            folders.pop(0).remove()
        return materialized

    return materialize_iteration


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
