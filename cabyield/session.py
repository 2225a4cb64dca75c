"""Session setup, the shared scratch directory, checkpointing and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cabyield.functions.names import quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8

# Rows buffered for a sort take over ten times their Parquet size. Both limits are an eighth of
# Spark's defaults, so each task still reads the same number of small files.
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
}

# For each overridden setting: its original value, followed by the value of each active context.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str]] = {}
_settings_lock = Lock()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Percentile sketches span a few hundred groups. Above this threshold, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def build_session(
    app_name: str = "cabyield", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the CLI. Library results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings for :func:`build_session`, since Spark's defaults are tuned for a cluster."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Opening and listing local files is cheap, so split small files and avoid distributed listing jobs.
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Share the codegen cache across repeated jobs and streaming queries, which clone the session.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }


@contextmanager
def changed_settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Contexts in different threads may exit in any order."""
    token, applied_keys = object(), []
    try:
        with _settings_lock:
            for key, value in changed.items():
                _active_overrides.setdefault((spark, key), {None: spark.conf.get(key)})[
                    token
                ] = value
                applied_keys.append(key)
                spark.conf.set(key, value)
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                overrides = _active_overrides.pop((spark, key))
                del overrides[token]
                if len(overrides) > 1:
                    _active_overrides[spark, key] = overrides
                spark.conf.set(key, next(reversed(overrides.values())))


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input splits at a size that a task can sort in memory. Lower settings are preserved."""
    return changed_settings(spark, _get_capped_split_settings(spark))


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Like :func:`small_splits`, but for DataFrames that outlive a ``with`` block, such as streaming ones.

    Split sizes come from the session that opened the files, so ``read`` is given an isolated session.
    """
    with moved_to(
        spark,
        read(create_isolated_session(spark, _get_capped_split_settings(spark))),
        "split",
    ) as df:
        return df


def fixed_shuffle_partitions(
    spark: SparkSession, tasks: int
) -> AbstractContextManager[None]:
    """Temporarily use exactly ``tasks`` shuffle partitions.

    Adaptive query execution would coalesce them by compressed size, which is a poor estimate of in-memory size.
    """
    settings = {
        SHUFFLE_PARTITIONS: str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return changed_settings(spark, settings)


def create_isolated_session(
    spark: SparkSession, changed: Mapping[str, str]
) -> SparkSession:
    """Create a session with the settings of ``spark`` plus the ``changed`` overrides, isolated from other threads."""
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **changed,
    }.items() - isolated_session.conf.getAll.items():
        # The source session may list cluster-level settings, which Spark does not allow to be set at runtime.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    return isolated_session


@contextmanager
def moved_to(spark: SparkSession, rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield another session's ``rows`` as a DataFrame bound to ``spark``, via a global temp view dropped on exit."""
    view_name = f"{purpose}_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{quoted(spark.conf.get('spark.sql.globalTempDatabase'))}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cabyield-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_with_metrics(
    write: Callable[[DataFrame], None], rows: DataFrame, **aggregates: Column
) -> dict[str, Any]:
    """Call ``write`` on ``rows`` and return the named aggregates as observed metrics, without an extra scan."""
    if not aggregates:
        write(rows)
        return {}
    observation = Observation()
    write(
        rows.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return observation.get


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster runs in parallel."""
    return spark.sparkContext.defaultParallelism


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large without statistics."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write outlives the call.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_capped_split_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: str(min(_parse_bytes(spark.conf.get(key)), limit))
        for key, limit in _SMALL_SPLIT_SETTINGS.items()
    }


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
