"""SparkSession setup and job utilities: shared scratch storage, caching and concurrent actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from threading import get_ident
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fairweather.sources.paths import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings do not affect results, so the library also works with an externally created session.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let Spark coalesce the small partitions of a cached DataFrame, which would otherwise each produce a file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Without this cap, listing a year of daily partitions launches one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Scratch table paths of the active ``frees_scratch`` call, keyed by thread ID. Unlike a context variable,
# a dict can be pickled with a task closure.
_scratch_tables: dict[int, list[str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("fairweather").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    They are unset on exit rather than restored, so overlapping contexts in different threads do not leak config.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. In local mode, it defaults to a
    temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="fairweather-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output path."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_table_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for an intermediate result."""
    path = new_work_dir(spark, "table")
    _scratch_tables.get(get_ident(), []).append(path)
    return path


def _get_input_paths(rows: DataFrame) -> str:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    plans = map(leaves.apply, range(leaves.size()))
    relations = (
        plan.relation() for plan in plans if plan.nodeName() == "LogicalRelation"
    )
    file_relations = (
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return " ".join(
        relation.location().rootPaths().mkString(" ") for relation in file_relations
    )


def frees_scratch(operator: Callable) -> Callable:
    """Decorate a function to delete the scratch tables it created on exit, except those its result reads from.

    The function must return either a DataFrame or a value that contains no DataFrames.
    """

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> Any:
        outer_paths = _scratch_tables.get(get_ident())
        input_paths = ""
        _scratch_tables[get_ident()] = []
        try:
            result = operator(*args, **kwargs)
            input_paths = (
                _get_input_paths(result) if isinstance(result, DataFrame) else ""
            )
            return result
        finally:
            retained_paths = []
            for path in _scratch_tables.pop(get_ident()):
                parent_dir, _, name = path.rpartition("/")
                if name in input_paths:
                    retained_paths.append(path)
                else:
                    Folder(SparkSession.active(), parent_dir).remove(name)
            if outer_paths is not None:
                _scratch_tables[get_ident()] = outer_paths + retained_paths

    return wrapper


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so an executor failure cannot lose or change the data."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint_to_shared_dir``, but write Parquet so Spark has size statistics and can prune columns."""
    path = new_scratch_table_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed.

    The cache is populated eagerly, so concurrent actions neither race to populate it nor plan on partial statistics.
    Pass ``fill=False`` if the context starts with a single action that scans all rows.
    """
    rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first exception is raised, so none is still writing when a retry starts.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
