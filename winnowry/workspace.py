"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from winnowry.filesystem import TemporaryFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        checkpoint_dir = TemporaryFolder(
            spark, f"file:{tempfile.gettempdir()}", "winnowry"
        ).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, removed when the application or `scratch_scope` exits."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), label)
    if scope := _active_scratch_scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch directories created within this context on exit.

    Long-running applications should wrap each unit of work in a scope. DataFrames built inside
    the scope must be written or collected before it exits.
    """
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint in the shared directory.

    This has less overhead than `materialize` and suits aggregates that are always read in full.
    A checkpoint inherits its plan's size estimate. Iterative joins square that estimate on every
    iteration until query planning stalls, so they need one `materialize` call per iteration.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    The table survives executor loss, supports column pruning and predicate pushdown, and gives
    the planner accurate size statistics. Shuffle files are cleaned up right after the write, so
    a chain of materializations only needs shuffle disk space for one step at a time.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
