"""Intermediate tables in the cluster's shared checkpoint folder.

Jobs truncate lineage by writing Parquet there. These tables survive executor loss, support column
pruning, and have size statistics that Spark uses to decide whether they can be broadcast.
"""

import atexit
import functools
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from kithlens.storage.folders import ManagedFolder

_current_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "open_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets its own until it exits."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_root = tempfile.mkdtemp(prefix="kithlens-")
    atexit.register(shutil.rmtree, temp_root, ignore_errors=True)
    sc.setCheckpointDir(temp_root)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new scratch folder, which is deleted when the enclosing ``scratch_scope``, if any, exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark), "kithlens")
    scope = _current_scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused scratch path, for use when the caller has not specified an output path."""
    return f"{scratch_folder(spark).path}/output"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch folders created inside the block when it exits."""
    folders: list[ManagedFolder] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()


def _store(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space once and return a DataFrame that reads the written copy."""
    return _store(rows, scratch_folder(rows.sparkSession))


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and delete its intermediate scratch tables."""

    @functools.wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        input_df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        result_folder = scratch_folder(input_df.sparkSession)
        with scratch_scope():
            return _store(job(*args, **kwargs), result_folder)

    return wrapper


class RollingState:
    """Materialized state of an iterative job. Writing a new state deletes the previous one.

    The state belongs to the ``scratch_scope`` in which it was created, so an iteration can use its own nested scope.
    """

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None
        self._home = copy_context()

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as the current state and return the materialized copy."""
        previous_folder, self._folder = self._folder, self._home.run(
            scratch_folder, rows.sparkSession
        )
        state_df = _store(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return state_df
