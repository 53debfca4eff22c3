"""Storage for intermediate results that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sunledger.sources.folders import Location

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_SCOPE.get() or _checkpoint_dir(spark)}/sunledger-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Its results must not be read afterwards."""
    scratch_dir = Location(spark, _checkpoint_dir(spark)).new_folder("sunledger-")
    token = _SCOPE.set(scratch_dir.path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        scratch_dir.delete()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared checkpoint directory and read it back.

    Unlike `checkpoint()`, this gives the optimizer the actual size. A checkpoint keeps the size
    estimate, which every join multiplies, until query planning dominates an iterative job.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` within the context. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently, so one can start while another's last tasks finish."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    for future in futures:
        future.result()


def _checkpoint_dir(spark: SparkSession) -> str:
    """The session's folder under `spark.checkpoint.dir`. Only one machine can do without it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path is None:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            path = tempfile.mkdtemp(prefix="sunledger-")
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()
