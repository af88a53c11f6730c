"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.filesystem import join_path, escape_glob, resolve_hadoop_path

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is accessible to all executors."""
    return _unique_path(_shared_root(spark), purpose)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path, cleaned up by the enclosing ``temporary_tables`` block, if any."""
    return _unique_path(_temporary_folder.get() or _shared_root(spark), purpose)


def materialize(
    rows: DataFrame, purpose: str, options: Mapping | None = None
) -> DataFrame:
    """Write rows to Parquet and read them back, to truncate lineage and survive executor loss.

    Args:
        options: Parquet writer options.
    """
    return _write_and_reload(_temporary_folder.get(), rows, purpose, options)


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Store data materialized within the block in a temporary directory that is deleted on exit.

    Yields:
        A variant of ``materialize`` for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(_write_and_reload, _temporary_folder.get())
    temp_dir = new_folder(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield materialize_in_outer_scope
    finally:
        _temporary_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def cleans_up(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run inside ``temporary_tables``. The job must return only published data."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **options) -> DataFrame:
        with temporary_tables(spark):
            return job(spark, *args, **options)

    return wrapper


def _write_and_reload(
    parent: str | None, rows: DataFrame, purpose: str, options: Mapping | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = _unique_path(parent or _shared_root(spark), purpose)
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def _unique_path(parent: str, purpose: str) -> str:
    return join_path(parent, f"{purpose}-{uuid4().hex}")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crewledger-"))
    return sc.getCheckpointDir()
