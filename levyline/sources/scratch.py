"""Intermediate tables stored in the cluster's shared checkpoint folder, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from levyline.sources import filesystem
from levyline.sources.sizes import is_small

_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="levyline-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/levyline/{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that lasts until the enclosing ``scope`` or the application ends."""
    folder = filesystem.qualify_path(spark, new_folder(spark, "scratch"))
    cleanup = filesystem.make_temporary_folder(spark, folder)
    if exit_stack := _scope.get():
        exit_stack.callback(cleanup)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """Release this context's scratch folders on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def saved_alone[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and then release its intermediate scratch folders."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with scope():
            return outer_context.run(materialize, compute(*args, **kwargs))

    return wrapper


def materialize(rows: DataFrame, compress: bool = True) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, truncating its lineage.

    Unlike a row-based checkpoint, Parquet supports column pruning and gives the optimizer accurate
    size statistics. Disable ``compress`` for incompressible data such as hashes.
    """
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").options(
        **({} if compress else _UNCOMPRESSED_OPTIONS)
    ).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)
