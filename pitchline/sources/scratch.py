"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_OWN: dict[str, str] = {}
#: Folders that this process has written and not removed.
_MADE: set[str] = set()
_OPEN = threading.local()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder of its own and a
    cluster session a folder beside its warehouse.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _OWN:
        if spark.sparkContext.master.startswith("local"):
            _OWN[app] = "file://" + tempfile.mkdtemp(prefix="pitchline-")
        else:
            _OWN[app] = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared"
    return _OWN[app]


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing else uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back; ``remove`` accepts the folder."""
    _MADE.add(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _passing() -> list[str] | None:
    """Folders to remove at the end of this thread's ``intermediates``, or None outside one."""
    return getattr(_OPEN, "made", None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later steps never recompute it."""
    return Rounds(name).store(df)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process has written; any other is refused."""
    if path not in _MADE:
        raise ValueError(f"{path} wasn't written by this process")
    _MADE.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Rounds:
    """Stores the table that each round of an iteration makes from the one before, and keeps only the newest.

    The newest goes with the ``intermediates`` in which the object was made.
    """

    def __init__(self, name: str):
        self.name = name
        self.path: str | None = None
        self.passing = _passing()

    def store(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back; the table of the round before is removed then."""
        before, self.path = self.path, new_folder(df.sparkSession, self.name)
        if self.passing is not None:
            self.passing.append(self.path)
        found = written(df, self.path)
        if before:
            remove(df.sparkSession, before)
        return found


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Removes at its end what this thread has stored inside, for jobs whose results are written or collected by then."""
    outer, _OPEN.made = _passing(), []
    try:
        yield
    finally:
        for path in _OPEN.made:
            if path in _MADE:
                remove(spark, path)
        _OPEN.made = outer
