"""Session helpers: building a session, cutting lineage, and keeping results
until their input changes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
_KEPT: dict[tuple[str, str], tuple[tuple, object]] = {}


def build_session(master: str | None = None, app: str = "rankwise", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for: adaptive query
    execution with skew-join splitting, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor share, as named by
    ``spark.checkpoint.dir``. A local session without the setting gets a new
    temporary folder; a cluster without it is refused, because executors do
    not see each other's disks."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="rankwise-shared-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``. A file system that can't be
    read raises, so a fault is never taken for an empty store."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files go as soon as the query has ended. Otherwise
    they stay on disk until the driver happens to collect its garbage, and those
    of a chain of stored tables add up."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and
    return the table as read from there."""
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: the rows are written to the
    shared folder, so a lost executor costs no recomputation and values that
    depend on the order of rows stay as they are."""
    shared_folder(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a new query, as the setting holds for those made under it


def files_version(spark: SparkSession, path: str) -> tuple:
    """What the files below ``path`` are now: their names, sizes and times of
    change. It differs as soon as any of them is written again."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(at, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def kept(spark: SparkSession, name: str, data_dir: str, tables: Sequence[str], make: Callable[[], T]) -> T:
    """The result of ``make()``, which many jobs of an application share. It is
    worked out anew once files of ``tables`` in ``data_dir`` have changed, and the
    result before is let go."""
    version = (spark.sparkContext.applicationId, *(files_version(spark, f"{data_dir.rstrip('/')}/{table}.parquet") for table in tables))
    if _KEPT.get((name, data_dir), (None,))[0] != version:
        _KEPT.pop((name, data_dir), None)
        _KEPT[name, data_dir] = version, make()
    return _KEPT[name, data_dir][1]
