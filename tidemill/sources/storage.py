"""Where jobs keep the tables, models and stream checkpoints they write.

Everything lives below the shared folder the cluster names in ``spark.checkpoint.dir``.
A job never deletes what it did not create in the same call: each batch job run gets
a fresh folder, and the folders that must survive between runs (stream checkpoints,
trained models) are only ever added to.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Bumped when the layout or the meaning of stored state changes, so that state written by
# an older build is never resumed by a newer one.
LAYOUT_VERSION = "6"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, taken from ``spark.checkpoint.dir``.

    On a local master with no setting, a private temporary folder is made and registered
    as the checkpoint folder. On a cluster the setting is required, because a folder on
    one machine is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="tidemill-")
            spark.sparkContext.setCheckpointDir(root)
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
    return root.rstrip("/")


def _digest(text: str) -> str:
    return hashlib.sha1(text.rstrip("/").encode("utf-8")).hexdigest()[:12]


def dataset_area(spark: SparkSession, data_dir: str) -> str:
    """Folder that holds everything derived from the tables in ``data_dir``."""
    return f"{shared_root(spark)}/tidemill-v{LAYOUT_VERSION}/{_digest(data_dir)}"


def new_run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{dataset_area(spark, data_dir)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def stable_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder that keeps its name across runs (stream checkpoints, trained models)."""
    return "/".join([dataset_area(spark, data_dir), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system Spark uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, not a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``; none if it does not exist."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [name for status in fs.listStatus(path) if not (name := status.getPath().getName()).startswith(".")]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file whose name says all."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` holding ``text``, unless it exists; False if another writer was first.

    The text is written beside it and then moved in one step, by a link on a local disk and by a rename
    elsewhere. HDFS refuses a rename onto a file that exists; a store that does not is no safe place
    for tables with several writers.
    """
    jvm = spark.sparkContext._jvm
    target, draft = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(draft, False)
    out.write(text.encode("utf-8"))
    out.close()
    try:
        if fs.getScheme() != "file":
            return not fs.exists(target) and fs.rename(draft, target)
        os.link(draft.toUri().getPath(), target.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        if fs.exists(draft):
            fs.delete(draft, False)


def newest_version(spark: SparkSession, area: str) -> tuple[int, str | None]:
    """Number and label of what ``area`` holds now; 0 and None when nothing was published."""
    number = max(map(int, list_names(spark, f"{area}/_current")), default=0)
    if not number:
        return 0, None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{area}/_current/{number:012d}")
    source = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        return number, jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def publish(spark: SparkSession, area: str, label: str, after: int | None = None) -> bool:
    """Make ``label`` the current version of what ``area`` holds, once it was written in full.

    With ``after``, only if that is still the newest version's number: False tells that another
    writer was first, so the change has to be made again on top of theirs.
    """
    while True:
        number = newest_version(spark, area)[0] if after is None else after
        if create_once(spark, f"{area}/_current/{number + 1:012d}", label):
            return True
        if after is not None:
            return False


def current(spark: SparkSession, area: str) -> str | None:
    """The label published last in ``area``; None when there is none."""
    return newest_version(spark, area)[1]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the shared root and read it back.

    Later jobs then neither repeat the work nor depend on the executors that did it.
    """
    path = f"{shared_root(df.sparkSession)}/tidemill-stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame) -> Iterator[DataFrame]:
    """As ``stored``, for rows that only the block under it reads; their files are removed after it."""
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_root(spark)}/tidemill-stored/{uuid.uuid4().hex}")
    df.write.parquet(path.toString())
    try:
        yield spark.read.schema(df.schema).parquet(path.toString())
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
