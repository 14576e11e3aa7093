"""Where a job may write, and small file-system helpers that work on any Hadoop file system."""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and stores: the session's ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a local session
    without one gets a fresh folder under the system temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        root = tempfile.mkdtemp(prefix="windfill-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


def new_run_id() -> int:
    """Run ids sort by start time: the start instant in units of ten microseconds."""
    return int(time.time() * 100_000)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def stream_source(spark: SparkSession, path: str) -> str:
    """``path`` as a file stream takes it: folders as they are, a single file as a pattern that only
    it matches."""
    fs, jpath = _fs(spark, path)
    return f"{path[:-1]}[{path[-1]}]" if fs.getFileStatus(jpath).isFile() else path


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, jpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text``, or return False if it exists: of several writers, one
    succeeds, and readers never see a part of the text. The text is written beside it first and then
    takes the name; a rename never replaces a file, except on a local disk, where a link is made."""
    jvm = spark.sparkContext._jvm
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath.getParent())
    draft = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{jpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(jpath) and bool(fs.rename(draft, jpath))
        files, local = jvm.java.nio.file.Files, jvm.java.io.File
        files.createLink(local(jpath.toUri().getPath()).toPath(), local(draft.toUri().getPath()).toPath())
        return True
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        fs.delete(draft, False)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder. Callers pass only what they created themselves in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def modified_at(spark: SparkSession, path: str) -> float:
    """When a file or folder was last changed, in seconds since 1970."""
    fs, jpath = _fs(spark, path)
    return fs.getFileStatus(jpath).getModificationTime() / 1000
