"""Tables, partitions and whole versions of a lake change by renaming folders, so readers never find half of one.

New files are written into a hidden folder beside the old ones. Only when all are there does the new folder take the old one's name.
The old folder is kept under a hidden name (``.<name>-replaced-<time>``): running queries can still be repeated from it, and if a run dies
between the two renames, the next one puts it back. Remove such folders when nothing reads them any more.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, local or remote, and its path type."""
    kind = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return kind(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), kind


def exists(spark: SparkSession, path: str) -> bool:
    files, kind = _file_system(spark, path)
    return files.exists(kind(path))


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    files, kind = _file_system(spark, path)
    return sorted(x.getPath().getName() for x in files.listStatus(kind(path))) if files.exists(kind(path)) else []


def create(spark: SparkSession, path: str) -> None:
    """Make a folder unless it exists."""
    files, kind = _file_system(spark, path)
    files.mkdirs(kind(path))


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Give a folder another name, which must be free."""
    files, kind = _file_system(spark, old)
    if files.exists(kind(new)) or not files.rename(kind(old), kind(new)):
        raise FileExistsError(f"cannot rename {old} to {new}")


def hidden_beside(path: str, purpose: str) -> str:
    """A new name beside ``path`` that readers of the parent folder skip."""
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f".{name}-{purpose}")


def restore(spark: SparkSession, path: str) -> None:
    """If a run died after taking the old folder away, put it back."""
    prefix = os.path.basename(hidden_beside(path, "replaced-"))
    if not exists(spark, path):
        folder = os.path.dirname(path.rstrip("/"))
        replaced = [name for name in names(spark, folder) if name.startswith(prefix)]
        if replaced:
            rename(spark, os.path.join(folder, replaced[-1]), path)


def unfinished(path: str) -> str:
    """A folder to write into before :func:`switch`."""
    return hidden_beside(path, f"unfinished-{uuid.uuid4().hex[:12]}")


def switch(spark: SparkSession, new: str, path: str) -> None:
    """Let the finished folder ``new`` take the place of ``path``."""
    if not exists(spark, path):
        return rename(spark, new, path)
    old = hidden_beside(path, f"replaced-{time.time_ns():020d}")
    rename(spark, path, old)
    try:
        rename(spark, new, path)
    except BaseException:
        rename(spark, old, path)
        raise
