"""Several tables published together: readers find all of one version or all of the one before, never a mixture."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fxlake.sources import folders, sinks

_PREFIX = "version-"


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version under ``root``; None if nothing was published yet."""
    found = [name for name in folders.names(spark, root) if name.startswith(_PREFIX)]
    return int(found[-1].removeprefix(_PREFIX)) if found else None


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"{_PREFIX}{version:010d}")


def published_table(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """A table of the newest version, or of the given one, which a reader of several tables should look up once."""
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {root}")
    return spark.read.parquet(os.path.join(version_path(root, version), name))


def publish(spark: SparkSession, root: str, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> int:
    """Write all tables (each with its partition columns) and show them as the next version; return its number.

    The version appears by a single rename after the last table is written. A run that fails leaves the version before whole
    and readable. One run may publish to a folder at a time.
    """
    version = (latest_version(spark, root) or 0) + 1
    new = folders.unfinished(version_path(root, version))
    for name, (table, partition_by) in tables.items():
        sinks.write_table(table, os.path.join(new, name), partition_by)
    folders.rename(spark, new, version_path(root, version))
    return version
