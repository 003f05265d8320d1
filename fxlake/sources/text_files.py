"""Folders of text files, read whole: one row per file.

Spark's own readers skip files and folders whose names start with an underscore or a dot, which are ordinary names for notes. The
names are therefore listed first, and each task then opens its share of the files.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

FILES_PER_TASK = 1000


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, local or remote, and the folder's path on it."""
    return fs.FileSystem.from_uri(quote(folder, safe="/:@%") if ":" in folder.split("/")[0] else folder)


def file_names(folder: str, ending: str) -> list[str]:
    """Paths, relative to ``folder``, of all files in it and its subfolders whose names end in ``ending`` exactly."""
    files, root = open_folder(folder)
    found = files.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted(f.path[len(root.rstrip("/")) + 1:] for f in found if f.type == fs.FileType.File and f.base_name.endswith(ending))


def text_files(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    """``path`` (relative to ``folder``) and ``text`` of every file whose name ends in ``ending``, to the character.

    Files are UTF-8; bytes that aren't become replacement characters. Only names pass through the driver.
    """
    names = file_names(folder, ending)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for batch in batches:
            for path in batch["path"]:  # one file at a time, as files can be long
                with files.open_input_stream(f"{root}/{path}", compression=None) as file:
                    yield pd.DataFrame({"path": [path], "text": [file.read().decode("utf-8", "replace")]})

    tasks = max(-(-len(names) // FILES_PER_TASK), min(len(names), spark.sparkContext.defaultParallelism), 1)
    paths = spark.createDataFrame(pd.DataFrame({"path": names}, dtype="object"), "path string")
    return paths.repartition(tasks).mapInPandas(read, "path string, text string")
