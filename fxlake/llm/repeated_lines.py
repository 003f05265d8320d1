"""Line deduplication over levelled, sorted runs of line hashes.

The lines seen so far are kept as runs: bucketed tables sorted by hash. A new batch is merge-joined with
each run without moving the run, loses the lines that a run holds, and adds the rest as a run of its own. When a
level has `fanout` runs they are compacted into one run of the next level, so n batches leave about
log n runs to join.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.storage import map_by_id, stored
from fxlake.session import new_work_dir

MIN_LENGTH = 10
_BLANKS = b" \t\n\x0b\x0c\r"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_KEY = ["hash_a", "hash_b"]


class LineRuns:
    """Sorted runs of (hash_a, hash_b, doc_id), each key in one run only, under the document that had it first."""

    def __init__(self, spark: SparkSession, buckets: int | None = None, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of (hash_a, hash_b, doc_id) and return its keys that no earlier batch held.

        Each comes with the smallest doc_id of the batch that has it.
        """
        new = lines.groupBy(*_KEY).agg(F.min("doc_id").alias("doc_id"))
        for run in self.runs():
            new = new.join(run.hint("merge"), _KEY, "left_anti")
        name = self._write(new, 0)
        self._compact()
        return self.spark.read.schema("hash_a long, hash_b long, doc_id long").parquet(name)

    def _write(self, keys: DataFrame, level: int) -> str:
        name, path = f"line_run_{uuid.uuid4().hex}", new_work_dir(self.spark, "line-run")
        (keys.select(*_KEY, "doc_id").repartition(self.buckets, *_KEY).write.bucketBy(self.buckets, *_KEY).sortBy(*_KEY)
         .option("path", path).saveAsTable(name))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        return path

    def _compact(self) -> None:
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                full, self.levels[level] = self.levels[level], []
                merged = self.spark.table(full[0])
                for name in full[1:]:
                    merged = merged.unionByName(self.spark.table(name))
                self._write(merged, level + 1)


def _line_hashes(min_length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, numbers, digests = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for number, line in enumerate((text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split(b"\n")):
                    key = line.strip(_BLANKS)
                    if len(key) >= min_length and (len(key) >= 4 * min_length or len(key.decode("utf-8", "surrogatepass")) >= min_length):
                        ids.append(doc_id)
                        numbers.append(number)
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
            hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": np.array(ids, np.int64), "line": np.array(numbers, np.int64),
                                "hash_a": hashes[:, 0], "hash_b": hashes[:, 1]})

    return run


def _without_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, counts, drops = [], [], []
        for text, dropped in zip(batch["text"], batch["dropped"]):
            lines = (text or "").split("\n")
            counts.append(len(lines))
            drops.append(0 if dropped is None else len(dropped))
            if drops[-1]:
                keep = np.ones(len(lines), bool)
                keep[dropped] = False
                text = "\n".join(line for line, stays in zip(lines, keep) if stays)
            texts.append(text or "")
        yield pd.DataFrame({"doc_id": batch["doc_id"], "kept_text": texts, "n_lines": counts, "n_dropped": drops})


def drop_repeated_lines(docs: DataFrame, batches: int = 4, min_length: int = MIN_LENGTH) -> DataFrame:
    """Keep each line only in the document of smallest doc_id that has it.

    Takes doc_id (whole numbers; a repeated one has the same text) and text; other columns are ignored. Lines count as equal if they
    agree without white space at their ends and with A-Z in lower case; shorter ones than `min_length` code points
    always stay, as do repeats within the document that keeps the line. Returns doc_id, kept_text, n_lines
    (before dropping) and n_dropped. A null text is one empty line; rows without doc_id keep all their lines.

    Documents go through in `batches` of ascending doc_id, each against the runs of all earlier ones.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.when(F.col("doc_id") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    lines = stored(docs.filter("doc_id is not null")
                   .mapInPandas(_line_hashes(min_length), "doc_id long, line long, hash_a long, hash_b long")
                   .withColumn("batch", batch), "lines", partition_by="batch")
    runs, dropped = LineRuns(docs.sparkSession), None
    for number in range(len(cuts) + 1):
        own = lines.filter(F.col("batch") == number).drop("batch")
        gone = own.join(runs.add(own), [*_KEY, "doc_id"], "left_anti").select("doc_id", "line")
        dropped = gone if dropped is None else dropped.unionByName(gone)
    dropped = dropped.groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    return map_by_id(docs.join(dropped, "doc_id", "left"), _without_lines, "doc_id long, kept_text string, n_lines long, n_dropped long")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of what is left of it once repeated lines are gone."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
