"""Hard negatives for training embeddings: rows of other labels that are nearly as close to an anchor as its own kind.

Vectors are searched column by column (de Vries et al., BOND, 2002). For each anchor, the columns in which it is largest are read
first. After each few columns, the least and the most that the remaining ones can still add bound every candidate's score, and
candidates that can't reach the best ones found so far, or can't fall into a wanted score range, are dropped. What remains in
the end has exact scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.storage import stored

#: Anchors and rows that one task compares, at most about.
ANCHORS, ROWS = 8192, 1 << 17
_BLOCK, _FIRST, _STEP = 8192, 32, 8
_EXACT = 2.0**53


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as the columns of a matrix, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    filled = np.zeros((len(sizes), sizes.max(initial=0)))
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(filled.T)


class Best:
    """The best rows found so far for one anchor in one range of scores."""

    def __init__(self, low: float, high: float, n: int):
        self.low, self.high, self.n = low, high, n
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    @property
    def needed(self) -> float:
        """A row with a lower score can't be among the best."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.n else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        wanted = (scores >= self.needed) & (scores <= self.high)
        if wanted.any():
            scores, ids = np.r_[self.scores, scores[wanted]], np.r_[self.ids, ids[wanted]]
            order = np.lexsort((ids, -scores))[: self.n]
            self.scores, self.ids = scores[order], ids[order]


def scan(anchor: np.ndarray, columns: np.ndarray, least: np.ndarray, most: np.ndarray, candidates: np.ndarray, ids: np.ndarray, best: list[Best]) -> None:
    """Find the best rows among `candidates` of one block; `least` and `most` bound the values of each column."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    anchor, least, most = anchor[order], least[order], most[order]
    ends = (anchor * least, anchor * most)
    low, high = (np.r_[np.cumsum(f(*ends)[::-1])[::-1], 0.0] for f in (np.minimum, np.maximum))
    scores = np.zeros(len(candidates))
    for start in (0, *range(_FIRST, len(order), _STEP)):
        end = min(start + (_STEP if start else _FIRST), len(order))
        whole = len(candidates) == columns.shape[1]
        read = columns[order[start:end]] if whole else columns[order[start:end, None], candidates]
        scores += anchor[start:end] @ read
        open_ = (scores + high[end] >= min(b.needed for b in best)) & (scores + low[end] <= max(b.high for b in best))
        if not open_.all():
            candidates, scores = candidates[open_], scores[open_]
        if not len(candidates):
            return
    for b in best:
        b.add(scores, ids[candidates])


def _search(n: int, same_label: bool):
    """The task that compares some anchors (each with its score ranges) with some rows."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            queries, columns = _matrix(anchors["query"]), _matrix(rows["vector"])
            width = min(len(queries), len(columns))  # further columns meet zeros only
            queries, columns = queries[:width], columns[:width]
            largest = np.abs(queries).max(initial=0) * np.abs(columns).max(initial=0) * width
            if largest >= _EXACT:
                raise ValueError("vectors are too large for exact scores")
            best = [[Best(x["low"], x["high"], n) for x in ranges] for ranges in anchors["ranges"].to_pylist()]
            labels, ids = rows["label"].to_numpy(), rows["vec_id"].to_numpy()
            anchor_ids, anchor_labels = anchors["anchor_id"].to_numpy(), anchors["own_label"].to_numpy()
            for at in range(0, len(ids), _BLOCK):
                block = np.ascontiguousarray(columns[:, at : at + _BLOCK])
                least, most = block.min(axis=1), block.max(axis=1)
                for i, own in enumerate(best):
                    equal = labels[at : at + _BLOCK] == anchor_labels[i]
                    candidates = np.flatnonzero(equal & (ids[at : at + _BLOCK] != anchor_ids[i]) if same_label else ~equal)
                    if len(candidates) and own:
                        scan(queries[:, i], block, least, most, candidates, ids[at : at + _BLOCK], own)
            found = [(anchor_ids[i], k, ids, scores) for i, own in enumerate(best) for k, (ids, scores) in enumerate((b.ids, b.scores) for b in own)]
        counts = [len(x[2]) for x in found]
        joined = lambda k, kind: np.concatenate([x[k] for x in found]).astype(kind) if found else np.empty(0, kind)
        return pa.table({"anchor_id": np.repeat(np.array([x[0] for x in found], np.int64), counts),
                         "range": np.repeat(np.array([x[1] for x in found], np.int32), counts),
                         "found_id": joined(2, np.int64), "score": joined(3, np.int64)})

    return run


def _best_rows(anchors: DataFrame, rows: DataFrame, n: int, same_label: bool, parts: tuple[int, int]) -> DataFrame:
    """The n best rows (found_id, score, position) for each anchor and score range, over all rows."""
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    asked = anchors.select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("query"), "ranges",
                           own(parts[0]).alias("a"), every(parts[1]).alias("r"))
    all_rows = rows.withColumn("r", own(parts[1])).withColumn("a", every(parts[0]))
    found = (asked.groupBy("a", "r").cogroup(all_rows.groupBy("a", "r"))
             .applyInArrow(_search(n, same_label), "anchor_id long, range int, found_id long, score long"))
    ranked = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "found_id")
    return found.withColumn("position", F.row_number().over(ranked)).filter(F.col("position") <= n)


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """A vector's components times `scale`, rounded down, so that scores are exact; null if any is null or not finite."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its best `positives` rows of the same label, the best rows of other labels.

    Takes vec_id, label and vector (whole numbers, see `whole_vector`); other columns are ignored. The score is the inner product;
    equal scores go by vec_id. A negative's score must lie within `percent` of the positive's. Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score, negative_score. Rows in which any of the three columns is null take no part; of several rows
    with one vec_id, the one with the smallest label and vector counts. Shorter vectors count as if zeros followed. Products so
    large that a double can't hold them exactly stop the job.

    All anchors meet all rows, in parts of bounded size; only the best rows leave a part.
    """
    known = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    unique = (known.dropna(subset=["vec_id", "label", "vector"]).groupBy("vec_id")
              .agg(F.min(F.struct("label", "vector")).alias("row"), F.max("is_anchor").alias("is_anchor")))
    numbered = stored(unique.select("vec_id", "row.*", "is_anchor"), "vectors")
    anchors = numbered.filter("is_anchor").drop("is_anchor")
    n_rows, n_anchors = numbered.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    of_anchors = max(1, math.ceil(n_anchors / ANCHORS))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = of_anchors, max(1, math.ceil(n_rows / ROWS), min(math.ceil(n_rows / _BLOCK), cores // of_anchors))  # small tables use all cores, too
    numbered = numbered.drop("is_anchor")

    ranges = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    everything = anchors.withColumn("ranges", F.array(ranges(F.lit("-Infinity"), F.lit("Infinity"))))
    closest = stored(_best_rows(everything, numbered, positives, True, parts), "positives")
    low, high = F.ceil(F.col("score") * percent[0] / 100), F.floor(F.col("score") * percent[1] / 100)
    wanted = closest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", ranges(low, high).alias("range")))), lambda x: x["range"]).alias("ranges"))
    found = _best_rows(anchors.join(wanted, "vec_id"), numbered, negatives, False, parts)
    positive = closest.select("anchor_id", (F.col("position") - 1).alias("range"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", F.col("position").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
