"""Merkle manifest of a table: one digest for all rows, and a short proof for each that it is still as it was.

Every group of rows (a source, say) has a tree, and a last tree joins the groups' roots. Up to three neighbouring nodes become one
of the next level. Only every fourth level is kept in the shared folder. To extract proofs, the three levels between are computed
anew for one subtree of up to 81 kept nodes at a time, read for their siblings and forgotten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.storage import stored, with_position

RUN, LEVELS = 3, 4
_WIDTH = RUN**LEVELS
_PATH = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """The kept levels of the groups' trees and of the tree above them, lowest first."""

    groups: list[DataFrame]
    above: list[DataFrame]


def row_digest(*columns: str) -> Column:
    """Digest of a row's values. Each is preceded by its length in bytes, so rows with other values have other input; `-` is null."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _height(size: str) -> Column:
    """How many of the next LEVELS levels a tree with so many nodes still has."""
    return sum((F.col(size) > RUN**i).cast("int") for i in range(LEVELS))


def _next_level(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, RUN), ""), 256))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree: its kept nodes in order, and all its levels computed from them."""
    others = [c for c in nodes.columns if c not in ("tree", "at", "size")]
    grouped = (nodes.groupBy("tree", F.expr(f"at div {_WIDTH}").alias("parent"))
               .agg(F.sort_array(F.collect_list(F.struct("at", *others))).alias("nodes"), F.first("size").alias("size")))
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), _height("size"))
    lowest = F.array(F.transform("nodes", lambda x: x["digest"]))
    levels = F.aggregate(steps, lowest, lambda known, _: F.concat(known, F.array(_next_level(F.element_at(known, -1)))))
    return grouped.withColumns({"steps": steps, "levels": levels})


def _kept_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every fourth level of the trees over (tree, at, size, digest), up to the roots."""
    levels = [stored(leaves, "manifest")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        root = F.element_at(F.element_at("levels", -1), 1)
        levels.append(stored(_subtrees(levels[-1]).select("tree", F.col("parent").alias("at"), F.ceil(F.col("size") / _WIDTH).alias("size"),
                                                          root.alias("digest")), "manifest"))
        largest = -(-largest // _WIDTH)
    return levels


def build_manifest(rows: DataFrame, group: str, key: str) -> Manifest:
    """Build and store the trees over `rows`, which carry their `digest`.

    Rows stand in the order of `key` within their group, groups in the order of their values; nulls come first and form a group of
    their own. Rows with equal keys stand in the order of their digests. All columns are kept with the leaves, so select
    only those that proofs should carry; any names will do. A table without rows has no root.
    """
    rows = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), "digest", F.struct(*rows.columns).alias("row"))
    ordered = with_position(rows, "group", "key", "digest", purpose="manifest-order")
    spans = ordered.groupBy(F.col("group").alias("name")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    leaves = (ordered.join(spans, ordered["group"].eqNullSafe(spans["name"]))
              .select("tree", (F.col("position") - F.col("tree")).alias("at"), "size", "digest", "row"))
    groups = _kept_levels(leaves)
    roots = with_position(groups[-1].select(F.col("tree").alias("below"), "digest"), "below", purpose="manifest-order")
    n_groups = roots.agg(F.count(F.lit(1)).alias("size"))  # one row
    top = roots.crossJoin(F.broadcast(n_groups)).select(F.lit(0).cast("long").alias("tree"), F.col("position").alias("at"), "size", "digest", "below")
    return Manifest(groups, _kept_levels(top))


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes with what lies beside their way up; `tops` holds the same of the highest ones, as (tree, parent, path, ...)."""
    for nodes in reversed(levels[:-1]):
        lowest = nodes is levels[0]
        own = [c for c in nodes.columns if c not in ("tree", "size") and (lowest or c == "at")]
        above = [c for c in tops.columns if c not in ("tree", "parent", "path")]

        def beside(i: Column, step: Column) -> Column:
            level, at = F.get("levels", step), F.floor(i / F.get(F.array(*[F.lit(RUN**s) for s in range(LEVELS)]), step)).cast("int")
            return F.struct(F.array_join(F.slice(level, at - at % RUN + 1, at % RUN), "").alias("before"),
                            F.array_join(F.slice(level, at + 2, RUN - 1 - at % RUN), "").alias("after"))

        node = lambda x, i: F.struct(*[x[c].alias(c) for c in own],
                                     F.concat(F.transform("steps", lambda step: beside(i, step)), "path").alias("path"))
        tops = (_subtrees(nodes).join(tops, ["tree", "parent"]).select("tree", *above, F.explode(F.transform("nodes", node)).alias("node"))
                .select("tree", *above, "node.*"))
        tops = tops if lowest else tops.withColumnRenamed("at", "parent")
    return tops


def proofs(manifest: Manifest) -> DataFrame:
    """One row for each leaf: the `row` with its columns, its `digest`, `subroot` (the root of its group), `root`, and `path`: what lies
    before and after it, and then the nodes above it, in each run on the way to the root."""
    path = F.array().cast(_PATH)
    top = manifest.above[-1].select("tree", F.lit(0).cast("long").alias("parent"), F.col("digest").alias("root"), path.alias("path"))
    if len(manifest.above) == 1:  # a single group
        roots = manifest.above[0].select("below", "digest", F.col("digest").alias("root"), path.alias("path"))
    else:
        roots = _with_paths(manifest.above, top)
    roots = roots.select(F.col("below").alias("tree"), F.lit(0).cast("long").alias("parent"), F.col("digest").alias("subroot"), "root", "path")
    if len(manifest.groups) == 1:  # no group has two rows
        return manifest.groups[0].join(roots.drop("parent"), "tree").drop("tree", "at", "size")
    return _with_paths(manifest.groups, roots).drop("tree", "at")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path; it equals the manifest's root only if the row is unchanged."""
    return F.aggregate(path, digest, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""), 256)
