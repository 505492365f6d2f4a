"""Merkle manifest of a dataset: one root that vouches for every row, and a
proof for each row that needs only the digests beside its path.

A tree is cut into superblocks of 2^LEVELS neighbouring nodes. Going up, each
superblock shrinks to one node, tier by tier, until a tree has a single node.
Going down, the nodes of a superblock meet the few outer digests between it and
the root in one cogroup, where local hashing, proofs and checks are all done.
No task sees more than one superblock.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import stage

LEVELS = 12
NODES = "tree string, place long, n long, digest string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str], n: int, levels: int) -> list[list[str]]:
    """The levels over neighbouring nodes of a tree that has n in theirs: each
    two become their digest, as does one left over, until one node is left or
    `levels` are built."""
    built = [nodes]
    for _ in range(min(levels, (n - 1).bit_length())):
        last = built[-1]
        built.append([digest(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return built


def beside(built: list[list[str]], k: int) -> list[str]:
    """The sibling of node k at each level, marked '<' if it stands before the
    path and '>' if after; '' where there is none."""
    path = []
    for level in built[:-1]:
        other = k ^ 1
        path.append("<>"[other > k] + level[other] if other < len(level) else "")
        k >>= 1
    return path


def fold(node: str, path: Sequence[str]) -> str:
    """The root that a leaf leads to by its siblings."""
    for step in path:
        node = digest(step[1:], node) if step[:1] == "<" else digest(node, step[1:])
    return node


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields: '-' for null, else byte count, ':' and value."""
    texts = [c.cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their place in their tree, by id, and the tree's size n. Sorted
    by ranges, so a tree of any size is spread over all tasks."""
    order = ["tree", F.col("id").asc_nulls_first(), "digest", "found"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stage(rows.withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    # One row for each tree in each sorted part.
    runs = rows.groupBy(F.col("tree").alias("t"), F.col("part").alias("p")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("t")
    earlier = tree.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({"before": F.coalesce(F.sum("rows").over(earlier), F.lit(0)), "n": F.sum("rows").over(tree)})
    rows = rows.join(runs, (F.col("tree") == F.col("t")) & (F.col("part") == F.col("p")))
    return rows.select("tree", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "n", "id", "digest", "found")


def _block(levels: int) -> Column:
    return F.shiftright("place", levels).alias("block")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes and the tiers above them; the last has one node for each tree."""

    def shrink(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree, place, n = rows.tree.iloc[0], int(rows.place.iloc[0]), int(rows.n.iloc[0])
        top = grow(rows.digest.tolist(), n, levels)[-1][0]
        return pd.DataFrame({"tree": [tree], "place": [place >> levels], "n": [-(-n >> levels)], "digest": [top]})

    tiers = [nodes]
    while len(tiers) == 1 or not tiers[-1].filter("n > 1").isEmpty():
        below = tiers[-1].select("tree", "place", "n", "digest")
        tiers.append(stage(below.groupBy("tree", _block(levels)).applyInPandas(shrink, NODES), "superblocks"))
    return tiers


def _paths(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Nodes with the way from each to the root, given that from each superblock."""

    def descend(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        built = grow(rows.digest.tolist(), int(rows.n.iloc[0]), levels)
        path = list(above.path.iloc[0])
        return rows.assign(path=[beside(built, k) + path for k in range(len(rows))])

    both = nodes.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", F.col("place").alias("block")))
    return both.applyInPandas(descend, f"{NODES}, path array<string>")


def _descend(tiers: list[DataFrame], outer: DataFrame, levels: int) -> DataFrame:
    """The way to the root from each superblock of the lowest tier, given that from each tree."""
    for nodes in tiers[-2:0:-1]:
        outer = _paths(nodes, outer, levels).select("tree", "place", "path")
    return outer


def merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    tree: str = "lang",
    key: str = "doc_id",
    now: dict[str, str] | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """Per row: its key, leaf, subroot, root, proof (the path `fold` takes from
    leaf to root), folded_root and verified.

    A leaf is the digest of a row's `fields`. Each value of `tree` has a tree of
    its own, in order of `key`, and their subroots, in order of that value, have
    one root. `now` names, for fields that may have changed since the manifest
    was made, the columns with today's values: folded_root is what those lead
    to, and verified tells whether it is the root.

    Nulls are values like any other: a null tree value comes first, and so does
    a null key. Rows with equal keys are ordered by their digest; repeated rows are
    leaves of their own, whose proofs may differ. An empty table gives no rows.
    """
    now = now or {}
    leaf = row_digest([docs[c] for c in fields])
    found = row_digest([docs[now.get(c, c)] for c in fields]) if now else leaf
    changed = F.lit(False)
    for old, new in now.items():
        changed = changed | ~docs[old].eqNullSafe(docs[new])
    # Null before all texts, and no null among the grouping keys.
    name = F.coalesce(F.concat(F.lit("="), docs[tree].cast("string")), F.lit(""))
    leaves = _placed(docs.select(name.alias("tree"), docs[key].alias("id"), leaf.alias("digest"), F.when(changed, found).alias("found")))
    # As text, since pandas would turn whole numbers beside nulls into floats.
    leaves = leaves.withColumn("id", F.col("id").cast("string"))

    tiers = _tiers(leaves, levels)
    subroots = tiers[-1].select("tree", "digest")
    # One row for each value of `tree`.
    line = Window.orderBy("tree")
    joined = subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(line) - 1).cast("long").alias("place"), F.count("*").over(Window.partitionBy()).alias("n"),
        "digest", F.col("tree").alias("name"),
    )
    joined = stage(joined, "subroots")
    top = _tiers(joined, levels)
    root = top[-1].select("digest").first()
    root = root.digest if root else ""
    start = top[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    outer = _paths(joined.select("tree", "place", "n", "digest"), _descend(top, start, levels), levels)
    outer = outer.select("place", "path").join(joined.select("place", "name", "digest"), "place")
    subroot = outer.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    outer = _descend(tiers, subroot.drop("subroot"), levels).join(subroot.select("tree", "subroot"), "tree")

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        built = grow(rows.digest.tolist(), int(rows.n.iloc[0]), levels)
        outside, tops = list(above.path.iloc[0]), above.subroot.iloc[0]
        paths = [beside(built, k) + outside for k in range(len(rows))]
        folded = [fold(new or old, path) for new, old, path in zip(rows.found, rows.digest, paths)]
        return pd.DataFrame({"id": rows.id, "leaf": rows.digest, "subroot": tops, "root": root, "proof": paths, "folded_root": folded})

    both = leaves.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", F.col("place").alias("block")))
    rows = both.applyInPandas(finish, "id string, leaf string, subroot string, root string, proof array<string>, folded_root string")
    return rows.select(F.col("id").cast(docs.schema[key].dataType).alias(key), "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
