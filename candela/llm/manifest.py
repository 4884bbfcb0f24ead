"""Merkle manifest of a table: one digest that stands for all rows, and a proof for each row.

Rows become leaves, grouped and in order. Runs of neighbouring nodes are hashed into a node of the
next level until one is left in each group, its subroot; the subroots, in group order, are hashed
to the root in the same way. A row's proof lists the nodes beside its path to the root, so whoever
knows the root can check one row without the others.

Proofs are found by pointer jumping. Each node holds the siblings on the way to an ancestor, at first
its parent. Joining the nodes to themselves by that ancestor doubles the distance, so the number of
joins grows with the logarithm of the tree's height.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

WIDTH = 8
_TOP = -1  # the tree over the subroots


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: of each value ``-`` if null, else its size in UTF-8 bytes, ``:`` and the value as text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on a path, from the leaf to the root and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def number_rows(rows: DataFrame, folder: str, group: str, order: Sequence[str]) -> DataFrame:
    """Store rows in order and add ``at``, their place within the group from 0, and ``size``, the group's rows.

    Rows are dealt to tasks by range, so a group may be as large as the table.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("at", F.monotonically_increasing_id())
    placed.write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", 33))
    parts = stored.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    shift = F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")
    parts = parts.select(group, "part", shift.alias("shift"), F.sum("n").over(whole).alias("size"))
    return stored.join(parts, [group, "part"]).withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")


def _name(tree: Column, level: Column, at: Column, size: Column, trees: int) -> Column:
    """A node's name; a subroot has that of its leaf in the top tree, the root has none."""
    own = F.struct(tree.alias("tree"), level.alias("level"), at.alias("at"))
    subroot = F.struct(F.lit(_TOP).cast("long").alias("tree"), F.lit(0).alias("level"), tree.alias("at"))
    return F.when(size > 1, own).when((tree != _TOP) & F.lit(trees > 1), subroot)


def _levels(nodes: DataFrame, folder: str, size: int, trees: int) -> list[DataFrame]:
    """Runs of each level of the trees whose leaves are ``tree, at, size, digest``; the largest has ``size``."""
    found: list[DataFrame] = []
    while not found or size > 1:
        level = len(found)
        runs = nodes.groupBy("tree", "size", F.floor(F.col("at") / WIDTH).alias("run")).agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("run_nodes"))
        runs = runs.select("tree", "run", F.ceil(F.col("size") / WIDTH).alias("size"), (F.col("size") == 1).alias("lone"), F.col("run_nodes.digest").alias("nodes"))
        # a group of one row has no run to hash: the leaf is the subroot
        runs = runs.withColumn("digest", F.when(F.col("lone"), F.col("nodes")[0]).otherwise(F.sha2(F.array_join("nodes", ""), 256)))
        up = _name(F.col("tree"), F.lit(level + 1), F.col("run"), F.col("size"), trees)
        runs.withColumn("up", up).withColumn("level", F.lit(level)).write.parquet(f"{folder}/{level}")
        found.append(nodes.sparkSession.read.parquet(f"{folder}/{level}"))
        nodes = found[-1].where("size > 1").select("tree", F.col("run").alias("at"), "size", "digest")
        size = -(-size // WIDTH)
    return found


def _beside(nodes: Column, at: Column) -> Column:
    """The siblings of one node of a run."""
    part = lambda start, length: F.array_join(F.slice(nodes, start, length), "")
    return F.struct(part(F.lit(1), at).alias("left"), part(at + 2, F.lit(WIDTH)).alias("right"))


def _roots() -> list[Column]:
    """The subroot and the root, in the runs that hash to them."""
    subroot = (F.col("tree") != _TOP) & (F.col("size") == 1)
    return [F.when(subroot, F.col("digest")).alias("subroot"), F.when(F.col("up").isNull(), F.col("digest")).alias("root")]


def prove(leaves: DataFrame, work_dir: str, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with a leaf digest; see :func:`fold` for paths.

    Groups are ordered by value with null first, rows within a group by ``key``, null first, and then
    by leaf, so repeated keys give one result whatever the order of the input; repeated rows are
    leaves of their own. All columns are kept, so none may have one of the added names. An empty
    table has no root and gives no rows. ``work_dir`` has to be new.
    """
    spark = leaves.sparkSession
    rows = leaves.select(F.struct(F.col(group).alias("value")).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*leaves.columns).alias("row"))
    rows = number_rows(rows, f"{work_dir}/leaves", "group", ["key", "digest"])
    sizes = rows.groupBy("group").agg(F.max("size").alias("leaves")).withColumn("all", F.lit(0))
    numbered = number_rows(sizes, f"{work_dir}/groups", "all", ["group"]).select("group", F.col("at").alias("tree"), "leaves")
    trees, largest = numbered.agg(F.count("*"), F.coalesce(F.max("leaves"), F.lit(0))).first()
    rows = rows.join(numbered.drop("leaves"), "group")

    low = _levels(rows.select("tree", "at", "size", "digest"), f"{work_dir}/low", largest, trees)
    subroots = low[0].where("size = 1")
    for runs in low[1:]:
        subroots = subroots.unionByName(runs.where("size = 1"))
    tops = subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("size"), "digest")
    high = _levels(tops, f"{work_dir}/high", trees, trees) if trees > 1 else []

    jumps = None
    for runs in low[1:] + high:
        nodes = runs.select("*", F.posexplode("nodes").alias("place", "node")).select(
            F.struct("tree", "level", (F.col("run") * WIDTH + F.col("place")).alias("at")).alias("name"),
            "up", F.array(_beside(F.col("nodes"), F.col("place"))).alias("path"), *_roots(),
        )
        jumps = nodes if jumps is None else jumps.unionByName(nodes)
    none = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    first = low[0].select("tree", "run", "lone", "nodes", "up", none.alias("path"), *_roots())
    if jumps is not None:
        distance, height, step = 1, len(low) - 1 + len(high), 0
        while True:
            jumps.write.parquet(f"{work_dir}/jumps/{step}")
            jumps = spark.read.parquet(f"{work_dir}/jumps/{step}")
            if distance >= height:
                break
            jumps, distance, step = _jump(jumps), distance * 2, step + 1
        first = _jump(first, jumps)

    run, place = F.floor(F.col("at") / WIDTH).alias("run"), F.pmod("at", F.lit(WIDTH)).cast("int").alias("place")
    own = F.when(F.col("lone"), none).otherwise(F.array(_beside(F.col("nodes"), F.col("place"))))
    return rows.select("row", "tree", run, place).join(first, ["tree", "run"]).select("row.*", "subroot", "root", F.concat(own, "path").alias("path"))


def _jump(nodes: DataFrame, ancestors: DataFrame | None = None) -> DataFrame:
    """Lengthen the paths of nodes by those of the ancestors that they reach."""
    above = (nodes if ancestors is None else ancestors).select(F.struct("up", "path", "subroot", "root").alias("above"), F.col("name").alias("reached"))
    joined = nodes.join(above, F.col("up") == F.col("reached"), "left")
    longer = {
        "path": F.when(F.col("above").isNull(), F.col("path")).otherwise(F.concat("path", "above.path")),
        "subroot": F.coalesce("subroot", "above.subroot"),
        "root": F.coalesce("root", "above.root"),
        "up": F.col("above.up"),
    }
    return joined.select(*(longer.get(c, F.col(c)).alias(c) for c in nodes.columns))
