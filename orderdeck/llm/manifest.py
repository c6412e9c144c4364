"""A Merkle manifest of a dataset, with a proof for every row.

The rows of each group are the leaves of a tree: every ``RUN`` consecutive
nodes have a parent, whose digest covers theirs, up to one node for the group.
The groups' nodes are the leaves of one more tree, whose root stands for the
whole dataset. A row's proof is what its digest must be joined with, level by
level, to give the root again.

Proofs are found by pointer jumping. Every node starts with the segment of
siblings that takes it to its parent. Joining the nodes with themselves puts
the segment of the node reached behind its own, so the distance doubles each
time and a tree of ``h`` levels takes ``log2(h)`` joins. Leaves are joined
last: those of a run share the segments of their parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.places import sorted_groups, with_places
from orderdeck.operators.positions import global_positions
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

RUN = 16
TOP = -1  # number of the tree over the groups
MEET = 256  # nodes that meet one copy of an ancestor in a join


def row_digest(*fields: Column) -> Column:
    """SHA-256 over all fields: ``-`` for null, otherwise length in bytes, ``:`` and value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)


def _id(tree: Column | str, level: Column | int, place: Column | str) -> Column:
    as_column = lambda x: F.col(x) if isinstance(x, str) else F.lit(x)
    return F.struct(as_column(tree).cast("long").alias("tree"), as_column(level).cast("int").alias("level"), as_column(place).cast("long").alias("place"))


def _run_id(level: Column | int) -> Column:
    """Id of a run: the last one of a group's tree is a leaf of the tree over the groups."""
    last = (F.col("rows") == 1) & (F.col("tree") != TOP)
    return F.when(last, _id(F.lit(TOP), 0, "tree")).otherwise(_id("tree", level, "place"))


def _step(children: Column, at: Column) -> Column:
    """The siblings on both sides of the child at ``at``."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(children, at + 2, F.lit(RUN)), "").alias("right"))


def _grow(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The levels above ``nodes`` (``tree``, ``place``, ``rows`` of its level, ``digest``, ``height``)."""
    levels = []
    while most > 1:
        most = -(-most // RUN)
        runs = nodes.where("rows > 1").groupBy("tree", F.expr(f"place div {RUN}").alias("run"), F.expr(f"(rows + {RUN - 1}) div {RUN}").alias("runs")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("found"), (F.max("height") + 1).alias("height"))
        nodes = persist_table(
            runs.select("tree", F.col("run").alias("place"), F.col("runs").alias("rows"), "height", F.lit(len(levels) + 1).alias("level"),
                        F.col("found.digest").alias("children")).withColumn("digest", F.sha2(F.array_join("children", ""), 256)),
            fresh_location(nodes.sparkSession, "manifest-level"))
        levels.append(nodes)
    return levels


def _segments(runs: DataFrame, top: int, height: int) -> DataFrame:
    """``id`` and ``segment`` (the steps to the root) of every run but the root, by pointer jumping."""
    root = _id(F.lit(TOP), top, F.lit(0))
    steps = runs.where(f"level > 1 or tree = {TOP}").select("*", F.posexplode("children").alias("at", "child"))
    paths = steps.select(_id("tree", F.col("level") - 1, F.col("place") * RUN + F.col("at")).alias("id"), F.nullif(_run_id(F.col("level")), root).alias("up"),
                         F.array(_step(F.col("children"), F.col("at"))).alias("segment"), (F.col("height") - 1).alias("height"))
    reach = 1
    while reach < height - 1:
        # An ancestor is met by RUN ** reach nodes; copies of it share them out.
        copies = max(1, RUN ** reach // MEET)
        far = paths.where(F.col("height") >= reach).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("segment").alias("more"),
                                                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
        paths = persist_table(
            paths.withColumn("copy", F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int")).join(far, ["up", "copy"], "left")
                 .select("id", F.col("next").alias("up"), F.concat("segment", F.coalesce("more", F.array())).alias("segment"), "height"),
            fresh_location(runs.sparkSession, "manifest-paths"))
        reach *= 2
    return paths.select("id", "segment")


def with_proofs(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row; ``leaf`` holds its digest.

    Leaves ascend by ``order`` in their group, groups by name, nulls first.
    ``path`` lists the siblings to the ``left`` and ``right`` of each node on
    the way to the root: :func:`fold` gives ``root`` from an untouched leaf.
    Rows equal in ``order`` follow their digest, so which of two equal rows
    comes first makes no difference to the tree. A single row is its own root
    and has an empty path; an empty table stays empty. Existing columns named
    ``subroot``, ``root`` or ``path`` are replaced.
    """
    spark = leaves.sparkSession
    leaves = leaves.drop("subroot", "root", "path")
    rows = leaves.select(F.struct("*").alias("row"), F.col(group).alias("name"), F.col(leaf).alias("digest"))
    stored, spans = sorted_groups(rows, "name", [F.col(f"row.{order}").asc_nulls_first(), F.col("digest")])
    groups = spans.select(F.col("_group").alias("name"), F.col("group_rows").alias("leaves")).distinct()
    groups = persist_table(global_positions(groups, [F.col("name").asc_nulls_first()], "tree").withColumn("tree", F.col("tree") - 1), fresh_location(spark, "manifest-groups"))
    count, most = groups.agg(F.count("*"), F.max("leaves")).first()
    if not count:
        return leaves.withColumns({"subroot": F.lit(""), "root": F.lit(""), "path": F.expr("cast(array() as array<struct<left:string,right:string>>)")})
    spans = spans.join(groups, F.col("_group").eqNullSafe(F.col("name"))).drop("name", "leaves")

    placed = with_places(stored, spans, "name").select("tree", "place", F.col("group_rows").alias("rows"), "digest", F.lit(0).alias("height"))
    levels = _grow(placed, most)
    done = [nodes.where("rows = 1").select("tree", "digest", "height") for nodes in [placed, *levels]]
    subroots = persist_table(reduce(DataFrame.unionByName, done), fresh_location(spark, "manifest-subroots"))
    top = _grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("rows"), "digest", "height"), count)
    root = (top[-1] if top else subroots).first()["digest"]

    spans = spans.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    placed = with_places(stored, spans, "name").select("row", "digest", "subroot", "tree", "place", F.col("group_rows").alias("rows"))
    if not levels and not top:
        return placed.select("row.*", "subroot", F.lit(root).alias("root"), F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("path"))
    runs = reduce(DataFrame.unionByName, levels + top)
    shared = (runs.where("level = 1").select(_run_id(F.lit(1)).alias("id"), "children")
                  .join(_segments(runs, len(top), len(levels) + len(top)), "id", "left").withColumnRenamed("id", "run"))
    # A leaf that is alone in its group is a leaf of the tree over the groups.
    alone = F.col("rows") == 1
    placed = placed.select("row", "subroot", F.when(alone, F.col("tree")).otherwise(F.col("place")).alias("at"),
                           F.when(alone, F.lit(TOP)).otherwise(F.col("tree")).alias("tree"), F.expr(f"if(rows = 1, {count}, rows)").alias("rows"))
    placed = placed.withColumns({"place": F.expr(f"at div {RUN}"), "rows": F.expr(f"(rows + {RUN - 1}) div {RUN}"), "at": F.expr(f"cast(at % {RUN} as int)")})
    own = F.when(F.col("children").isNotNull(), F.array(_step(F.col("children"), F.col("at")))).otherwise(F.array())
    return placed.withColumn("run", _run_id(F.lit(1))).join(shared, "run", "left").select(
        "row.*", "subroot", F.lit(root).alias("root"), F.concat(own, F.coalesce("segment", F.array())).alias("path"))
