"""Near-duplicate vectors by a subspace pigeonhole join.

For unit vectors, cosine >= c means a squared distance of at most 2 - 2c.
Vectors are rotated and cut into blocks of a few dimensions. If each block
exceeded its share of that budget (shares go by dimensions), so would the
sum; a close pair is therefore within the share in one block at least. Each
block is a range join: vectors go to cells along the block's first
coordinate, one range wide, and also to the next cell. Pairs within a block's
share are candidates, and cosine in double precision decides.

Blocks are compared in whole numbers, so every task gets the same distances,
and a pair counts only in the first block that finds it. Tasks return counts
and connecting links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.meeting import meeting_tasks
from orderdeck.operators.components import connected_components
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

BLOCK_DIMENSIONS = 16
TASK_ROWS = 40_000
STEPS = 2 ** 14  # whole-number steps of one unit of length


def _blocks(dimensions: int) -> list[slice]:
    return [slice(i, min(i + BLOCK_DIMENSIONS, dimensions)) for i in range(0, dimensions, BLOCK_DIMENSIONS)]


def _rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation: it spreads the distance of any pair over all blocks."""
    q, _ = np.linalg.qr(np.random.default_rng(17).standard_normal((dimensions, dimensions)))
    return q


def _reach(block: slice, dimensions: int, min_cosine: float) -> float:
    """A block's distance limit in steps, with room for rounding."""
    share = (block.stop - block.start) / dimensions
    return np.sqrt((2 - 2 * min_cosine) * share) * STEPS + np.sqrt(block.stop - block.start) + 1


def _in_steps(unit: np.ndarray) -> np.ndarray:
    return np.rint(unit @ _rotation(unit.shape[1]) * STEPS)


def _unit(flat: np.ndarray, rows: int) -> np.ndarray:
    wide = flat.astype(np.float64).reshape(rows, -1)
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _close_pairs(unit: np.ndarray, steps: np.ndarray, left: np.ndarray, right: np.ndarray, block: int,
                 min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (one of ``left``, one of ``right``) that this block is the first to find."""
    parts = _blocks(unit.shape[1])
    limits = [_reach(part, unit.shape[1], min_cosine) ** 2 for part in parts]
    inner = steps[:, parts[block]]
    square = (inner ** 2).sum(1)
    one = np.ones(len(inner))
    # One product gives all distances; single precision needs some room, so
    # what it lets through is measured again in whole numbers.
    rows = np.column_stack([-2 * inner, square, one]).astype(np.float32)[left]
    columns = np.column_stack([inner, one, square]).astype(np.float32)[right].T.copy()
    room = limits[block] * 1.001 + 1000
    for first in range(0, len(left), 256):
        i, j = np.divmod(np.flatnonzero(rows[first:first + 256] @ columns <= room), max(1, len(right)))
        i, j = left[first + i], right[j]
        for cut in range(0, len(i), 100_000):
            a, b = i[cut:cut + 100_000], j[cut:cut + 100_000]
            within = ((inner[a] - inner[b]) ** 2).sum(1) <= limits[block]
            a, b = a[within], b[within]
            keep = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            a, b = a[keep], b[keep]
            for earlier in range(block):
                new = ((steps[a, parts[earlier]] - steps[b, parts[earlier]]) ** 2).sum(1) > limits[earlier]
                a, b = a[new], b[new]
            yield a, b


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of one task: weight of new neighbours per vector, and a link for each join of two groups."""
    unit = _unit(np.concatenate(rows["vector"].to_numpy()), len(rows))
    steps, ids, copies = _in_steps(unit), rows["id"].to_numpy(), rows["copies"].to_numpy()
    home, part = rows["home"].to_numpy(bool), rows["part"].to_numpy()
    part_a, part_b, block = int(rows["part_a"].iloc[0]), int(rows["part_b"].iloc[0]), int(rows["block"].iloc[0])
    own, other = np.flatnonzero(home & (part == part_a)), np.flatnonzero(home & (part == part_b))
    guest_a, guest_b = np.flatnonzero(~home & (part == part_a)), np.flatnonzero(~home & (part == part_b))
    meetings = [(own, other, part_a == part_b), (guest_a, other, False)]
    if part_a != part_b:
        meetings.append((guest_b, own, False))
    links, group, found = np.zeros(len(rows), np.int64), np.arange(len(rows)), []
    for left, right, same in meetings:
        for a, b in _close_pairs(unit, steps, left, right, block, min_cosine):
            if same:
                a, b = a[a < b], b[a < b]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while len(a := a[apart := group[a] != group[b]]):
                b = b[apart]
                found.append((ids[a[0]], ids[b[0]]))
                group[group == group[b[0]]] = group[a[0]]
    linked = np.flatnonzero(links)
    ends = np.array(found, np.int64).reshape(-1, 2)
    return pd.DataFrame({
        "a": np.concatenate([ids[linked], ends[:, 0]]), "b": np.concatenate([ids[linked], ends[:, 1]]),
        "links": np.concatenate([links[linked], np.zeros(len(ends), np.int64)])})


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           min_cosine: float = 0.9) -> DataFrame:
    """Link vectors of cosine ``min_cosine`` or more and group what links connect.

    Returns, for every row of ``vectors``, ``vec_id``, ``n_links`` (other
    rows linked directly) and ``component_id`` (the smallest id reached,
    itself included). Vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing, and so do vectors of different
    length with each other. Equal vectors are compared once and counted as
    often as they occur. A null id takes part under the largest possible id,
    so it names a group only if no other member has an id; other columns are
    not read.
    """
    spark = vectors.sparkSession
    value = F.col(embedding).cast("array<double>")
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(value, lambda x: x != 0)
    largest = F.lit(2 ** 63 - 1)
    rows = persist_table(vectors.select(F.col(vec_id).alias("vec_id"), F.coalesce(F.col(vec_id), largest).alias("id"),
                                        F.when(F.coalesce(usable, F.lit(False)), value).alias("vector")),
                         fresh_location(spark, "vectors"))
    distinct = persist_table(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                             fresh_location(spark, "distinct-vectors"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch["vector"].offsets.to_numpy())
            for dimensions in np.unique(size):
                own = batch.filter(pa.array(size == dimensions))
                steps = _in_steps(_unit(own["vector"].flatten().to_numpy(), len(own)))
                for block, part in enumerate(_blocks(dimensions)):
                    cell = np.floor(steps[:, part.start] / _reach(part, dimensions, min_cosine)).astype(np.int64)
                    for next_cell in (0, 1):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([f"{dimensions}/{block}/{c}" for c in cell + next_cell]), pa.array(np.full(len(own), block, np.int32)),
                             pa.array(np.full(len(own), not next_cell)), own["vector"], own["id"], own["copies"]],
                            names=["cell", "block", "home", "vector", "id", "copies"])

    dealt = distinct.mapInArrow(deal, "cell string, block int, home boolean, vector array<double>, id long, copies long")
    found = persist_table(
        meeting_tasks(dealt.withColumn("spread", F.xxhash64("vector")), "cell", TASK_ROWS)
        .groupBy("cell", "part_a", "part_b").applyInPandas(lambda rows: _compare(rows, min_cosine), "a long, b long, links long"),
        fresh_location(spark, "vector-links"))
    groups = connected_components(distinct.select("id"), found.where("links = 0").select("a", "b"), "id")
    counts = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    known = distinct.join(groups, "id").join(counts, "id", "left").select(
        "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.nullif(F.coalesce("component", "id"), largest).alias("component_id"))
