"""Dealing documents into shards on a consistent-hash ring with bounded loads.

The ring is cut into cells. Every shard sits on it at many points (virtual
nodes), and a document belongs to the first point clockwise from its cell.
No shard takes more than its bound: documents over it continue clockwise to
the next shard with room. Only overflowing documents leave the shard the ring
gives them, so a change of the shards or the documents moves few.

The documents of each cell are counted by Spark; walking the ring needs only
these counts, whose number is fixed by ``CELL_BITS``. Each document then looks
up its place by its cell and its rank there.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 14
POINTS = 160  # virtual nodes of a shard


def ring_owners(shards: int) -> list[int]:
    """The shard that owns each cell of the ring."""
    cells = 1 << CELL_BITS
    points: dict[int, int] = {}
    for shard in range(shards):
        for point in range(POINTS):
            at = int.from_bytes(blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()) % cells
            points.setdefault(at, shard)
    owners, owner = [0] * cells, points[min(points)]
    for cell in reversed(range(cells)):
        owner = owners[cell] = points.get(cell, owner)
    return owners


def walk_ring(counts: dict[int, int], shards: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each cell go: cell, first and last rank, shard, and slot of the first.

    With no slack the bounds add up to the number of documents, so shards
    differ by one at most; with slack each may hold that much over the mean.
    """
    total, owners = sum(counts.values()), ring_owners(shards)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    if slack:
        room = [int(total / shards * (1 + slack)) + 1] * shards
    filled, places, over = [0] * shards, [], []

    def place(cell: int, first: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - filled[shard])
        if taken:
            places.append((cell, first, first + taken - 1, shard, filled[shard]))
            filled[shard] += taken
        return taken

    for cell in sorted(counts):
        taken = place(cell, 0, counts[cell], owners[cell])
        if taken < counts[cell]:
            over.append((cell, taken))
    for cell, first in over:
        at = cell
        while first < counts[cell]:
            at = (at + 1) % len(owners)
            first += place(cell, first, counts[cell] - first, owners[at])
    return places


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0, doc_id: str = "doc_id", copies_apart: bool = False) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps) to every row.

    The place on the ring comes from the id alone. Rows that share an id, or
    have none, share a cell; within it, order follows the id and then all
    columns, so equal rows may swap slots. With ``copies_apart``, equal rows are
    numbered and each number has a place of its own, so that a reader doesn't
    meet the same document twice in a row. Existing columns named ``shard`` or
    ``slot`` are replaced. An empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    columns, position = docs.columns, F.xxhash64(doc_id)
    if copies_apart:
        equal = Window.partitionBy(doc_id, F.xxhash64(*columns)).orderBy(doc_id)
        docs = docs.withColumn("_copy", F.row_number().over(equal))
        # The first copy stays where the document alone would be.
        position = F.when(F.col("_copy") == 1, position).otherwise(F.xxhash64(doc_id, "_copy"))
    cell = F.shiftrightunsigned(position, 64 - CELL_BITS)
    counts = {r.cell: r["count"] for r in docs.select(cell.alias("cell")).groupBy("cell").count().collect()}
    places = docs.sparkSession.createDataFrame(
        walk_ring(counts, shards, slack), "_cell long, _first long, _last long, shard int, _slot long")
    in_cell = Window.partitionBy("_cell").orderBy("_position", doc_id, F.xxhash64(*columns))
    ranked = (docs.withColumns({"_position": position, "_cell": cell})
                  .withColumn("_rank", F.row_number().over(in_cell) - 1))
    # Broadcast: a row per cell and cut, 2**CELL_BITS plus a few hundred.
    return (ranked.join(F.broadcast(places), ["_cell"])
                  .where("_rank between _first and _last")
                  .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
                  .select(*columns, "shard", "slot"))
