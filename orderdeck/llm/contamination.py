"""Finding benchmark items inside documents by size-partitioned MinHash sketches.

An item is contained in a document when the document holds most of the item's
word shingles; how much else it holds does not matter. Items are partitioned
by their number of shingles, and each partition has its own sketch length:
the smallest hash values of an item, one more than the shingles it may miss.
A document that contains the item must then hold a value of the sketch, so
the search over the sketches loses nothing. Candidates are verified on the
shingles themselves. An item of fewer words than a shingle is searched for by
runs of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.textbatch import Words, slices
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

BLOCK_SHINGLES = 1_000_000  # item shingles held in a task's memory at a time (8 MB of hashes)


def _shingle_texts(words: Words, row: int, size: int) -> set[bytes]:
    """The distinct shingles of one text."""
    first, last = words.first[row], words.first[row + 1]
    if first == last:
        return set()
    buf = words.buf[words.start[first]:words.start[last - 1] + words.length[last - 1]].tobytes()
    parts = buf.split(b" ")
    return {b" ".join(parts[i:i + size]) for i in range(max(1, len(parts) - size + 1))}


def sketch_length(shingles: int, min_containment: float) -> int:
    """Sketch length of the partition of items with up to ``shingles`` distinct shingles.

    Partitions double in size; the largest item of a partition sets the length.
    """
    upper = 1 << max(0, int(shingles - 1).bit_length())
    return min(shingles, upper - int(np.ceil(min_containment * upper - 1e-9)) + 1)


class _Items:
    """Texts and sketches of a block of items."""

    def __init__(self, rows: list, size: int, min_containment: float):
        self.ids, self.shingles, values, owners = [], [], [], []
        for row in rows:
            words = Words(next(slices(pa.array([row.text], pa.string()))))
            hashes = np.unique(words.shingle_hashes(size)[0])
            sketch = hashes[:sketch_length(len(hashes), min_containment)]
            values.append(sketch)
            owners.append(np.full(len(sketch), len(self.ids)))
            self.ids.append(row.item_id)
            self.shingles.append(_shingle_texts(words, 0, size))
        order = np.argsort(np.concatenate([np.zeros(0, np.uint64), *values]), kind="stable")
        self.values = np.concatenate([np.zeros(0, np.uint64), *values])[order]
        self.owners = np.concatenate([np.zeros(0, np.int64), *owners])[order]
        # One bit for each possible top 22 bits of a sketch value: most
        # shingles of a document are ruled out by one look.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.values >> np.uint64(42)] = True


def _by_run(rows: list, size: int, min_containment: float) -> list[tuple[int, _Items]]:
    """Items by the number of words in their shingles: ``size``, or all words of a shorter item."""
    runs: dict[int, list] = {}
    for row in rows:
        words = len(Words(next(slices(pa.array([row.text], pa.string())))).start)
        if words:
            runs.setdefault(min(words, size), []).append(row)
    return [(run, _Items(part, run, min_containment)) for run, part in sorted(runs.items())]


def _find(batch: pa.RecordBatch, items: _Items, size: int, min_containment: float) -> Iterator[tuple]:
    done = 0
    for texts in slices(batch["text"]):
        words = Words(texts)
        hashes, counts = words.shingle_hashes(size)
        hit = np.flatnonzero(items.seen[hashes >> np.uint64(42)])
        low = np.searchsorted(items.values, hashes[hit], "left")
        high = np.searchsorted(items.values, hashes[hit], "right")
        hit, low, high = hit[high > low], low[high > low], high[high > low]
        rows = np.searchsorted(np.cumsum(counts), hit, "right")
        for row in np.unique(rows):
            have = _shingle_texts(words, row, size)
            near = np.unique(np.concatenate([items.owners[a:b] for a, b in zip(low[rows == row], high[rows == row])]))
            for item in near:
                share = len(items.shingles[item] & have) / len(items.shingles[item])
                if share >= min_containment:
                    yield batch["doc_id"][done + int(row)].as_py(), items.ids[item], share, len(items.shingles[item])
        done += len(texts)


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_containment: float = 0.8) -> DataFrame:
    """Every item that a document contains, whatever the document's length.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read. Returns ``doc_id``, ``item_id``,
    ``containment`` (share of the item's distinct shingles that the document
    holds) and ``item_shingles``, for shares of ``min_containment`` or more.
    Words are compared with A-Z in lower case and any white space between
    them. An item of fewer words than a shingle is one shingle, found wherever
    its words follow each other; one common word is thus in many documents. Null and empty texts match nothing.
    Repeated documents are each reported.

    Items are read in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    words = F.size(F.split("text", r"[\x20\x09-\x0D]+"))
    numbered = items.where("text is not null").select("item_id", "text", words.alias("words"))
    total = numbered.agg(F.sum("words")).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES) or 1
    schema = "doc_id long, item_id long, containment double, item_shingles int"
    found = None
    for block in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(_by_run(rows, shingle_words, min_containment))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [hit for run, items in sent.value for hit in _find(batch, items, run, min_containment)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "containment", "item_shingles"), hit)) for hit in hits],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64()), ("item_shingles", pa.int32())]))

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def clean_documents(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_containment: float = 0.8) -> DataFrame:
    """``docs`` without those that contain an item; a row without an id is judged with the others without one."""
    found = persist_table(contained_items(docs, items, shingle_words, min_containment).select("doc_id").distinct(),
                          fresh_location(docs.sparkSession, "contaminated"))
    return docs.join(found.withColumnRenamed("doc_id", "_found"), F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti").select(docs.columns)
