"""Continuous ingest of order lines into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdeck.plans.merge import FactStore


def start_fact_ingest(lines: DataFrame, location: str, checkpoint: str, available_now: bool = True):
    """Upsert every micro-batch of ``lines`` into the fact store at ``location``.

    The micro-batch id is its name in the store: a batch replayed after a
    restart is skipped if it was applied, and applied as new if it was not. Exact repeats and older versions are absorbed because
    the newest version of a line always wins; lines that never parse land
    in the store's rejects.
    """
    store = FactStore(lines.sparkSession, location)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, [f"micro-batch {batch_id}"])

    writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
