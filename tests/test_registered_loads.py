"""The load jobs as a scheduler calls them: a session and a folder."""

from __future__ import annotations

from orderdeck import jobs
from orderdeck import schema as S


def test_incremental_merge_gives_the_fact(spark, odd):
    columns = [c for c in S.FACT_COLUMNS if c not in ("RegionKey", "ShippingModeKey")]
    merged, loaded = jobs.incremental_fact_merge(spark, odd).select(*columns), jobs.fact_orders(spark, odd).select(*columns)
    assert merged.count() == loaded.count()
    assert merged.exceptAll(loaded).isEmpty() and loaded.exceptAll(merged).isEmpty()
