"""Looking up which version of a record was in force at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(events: DataFrame, versions: DataFrame, key: str, at: str, since: str, latest: list[str] = ()) -> DataFrame:
    """Add to each event the version of its ``key`` in force at ``at``, and values of the latest one.

    A version holds from ``since`` on, that moment included, until the next
    one. Returns the columns of ``events``, ``version`` (a struct of the
    columns of ``versions`` but ``key``, null if none was in force) and
    ``latest`` (a struct of the columns named ``latest``, null if the key has
    no version). Events that share key and time are copies; one of them stays.

    Versions and events are merged in order of time, so no event is ever
    paired with all versions of its key.
    """
    details = F.struct(*[c for c in versions.columns if c != key])
    both = (events.select(key, F.col(at).alias("_at"), F.lit(1).alias("_event"), F.struct("*").alias("_row"))
                  .unionByName(versions.select(key, F.col(since).alias("_at"), F.lit(0).alias("_event"), details.alias("_version")), allowMissingColumns=True))
    in_time = Window.partitionBy(key).orderBy("_at", "_event")
    whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = both.select(
        "_event", "_row", F.last("_version", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("version"),
        F.last("_version", ignorenulls=True).over(whole).alias("_last"),
        F.coalesce((F.lag("_event").over(in_time) == 1) & (F.lag("_at").over(in_time) == F.col("_at")), F.lit(False)).alias("_copy"))
    found = known.where("_event = 1 and not _copy")
    newest = F.when(F.col("_last").isNotNull(), F.struct(*[F.col(f"_last.{c}").alias(c) for c in latest])) if latest else F.lit(None)
    return found.select("_row.*", "version", newest.alias("latest"))
