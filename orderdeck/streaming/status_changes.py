"""Order-status transitions of lines across extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.streaming.line_state import changed_lines, read_log, start_log

TRANSITIONS = "OrderItemId long, FromStatus string, ToStatus string, Times long"


def _transitions(versions: str, times: int) -> Column:
    """Each step from one status to a different one, NULL equal to NULL, counted ``times``."""
    status = F.transform(versions, lambda v: v["OrderStatus"])
    steps = F.greatest(F.size(versions) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(status, 1, steps), F.slice(status, 2, steps), lambda a, b: F.struct(
        a.alias("FromStatus"), b.alias("ToStatus"), F.lit(times).cast("long").alias("Times")))
    return F.filter(pairs, lambda p: ~p["FromStatus"].eqNullSafe(p["ToStatus"]))


def status_transitions(lines: DataFrame) -> DataFrame:
    """A stream of transitions: those of the lines touched, less what was counted of them before."""
    return (changed_lines(lines, ["OrderStatus"])
            .select("OrderItemId", F.inline(F.concat(_transitions("before", -1), _transitions("now", 1)))))


def start_status_changes(lines: DataFrame, path: str, checkpoint: str):
    """Log the transitions that each micro-batch of ``lines`` brings in ``path``."""
    return start_log(status_transitions(lines), path, checkpoint)


def transition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per (FromStatus, ToStatus): transitions and distinct lines, from the log in ``path``."""
    per_line = (read_log(spark, path, TRANSITIONS).groupBy("OrderItemId", "FromStatus", "ToStatus")
                .agg(F.sum("Times").alias("_times")).where("_times > 0"))
    return (per_line.groupBy("FromStatus", "ToStatus")
                    .agg(F.sum("_times").alias("Transitions"), F.count(F.lit(1)).alias("Lines"))
                    .orderBy(F.desc("Transitions"), "FromStatus", "ToStatus"))
