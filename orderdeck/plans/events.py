"""Visits and funnels of users, from their events."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.functions.ratios import percent
from orderdeck.functions.rows import row_digest

QUIET_MINUTES = 30
FUNNEL = ["view", "click", "signup", "purchase"]
FUNNEL_HOURS = 24


def _timed(events: DataFrame) -> DataFrame:
    return events.where("user_id is not null and ts is not null")


def event_sessions(events: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Visits of each user: events less than ``quiet_minutes`` apart.

    Events within one slot of that length belong to one visit, so they are
    added up before a user's rows meet: at most 48 a day for the usual half
    hour, however many events there are. Rows equal in all columns count once.
    """
    once = _timed(events).select("user_id", "ts", "event_type", row_digest(events.columns).alias("row")).distinct()
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    length = quiet_minutes * 60_000_000
    slots = once.groupBy("user_id", F.floor(micros / length).alias("slot")).agg(
        F.min(micros).alias("start"), F.max(micros).alias("end"), F.count("*").alias("Events"), F.count_if(F.col("event_type") == "purchase").alias("Purchases"))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    new = F.coalesce(F.col("start") - F.lag("end").over(in_time) >= length, F.lit(True)).cast("int")
    visits = slots.withColumn("new", new).withColumn("visit", F.sum("new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return (visits.groupBy("user_id", "visit")
                  .agg(F.timestamp_micros(F.min("start")).alias("SessionStart"), F.timestamp_micros(F.max("end")).alias("SessionEnd"),
                       F.sum("Events").alias("Events"), F.sum("Purchases").alias("Purchases"))
                  .drop("visit").orderBy("user_id", "SessionStart"))


def event_funnels(events: DataFrame, steps: list[str] = FUNNEL, hours: int = FUNNEL_HOURS) -> DataFrame:
    """How many users get how far through ``steps``, in this order and within ``hours`` of the first.

    For each event it is enough to know the latest first step from which the
    steps before it were done: a later start leaves more time. Events of one
    instant never follow each other.

    A user's events are looked at in periods of the time allowed. Each period
    also gets the events of the next one, for what began in it, so no task has
    to take a busy user's whole history.
    """
    length = hours * 3_600_000_000
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    found = _timed(events).where(F.col("event_type").isin(steps)).select("user_id", micros.alias("at"), F.array_position(F.lit(steps), F.col("event_type")).alias("step")).distinct()
    period = F.floor(F.col("at") / length)
    found = found.select("*", F.explode(F.array(period, period - 1)).alias("period")).where((F.col("step") > 1) | (F.col("period") == period))
    earlier = Window.partitionBy("user_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("since", F.when(F.col("step") == 1, F.col("at")))
    for step in range(2, len(steps) + 1):
        start = F.max(F.when(F.col("step") == step - 1, F.col("since"))).over(earlier)
        found = found.withColumn("_start", start).withColumn(
            "since", F.when(F.col("step") == step, F.when(F.col("at") - F.col("_start") <= length, F.col("_start"))).otherwise(F.col("since"))).drop("_start")
    furthest = found.where("since is not null").groupBy("user_id").agg(F.max("step").alias("furthest"))
    users = furthest.agg(*[F.count_if(F.col("furthest") >= n).alias(f"users_{n}") for n in range(1, len(steps) + 1)])
    rows = F.array(*[F.struct(F.lit(n).alias("Step"), F.lit(name).alias("EventType"), F.col(f"users_{n}").alias("Users")) for n, name in enumerate(steps, 1)])
    return users.select(F.inline(rows), F.col("users_1").alias("first")).select("Step", "EventType", "Users", percent("Users", "first").alias("PctOfFirst")).orderBy("Step")
