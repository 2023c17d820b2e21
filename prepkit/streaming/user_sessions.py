"""A streaming job that keeps a table of user sessions current.

An event counts however late it comes: it may lengthen a session, join two or make an earlier one. Each
micro-batch is merged with DataFrame operations:

1. its events are stored by day and reduced to stretches of activity;
2. stretches and known sessions of the same users are joined where no longer gap is left between them;
3. only sessions that got a new event are counted again, from the stored events of their days.

There is no limit on lateness and no state besides the two tables. Source offsets are checkpointed by the
stream, and a batch that was published before a stop is not applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.operators.timelines import sessions
from prepkit.session import save_table
from prepkit.sources.versions import VersionedTable, part_of, touched_parts

GAP_SECONDS = 6 * 3600
EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long"
SESSION_SCHEMA = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long"


class SessionTable:
    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = GAP_SECONDS):
        self.gap = gap_seconds
        self.events = VersionedTable(spark, f"{root}/events", EVENT_SCHEMA)
        self.sessions = VersionedTable(spark, f"{root}/sessions", SESSION_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of events; one that was applied before changes nothing."""
        if batch_id in self.sessions.versions():
            return
        fresh = save_table(batch.select("event_id", "ts", "user_id").dropna().distinct()
                           .withColumn("part", F.unix_date(F.to_date("ts"))), "events")
        self.events.publish(fresh, batch_id)
        active = save_table(sessions(fresh, "user_id", "ts", "event_id", self.gap).withColumn("part", part_of("user_id")), "active")
        known = self.sessions.current(touched_parts(active))
        merged = save_table(self._merged(known, active.drop("part", "events")), "merged")
        counted = merged.filter("grown").drop("events").join(self._counts(merged.filter("grown")), ["user_id", "session_start"])
        self.sessions.publish(merged.filter("not grown").unionByName(counted).drop("grown")
                              .withColumn("part", part_of("user_id")), batch_id)

    def _merged(self, known: DataFrame, active: DataFrame) -> DataFrame:
        """Sessions and stretches joined into sessions; ``grown`` marks those with a new event."""
        both = known.withColumn("grown", F.lit(False)).unionByName(
            active.withColumns({"events": F.lit(None).cast("long"), "grown": F.lit(True)}))
        in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end", "grown")
        reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        begins = reached.isNull() | (F.col("session_start") > reached + F.make_dt_interval(secs=F.lit(self.gap)))
        first = F.max(F.when(F.col("_begins"), F.col("session_start"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
        return both.withColumn("_begins", begins).withColumn("_start", first).groupBy("user_id", "_start").agg(
            F.max("session_end").alias("session_end"), F.max("events").alias("events"), F.max("grown").alias("grown")) \
            .withColumnRenamed("_start", "session_start")

    def _counts(self, grown: DataFrame) -> DataFrame:
        """Distinct events of some sessions, read from the days that they cover."""
        first, last = (F.unix_date(F.to_date(c)) for c in ("session_start", "session_end"))
        days = save_table(grown.select("user_id", "session_start", "session_end", F.explode(F.sequence(first, last)).alias("part")), "days")
        stored = self.events.all_rows().filter(F.col("part").isin(touched_parts(days)))
        return stored.join(days, ["user_id", "part"]).filter(F.col("ts").between(F.col("session_start"), F.col("session_end"))) \
            .groupBy("user_id", "session_start").agg(F.count_distinct("event_id").alias("events"))

    def current(self) -> DataFrame:
        return self.sessions.current()


def run_until_caught_up(spark: SparkSession, source: str, root: str, file_glob: str | None = None,
                        files_per_trigger: int | None = None) -> SessionTable:
    """Merge all events that are in folder ``source`` and not yet in the table below ``root``, then stop."""
    table = SessionTable(spark, f"{root}/table")
    options = {"pathGlobFilter": file_glob, "maxFilesPerTrigger": files_per_trigger}
    stream = spark.readStream.schema(EVENT_SCHEMA).options(**{k: v for k, v in options.items() if v}).parquet(source)
    query = stream.writeStream.foreachBatch(table.apply).option("checkpointLocation", f"{root}/progress") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return table
