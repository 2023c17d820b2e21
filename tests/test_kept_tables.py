"""Tables that are kept current: any order and size of batches gives the same rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from prepkit.operators.timelines import sessions
from prepkit.plans.events import DailySummaries
from prepkit.plans.sale_load import SaleTable
from prepkit.session import scratch_path
from prepkit.streaming import user_sessions
from prepkit.streaming.user_sessions import SessionTable


def test_deliveries_load_in_any_order_and_again(spark):
    recorded = spark.createDataFrame([(1, "2017-01-01", 0.1), (1, "2017-01-01", 0.1), (1, "2017-01-01", 0.2),
                                      (2, "2017-01-02", None)], "parcelid long, transactiondate string, logerror double")
    lines = [(1, 1, 1, 0.5, "2017-01-01"), (2, 2, 1, None, "2017-01-01"), (3, 1, 3, 0.3, "2017-02-28"),
             (4, 3, None, 0.4, "2017-02-01"), (5, 3, 3, 0.4, "2017-02-30"), (6, 1, 3, 0.7, "2017-02-28")]
    schema = "line_id long, batch_no long, parcelid long, logerror double, transactiondate string"
    want = {(1, "2017-01-01", None, "corrected"), (2, "2017-01-02", None, "kept"), (3, "2017-02-28", 0.7, "new")}
    for loads in ([lines], [lines[3:], lines[:3], lines], [[line] for line in reversed(lines)]):
        table = SaleTable(spark, scratch_path(spark, "sales"))
        table.start(recorded)
        for part in loads:
            table.load(spark.createDataFrame(part, schema))
        found = [tuple(r) for r in table.current().collect()]
        assert len(found) == 3 and set(found) == want
        assert sorted(tuple(r) for r in table.quarantine().select("line_id", "transactiondate").collect()) == [
            (4, "2017-02-01"), (5, "2017-02-30")]


def test_late_and_repeated_events_join_sessions(spark):
    rng, start = random.Random(3), dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=rng.randrange(60 * 24 * 20)), rng.randrange(5)) for i in range(300)]
    rows += rows[:20] + [(7, start, 1), (8, None, 1), (9, start, None), (900, start + dt.timedelta(hours=6), 77), (901, start, 77)]
    rng.shuffle(rows)
    schema = "event_id long, ts timestamp_ntz, user_id long"
    table = SessionTable(spark, scratch_path(spark, "sessions"))
    for i in range(3):
        batch = spark.createDataFrame(rows[i::3], schema)
        table.apply(batch, i)
        table.apply(batch, i)
    found = sorted(map(tuple, table.current().collect()))
    assert found == sorted(map(tuple, sessions(spark.createDataFrame(rows, schema), "user_id", "ts", "event_id", 6 * 3600).collect()))
    assert (77, start, start + dt.timedelta(hours=6), 2) in found


def test_stream_goes_on_after_a_stop(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/events.parquet").select(*(f.split()[0] for f in user_sessions.EVENT_SCHEMA.split(", ")))
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    events.filter("event_id % 3 < 2").repartition(2).write.parquet(source)
    user_sessions.run_until_caught_up(spark, source, root, files_per_trigger=1)
    events.filter("event_id % 3 = 2").write.mode("append").parquet(source)
    table = user_sessions.run_until_caught_up(spark, source, root)
    want = sessions(events, "user_id", "ts", "event_id", user_sessions.GAP_SECONDS)
    assert sorted(map(tuple, table.current().collect())) == sorted(map(tuple, want.collect()))


def test_ranges_of_days_from_daily_summaries(spark):
    rng = random.Random(1)
    rows = [(dt.datetime(2024, 1, day, 12), rng.randrange(4000), rng.random() ** 3) for day in (1, 2, 5) for _ in range(5000)]
    rows += [(dt.datetime(2024, 1, 9), None, None), (None, 1, 1.0)]
    events = spark.createDataFrame(rows, "ts timestamp_ntz, user_id long, value double")
    summaries = DailySummaries(spark, scratch_path(spark, "days"))
    summaries.add(events.filter("ts < '2024-01-05'"))
    for day in ("2024-01-05", "2024-01-09", "2024-01-05"):
        summaries.add_day(events, day)
    asked = [(1, 2), (2, 5), (3, 4), (9, 9), (1, 9)]
    ranges = spark.createDataFrame([(dt.date(2024, 1, a), dt.date(2024, 1, b)) for a, b in asked], "first_day date, last_day date")
    found = {(r.first_day.day, r.last_day.day): r for r in summaries.report(ranges).collect()}
    for a, b in asked:
        r, some = found[a, b], [x for x in rows if x[0] and a <= x[0].day <= b]
        users, values = {u for _, u, _ in some} - {None}, sorted(v for *_, v in some if v is not None)
        assert r.events == len(some) and abs(r.distinct_users - len(users)) <= 0.05 * len(users)
        for q, value in ((0.5, r.q50), (0.95, r.q95)):
            assert (value is None) == (not values)
            if values:
                assert abs(values.index(value) - q * (len(values) - 1)) <= max(1, 0.01 * len(values))
