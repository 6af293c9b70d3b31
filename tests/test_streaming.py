"""Streaming jobs fed file by file, stopped and restarted from their checkpoints; their final
results must equal the batch answers. The delivered files are made up from small rows here."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reclab.operators.ratings import current_ratings
from reclab.plans.logins import ip_lists
from reclab.streaming.common import committed_batch_writer, read_committed, read_sink
from reclab.streaming.logins import (maintain_daily_logins, maintain_ip_lists,
                                     streaming_daily_logins, streaming_login_ip_lists)
from reclab.streaming.ratings import (count_cooccurrence, new_pairs,
                                      streaming_item_cooccurrence, streaming_rating_ingest)
from reclab.operators.similarity import item_cooccurrence


def land(spark, df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_cooccurrence_stream_equals_batch(spark, scratch):
    rows = [(1, 10, 1.0, 1), (1, 20, None, 2), (2, 10, 3.0, 3), (2, 20, 3.0, 4), (2, 30, 1.0, 5),
            (1, 10, 5.0, 9), (3, 30, 2.0, 6), (1, 30, 2.0, 7), (2, 20, 3.0, 4)]
    schema = "user_id long, item_id long, rating double, ts long"
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i in range(0, len(rows), 3):
        land(spark, spark.createDataFrame(rows[i:i + 3], schema), landing, f"part{i}")
        result = count_cooccurrence(spark, landing, out)
    expected = item_cooccurrence(spark.createDataFrame(rows, schema), None, None)
    assert sorted(result.collect()) == sorted(expected.collect())


def test_counts_of_a_single_batch_are_not_added_up_again(spark, scratch):
    schema = "user_id long, item_id long, rating double, ts long"
    landing = os.path.join(scratch, "landing")
    land(spark, spark.createDataFrame([(1, 10, 1.0, 1), (1, 20, 2.0, 2), (2, 10, 3.0, 3)], schema),
         landing, "part0")
    counts = count_cooccurrence(spark, landing, os.path.join(scratch, "out"))
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == [(10, 20, 1), (20, 10, 1)]


def test_pairs_of_new_entries_complete_the_counts(spark):
    held = {(u, i) for u in range(6) for i in range(12) if (u * 7 + i * 5) % 3}
    new = {(u, i) for u in range(8) for i in range(12)} - held - {(5, i) for i in range(12)}

    def table(rows):
        return spark.createDataFrame(sorted(rows), "user_id long, item_id long")

    def counts(rows):
        found = {}
        for u, a in rows:
            for v, b in rows:
                if u == v and a < b:
                    found[a, b] = found.get((a, b), 0) + 1
        return found

    before, after = counts(held), counts(held | new)
    added = {pair: n - before.get(pair, 0) for pair, n in after.items() if n > before.get(pair, 0)}
    for slice_rows in (5, 1000):
        got = new_pairs(table(held), table(new), slice_rows).collect()
        assert {(r["item_a"], r["item_b"]): r["users"] for r in got} == added


def test_login_streams_equal_batch(spark, scratch):
    t = datetime.datetime(2024, 3, 1, 23, 30, tzinfo=datetime.timezone.utc)
    day = datetime.timedelta(days=1)
    rows = [
        (1, "u1", "10.0.0.1", t, t), (2, "U1 ", "10.0.0.2", t + day, t + day),
        (1, "u1", "10.0.0.1", t, t + 2 * day), (3, "u2", None, t, t + 2 * day),
        (4, "u1", "10.0.0.1", t - 6 * day, t + 3 * day), (5, "u3", "::1", t + 5 * day, t + 5 * day),
    ]
    schema = "login_id long, user_id string, login_ip string, ts timestamp, received_at timestamp"
    landing = os.path.join(scratch, "landing")
    for i, row in enumerate(rows):
        land(spark, spark.createDataFrame([row], schema), landing, f"part{i}")
        lists = maintain_ip_lists(spark, landing, os.path.join(scratch, "ips"))
        daily = maintain_daily_logins(spark, landing, os.path.join(scratch, "daily"))
    batch = ip_lists(spark.createDataFrame(rows, schema))
    assert sorted(lists.collect()) == sorted(batch.collect())
    got = {(r["user_id"], r["day"]): r["logins"] for r in daily.collect()}
    assert got == {("u1", datetime.date(2024, 3, 1)): 1, ("u1", datetime.date(2024, 3, 2)): 1,
                   ("u2", datetime.date(2024, 3, 1)): 1, ("u1", datetime.date(2024, 2, 24)): 1,
                   ("u3", datetime.date(2024, 3, 6)): 1}


def test_a_batch_that_broke_off_is_written_again(spark, scratch):
    schema = StructType().add("x", "long")
    root = os.path.join(scratch, "batches")
    assert read_committed(spark, root, schema).count() == 0
    write = committed_batch_writer(root)
    write(spark.createDataFrame([(1,), (2,)], schema), 0)
    write(spark.createDataFrame([(1,), (2,)], schema), 0)  # replayed after it was complete
    # An attempt at the next batch that stopped before its end: files, but no success mark.
    broken = os.path.join(root, "batch_id=1", "attempt=00")
    spark.createDataFrame([(3,)], schema).coalesce(1).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert sorted(r.x for r in read_committed(spark, root, schema).collect()) == [1, 2]
    write(spark.createDataFrame([(3,), (4,)], schema), 1)
    assert sorted(r.x for r in read_committed(spark, root, schema).collect()) == [1, 2, 3, 4]


def test_sinks_are_found_on_other_file_systems(spark, scratch):
    spark.range(5).write.parquet(os.path.join(scratch, "rows"))
    # A mount table makes the folder reachable by a scheme that only Spark resolves.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.streams.link./out", f"file://{scratch}")
    schema = StructType().add("id", "long")
    assert read_sink(spark, "viewfs://streams/out/rows", schema).count() == 5
    assert read_sink(spark, "viewfs://streams/out/nothing", schema).count() == 0


@pytest.mark.parametrize("job", [streaming_rating_ingest, streaming_item_cooccurrence,
                                 streaming_login_ip_lists, streaming_daily_logins])
def test_table_streams_resume_in_their_folder(spark, data_root, scratch, job):
    data_dir, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "out")
    first = sorted(job(spark, data_dir, out).collect())
    assert first and sorted(job(spark, data_dir, out).collect()) == first
