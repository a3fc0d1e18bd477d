"""Tables that are replaced or merged as a whole, also when a change is stopped half-way."""

from multiprocessing.pool import ThreadPool

import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from panelkit.plans import jobs as J
from panelkit.sources import schemas, store as store_module
from panelkit.sources.quotes import latest_quote_revisions
from panelkit.sources.store import Merge, TableStore, derived_tables
from panelkit.sources.tables import load


def _sum(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def _numbers(spark, first, last):
    return spark.range(first, last).select(F.col("id").alias("key"), F.lit(1).cast("long").alias("n"))


def test_merge_is_idempotent_and_keeps_other_keys(spark, sf001, scratch):
    quotes = load(spark, sf001, "quotes", schemas.QUOTES)
    store = TableStore(spark, scratch)
    first, second = quotes.randomSplit([0.5, 0.5], seed=3)
    for rows in (first, second):
        store.merge(Merge("current", rows, ["symbol", "bar_date"], latest_quote_revisions))
    once = spark_rows(store.read("current").select(*quotes.columns))
    store.merge(Merge("current", quotes, ["symbol", "bar_date"], latest_quote_revisions))
    twice = spark_rows(store.read("current").select(*quotes.columns))
    assert normalize(once, 9) == normalize(twice, 9) == normalize(spark_rows(latest_quote_revisions(quotes)), 9)


def test_buckets_split_as_the_table_grows(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_module, "BUCKET_ROWS", 50)
    store = TableStore(spark, scratch)
    for first in (0, 300, 250, 10_000):
        store.merge(Merge("sums", _numbers(spark, first, first + 300), ["key"], _sum))
    counts = {r.key: r.n for r in store.read("sums").collect()}
    assert counts == {k: 2 if 250 <= k < 550 else 1 for k in [*range(600), *range(10_000, 10_300)]}
    buckets = store._state()["tables"]["sums"]["buckets"]
    assert len(buckets) > 10 and max(n for *_, n in buckets) <= 100
    # Together the buckets cover every key exactly once.
    assert sum(2.0 ** -bits for bits, *_ in buckets) == 1
    near = store.touched("sums", _numbers(spark, 5, 6).select("key"))
    assert 5 in {r.key for r in near.collect()} and near.count() < 101


def test_replacing_rows_by_key(spark, scratch):
    store = TableStore(spark, scratch)
    store.merge(Merge("t", spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int"), ["k"]))
    store.merge(Merge("t", spark.createDataFrame([("a", 9), ("c", 4)], "k string, v int"), ["k"]))
    assert sorted(map(tuple, store.read("t").collect())) == [("a", 9), ("b", 3), ("c", 4)]


@pytest.mark.parametrize("step", ["_publish", "_rows"])
def test_a_stopped_change_leaves_the_table_as_it_was(spark, scratch, monkeypatch, step):
    store = TableStore(spark, scratch)
    store.merge(Merge("sums", _numbers(spark, 0, 10), ["key"], _sum), batch=0)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(TableStore, step, stop)
        store.merge(Merge("sums", _numbers(spark, 0, 20), ["key"], _sum), batch=1)
    again = TableStore(spark, scratch)
    assert again.last_batch() == 0 and again.read("sums").agg(F.sum("n")).first()[0] == 10
    for _ in range(2):  # the second time the batch is known
        again.merge(Merge("sums", _numbers(spark, 0, 20), ["key"], _sum), batch=1)
    assert again.read("sums").agg(F.sum("n")).first()[0] == 30


def test_replaced_tables_keep_their_readers(spark, scratch):
    store = TableStore(spark, scratch)
    old = store.replace("t", _numbers(spark, 0, 3))
    new = store.replace("t", _numbers(spark, 0, 5))
    assert (old.count(), new.count(), store.read("t").count()) == (3, 5, 5)
    assert store.replace("t", _numbers(spark, 0, 0)).count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("other")


def test_changes_at_the_same_time(spark, scratch):
    """Other tables' changes are kept, and a merge into a table that changed meanwhile fails."""
    store = TableStore(spark, scratch)
    with ThreadPool(4) as pool:
        pool.map(lambda i: store.replace(f"t{i}", _numbers(spark, 0, i)), range(4))
    assert [store.read(f"t{i}").count() for i in range(4)] == [0, 1, 2, 3]

    def meanwhile(rows):
        TableStore(spark, scratch).replace("t3", _numbers(spark, 0, 7))
        return _sum(rows)

    with pytest.raises(RuntimeError, match="another merge"):
        store.merge(Merge("t3", _numbers(spark, 0, 1), ["key"], meanwhile))
    assert store.read("t3").count() == 7


def test_a_job_replaces_its_own_table(spark, sf001):
    for _ in range(2):
        panel = J.build_weekly_panel(spark, sf001)
    tables = derived_tables(spark, sf001)
    assert normalize(spark_rows(tables.read("weekly_panel")), 9) == normalize(spark_rows(panel), 9)
    assert len(tables._state()["tables"]["weekly_panel"]["buckets"]) == 1
