"""A job that stops while it overwrites a table loses no rows."""

import shutil

import pytest

from salesplan.streaming import store

SCHEMA = "id long, month_key string, bucket int"


def ordered(df):
    return sorted((r["id"], r["month_key"], r["bucket"]) for r in df.collect())


def rows(spark, path):
    return ordered(spark.read.schema(SCHEMA).parquet(path))


def stop(*_):
    raise RuntimeError("stopped between writing and putting in place")


@pytest.mark.parametrize("partition", [None, "bucket", "month_key"])
def test_rows_survive_a_stop_while_overwriting(spark, scratch, monkeypatch, partition):
    path = f"{scratch}/table"

    def replace(data):
        df = spark.createDataFrame(data, SCHEMA)
        store.replace_partitions(df, path, partition) if partition else store.replace_table(spark, df, path)

    old = [(1, "2024-06", 1), (2, "2024-06", 1), (3, "2024-07", 2)]
    replace(old)
    assert rows(spark, path) == old and not store.finish_replacement(spark, path)
    new = [(1, "2024-06", 1), (2, "2024-06", 1), (4, "2024-06", 1)]
    with monkeypatch.context() as patch:
        patch.setattr(store, "put_in_place", stop)
        with pytest.raises(RuntimeError):
            replace(new)
    # What a half-done overwrite leaves: the old files gone, the new ones not there.
    folder = {None: path, "bucket": f"{path}/bucket=1", "month_key": f"{path}/month_key=2024-06"}[partition]
    shutil.rmtree(folder)
    want = new + ([old[2]] if partition else [])
    got = store.read_to_update(spark, path, spark.createDataFrame([], SCHEMA).schema)
    assert ordered(got) == sorted(want)
    assert not store.finish_replacement(spark, path)


def test_a_stop_before_the_next_content_is_complete_changes_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    old = [(1, "2024-06", 1)]
    store.replace_table(spark, spark.createDataFrame(old, SCHEMA), path)
    monkeypatch.setattr(store, "_note", stop)
    with pytest.raises(RuntimeError):
        store.replace_table(spark, spark.createDataFrame([(9, "2025-01", 9)], SCHEMA), path)
    assert not store.finish_replacement(spark, path)
    assert rows(spark, path) == old
