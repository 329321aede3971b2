"""Bucketed tables: a commit changes several tables together, rewrites only what it touches and can be repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from citypulse.sources.buckets import BucketStore


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id int, day int, text string")


def _held(store, table):
    return {r["id"]: (r["day"], r["text"]) for r in store.read(table).collect()}


def test_commits_touch_only_their_buckets(spark, tmp_path):
    store = BucketStore(spark, str(tmp_path))
    assert store.read("a") is None and store.unused_folders() == []
    first = _rows(spark, [(1, 1, "x"), (2, 1, "y"), (3, 2, "z")])
    store.commit("one", {"a": (first, ["1", "2"]), "b": (first, ["1", "2"])}, ["id"], "day")
    second_day = [f for f in store._folders("a").values() if f.endswith("=2")]
    store.commit("two", {"a": (_rows(spark, [(2, 1, "new"), (4, 1, None)]), ["1"])}, ["id"], "day")
    assert _held(store, "a") == {1: (1, "x"), 2: (1, "new"), 3: (2, "z"), 4: (1, None)}
    assert _held(store, "b") == {1: (1, "x"), 2: (1, "y"), 3: (2, "z")}
    assert [f for f in store._folders("a").values() if f.endswith("=2")] == second_day
    assert len(store.unused_folders()) == 1 and store.unused_folders()[0].endswith("=1")
    store.commit("two", {"a": (_rows(spark, [(1, 1, "late")]), ["1"])}, ["id"], "day")  # a repeated tag changes nothing
    assert _held(store, "a")[1] == (1, "x")


def test_a_commit_that_fails_between_tables_changes_none(spark, tmp_path, monkeypatch):
    store, rows = BucketStore(spark, str(tmp_path)), _rows(spark, [(1, 1, "x")])
    store.commit("one", {"a": (rows, ["1"]), "b": (rows, ["1"])}, ["id"], "day")
    write, changed = DataFrameWriter.parquet, _rows(spark, [(1, 1, "changed")])

    def fail_on_b(self, path, *args, **kwargs):
        if "/b/" in path:
            raise OSError("lost on the way")
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_b)
    with pytest.raises(OSError):
        store.commit("two", {"a": (changed, ["1"]), "b": (changed, ["1"])}, ["id"], "day")
    monkeypatch.undo()
    assert _held(store, "a") == _held(store, "b") == {1: (1, "x")}
    store.commit("two", {"a": (changed, ["1"]), "b": (changed, ["1"])}, ["id"], "day")
    assert _held(store, "a") == _held(store, "b") == {1: (1, "changed")}
