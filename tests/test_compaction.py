"""A merged stream table holds every landed row once, wherever a merge stops or a reader starts."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

import pytest

from trendlines.streaming import compaction
from trendlines.streaming.compaction import StreamTable

SCHEMA = "id long, text string, at timestamp"


def _rows(batch: int, n: int = 40) -> list[tuple]:
    """Made-up rows over three hours, with copies, late ones, odd texts and a null time."""
    start = dt.datetime(2024, 3, 9, 22, 30)
    rows = [(i % 30, f"t{i} \t\n", start + dt.timedelta(minutes=4 * i, microseconds=batch)) for i in range(n)]
    return [*rows, rows[0], rows[0], (1, None, start), (2, "", start - dt.timedelta(hours=5)), (3, "x", None)]


@pytest.fixture
def table(spark, scratch):
    return StreamTable(spark, f"{scratch}/out", "at")


def land(table, *batches):
    for b in batches:
        table.land(table.spark.createDataFrame(_rows(b), SCHEMA), b)


def held(table, commit=None) -> Counter:
    return Counter((r["id"], r["text"], r["at"]) for r in table.read(commit).collect())


def expected(*batches) -> Counter:
    return Counter(r for b in batches for r in _rows(b))


def test_every_row_once_through_all_steps(table):
    land(table, 0, 1)
    assert held(table) == expected(0, 1)
    before = table.newest()
    table.merge()
    assert held(table) == held(table, before) == expected(0, 1)  # a reader that started earlier still finds its parts
    assert table.clean() == [] and not glob.glob(f"{table.path}/landed/batch_id=*")
    land(table, 2)
    assert held(table) == expected(0, 1, 2)
    assert table.merge().number == 2
    assert held(table) == expected(0, 1, 2)
    assert table.merge().number == 2  # nothing is left to merge
    land(table, 1)  # a micro-batch that is replayed after its merge
    assert held(table) == expected(0, 1, 2)


def test_hour_column_and_few_files(table):
    rows = table.spark.createDataFrame(_rows(0), SCHEMA)
    table.land(rows, 0, parts=rows["id"] % 10)
    assert len(glob.glob(f"{table.path}/landed/*/*/*.parquet")) >= 10
    table.merge()
    assert all(r["hour"] == (r["at"] and r["at"].replace(minute=0, second=0, microsecond=0)) for r in table.read().collect())
    assert table.read().columns == ["id", "text", "at", "hour"]
    hours = table.newest().hours
    assert len(hours) == 6 and all(len(glob.glob(f"{table.path}/{f}/*.parquet")) == 1 for fs in hours.values() for f in fs)


@pytest.mark.parametrize("step", ["write", "commit", "clean"])
def test_a_stopped_merge_is_repeated(table, monkeypatch, step):
    land(table, 0)
    table.merge()
    land(table, 1)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        if step == "write":  # some folders are there, but the list of them was never made
            names = StreamTable._names
            m.setattr(StreamTable, "_names", lambda self, f: stop() if f.startswith("merged/") else names(self, f))
        elif step == "commit":
            m.setattr(StreamTable, "_commit", stop)
        table.merge()
        stop()
    assert held(table) == expected(0, 1)
    again = StreamTable(table.spark, table.path, "at")
    again.merge()
    left = again.clean()
    assert held(again) == expected(0, 1) and all(glob.glob(f"{table.path}/{f}") for f in left)
    land(again, 2)
    assert held(again) == expected(0, 1, 2)


def test_an_incomplete_part_is_not_read(table):
    land(table, 0, 1)
    table._fs.delete(table._at("landed/batch_id=1/_SUCCESS"), False)  # as while it is being written
    assert held(table) == expected(0)
    assert table.merge().merged_to == 0


def test_crowded_hours_are_written_anew(table, monkeypatch):
    monkeypatch.setattr(compaction, "HOUR_FOLDERS", 2)
    for b in range(4):
        land(table, b)
        table.merge()
        table.clean()
    assert held(table) == expected(*range(4))
    assert max(map(len, table.newest().hours.values())) <= 2


def test_two_merges_at_once(table):
    land(table, 0)
    last = table.newest()
    table.merge()
    with pytest.raises(RuntimeError):
        table._commit(last._replace(number=last.number + 1))
    assert held(table) == expected(0)


def test_nothing_landed(table):
    assert table.merge().number == 0
    with pytest.raises(FileNotFoundError):
        table.read()
