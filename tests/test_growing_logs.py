"""Log files read while they grow, in steps that end inside lines and characters. The texts are made up for the test."""

import os

import pytest

from clickflow.sources import growing_logs as G

FILES = {"a.log": "first\n\nthird é日本 line\r\nlast 🎉\n".encode(), "sub/b c%20.log": b"x" * 50 + b"\n" + b"\n" * 5 + b"no end", "empty.log": b""}


def plain_lines(files):
    out = []
    for name, data in files.items():
        at = 0
        for line in data.split(b"\n")[:-1]:
            out.append((name, at, line.decode()))
            at += len(line) + 1
    return sorted(out)


@pytest.mark.parametrize("block", [3, 4_000_000])
def test_each_range_gives_the_lines_that_end_in_it(scratch, monkeypatch, block):
    monkeypatch.setattr(G, "BLOCK_BYTES", block)
    os.mkdir(f"{scratch}/sub")
    for name, data in FILES.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
    for range_bytes in (1, 7, 1000):
        reader = G.GrowingLogReader(scratch, range_bytes)
        end = reader.latestOffset()
        assert end == {name: len(data) for name, data in FILES.items()}
        for stop in (0, 1, 7, 20, 55):
            middle = {name: min(stop, size) for name, size in end.items()}
            parts = [*reader.partitions({}, middle), *reader.partitions(middle, end)]
            assert sorted(tuple(r.values()) for p in parts for batch in reader.read(p) for r in batch.to_pylist()) == plain_lines(FILES)


def test_appended_lines_arrive_once(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    for steps, cut in enumerate((0.3, 0.3, 0.62, 1)):
        for name, data in FILES.items():
            with open(f"{scratch}/in/{name}", "ab") as file:
                file.write(data[file.tell() : int(len(data) * cut)])
        lines = G.read_growing_logs(spark, f"{scratch}/in", range_bytes=10)
        (lines.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp")
         .trigger(availableNow=True).start().awaitTermination())
        if steps == 2:
            some = spark.read.parquet(f"{scratch}/out").count()
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == plain_lines(FILES)
    assert 0 < some < len(plain_lines(FILES))


def test_emptied_file_starts_anew():
    reader = G.GrowingLogReader("/nowhere", 100)
    assert reader.partitions({"a": 50, "gone": 9}, {"a": 20}) == [G.TaskRanges([G.FileRange("a", 0, 20)])]
    assert reader.partitions({"a": 20}, {"a": 20}) == []


def test_tasks_share_the_bytes_evenly():
    tasks = G.GrowingLogReader("/nowhere", 100).partitions({"b": 10}, {"a": 30, "b": 190, "c": 5})
    assert tasks == [G.TaskRanges([("a", 0, 30), ("b", 10, 80)]), G.TaskRanges([("b", 80, 180)]), G.TaskRanges([("b", 180, 190), ("c", 0, 5)])]
