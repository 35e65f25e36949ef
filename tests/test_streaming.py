"""Streaming jobs: results after restarts equal the batch jobs, with no
line lost or repeated."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from encore.operators.aliases import resolve_aliases
from encore.sources.aliases import load_aliases
from encore.sources.store import write_delta
from encore.streaming import jobs
from encore.streaming.common import changes, merged_changes
from helpers import lines


def land(folder, family, index, rows):
    table = pa.table(
        {
            "file_name": [r[0] for r in rows],
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "line": [r[2] for r in rows],
        }
    )
    pq.write_table(table, f"{folder}/{family}-{index:04d}.parquet")


def run_twice(spark, job, family, batches, **kw):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    half = len(batches) // 2
    for i, rows in enumerate(batches[:half]):
        land(folder, family, i, rows)
    job(spark, folder, checkpoint=ck, table=out, max_files=1).collect()
    for i, rows in enumerate(batches[half:], start=half):
        land(folder, family, i, rows)
    job(spark, folder, checkpoint=ck, table=out, max_files=1).collect()
    return job(spark, folder, checkpoint=ck, table=out, max_files=1)


def as_rows(texts, file_name):
    return [(file_name, i + 1, t) for i, t in enumerate(texts)]


def test_stream_load_plays_restarts(spark):
    batches = [as_rows(["1 10 3", "2 11 4 "], "p/0000.txt"), as_rows(["1 10 3"], "p/0001.txt"), as_rows(["3 12 +5"], "p/0002.txt")]
    got = run_twice(spark, jobs.stream_load_plays, "play_lines", batches)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 10, 3), (1, 10, 3), (2, 11, 4), (3, 12, 5)]


def test_stream_load_plays_stops_on_a_bad_line(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(folder, "play_lines", 0, as_rows(["1 10 3", "1  10 3"], "p/0000.txt"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception, match="malformed play line"):
        jobs.stream_load_plays(spark, folder, checkpoint=f"{base}/ck", table=f"{base}/out")


def test_stream_totals_and_names_restart(spark):
    plays = [as_rows(["1 10 3", "2 10 4"], "p/0000.txt"), as_rows(["1 10 3", "1 11 -2"], "p/0001.txt")]
    totals = {r["user_id"]: (r["play_rows"], r["total_plays"]) for r in run_twice(spark, jobs.stream_user_totals, "play_lines", plays).collect()}
    assert totals == {1: (3, 4), 2: (1, 4)}
    names = [
        as_rows(["10\tOld", "11\tKeep", "bad"], "a/0000.txt"),
        as_rows(["10\t New ", "x\ty"], "a/0001.txt"),
    ]
    got = {r["artist_id"]: (r["name"], r["file_name"], r["line_no"]) for r in run_twice(spark, jobs.stream_artist_names, "artist_lines", names).collect()}
    assert got == {10: ("New", "a/0001.txt", 1), 11: ("Keep", "a/0000.txt", 2)}
    quarantine = run_twice(spark, jobs.stream_rejected_artist_lines, "artist_lines", names)
    assert sorted((r["line"], r["reason"]) for r in quarantine.collect()) == [("bad", "no_tab"), ("x\ty", "bad_id")]


def test_quarantine_stream_passes_loadable_lines_on(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(folder, "artist_lines", 0, as_rows(["10\tOld", "bad"], "a/0000.txt"))
    land(folder, "artist_lines", 1, as_rows(["10\t New ", "x\ty"], "a/0001.txt"))
    out = jobs.stream_rejected_artist_lines(
        spark, folder, checkpoint=f"{base}/ck", table=f"{base}/q", max_files=1, passed=f"{base}/loaded"
    )
    assert out.count() == 2
    loaded = sorted((r["artist_id"], r["name"], r["line_no"]) for r in spark.read.parquet(f"{base}/loaded").collect())
    assert loaded == [(10, "New", 1), (10, "Old", 1)]


def test_stream_alias_resolution_equals_batch(spark):
    batches = [
        as_rows(["1\t2", "2\t3", "5\t6"], "l/0000.txt"),
        as_rows(["3\t4", "5\t5", "", "6\t5"], "l/0001.txt"),
        as_rows(["1\t7"], "l/0002.txt"),
    ]
    got = sorted(tuple(r) for r in run_twice(spark, jobs.stream_alias_resolution, "alias_lines", batches).collect())
    everything = lines(spark, [])
    for rows in batches:
        everything = everything.unionByName(spark.createDataFrame(rows, everything.schema))
    expected = sorted(tuple(r) for r in resolve_aliases(load_aliases(everything)).collect())
    assert got == expected == [(1, 7), (2, 4), (3, 4), (5, 5), (6, 6)]


def test_batch_merge_job_upserts_across_inputs(spark):
    from encore.plans import profiles

    first = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    second = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for folder, rows in ((first, as_rows(["10\tOld", "11\tKeep"], "a/0000.txt")), (second, as_rows(["10\tNew"], "a/0001.txt"))):
        pq.write_table(
            pa.table({"file_name": [r[0] for r in rows], "line_no": pa.array([r[1] for r in rows], pa.int64()), "line": [r[2] for r in rows]}),
            f"{folder}/artist_lines.parquet",
        )
    profiles.merge_artist_names(spark, first, tables=tables)
    profiles.merge_artist_names(spark, first, tables=tables)
    merged = profiles.merge_artist_names(spark, second, tables=tables)
    assert sorted((r["artist_id"], r["name"], r["file_name"]) for r in merged.collect()) == [
        (10, "New", "a/0001.txt"),
        (11, "Keep", "a/0000.txt"),
    ]


def test_streams_read_folders_and_single_files_alike(spark):
    folder, base = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    rows = spark.createDataFrame(as_rows(["1 10 3", "2 11 4"], "p/0000.txt"), lines(spark, []).schema)
    rows.repartition(2).write.parquet(f"{folder}/play_lines.parquet")
    first = jobs.stream_load_plays(spark, folder, checkpoint=f"{base}/ck", table=f"{base}/out").collect()
    land(folder, "play_lines", 1, as_rows(["3 12 5"], "p/0001.txt"))
    both = jobs.stream_load_plays(spark, folder, checkpoint=f"{base}/ck", table=f"{base}/out").collect()
    assert sorted(map(tuple, first)) == [(1, 10, 3), (2, 11, 4)]
    assert sorted(map(tuple, both)) == [(1, 10, 3), (2, 11, 4), (3, 12, 5)]


def test_a_later_alias_moves_plays_already_counted(spark):
    folder, base = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    land(folder, "play_lines", 0, as_rows(["1 10 3", "2 11 4"], "p/0000.txt"))
    total = lambda: sorted(map(tuple, jobs.stream_artist_totals(spark, folder, checkpoint=f"{base}/ck", table=f"{base}/out").collect()))
    assert total() == [(10, 1, 3), (11, 1, 4)]
    land(folder, "alias_lines", 0, as_rows(["10\t11"], "l/0000.txt"))
    assert total() == [(11, 2, 7)]
    assert sorted(map(tuple, spark.read.parquet(f"{base}/out").collect())) == [(11, 2, 7)]


def test_changes_are_merged_once(spark):
    checkpoint, schema = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck", "user_id INT, plays INT"
    merge = lambda: sorted(map(tuple, merged_changes(spark, checkpoint, ["user_id"], ["batch"], schema).collect()))
    write = lambda batch, *rows: write_delta(spark.createDataFrame(rows, schema), changes(checkpoint), batch)
    assert merge() == []
    write(0, (1, 5), (2, 6))
    write(1, (1, 7))
    assert merge() == merge() == [(1, 7), (2, 6)]
    write(0, (2, 99))  # a batch merged before is not read again
    write(2, (3, 8), (1, 1))
    assert merge() == [(1, 1), (2, 6), (3, 8)]


def test_a_stream_without_its_progress_starts_anew(spark):
    folder, base = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    other = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(folder, "play_lines", 0, as_rows(["1 10 3"], "p/0000.txt"))
    land(folder, "play_lines", 1, as_rows(["2 10 3"], "p/0001.txt"))
    land(other, "play_lines", 0, as_rows(["3 10 4"], "p/0000.txt"))
    jobs.stream_user_totals(spark, folder, checkpoint=f"{base}/ck", table=f"{base}/out", max_files=1)
    again = jobs.stream_user_totals(spark, other, checkpoint=f"{base}/ck2", table=f"{base}/out")
    assert list(map(tuple, again.collect())) == [(3, 1, 4)]
