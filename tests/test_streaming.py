"""Incremental jobs on a few made-up files: retraction, restarts, late lines."""

import random
from datetime import datetime, timedelta

import numpy as np

from lexitally.sources.store import DOC_FILES_SCHEMA, DOC_LINES_SCHEMA
from lexitally.streaming import deltas, jobs
from lexitally.streaming.seen_lines import LINES_PER_PART, STATES, new_lines, take_in, take_in_files
from lexitally.streaming.snapshots import read_snapshot

START = datetime(2024, 1, 1, 0, 30)
WINDOW_END = datetime(2024, 1, 1, 1)


def files(spark, *rows):
    """Listing rows from ``(file_id, name, version, deleted, day of arrival)``."""
    listed = [
        {
            "file_id": file_id, "path": f"/docs/{name}", "root": "/docs", "dir": "/docs", "name": name,
            "version": version, "deleted": deleted, "modified_at": START, "arrived_at": START + timedelta(days=day),
        }
        for file_id, name, version, deleted, day in rows
    ]
    return spark.createDataFrame(listed, DOC_FILES_SCHEMA)


def lines(spark, *rows):
    """Lines from ``(file_id, line_no, text)`` or ``(file_id, line_no, text, ingested_at)``."""
    return spark.createDataFrame([row if len(row) == 4 else (*row, START) for row in rows], DOC_LINES_SCHEMA)


def test_tombstone_retracts_a_winner_and_a_restart_counts_nothing_twice(spark, scratch):
    def run():
        found = jobs.stream_dominant_histogram(spark, f"{scratch}/f", f"{scratch}/l", f"{scratch}/state", f"{scratch}/ckpt", 99)
        return {row.keyword: row.n_docs for row in found.collect()}

    files(spark, (1, "a", 1, False, 0), (2, "b", 1, False, 0)).write.parquet(f"{scratch}/f")
    lines(spark, (1, 1, "sports"), (2, 1, "politics"), (2, 2, "sports")).write.parquet(f"{scratch}/l")
    assert run() == {"sports": 1, "politics": 1}

    files(spark, (3, "a", 2, True, 1)).write.mode("append").parquet(f"{scratch}/f")
    lines(spark, (2, 2, "sports")).write.mode("append").parquet(f"{scratch}/l")
    assert run() == {"politics": 1}


def test_line_counts_go_on_after_a_restart(spark, scratch):
    listing = files(spark, (1, "a", 1, False, 0))

    def run():
        found = jobs.stream_line_counts(spark, f"{scratch}/l", listing, f"{scratch}/table", f"{scratch}/ckpt")
        return [(row.file_id, row.keyword, row.n) for row in found.collect()]

    lines(spark, (1, 1, "sports"), (1, 2, "Sports sports")).write.parquet(f"{scratch}/l")
    assert run() == [(1, "sports", 3)]
    lines(spark, (1, 2, "Sports sports"), (1, 3, "sports")).write.mode("append").parquet(f"{scratch}/l")
    assert run() == [(1, "sports", 4)]


def test_daily_merges_replace_ignore_and_remove(spark, scratch):
    listing = files(
        spark, (1, "a", 1, False, 0), (2, "b", 2, False, 0), (3, "c", 1, False, 0),
        (4, "a", 2, False, 1), (5, "b", 1, False, 1), (6, "c", 2, True, 2),
    )
    text = lines(spark, *[(i, 1, word) for i, word in enumerate(["sports", "politics", "sports", "education", "sports", "sports"], 1)])
    want = [("/docs/a", "education", 1, 2), ("/docs/b", "politics", 1, 2)]
    assert sorted(map(tuple, jobs.counts_upsert(spark, listing, text, scratch).collect())) == want

    counts = jobs.version_file_counts(text)
    jobs.merge_listing(spark, scratch, listing.where("file_id = 6"), counts, 2)  # the last day once more
    assert sorted(map(tuple, jobs.counts_table(spark, scratch).collect())) == want


def test_late_lines_are_set_aside_and_windows_emitted_once(spark, scratch):
    listing = files(spark, (1, "a", 1, False, 0))
    limit = WINDOW_END + timedelta(hours=6)

    def run():
        jobs.stream_hourly_hits(spark, f"{scratch}/l", listing, f"{scratch}/state", f"{scratch}/ckpt", files_per_batch=99)
        windows = jobs.hourly_windows(spark, f"{scratch}/state").read().collect()
        emitted = read_snapshot(spark, f"{scratch}/state/emitted", jobs.WINDOWS_SCHEMA).collect()
        return [[(r.keyword, r.n) for r in windows], [(r.keyword, r.hits) for r in emitted]]

    lines(spark, (1, 1, "sports", limit)).write.parquet(f"{scratch}/l")
    assert run() == [[("sports", 1)], []]
    for line_no, delay in ((2, timedelta(milliseconds=400)), (3, timedelta(hours=2)), (4, timedelta(hours=3))):
        lines(spark, (1, line_no, "sports", limit + delay)).write.mode("append").parquet(f"{scratch}/l")
        windows, emitted = run()
        assert windows == [("sports", 1)]
    assert emitted == [("sports", 1)]
    assert {r.line_no for r in spark.read.parquet(f"{scratch}/state/late").collect()} == {2, 3, 4}


def test_seen_numbers_are_kept_as_ranges():
    rnd, seen, ranges = random.Random(2), set(), np.zeros((0, 2), np.int64)
    for _ in range(200):
        numbers = np.array(rnd.sample(range(60), rnd.randint(0, 4)), np.int64)
        new, ranges = take_in(ranges, numbers)
        assert [n not in seen for n in numbers.tolist()] == new.tolist()
        seen |= set(numbers.tolist())
        assert [n for first, last in ranges.tolist() for n in range(first, last + 1)] == sorted(seen)
        assert all(after[0] > before[1] + 1 for before, after in zip(ranges, ranges[1:]))


def test_lines_of_many_files_are_told_apart():
    rnd, seen, held = random.Random(3), set(), np.zeros((0, 3), np.int64)
    edge = LINES_PER_PART
    for _ in range(200):
        lines = rnd.sample([(f, n) for f in (-5, 2, 7) for n in (-1, 0, 1, 2, edge - 1, edge, edge + 1, 2**62)], rnd.randint(0, 5))
        files, numbers = np.array(lines, np.int64).reshape(-1, 2).T
        new, held = take_in_files(held, files, numbers)
        assert [line not in seen for line in lines] == new.tolist()
        seen |= set(lines)
        assert sorted((f, n) for f, first, last in held.tolist() for n in range(first, last + 1)) == sorted(seen)


def test_states_do_not_grow_in_number_with_files(spark, scratch):
    lines(spark, *[(i, 1, "sports") for i in range(5 * STATES)] * 2).write.parquet(f"{scratch}/l")
    stream = new_lines(spark.readStream.schema(DOC_LINES_SCHEMA).parquet(f"{scratch}/l"))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ckpt")
    query = writer.trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 5 * STATES
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in map(dict, query.recentProgress) if p["stateOperators"]) <= STATES


def test_a_further_day_costs_few_jobs(spark, scratch):
    listing = files(spark, *[(i, f"f{i}", 1, False, i) for i in range(10)])
    text = lines(spark, *[(i, 1, "sports") for i in range(10)])
    spark.sparkContext.setJobGroup(scratch, "daily merges")
    jobs.counts_upsert(spark, listing, text, scratch)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)) < 30


def test_deltas_fold_and_a_repeated_batch_changes_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(deltas, "FOLD_FROM", 3)
    table = deltas.DeltaTable(spark, scratch, "k string, n bigint", deltas.added_up("k"))

    def rows():
        return {row.k: row.n for row in table.read().collect()}

    assert rows() == {}
    for i in range(8):
        batch = spark.createDataFrame([("a", 1), (str(i), 2)], table.schema)
        for _ in range(2):  # the second time as after a restart
            table.append(batch, f"{i:03d}")
            assert rows() == {"a": i + 1, **{str(j): 2 for j in range(i + 1)}}
    base, loose = table._parts()
    assert base and len(loose) <= 3
    table.append(spark.createDataFrame([("a", -8)], table.schema), "008")
    assert "a" not in rows()
