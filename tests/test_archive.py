"""Resumed runs save their missing stages beside the result they return."""

import os

import pytest

from lexitally.plans import archive


@pytest.mark.parametrize(
    "job,stages",
    [
        (archive.dominant_resume_from_counts, ["winners", "winner_histogram"]),
        (archive.dominant_resume_from_winners, ["winner_histogram"]),
        (archive.same_rank_resume_from_counts, ["profiles", "signature_histogram"]),
        (archive.same_rank_resume_from_profiles, ["signature_histogram"]),
    ],
)
def test_resumed_runs_save_their_stages(spark, data_dir, scratch, job, stages):
    result = job(spark, os.path.join(data_dir, "sf0.01"), scratch).collect()
    runs = {row.run_id for row in result}
    for stage in stages:
        saved = spark.read.text(f"{scratch}/{stage}")
        assert {row.run_id for row in saved.select("run_id").distinct().collect()} == runs

    def line(row):
        label = row.keyword if "keyword" in row else "".join(f"{k}," for k in row.signature)
        return row.run_id, f"{label}\t{row.n_docs}"

    assert sorted((row.run_id, row.value) for row in saved.collect()) == sorted(map(line, result))
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert {"run_id", "part_file", "line_no", "line", "reason"} <= set(bad.columns)
    assert bad.where("reason is null").count() == 0
