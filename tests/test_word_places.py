"""Keyword hits shown in their places, on a few made-up rows."""

from datetime import datetime

from lexitally.plans.words import concordance
from lexitally.sources.store import DOC_FILES_SCHEMA, DOC_LINES_SCHEMA

DAY = datetime(2024, 1, 1)


def test_a_line_is_cut_up_at_its_hits_in_one_pass(spark):
    listed = {"file_id": 1, "path": "/docs/a", "root": "/docs", "dir": "/docs", "name": "a", "version": 1, "deleted": False}
    files = spark.createDataFrame([listed], DOC_FILES_SCHEMA)
    text = "\U0001f33e Sports_sports, transports"
    lines = spark.createDataFrame([(1, 1, text, DAY), (1, 1, text, DAY), (1, 2, None, DAY), (1, 3, "none", DAY)], DOC_LINES_SCHEMA)
    shown = concordance(files, lines, around=3)
    assert sorted(map(tuple, shown.collect())) == [
        ("/docs/a", 1, 3, "sports", "Sports", "\U0001f33e ", "_sp"),
        ("/docs/a", 1, 10, "sports", "sports", "ts_", ", t"),
    ]
    plan = shown._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?i)") == 1
