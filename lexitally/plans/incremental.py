"""The per-path counts table kept current by merging the listing day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.session import scratch_dir
from lexitally.sources.store import Store
from lexitally.streaming.jobs import counts_upsert as merge_days


def counts_upsert(spark: SparkSession, store_dir: str, state_dir: str | None = None) -> DataFrame:
    """``path, keyword, n, version`` after merging every daily batch of the listing."""
    s = Store(spark, store_dir)
    return merge_days(spark, s.files, s.lines, state_dir or scratch_dir(spark, "counts-upsert"))
