"""The history of both reports against the reports over the tables as they stood on single days."""

import duckdb
import pytest

from lexitally.plans import history, reference_sql
from lexitally.sources.store import Store


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_equal_reports_over_the_tables_of_that_day(spark, data_dir, scratch, folder):
    base = f"{data_dir}/{folder}"

    def saved():
        found = {}
        for row in history.daily_report_history(spark, base, scratch).collect():
            found.setdefault(row.day, []).append((row.report, tuple(row.label), row.n_docs))
        return {day: sorted(rows) for day, rows in found.items()}

    days = saved()
    con = duckdb.connect()
    con.execute("SET threads = 1")  # with more, DuckDB 1.x mixes up the tables' dictionaries
    for table in ("doc_files", "doc_lines"):
        con.execute(f"CREATE TABLE all_{table} AS FROM read_parquet('{base}/{table}.parquet')")
    every = [row[0] for row in con.execute(
        "SELECT arrived_at::DATE AS day FROM all_doc_files UNION SELECT ingested_at::DATE FROM all_doc_lines ORDER BY day"
    ).fetchall()]
    assert set(days) <= set(every)
    for day in {*every[:: max(1, len(every) // 8)], every[-1]}:
        for table, column in (("doc_files", "arrived_at"), ("doc_lines", "ingested_at")):
            con.execute(f"CREATE OR REPLACE TABLE {table} AS FROM all_{table} WHERE {column}::DATE <= DATE '{day}'")
        won = con.execute(f"SELECT keyword, n_docs FROM ({reference_sql.DOMINANT_REPORT_SQL})").fetchall()
        ranked = con.execute(f"SELECT signature, n_docs FROM ({reference_sql.SAME_RANK_REPORT_SQL})").fetchall()
        expected = [("dominant", (k,), n) for k, n in won] + [("same_rank", tuple(s), n) for s, n in ranked]
        assert days.get(day, []) == sorted(expected), day

    # One day saved again changes nothing.
    store = Store(spark, base)
    history.save_history(store.files, store.lines, scratch)
    assert saved() == days
