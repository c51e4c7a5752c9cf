"""Audited staging against a file-by-file load in ascending path order."""

from __future__ import annotations

from erario.operators.staging import STAGING_SCHEMA, first_seen, merge_batch, new_rows_only, stored_places
from erario.plans import expense
from tests import bruteforce


def test_staging_matches_file_by_file_load(spark, sf001):
    want = {(r["file_path"], r["line_no"]): h for r, h in bruteforce.staging(sf001)}
    got = {(r.file_path, r.line_no): r.id_linha_hash for r in expense.load_expense_staging(spark, sf001).collect()}
    assert got == want


def _rows(spark, *rows):
    """Rows made up for the test, as (file, line, fingerprint)."""
    schema = STAGING_SCHEMA.replace(" timestamp", " string")
    return spark.createDataFrame([{"file_path": f, "line_no": n, "id_linha_hash": h} for f, n, h in rows], schema)


def test_a_later_fetch_adds_only_what_is_new(spark):
    staged = _rows(spark, ("f_20250101", 2, "a"), ("f_20250101", 3, "b"), ("f_20250101", 4, "b"))
    refetch = _rows(spark, ("f_20260101", 2, "a"), ("f_20260101", 3, "c"), ("f_20260101", 4, "c"), ("f_20260101", 5, "d"))
    found = new_rows_only(refetch, staged)
    assert sorted((r.line_no, r.id_linha_hash) for r in found.collect()) == [(3, "c"), (4, "c"), (5, "d")]
    lookup = stored_places(refetch, staged)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in lookup and "SortMergeJoin" not in lookup  # stored rows stay where they are


def test_merging_a_batch_equals_loading_all_at_once(spark):
    old = [("b", 2, "x"), ("b", 3, "x"), ("b", 4, "y"), ("d", 2, "z"), ("d", 3, "y")]
    new = [("a", 2, "z"), ("c", 2, "x"), ("c", 3, "w"), ("c", 4, "w"), ("e", 2, "w")]
    place = lambda df: {(r.file_path, r.line_no) for r in df.collect()}
    staged, batch = first_seen(_rows(spark, *old)), _rows(spark, *new)
    for _ in range(2):  # the second time nothing changes
        added, taken_over = merge_batch(batch, staged)
        staged = staged.join(taken_over, ["id_linha_hash", "file_path"], "left_anti").select("file_path", "line_no", "id_linha_hash")
        staged = staged.union(added.select("file_path", "line_no", "id_linha_hash"))
        assert staged.count() == len(place(staged)) and place(staged) == place(first_seen(_rows(spark, *old, *new)))
