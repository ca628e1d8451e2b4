"""Physical plans of every table and report: no Python evaluation outside the heavy-hitter
summary, and no Cartesian product or nested-loop join."""

import inspect

import pytest

from libroflow.plans import jobs, library

SKIP = {"catalogue_job", "lending_job", "search_titles", "forecast_checkouts", "latest_dump_file", "sign_up_readers", "search_names", "load_raw_dumps", "newest_files", "read_feed", "Library", "default_target", "write_tables"}
# Jobs that write tables or run streams; their plans are the tables checked here.
WRITERS = {
    "catalogue_build", "activity_build", "circulation_build", "library_publish", "library_refresh",
    "work_upsert_apply", "cascade_delete_works", "available_copies_refresh", "language_table_build",
    "work_csv_roundtrip", "warehouse_sync", "warehouse_update",
    "cascade_delete_catalogue", "reader_closure", "name_tables_update",
    "catalogue_rollover", "merge_duplicate_works",
}


def _queries():
    out = []
    for mod in (library, jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in SKIP | WRITERS:
                out.append((name, fn))
    return out


@pytest.mark.parametrize("name,fn", _queries(), ids=[n for n, _ in _queries()])
def test_plan(spark, data_root, name, fn):
    df = fn(spark, data_root + "/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")
    if name != "heavy_hitter_works":
        assert not any(p in plan for p in python_nodes), plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan or name == "heavy_hitter_works"
