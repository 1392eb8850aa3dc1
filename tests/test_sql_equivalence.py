"""Every job with an equivalent SQL statement returns the same rows as that
statement run by DuckDB on the same tables."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from podium import jobs
from tests.sql_check import difference, duck

SQL_MODULES = [
    "podium.plans.model",
    "podium.plans.medals",
    "podium.plans.standings",
    "podium.plans.report",
    "podium.plans.checks",
    "podium.plans.audits",
    "podium.plans.lines",
    "podium.plans.importing",
    "podium.plans.refresh",
    "podium.plans.changes",
    "podium.plans.constraints",
    "podium.plans.dispersion",
    "podium.plans.people",
    "podium.plans.suggestions",
    "podium.sources.delivered",
]


def equivalent_sql() -> dict[str, str]:
    found = {}
    for name in SQL_MODULES:
        module = importlib.import_module(name)
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                job = attr[: -len("_SQL")].lower()
                fn = getattr(jobs, job, None)
                if fn is not None and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    found[job] = value
    return found


EQUIVALENT = equivalent_sql()


# Folders to compare on: the regular sample, and the small copy of the tables
# with NULLs, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")
_connections: dict[str, object] = {}


def _folder(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", sorted(EQUIVALENT))
def test_job_matches_equivalent_sql(spark, data_root, folder, job):
    path = _folder(data_root, folder)
    if path not in _connections:
        _connections[path] = duck(path)
    got = getattr(jobs, job)(spark, path).collect()
    want = _connections[path].execute(EQUIVALENT[job]).fetchall()
    assert got or job in {"audit_foreign_keys", "likely_double_athletes"}, "an empty result proves nothing"
    assert difference(got, want) is None, difference(got, want)
