"""Every job with a DuckDB statement in riskharbor.sql gives the same rows
as that statement over the same tables (smallest and odd tables)."""

import importlib
import os

import pytest

from riskharbor import sql as statements
from tests.compare import diff_rows

PLAN_MODULES = ("ingest", "features", "reports", "profiling", "scoring", "forecast", "anomaly", "streaming")


def jobs():
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"riskharbor.plans.{name}")
        for attr in dir(mod):
            fn = getattr(mod, attr)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                found.setdefault(attr, fn)
    return found


JOBS = jobs()
NAMES = [n for n in statements.available() if n in JOBS]


def test_every_statement_has_a_job():
    missing = [n for n in statements.available() if n not in JOBS]
    assert missing == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_their_statements(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    failures = {}
    for name in NAMES:
        problems = diff_rows(JOBS[name](spark, data_dir), statements.statement(name), data_dir)
        if problems:
            failures[name] = problems[:3]
    assert failures == {}
