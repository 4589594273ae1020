"""Every query with reference SQL returns exactly what the SQL returns (DuckDB over the same files)."""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import compare, duck
from shopledger import jobs

MODULES = ["shopledger.operators.sales", "shopledger.plans.views", "shopledger.plans.reports",
           "shopledger.operators.lookups", "shopledger.operators.growth", "shopledger.operators.ranking",
           "shopledger.operators.quality", "shopledger.operators.changes", "shopledger.operators.history",
           "shopledger.operators.receivables", "shopledger.operators.pricing", "shopledger.operators.accounts",
           "shopledger.operators.planning", "shopledger.streaming.followups", "shopledger.streaming.jobs", "shopledger.sources.sinks"]

CASES = [(name, sql) for m in MODULES for name, sql in importlib.import_module(m).REFERENCE_SQL.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    from conftest import data_root
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is missing")
    compare(getattr(jobs, name)(spark, root), duck(root), sql)
