"""Every job that has reference SQL matches it on the small and the odd tables."""

import importlib
import os

import pytest

from tests.compare import assert_same, data_root

MODULES = ["ratings", "points", "vectors", "matrices", "statistics", "ingest", "itemsets", "learning", "streams"]


def _cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(f"tablelearn.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if callable(getattr(mod, job, None)):
                    cases.append((m, job, name))
    return cases


FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,job,sql", _cases())
def test_matches_reference_sql(spark, folder, module, job, sql):
    mod = importlib.import_module(f"tablelearn.plans.{module}")
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(mod, job)(spark, data_dir), getattr(mod, sql), data_dir)
