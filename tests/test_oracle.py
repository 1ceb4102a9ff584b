"""Every job that has a SQL statement of its result beside it returns the same rows as that
SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import counterline.plans as plans_pkg
from compare import assert_same
from conftest import data_root, duck_views

DATASETS = ("odd", "sf0.001")


def _pairs():
    found = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"counterline.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                found.append(pytest.param(fn, sql, id=f"{info.name}.{name}"))
    return found


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 60


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, dataset, job, sql):
    folder, con = dataset
    assert_same(job(spark, folder), con, sql)
