"""The command line offers every job of the queries module."""

from __future__ import annotations

import inspect

from salegrain.__main__ import jobs
from salegrain.plans import queries


def test_every_job_is_offered():
    offered = set(jobs())
    expected = {name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                if fn.__module__ == queries.__name__ and not name.startswith("_")
                and list(inspect.signature(fn).parameters) == ["spark", "folder"]}
    assert offered == expected
    assert {"build_star", "median_by_year_type", "export_star_csv"} <= offered
