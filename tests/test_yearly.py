"""The star kept by year: a refresh equals a full rebuild and leaves unchanged years alone."""

from __future__ import annotations

import os

import pytest

from salegrain.plans import yearly
from salegrain.plans.source import UpdatedSource
from salegrain.plans.store import MissingOutput, Store


def year_folders(store: Store) -> dict[str, str]:
    return {n.removeprefix("annee="): p for n, p in store.folders(yearly.STAR_BY_YEAR).items() if n.startswith("annee=")}


def files(folder: str) -> dict[str, int]:
    return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}


def test_refresh_equals_a_rebuild_and_replaces_only_changed_years(spark, data_dir, scratch):
    store, folder = Store(spark, f"{scratch}/warehouse"), os.path.join(data_dir, "sf0.001")
    updated = UpdatedSource(spark, folder)
    with pytest.raises(MissingOutput):
        yearly.refresh_by_year(updated, store)
    yearly.store_by_year(yearly.LandedSource(spark, folder), store)
    before = year_folders(store)
    held = {year: files(path) for year, path in before.items()}

    report = {str(r["annee"]): r for r in yearly.refresh_by_year(updated, store).collect()}
    after = year_folders(store)
    changed = {year for year, r in report.items() if r["replaced"]}
    assert changed and changed != set(report)
    for year, row in report.items():
        name = "__HIVE_DEFAULT_PARTITION__" if year == "None" else year
        assert row["sales_after"] == row["sales_before"] + row["added"] - row["removed"]
        assert (before.get(name) == after.get(name)) == (year not in changed)
    assert {year: files(path) for year, path in before.items()} == held

    star = yearly.stored_star(store)
    for name, mart in updated.marts().items():
        assert sorted(star[name].collect(), key=str) == sorted(mart.select(*star[name].columns).collect(), key=str), name
    assert yearly.refresh_by_year(updated, store).where("replaced").count() == 0
    assert year_folders(store) == after
