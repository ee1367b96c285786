"""Landed files, the versioned store, exports and later deliveries."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fixture_lines import fixture_rows, raw_frame
from salegrain.operators import joins, profiling, reports, sale
from salegrain.operators.staging import stage_lines
from salegrain.plans import build
from salegrain.plans.source import CsvSource, LandedSource
from salegrain.plans.store import MissingOutput, Store
from salegrain.sources import landed
from salegrain.sources.vintage import apply_vintage_update
from salegrain.streaming import maintained


def test_csv_files_with_different_headers_align_by_name(spark, scratch):
    rows = fixture_rows()
    first = [c for c in rows[0] if c != "ancien_code_commune"]
    second = list(reversed(list(rows[0])))
    a = spark.createDataFrame([tuple(r[c] for c in first) for r in rows[:10]],
                              ", ".join(f"`{c}` string" for c in first))
    b = spark.createDataFrame([tuple(r[c] for c in second) for r in rows[10:]],
                              ", ".join(f"`{c}` string" for c in second))
    a.coalesce(1).write.option("header", True).option("compression", "gzip").csv(f"{scratch}/a")
    b.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{scratch}/b")
    raw = landed.scan_raw_csv(spark, [f"{scratch}/a", f"{scratch}/b"])
    assert raw.count() == 19
    got = {(r.id_mutation, r.surface_reelle_bati, r.ancien_code_commune) for r in raw.collect()}
    expected = {(r["id_mutation"], r["surface_reelle_bati"],
                 None if i < 10 else r["ancien_code_commune"]) for i, r in enumerate(rows)}
    assert got == expected


def test_no_landed_csv_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/empty", exist_ok=True)
    with open(f"{scratch}/empty/x.csv", "w") as fh:
        fh.write("")
    with pytest.raises(FileNotFoundError):
        landed.scan_raw_csv(spark, f"{scratch}/empty")


def test_missing_landed_table_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        landed.read_landed_tables(spark, [f"{scratch}/absent.parquet"]).count()


def test_layout_preflight_reports_missing_columns(spark):
    full = raw_frame(spark)
    no_lots = full.drop("nombre_lots")
    layouts = {"a": full, "b": no_lots}
    missing = {(r.table_name, r.column_name) for r in profiling.missing_columns(spark, layouts).collect()}
    assert missing == {("b", "nombre_lots")}
    cols = {r.column_name: r.in_tables for r in profiling.profile_columns(spark, layouts).collect()}
    assert cols["nombre_lots"] == 1 and cols["id_mutation"] == 2


def test_store_publishes_whole_versions(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    with pytest.raises(MissingOutput):
        store.open_latest("star", ["t"])
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    store.publish("star", {"t": df})
    unfinished = store.begin("star")
    store.write(unfinished, "t", spark.range(3))
    assert store.open_latest("star", ["t"])["t"].count() == 5
    store.publish("star", {"t": spark.range(7)})
    assert store.open_latest("star", ["t"])["t"].count() == 7
    assert len(store.versions("star")) == 2


def test_exports_round_trip(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    src = LandedSource(spark, folder)
    store = Store(spark, f"{scratch}/wh")
    with pytest.raises(MissingOutput):
        build.control_figures(store)
    with pytest.raises(MissingOutput):
        build.export_star(store)
    result = build.build_star(src, store)
    counts = {r.table_name: r.row_count for r in result.row_counts.collect()}
    marts = build.open_star(store)
    assert counts == {n: marts[n].count() for n in build.MARTS}
    parquet = {r.table_name: r.row_count for r in build.export_star(store).collect()}
    assert parquet == counts
    csv = {r.table_name: r.row_count for r in build.export_star(store, build.CSV_EXPORT).collect()}
    assert csv == counts
    single = build.export_star(store, build.PARQUET_EXPORT, single_file=True)
    assert {r.table_name: r.row_count for r in single.collect()} == counts
    one = store.latest("export_parquet")
    parts = [f for f in os.listdir(f"{one}/fct_mutation.parquet".replace("file:", ""))
             if f.endswith(".parquet")]
    assert len(parts) == 1
    manifest = {r.table_name: (r.row_count, r.bytes > 0)
                for r in build.export_manifest(store).collect()}
    assert manifest == {n: (c, True) for n, c in counts.items()}
    folder_pq = store.latest("export_parquet")
    back = spark.read.parquet(f"{folder_pq}/fct_mutation.parquet")
    assert back.schema == marts["fct_mutation"].schema
    figures = build.control_figures(store)
    assert figures["dedup_effect"].collect()[0].sales == counts["fct_mutation"]
    dated = marts["fct_mutation"].where("date_key is not null").count()
    assert sum(r.ventes for r in figures["median_by_year_type"].collect()) == dated
    assert figures["top_communes"].count() > 0 and figures["merged_commune_count"].count() == 1


def test_csv_export_reads_back_as_written(spark, scratch):
    # Made-up values with quotes, commas, blanks, line breaks and NULLs.
    df = spark.createDataFrame([("a \"quoted\" name", None, 1.5), ("x,y", "", None), ("Ville ", " b", 2.0),
                                ("two\nlines", "t", 3.0)], "name string, other string, v double")
    store = Store(spark, f"{scratch}/s")
    _, manifest = store.publish("csv", {"t": df}, "csv", build.CSV_EXPORT[2], ".csv")
    assert manifest.collect()[0].row_count == 4
    back = store.read(f"{store.latest('csv')}/t.csv", "csv", build.CSV_EXPORT[2], df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def _update_rows(spark):
    # Made-up landed lines and deliveries for the test.
    base = [("s1", "1", "a"), ("s1", "1", "b"), ("s2", "2", "c"), (None, "3", "d")]
    lines = spark.createDataFrame(base, "id_mutation string, valeur_fonciere string, type_local string")
    t1, t2 = datetime.datetime(2025, 4, 15, 6), datetime.datetime(2025, 10, 15, 6)
    upd = [("s1", "10", "a", t1), ("s1", "11", "a", t2), ("s1", "11", "a", t2),
           ("s3", "30", "z", t1), (None, "99", "q", t2)]
    update = spark.createDataFrame(
        upd, "id_mutation string, valeur_fonciere string, type_local string, delivered_at timestamp_ntz")
    return lines, update


def test_latest_delivery_replaces_every_earlier_line(spark):
    lines, update = _update_rows(spark)
    merged = apply_vintage_update(lines, update)
    got = sorted(merged.collect(), key=str)
    assert merged.columns == lines.columns
    assert sorted(map(tuple, got), key=str) == sorted(
        [("s1", "11", "a"), ("s1", "11", "a"), ("s2", "2", "c"), (None, "3", "d"), ("s3", "30", "z")],
        key=str)
    again = apply_vintage_update(merged, update)
    assert sorted(again.collect(), key=str) == got


def _land(rows, columns, path):
    table = pa.table({c: pa.array([r[c] for r in rows], pa.string()) for c in columns})
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def test_every_file_of_a_table_gives_its_columns(spark, scratch):
    rows = [{k: v for k, v in r.items() if k != "case"} for r in fixture_rows()]
    columns = list(rows[0])
    rows[12]["ancien_code_commune"] = "31999"
    fewer = [c for c in columns if c != "ancien_code_commune"]
    table = landed.table_path(scratch, landed.CURRENT_TABLE)
    _land(rows[:10], fewer, f"{table}/part-0.parquet")
    _land(rows[10:], columns, f"{table}/part-1.parquet")
    _land(rows[:1], fewer, landed.table_path(scratch, landed.LEGACY_TABLE))
    raw = landed.read_raw_lines(spark, scratch)
    assert raw.count() == len(rows) + 1
    assert [r.id_mutation for r in raw.where("ancien_code_commune = '31999'").collect()] == [rows[12]["id_mutation"]]
    tables = [landed.CURRENT_TABLE, landed.LEGACY_TABLE]
    batch = sorted(LandedSource(spark, scratch).fact.collect())
    assert sorted(maintained.maintain_fact(spark, scratch, tables).collect()) == batch


def test_each_build_sees_the_files_as_they_are(spark, scratch):
    rows = [{k: v for k, v in r.items() if k != "case"} for r in fixture_rows()]
    columns = list(rows[0])
    for t in (landed.CURRENT_TABLE, landed.LEGACY_TABLE):
        _land(rows if t == landed.CURRENT_TABLE else [], columns, landed.table_path(scratch, t))
    store = Store(spark, f"{scratch}/wh")
    first = build.build_star(LandedSource(spark, scratch), store).marts["fct_mutation"].collect()
    kept = first[0].id_mutation
    changed = [r | {"nature_mutation": "Echange"} if r["id_mutation"] == kept else r for r in rows]
    _land(changed, columns, landed.table_path(scratch, landed.CURRENT_TABLE))
    # Until the next build, the figures are those of the star that was built.
    assert build.control_figures(store)["dedup_effect"].collect()[0].sales == len(first)
    second = build.build_star(LandedSource(spark, scratch), store).marts["fct_mutation"].collect()
    assert {r.id_mutation for r in second} == {r.id_mutation for r in first} - {kept}


def test_star_from_csv_equals_star_from_parquet(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "odd")
    raw = landed.read_raw_lines(spark, folder)
    (raw.repartition(3).write.options(header=True, compression="gzip", escape='"', ignoreLeadingWhiteSpace=False,
                                      ignoreTrailingWhiteSpace=False).csv(f"{scratch}/csv"))
    built = build.build_star(CsvSource(spark, f"{scratch}/csv"), Store(spark, f"{scratch}/wh"))
    expected = LandedSource(spark, folder).fact
    assert sorted(built.marts["fct_mutation"].collect(), key=str) == sorted(expected.collect(), key=str)


def test_headers_may_be_quoted_and_foreign_files_are_named(spark, scratch):
    # Made-up lines with a quoted header whose sale id comes last.
    with open(f"{scratch}/a.csv", "w") as out:
        out.write('"type_local","id_mutation"\n"Maison","s1"\n')
    assert [r.id_mutation for r in landed.scan_raw_csv(spark, scratch).collect()] == ["s1"]
    with open(f"{scratch}/other.csv", "w") as out:
        out.write("a,b\n1,2\n")
    with pytest.raises(ValueError, match="other.csv"):
        landed.scan_raw_csv(spark, scratch)


def test_one_absurd_price_does_not_stop_the_totals(spark):
    rows = [r | {"valeur_fonciere": "9" * 24} if r["id_mutation"] == "absurd" else r
            for r in fixture_rows() + [fixture_rows()[0] | {"id_mutation": "absurd", "type_local": None}]]
    columns = [c for c in rows[0] if c != "case"]
    schema = ", ".join(f"`{c}` string" for c in columns)
    lines = stage_lines(landed.align_raw(spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)))
    fact = sale.fct_mutation(lines)
    with_it = joins.compare_totals(joins.retained_lines(lines, fact), fact).collect()
    rest = lines.where("id_mutation <> 'absurd'")
    assert with_it == joins.compare_totals(joins.retained_lines(rest, fact), fact).collect()
    assert joins.dedup_effect(lines, fact).collect()[0].naive_total == with_it[0].naive_total
    assert reports.off_plan_share(lines).collect()[0].volume > 9e23
