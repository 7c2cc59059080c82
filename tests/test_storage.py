"""Export files with differing headers, the stored ticket table, and tables that are not there yet."""

from __future__ import annotations

import duckdb
import pytest

from caudal import jobs
from caudal.operators import lookup
from caudal.sources import exports
from caudal.sources.tables import load


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    # Export files made up for the test: other column order, a missing column, an accented header, quotes.
    (tmp_path / "norte").mkdir()
    (tmp_path / "sul 1").mkdir()
    (tmp_path / "norte" / "a.csv").write_text('SS,MATRICULA,Serviço\n1,10,"VAZ, ""X""\nY"\n', "utf-8")
    (tmp_path / "norte" / "b.csv").write_text("MATRICULA,SS,Serviço\n20,2,FALTA\n21,3,\n", "utf-8")
    (tmp_path / "sul 1" / "c.csv").write_text("SS\n4\n", "utf-8")
    (tmp_path / "sul 1" / "only header.csv").write_text("BAIRRO,SS\n", "utf-8")
    (tmp_path / "sul 1" / "empty.csv").write_text("")
    rows = exports.read_exports(spark, str(tmp_path)).select("ss", "matricula", "servico", "arquivo").collect()
    assert sorted(map(tuple, rows)) == [
        ("1", "10", 'VAZ, "X"\nY', "a.csv"), ("2", "20", "FALTA", "b.csv"), ("3", "21", None, "b.csv"), ("4", None, None, "c.csv")]
    assert len(exports.files_by_header(spark, str(tmp_path))) == 4


def test_folder_load_is_repeatable_and_keeps_rejects(spark, tmp_path):
    # Export rows made up for the test; the last one has an impossible date.
    for name, text in {"x": "ss,encerramento\n7,05/03/2024\n7,05/03/2024\n", "y": "encerramento,ss\n05/03/2024,7\n31/02/2024,8\n"}.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "f.csv").write_text(text)
    first, again = (jobs.load_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "store")).collect() for _ in range(2))
    assert sorted((r.origem, r.ss, r.data_encerramento.day) for r in first) == [("x", "7", 5), ("x", "7", 5), ("y", "7", 5)]
    assert len({r.id for r in first}) == 3 and {r.id for r in first} == {r.id for r in again}
    assert spark.read.parquet(str(tmp_path / "store/tickets")).count() == 6
    rejects = spark.read.parquet(str(tmp_path / "store/rejects")).collect()
    assert [(r.origem, r.ss, r.reasons) for r in rejects] == [("y", "8", ["bad_data_encerramento"])] * 2


def test_folder_load_reads_its_files_once(spark, tmp_path, monkeypatch):
    # Export rows made up for the test. The file is mended while the load runs, after the tickets are written.
    (tmp_path / "in").mkdir()
    file, write = tmp_path / "in" / "f.csv", exports.write_tickets
    file.write_text("ss,encerramento\n7,05/03/2024\n8,31/02/2024\n")
    monkeypatch.setattr(exports, "write_tickets", lambda *a: (write(*a), file.write_text("ss,encerramento\n7,05/03/2024\n8,28/02/2024\n")))
    loaded = jobs.load_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "store"))
    assert [r.ss for r in loaded.collect()] == ["7"]
    assert [r.ss for r in spark.read.parquet(str(tmp_path / "store/rejects")).collect()] == ["8"]
    again = jobs.load_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "store"))
    assert sorted(r.ss for r in again.collect()) == ["7", "8"]


def test_lookups_skip_what_they_do_not_need(spark, sf_dir, tmp_path):
    t, path = load(spark, sf_dir, "tickets").repartition(2), str(tmp_path / "tickets")
    assert exports.write_tickets(t, path) == t.count()
    stored = spark.read.parquet(path)
    recent = lookup.recent_tickets(stored)
    assert sorted(r.id for r in recent.select("id").collect()) == sorted(r.id for r in lookup.recent_tickets(t).select("id").collect())
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dia_carga" in plan and "dia_carga" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    day = recent.select("dia_carga").first()[0]
    metadata = f"SELECT path_in_schema FROM parquet_metadata('{path}/dia_carga={day}/*.parquet') WHERE bloom_filter_offset IS NOT NULL"
    assert "id" in {r[0] for r in duckdb.sql(metadata).fetchall()}
