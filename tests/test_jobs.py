"""Batch jobs: the chart report writes what the chart queries return, the CSV export reads back
to the same rows, and a full refresh run twice leaves the warehouse as one run would."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlake import catalog
from marketlake.plans import jobs
from marketlake.plans.cleaning import CLEAN_TABLE_NAMES
from marketlake.sources import csv

from row_compare import same_rows


def test_analysis_report_writes_every_chart(spark, data_root, scratch):
    extract = os.path.join(data_root, "odd")
    clean_dir = os.path.join(scratch, "clean")
    jobs.clean_raw_tables(spark, extract, clean_dir)
    clean = jobs.read_clean_tables(spark, clean_dir)
    out = os.path.join(scratch, "charts")
    report = {r.chart_name: r.rows for r in jobs.analysis_report(spark, clean, out).collect()}
    assert list(report) == jobs.CHART_NAMES
    for name in jobs.CHART_NAMES:
        written = spark.read.parquet(os.path.join(out, name))
        direct = getattr(catalog, name)(spark, extract)
        assert written.columns == direct.columns
        assert written.count() == report[name]
        assert same_rows(written.collect(), direct.collect()), name


def test_clean_tables_round_trip_through_csv(spark, data_root, scratch):
    extract = os.path.join(data_root, "odd")
    clean_dir = os.path.join(scratch, "clean")
    jobs.clean_raw_tables(spark, extract, clean_dir)
    clean = jobs.read_clean_tables(spark, clean_dir)
    out = os.path.join(scratch, "csv")
    report = jobs.export_clean_csv(spark, clean, out).collect()
    assert [r.table_name for r in report] == list(CLEAN_TABLE_NAMES.values())
    for key, name in CLEAN_TABLE_NAMES.items():
        table = getattr(clean, key)
        # An empty string and a null are the same in the files.
        table = table.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else c
                               for c, kind in table.dtypes])
        back = csv.read_csv(spark, os.path.join(out, name), table.schema, multiline=True)
        assert table.exceptAll(back).isEmpty() and back.exceptAll(table).isEmpty(), name


def test_full_refresh_rerun_inserts_nothing(spark, data_root, scratch):
    extract = os.path.join(data_root, "odd")
    first = jobs.full_refresh(spark, extract, scratch).collect()
    second = jobs.full_refresh(spark, extract, scratch).collect()
    assert [(r.stage, r.name) for r in first] == [(r.stage, r.name) for r in second]
    for a, b in zip(first, second):
        if a.stage == "load":
            assert b["count"] == 0
        else:
            assert a["count"] == b["count"]
    inserted = {r.name: r["count"] for r in first if r.stage == "load"}
    for name, count in inserted.items():
        assert spark.read.parquet(os.path.join(scratch, "warehouse", name)).count() == count
