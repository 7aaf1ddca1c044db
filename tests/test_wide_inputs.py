"""Inputs at the edges: long ids, missing labels, tables stored as folders, other time zones."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tagweave.functions.profiles import tag_id_list
from tagweave.functions.times import parse_log_time, whole_number
from tagweave.functions.validation import MOBILE_PATTERN, well_formed
from tagweave.plans import ml_jobs, stream_jobs
from tagweave.sources.libsvm import libsvm_lines

LONG_ID = 1234567890123456789


def test_ids_of_19_digits_survive(spark):
    row = spark.range(1).select(whole_number(F.lit(f" {LONG_ID} ")).alias("a"), tag_id_list(F.lit(f"{LONG_ID},7,{LONG_ID}0")).alias("b"),
                                parse_log_time(F.lit("99999999999999999")).alias("c")).first()
    assert (row.a, row.b, row.c) == (LONG_ID, [LONG_ID, 7], None)


def test_final_line_break_is_not_well_formed(spark):
    made = spark.createDataFrame([("13812345678",), ("13812345678\n",)], "m string")
    assert [r[0] for r in made.select(well_formed(F.col("m"), MOBILE_PATTERN)).collect()] == [True, False]


@pytest.mark.parametrize("job", [ml_jobs.ml_decision_tree, ml_jobs.ml_random_forest, ml_jobs.ml_naive_bayes])
def test_classifiers_train_without_missing_labels(spark, odd, job):
    assert job(spark, odd).count() > 0


def test_libsvm_leaves_out_rows_without_label(spark):
    made = spark.createDataFrame([(1, [0.5]), (None, [0.5])], "label int, x array<double>")
    assert libsvm_lines(made, "label", "x").count() == 1


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/web_logs.parquet").repartition(3).write.parquet(f"{scratch}/web_logs.parquet")
    assert stream_jobs.stream_hourly_views(spark, scratch).count() == stream_jobs.stream_hourly_views(spark, sf001).count()


def test_day_filter_does_not_depend_on_the_machine(spark, sf001, scratch, monkeypatch):
    rows = stream_jobs.filter_time_range(spark, sf001).count()
    spark.read.parquet(f"{sf001}/web_logs.parquet").write.parquet(f"{scratch}/web_logs.parquet")
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        assert stream_jobs.filter_time_range(spark, scratch).count() == rows
    finally:
        monkeypatch.undo()
        time.tzset()
