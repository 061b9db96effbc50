"""Inputs that once broke a job or changed its result; all rows are made up for the tests."""

from pathlib import Path

from pyspark.sql import functions as F

from riskloom.operators.evaluation import descending_running_totals, score_counts
from riskloom.operators.features import _exact_mean
from riskloom.operators.requests import parse_body
from riskloom.session import scratch_path
from riskloom.sources.tables import read_landed_transactions
from riskloom.streaming.sinks import epoch_path, read_before, read_latest, write_epoch


def test_older_files_without_labels_do_not_hide_those_of_newer_ones(spark, sf0001):
    table, path = spark.read.parquet(f"{sf0001}/card_txns.parquet").limit(200), scratch_path(spark, "mixed")
    table.drop("is_fraud").write.parquet(path)
    table.write.mode("append").parquet(path)
    labelled = table.where("is_fraud is not null").count()
    assert labelled and read_landed_transactions(spark, path).where("is_fraud is not null").count() == labelled


def test_amounts_that_cancel_out_have_mean_zero(spark):
    amounts = spark.createDataFrame([(0.1,), (0.2,), (-0.3,)], "amount double")
    assert amounts.agg(_exact_mean("amount")).head()[0] == 0
    assert amounts.where("amount > 0").agg(_exact_mean("amount")).head()[0] == (0.1 + 0.2) / 2


def test_nan_inside_text_is_text(spark):
    bodies = ['{"merchant_id": "Foo, NaN, Bar", "amount": NaN, "x": "a\\"b"}', '{"amount": NaN}', '{"a": "' + "b" * 20_000 + '", "c": NaN}']
    table = spark.createDataFrame([(b,) for b in bodies], "body string").select(parse_body(F.col("body")).alias("v"))
    rows = table.select(F.try_variant_get("v", "$.merchant_id", "string"), F.col("v").isNotNull()).collect()
    assert [tuple(r) for r in rows] == [("Foo, NaN, Bar", True), (None, True), (None, True)]


def test_text_after_the_object_makes_a_body_malformed(spark):
    bodies = {'{"a": 1}': True, ' {"a": 1} ': True, '{"a": 1} trailing': False, '{"a": 1}{"b": 2}': False,
              '{"a": 1}, {"b": 2}': False, '{"a": 1}] x': False, '{"a": "cut': False, '{"a": 1': False, "": False}
    table = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in table.select("body", parse_body(F.col("body")).isNotNull().alias("ok")).collect()} == bodies


def test_an_epoch_cut_off_by_a_crash_is_not_read(spark):
    table = scratch_path(spark, "epochs")
    write_epoch(spark.range(3), table, 0)
    Path(epoch_path(table, 0).removeprefix("file:"), "_SUCCESS").unlink()
    assert read_before(spark, table) is None
    write_epoch(spark.range(3), table, 0)
    write_epoch(spark.range(5), table, 1)
    assert read_before(spark, table).count() == 8
    assert read_before(spark, table, 1).count() == 3
    assert read_latest(spark, table).count() == 5


def test_curves_of_no_decisions_are_empty(spark):
    none = spark.createDataFrame([], "score double, label int")
    assert descending_running_totals(score_counts(none, "score", "label")).count() == 0


def test_changed_input_is_read_again(spark, sf0001):
    from riskloom.plans.materialize import clean_table
    folder = scratch_path(spark, "growing")
    table = spark.read.parquet(f"{sf0001}/card_txns.parquet").dropDuplicates(["transaction_id"]).limit(30).cache()
    table.where("transaction_id > 'TXN_3'").write.parquet(f"{folder}/card_txns.parquet")
    before = clean_table(spark, folder).count()
    table.where("transaction_id <= 'TXN_3'").write.mode("append").parquet(f"{folder}/card_txns.parquet")
    assert before < clean_table(spark, folder).count() == table.count() == 30
