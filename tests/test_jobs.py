"""Results of whole jobs on small warehouses made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustframe.functions import crypto, fakes
from trustframe.plans import  release, table_reports
from trustframe.streaming import jobs


@pytest.fixture()
def part_files(spark, sf01, tmp_path):
    """The test warehouse with the fact table as a folder of part files."""
    for name in os.listdir(sf01):
        if name != "fact_reseller_sales.parquet":
            os.symlink(os.path.join(sf01, name), tmp_path / name)
    fact = spark.read.parquet(os.path.join(sf01, "fact_reseller_sales.parquet"))
    fact.repartition(3).write.parquet(str(tmp_path / "fact_reseller_sales.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [
    jobs.streaming_row_quarantine, jobs.streaming_release, jobs.streaming_ingestion_monitor,
    jobs.streaming_exact_dedup, jobs.streaming_duplicate_lines, jobs.streaming_null_totals,
])
def test_streams_read_one_file_and_part_files_alike(spark, sf01, part_files, job):
    one, parts = (job(spark, folder) for folder in (sf01, part_files))
    assert one.dtypes == parts.dtypes
    assert one.count() == parts.count() > 0
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in one.dtypes]
    assert one.select(*rounded).exceptAll(parts.select(*rounded)).count() == 0


def test_stream_continues_after_a_restart(spark, part_files, tmp_path_factory):
    folder = tmp_path_factory.mktemp("restart")
    where = {"checkpoint_dir": str(folder / "progress"), "output_dir": str(folder / "out")}
    before = jobs.streaming_exact_dedup(spark, part_files, **where).count()
    fact = spark.read.parquet(f"{part_files}/fact_reseller_sales.parquet")
    new = fact.limit(20).dropDuplicates().withColumn("salesordernumber", F.concat(F.lit("new"), "salesordernumber"))
    rows = spark.createDataFrame(new.unionAll(fact.limit(50)).collect(), fact.schema)
    added = rows.filter(F.col("salesordernumber").startswith("new")).count()
    rows.write.mode("append").parquet(f"{part_files}/fact_reseller_sales.parquet")
    assert jobs.streaming_exact_dedup(spark, part_files, **where).count() == before + added


def test_repeated_lines_across_restarts(spark, tmp_path):
    """Line 1 comes again in each delivery, line 2 once more as an exact copy, line 3 never."""
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    where = {"checkpoint_dir": f"{tmp_path}/progress", "output_dir": f"{tmp_path}/out"}
    found = []
    for rows in ([("A", 1, 1, day[0]), ("A", 2, 1, day[0]), ("A", 2, 1, day[0])], [("A", 1, 3, day[2]), ("A", 3, 1, day[1])], [("A", 1, 2, day[1]), ("A", 1, 2, day[1])]):
        new = spark.createDataFrame(rows, "salesordernumber string, salesorderlinenumber smallint, revisionnumber smallint, loaded_at timestamp_ntz")
        new.write.mode("append").parquet(f"{tmp_path}/fact_reseller_sales.parquet")
        found.append(sorted(tuple(r) for r in jobs.streaming_duplicate_lines(spark, str(tmp_path), **where).collect()))
    twice = ("A", 2, 2, 1, [1], day[0], day[0])
    assert found == [[twice], [("A", 1, 2, 0, [1, 3], day[0], day[2]), twice], [("A", 1, 4, 1, [1, 2, 3], day[0], day[2]), twice]]


def test_custom_metric_may_begin_with_with(spark, sf01):
    metrics = [
        ("with", "DIM_GEOGRAPHY", "WITH u AS (SELECT * FROM t) SELECT count(*) FROM u"),
        ("braces", "DIM_GEOGRAPHY", "SELECT count(*) FROM t WHERE city <> '{x}'"),
        ("two", "DIM_GEOGRAPHY", "SELECT 1, 2"),
    ]
    rows = {r.metric_name: r for r in table_reports.custom_sql_metric(spark, sf01, metrics).collect()}
    assert [rows[n].status for n in ("with", "braces", "two")] == ["ok", "ok", "error"]
    assert rows["with"].metric_value == 640


def test_keys_stay_out_of_plans(spark, sf01):
    key = bytes(range(100, 116))  # made up for the test
    df = release.encrypt_deterministic(spark, sf01, key)
    plan = df._jdf.queryExecution().toString()
    for text in (key.hex(), key.decode(), ", ".join(map(str, key)), key.hex().upper(), " ".join(f"{b:02X}" for b in key)):
        assert text not in plan
    literal = spark.range(1).select(crypto.encrypt_deterministic(F.lit("x"), key).alias("e"))
    by_column = crypto.with_keys(spark.range(1), {crypto.DETERMINISTIC: key}).select(
        crypto.encrypt_deterministic(F.lit("x"), crypto.KEY_COLUMNS[crypto.DETERMINISTIC]).alias("e")
    )
    assert literal.first() == by_column.first()


def test_denied_release_does_not_read_the_table(spark, sf01, monkeypatch):
    monkeypatch.setattr(release, "read_table", lambda *a: pytest.fail("the table was read"))
    assert release.governed_release(spark, sf01, user="nobody").count() == 0


def test_fake_name_never_equals_its_input(spark):
    every = [(f"{a} {b}",) for a in fakes.FAKE_FIRST_NAMES for b in fakes.FAKE_LAST_NAMES]
    df = spark.createDataFrame(every, "name string")
    for salt in ("a", "b", "c"):
        assert df.filter(fakes.fake_name(F.col("name"), salt) == F.col("name")).count() == 0
