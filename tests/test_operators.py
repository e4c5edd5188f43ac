import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trustframe.operators import integrity
from trustframe.operators.flags import flag_repeated, with_group_size
from trustframe.operators.table_metrics import entity_counts, row_profile
from trustframe.operators.value_counts import distinct_and_duplicates
from trustframe.plans.column_reports import approx_distinct_frame


def test_value_counts_treat_null_as_a_value(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "c int")
    r = distinct_and_duplicates([("T", df, ["c"])]).first()
    assert r.distinct_count == 3
    assert r.duplicate_rows == 4
    assert r.non_null_rows == 3
    assert abs(100.0 * r.duplicate_rows / r.non_null_rows - 133.33) < 0.01


def test_value_counts_fold_negative_zero_and_nan(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (1.5,)], "x double")
    r = distinct_and_duplicates([("T", df, ["x"])]).first()
    assert r.distinct_count == 3 and r.duplicate_rows == 4


def test_entities_and_row_profile(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "c int")
    e = entity_counts(df, ["c"]).first()
    assert (e.entities, e.repeated_entities, e.single_entities) == (3, 2, 1)
    assert (e.repeated_pct, e.single_pct) == (66.67, 33.33)
    p = row_profile(df, "T").first()
    assert (p.total_rows, p.distinct_rows, p.null_cells) == (5, 3, 2)


def brute_quantile(values, p):
    s = sorted(values, key=lambda v: (math.isnan(v), v))
    pos = p * (len(s) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi:
        return s[lo]
    if math.isnan(s[lo]) or math.isnan(s[hi]):
        return float("nan")
    return s[lo] + (pos - lo) * (s[hi] - s[lo])


def test_integrity_counts_rows_not_names(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "pk bigint")
    fk = integrity.ForeignKey(0, "C", "K", "P", "PK")
    r = integrity.integrity_scores(spark, {"C": child.withColumnRenamed("k", "K"), "P": parent.withColumnRenamed("pk", "PK")}, [fk]).first()
    assert (r.keyed_rows, r.matched_rows, r.orphan_rows) == (4, 3, 1)
    assert r.integrity_score == 75.0
    same = integrity.integrity_scores(
        spark, {"C": child.withColumnRenamed("k", "id"), "P": parent.withColumnRenamed("pk", "id")},
        [integrity.ForeignKey(0, "C", "ID", "P", "ID")],
    ).first()
    assert same.integrity_score == 75.0
    orphans = integrity.orphan_key_counts(spark, {"C": child.withColumnRenamed("k", "K"), "P": parent.withColumnRenamed("pk", "PK")}, [fk]).collect()
    assert [(o.orphan_key, o.rows) for o in orphans] == [(9, 1)]


def test_flags_with_one_key_on_a_third_of_the_rows(spark):
    df = spark.createDataFrame([(0 if i % 3 == 0 else i, i) for i in range(300)], "k int, v int")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in (broadcast, "-1"):  # with and without a broadcast
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            rows = flag_repeated(df, ["k"], "rep").collect()
            assert sorted(r.v for r in rows) == list(range(300))
            assert all(r.rep == (r.k == 0) for r in rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_repeated_flags_keep_every_row(spark):
    # made-up e-mail addresses for the test
    df = spark.createDataFrame([("a@x",), ("A@x",), ("a@x",), (None,), (None,), ("",), ("",)], "e string")
    rows = flag_repeated(df, ["e"], "rep", null_passes=True).collect()
    assert len(rows) == 7
    assert sorted(("<null>" if r.e is None else r.e, r.rep) for r in rows) == sorted(
        [("a@x", True), ("a@x", True), ("A@x", False), ("<null>", False), ("<null>", False), ("", True), ("", True)]
    )
    sized = with_group_size(df, ["e"], "g", only_repeated=True).collect()
    assert sorted(("<null>" if r.e is None else r.e, r.g) for r in sized) == sorted(
        [("a@x", 2), ("a@x", 2), ("<null>", 2), ("<null>", 2), ("", 2), ("", 2)]
    )


def test_value_counts_keep_columns_of_several_tables_apart(spark):
    a = spark.createDataFrame([(1, b"x", "a"), (1, b"y", None)], "n int, raw binary, t string")
    b = spark.createDataFrame([("a",), ("b",), ("b",)], "t string")
    found = distinct_and_duplicates([("A", a, a.columns), ("B", b, b.columns)]).collect()
    counts = {(r.table_name, r.column_name): (r.distinct_count, r.duplicate_rows) for r in found}
    assert counts[("A", "N")] == (1, 2) and counts[("A", "T")] == (2, 0) and counts[("B", "T")] == (2, 2)


def test_distinct_estimates_are_exact_for_few_values_and_close_for_many(spark):
    few = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "t string")
    many = spark.range(200_000).select(F.col("id").alias("k"), F.lit(None).cast("string").alias("none"))
    found = approx_distinct_frame([("FEW", few, few.columns), ("MANY", many, many.columns)]).collect()
    counts = {(r.table_name, r.column_name): r.approx_distinct for r in found}
    assert counts[("FEW", "T")] == 2 and counts[("MANY", "NONE")] == 0
    assert abs(counts[("MANY", "K")] / 200_000 - 1) < 0.05
