import datetime as dt

from pyspark.sql import functions as F

from trustframe.functions import crypto
from trustframe.functions.fakes import fake_email, fake_name, fake_phone
from trustframe.functions.masks import apply_mask
from trustframe.functions.predicates import allowed_value, non_negative, pattern_consistent
from trustframe.functions.scores import freshness_score, weighted_score


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_masks_keep_length_and_match_examples(spark):
    df = one_col(spark, ["1234567890", "ann@ex.org", "a@b@c", "plain", "", None, "añb@é"])
    rows = df.select(
        "v",
        apply_mask(F.col("v"), "last:::4:::#").alias("keep4"),
        apply_mask(F.col("v"), "first:::4:::*").alias("hide4"),
        apply_mask(F.col("v"), "first:::@:::*").alias("before"),
        apply_mask(F.col("v"), "last:::@:::x").alias("after"),
    ).collect()
    got = {r.v: r for r in rows}
    assert got["1234567890"].keep4 == "1234######"
    assert got["1234567890"].hide4 == "****567890"
    assert got["ann@ex.org"].before == "***@ex.org"
    assert got["ann@ex.org"].after == "ann@xxxxxx"
    assert got["a@b@c"].before == "*@b@c"
    assert got["a@b@c"].after == "a@x@c"
    assert got["plain"].before == "*****"
    assert got["plain"].after == "xxxxx"
    assert got["añb@é"].before == "***@é"
    for r in rows:
        if r.v is None:
            assert r.keep4 is None and r.hide4 is None and r.before is None and r.after is None
        else:
            for m in (r.keep4, r.hide4, r.before, r.after):
                assert len(m) == len(r.v)


def test_deterministic_encryption_known_vector_and_round_trip(spark):
    key = bytes(range(16))
    df = one_col(spark, ["hello", "", None, "hello"])
    rows = df.select(
        "v", crypto.encrypt_deterministic(F.col("v"), key).alias("e")
    ).select("v", "e", crypto.decrypt_deterministic(F.col("e"), key).alias("back")).collect()
    assert rows[0].e == "5d8749e2af7531b2bf6661e9e5daf012"
    assert rows[0].e == rows[3].e
    assert len(rows[1].e) == 32  # '' is one full padding block
    assert rows[2].e is None
    assert [r.back for r in rows] == ["hello", "", None, "hello"]


def test_randomized_encryption_round_trip_and_tamper(spark):
    key, other = bytes(range(16, 32)), bytes(range(32, 48))
    df = one_col(spark, ["12 Main St", "12 Main St", None])
    enc = df.select("v", crypto.encrypt_randomized(F.col("v"), key).alias("e")).collect()
    assert enc[0].e != enc[1].e
    assert enc[2].e is None
    back = spark.createDataFrame([(r.v, r.e) for r in enc], "v string, e string").select(
        "v",
        crypto.decrypt_randomized(F.col("e"), key).alias("ok"),
        crypto.decrypt_randomized(F.col("e"), other).alias("wrong"),
        crypto.decrypt_randomized(F.concat(F.lit("00"), F.substring("e", 3, 10000)), key).alias("tampered"),
    ).collect()
    for r in back:
        assert r.ok == r.v
        assert r.wrong is None
        assert r.tampered is None


def test_fakes_are_repeatable_shaped_and_never_the_input(spark):
    # made-up names, addresses and phones for the test
    df = one_col(spark, ["Ann", "Ann", " Bo Lee ", "Abel", "a@x.org", "555-0100", None])
    rows = df.select(
        "v",
        fake_name(F.col("v"), "s").alias("n"),
        fake_email(F.col("v"), "s").alias("e"),
        fake_phone(F.col("v"), "s").alias("p"),
    ).collect()
    assert rows[0].n == rows[1].n and rows[0].e == rows[1].e
    assert len(rows[0].n.split()) == 1 and rows[0].n[0].isupper()
    assert len(rows[2].n.split()) == 2
    assert rows[3].n != "Abel"
    import re

    for r in rows[:-1]:
        assert re.fullmatch(r"[a-z0-9._]+@[a-z0-9.-]+\.(example|test|invalid)", r.e)
        assert re.fullmatch(r"\+[0-9]{2} \([0-9]{3}\) [0-9]{3}-[0-9]{4}", r.p)
        assert r.n != r.v and r.e != r.v and r.p != r.v
    assert rows[-1].n is None and rows[-1].e is None and rows[-1].p is None


def test_freshness_law_and_weighted_score(spark):
    df = spark.createDataFrame([(0,), (100,), (370,), (371,), (None,)], "d int")
    got = [r.s for r in df.select(freshness_score(F.col("d")).alias("s")).collect()]
    assert abs(got[0] - 100) < 1e-9 and abs(got[1] - 73) < 1e-9 and abs(got[2] - 0.1) < 1e-9
    assert got[3] == 0.0 and got[4] is None
    scores = spark.createDataFrame([(90.0, 100.0, None, 50.0), (None, None, None, None)], "a double, b double, c double, d double")
    w = scores.select(
        weighted_score(
            {
                "completeness_score": F.col("a"),
                "uniqueness_score": F.col("b"),
                "ref_integrity_score": F.col("c"),
                "freshness_score": F.col("d"),
            }
        ).alias("w")
    ).collect()
    assert abs(w[0].w - 87.5) < 1e-9 and w[1].w is None


def test_row_predicates_null_policy(spark):
    df = one_col(spark, ["a", None, "b"])
    r = df.select(
        allowed_value(F.col("v"), ["a", None]).alias("allowed"),
        pattern_consistent(F.col("v"), "x*").alias("empty_match"),
        pattern_consistent(F.col("v"), "a").alias("match"),
    ).collect()
    assert [x.allowed for x in r] == [True, True, False]
    assert [x.empty_match for x in r] == [False, False, False]
    assert [x.match for x in r] == [True, False, False]
    nums = spark.createDataFrame([(-1.0,), (None,), (float("nan"),), (0.0,)], "x double")
    assert [x.f for x in nums.select(non_negative(F.col("x")).alias("f")).collect()] == [False, True, True, True]


