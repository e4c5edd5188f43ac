"""Jobs on customers, releases and checks over a small shop made up for the tests."""

import datetime as dt
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from trustframe.functions import crypto
from trustframe.operators import flags, integrity
from trustframe.operators.table_metrics import row_profile
from trustframe.plans import anonymity, conformance, label_impact, people, profile, release, rotation, scorecard, vault
from trustframe.sources import sinks
from trustframe.streaming import jobs

OLD, NEW = bytes(range(16)), bytes(range(40, 56))  # made up for the test
BORN = dt.date(1980, 5, 1)
# customerkey, birthdate, emailaddress, phone, firstname, lastname, gender; all invented
CUSTOMERS = [
    (1, BORN, "Ann@x.org ", "555 12 34", "Ann", "Lee", "F"),
    (2, BORN, "ann@x.org", None, "Anne", "Lee", "F"),
    (2, BORN, "a@other.org", "n/a", " anne", "LEE ", "F"),
    (3, BORN, None, None, "Anne", "Lee", "F"),
    (4, dt.date(1990, 1, 1), "ann@x.org", "5551234", "Ann", "Lee", "M"),
    (5, dt.date(1900, 1, 1), "b@x.org", "5550000", "Bo", "Ek", "M"),
    (6, dt.date(1900, 1, 1), "b@x.org", "5550000", "Bo", "Ek", None),
    (7, BORN, "two@@x.org", "12-34", "", "Lee", "M"),
    (8, BORN, "two@@x.org", "12-34", "", "Lee", "M"),
]
COLUMNS = "customerkey long, birthdate date, emailaddress string, phone string, firstname string, lastname string, gender string"
CATALOG = [  # column, type, length, key, nullable, pii, tag
    ("CUSTOMERKEY", "BIGINT", "19", "PK", "NO", "No", "None"), ("BIRTHDATE", "DATE", None, "NONE", "YES", "Yes", "Date"),
    ("EMAILADDRESS", "NVARCHAR", "9", "UK", "NO", "Yes", "Email"), ("PHONE", "NVARCHAR", "-1", "NONE", "YES", None, None),
    ("FIRSTNAME", "INT", None, "NONE", "YES", "Yes", "Person"), ("LASTNAME", "NVARCHAR", "50", "NONE", "YES", "No", "None"),
    ("GENDER", "NCHAR", "1", "NONE", "NO", "Quasi", "None"), ("GONE", "NVARCHAR", "5", "NONE", "NO", "No", "None"),
]
POLICY = [
    ("ann", "table", "DIM_CUSTOMER", None, None), ("ann", "tag", "Email", "encrypt", "Deterministic"), ("ann", "tag", "Person", "mask", "first:::1:::*"),
    ("eve", "table", "DIM_CUSTOMER", None, None), ("bob", "table", "DIM_CUSTOMER", None, None), ("bob", "override", "CUSTOMERKEY", "encrypt", "Deterministic"),
]


@pytest.fixture()
def shop(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    save("dim_customer", CUSTOMERS, COLUMNS)
    save("column_catalog", [("DIM_CUSTOMER", c, t, n, k, None, None, "01/01/2025", null, None, None) for c, t, n, k, null, _, _ in CATALOG],
         "table_name string, column_name string, data_type string, data_length string, key_type string, reference_table string, "
         "reference_column string, last_modified_date string, is_nullable string, column_default string, column_description string")
    save("column_tags", [(f"DIM_CUSTOMER.{c}", pii, None, None, tag) for c, *_, pii, tag in CATALOG if pii],
         "full_column_name string, pii string, compliance_to_follow string, recommended_encryption string, tag string")
    save("table_grants", [("DIM_CUSTOMER", "['ann', 'bob']")], "table_name string, user_access string")
    save("release_policy", POLICY, "user_name string, scope string, target string, method string, argument string")
    return str(tmp_path)


def test_keys_of_one_person_are_linked(spark, shop):
    """1 and 2 share an address, 2 and 3 a name; 4 was born on another day; 5 and 6 on an unknown one; 7 and 8 have no usable value."""
    found = {r.customerkey: (r.person_key, r.linked_keys) for r in people.resolve_customers(spark, shop).collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 1)}


def test_long_chains_of_links_end_in_one_person(spark):
    rows = [(i, f"v{i}") for i in range(300)] + [(i + 1, f"v{i}") for i in range(300)]
    links = people.shared_value_links(spark.createDataFrame(rows, "id long, value string"))
    found = people.components(sinks.written(links, "links")).collect()
    assert {(r.id, r.root) for r in found} == {(i, 0) for i in range(301)}


@pytest.mark.parametrize("k", [1, 2, 3, 4, 7])
def test_small_groups_are_suppressed(spark, k):
    rows = [(p, a, b, p) for p, a, b in [(1, "x", 1), (1, "x", 1), (2, "x", 1), (3, "x", 1), (4, "y", 1), (4, "y", 1), (5, None, None), (6, None, 2), (7, "x", 2)]]
    found = anonymity.suppress_small_groups(spark.createDataFrame(rows, "who int, a string, b int, other int"), ["a", "b"], "who", k).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.a, r.b].add(r.who)
        assert r.other == r.who
    assert all(len(g) >= k for g in groups.values())
    assert len(found) == {1: 9, 2: 9, 3: 9, 4: 9, 7: 9}[k] and len(groups.get(("x", 1), ())) == (3 if k <= 3 else 0)


def test_too_few_people_without_values_are_withheld(spark):
    rows = spark.createDataFrame([(i, "x") for i in range(5)] + [(9, "y"), (9, None)], "who int, a string")
    assert {r.who for r in anonymity.suppress_small_groups(rows, ["a"], "who", 3).collect()} == set(range(5))
    assert anonymity.suppress_small_groups(rows, [], "who", 3).count() == 7


def test_release_treats_each_column_by_its_rule(spark, shop, tmp_path):
    rows = release.governed_release(spark, shop, "ann", output_dir=f"{tmp_path}/out").orderBy("customerkey", "emailaddress").collect()
    assert len(rows) == 9 and release.governed_release(spark, shop, "eve").count() == 0
    first = rows[0]
    assert (first.customerkey, first.birthdate, first.phone, first.firstname, first.lastname, first.gender) == (1, None, None, "*nn", "Lee", "F")
    assert spark.range(1).select(crypto.decrypt_deterministic(F.lit(first.emailaddress), OLD)).first()[0] == "Ann@x.org "
    audit = spark.read.parquet(f"{tmp_path}/out/encryption_audit").collect()
    assert [(r.column_name, r.encryption_type) for r in audit] == [("EMAILADDRESS", "Deterministic")]


def test_k_anonymous_release(spark, shop, tmp_path):
    """Gender is the only quasi-identifier in clear: 3 women, 4 men, one person unknown."""
    rows = anonymity.k_anonymous_release(spark, shop, "ann", k=4, output_dir=f"{tmp_path}/out").collect()
    assert sorted((r.customerkey, r.gender) for r in rows if r.gender) == [(4, "M"), (5, "M"), (7, "M"), (8, "M")]
    assert sorted(r.customerkey for r in rows if not r.gender) == [1, 2, 2, 3, 6]


def test_people_are_erased_everywhere(spark, shop, tmp_path):
    out, keep = f"{tmp_path}/out", f"{tmp_path}/vault"
    vault.pii_vault(spark, shop, keep)
    for day in (1, 2):
        release.release_all_users(spark, shop, run_ts=dt.datetime(2025, 2, day), output_dir=out)
    asked = spark.createDataFrame([(2,), (2,), (77,), (None,)], "k long")
    for _ in range(2):  # a second run changes nothing
        rows = people.erase_people(spark, shop, asked, keep, out).collect()
        plain = {(r.customerkey, r.birthdate, r.emailaddress, r.phone, r.firstname, r.lastname, r.gender) for r in rows}
        assert plain == {c for c in CUSTOMERS if c[0] != 2} | {(2, None, None, None, None, "Lee", None), (2, None, None, None, None, "LEE ", None)}
        assert len(rows) == 9
        stored = spark.read.parquet(f"{keep}/PII_DIM_CUSTOMER")
        assert stored.count() == 9 and {r.CUSTOMERKEY for r in stored.filter("EMAILADDRESS is null").collect()} == {2, 3}
        ann = spark.read.parquet(release.release_path(out, "ann", "DIM_CUSTOMER"))
        assert ann.groupBy("run_date").count().count() == 2 and ann.count() == 18
        assert {r.customerkey for r in ann.filter("gender is null").collect()} == {2, 6}
        bob = spark.read.parquet(release.release_path(out, "bob", "DIM_CUSTOMER"))  # his keys are encrypted
        assert bob.filter("gender is null").count() == 6 and bob.filter("customerkey is null").count() == 0
    assert not sinks.folders(spark, f"{out}/releases/user=*/rewriting*")


def test_keys_of_releases_are_rotated(spark, shop, tmp_path):
    out = f"{tmp_path}/out"
    release.release_all_users(spark, shop, output_dir=out)
    for _ in range(2):  # can be repeated
        found = rotation.rotate_release_keys(spark, shop, OLD, NEW, "k2", out).collect()
    old = {(r.user_name, r.column_name, r.old_value): r for r in found}
    assert len(old) == len(found) == 5 + 8 and sum(r.rows_rotated for r in found if r.user_name == "ann") == 8
    text = spark.createDataFrame(found).select("column_name", crypto.decrypt_deterministic(F.col("new_value"), NEW).alias("t"), "rows_rotated")
    assert {(r.t, r.rows_rotated) for r in text.collect() if r.column_name == "CUSTOMERKEY"} == {(str(i), 2 if i == 2 else 1) for i in range(1, 9)}
    was, now = (spark.read.parquet(release.release_path(root, "ann", "DIM_CUSTOMER")) for root in (out, f"{out}/rotated/k2"))
    assert was.drop("emailaddress").exceptAll(now.drop("emailaddress")).isEmpty() and now.count() == 9
    assert "k2" in {r.key_id for r in spark.read.parquet(f"{out}/encryption_audit").collect()}
    with pytest.raises(Exception, match="AES"):
        rotation.rotate_release_keys(spark, shop, bytes(range(3, 19)), NEW, "k3", out)


def test_encryption_needs_a_key(spark, shop):
    assert crypto.resolve_key(spark, crypto.DETERMINISTIC) == OLD
    spark.conf.unset(crypto.KEY_CONF[crypto.DETERMINISTIC])
    try:
        with pytest.raises(ValueError, match="no key"):
            release.governed_release(spark, shop, "ann")
    finally:
        spark.conf.set(crypto.KEY_CONF[crypto.DETERMINISTIC], OLD.hex())


def test_declarations_that_the_data_break(spark, shop):
    found = {(r.declaration, *r.column_names): r.violating_rows for r in conformance.catalog_conformance(spark, shop).collect()}
    types = {("type", c): 9 * (c in ("FIRSTNAME", "GONE")) for c, *_ in CATALOG}
    assert found == types | {
        ("not_null", "CUSTOMERKEY"): 0, ("not_null", "EMAILADDRESS"): 1, ("not_null", "GENDER"): 1, ("length", "EMAILADDRESS"): 4,
        ("length", "LASTNAME"): 0, ("length", "GENDER"): 0, ("primary_key", "CUSTOMERKEY"): 2, ("unique_key", "EMAILADDRESS"): 6,
    }


def test_new_labels_expose_protect_or_alter(spark, shop):
    rules = spark.createDataFrame([(0, "LASTNAME", "Yes", None, None, "Person"), (1, "GENDER|FIRST", "Yes", None, None, "Sensitive")],
                                  "rule_order int, pattern string, pii string, compliance_to_follow string, recommended_encryption string, tag string")
    found = {r.column_name: (r.change, r.values_affected) for r in label_impact.label_change_impact(spark, shop, rules).collect() if r.user_name == "ann"}
    assert found == {"BIRTHDATE": ("exposed", 9), "EMAILADDRESS": ("exposed", 8), "PHONE": ("exposed", 7), "FIRSTNAME": ("altered", 9),
                     "LASTNAME": ("protected", 9), "GENDER": ("protected", 8)}


class SuiteRow(SimpleNamespace):
    """A suite row that, like a row of a table, tells which fields it has."""

    def __contains__(self, name):
        return name in vars(self)


def test_scorecard_profile_and_vault_of_the_shop(spark, shop, tmp_path):
    card, = scorecard.warehouse_scorecard(spark, shop).collect()
    assert (card.total_rows, card.total_columns, card.null_values, card.duplicate_rows, card.ref_integrity_score) == (9, 7, 4, 0, None)
    assert card.completeness_score == pytest.approx(100 * 59 / 63) and card.freshness_score == pytest.approx(100 * (1 - 0.0027 * 31))
    rows = {r.column_name: r for r in profile.warehouse_profile(spark, shop).collect()}
    assert (rows["GENDER"].row_count, rows["GENDER"].count_of_nulls, rows["GENDER"].distinct_count, rows["GENDER"].min_value) == (9, 1, 3, "F")
    status, = vault.pii_vault(spark, shop, f"{tmp_path}/vault").collect()
    assert (status.vault_columns, status.rows_copied, status.status) == (["CUSTOMERKEY", "BIRTHDATE", "EMAILADDRESS", "FIRSTNAME"], 9, "written")


def test_whole_rows_are_told_apart(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(None, "a", 0.0, t), (None, "a", -0.0, t), ("a", None, 0.0, t), ("", "a", 0.0, t), ("a", None, 0.0, t + dt.timedelta(microseconds=1))]
    found = row_profile(spark.createDataFrame(rows, "x string, y string, z double, t timestamp_ntz"), "T").first()
    assert (found.total_rows, found.distinct_rows, found.null_cells) == (5, 4, 4)


def test_streams_keep_rows_that_differ_by_a_microsecond(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    rows = [("o", 1, 1, t), ("o", 1, 1, t), ("o", 1, 1, t + dt.timedelta(microseconds=1))]
    spark.createDataFrame(rows, "salesordernumber string, salesorderlinenumber int, revisionnumber int, loaded_at timestamp_ntz").write.parquet(f"{tmp_path}/fact_reseller_sales.parquet")
    assert jobs.streaming_exact_dedup(spark, str(tmp_path)).count() == 2
    line, = jobs.streaming_duplicate_lines(spark, str(tmp_path)).collect()
    assert (line.deliveries, line.exact_copies) == (3, 1)


def test_keys_of_different_types_match_by_value(spark):
    child = spark.createDataFrame([("5.00",), ("5.50",), ("7",), (None,)], "k string").select(F.col("k").cast("decimal(9,2)").alias("k"))
    parent = spark.createDataFrame([(5,), (100,)], "p long")
    fk = integrity.ForeignKey(0, "C", "K", "P", "P")
    found = integrity.key_match_counts({"C": child, "P": parent}, [fk]).collect()
    assert {r.key: r.matched for r in found} == {"5": True, "5.5": False, "7": False}


def test_a_hot_key_is_spread_over_tasks(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
        for df in (flags.with_group_size(rows, ["k"]), flags.flag_repeated(rows, ["k"], "repeated")):
            assert len(df.collect()) == 60_000
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
