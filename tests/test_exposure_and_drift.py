"""Master records, exposure of personal data, vault refresh and load drift over rows made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from trustframe.plans import drift, exposure, master, vault
from trustframe.plans.catalog import CATALOG_FIELDS
from trustframe.plans.release import disclosure

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
BORN = dt.date(1980, 5, 1)
# customerkey, birthdate, emailaddress, phone, firstname, lastname, addressline1, addressline2, geographykey, lastmodifieddate; all invented
CUSTOMERS = [
    (1, BORN, "ann@x.org", "555 123 4567", "Ann", "Lee", "1 Old Road", "flat 2", 10, OLD),
    (2, BORN, "two@@x.org", "555-123-4567", "NaN", "Lee", "", "flat 9", 11, NEW),
    (2, BORN, "two@@x.org", "555-123-4567", "NaN", "Lee", "", "flat 9", 11, NEW),
    (3, dt.date(1900, 1, 1), "see 10.0.0.1", "12", "Bo", "Ek", None, "b", None, None),
    (3, dt.date(1900, 1, 1), None, "12", "Bo", "Ek", "NaN", "", 12, None),
]
COLUMNS = (
    "customerkey long, birthdate date, emailaddress string, phone string, firstname string, lastname string, "
    "addressline1 string, addressline2 string, geographykey long, lastmodifieddate timestamp_ntz"
)
LABELS = {"BIRTHDATE": ("Yes", "Date"), "EMAILADDRESS": ("Yes", "Email"), "FIRSTNAME": ("Quasi", "Person"), "LASTNAME": ("Yes", "Person"), "LASTMODIFIEDDATE": ("No", None)}


@pytest.fixture()
def shop(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    names = [c.split()[0].upper() for c in COLUMNS.split(", ")]
    save("dim_customer", CUSTOMERS, COLUMNS)
    save("column_catalog", [("DIM_CUSTOMER", c, None, None, "PK" if c == "CUSTOMERKEY" else "NONE", *[None] * 6) for c in names if c != "PHONE"],
         ", ".join(f"{c} string" for c in CATALOG_FIELDS))
    save("column_tags", [(f"DIM_CUSTOMER.{c}", pii, None, None, tag) for c, (pii, tag) in LABELS.items()],
         "full_column_name string, pii string, compliance_to_follow string, recommended_encryption string, tag string")
    save("table_grants", [("DIM_CUSTOMER", "['ann', 'bob']")], "table_name string, user_access string")
    save("release_policy", [("ann", "table", "DIM_CUSTOMER", None, None), ("ann", "tag", "Email", "encrypt", "Deterministic"), ("ann", "tag", "Person", "keep", "yes"),
                            ("bob", "table", "DIM_CUSTOMER", None, None)], "user_name string, scope string, target string, method string, argument string")
    return str(tmp_path)


def test_master_records_take_the_latest_usable_values(spark, shop, tmp_path):
    """1 and 2 share a birth date and a phone; all dates of 3 are unknown."""
    found = {tuple(r) for r in master.master_customers(spark, shop, output_dir=f"{tmp_path}/out").collect()}
    assert found == {
        (1, 2, 3, BORN, "ann@x.org", "555-123-4567", "Ann", "Lee", "1 Old Road", "flat 2", 10, NEW),
        (3, 1, 2, None, None, "12", "Bo", "Ek", None, "b", None, None),
    }


def test_contact_data_is_found_by_value(spark, shop):
    found = {tuple(r[1:6]) + tuple(r.clear_to) for r in exposure.personal_data_scan(spark, shop).collect()}
    assert found == {("EMAILADDRESS", "email", 1, 4, "Yes"), ("EMAILADDRESS", "ip_address", 1, 4, "Yes"), ("PHONE", "phone", 3, 5, None)}


def test_subject_access_report(spark, shop):
    asked = spark.createDataFrame([(2,), (2,), (99,), (None,)], "k long")
    rows = exposure.subject_access_report(spark, shop, asked).collect()
    assert {(r.customerkey, r.last_modified) for r in rows} == {(2, NEW)}
    found = {r.column_name: (r.value, r.clear_to, r.disguised_to) for r in rows}
    assert len(rows) == len(found) and found == {
        "BIRTHDATE": ("1980-05-01", [], []), "EMAILADDRESS": ("two@@x.org", [], ["ann"]), "PHONE": ("555-123-4567", [], []), "FIRSTNAME": ("NaN", ["ann", "bob"], []),
        "LASTNAME": ("Lee", ["ann"], []), "ADDRESSLINE1": ("", [], []), "ADDRESSLINE2": ("flat 9", [], []), "GEOGRAPHYKEY": ("11", [], []),
    }


def test_what_a_rule_leaves_of_a_column():
    rules = [("keep", "yes", None), ("keep", "no", None), ("mask", "first:::1:::*", None), ("mask", "nonsense", None), ("replace", None, "Email"), ("encrypt", "Deterministic", None), (None, None, None)]
    assert [disclosure(*r) for r in rules] == ["clear", "suppressed", "disguised", "suppressed", "disguised", "disguised", "suppressed"]


def test_people_singled_out_by_columns(spark):
    r = random.Random(3)
    rows = [(r.randrange(60), r.choice(["x", "y", None]), r.choice(["x", "y", "z", None]), r.randrange(6)) for _ in range(150)]
    rows += rows[:40]
    sets = [[1, 2, 3], [1, 2], [2, 3], [3]]

    def alone(columns):
        holders = defaultdict(set)
        for row in rows:
            holders[tuple(row[c] for c in columns)].add(row[0])
        return len({p for people in holders.values() if len(people) == 1 for p in people})

    df = spark.createDataFrame(rows, "who int, a string, b string, c int")
    assert exposure.singled_out(df, "who", [[df.columns[c] for c in s] for s in sets]) == [alone(s) for s in sets]


def test_risk_without_each_clear_column(spark, shop):
    """FIRSTNAME is clear for both users, LASTNAME for one. Each name is one person's."""
    found = {(r.user_name, r.column_name): (r.people, r.singled_out, r.singled_out_without) for r in exposure.reidentification_risk(spark, shop, {"DIM_CUSTOMER": "CUSTOMERKEY"}).collect()}
    assert found == {("bob", "FIRSTNAME"): (3, 3, 0), ("ann", "FIRSTNAME"): (3, 3, 1), ("ann", "LASTNAME"): (3, 3, 3)}


def test_vault_follows_its_table(spark, shop, tmp_path):
    first, second, third, fourth = [(c[0], c[1], c[2], c[5]) for i, c in enumerate(CUSTOMERS) if i != 2]
    stored = [first, first, second, third, (9, BORN, "gone@x.org", "Gone")]
    spark.createDataFrame(stored, "CUSTOMERKEY long, BIRTHDATE date, EMAILADDRESS string, LASTNAME string").write.parquet(f"{tmp_path}/vault/PII_DIM_CUSTOMER")

    def refresh():
        return [tuple(r) for r in vault.refresh_vault(spark, shop, f"{tmp_path}/vault").collect()]

    assert refresh() == [("PII_DIM_CUSTOMER", 3, 2, 2)]
    now = spark.read.parquet(f"{tmp_path}/vault/PII_DIM_CUSTOMER").select("CUSTOMERKEY", "BIRTHDATE", "EMAILADDRESS", "LASTNAME")
    assert Counter(map(tuple, now.collect())) == Counter([first, second, second, third, fourth])
    assert refresh() == [("PII_DIM_CUSTOMER", 5, 0, 0)]
    assert [tuple(r) for r in vault.refresh_vault(spark, shop, f"{tmp_path}/empty").collect()] == [("PII_DIM_CUSTOMER", 0, 5, 0)]


@pytest.mark.parametrize("joined", ["true", "false"])
def test_drift_equals_comparing_all_values(spark, joined):
    """Months with a gap between them, NaN, NULL, both zeros, and a month without any price."""
    r = random.Random(5)
    months = [dt.datetime(2024, m, 3) for m in (1, 2, 5, 6)] + [None]
    rows = []
    for _ in range(400):
        month = r.choice(months)
        price = None if month == months[2] or r.random() < 0.2 else Decimal(r.randrange(5000)) / 100
        rows.append((month, r.choice([1, 2, 3, 2**60, 2**60 + 1, None]), r.choice([0.0, -0.0, 1.5, -2.5, math.inf, math.nan, None]), price, r.randrange(9), "x"))

    def expected(before, now, c):
        a, b = ([row[c] for row in rows if row[0] == m] for m in (before, now))
        nulls = b.count(None) / len(b), a.count(None) / len(a)
        a, b = ([v for v in side if v is not None] for side in (a, b))
        if not a or not b:
            return *nulls, None
        if c == 1:
            return *nulls, sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
        # NaN is above all numbers, so the shares of values up to it are both 1.
        points = {v for v in (*a, *b) if v == v}
        return *nulls, max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in points)

    df = spark.createDataFrame(rows, "at timestamp_ntz, k long, x double, price decimal(19,4), n int, t string").selectExpr("at", "k", "x", "price", "smallint(n) s", "n", "t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", joined)
    try:
        found = {(r.load_month, r.column_name): (r.null_share, r.previous_null_share, r.distance) for r in drift.drift(df, "AT").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    wanted = {(now.date().replace(day=1), name): expected(before, now, c) for before, now in zip(months, months[1:-1]) for c, name in enumerate(("K", "X", "PRICE", "S"), 1)}
    assert found.keys() == wanted.keys()
    for place, values in wanted.items():
        assert found[place] == pytest.approx(values, abs=1e-9), place


def test_drift_writes_each_count_once(spark, monkeypatch):
    """Not once more for the month that it is compared with."""
    rows, write = {}, drift.sinks.written

    def counted(df, name):
        out = write(df, name)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(drift.sinks, "written", counted)
    df = spark.range(600).selectExpr("CAST(add_months(date'2024-01-01', int(id % 3)) AS timestamp_ntz) AS at", "double(id) AS x")
    assert [r.distance for r in drift.drift(df, "at").orderBy("load_month").collect()] == pytest.approx([1 / 200] * 2)
    assert rows == {"load-values": 600, "loads": 3}


def test_drift_tells_decimals_apart_that_are_one_double(spark):
    """All of the later load is a ten-thousandth more."""
    large = Decimal("900000000000000.0001")
    rows = [(dt.datetime(2024, 1, 1), large)] * 2 + [(dt.datetime(2024, 2, 1), large + Decimal("0.0001"))] * 3
    assert float(rows[0][1]) == float(rows[-1][1])
    (found,) = drift.drift(spark.createDataFrame(rows, "at timestamp_ntz, price decimal(19,4)"), "at").collect()
    assert found.distance == 1
