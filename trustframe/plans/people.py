"""Jobs about persons instead of rows: who is stored under several keys, and erasing those who ask for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions import crypto
from trustframe.functions.columns import col, resolve
from trustframe.operators.flags import join_groups
from trustframe.operators.graph import components
from trustframe.plans.access import policy_frame
from trustframe.plans.catalog import classified_frame
from trustframe.plans.release import release_frame
from trustframe.sources import sinks
from trustframe.sources.warehouse import read_catalog, read_grants, read_policy, read_table, read_tags

CUSTOMER, CUSTOMER_KEY = "DIM_CUSTOMER", "CUSTOMERKEY"
PLACEHOLDER_BIRTH = dt.date(1900, 1, 1)
DEFAULT_AS_OF = dt.date(2025, 2, 1)
LEAST_DIGITS = 7


def contact_values(email: Column, phone: Column, first: Column, last: Column) -> Column:
    """What can tell a person apart, as (kind, value, more); NULL where a value is unusable.

    An e-mail address holds exactly one @, a phone at least seven digits, a name both its parts.
    """
    address = F.lower(F.trim(email))
    digits = F.regexp_replace(phone, "[^0-9]", "")
    first, last = F.lower(F.trim(first)), F.lower(F.trim(last))
    nothing = F.lit("")
    return F.array_compact(F.array(
        F.when(F.regexp_count(address, F.lit("@")) == 1, F.struct(F.lit(1).alias("kind"), address.alias("value"), nothing.alias("more"))),
        F.when(F.length(digits) >= LEAST_DIGITS, F.struct(F.lit(2).alias("kind"), digits.alias("value"), nothing.alias("more"))),
        F.when((first != "") & (last != ""), F.struct(F.lit(3).alias("kind"), first.alias("value"), last.alias("more"))),
    ))


def shared_value_links(rows: DataFrame) -> DataFrame:
    """(a, b): links that connect all ids of ``rows`` (id, value) with an equal value.

    Each is linked to the smallest id with that value, so a value that very many share makes one link for each.
    """
    ids = rows.distinct()
    first = ids.groupBy("value").agg(F.min("id").alias("a"), F.max("id").alias("last")).filter("a < last").select("value", "a")
    return join_groups(ids, first, "value", "inner").filter("a < id").select("a", F.col("id").alias("b")).distinct()


def resolve_customers(spark: SparkSession, warehouse_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Find customer keys that probably belong to one person.

    Two keys are linked if rows of theirs have the same birth date and the same e-mail address, phone or name;
    links chain. Birth dates up to 1900-01-01 or after ``as_of`` stand for unknown ones and link
    nobody. Returns each key once, with the smallest key of its person and how many keys that person has.
    """
    df = read_table(spark, warehouse_dir, CUSTOMER)
    field = {c: col(resolve(df, c)) for c in (CUSTOMER_KEY, "BIRTHDATE", "EMAILADDRESS", "PHONE", "FIRSTNAME", "LASTNAME")}
    known = df.filter((field["BIRTHDATE"] > F.lit(PLACEHOLDER_BIRTH)) & (field["BIRTHDATE"] <= F.lit(as_of)))
    values = F.explode(contact_values(field["EMAILADDRESS"], field["PHONE"], field["FIRSTNAME"], field["LASTNAME"])).alias("contact")
    rows = known.select(field[CUSTOMER_KEY].alias("id"), field["BIRTHDATE"].alias("born"), values)
    links = shared_value_links(rows.select("id", F.struct("born", "contact").alias("value")))
    persons = components(sinks.written(links, "customer-links"))
    keys = df.select(field[CUSTOMER_KEY].alias("customerkey")).distinct()
    found = keys.join(persons, keys.customerkey == persons.id, "left").select("customerkey", F.coalesce("root", "customerkey").alias("person_key"))
    sizes = found.groupBy("person_key").agg(F.count("*").alias("linked_keys"))
    return found.join(sizes, "person_key").select("customerkey", "person_key", "linked_keys")


def personal_columns(catalog: DataFrame, tags: DataFrame, table: str) -> tuple[set[str], set[str]]:
    """Upper-case names of a table's columns that are keys, and of those that are labelled as not personal."""
    rows = classified_frame(catalog, tags).filter(F.upper(F.trim("table_name")) == table).collect()  # one row per column
    keys = {r.column_name.strip().upper() for r in rows if (r.key_type or "").strip().upper() in ("PK", "FK")}
    return keys, {r.column_name.strip().upper() for r in rows if r.pii == "No"}


def blank(df: DataFrame, people: DataFrame, key: str, staying: set[str]) -> DataFrame:
    """Set all columns but the ``staying`` ones to NULL in rows of ``df`` whose ``key`` is in ``people`` (one column)."""
    wanted = people.toDF("__person").filter("__person IS NOT NULL").distinct().withColumn("__erase", F.lit(True))
    rows = df.join(wanted, col(key) == F.col("__person"), "left")
    return rows.select(*[
        col(f.name) if f.name.upper() in staying else F.when(F.col("__erase").isNull(), col(f.name)).alias(f.name) for f in df.schema.fields
    ])


def erase_people(
    spark: SparkSession,
    warehouse_dir: str,
    people: DataFrame,
    vault_dir: str | None = None,
    output_dir: str | None = None,
    deterministic_key: bytes | None = None,
    randomized_key: bytes | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Erase the personal data of the customers whose keys ``people`` (one column) lists.

    Every column that is labelled personal or quasi-identifying, or has no label, becomes NULL in their rows;
    primary and foreign keys stay, so rows and joins do too. The same is done to the vault table below
    ``vault_dir`` and to every written release of customers below ``output_dir``, whatever its run date. A
    second run changes nothing.

    A release may disguise the customer key. The requested keys are then put into the same form, with the
    keys and salt of the release. If that form can't tell customers apart (a NULL, a mask or a
    randomized encryption), all rows of that release are blanked, as nothing else is certain to reach the
    right ones.

    Returns the customer table without the erased values; it is written below ``output_dir`` under ``erased``.
    """
    catalog, tags = read_catalog(spark, warehouse_dir), read_tags(spark, warehouse_dir)
    keys, harmless = personal_columns(catalog, tags, CUSTOMER)
    staying = keys | harmless
    people = sinks.written(people, "people-to-erase")
    df = read_table(spark, warehouse_dir, CUSTOMER)
    root = sinks.output_root(spark, output_dir)

    for path in sinks.folders(spark, f"{vault_dir.rstrip('/')}/PII_{CUSTOMER}") if vault_dir else []:
        sinks.rewrite(spark, path, lambda stored: blank(stored, people, resolve(stored, CUSTOMER_KEY), staying))

    releases = sinks.folders(spark, f"{root}/releases/user=*/table={CUSTOMER}")
    if releases:
        policy = policy_frame(catalog, tags, read_grants(spark, warehouse_dir), read_policy(spark, warehouse_dir))
        rules = {r.user_name: (r.method, r.argument, r.tag) for r in policy.filter((F.col("table_name") == CUSTOMER) & (F.col("column_name") == CUSTOMER_KEY)).collect()}
    for path in releases:
        method, argument, tag = rules.get(path.split("/user=")[1].split("/")[0], ("keep", "no", None))
        kind = (method or "").strip().lower(), (argument or "").strip().lower()
        if kind == ("keep", "yes"):
            released = people
        elif kind[0] == "replace" or kind == ("encrypt", crypto.DETERMINISTIC.lower()):
            own = people.toDF(CUSTOMER_KEY).select(F.col(CUSTOMER_KEY).cast(df.schema[resolve(df, CUSTOMER_KEY)].dataType))
            released = release_frame(own, {CUSTOMER_KEY: (method, argument, tag)}, crypto.release_keys(spark, deterministic_key, randomized_key), crypto.resolve_salt(spark, salt))
        else:
            released = None
        sinks.rewrite(spark, path, lambda stored, r=released: _blank_release(stored, r, staying), ("run_date",))

    erased = blank(df, people, resolve(df, CUSTOMER_KEY), staying)
    target = f"{root}/erased/{CUSTOMER}"
    sinks.write_table(erased, target)
    return spark.read.schema(df.schema).parquet(target)


def _blank_release(stored: DataFrame, people: DataFrame | None, staying: set[str]) -> DataFrame:
    staying = staying | {"RUN_DATE"}
    key = resolve(stored, CUSTOMER_KEY)
    if people is not None:
        return blank(stored, people, key, staying)
    return stored.select(*[col(f.name) if f.name.upper() in staying else F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema.fields])
