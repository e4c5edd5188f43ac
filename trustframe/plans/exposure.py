"""Personal data as it is stored and released: where it lies, whom it singles out and who receives it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions.columns import col, resolve, text_columns
from trustframe.operators.column_metrics import count_where
from trustframe.plans.access import policy_frame
from trustframe.plans.catalog import classified_frame
from trustframe.plans.people import CUSTOMER, CUSTOMER_KEY, personal_columns
from trustframe.plans.release import disclosure, value_as_text
from trustframe.sources.warehouse import WAREHOUSE_TABLES, read_catalog, read_grants, read_policy, read_table, read_tags, read_warehouse

# Contact data as it may occur anywhere in a text.
CONTACT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "phone": r"(?<![0-9A-Za-z])[0-9]([ ()-]{0,2}[0-9]){9,14}(?![0-9A-Za-z])",
    "ip_address": r"(?<![0-9.])[0-9]{1,3}(\.[0-9]{1,3}){3}(?!\.?[0-9])",
}
PEOPLE = {"DIM_CUSTOMER": "CUSTOMERKEY", "DIM_EMPLOYEE": "EMPLOYEEKEY"}


def _policy(spark: SparkSession, warehouse_dir: str) -> list:
    """The deciding rule of every user, allowed table and column: control data."""
    catalog, tags = read_catalog(spark, warehouse_dir), read_tags(spark, warehouse_dir)
    return policy_frame(catalog, tags, read_grants(spark, warehouse_dir), read_policy(spark, warehouse_dir)).collect()


def _receivers(policy: list, how: str) -> dict[tuple[str, str], list[str]]:
    """Sorted names of the users who get each (table, column) in the way ``how``, see ``disclosure``."""
    found: dict[tuple[str, str], set[str]] = {}
    for r in policy:
        if disclosure(r.method, r.argument, r.tag) == how:
            found.setdefault((r.table_name, r.column_name), set()).add(r.user_name)
    return {column: sorted(users) for column, users in found.items()}


def personal_data_scan(spark: SparkSession, warehouse_dir: str, patterns: dict[str, str] = CONTACT_PATTERNS) -> DataFrame:
    """Find contact data in the values of all text columns, whatever the columns are called.

    One row per column and kind of data found in it: in how many rows, the column's label, and who gets it in clear.
    Each table is read once.
    """
    clear = _receivers(_policy(spark, warehouse_dir), "clear")
    labels = classified_frame(read_catalog(spark, warehouse_dir), read_tags(spark, warehouse_dir)).collect()  # one row per column
    labels = {(r.table_name.strip().upper(), r.column_name.strip().upper()): r.pii for r in labels}
    rows = []
    for table, df in read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES).items():
        columns = text_columns(df)
        if not columns:
            continue
        searched = [(c, kind) for c in columns for kind in patterns]
        counts = df.agg(*[F.count(col(c)) for c in columns], *[count_where(col(c).rlike(patterns[kind])) for c, kind in searched]).first()
        filled = dict(zip(columns, counts, strict=False))
        for (c, kind), n in zip(searched, counts[len(columns):], strict=True):
            if n:
                place = table, c.upper()
                rows.append((*place, kind, n, filled[c], labels.get(place), clear.get(place, [])))
    return spark.createDataFrame(rows, "table_name string, column_name string, kind string, found_rows long, filled_rows long, pii string, clear_to array<string>")


def singled_out(df: DataFrame, person: str, sets: list[list[str]]) -> list[int]:
    """For each of the column ``sets``, how many values of ``person`` have a combination in ``df`` that no other has.

    All sets share one pass and one shuffle of hashed combinations, in which repeated rows and large groups are merged first.
    """
    def combination(columns: list[str]):
        values = [x for c in columns for x in (col(c), col(c).isNull())]  # a hash skips NULLs
        return F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")

    parts = F.array(*[F.struct(F.lit(i).alias("number"), *combination(columns)) for i, columns in enumerate(sets)])
    groups = df.select(col(person).alias("person"), F.inline(parts)).groupBy("number", "a", "b")
    alone = groups.agg(F.min("person").alias("person"), F.max("person").alias("other")).filter("person = other")
    found = dict(alone.groupBy("number").agg(F.count_distinct("person")).collect())
    return [found.get(i, 0) for i in range(len(sets))]


def reidentification_risk(spark: SparkSession, warehouse_dir: str, people: dict[str, str] = PEOPLE) -> DataFrame:
    """How many people each release singles out by its clear columns, and how many without one of them.

    ``people`` names the tables to examine and the column that tells people apart in each. Columns count if they are labelled
    personal or quasi-identifying and the user gets them in clear. Users with the same columns share the work.
    """
    policy, rows = _policy(spark, warehouse_dir), []
    for table, person in people.items():
        df = read_table(spark, warehouse_dir, table)
        clear: dict[str, set[str]] = {}
        for r in policy:
            own = resolve(df, r.column_name)
            if r.table_name == table and r.column_name != person and own and r.pii in ("Yes", "Quasi") and disclosure(r.method, r.argument, r.tag) == "clear":
                clear.setdefault(r.user_name, set()).add(own)
        wanted = {frozenset(s) for columns in clear.values() for s in (columns, *(columns - {c} for c in columns)) if s}
        if not wanted:
            continue
        sets = sorted(map(sorted, wanted))
        alone = dict(zip(map(frozenset, sets), singled_out(df, resolve(df, person), sets), strict=True))
        n = df.select(F.count_distinct(col(resolve(df, person)))).first()[0]
        rows += [(user, table, c.upper(), n, alone[frozenset(s)], alone.get(frozenset(s - {c}), 0)) for user, s in clear.items() for c in sorted(s)]
    return spark.createDataFrame(rows, "user_name string, table_name string, column_name string, people long, singled_out long, singled_out_without long")


def subject_access_report(spark: SparkSession, warehouse_dir: str, people: DataFrame) -> DataFrame:
    """Everything personal that the customer table holds about the keys in ``people`` (one column), and who receives it.

    Personal are the columns that ``erase_people`` would empty. One row per key, column and different value, with the
    time of its latest change and the users who get the column in clear or disguised. Other keys of the same person are not searched.
    """
    df, policy = read_table(spark, warehouse_dir, CUSTOMER), _policy(spark, warehouse_dir)
    clear, disguised = _receivers(policy, "clear"), _receivers(policy, "disguised")
    keys, harmless = personal_columns(read_catalog(spark, warehouse_dir), read_tags(spark, warehouse_dir), CUSTOMER)
    fields = [f for f in df.schema.fields if f.name.upper() not in keys | harmless]
    key, modified = resolve(df, CUSTOMER_KEY), resolve(df, "LASTMODIFIEDDATE")
    wanted = people.toDF("__person").filter("__person IS NOT NULL").distinct()
    rows = df.join(wanted, col(key) == F.col("__person"), "left_semi")
    names = "customerkey long, column_name string, value string, last_modified timestamp_ntz, clear_to array<string>, disguised_to array<string>"
    if not fields:
        return spark.createDataFrame([], names)
    values = F.array(*[F.struct(F.lit(f.name.upper()).alias("column_name"), value_as_text(col(f.name), f.dataType).alias("value")) for f in fields])
    values = rows.select(col(key).alias("customerkey"), col(modified).alias("__modified"), F.inline(values)).filter("value IS NOT NULL")
    found = values.groupBy("customerkey", "column_name", "value").agg(F.max("__modified").alias("last_modified"))
    users = [(f.name.upper(), clear.get((CUSTOMER, f.name.upper()), []), disguised.get((CUSTOMER, f.name.upper()), [])) for f in fields]
    users = spark.createDataFrame(users, "column_name string, clear_to array<string>, disguised_to array<string>")
    return found.join(F.broadcast(users), "column_name").select("customerkey", "column_name", "value", "last_modified", "clear_to", "disguised_to")
