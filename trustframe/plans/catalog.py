"""Data dictionary, column classification, foreign-key graph and load order.

Everything here works on the small control tables (catalog, tags) and on table
schemas; the data itself is only read for its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.sources import sinks
from trustframe.sources.warehouse import WAREHOUSE_TABLES, read_catalog, read_tags, read_warehouse

CATALOG_FIELDS = [
    "table_name",
    "column_name",
    "data_type",
    "data_length",
    "key_type",
    "reference_table",
    "reference_column",
    "last_modified_date",
    "is_nullable",
    "column_default",
    "column_description",
]
LABEL_FIELDS = ["pii", "compliance_to_follow", "recommended_encryption", "tag"]

# Name rules for classifying columns from their names alone, checked in order (the first
# matching rule wins): (pattern on the upper-case column name, pii, regime, protection, tag).
NAME_RULES = [
    (r"EMAIL", "Yes", "GDPR", "Mask", "Email"),
    (r"PHONE|MOBILE|FAX", "Yes", "GDPR", "Suppress", "Phone"),
    (r"NATIONALID|SSN|PASSPORT|CARDNUMBER|CREDITCARD|IBAN", "Yes", "GDPR, CCPA", "Encrypt", "Card"),
    (r"MIDDLENAME", "Quasi", "GDPR", "Fake", "Person"),
    (r"FIRSTNAME|LASTNAME|FULLNAME|^NAME$|PERSONNAME", "Yes", "GDPR", "Fake", "Person"),
    (r"BIRTHDATE|DATEOFBIRTH|^DOB$", "Yes", "GDPR", "Generalise", "Date"),
    (r"HIREDATE", "Quasi", "GDPR", "Generalise", "Date"),
    (r"ADDRESSLINE|STREET|IPADDRESS", "Yes", "GDPR", "Encrypt", "Location"),
    (r"^CITY$|POSTALCODE|ZIPCODE", "Quasi", "GDPR", "Encrypt", "Location"),
    (r"INCOME|SALARY|BASERATE|WAGE", "Yes", "GDPR, CCPA", "Encrypt", "Sensitive"),
    (r"GENDER|MARITALSTATUS|CHILDREN|TRACKINGNUMBER", "Quasi", "GDPR", None, None),
]


def _norm(c):
    return F.upper(F.trim(c))


def catalog_rows(catalog: DataFrame) -> DataFrame:
    """The catalog with one row per (table, column), compared case-insensitively."""
    return catalog.dropDuplicates(["table_name", "column_name"])


def data_dictionary_frame(spark: SparkSession, catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns actually present in each table, joined with the catalog's declarations."""
    rows = [
        (name, f.name.upper(), f.dataType.simpleString(), i)
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    actual = spark.createDataFrame(rows, "table_name string, column_name string, spark_type string, ordinal int")
    cat = catalog_rows(catalog).select(
        _norm("table_name").alias("_t"), _norm("column_name").alias("_c"), *[F.col(c).alias(f"cat_{c}") for c in CATALOG_FIELDS[2:]]
    ).dropDuplicates(["_t", "_c"])
    j = actual.join(F.broadcast(cat), (actual.table_name == cat._t) & (actual.column_name == cat._c), "left")
    fields = []
    for c in CATALOG_FIELDS[2:]:
        v = F.col(f"cat_{c}")
        if c == "key_type":
            v = F.coalesce(v, F.lit("NONE"))
        fields.append(v.alias(c))
    return j.select(
        "table_name", "column_name", "spark_type", *fields, F.col("_t").isNotNull().alias("in_catalog"), "ordinal"
    ).orderBy("table_name", "ordinal").drop("ordinal")


def data_dictionary(spark: SparkSession, warehouse_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the dictionary from the tables' schemas and the catalog, and write it as one
    CSV with header (overwritten on rerun)."""
    catalog = read_catalog(spark, warehouse_dir)
    tables = read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES)
    dd = data_dictionary_frame(spark, catalog, tables)
    sinks.write_csv(dd, f"{sinks.output_root(spark, output_dir)}/data_dictionary", single_file=True)
    return dd


def name_rules_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(NAME_RULES)],
        "rule_order int, pattern string, pii string, compliance_to_follow string, recommended_encryption string, tag string",
    )


def classify_frame(spark: SparkSession, catalog: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Label every catalog column from its name: the first matching name rule, else pii No.

    ``rules`` (rule_order, pattern and the label fields) replaces the built-in name rules; a
    classifier of the caller's own gives its labels as one rule per column name. Patterns are
    matched against upper-case column names, and the first in rule order wins.
    """
    cat = catalog_rows(catalog).select("table_name", "column_name", _norm("column_name").alias("_c"))
    rules = name_rules_frame(spark) if rules is None else rules
    matched = cat.join(rules, F.expr("regexp_like(_c, pattern)"), "left")
    best = matched.groupBy("table_name", "column_name").agg(
        F.min_by(F.struct(*LABEL_FIELDS), F.col("rule_order")).alias("lab")
    )
    return best.select(
        "table_name",
        "column_name",
        F.concat_ws(".", _norm("table_name"), _norm("column_name")).alias("full_column_name"),
        F.coalesce(F.col("lab.pii"), F.lit("No")).alias("pii"),
        F.col("lab.compliance_to_follow").alias("compliance_to_follow"),
        F.col("lab.recommended_encryption").alias("recommended_encryption"),
        F.coalesce(F.col("lab.tag"), F.lit("None")).alias("tag"),
    )


def classify_columns(spark: SparkSession, warehouse_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Label each catalog column (personal or not, regime, protection, tag) from its name
    alone, and say whether the label agrees with the stored classifier tag."""
    catalog = read_catalog(spark, warehouse_dir)
    labels = classify_frame(spark, catalog, rules)
    tags = best_tags(read_tags(spark, warehouse_dir)).select(
        "full_name", F.col("pii").alias("stored_pii"), F.col("tag").alias("stored_tag")
    )
    j = labels.join(F.broadcast(tags), labels.full_column_name == tags.full_name, "left")
    return j.select(
        "table_name",
        "column_name",
        "full_column_name",
        "pii",
        "compliance_to_follow",
        "recommended_encryption",
        "tag",
        (F.col("stored_pii").isNotNull() & (F.col("stored_pii") == F.col("pii"))).alias("agrees_with_stored_pii"),
    )


def best_tags(tags: DataFrame) -> DataFrame:
    """One label per full column name: pii Yes over Quasi over No, then the smallest tag,
    then the smallest regime (NULL last)."""
    rank = F.when(F.col("pii") == "Yes", 0).when(F.col("pii") == "Quasi", 1).when(F.col("pii") == "No", 2).otherwise(3)
    order = F.struct(
        rank,
        F.col("tag").isNull(),
        F.col("tag"),
        F.col("compliance_to_follow").isNull(),
        F.col("compliance_to_follow"),
    )
    return tags.groupBy(_norm("full_column_name").alias("full_name")).agg(
        F.min_by(F.struct(*LABEL_FIELDS), order).alias("lab")
    ).select("full_name", *[F.col(f"lab.{c}").alias(c) for c in LABEL_FIELDS])


def classified_frame(catalog: DataFrame, tags: DataFrame) -> DataFrame:
    """Catalog rows with their labels; unlabelled columns keep NULL labels."""
    cat = catalog_rows(catalog)
    bt = best_tags(tags)
    key = F.concat_ws(".", _norm(cat.table_name), _norm(cat.column_name))
    j = cat.join(F.broadcast(bt), key == bt.full_name, "left")
    return j.select(*[cat[c] for c in CATALOG_FIELDS], *LABEL_FIELDS, F.col("full_name").isNotNull().alias("labelled"))


def classified_dictionary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every catalog row with its classifier labels, keeping unlabelled columns."""
    return classified_frame(read_catalog(spark, warehouse_dir), read_tags(spark, warehouse_dir))


def fk_edges_frame(catalog: DataFrame) -> DataFrame:
    fk = catalog.where((_norm("key_type") == "FK") & F.col("reference_table").isNotNull())
    return fk.groupBy(_norm("table_name").alias("child_table"), _norm("reference_table").alias("parent_table")).agg(
        F.array_sort(F.collect_set(_norm("column_name"))).alias("fk_columns")
    )


def foreign_key_edges(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Child-to-parent table edges from the catalog's declared foreign keys."""
    return fk_edges_frame(read_catalog(spark, warehouse_dir))


def load_levels(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """(table_name, load_level): 0 without parents, else 1 + the largest parent level;
    NULL for tables on or behind a cycle. Levels are refined until no level changes.

    Each round joins the edge list with the current levels. The level table has one
    row per catalog table, so it is rebuilt from its collected rows every round, which
    keeps the plan from growing with the number of rounds.
    """
    tables = catalog.select(_norm("table_name").alias("table_name")).distinct()
    names = sorted(r.table_name for r in tables.collect())
    edges = (
        fk_edges_frame(catalog)
        .where(F.col("child_table") != F.col("parent_table"))
        .join(tables.withColumnRenamed("table_name", "parent_table"), "parent_table", "left_semi")
        .select("child_table", "parent_table")
        .persist()
    )
    schema = "table_name string, load_level int"
    levels = {n: None for n in names}
    while True:
        cur = spark.createDataFrame(list(levels.items()), schema)
        parent_lv = edges.join(cur.withColumnRenamed("table_name", "parent_table"), "parent_table", "left")
        per_child = parent_lv.groupBy("child_table").agg(
            F.count(F.lit(1)).alias("parents"), F.count("load_level").alias("known"), F.max("load_level").alias("top")
        )
        nxt = cur.join(per_child.withColumnRenamed("child_table", "table_name"), "table_name", "left").select(
            "table_name",
            F.when(F.col("parents").isNull(), F.lit(0))
            .when(F.col("known") == F.col("parents"), F.col("top") + 1)
            .alias("load_level"),
        )
        new = {r.table_name: r.load_level for r in nxt.collect()}
        if new == levels:
            break
        levels = new
    edges.unpersist()
    return spark.createDataFrame(sorted(levels.items()), schema)


def vault_load_order(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load level of each catalog table: every parent precedes its children."""
    return load_levels(spark, read_catalog(spark, warehouse_dir))


__all__ = [
    "data_dictionary",
    "classify_columns",
    "classified_dictionary",
    "foreign_key_edges",
    "vault_load_order",
]
