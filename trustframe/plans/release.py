"""Governed releases: per-user copies of tables with personal columns treated.

A release is one ``select`` over the source table: every column gets the expression of
its policy rule (keep, suppress, mask, fake, encrypt), all built-in functions, so the
release is a single scan with no shuffle and no Python in the data path. Only the
policy rows (one per column) are brought to the driver to build the expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustframe.functions import crypto
from trustframe.functions.columns import col, resolve
from trustframe.functions.fakes import fake_email, fake_for_tag, fake_name, fake_phone
from trustframe.functions.masks import apply_mask
from trustframe.plans.access import access_frame, audit_frame, policy_frame
from trustframe.plans.profile import PROFILE_COLUMNS, profile_table
from trustframe.plans.scorecard import scorecards
from trustframe.sources import sinks
from trustframe.sources.warehouse import (
    WAREHOUSE_TABLES,
    read_catalog,
    read_grants,
    read_policy,
    read_table,
    read_tags,
    read_warehouse,
)

DEFAULT_RUN = dt.datetime(2025, 2, 1, 0, 0, 0)


def value_as_text(c: Column, dtype: T.DataType) -> Column:
    """A value's text for masking, faking and encrypting: dates ``yyyy-MM-dd``, decimals
    with their scale, timestamps ``yyyy-MM-dd HH:mm:ss``."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def rule_expression(c: Column, dtype: T.DataType, method, argument, tag, keys: dict, salt: str) -> Column:
    """The released value of one column under one rule. NULL always stays NULL."""
    m = (method or "").strip().lower()
    a = (argument or "").strip()
    suppressed = F.lit(None).cast(dtype)
    if m == "keep":
        return c if a.lower() == "yes" else suppressed
    text = value_as_text(c, dtype)
    if m == "mask":
        try:
            return apply_mask(text, argument)
        except ValueError:
            return suppressed
    if m == "replace":
        fake = fake_for_tag(text, tag, salt)
        return fake if fake is not None else suppressed
    if m == "encrypt":
        return crypto.encrypt(text, a, crypto.KEY_COLUMNS)
    return suppressed


def disclosure(method, argument, tag) -> str:
    """What a rule leaves of a column: ``clear``, ``disguised`` (masked, replaced or encrypted) or ``suppressed``."""
    kind = (method or "").strip().lower()
    if kind == "keep":
        return "clear" if (argument or "").strip().lower() == "yes" else "suppressed"
    if kind == "mask":
        try:
            apply_mask(F.lit(""), argument)
        except ValueError:
            return "suppressed"
        return "disguised"
    if kind == "replace":
        return "suppressed" if fake_for_tag(F.lit(""), tag, "") is None else "disguised"
    return "disguised" if kind == "encrypt" else "suppressed"


def release_frame(df: DataFrame, rules: dict[str, tuple], keys: dict, salt: str) -> DataFrame:
    """Apply per-column rules (upper-case column name to (method, argument, tag)).

    A column with no rule (absent from the catalog) is suppressed: only columns the
    catalog describes can be released.
    """
    out = []
    for f in df.schema.fields:
        method, argument, tag = rules.get(f.name.upper(), ("keep", "no", None))
        out.append(rule_expression(col(f.name), f.dataType, method, argument, tag, keys, salt).alias(f.name))
    return crypto.with_keys(df, keys).select(*out)


def _key_ids(spark) -> dict:
    return {k: crypto.resolve_key_id(spark, k) for k in (crypto.DETERMINISTIC, crypto.RANDOMIZED)}


def _control(spark, warehouse_dir):
    return (
        read_catalog(spark, warehouse_dir),
        read_tags(spark, warehouse_dir),
        read_grants(spark, warehouse_dir),
        read_policy(spark, warehouse_dir),
    )


def _rules_for(policy_rows) -> dict[str, tuple]:
    return {r.column_name: (r.method, r.argument, r.tag) for r in policy_rows}


def governed_release(
    spark: SparkSession,
    warehouse_dir: str,
    user: str = "analyst_eu",
    table: str = "DIM_CUSTOMER",
    deterministic_key: bytes | None = None,
    randomized_key: bytes | None = None,
    salt: str | None = None,
    run_ts: dt.datetime = DEFAULT_RUN,
    output_dir: str | None = None,
    prepare: Callable[[DataFrame, list], DataFrame] | None = None,
) -> DataFrame:
    """Release one table to one user.

    Access is checked first; a denied request releases nothing (an empty result). It does not
    read the table: its columns are those of the catalog, as text. An allowed release is written under user, table and run date, its encrypted columns
    are appended to the encryption audit (key identifiers only), and its column profile
    and scorecard are written with minima and maxima of treated columns blanked.
    ``prepare`` may change the table's rows before its columns are treated; it gets the table and the policy
    of its columns. Returns the written release.
    """
    name = table.strip().upper()
    catalog, tags, grants, policy = _control(spark, warehouse_dir)
    decision = access_frame(grants, policy).where((F.col("user_name") == user) & (F.col("table_name") == name)).collect()
    if not decision or not decision[0].allowed:
        columns = catalog.where(F.upper(F.trim("table_name")) == name).select("column_name").distinct().collect()
        return spark.createDataFrame([], T.StructType([T.StructField(r[0].strip().lower(), T.StringType()) for r in columns if r[0]]))
    source = read_table(spark, warehouse_dir, table)
    prules = policy_frame(catalog, tags, grants, policy).where(
        (F.col("user_name") == user) & (F.col("table_name") == name)
    )
    policy_rows = prules.collect()
    rules = _rules_for(policy_rows)
    keys = crypto.release_keys(spark, deterministic_key, randomized_key)
    released = release_frame(source if prepare is None else prepare(source, policy_rows), rules, keys, crypto.resolve_salt(spark, salt))
    root = sinks.output_root(spark, output_dir)
    written = write_release(spark, released, root, user, name, run_ts)
    audit_frame(prules, "warehouse", run_ts, _key_ids(spark)).write.mode("append").parquet(f"{root}/encryption_audit")
    treated = [r.column_name for r in policy_rows if r.treated]
    prof = redacted_profile(spark, catalog, tags, name, written, treated)
    sinks.write_partitioned(
        prof.withColumn("user", F.lit(user)).withColumn("table", F.lit(name)).withColumn("run_date", F.lit(run_ts.date())),
        f"{root}/release_profiles",
        ["user", "table", "run_date"],
    )
    all_tables = read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES)
    all_tables[name] = written
    card = scorecards(spark, catalog, {name: written}, all_tables)
    sinks.write_partitioned(
        card.withColumn("user", F.lit(user)).withColumn("table", F.lit(name)).withColumn("run_date", F.lit(run_ts.date())),
        f"{root}/release_scorecards",
        ["user", "table", "run_date"],
    )
    return written


def release_path(root: str, user: str, table: str) -> str:
    """Folder of one user's releases of one table; run dates are its partitions."""
    return f"{root}/releases/user={user}/table={table}"


def write_release(spark, released: DataFrame, root: str, user: str, table: str, run_ts: dt.datetime) -> DataFrame:
    """Write a release under its user, table and run date (a same-date rerun replaces it)
    and return the written rows, so every later step sees exactly what was released."""
    path = release_path(root, user, table)
    sinks.write_partitioned(released.withColumn("run_date", F.lit(run_ts.date())), path, ["run_date"])
    return spark.read.parquet(path).where(F.col("run_date") == F.lit(run_ts.date())).select(*released.columns)


def redacted_profile(spark, catalog, tags, name: str, released: DataFrame, treated: list[str]) -> DataFrame:
    """Column profile of released rows, with min and max blanked for treated columns."""
    prof = profile_table(spark, catalog, tags, name, released)
    blank = F.upper(F.trim("column_name")).isin(treated) if treated else F.lit(False)
    return prof.select(
        *[
            F.when(blank, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c in ("min_value", "max_value") else F.col(c)
            for c in PROFILE_COLUMNS
        ]
    )


def release_profile_redaction(
    spark: SparkSession,
    warehouse_dir: str,
    user: str = "analyst_eu",
    table: str = "DIM_CUSTOMER",
    deterministic_key: bytes | None = None,
    randomized_key: bytes | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Profile a released table for its recipient without exposing raw extremes of
    treated columns. Computed over the released rows, not the source."""
    name = table.strip().upper()
    catalog, tags, grants, policy = _control(spark, warehouse_dir)
    decision = access_frame(grants, policy).where((F.col("user_name") == user) & (F.col("table_name") == name)).collect()
    if not decision or not decision[0].allowed:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in PROFILE_COLUMNS))
    policy_rows = policy_frame(catalog, tags, grants, policy).where(
        (F.col("user_name") == user) & (F.col("table_name") == name)
    ).collect()
    source = read_table(spark, warehouse_dir, table)
    keys, salt = crypto.release_keys(spark, deterministic_key, randomized_key), crypto.resolve_salt(spark, salt)
    released = release_frame(source, _rules_for(policy_rows), keys, salt)
    return redacted_profile(spark, catalog, tags, name, released, [r.column_name for r in policy_rows if r.treated])


def release_all_users(
    spark: SparkSession,
    warehouse_dir: str,
    deterministic_key: bytes | None = None,
    randomized_key: bytes | None = None,
    salt: str | None = None,
    run_ts: dt.datetime = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Release every allowed table to every requesting user and summarise each release.

    Each release is written under its user, table and run date and its encrypted
    columns are appended to the audit; denied pairs are skipped. The summary counts
    rows, clear, suppressed and treated columns and NULL cells of each written release.
    """
    catalog, tags, grants, policy = _control(spark, warehouse_dir)
    pf = policy_frame(catalog, tags, grants, policy)
    policy_rows = pf.collect()  # one row per (user, allowed table, column): control data
    by_pair: dict[tuple[str, str], list] = {}
    for r in policy_rows:
        by_pair.setdefault((r.user_name, r.table_name), []).append(r)
    tables = read_warehouse(spark, warehouse_dir, sorted({t for _, t in by_pair}))
    keys, salt = crypto.release_keys(spark, deterministic_key, randomized_key), crypto.resolve_salt(spark, salt)
    root = sinks.output_root(spark, output_dir)
    summaries = []
    for (user, name), rows in sorted(by_pair.items()):
        if name not in tables:
            continue
        released = release_frame(tables[name], _rules_for(rows), keys, salt)
        written = write_release(spark, released, root, user, name, run_ts)
        nulls = None
        for c in written.columns:
            t = F.when(col(c).isNull(), F.lit(1)).otherwise(F.lit(0))
            nulls = t if nulls is None else nulls + t
        clear = sum(1 for r in rows if not r.treated)
        suppressed = sum(1 for r in rows if (r.method or "").lower() == "keep" and (r.argument or "").strip().lower() == "no")
        summaries.append(
            written.agg(F.count(F.lit(1)).alias("rows_released"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells")).select(
                F.lit(user).alias("user_name"),
                F.lit(name).alias("table_name"),
                F.col("rows_released").cast("long"),
                F.lit(clear).cast("int").alias("clear_columns"),
                F.lit(suppressed).cast("int").alias("suppressed_columns"),
                F.lit(len(rows) - clear - suppressed).cast("int").alias("treated_columns"),
                F.col("null_cells").cast("long"),
            )
        )
    audit_frame(pf, "warehouse", run_ts, _key_ids(spark)).write.mode("append").parquet(f"{root}/encryption_audit")
    if not summaries:
        return spark.createDataFrame(
            [],
            "user_name string, table_name string, rows_released bigint, clear_columns int, "
            "suppressed_columns int, treated_columns int, null_cells bigint",
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def _customer(spark, warehouse_dir):
    return read_table(spark, warehouse_dir, "DIM_CUSTOMER")


def mask_columns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Customer identifiers and contacts under the four mask forms."""
    df = _customer(spark, warehouse_dir)
    email = col(resolve(df, "EMAILADDRESS"))
    return df.select(
        col(resolve(df, "CUSTOMERKEY")).alias("customerkey"),
        apply_mask(email, "first:::@:::*").alias("email_hide_local"),
        apply_mask(email, "last:::@:::x").alias("email_hide_domain"),
        apply_mask(col(resolve(df, "PHONE")), "last:::4:::#").alias("phone_masked"),
        apply_mask(col(resolve(df, "CUSTOMERALTERNATEKEY")), "first:::4:::*").alias("altkey_masked"),
    )


def pseudonymize_columns(spark: SparkSession, warehouse_dir: str, salt: str | None = None) -> DataFrame:
    """Repeatable stand-ins for customer names, e-mail addresses and phones."""
    df, salt = _customer(spark, warehouse_dir), crypto.resolve_salt(spark, salt)
    first = col(resolve(df, "FIRSTNAME"))
    last = col(resolve(df, "LASTNAME"))
    full = F.when(first.isNull() & last.isNull(), F.lit(None)).otherwise(F.concat_ws(" ", first, last))
    return df.select(
        col(resolve(df, "CUSTOMERKEY")).alias("customerkey"),
        fake_name(first, salt).alias("fake_first"),
        fake_name(full, salt).alias("fake_full"),
        fake_email(col(resolve(df, "EMAILADDRESS")), salt).alias("fake_email"),
        fake_phone(col(resolve(df, "PHONE")), salt).alias("fake_phone"),
    )


def encrypt_deterministic(spark: SparkSession, warehouse_dir: str, key: bytes | None = None) -> DataFrame:
    """Joinable AES-ECB ciphertexts of customer e-mail and income."""
    k = crypto.resolve_key(spark, crypto.DETERMINISTIC, key)
    df = crypto.with_keys(_customer(spark, warehouse_dir), {crypto.DETERMINISTIC: k})
    k = F.col(crypto.KEY_COLUMNS[crypto.DETERMINISTIC])
    return df.select(
        col(resolve(df, "CUSTOMERKEY")).alias("customerkey"),
        crypto.encrypt_deterministic(col(resolve(df, "EMAILADDRESS")), k).alias("email_enc"),
        crypto.encrypt_deterministic(col(resolve(df, "YEARLYINCOME")).cast("string"), k).alias("income_enc"),
    )


def encrypt_randomized(spark: SparkSession, warehouse_dir: str, key: bytes | None = None) -> DataFrame:
    """Authenticated randomized (AES-GCM) ciphertexts of customer addresses, with the
    decrypted value beside each to prove the round trip."""
    k = crypto.resolve_key(spark, crypto.RANDOMIZED, key)
    df = crypto.with_keys(_customer(spark, warehouse_dir), {crypto.RANDOMIZED: k})
    k = F.col(crypto.KEY_COLUMNS[crypto.RANDOMIZED])
    enc = df.select(
        col(resolve(df, "CUSTOMERKEY")).alias("customerkey"),
        crypto.encrypt_randomized(col(resolve(df, "ADDRESSLINE1")), k).alias("addr_enc"),
        k.alias("__k"),
    )
    k = F.col("__k")
    return enc.select("customerkey", "addr_enc", crypto.decrypt_randomized(F.col("addr_enc"), k).alias("addr_back"))


__all__ = [
    "governed_release",
    "release_all_users",
    "release_profile_redaction",
    "mask_columns",
    "pseudonymize_columns",
    "encrypt_deterministic",
    "encrypt_randomized",
]
