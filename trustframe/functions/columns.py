"""Column names, type classes and canonical text for values.

Control tables name columns in upper case while the data may use any case, and names
may hold spaces, so columns are always resolved case-insensitively and quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType)
NUMERIC = INTEGRAL + FLOATING + (T.DecimalType,)
TEXT = (T.StringType, T.VarcharType, T.CharType)
TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)
ORDERABLE = NUMERIC + TEXT + TEMPORAL + (T.BooleanType,)


def col(name: str) -> Column:
    """A column reference that survives spaces, dots and other odd characters in names."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve(df: DataFrame, name: str | None) -> str | None:
    """The data's own spelling of ``name`` (case-insensitive), or None when absent."""
    if name is None:
        return None
    wanted = name.strip().lower()
    for field in df.schema.fields:
        if field.name.lower() == wanted:
            return field.name
    return None


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC)


def is_text(dt: T.DataType) -> bool:
    return isinstance(dt, TEXT)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING)


def is_orderable(dt: T.DataType) -> bool:
    return isinstance(dt, ORDERABLE)


def is_groupable(dt: T.DataType) -> bool:
    """Types Spark can group and count distinct (maps and variants cannot)."""
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.StructType):
        return all(is_groupable(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return is_groupable(dt.elementType)
    return True


def type_name(dt: T.DataType) -> str:
    """Spark's simple type name: bigint, decimal(19,4), timestamp_ntz, ..."""
    return dt.simpleString()


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_text(f.dataType)]


def value_text(c: Column, dt: T.DataType) -> Column | None:
    """A value written as text for reports: integers plain, decimals with their scale,
    dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss`` plus a fraction without
    trailing zeros. Binary and nested values have no text form here (None)."""
    if isinstance(dt, (T.BinaryType, T.MapType, T.VariantType, T.StructType, T.ArrayType)):
        return None
    return c.cast("string")


def canonical_text(c: Column, dt: T.DataType) -> Column:
    """An injective text key for grouping values of one column.

    Equal values (in Spark's grouping sense) give equal keys and different values give
    different keys: -0.0 is folded into 0.0, every NaN is one key, binary is hex and
    nested values are JSON. NULL stays NULL so it forms its own group.
    """
    if isinstance(dt, FLOATING):
        return F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")).cast("string")
    if isinstance(dt, T.BinaryType):
        return F.hex(c)
    if isinstance(dt, (T.StructType, T.ArrayType)):
        return F.to_json(c)
    return c.cast("string")


def row_hash(df: DataFrame) -> Column:
    """A SHA-256 of a whole row: equal for rows that are equal in every column, NULL equal to NULL."""
    texts = [canonical_text(col(f.name), f.dataType) for f in df.schema.fields]
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def as_double(c: Column) -> Column:
    return c.cast("double")
