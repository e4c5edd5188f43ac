"""Column encryption with Spark's built-in AES functions.

* Deterministic: AES in ECB mode with PKCS#7 padding over the UTF-8 text, written as
  lower-case hex. Equal values give equal ciphertexts, so the column stays joinable;
  use it for join keys only, since equal 16-byte blocks show.
* Randomized: AES-GCM with a fresh random nonce per value (authenticated), as hex.

Keys are supplied by the caller and are never written to any output. The jobs name a
key by an identifier (see the encryption audit), never by its bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DETERMINISTIC = "Deterministic"
RANDOMIZED = "Non-Deterministic"

# Session settings that may carry keys as hex, so keys need not appear in code. Spark hides
# the values of settings whose name contains "secret" when it lists or logs them.
KEY_CONF = {
    DETERMINISTIC: "spark.trustframe.secret.deterministic",
    RANDOMIZED: "spark.trustframe.secret.randomized",
}
KEY_ID_CONF = {
    DETERMINISTIC: "spark.trustframe.keyId.deterministic",
    RANDOMIZED: "spark.trustframe.keyId.randomized",
}
# Columns that carry the keys inside a query.
KEY_COLUMNS = {DETERMINISTIC: "__deterministic_key", RANDOMIZED: "__randomized_key"}
DEFAULT_KEY_IDS = {DETERMINISTIC: "deterministic-key", RANDOMIZED: "randomized-key"}
SALT_CONF = "spark.trustframe.secret.salt"


def _check_key(key: bytes) -> bytes:
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys must be 16, 24 or 32 bytes long")
    return key


def resolve_key(spark: SparkSession, kind: str, given: bytes | str | None = None) -> bytes:
    """The key to use: the caller's, else the session's hex setting. Without one nothing is encrypted."""
    key = given if given is not None else spark.conf.get(KEY_CONF[kind], None)
    if not key:
        raise ValueError(f"no key for {kind} encryption: pass one or set {KEY_CONF[kind]}")
    return _check_key(bytes.fromhex(key) if isinstance(key, str) else bytes(key))


def release_keys(spark: SparkSession, deterministic_key=None, randomized_key=None) -> dict[str, bytes]:
    """Both keys of a release."""
    return {DETERMINISTIC: resolve_key(spark, DETERMINISTIC, deterministic_key), RANDOMIZED: resolve_key(spark, RANDOMIZED, randomized_key)}


def resolve_salt(spark: SparkSession, given: str | None = None) -> str:
    """The secret that stand-ins are derived with: the caller's, else the session's."""
    salt = given or spark.conf.get(SALT_CONF, None)
    if not salt:
        raise ValueError(f"no salt for stand-ins: pass one or set {SALT_CONF}")
    return salt


def resolve_key_id(spark: SparkSession, kind: str, given: str | None = None) -> str:
    """The name under which audit records mention a key."""
    return given or spark.conf.get(KEY_ID_CONF[kind], None) or DEFAULT_KEY_IDS[kind]


def with_keys(df: DataFrame, keys: dict[str, bytes]) -> DataFrame:
    """Add each key as a column, from a table of one row that every task gets.

    ``keys`` are named by kind, or by the column to add. A literal key would be printed with the query plan
    and end up in event logs; the content of a table is not.
    """
    names = sorted(keys)
    row = df.sparkSession.createDataFrame(
        [tuple(bytearray(_check_key(keys[k])) for k in names)], ", ".join(f"{KEY_COLUMNS.get(k, k)} binary" for k in names)
    )
    return df.crossJoin(F.broadcast(row))


def _key(key: bytes | str | Column) -> Column:
    """A key as a column: given as one, by the column's name, or as bytes, which show in the plan."""
    if isinstance(key, Column):
        return key
    return F.col(key) if isinstance(key, str) else F.lit(bytearray(_check_key(key)))


def encrypt_deterministic(text: Column, key: bytes) -> Column:
    """Lower-case hex of AES-ECB-PKCS over the UTF-8 bytes of ``text``; NULL stays NULL."""
    return F.lower(F.hex(F.aes_encrypt(text.cast("binary"), _key(key), F.lit("ECB"), F.lit("PKCS"))))


def encrypt_randomized(text: Column, key: bytes) -> Column:
    """Hex of AES-GCM (random nonce, authentication tag) over the UTF-8 bytes; NULL stays NULL."""
    return F.hex(F.aes_encrypt(text.cast("binary"), _key(key), F.lit("GCM")))


def decrypt_deterministic(cipher_hex: Column, key: bytes) -> Column:
    """Inverse of :func:`encrypt_deterministic`; NULL when the key or text is wrong."""
    return F.try_aes_decrypt(F.unhex(cipher_hex), _key(key), F.lit("ECB"), F.lit("PKCS")).cast("string")


def decrypt_randomized(cipher_hex: Column, key: bytes) -> Column:
    """Inverse of :func:`encrypt_randomized`; NULL when the key is wrong or the text altered."""
    return F.try_aes_decrypt(F.unhex(cipher_hex), _key(key), F.lit("GCM")).cast("string")


def encrypt(text: Column, kind: str, keys: dict[str, bytes]) -> Column:
    """Encrypt by kind name (``Deterministic`` or ``Non-Deterministic``)."""
    k = normalise_kind(kind)
    if k == DETERMINISTIC:
        return encrypt_deterministic(text, keys[DETERMINISTIC])
    return encrypt_randomized(text, keys[RANDOMIZED])


def normalise_kind(kind: str | None) -> str:
    """Map an encryption argument to one of the two kinds; unknown text is randomized."""
    if kind is not None and kind.strip().lower() == DETERMINISTIC.lower():
        return DETERMINISTIC
    return RANDOMIZED
