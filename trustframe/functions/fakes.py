"""Repeatable stand-ins for personal values.

Every stand-in is picked from a salted SHA-256 of the value, so it depends only on
(salt, value): equal inputs give equal outputs on every row, task, retry and rerun,
and nothing is drawn at random. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invented given names used as stand-ins.
FAKE_FIRST_NAMES = (
    "Abel", "Adra", "Belen", "Bodil", "Calder", "Carys", "Dario", "Delphine", "Edric", "Elva",
    "Fenna", "Florin", "Gaspar", "Greta", "Halvard", "Ilse", "Ivor", "Jolie", "Jory", "Kasimir",
    "Lenka", "Linus", "Maren", "Milo", "Nadia", "Nils", "Odile", "Orrin", "Perrin", "Quilla",
    "Rasmus", "Rhea", "Sabin", "Solveig", "Tamsin", "Teodor", "Ulla", "Vesna", "Wendel", "Yara",
)
# Invented family names used as stand-ins.
FAKE_LAST_NAMES = (
    "Ashdown", "Barrowe", "Brandvik", "Calloway", "Dunmore", "Eastwick", "Fairhaven", "Galloway",
    "Hartwell", "Holmberg", "Ivanek", "Jessop", "Kettering", "Lindqvist", "Marchetti", "Norwood",
    "Oakridge", "Pellham", "Quenby", "Ravensby", "Sandvik", "Thornby", "Underhill", "Varga",
    "Westergaard", "Whitlock", "Yardley", "Zelenka", "Aldous", "Brightwater",
)
# Reserved domains (RFC 2606 top-level names), so an invented address can never reach anyone.
FAKE_EMAIL_DOMAINS = ("mail.example", "post.example", "inbox.test", "letters.invalid")


def salted_hash(value: Column, salt: str) -> Column:
    """Hex SHA-256 of salt and the value's text; NULL for NULL."""
    return F.sha2(F.concat(F.lit(salt), F.lit("\u0001"), value.cast("string")), 256)


def _slice_int(h: Column, start: int, length: int = 8) -> Column:
    """An unsigned integer from ``length`` hex digits of ``h`` starting at ``start`` (1-based)."""
    return F.conv(F.substring(h, start, length), 16, 10).cast("long")


def _pick(options: tuple[str, ...], h: Column, start: int, avoid: Column | None = None) -> Column:
    arr = F.array(*[F.lit(o) for o in options])
    idx = F.pmod(_slice_int(h, start), F.lit(len(options)))
    chosen = F.element_at(arr, (idx + 1).cast("int"))
    if avoid is None:
        return chosen
    other = F.element_at(arr, (F.pmod(idx + 1, F.lit(len(options))) + 1).cast("int"))
    return F.when(chosen == avoid, other).otherwise(chosen)


def fake_name(value: Column, salt: str) -> Column:
    """A first name for a one-word input, otherwise 'First Last'; never the input itself."""
    h = salted_hash(value, salt)
    trimmed = F.trim(value)
    words = F.size(F.split(trimmed, r"\s+"))
    first = _pick(FAKE_FIRST_NAMES, h, 1, avoid=trimmed)
    first2 = _pick(FAKE_FIRST_NAMES, h, 1)
    last = _pick(FAKE_LAST_NAMES, h, 9)
    full = F.concat_ws(" ", first2, last)
    full_other = F.concat_ws(" ", first2, _pick(FAKE_LAST_NAMES, h, 9, avoid=last))
    two = F.when(full == trimmed, full_other).otherwise(full)
    return F.when(value.isNull(), F.lit(None)).when(words >= 2, two).otherwise(first)


def fake_email(value: Column, salt: str) -> Column:
    """An invented address on a reserved domain, e.g. ``user3f09a1c2@mail.example``."""
    h = salted_hash(value, salt)
    local = F.concat(F.lit("user"), F.substring(h, 1, 10))
    addr = F.concat(local, F.lit("@"), _pick(FAKE_EMAIL_DOMAINS, h, 11))
    alt = F.concat(F.lit("user"), F.substring(h, 21, 10), F.lit("@"), _pick(FAKE_EMAIL_DOMAINS, h, 31))
    return F.when(value.isNull(), F.lit(None)).when(addr == value, alt).otherwise(addr)


def _digits(h: Column, start: int) -> Column:
    """Twelve decimal digits from twelve hex digits of ``h``."""
    return F.lpad(F.conv(F.substring(h, start, 12), 16, 10), 15, "0").substr(4, 12)


def _phone_from(d: Column) -> Column:
    return F.concat(
        F.lit("+"), d.substr(1, 2), F.lit(" ("), d.substr(3, 3), F.lit(") "), d.substr(6, 3), F.lit("-"), d.substr(9, 4)
    )


def fake_phone(value: Column, salt: str) -> Column:
    """Digits shaped ``+## (###) ###-####``."""
    h = salted_hash(value, salt)
    phone = _phone_from(_digits(h, 1))
    alt = _phone_from(_digits(h, 13))
    return F.when(value.isNull(), F.lit(None)).when(phone == value, alt).otherwise(phone)


def fake_for_tag(value: Column, tag: str | None, salt: str) -> Column | None:
    """The stand-in for a tag, or None when the tag has no fake (the value is then suppressed)."""
    t = (tag or "").strip().lower()
    if t == "person":
        return fake_name(value, salt)
    if t == "email":
        return fake_email(value, salt)
    if t == "phone":
        return fake_phone(value, salt)
    return None
