"""Main text of web pages by differencing pages that lie next to each other.

Pages of a host are put in URL path order. The text lines of neighbours are aligned by their
longest common subsequence: what two pages share is the site's, not the page's, and is
deleted. Markup settles what a comparison of two pages can't: menus, footers, adverts and the
like are never text even if they differ from page to page, and what a page declares to be its
article is kept even if a neighbour repeats the same article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe|title|select)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
# Elements that stand inside a line of text; every other tag ends the line, br apart.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav footer aside form dialog menu button head".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog form menu menubar".split())
# Parts of class and id names that mark what stands beside a page's text. A name counts if all its
# other parts only say where or what kind: "left-sidebar" is a sidebar, "has-sidebar" is not.
NAMES = re.compile(
    r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login"
    r"|nav[a-z]*|menu|breadcrumbs?|sidebar|widget|footer|header|masthead|topbar|toolbar|comments?|replies|disqus|share|sharing|social|related|recommend[a-z]*|pagination|pager"
)
HEADERS = frozenset("header masthead".split())
DETAILS = re.compile(
    r"site|page|global|main|primary|secondary|left|right|top|bottom|upper|lower|first|last|inner|outer|sticky|fixed|floating|mobile|desktop|user|google|post|posts|entry|article|articles|blog|news|stories"
    r"|area|section|wrapper|wrap|container|holder|box|block|bar|panel|column|col|row|slot|unit|list|items?|links?|buttons?|btn|icons?|toggle|form|thread|text|title|media|[a-z]?\d+(?:x\d+)?|"
)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
SPACE = re.compile(r"\s+")


@lru_cache(maxsize=10_000)
def _names_furniture(names: str, in_article: bool) -> bool:
    """Whether one of the names in a class or id attribute is furniture; an article's header is not."""
    for name in names.replace("_", "-").split():
        parts = name.split("-")
        marks = [bool(NAMES.fullmatch(part)) for part in parts]
        if all(mark or DETAILS.fullmatch(part) for mark, part in zip(marks, parts, strict=True)):
            if any(mark and not (in_article and part in HEADERS) for mark, part in zip(marks, parts, strict=True)):
                return True
    return False


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            return True
        if name in ("class", "id") and _names_furniture(value, in_article):
            return True
    return False


def text_lines(page: str | None) -> list[tuple[str, bool]]:
    """The lines of text of a page that are not furniture, each with whether it lies in an article.

    Unclosed elements end with the element around them; a page that breaks off is read to its end.
    """
    lines, words, stack = [], [], []  # stack: (tag, furniture from here on, in an article)
    skip = article = False

    def end_line() -> None:
        line = SPACE.sub(" ", html.unescape("".join(words))).strip()
        if line:
            lines.append((line, article))
        words.clear()

    at, page = 0, page or ""
    for token in TOKEN.finditer(page):
        if not skip:
            words.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            words.append(" ")
        if tag not in INLINE and words:
            end_line()
        if token[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            skip, article = stack[-1][1:] if stack else (False, False)
        elif tag not in VOID and not token[4].endswith("/"):
            if tag in INLINE and not _is_furniture(tag, token[4], article):
                continue  # needs no place on the stack: it changes nothing
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                stack.pop()
                skip, article = stack[-1][1:] if stack else (False, False)
            article = article or tag in ("article", "main")
            skip = skip or _is_furniture(tag, token[4], article and tag not in ("article", "main"))
            stack.append((tag, skip, article))
    if not skip:
        words.append(page[at:])
    end_line()
    return lines


def _shared_before(a: list, b: list) -> np.ndarray:
    """For each place in ``b``, the length of the longest common subsequence of ``a`` and what is before it.

    A whole row of the usual table is one large integer, with a 0 where the length grows.
    """
    places = {}
    for j, x in enumerate(b):
        places.setdefault(x, bytearray(len(b) // 8 + 1))[j >> 3] |= 1 << (j & 7)
    places = {x: int.from_bytes(bits, "little") for x, bits in places.items()}
    full = row = (1 << len(b)) - 1
    for x in a:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _align(a: list, b: list, i: int, j: int, found: list[tuple[int, int]]) -> None:
    """Add the places, from ``i`` and ``j`` on, of a longest common subsequence to ``found``.

    ``a`` is halved where ``b`` can be divided without loss, so memory grows with the number of lines only.
    """
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    found += [(i + k, j + k) for k in range(same)]
    a, b, i, j = a[same:], b[same:], i + same, j + same
    if not a or not b:
        return
    if len(a) == 1:
        if a[0] in b:
            found.append((i, j + b.index(a[0])))
        return
    half = len(a) // 2
    cut = int(np.argmax(_shared_before(a[:half], b) + _shared_before(a[half:][::-1], b[::-1])[::-1]))
    _align(a[:half], b[:cut], i, j, found)
    _align(a[half:], b[cut:], i + half, j + cut, found)


def shared_lines(a: list[str], b: list[str]) -> tuple[set[int], set[int]]:
    """Places in ``a`` and in ``b`` of their longest common subsequence of lines."""
    common = set(a) & set(b)
    left = [i for i, x in enumerate(a) if x in common]
    right = [i for i, x in enumerate(b) if x in common]
    found = []
    _align([a[i] for i in left], [b[j] for j in right], 0, 0, found)
    return {left[i] for i, _ in found}, {right[j] for _, j in found}


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages arrive in URL order. Pages in a row with the same lines count as one page, which is
    compared with the one before and the one after it."""
    last = None  # (host, lines, places to delete, [(page_id, url)])

    def results(run) -> list[tuple]:
        _, lines, shared, pages = run
        text = "\n\n".join(line for i, (line, article) in enumerate(lines) if article or i not in shared)
        return [(page_id, url, text) for page_id, url in pages]

    def frames_of(rows: list[tuple]) -> Iterator[pd.DataFrame]:
        return (_frame(rows[i : i + 1000]) for i in range(0, len(rows), 1000))

    for frame in frames:
        done = []
        for page_id, url, host, page in frame.itertuples(index=False):
            now = (host, text_lines(page), set(), [(page_id, url)])
            if last and last[:2] == now[:2]:
                last[3].append((page_id, url))
                continue
            if last:
                if last[0] == host:
                    mine, yours = ([i for i, (_, inside) in enumerate(p[1]) if not inside] for p in (last, now))
                    a, b = shared_lines([last[1][i][0] for i in mine], [now[1][i][0] for i in yours])
                    last[2].update(mine[i] for i in a)
                    now[2].update(yours[i] for i in b)
                done += results(last)
            last = now
        yield from frames_of(done)
    if last:
        yield from frames_of(results(last))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["page_id", "url", "text"]).astype({"page_id": "Int64"})


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of ``pages`` (page_id, url, html).

    Lines are separated by a blank line. Null or empty html gives an empty text, as does a page
    without main text. A null url sorts with the other pages without a host; copies of a page in a
    row are compared with the next different pages, not with each other; other columns are
    ignored; an empty table gives no rows. A host with very many pages spreads over several
    tasks; a page at the border of a task has one neighbour instead of two.
    """
    site = F.regexp_extract(F.coalesce(F.lower("url"), F.lit("")), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", site.alias("site"), path.alias("path"), "html")
    ordered = rows.repartitionByRange("site", "path", "page_id").sortWithinPartitions("site", "path", "page_id")
    return ordered.select("page_id", "url", "site", "html").mapInPandas(_extract, "page_id long, url string, text string")
