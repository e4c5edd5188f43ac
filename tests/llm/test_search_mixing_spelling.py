"""Search, source mixing and spelling variants against plain versions, on texts made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trustframe.llm import mixing, search, spelling

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ROWS = "doc_id long, text string, source string, score double, rank int, n long, word string"


def docs(spark, rows):
    """Rows of (doc_id, text, source), with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 0.5, 7, 8, "x") for r in rows], ROWS).repartition(3)


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts, query, k):
    """(rank, doc_id, score) by adding up every document's score."""
    counts = [Counter(terms(t)) for t in texts]
    sizes = [c.total() for c in counts]
    n, total, found = sum(s > 0 for s in sizes), sum(sizes), []
    for i, c in enumerate(counts):
        m, score = 25 + (75 * sizes[i] * n // total if total else 0), 0
        for t in terms(query):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in x for x in counts) + 1)))
            score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
        if score > 0:
            found.append((-score, i))
    return [(r, i, -s) for r, (s, i) in enumerate(sorted(found)[:k], 1)]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = [f"w{int(r.paretovariate(0.7)) % 300}" for _ in range(20_000)]
    made = [" ".join(words[i : i + r.randrange(1, 90)]) for i in range(0, 18_000, 60)]
    return [*made, *made[:15], None, "", " \n", "?!", "Ünï ÜNÏ w1", "w5 " * 60_000]


def test_search_ranks_as_adding_up_all_scores_does(spark, texts):
    queries = ["w1 w2 w3 w1", "W7, w290 w11!", "Ünï", "missing", None, "", "w5", texts[0], " ".join(f"w{i}" for i in range(300))]
    asked = spark.createDataFrame([(i, q, 1) for i, q in enumerate(queries)], "id long, text string, doc_id int")
    found = search.search(docs(spark, [(i, t, None) for i, t in enumerate(texts)]), asked, "id", 7).collect()
    assert {(r.id, r.rank, r.doc_id, r.score) for r in found} == {(i, *x) for i, q in enumerate(queries) for x in ranked(texts, q, 7)}


@pytest.mark.parametrize("postings_in_slice", [1, 500])
def test_slices_of_documents_give_the_same_results(monkeypatch, texts, postings_in_slice):
    terms = [np.unique(hashes) for _, hashes, _ in search.count_terms(["w1 w2 w3", "w250 w1", texts[0]])]
    known = np.unique(np.concatenate(terms))
    index = list(search._index(iter([pd.DataFrame({"doc_id": range(len(texts)), "text": texts})]), known))
    weight = np.arange(len(known)) + 1
    queries = search.Queries([(np.searchsorted(known, t), np.ones(len(t), int)) for t in terms], weight, 300, 20_000)
    whole, = search._search(iter(index), queries, 5)
    monkeypatch.setattr(search, "SLICE_POSTINGS", postings_in_slice)
    parts, = search._search(iter(index), queries, 5)
    assert len(whole) == 15 and parts.equals(whole)


def test_blocks_of_queries_give_the_same_results(spark, monkeypatch, texts):
    rows = docs(spark, [(i, t, None) for i, t in enumerate(texts)])
    asked = spark.createDataFrame([(i % 5, texts[i]) for i in range(6)], "id long, text string")
    whole = sorted(map(tuple, search.search(rows, asked, "id", 3).collect()))
    monkeypatch.setattr(search, "BLOCK_TERMS", 60)
    assert sorted(map(tuple, search.search(rows, asked, "id", 3).collect())) == whole


def test_rows_with_null_or_repeated_ids_are_found(spark):
    rows = docs(spark, [(None, "a b", None), (3, "a b", None), (3, "a b", None), (1, "c d", None)])
    found = search.search(rows, spark.createDataFrame([("q", "a")], "id string, text string"), "id").orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 3), (2, 3), (3, None)]


def test_late_documents_get_no_accumulator():
    """Nine documents hold the rare term; the hundreds with only the common one can't reach them."""
    document, gain = np.array([*range(9), *range(1000)]), np.array([100] * 9 + [5] * 1000)
    found, score = search.best(search.Slice(np.array([0, 9, 1009]), document, gain, 1000), np.array([0, 1]), np.array([1, 1]), 9)
    assert found.tolist() == list(range(9)) and set(score) == {105}


def highest_quotients(votes, seats):
    got = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        i = max(range(len(votes)), key=lambda i: (votes[i] / (2 * got[i] + 1), -i))
        got[i] += 1
    return got


def test_apportioning_equals_dealing_seat_by_seat(spark):
    r = random.Random(2)
    cases = [([r.choice([0, 1, 5, 40, 1000, r.randrange(1, 9999)]) for _ in range(r.randrange(1, 30))], r.choice([0, 1, 3, 50, 700])) for _ in range(60)]
    cases += [([7, 7, 7, 7], 6), ([0, 0], 5), ([10**6, 1], 100), ([1] * 50, 3)]
    rows = [(g, i, float(v), seats) for g, (votes, seats) in enumerate(cases) for i, v in enumerate(votes)]
    found = mixing.apportion(spark.createDataFrame(rows, "g int, i int, v double, seats long"), "i", "g", "v", "seats", "got").collect()
    expected = {(g, i): n for g, (votes, seats) in enumerate(cases) for i, n in enumerate(highest_quotients(votes, seats))}
    assert {(x.g, x.i): x.got for x in found} == expected


@pytest.mark.parametrize("documents_in_shard", [mixing.SHARD_DOCUMENTS, 50])
def test_mix(spark, monkeypatch, documents_in_shard):
    """Source b is too small for its weight and stops at three times its words; a and null share the rest."""
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", documents_in_shard)
    rows = [(i, "x\t" * (i % 37), "a") for i in range(400)] + [(i, "yy " * 5, "b") for i in range(400, 420)]
    rows += [(500, " ".join("z" * 3000), None), (501, None, None), (501, None, None), (None, "one word", None), (502, "", "empty")]
    weight = lambda place: F.get(F.array(F.lit(1), F.lit(9), F.lit(2)), place % 3)  # a, b, empty, null
    found = mixing.mix(docs(spark, rows), weight).collect()
    assert len(found) == len(rows)
    words = {s: sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, x in rows if x == s) for s in ("a", "b", "empty", None)}
    rest = sum(words.values()) - 300
    target = {"a": rest / 2, "b": 300, "empty": 0, None: rest / 2}
    taken = Counter()
    for r in found:
        assert r.source_size == words[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in words)
    key = lambda rows: sorted(map(repr, rows))
    assert key(mixing.mix(docs(spark, rows[::-1]).repartition(7), weight).collect()) == key(found)
    assert key(mixing.mix(docs(spark, rows), weight, seed=1).collect()) != key(found)


def test_sources_of_equal_weight_share_evenly(spark):
    rows = [(i, "w " * 32, "abc"[i % 3]) for i in range(90)]
    assert all(r.taken == r.size for r in mixing.mix(docs(spark, rows)).collect())


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("shard_blocks", [spelling.SHARD_BLOCKS, 16])
def test_spelling_variants(spark, monkeypatch, shard_blocks):
    """One filter for each word length, or many that are sent to the tasks a few at a time."""
    monkeypatch.setattr(spelling, "SHARD_BLOCKS", shard_blocks)
    monkeypatch.setattr(spelling, "SHARDS_AT_ONCE", 3)
    r = random.Random(8)
    stems = ["".join(r.choices("abéñß", k=r.randrange(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "abcde", "abcdé", "abcdf"]
    words = []
    for s in stems:
        words += [s] * r.randrange(3, 80)
        for _ in range(4):
            i = r.randrange(len(s))
            words += [r.choice([s[:i] + s[i + 1 :], s[:i] + r.choice("abzÿ") + s[i:], s[:i] + "q" + s[i + 1 :]])] * r.randrange(2, 9)
    r.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += ["ABCDE, abcde", "École École École éCOLE", "wordsőwords", None, "", "a" * 300_000] + ["twice same"] * 3
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-counts[x], x) for x in counts if is_near(w, x)) for w in counts}
    form = {w: x[0][1] for w, x in near.items() if x and -x[0][0] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling.spelling_variants(docs(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()
    assert {tuple(x) for x in found} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(found) == len(counts) and len(form) > 20


def test_empty_tables(spark):
    none, asked = docs(spark, []), spark.createDataFrame([("q", "a")], "id string, text string")
    assert search.search(none, asked, "id").count() == search.search(docs(spark, [(1, "a", None)]), asked.limit(0), "id").count() == 0
    assert mixing.mix(none).count() == spelling.spelling_variants(none).count() == 0
    assert mixing.mix(docs(spark, [(1, None, "a")])).first().taken == 0
