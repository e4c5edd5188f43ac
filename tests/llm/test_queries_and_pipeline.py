"""Whole jobs over a small folder of documents, labels and benchmark items, all made up here."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trustframe.llm import characters, page_text, queries, stages


def prose(seed, n=120):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(3000)}" for _ in range(n))


ITEM = prose(900, 30)
COPY, NEAR = prose(1), " ".join(["other", *prose(1).split()[1:]])
SPECIAL = [(200, COPY), (201, COPY.replace(" ", "  ")), (202, NEAR), (203, ITEM + " " + prose(5, 50)), (204, None), (205, ""), (206, prose(6, 80) + " blockhead nincompoop")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Every third text up to 199 insults somebody and is labelled toxic; the others are plain."""
    where = tmp_path_factory.mktemp("corpus")
    rows = [(i, prose(1000 + i, 80) + (" blockhead nincompoop" if i % 3 == 0 else "")) for i in range(200)] + SPECIAL
    docs = [(i, t, "aa" if i % 2 else None, "s", len(t or ""), "extra") for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int, score string").repartition(3).write.parquet(f"{where}/documents.parquet")
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return str(where)


@pytest.mark.parametrize(("job", "parts", "part"), [(queries.toxicity_scores, 4, 2), (queries.quality_scores, 5, 0), (queries.languages, 4, 2)])
def test_held_out_documents_teach_nothing(spark, folder, monkeypatch, job, parts, part):
    """Which documents are held out follows from the id alone, and none of them is among the lessons."""
    seen = []
    for module in (queries.toxicity, queries.quality, queries.language):
        monkeypatch.setattr(module, "lessons", lambda docs, *a, **k: seen.append({r.doc_id for r in docs.collect()}) or characters.lessons(docs, *a, **k))
    found = {r.doc_id: r for r in job(spark, folder).collect()}
    held_out = {i for i in found if zlib.crc32(str(i).encode()) % parts == part}
    assert len(found) == 207 and {i for i, r in found.items() if r.held_out} == held_out
    assert seen and not seen[0] & held_out and len(seen[0]) > 100
    if job is queries.toxicity_scores:
        assert all(found[i].predicted == (i % 3 == 0) for i in range(200)) and found[206].predicted == 1 and found[204].predicted == 0


def test_passages_removed_leave_the_rest(spark, folder):
    found = {r.doc_id: r for r in queries.repeated_passages_removed(spark, folder).collect()}
    assert found[203].text == SPECIAL[3][1] and found[204].text == "" and found[204].n_bytes == 0
    assert found[202].n_removed > 400 and found[202].text == NEAR[: NEAR.index(" ")]


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    special = docs.filter("doc_id >= 200")

    def staying(stage, rows=special):
        kept = stage(spark, rows, folder)
        assert kept.columns == docs.columns
        return sorted(r.doc_id for r in kept.collect())

    assert staying(stages.drop_toxic, docs) == [*(i for i in range(200) if i % 3), 200, 201, 202, 203, 204, 205]
    assert staying(stages.drop_exact_copies) == [201, 202, 203, 204, 206]
    assert staying(stages.drop_exact_copies, special.unionAll(special)) == [201, 202, 203, 204, 206]
    assert staying(stages.drop_near_copies) == [200, 203, 204, 205, 206]
    assert staying(stages.drop_contaminated) == [200, 201, 202, 204, 205, 206]


def test_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    plain = {i for i in range(200) if i % 3}
    assert {r.doc_id for r in found} == plain | {201, 204}
    assert sum(r.length for r in found) == sum({r.doc_id: r.doc_tokens for r in found}.values())


@pytest.mark.parametrize("n", [10, 4_000, 10**10, 10**15])
def test_lessons_are_chosen_from_any_number_of_rows(spark, n):
    """Of ids that stand for rows all over a table of ``n``, the expected share is chosen."""
    ids = spark.range(200_000)
    most = max(1, n // 100)
    share = ids.filter(characters.about(most, n, "id")).count() / 200_000
    assert abs(share - most / n) < 0.02
    bound = characters.about(4_000, n, "id")
    assert n <= 4_000 or str((4_000 << 64) // n - (1 << 63)) in str(bound)


def test_a_rare_language_has_lessons(spark):
    rows = spark.createDataFrame([(i, f"text {i}", "rare" if i % 1000 == 0 else "common") for i in range(4_000)], "doc_id long, text string, lang string")
    found = characters.lessons(rows, "lang", 100, for_each=True)["lang"].value_counts()
    assert found["rare"] == 4 and 25 < found["common"] < 80


def test_shared_lines_of_long_pages():
    r = random.Random(3)
    a = [str(r.randrange(30_000)) for _ in range(30_000)]
    b = [x for x in a if r.random() < 0.9]
    in_a, in_b = page_text.shared_lines(a, b)
    assert len(in_a) == len(in_b) == len(b) and [a[i] for i in sorted(in_a)] == b


def test_shared_lines_are_as_many_as_can_be():
    r = random.Random(4)
    for _ in range(500):
        a, b = ([r.choice("abcdef") for _ in range(r.randrange(12))] for _ in range(2))
        length = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                length[i + 1, j + 1] = length[i, j] + 1 if x == y else max(length[i, j + 1], length[i + 1, j])
        in_a, in_b = page_text.shared_lines(a, b)
        assert [a[i] for i in sorted(in_a)] == [b[j] for j in sorted(in_b)] and len(in_a) == length[-1, -1]


def test_articles_take_no_part_in_the_comparison(spark):
    """Both pages have article lines between those that the site repeats."""
    page = "<p>Site<article><p>{0} one<p>{0} two</article><p>All rights<p>{0} aside"
    rows = [(i, f"http://h/{i}", page.format(x)) for i, x in enumerate("ab")]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert [r.text for r in found] == [f"{x} one\n\n{x} two\n\n{x} aside" for x in "ab"]
