"""Text operators against brute force, exact round trips and held-out texts, all made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trustframe.llm import contamination, exact_copies, language, near_copies, packing, page_text
from trustframe.llm import quality, repeated_passages, stages, token_files, toxicity
from trustframe.llm.tables import written
from trustframe.llm.tokens import encoder, read_vocabulary

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def prose(seed, n, words=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def docs(spark, texts):
    """Rows with columns whose names the operators use themselves, and an empty partition."""
    rows = [(i, t, 1, "x", 0.5, True) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, a int, b string, score double, kept boolean").repartition(3)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 300)
    varied = base.replace(" w7 ", " other ")
    return [base, base, varied, base + " one more", " ".join(base.split()[:150]), prose(2, 5000), "", None, None, " \n", "short", "Short", "ünï çödé " * 90, "漢字" * 300, base.replace(" ", "\n")]


def vocabulary(name):
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_exact_copies(spark, odd_texts):
    groups = {}
    for i, t in enumerate(odd_texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    found = exact_copies.exact_copies(docs(spark, odd_texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


def test_different_texts_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    rows = spark.createDataFrame([(0, b"f", 3, "s0"), (1, b"f", 3, "s1")], "doc_id long, fingerprint binary, n_bytes long, text_sha256 string")
    texts = docs(spark, ["abc", "abd"])
    chunks = texts.select(F.lit(b"f").alias("fingerprint"), F.lit(3).cast("long").alias("n_bytes"), F.lit(0).alias("place"), F.col("text").cast("binary").alias("chunk"))
    monkeypatch.setattr(type(texts), "mapInPandas", lambda *a, **k: chunks)
    assert exact_copies._differing(texts, rows).count() == 1


def test_fingerprints_combine():
    data = prose(3, 20_000).encode()
    assert exact_copies.fingerprint(data) == exact_copies.fingerprint(data, 777) != exact_copies.fingerprint(data[::-1])


def test_near_copies(spark, odd_texts):
    def bag(text):
        words = WORD.findall((text or "").lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    originals = [prose(i, 200) for i in range(20)]
    r = random.Random(0)
    texts = list(odd_texts)
    for t in originals:
        for changes in (0, 1, 3, 8):
            words = t.split()
            for _ in range(changes):
                words[r.randrange(200)] = f"new{r.randrange(10**6)}"
            texts.append(" ".join(words))
    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for i, x in enumerate(bags):
        for j in range(i):
            if x and sum((x & bags[j]).values()) >= 0.8 * sum((x | bags[j]).values()):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: group.index(g) for g in group}
    found = near_copies.near_copies(docs(spark, texts)).collect()
    assert {r.doc_id: r.keep_id for r in found} == {i: first[g] for i, g in enumerate(group)}
    assert all(r.group_size == group.count(group[r.doc_id]) and r.kept == (r.doc_id == r.keep_id) for r in found)


def test_families_of_one_template_are_told_apart(spark):
    """The two texts of a family are 0.82 alike, and 0.78 at most to the other families in their buckets."""
    template, texts = prose(70, 404, 10**6).split(), []
    for family in range(60):
        for member in range(2):
            words = [f"f{family}x{i}" for i in range(30)] + template[30:]
            words[100 * member + 100 : 100 * member + 116] = [f"m{family}x{member}x{i}" for i in range(16)]
            texts.append(" ".join(words))
    found = near_copies.near_copies(docs(spark, texts)).collect()
    assert {r.doc_id: r.keep_id for r in found} == {i: i - i % 2 for i in range(120)}


def test_a_crowded_bucket_is_not_compared_pair_by_pair(spark):
    """20,000 texts of one bucket share 60 of 100 shingles; two pairs share 95 and 85, the second is too far apart."""
    shared = np.arange(60)

    def bag(owner, other=0, common=0):
        own = np.array([mixed_from(other, i) if i < common else mixed_from(owner, i) for i in range(40)])
        return np.sort(np.concatenate([shared, own]).astype("<u4")).tobytes()

    def mixed_from(owner, i):
        return (owner * 40 + i) * 2654435761 % 2**32

    texts = [(i, bag(i)) for i in range(1, 20_000)] + [(20_001, bag(20_001, 5, 35)), (20_002, bag(20_002, 6, 25))]
    bags = spark.createDataFrame(texts, "id long, bag binary")
    met = bags.select(F.lit(1).alias("bucket"), "id", F.lit(len(texts)).alias("n"))
    groups = spark.createDataFrame([], "id long, root long")
    pairs = written(near_copies.remaining_pairs(met, groups, bags, 0.8), "pairs")
    assert pairs.count() < 2000
    assert [(r.a, r.b) for r in near_copies.alike(pairs, bags, 0.8).collect()] == [(5, 20_001)]


def test_signatures_estimate_weighted_similarity():
    a = np.array([0] * 60 + [1] * 60), np.array([*range(60), *range(20, 80)], np.uint64), np.array([1, 2, 3, 9] * 30)
    x, y = dict(zip(a[1][:60], a[2][:60], strict=True)), dict(zip(a[1][60:], a[2][60:], strict=True))
    true = sum(min(x.get(k, 0), y.get(k, 0)) for k in x | y) / sum(max(x.get(k, 0), y.get(k, 0)) for k in x | y)
    signature = near_copies.bag_min_hash(*a, 2, 20_000)
    assert abs((signature[0] == signature[1]).mean() - true) < 0.02


def test_contamination(spark, odd_texts):
    passage = prose(50, 40)
    items = [("b", passage), ("a", passage), ("c", prose(51, 20)), ("short", "w1 w2 W3"), ("none", "?!"), (None, None)]
    texts = [*odd_texts, prose(52, 30) + " " + passage.upper() + " end", "x " + passage[30:], prose(53, 3000) + " " + prose(51, 20), "w1, w2! w3", prose(54, 10) + " w1 w2 w3"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items, r.contaminated) for r in contamination.contamination(docs(spark, texts), benchmark).collect()}
    targets = {}
    for name, text in items:
        words = WORD.findall((text or "").lower())
        for i in range(max(1, len(words) - 12) if words else 0):
            targets.setdefault(tuple(words[i : i + 13]), set()).add(name)
    for i, text in enumerate(texts):
        words, hit, named = WORD.findall((text or "").lower()), set(), set()
        for size in {len(t) for t in targets}:
            for j in range(len(words) - size + 1):
                if names := targets.get(tuple(words[j : j + size])):
                    hit.update(range(j, j + size))
                    named |= names
        assert found[i] == (len(words), len(hit), len(named), ",".join(sorted(named)), 0 < len(words) <= 20 * len(hit)), text
    kept = contamination.without_contaminated(docs(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, f in found.items() if not f[4]}
    assert kept.columns == docs(spark, []).columns


def test_repeated_passages(spark, odd_texts):
    r = random.Random(4)
    passage = "".join(r.choice("abcdef ") for _ in range(700))
    texts = [*odd_texts, "x" + passage, passage[100:510] + "y", passage[:399], "a" * 1500, "ab" * 350, passage + passage]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 400] for t in raw for i in range(len(t) - 399))
    found = {r.doc_id: r for r in repeated_passages.without_repeats(docs(spark, texts)).collect()}
    for i, t in enumerate(raw):
        gone = np.zeros(len(t) + 1, bool)
        for j in range(len(t) - 399):
            if seen[t[j : j + 400]] > 1:
                gone[j : j + 400] = True
        kept = bytes(c for c, g in zip(t, gone, strict=False) if not g)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(t), gone.sum(), (np.diff(gone.astype(int), prepend=0) > 0).sum())
        assert bytes(found[i].kept) == kept


def test_packing(spark, odd_texts):
    texts, words = [*odd_texts, *(prose(i, 900) for i in range(30))], vocabulary("word_bpe_49k.json")
    pieces = packing.number_sequences(written(packing.pack_documents(docs(spark, texts), words, 2, 512), "pieces")).collect()
    whole, windows = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(whole.setdefault(p.doc_id, b""))
        whole[p.doc_id] += bytes(p.ids)
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(windows) == list(range(len(windows)))
    for window in windows.values():
        assert [o for o, _ in sorted(window)] == [sum(n for _, n in sorted(window)[:i]) for i in range(len(window))]
        assert sum(n for _, n in window) <= 512
    plain = encoder(words).tokenizer
    for i, t in enumerate(texts):
        assert np.frombuffer(whole[i], "<u4").tolist() == [*plain.encode(t or "", add_special_tokens=False).ids, 2]
    assert len(windows) <= sum(map(len, whole.values())) / 4 / 512 + 3  # one unfilled window for each slice


def test_sum_of_squares_prefers_scarce_levels():
    windows = packing.SumOfSquares(10)
    assert windows.place("a", 6) is None and windows.place("b", 6) is None
    assert windows.place("c", 4) == ["b", "c"]


def test_token_files(spark, odd_texts):
    segments = written(token_files.encode_documents(docs(spark, odd_texts), vocabulary("byte_bpe_50k.json"), 0), "tokens")
    rows = token_files.read_documents(segments).join(token_files.segment_starts(segments), ["part", "segment"]).orderBy("doc_id").collect()
    plain, total = encoder(vocabulary("byte_bpe_50k.json")).tokenizer, 0
    for row, text in zip(rows, odd_texts, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0] and row.first + row.start == total
        total += len(ids)


@pytest.mark.parametrize("ids", [[], [5], [7] * 600, list(range(2000)), [0, 2**32 - 1] * 700, [3] * 511 + [2**31]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    data = token_files.encode_blocks(ids)
    assert (token_files.decode_blocks(data) == ids).all()
    assert (token_files.decode_blocks(data, 1, 2) == ids[512:1024]).all()


def test_page_texts(spark):
    page = "<html><head><title>t</title><script>if(a<b){'</p>'}</script></head><body><nav><a href=x>Home</a></nav>{}<footer>f</footer></body>"
    article = "<article><h1>A &amp; B</h1><p>one <b>two</b><br>\n three<p>four</article><div class='comments'>nice</div>"
    rows = [
        (0, "http://h/a/1", page.replace("{}", article)), (1, "http://h/a/2", page.replace("{}", article)),
        (2, "http://i/1", "<p>Site of things<p>first text<p>All rights"), (3, "http://i/2", "<p>Site of things<p>second text<p>All rights"),
        (4, None, None), (5, "http://j/", ""), (6, "http://k/", "<article><p>cut off &lt;here"), (7, "no url", "plain"),
    ]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    text = "A & B\n\none two three\n\nfour"
    assert {r.page_id: r.text for r in found} == {0: text, 1: text, 2: "first text", 3: "second text", 4: "", 5: "", 6: "cut off <here", 7: "plain"}


def test_copied_pages_keep_their_text(spark):
    page = "<p>Site of things<p>{} text<p>All rights"
    texts = {("h", 1): "first", ("h", 2): "first", ("h", 3): "first", ("h", 4): "second", ("i", 5): "only", ("i", 6): "only"}
    rows = [(i, f"http://{host}/a?copy={i}", page.format(text)) for (host, i), text in texts.items()]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    only = "Site of things\n\nonly text\n\nAll rights"
    assert {r.page_id: r.text for r in found} == {1: "first text", 2: "first text", 3: "first text", 4: "second text", 5: only, 6: only}


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "content_with_sidebar", "header-less"])
def test_names_that_only_mention_furniture_are_text(name):
    assert page_text.text_lines(f"<div class='{name}'><article>text</article></div>") == [("text", True)]


@pytest.mark.parametrize("name", ["ad", "ad-300x250", "x left-sidebar", "site-header", "comments_area", "related-posts", "site-header__nav", "cookie-notice", "navbar"])
def test_names_of_furniture(name):
    assert page_text.text_lines(f"<div class='{name}'>beside</div><p>text") == [("text", False)]


def test_header_of_an_article_is_text():
    page = "<div class='entry-header'>Site</div><article><div class='entry-header'>Headline</div><div class='share-buttons'>Share</div>text</article>"
    assert page_text.text_lines(page) == [("Headline", True), ("text", True)]


def labelled(n, change):
    texts = [prose(i, 60) for i in range(n)]
    return [change(t) if i % 3 == 0 else t for i, t in enumerate(texts)], np.array([i % 3 == 0 for i in range(n)], int)


def test_toxicity_on_held_out_texts():
    texts, toxic = labelled(600, lambda t: t[:100] + " blockheaded" + random.Random(t).choice(["ly", "", "ness"]) + t[100:])
    model = toxicity.fit(texts[:400], toxic[:400])
    assert ((model.score(texts[400:]) > 0.5) == toxic[400:]).mean() > 0.97


@pytest.mark.parametrize(("score", "staying"), [(0.2, 2), (0.4, 0)])
def test_pipeline_drops_what_counts_as_toxic(spark, monkeypatch, tmp_path, score, staying):
    spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    model = toxicity.ToxicityModel(np.zeros(1 << toxicity.BITS), float(np.log(score / (1 - score))))
    monkeypatch.setattr(toxicity, "learn_toxicity", lambda labelled: model)
    assert stages.drop_toxic(spark, docs(spark, ["one text", "another"]), str(tmp_path)).count() == staying


def test_quality_on_held_out_texts():
    texts, poor = labelled(600, lambda t: t.replace(" ", "$$ ") if len(t) % 2 else " ".join(w + " " + w for w in t.split()))
    model = quality.fit(texts[:400], 1 - poor[:400])
    assert ((model.score(texts[400:]) > 0.5) == 1 - poor[400:]).mean() > 0.97


def test_languages_on_held_out_texts(spark):
    r = random.Random(1)
    kinds = {"aa": "ka to mi ne", "bb": "str ung ich ver", "cc": "ção lho que ão"}
    texts = [(k, " ".join("".join(r.choices(v.split(), k=2)) for _ in range(30))) for k, v in kinds.items() for _ in range(60)]
    r.shuffle(texts)
    model = language.fit([t for _, t in texts[:120]], np.array([k for k, _ in texts[:120]], object))
    found = language.identify_language(docs(spark, [*(t for _, t in texts[120:]), None, "123 !", ""]), model).orderBy("doc_id").collect()
    assert [x.lang_pred for x in found] == [*(k for k, _ in texts[120:]), "und", "und", "und"]


def test_empty_tables(spark):
    none, benchmark = docs(spark, []), spark.createDataFrame([], "item_id long, text string")
    words = vocabulary("word_bpe_49k.json")
    assert exact_copies.exact_copies(none).count() == near_copies.near_copies(none).count() == 0
    assert contamination.contamination(none, benchmark).count() == repeated_passages.without_repeats(none).count() == 0
    assert packing.number_sequences(written(packing.pack_documents(none, words, 2), "none")).count() == 0
    assert written(token_files.encode_documents(none, words, 2), "none").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.page_texts(pages).count() == 0
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none.withColumn("toxic", F.lit(1)))).count() == 0
    assert quality.score_quality(none, quality.learn_quality(none.withColumn("quality", F.lit(1)))).count() == 0
    assert language.identify_language(none, language.learn_languages(none.withColumn("lang", F.lit("x")))).count() == 0
