"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A text is a bag of runs of five words, each with how often it occurs. Every shingle carries
Poisson processes over (time, weight): one for the weights 0 to 1, one for 1 to 2, 2 to 4, and
so on. A shingle of weight w uses the points below w, so two texts see the same points up to
the smaller of their weights. The earliest point in each place of the signature agrees with a
probability that is the weighted Jaccard similarity. Signatures are cut into bands; texts
that agree in a band are compared exactly, shingle by shingle: first with one text of their
bucket, then texts that met there and are still in different groups if they share a rare shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from trustframe.llm.hashing import mix, shingle_hashes
from trustframe.llm.tables import batches, text_key, written
from trustframe.operators.flags import join_groups
from trustframe.operators.graph import components

LEAST_SIMILARITY = 0.8
BANDS, ROWS = 32, 8
PLACES = BANDS * ROWS
KEY_BITS = 44  # of a shingle's hash; the rest of 64 bits numbers the texts of a batch
COUNTERS = 1 << 20  # of shingles, to tell rare ones from common ones
SIGNED = "doc_id long, a long, b long, text_key binary, bands array<long>"


def shingle_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight) for each different shingle of each text."""
    text, hashes = shingle_hashes(texts)
    pairs, weight = np.unique(text.astype(np.uint64) << np.uint64(KEY_BITS) | hashes >> np.uint64(64 - KEY_BITS), return_counts=True)
    return (pairs >> np.uint64(KEY_BITS)).astype(np.int64), pairs & np.uint64((1 << KEY_BITS) - 1), weight


def bag_min_hash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, places: int = PLACES) -> np.ndarray:
    """A row of ``places`` times per text; the row of a text without shingles is infinite.

    All processes of the batch advance together, and one ends once its time is past the latest
    time that its text still needs.
    """
    levels = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0)
    width = np.maximum(low, 1)
    text, room = text[owner], (weight[owner] - low) / width  # room over 1: all points count
    seed = mix(shingle[owner] * np.uint64(64) + level.astype(np.uint64) + np.uint64(1))
    first = np.full(n_texts * places, np.inf)
    time, done, count = np.zeros(len(text)), 0, 8
    while len(text):
        numbers = np.arange(done + 1, done + count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(seed[:, None] + numbers)
        gaps = -np.log((random >> np.uint64(12)).astype(np.float64) * 2.0**-52 + 2.0**-53) / width[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        other = mix(random)
        used = (other >> np.uint64(32)).astype(np.float64) * 2.0**-32 < room[:, None]
        place = text[:, None] * places + (other & np.uint64(0xFFFFFFFF)).astype(np.int64) % places
        np.minimum.at(first, place[used], times[used])
        time, done, count = times[:, -1], done + count, min(2 * count, 256)
        active = time < first.reshape(n_texts, places).max(axis=1)[text]
        text, room, seed, width, time = text[active], room[active], seed[active], width[active], time[active]
    return first.reshape(n_texts, places)


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit number per text and band."""
    values = mix(signatures.astype(np.float32).view(np.uint32)).reshape(len(signatures), BANDS, ROWS)
    total = np.zeros(values.shape[:2], np.uint64)
    for i in range(ROWS):
        total = total * np.uint64(0x100000001B3) + values[:, :, i]
    return mix(total + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def text_keys(texts: list[str]) -> list[bytes | None]:
    """128 bits of each text's words in order; none for a text without words."""
    text, hashes = shingle_hashes(texts)
    counts = np.bincount(text, minlength=len(texts))
    begins = np.cumsum(counts) - counts
    order = (np.arange(len(hashes)) - begins[text]).astype(np.uint64)
    keys = np.zeros((len(texts), 2), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        for i, salt in enumerate((1, 2)):
            keys[full, i] = np.add.reduceat(mix(hashes + mix(order * np.uint64(2) + np.uint64(salt) << np.uint64(1))), begins[full])
    return [k.tobytes() if n else None for k, n in zip(keys, counts, strict=True)]


def _sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = frame["text"].fillna("").tolist()
        for i, j in batches(texts, 500_000):
            bands = band_hashes(bag_min_hash(*shingle_bags(texts[i:j]), j - i))
            own = frame.iloc[i:j][["doc_id", "a", "b"]].astype({"doc_id": "Int64"})
            yield own.assign(text_key=text_keys(texts[i:j]), bands=list(bands))


def _shingle_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bags as sorted 32-bit numbers: the second occurrence of a shingle is another number than the first."""
    for frame in frames:
        texts = frame["text"].fillna("").tolist()
        for a, b in batches(texts):
            text, shingle, weight = shingle_bags(texts[a:b])
            owner = np.repeat(np.arange(len(text)), weight)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(weight) - weight, weight)
            members = mix(shingle[owner] + mix(number.astype(np.uint64))) >> np.uint64(32)
            own = np.split(members.astype("<u4"), np.searchsorted(text[owner], np.arange(1, b - a)))
            yield pd.DataFrame({"text_key": text_keys(texts[a:b]), "bag": [np.sort(x).tobytes() for x in own]})


@F.pandas_udf(DoubleType())
def bag_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two bags."""
    def similarity(x: bytes, y: bytes) -> float:
        x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
        both = np.sort(np.concatenate([x, y]))
        common = int((both[1:] == both[:-1]).sum())
        return common / max(1, len(both) - common)

    return pd.Series([similarity(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


def _links(members: DataFrame) -> DataFrame:
    """Links of each member of a bucket (bucket, id, weight) to its bucket's weightiest member."""
    heads = members.groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("head"), F.count("*").alias("n")).filter("n > 1")
    pairs = members.join(heads, "bucket").select(F.least("id", "head.id").alias("a"), F.greatest("id", "head.id").alias("b"))
    return pairs.filter("a < b").distinct()


def shared_buckets(texts: DataFrame) -> DataFrame:
    """(bucket, id, n) for the ``texts`` (id, bands) of every bucket with n > 1 of them."""
    rows = texts.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    return rows.join(shared, "bucket")


def candidate_links(texts: DataFrame, met: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``texts`` (id, bands) to compare first; ``met`` are their shared buckets.

    In every bucket of a band, the member that shares most with others is compared with each
    of the rest; texts that vary one original find it there. Texts in crowded buckets meet
    again in buckets of two bands, where only closer texts gather. The number of pairs grows with
    the number of texts, not with its square. ``remaining_pairs`` finds what this leaves.
    """
    weights = met.groupBy("id").agg(F.sum("n").alias("weight"), F.max("n").alias("largest"))
    weights = written(weights, "near-copy-weights")
    crowded = texts.join(weights.filter("largest > 2"), "id")
    steps = F.array(*(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i, s=s: F.xxhash64(F.get("bands", i), F.get("bands", (i + s) % BANDS))) for s in (1, 2, 5)))
    closer = crowded.select("id", "weight", F.explode(F.flatten(steps)).alias("bucket"))
    return _links(met.select("bucket", "id").join(weights.select("id", "weight"), "id")).unionAll(_links(closer)).distinct()


def shingle_counts(bags: DataFrame) -> np.ndarray:
    """How many shingles of all ``bags`` fall into each of ``COUNTERS`` slots: a table of fixed size."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["bag"]), "<u4") % COUNTERS, minlength=COUNTERS)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    counted = bags.select("bag").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"]
    return counts


def rare_shingles(bags: DataFrame, least: float) -> DataFrame:
    """(id, group, size, shingle, room): the rarest shingles of each of the ``bags`` (id, group, bag).

    All texts order their shingles alike, by ``shingle_counts``. Two texts with a similarity of ``least`` have their
    first common shingle among those returned, and ``room``, the shingles of a text from there on, is at
    least what they must share. The counts only decide how many texts meet; any order finds all pairs.
    """
    counts = shingle_counts(bags)

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bags = [np.frombuffer(b, "<u4") for b in frame["bag"]]
            size = np.array([len(b) for b in bags], np.int64)
            taken = size - np.ceil(least * size - 1e-6).astype(np.int64) + 1
            first = [b[np.lexsort((b, counts[b % COUNTERS]))][:n].astype(np.int64) for b, n in zip(bags, taken, strict=True)]
            place = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
            own = frame[["id", "group"]].assign(size=size).loc[np.repeat(frame.index, taken)]
            yield own.assign(shingle=np.concatenate([np.empty(0, np.int64), *first]), room=own["size"] - place)

    return bags.mapInPandas(choose, "id long, group long, size long, shingle long, room long")


def remaining_pairs(met: DataFrame, groups: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) to compare of texts of different ``groups`` (id, root), among the texts that met others
    outside their group in a bucket of ``met``.

    Texts are compared only if they share a rare shingle and their sizes and its place still allow a similarity
    of ``least``. Among the texts with a shingle, those outside its largest group are joined with all; texts
    of one group never are, so a large group of copies costs no pairs.
    """
    rows = met.filter("n > 2").select("bucket", "id").join(groups, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("group"))
    rows = written(rows, "near-copy-members")
    mixed = rows.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    texts = join_groups(rows, mixed.select("bucket"), "bucket", "inner").select("id", "group").distinct()
    texts = written(texts.join(bags, "id"), "near-copy-rest")
    rare = written(rare_shingles(texts, least), "rare-shingles")
    sizes = rare.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    mains = sizes.groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("main"), F.count("*").alias("groups")).filter("groups > 1")
    met_again = written(join_groups(rare, mains.select("shingle", F.col("main.group").alias("main")), "shingle", "inner"), "shared-rare-shingles")
    others = met_again.filter("group <> main")
    x, y = others.alias("x"), met_again.alias("y")
    shared = F.least("x.room", "y.room") >= F.lit(least / (1 + least)) * (F.col("x.size") + F.col("y.size")) - 1e-6
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group")) & shared)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def alike(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose ``bags`` (id, bag) have a similarity of ``least`` or more."""
    pairs = pairs.join(bags.select(F.col("id").alias("a"), F.col("bag").alias("x")), "a").join(bags.select(F.col("id").alias("b"), F.col("bag").alias("y")), "b")
    return pairs.select("a", "b", bag_similarity("x", "y").alias("similarity")).filter(F.col("similarity") >= least).select("a", "b")


def near_copies(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose bags of five-word shingles have a weighted
    Jaccard similarity of ``least`` or more, directly or by way of others. Texts are compared if
    their signatures agree in a band, as 997 in 1000 pairs with a similarity of 0.8 do, and more
    of those closer.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower case; a text of
    fewer than five has one shingle. Texts with the same words in the same order are one text
    here, so a large group of copies costs as much as one. Rows without words (null and empty
    texts) are groups of their own. Of a group, the row with the smallest doc_id stays (null
    last). Other columns are ignored; an empty table gives no rows. Returns per row: doc_id,
    keep_id, group_size, kept, and a and b, the ``tables.text_key`` of the text as given, which
    with doc_id finds the row again.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = docs.withColumn("k", text_key(F.col("text"))).select("doc_id", "k.a", "k.b", "text")
    rows = written(keyed.mapInPandas(_sign, SIGNED).withColumn("row", F.monotonically_increasing_id()), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))).alias("first")
    texts = rows.filter("text_key IS NOT NULL").groupBy("text_key").agg(first, F.any_value("bands").alias("bands"))
    texts = written(texts.select("text_key", F.col("first.row").alias("id"), F.col("first.doc_id").alias("doc_id"), "bands"), "different-texts")

    met = written(shared_buckets(texts), "near-copy-buckets")
    links = written(candidate_links(texts.select("id", "bands"), met), "candidate-links")
    wanted = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = texts.select("id", "text_key", F.coalesce("doc_id", F.lit(-1)).alias("wanted_id")).join(wanted, "id")
    again = docs.join(wanted.select("wanted_id").distinct(), F.coalesce("doc_id", F.lit(-1)) == F.col("wanted_id"), "left_semi")
    bags = again.select("text").mapInPandas(_shingle_sets, "text_key binary, bag binary").dropDuplicates(["text_key"])
    bags = written(bags.join(wanted.select("text_key", "id"), "text_key").select("id", "bag"), "shingle-bags")
    close = written(alike(links, bags, least), "links")

    groups = components(close)
    pairs = written(remaining_pairs(met, groups, bags, least), "remaining-pairs")
    more = written(alike(pairs, bags, least), "remaining-links")
    groups = components(groups.filter("id <> root").select(F.col("root").alias("a"), F.col("id").alias("b")).unionAll(more))

    group_of = texts.select("text_key", "id").join(groups, "id", "left")
    group_of = group_of.select("text_key", F.coalesce("root", "id").alias("group"))
    grouped = rows.drop("bands").join(group_of, "text_key", "left").withColumn("group", F.coalesce("group", "row"))
    groups = grouped.groupBy("group").agg(first, F.count("*").alias("group_size"))
    return join_groups(grouped, groups, "group", "inner").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "a", "b"
    )
