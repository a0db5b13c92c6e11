"""Near-duplicate classes by consistent weighted sampling.

Texts are compared as weighted sets of five-word shingles: a shingle counts by
how often the text holds it and by how rare it is in the corpus (TF-IDF). Two
texts draw the same sample with a probability equal to their weighted Jaccard
similarity. Samples are joined into bands; texts that share a band meet, are
compared by their whole sketches, and then by the exact similarity of their
texts. Links between texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpimart.llm.components import connected_components
from kpimart.llm.shingles import mix, shingle_counts
from kpimart.sources.workspace import stored

BANDS, ROWS = 12, 4
#: Document frequencies are kept in this many cells, so their table has one size for any corpus.
CELLS = 1 << 18
#: Ids are marked in a bitmap of this many bits, so it has one size for any corpus.
ID_BITS = 1 << 26
#: Sketches of texts with a similarity of 0.8 agree in less than this share about 3 times in 10,000.
LIKELY = 0.6
_CELL_BITS = np.uint64(64 - 18)
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(2, -1, 1)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rarity(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of each shingle cell, over all texts.

    It is smoothed by the number of texts: the weight depends on the share of
    texts that hold a shingle, alike at every corpus size, and a shingle of every
    text still has over half the weight of a unique one. Without that, a large
    group of near copies would make its own common text worthless and pull its
    members apart. A cell also counts the other shingles hashed there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(CELLS + 1, np.int64), 0
        for (text,) in _texts(batches):
            hashes, _ = shingle_counts(text)
            np.add.at(seen, (hashes >> _CELL_BITS).astype(np.int64), 1)
            n += 1
        seen[CELLS] = n
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(seen[used])], ["cell", "docs_n"])

    counts = texts.select("text").mapInArrow(count, "cell int, docs_n long").groupBy("cell").agg(F.sum("docs_n").alias("docs_n"))
    table = counts.toArrow()  # CELLS + 1 rows at most
    docs_n = np.zeros(CELLS + 1)
    docs_n[table["cell"].to_numpy()] = table["docs_n"].to_numpy()
    return np.log1p((docs_n[CELLS] + 1) / (docs_n[:CELLS] + docs_n[CELLS] + 1)).astype(np.float32)


def weighted_shingles(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = shingle_counts(text)
    return hashes, counts.astype(np.float32) * idf[(hashes >> _CELL_BITS).astype(np.int64)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the lesser weights over the sum of the greater ones; 0 for two empty sets."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][at_a], b[1][at_b]).sum(dtype=np.float64))
    every = float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - both
    return both / every if every else 0.0


def samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 64-bit sample per row of the sketch.

    For each shingle and row, hashing gives r and c from Gamma(2, 1) and a
    uniform shift; the weight is rounded down on a random logarithmic grid to
    step t, and the least ln c - r (t + 1 - shift) wins. A sample is the winning
    shingle with its step.
    """
    rows = _SEEDS.shape[1]
    best = np.full(rows, np.inf, np.float32)
    out = np.zeros(rows, np.uint64)
    log_weights = np.log(weights)
    low, unit = np.uint64(0xFFFFFF), np.float32(2.0**-24)
    uniform = lambda bits: ((bits & low).astype(np.float32) + np.float32(0.5)) * unit
    for begin in range(0, len(hashes), 1024):
        part = hashes[begin:begin + 1024]
        first, second = part ^ _SEEDS[0], part ^ _SEEDS[1]
        first = (first ^ (first >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        first ^= first >> np.uint64(32)
        second = (second ^ (second >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        second ^= second >> np.uint64(32)
        r = -np.log(uniform(first) * uniform(first >> np.uint64(24)))
        log_c = np.log(-np.log(uniform(second) * uniform(second >> np.uint64(24))))
        shift = ((first >> np.uint64(48)) ^ (second >> np.uint64(48))).astype(np.float32) * np.float32(2.0**-16)
        step = np.floor(log_weights[begin:begin + 1024] / r + shift)
        value = log_c - r * (step + np.float32(1) - shift)
        at = value.argmin(axis=1)
        found = value[np.arange(rows), at]
        better = found < best
        best[better] = found[better]
        out[better] = mix(part[at] ^ step[np.arange(rows), at].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[better]
    return out


def sketches(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Per document: doc_id, a digest of the text, its band keys and its sketch (32 bits a sample).

    Texts without words have no bands.
    """
    shared = texts.sparkSession.sparkContext.broadcast(idf)
    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    bands = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int32()))])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, digest in _texts([batch]):
                hashes, weights = weighted_shingles(text, shared.value)
                drawn = samples(hashes, weights) if len(hashes) else np.empty(0, np.uint64)
                keys = mix((drawn.reshape(-1, ROWS) * factors).sum(axis=1, dtype=np.uint64) ^ bands) if len(drawn) else drawn
                rows.append((doc_id, digest, keys.view(np.int64), drawn.astype(np.uint32).view(np.int32)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    digest = F.unhex(F.md5("text"))
    return texts.select("doc_id", "text", digest.alias("digest")).mapInArrow(
        draw, "doc_id long, digest binary, bands array<long>, sketch array<int>")


def likely_named(rows: DataFrame, named: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose doc_id stands in `column` of `named`, and some others by chance.

    Most texts resemble no other. Taken before a join by doc_id, this keeps them
    out of its shuffle. The ids are marked in a bitmap that every task gets; ids
    that share a bit with a marked one pass too, so the join still has to decide.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    word, place = F.floor(bit / 64), (bit % 64).cast("int")
    marks = named.select(F.col(column).alias("doc_id")).groupBy(word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("marks"))
    return rows.join(F.broadcast(marks), (word == F.col("word")) & (F.getbit("marks", place) == 1), "left_semi")


def alike(pairs: DataFrame, texts: DataFrame, likely: float) -> DataFrame:
    """The pairs (doc_id, leader) whose sketches agree in a share `agree` of at least `likely`."""
    pairs = stored(pairs, "met")
    sketch = texts.select("doc_id", "sketch")
    agree = F.size(F.filter(F.zip_with("a.sketch", "b.sketch", lambda x, y: x == y), lambda same: same)) / F.size("a.sketch")
    return (pairs.join(likely_named(sketch, pairs).alias("a"), "doc_id")
            .join(likely_named(sketch, pairs, "leader").select(F.col("doc_id").alias("leader"), "sketch").alias("b"), "leader")
            .select("doc_id", "leader", agree.alias("agree")).where(F.col("agree") >= likely))


def shared_bands(texts: DataFrame) -> DataFrame:
    """(band, doc_id, n) for each band that n > 1 distinct texts share."""
    met = texts.select("doc_id", F.explode("bands").alias("band"))
    return met.join(met.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band")


def leader_pairs(met: DataFrame, texts: DataFrame, *, passes: int = 2, likely: float = LIKELY, sure: float = 0.85) -> DataFrame:
    """Pairs (doc_id, leader) of distinct texts that share a band and have like sketches.

    Instead of all pairs of a band, each member meets the band's leader: the
    member that meets most texts over all its bands, which is the original where
    copies differ from each other more than from it. Members that surely belong
    to the leader are settled; the others choose another leader, `passes` times.
    This joins large groups at little cost; `pairs_between_classes` has the rest.
    """
    central = met.groupBy("doc_id").agg(F.sum("n").alias("meets"))
    unsettled = stored(met.join(central, "doc_id").select("band", "doc_id", "meets"), "bands")
    pairs = None
    for turn in range(passes):
        leaders = unsettled.groupBy("band").agg(
            F.max(F.struct("meets", (-F.col("doc_id")).alias("id"))).alias("top"), F.count(F.lit(1)).alias("n")
        ).where("n > 1").select("band", (-F.col("top.id")).alias("leader"))
        led = unsettled.join(leaders, "band").where("doc_id != leader")
        compared = stored(alike(led.select("doc_id", "leader").distinct(), texts, likely), "pairs")
        found = compared.select("doc_id", "leader")
        pairs = found if pairs is None else pairs.union(found)
        if turn + 1 < passes:
            settled = compared.where(F.col("agree") >= sure).select("doc_id", "leader")
            unsettled = stored(led.join(settled, ["doc_id", "leader"], "left_anti").select("band", "doc_id", "meets"), "bands")
    return pairs.distinct()


def rare_part(text: str, idf: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a text, up to where the rest weighs less than `threshold` of the whole.

    With each comes the weight of that shingle and all commoner ones; the first
    of these weights is that of the whole text.

    All texts take their shingles in one order, so two texts with a weighted
    Jaccard similarity of at least `threshold` have one of these in common. In a
    copy with more changes than that they are its own changes, not the passages
    that a large group shares.
    """
    hashes, weights = weighted_shingles(text, idf)
    order = np.lexsort((hashes, -idf[(hashes >> _CELL_BITS).astype(np.int64)]))
    rest = np.cumsum(weights[order][::-1], dtype=np.float64)[::-1]
    kept = rest >= 0.9999 * threshold * rest[:1].sum()
    return hashes[order][kept], rest[kept]


def pairs_between_classes(met: DataFrame, texts: DataFrame, classes: DataFrame, whole: DataFrame, idf: np.ndarray,
                          threshold: float, likely: float = LIKELY, block: int = 1024) -> DataFrame:
    """Likely pairs (doc_id, leader) of different classes, whether or not they met a common leader before.

    A link within a class would change nothing, so this takes the texts of bands
    with more than one class. All holders of a shingle of `rare_part` meet if
    they are of different classes and can be similar enough: two texts have in
    common at most what either weighs from their first common shingle on, and
    need `threshold / (1 + threshold)` of their joint weight. So the lighter text
    of a pair needs only the rarest of its rare shingles. The holders of a shingle
    are dealt into blocks of about `block`, and each two blocks meet by themselves.

    classes: (node, component); a text that is not in it is a class of its own.
    whole: (doc_id, text).
    """
    shared = whole.sparkSession.sparkContext.broadcast(idf)
    common = 0.9999 * threshold / (1 + threshold)
    schema = pa.schema([("doc_id", pa.int64()), ("class", pa.int64()), ("shingle", pa.int64()), ("rest", pa.float64()), ("weight", pa.float64())])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, its_class, text in _texts([batch]):
                keys, rest = rare_part(text, shared.value, threshold)
                n = len(keys)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                    np.full(n, doc_id), np.full(n, its_class), keys.view(np.int64), rest, np.full(n, rest[:1].sum()))], schema=schema)

    known = met.select("band", "doc_id").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    mixed = known.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    open_texts = stored(known.join(mixed, "band").select("doc_id", "class").distinct(), "open")
    keys = stored(open_texts.join(likely_named(whole, open_texts), "doc_id").select("doc_id", "class", "text").mapInArrow(
        rare, "doc_id long, class long, shingle long, rest double, weight double"), "shingles")

    lighter = F.col("rest") >= 2 * common * F.col("weight")
    blocks = keys.groupBy("shingle").agg(
        F.ceil(F.count_if(lighter) / block).alias("rows"), F.ceil(F.count(F.lit(1)) / block).alias("columns"),
        F.min("class").alias("low"), F.max("class").alias("high")).where("low < high and rows > 0").drop("low", "high")
    holders = keys.join(blocks, "shingle")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    facts = ["shingle", F.struct("weight", "doc_id").alias("text"), "class", "rest"]
    a = holders.where(lighter).select(*facts, own("rows").alias("row"), every("columns").alias("column")).alias("a")
    b = holders.select(*facts, every("rows").alias("row"), own("columns").alias("column")).alias("b")
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.row") == F.col("b.row")) & (F.col("a.column") == F.col("b.column"))
                   & (F.col("a.class") != F.col("b.class")) & (F.col("a.text") < F.col("b.text"))
                   & (F.least("a.rest", "b.rest") >= common * (F.col("a.text.weight") + F.col("b.text.weight"))))
    ids = ("a.text.doc_id", "b.text.doc_id")
    return alike(pairs.select(F.greatest(*ids).alias("doc_id"), F.least(*ids).alias("leader")).distinct(), texts, likely).select("doc_id", "leader")


def verified_links(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs whose texts have a weighted Jaccard similarity of at least `threshold`."""
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, weighted = None, None
        for batch in batches:
            kept = []
            for doc_id, other, text, leading in _texts([batch]):
                if other != leader:
                    leader, weighted = other, weighted_shingles(leading, shared.value)
                if weighted_jaccard(weighted_shingles(text, shared.value), weighted) >= threshold:
                    kept.append((doc_id, other))
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*kept)], ["doc_id", "leader"])

    pairs = stored(pairs, "pairs")
    both = pairs.join(likely_named(texts, pairs).select("doc_id", "text"), "doc_id").join(
        likely_named(texts, pairs, "leader").select(F.col("doc_id").alias("leader"), F.col("text").alias("leading")), "leader")
    return both.select("doc_id", "leader", "text", "leading").mapInArrow(verify, "doc_id long, leader long")


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every document; a class is named by its least doc_id.

    docs: columns doc_id and text; others are ignored. Equal texts share a
    class, and so do texts linked by a similarity of at least `threshold`. Null
    texts count as empty; empty texts equal each other. Documents with a null
    doc_id come back with a null class. Rows that share a doc_id share a class.
    An empty table gives no rows.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = plain.where("doc_id is not null")
    idf = rarity(texts)
    drawn = stored(sketches(texts, idf), "sketches")
    first = F.min("doc_id").alias("doc_id")
    distinct = stored(drawn.groupBy("digest").agg(first, F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "texts")
    copies = drawn.select(F.col("doc_id").alias("copy"), "digest").join(distinct.select("doc_id", "digest"), "digest")
    met = stored(shared_bands(distinct), "bands")
    links = stored(verified_links(leader_pairs(met, distinct), texts, idf, threshold), "links")
    classes = stored(connected_components(links, "doc_id", "leader"), "classes")
    between = verified_links(pairs_between_classes(met, distinct, classes, texts, idf, threshold), texts, idf, threshold)
    edges = classes.union(between).union(copies.where("copy != doc_id").select("copy", "doc_id"))
    labels = stored(connected_components(edges, "node", "component"), "classes")
    return drawn.select("doc_id").union(plain.where("doc_id is null").select("doc_id")).join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
