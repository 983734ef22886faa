"""Near copies by improved consistent weighted sampling over TF-IDF word shingles.

* A text is a weighted set of five-word shingles: how often the shingle occurs in it,
  times an inverse document frequency that is 1 for all but common shingles.
* Each text gets samples that two texts share with a probability equal to their
  weighted Jaccard similarity. Samples are joined to bands; texts with a band in common
  are candidates.
* In each band's bucket every text is compared with the bucket's most central text,
  so a bucket of n texts costs n comparisons, not n squared. The true weighted Jaccard
  similarity decides.
* Two texts of a large family can be near copies without being near the central text.
  So where texts of different classes are left in a bucket, all pairs of them that can be near
  copies are compared: such texts share some of the rarest shingles that make up the first fifth
  of their weight, and have little else that is as rare.
* Linked texts form classes. Exact copies are folded to one text first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.arrow_text import BLOCK, as_text, blocks_of, buffer_of, owners_of, piece_hashes, ranges, sliced, words_of
from tarmac.llm.components import stars
from tarmac.session import cut_lineage, frees_shuffles, new_work_dir, stored
from tarmac.sources.tables import read_table

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
#: A shingle is common if it is in more than this share of the texts, and in more than COMMON_LEAST of them.
COMMON_SHARE, COMMON_LEAST = 0.2, 50
#: Not lower, so that texts which are alike by plain counting stay alike where one large family makes up the table.
LEAST_WEIGHT = 0.7
#: Shingles are counted in this many buckets; the count of a bucket is never under that of its shingles.
COUNTERS = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([2 * k + 1 for k in range(WIDTH)], np.uint64) * _MIX | np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text in order, as hashes, and the texts' edges.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words, edges = words_of(texts)
    word = piece_hashes(*buffer_of(words)) if len(words) else np.zeros(0, np.uint64)
    n, sizes = max(0, len(word) - WIDTH + 1), np.diff(edges)
    flat = np.zeros(len(word), np.uint64)
    for k, factor in enumerate(_FACTORS):
        flat[:n] += word[k:n + k] * factor
    counts = np.where(sizes < WIDTH, np.minimum(sizes, 1), sizes - WIDTH + 1)
    for i in np.flatnonzero((sizes > 0) & (sizes < WIDTH)):
        own = word[edges[i]:edges[i + 1]]
        flat[edges[i]] = (own * _FACTORS[:len(own)]).sum(dtype=np.uint64)
    return _mixed(flat[ranges(edges[:-1], counts)]), np.append(0, np.cumsum(counts))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, how often each occurs, and the texts' edges."""
    flat, edges = shingle_hashes(texts)
    owner = owners_of(edges)
    order = np.argsort((flat >> np.uint64(24)) | (owner.astype(np.uint64) << np.uint64(40)))
    flat, owner = flat[order], owner[order]
    new = np.append(True, (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1]))[:len(flat)]
    times = np.diff(np.append(np.flatnonzero(new), len(flat)))
    return flat[new], times, np.searchsorted(owner[new], np.arange(len(edges)))


def _counters(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(20)) & np.uint64(COUNTERS - 1)).astype(np.int64)


def _weights(hashes: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return times * idf[_counters(hashes)]


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fixed draws of r, beta and log c, and a multiplier for each sample."""
    rng = np.random.Generator(np.random.PCG64(5))
    return (rng.gamma(2, 1, 1 << 12), rng.random(1 << 12), np.log(rng.gamma(2, 1, 1 << 16)),
            rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1))


def band_keys(hashes: np.ndarray, weights: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of keys for each text that has shingles: its bands, then each two neighbouring bands.

    Double bands separate the texts that are closest to each other from a large bucket.
    """
    r, beta, log_c, factors = _draws()
    plain = r * (beta - 1)
    edges = np.append(edges[:-1][np.diff(edges) > 0], edges[-1])
    keys = np.zeros((len(edges) - 1, BANDS), np.uint64)
    for low, high in blocks_of(edges, BLOCK):
        own, first, found = slice(edges[low], edges[high]), edges[low:high] - edges[low], keys[low:high]
        other = np.flatnonzero(weights[own] != 1)
        log_s = np.log(weights[own][other])
        value, part, place = (np.empty(edges[high] - edges[low], kind) for kind in (float, float, np.int64))
        for k, factor in enumerate(factors):
            h = hashes[own] * factor
            np.take(log_c, np.right_shift(h, np.uint64(48), out=place.view(np.uint64)).view(np.int64), out=value, mode="clip")
            pair = ((h >> np.uint64(36)) & np.uint64(0xFFF)).view(np.int64)
            value += np.take(plain, pair, out=part, mode="clip")
            # The low bits only tell apart shingles that share their draws.
            value += np.multiply(np.bitwise_and(h.view(np.int64), 0xFFFFFF, out=place), 2.0 ** -44, out=part)
            if len(other):
                r_o, beta_o = r[pair[other]], beta[pair[other]]
                value[other] -= r_o * np.floor(log_s / r_o + beta_o)
            least = np.minimum.reduceat(value, first).view(np.uint64)
            found[:, k // ROWS] = _mixed(found[:, k // ROWS] + least * _MIX + np.uint64(k + 1))
    return np.hstack([keys, _mixed(keys + np.roll(keys, 1, axis=1) * _MIX)]).view(np.int64)


def similarity(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 0 if one has no words."""
    sides = []
    for texts in (left, right):
        hashes, times, edges = shingles(texts)
        owner = owners_of(edges)
        sides.append((_mixed(hashes + owner.astype(np.uint64) * _MIX), _weights(hashes, times, idf), owner))
    (a, wa, oa), (b, wb, ob) = sides
    _, ia, ib = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount(oa[ia], np.minimum(wa[ia], wb[ib]), minlength=len(left))
    total = np.bincount(oa, wa, minlength=len(left)) + np.bincount(ob, wb, minlength=len(left))
    return shared / np.maximum(total - shared, 1e-12)


def _first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        hashes, edges = shingle_hashes(as_text(batch.column("text")))
        full = np.diff(edges) > 0
        if full.any():
            least = np.minimum.reduceat(hashes, edges[:-1][full]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").filter(pa.array(full)), batch.column("copy").filter(pa.array(full)),
                 pa.array(least)], names=["doc_id", "copy", "anchor"])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in sliced(batches, "text"):
        hashes, _, _ = shingles(as_text(batch.column("text")))
        total += np.bincount(_counters(hashes), minlength=COUNTERS)
    full = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], names=["counter", "n"])


def shingle_idf(texts: DataFrame) -> np.ndarray:
    """Weight factor for each shingle counter; ``texts`` are those with ``counted`` set.

    1 for shingles that are not common, then falling with the logarithm of the count. The
    table has a fixed size: only counters over the limit leave the executors.
    """
    counted = texts.where("counted")
    n = counted.count()
    limit = max(COMMON_LEAST, COMMON_SHARE * n)
    common = (counted.select("text").mapInArrow(_count_shingles, "counter long, n long")
              .groupBy("counter").agg(F.sum("n").alias("n")).where(F.col("n") > limit).toPandas())
    idf = np.ones(COUNTERS)
    share = np.log(n / np.minimum(common["n"], n)) / np.log(n / limit) if len(common) else 1
    idf[common["counter"]] = np.maximum(LEAST_WEIGHT, share)
    return idf


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``: each text a of a bucket with the bucket's most central text b.

    ``shared`` holds ``key, a, n``: the texts of each bucket of n. A text is central if its
    buckets are large, as those of a text are that others were made from.
    """
    rated = shared.join(shared.groupBy("a").agg(F.sum("n").alias("score")), "a")
    top = rated.groupBy("key").agg((-F.max(F.struct("score", (-F.col("a")).alias("b")))["b"]).alias("b"))
    return shared.join(top, "key").select("a", "b").where("a <> b").distinct()


def _with_class(texts: DataFrame, classes: DataFrame, text: str = "a", name: str = "component") -> DataFrame:
    """``texts`` with the class of the column ``text``; a text without links is a class of its own."""
    return (texts.join(classes.toDF(text, "_class"), text, "left")
            .withColumn(name, F.coalesce("_class", text)).drop("_class"))


def _of_two_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose texts are of different classes, with both classes as ``low`` and ``high``."""
    both = _with_class(_with_class(pairs, classes), classes, "b", "component_b")
    return (both.withColumn("low", F.least("component", "component_b")).withColumn("high", F.greatest("component", "component_b"))
            .where("low < high").drop("component", "component_b"))


def _unsettled(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts ``a`` of the buckets that hold several classes. The two texts of a bucket of two were compared."""
    texts = _with_class(shared.where("n > 2").select("key", "a"), classes)
    mixed = texts.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return texts.join(mixed, "key", "left_semi").select("a").distinct()


def _rarest_shingles(shingled: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each text, up to more than ``1 - threshold`` of its weight, without those of one text only.

    ``shingled`` holds ``a, key, weight``. All texts order their shingles alike, by the number of
    texts that hold them, so two that share none of these are under the threshold. ``left`` is the
    weight of the shingle and all that follow, ``total`` that of the text.
    """
    held = shingled.groupBy("key").agg(F.count("*").alias("held"))
    text = Window.partitionBy("a")
    following = text.orderBy(F.desc("held"), F.desc("key")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (shingled.join(held, "key")
            .select("a", "key", "held", F.sum("weight").over(following).alias("left"), F.sum("weight").over(text).alias("total"))
            .where((F.col("left") >= threshold * F.col("total") - 1e-6) & (F.col("held") > 1)).drop("held"))


def _possible_pairs(rare: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``(a, b)`` of texts of different classes that can be near copies, with ``most``: their greatest similarity.

    ``rare`` has the rarest shingles of each text and its ``component``. Two texts share no more than
    what is left of either from their first common shingle on. No crowd is too large: a text that can't
    reach any other by a shingle is left out there first, and two texts of a shingle's main class never meet.
    """
    keys = (rare.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.mode("component").alias("main"),
                                    F.max(F.col("left") / F.col("total")).alias("share")).where("x < y").select("key", "main", "share"))
    near = rare.join(keys, "key").where(
        F.col("left") * (1 + threshold - threshold / F.col("share")) >= threshold * F.col("total") - 1e-6)
    other = near.select("key", *(F.col(c).alias(f"{c}_b") for c in ("a", "component", "left", "total")))
    shared = F.least("left", "left_b")
    return (near.where("component <> main").join(other, "key")
            .where((F.col("component") != F.col("component_b"))
                   & (shared * (1 + threshold) >= threshold * (F.col("total") + F.col("total_b")) - 1e-6))
            .groupBy(F.greatest("a", "a_b").alias("a"), F.least("a", "a_b").alias("b"))
            .agg(F.max(shared / (F.col("total") + F.col("total_b") - shared)).alias("most")))


@frees_shuffles
def near_copy_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)`` for every document: the least id among its copies and near copies.

    Equal texts are always of one class. Null, empty and wordless texts are alike to
    nothing and keep their own id. Rows that repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    prints = cut_lineage(docs.withColumn("copy", F.unhex(F.md5("text"))).mapInArrow(
        _first_shingles, "doc_id long, copy binary, anchor long"))
    folded = prints.groupBy("copy", "anchor").agg(F.min("doc_id").alias("doc_id"))
    firsts = folded.groupBy("anchor").agg(F.min("doc_id").alias("first"))
    # Near copies mostly share their least shingle; counting one of them keeps their own text from being common.
    chosen = folded.join(firsts, "anchor").select("doc_id", (F.col("doc_id") == F.col("first")).alias("counted"))
    folder = new_work_dir(spark, "near-copies")
    docs.join(chosen, "doc_id").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    idf = shingle_idf(texts)
    shared_idf = spark.sparkContext.broadcast(idf)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            hashes, times, edges = shingles(as_text(batch.column("text")))
            keys = band_keys(hashes, _weights(hashes, times, shared_idf.value), edges)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[np.diff(edges) > 0]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, 2 * BANDS)), pa.array(keys.ravel())],
                                             names=["a", "key"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = similarity(as_text(batch.column("text")), as_text(batch.column("other")), shared_idf.value)
            keep = pa.array(found >= threshold)
            yield pa.RecordBatch.from_arrays([batch.column("low").filter(keep), batch.column("high").filter(keep)],
                                             names=["a", "b"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            hashes, times, edges = shingles(as_text(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners_of(edges))), pa.array(hashes.view(np.int64)),
                 pa.array(_weights(hashes, times, shared_idf.value))], names=["a", "key", "weight"])

    texts.select("doc_id", "text").mapInArrow(sign, "a long, key long").write.parquet(f"{folder}/bands")
    buckets = spark.read.parquet(f"{folder}/bands")
    shared = cut_lineage(buckets.join(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    pairs = stored(_candidates(shared), f"{folder}/pairs")
    # Only texts of a pair are dealt out again.
    paired = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id")
    texts.select("doc_id", "text").join(paired, "doc_id", "left_semi").write.parquet(f"{folder}/paired")
    paired = spark.read.parquet(f"{folder}/paired")
    left = paired.select(F.col("doc_id").alias("a"), "text")
    right = paired.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))

    def linked(pairs: DataFrame) -> DataFrame:
        """Stars of the classes ``low`` and ``high`` of those pairs that are near copies."""
        return stars(pairs.select("a", "b", "low", "high").join(left, "a").join(right, "b").mapInArrow(verify, "a long, b long"))

    classes = linked(pairs.select("a", "b", F.col("a").alias("low"), F.col("b").alias("high")))
    unsettled = stored(_unsettled(shared, classes), f"{folder}/unsettled")
    if not unsettled.isEmpty():
        shingled = paired.join(unsettled.toDF("doc_id"), "doc_id", "left_semi").mapInArrow(weigh, "a long, key long, weight double")
        rare = stored(_with_class(_rarest_shingles(stored(shingled, f"{folder}/shingled"), threshold), classes), f"{folder}/rare")
        compared = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        possible = stored(_possible_pairs(rare, threshold).join(compared, ["a", "b"], "left_anti"), f"{folder}/possible")
        # The likeliest pair of two classes mostly links them, and then their other pairs need no look.
        first = stored(_of_two_classes(possible, classes).groupBy("low", "high")
                       .agg(F.max_by(F.struct("a", "b"), "most").alias("pair")).select("pair.*"), f"{folder}/first")
        for number, chosen in enumerate((first, possible.join(first, ["a", "b"], "left_anti"))):
            # Only classes are linked here, so their texts' links need not be followed again.
            merged = linked(_of_two_classes(chosen, classes))
            moved = classes.join(merged.toDF("b", "into"), "b", "left").select("a", F.coalesce("into", "b").alias("b"))
            classes = stored(moved.union(merged), f"{folder}/classes-{number}")
        for name in ("shingled", "rare", "possible", "first"):
            spark.range(0).write.mode("overwrite").parquet(f"{folder}/{name}")
    # The result reads none of these any more; empty tables take their place, so that they free the disk.
    for name in ("texts", "bands", "pairs", "paired", "unsettled"):
        spark.range(0).write.mode("overwrite").parquet(f"{folder}/{name}")
    copies = prints.join(folded.select("copy", F.col("doc_id").alias("node")), "copy")
    found = (copies.join(classes.toDF("node", "component"), "node", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("class_id")))
    return (docs.select("doc_id").distinct().join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    return near_copy_classes(read_table(spark, root, "documents"))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without their near copies: of each class the one with the least id stays.

    A document is its id and text: rows that repeat both count once, rows that share only the
    id are told apart. A null id is greater than all others. Null and empty texts stay.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    classes = near_copy_classes(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    ids = rows.select("key", F.coalesce("row.doc_id", F.lit((1 << 63) - 1)).alias("id")).distinct()
    kept = (classes.withColumnRenamed("doc_id", "key").join(ids, "key").groupBy("class_id")
            .agg(F.min(F.struct("id", "key"))["key"].alias("key")))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
