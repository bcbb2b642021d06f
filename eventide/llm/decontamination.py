"""Find benchmark items inside documents by SimHash windows and Hamming blocks.

A document is looked at through windows as long as an item. Windows without a single
shingle of any item cannot be similar to one, so only windows aligned with a shared
shingle are fingerprinted. A multi-index over blocks of the fingerprint returns every
item within ``RADIUS`` bits, and exact weighted similarity decides.

Everything here is DataFrame work; no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

from .common import SHINGLE_WORDS, keyed_rows, row_key, small_side

SIMILARITY = 0.8
BLOCKS = 4
BLOCK_BITS = 16
#: Bits that may differ within a block. If every block differed in more, the fingerprints
#: would differ in at least BLOCKS * (BLOCK_RADIUS + 1) bits.
BLOCK_RADIUS = 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order; null for fewer than five."""
    def at(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])

    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), at))


def _fingerprints(shingles: DataFrame, *keys: str) -> DataFrame:
    """SimHash of each group of weighted shingles: a bit is set where the weights of shingles with it prevail."""
    sums = [F.sum(F.when(F.getbit("shingle", F.lit(b)) == 1, F.col("mass")).otherwise(-F.col("mass"))).alias(f"b{b}") for b in range(64)]
    bits = [F.when(F.col(f"b{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")) for b in range(64)]
    return (shingles.groupBy(*keys).agg(*sums, F.sum("mass").alias("total"))
            .select(*keys, "total", reduce(Column.bitwiseOR, bits).alias("fingerprint")))


def _block(fingerprint: str, block: str) -> Column:
    return F.expr(f"shiftright({fingerprint}, {block} * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}")


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Items found in documents: ``doc_id``, ``item_id``, ``start_word``, ``n_words``, ``distance``, ``similarity``, ``text_key``.

    ``benchmark`` has ``item_id`` and ``text``. Similarity is the weighted Jaccard
    similarity of five-word shingles (with counts), where a shingle weighs more the
    fewer items have it. Each document and item is reported once, at its best window.
    Null and empty texts and items of fewer than five words match nothing.
    """
    items = (benchmark.where("item_id is not null and text is not null").select("item_id", plain_words(F.col("text")).alias("words"))
             .select("item_id", F.size("words").alias("n_words"), F.posexplode(word_shingles(F.col("words"))).alias("place", "shingle")))
    items = materialize(items.distinct())
    n_items = items.select("item_id").distinct().count()
    weights = items.groupBy("shingle").agg((F.log1p(F.lit(float(n_items)) / F.count_distinct("item_id"))).alias("weight"))
    rare = F.lit(1.0) * F.log1p(F.lit(float(n_items)))

    texts = docs.select(row_key().alias("key"), plain_words(F.coalesce("text", F.lit(""))).alias("words"))
    places = small_side(items.select("shingle", "place", "n_words").distinct())
    spotted = texts.select("key", F.size("words").alias("size"),
                           F.posexplode(word_shingles(F.col("words"))).alias("at", "shingle")).join(places, "shingle")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("size") - F.col("n_words")))
    windows = materialize(spotted.select("key", start.alias("start_word"), "n_words").distinct())

    window = ["key", "start_word", "n_words"]
    by_text = windows.groupBy("key").agg(F.collect_set(F.struct("start_word", "n_words")).alias("windows"))
    inside = (texts.join(small_side(by_text), "key").dropDuplicates(["key"])
              .select("key", word_shingles(F.col("words")).alias("all"), F.explode("windows").alias("w"))
              .select("key", "w.*", F.explode(F.slice("all", F.col("w.start_word") + 1, F.col("w.n_words") - SHINGLE_WORDS + 1)).alias("shingle"))
              .groupBy(*window, "shingle").count().join(small_side(weights), "shingle", "left")
              .withColumn("weight", F.coalesce("weight", rare)).withColumn("mass", F.col("count") * F.col("weight")))
    inside = materialize(inside)
    item_parts = (items.groupBy("item_id", "n_words", "shingle").count().join(weights, "shingle")
                  .withColumn("mass", F.col("count") * F.col("weight")))

    near = [sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)]
    numbered = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    index = (_fingerprints(item_parts, "item_id", "n_words").select("*", numbered)
             .select("item_id", "n_words", F.col("fingerprint").alias("item_print"), F.col("total").alias("item_total"), "block",
                     F.explode(F.array(*map(F.lit, near))).alias("flip"))
             .withColumn("value", _block("item_print", "block").bitwiseXOR(F.col("flip"))).drop("flip"))
    probes = _fingerprints(inside, *window).select("*", numbered).withColumn("value", _block("fingerprint", "block"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print")))
    pairs = (probes.join(index, ["n_words", "block", "value"]).withColumn("distance", distance).where(F.col("distance") <= RADIUS)
             .select(*window, "total", "item_id", "item_total", "distance").distinct())

    shared = (pairs.join(inside.select(*window, "shingle", "count", "weight"), window)
              .join(item_parts.select("item_id", "shingle", F.col("count").alias("item_count")), ["item_id", "shingle"])
              .groupBy(*window, "item_id", "total", "item_total", "distance")
              .agg(F.sum(F.least("count", "item_count") * F.col("weight")).alias("common")))
    ratio = F.col("common") / (F.col("total") + F.col("item_total") - F.col("common"))
    best = F.max_by(F.struct("start_word", "n_words", "distance", "similarity"), F.struct("similarity", -F.col("start_word"))).alias("best")
    return (shared.withColumn("similarity", ratio).where(F.col("similarity") >= similarity - 1e-9)
            .groupBy("key", "item_id").agg(best).select("key.doc_id", "item_id", "best.*", "key.text_key"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, columns unchanged."""
    leaks = find_leaks(docs, benchmark, similarity).select(F.struct("doc_id", "text_key").alias("key")).distinct()
    return keyed_rows(docs).join(small_side(materialize(leaks)), "key", "left_anti").select("row.*")
