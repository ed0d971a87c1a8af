"""Find benchmark passages in documents with SimHash fingerprints.

A document is compared window by window, each as long as the benchmark item it
may hold.  Only windows that share a run of ``SHINGLE`` words with some item
are fingerprinted: any other window has similarity 0.  The shared run also
says where in the document the item would begin.  Windows with the same words
are fingerprinted once, however many documents hold them.

Two 64-bit fingerprints within ``RADIUS`` bits agree in at least one of
``RADIUS`` + 1 blocks of bits, so an equality join on the blocks finds every
such pair.  Blocks of so few bits also agree by chance; a pair must therefore
share one of the first runs in hash order too, which all pairs that are similar
enough do.  The pairs found are verified with the exact weighted similarity of
their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.storage import new_work_dir, save_table

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
BITS = 64
MAX_BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case words; null gives an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def shingle_rows(rows: DataFrame, words: str) -> DataFrame:
    """One row per run of ``SHINGLE`` words: its first word ``at`` and its hash ``shingle``.

    Shorter texts give one row without a hash.  Only places are exploded: the
    hashes are then part of the generated code.  (The outer form keeps the
    optimizer from filtering on the array, which would compute it twice.)
    """
    runs = F.size(words) - SHINGLE
    rows = rows.withColumn("word_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    rows = rows.withColumn("at", F.explode_outer(F.when(runs >= 0, F.sequence(F.lit(0), runs))))
    run = F.xxhash64(*[F.get("word_hashes", F.col("at") + k) for k in range(SHINGLE)])
    return rows.withColumn("shingle", F.when(F.col("at").isNotNull(), run)).drop("word_hashes")


def digest_of(words: Column) -> Column:
    return F.sha2(F.array_join(words, " "), 256)


def _block(b: int, blocks: int) -> tuple[int, int]:
    """First bit and width of block ``b`` of ``blocks``."""
    first = b * BITS // blocks
    return first, (b + 1) * BITS // blocks - first


def simhash(hashes: Column) -> Column:
    """Bit i is set when more of the hashes have bit i set than not."""
    def bit(i: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, i).cast("int"))
        return ones * 2 > F.size(hashes)

    return F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.when(bit(i), "1").otherwise("0"))


def first_runs(hashes: Column, similarity: float) -> Column:
    """The first runs of ``SHINGLE`` words in the order of their hashes.

    A text of n runs shares at least ``similarity`` * n of them with any text
    that similar, so two such texts have one of their first
    n - ``similarity`` * n + 1 runs in common.
    """
    runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - SHINGLE + 1), lambda i: F.xxhash64(F.slice(hashes, i, SHINGLE)))
    n = F.size(hashes) - SHINGLE + 1
    needed = F.ceil(n * similarity - 1e-9).cast("int")
    return F.array_distinct(F.slice(F.sort_array(runs), 1, n - needed + 1))


def index_keys(rows: DataFrame, key: str, words: str, radius: int, similarity: float) -> DataFrame:
    """One row per block of the fingerprint and first run: the place ``block``, its ``bits`` and the ``run``."""
    rows = rows.select(key, "length", F.transform(words, lambda w: F.xxhash64(w)).alias("word_hashes"))
    rows = rows.withColumn("fingerprint", F.array_join(simhash(F.col("word_hashes")), ""))
    parts = [F.substring("fingerprint", first + 1, width) for first, width in (_block(b, radius + 1) for b in range(radius + 1))]
    rows = rows.select(key, "length", F.array(*parts).alias("parts"), F.explode(first_runs(F.col("word_hashes"), similarity)).alias("run"))
    return rows.select(key, "length", "run", F.posexplode("parts").alias("block", "bits"))


def _shared_runs(texts: DataFrame, anchors: DataFrame, broadcast: bool) -> DataFrame:
    """Every place of a text where an item's run begins, with the text's words.

    Few anchors are broadcast.  Many are joined by a shuffle that carries the
    places alone; the words join those texts that hold a run.
    """
    if broadcast:
        return shingle_rows(texts, "words").join(F.broadcast(anchors), "shingle")
    texts = texts.withColumn("text_key", digest_of(F.col("words")))
    places = shingle_rows(texts, "words").select("text_key", "at", "shingle").join(anchors, "shingle").distinct()
    return places.join(texts, "text_key")


def _counted(rows: DataFrame, key: str, words: str) -> DataFrame:
    return shingle_rows(rows.select(key, words), words).groupBy(key, "shingle").agg(F.count("*").alias(f"n_{key}"))


def contaminated_windows(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY, radius: int = RADIUS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Benchmark items found in documents: one row per (document, item).

    ``similarity`` is that of the best window: the sum over shingles of the
    smaller number of occurrences, divided by the sum of the larger.
    ``start_word`` is the first word (from 0) of the earliest best window.
    Windows are as long as the item; one that the end of a document cuts short
    counts only where a shared run puts the item's first word.
    Words compare without regard to case and white space.  Null or empty texts
    and items of under five words match nothing; repeated items and documents
    count once.
    """
    spark = docs.sparkSession
    items = benchmark.select(benchmark[item_col].alias("item"), words_of(benchmark[item_text_col]).alias("item_words"))
    items = items.where(F.size("item_words") >= SHINGLE).dropDuplicates()
    items = items.select("item", digest_of(F.col("item_words")).alias("item_key"), F.size("item_words").alias("length"), "item_words")
    items = save_table(items, new_work_dir(spark, "benchmark-items"))

    # Where an item would begin, relative to a shingle of it: items that share text share rows.
    anchors = shingle_rows(items, "item_words").select("length", F.col("at").alias("place"), "shingle").distinct()
    anchors = save_table(anchors, new_work_dir(spark, "benchmark-anchors"))
    texts = docs.select(docs[id_col].alias("doc"), words_of(docs[text_col]).alias("words"))
    hits = _shared_runs(texts, anchors, anchors.count() <= max_broadcast_rows)
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    windows = hits.select("doc", start.alias("start"), "length", F.slice("words", start + 1, F.col("length")).alias("window_words"))
    windows = (
        windows.withColumn("window", digest_of(F.col("window_words")))
        .groupBy("doc", "start", "length", "window").agg(F.first("window_words").alias("window_words"))
    )
    windows = save_table(windows, new_work_dir(spark, "benchmark-windows"))
    distinct = windows.groupBy("window", "length").agg(F.first("window_words").alias("window_words"))

    candidates = (
        index_keys(distinct, "window", "window_words", radius, similarity)
        .join(index_keys(items.dropDuplicates(["item_key"]), "item_key", "item_words", radius, similarity), ["length", "run", "block", "bits"])
        .select("window", "item_key").distinct()
    )
    in_window = _counted(distinct.dropDuplicates(["window"]), "window", "window_words")
    in_item = _counted(items.dropDuplicates(["item_key"]), "item_key", "item_words")
    totals = in_window.groupBy("window").agg(F.sum("n_window").alias("window_total"))
    item_totals = in_item.groupBy("item_key").agg(F.sum("n_item_key").alias("item_total"))
    common = (
        candidates.join(in_window, "window").join(in_item, ["item_key", "shingle"])
        .groupBy("window", "item_key").agg(F.sum(F.least("n_window", "n_item_key")).alias("common"))
    )
    score = F.col("common") / (F.col("window_total") + F.col("item_total") - F.col("common"))
    verified = (
        common.join(totals, "window").join(item_totals, "item_key")
        .select("window", "item_key", score.alias("similarity")).where(F.col("similarity") >= similarity)
        .join(items.select("item_key", "item"), "item_key")
    )
    return (
        windows.join(verified, "window")
        .groupBy("doc", "item")
        .agg(F.max("similarity").alias("similarity"), F.max_by("start", F.struct(F.col("similarity"), -F.col("start"))).alias("start_word"))
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "similarity", "start_word")
    )
