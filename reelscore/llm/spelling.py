"""Group words that differ by one letter, such as typing errors and variants.

Words become vectors of letter counts.  One inserted, deleted or replaced
letter moves such a vector by a squared distance of two at most, and touches
at most two of four groups of letters.  So each word is blocked by its counts
within every two of the groups: near words always share a block.  Inside a
block, words are ordered by length, and products of letter-count blocks
(Gram matrices) of equal and adjacent lengths give all squared distances at
once.  Only pairs at most two apart are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import mix64
from reelscore.storage import new_work_dir, save_table

COLUMNS = 32  # letters share a column if their code points agree in the last five bits
# Letters by group, so that each group holds about a fourth of common text.
LETTER_GROUPS = ("ehmgx", "tidyvz", "aslwbqj", "onrucfpk")
BLOCK_WORDS = 16_384
TILE_WORDS = 256
COMPARED_LETTERS = 4 << 20


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word): every run of Latin letters in every text, A-Z lower-cased.

    A null text has no words.  Letters are A-Z, a-z and U+00C0 to U+00FF.
    """
    text = F.col(text_col)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # In plain ASCII, lower() changes nothing but A-Z and is much faster.
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))
    return docs.select(id_col, F.explode(F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


class Letters:
    """The letters of a list of words as one array, and their counts per column."""

    def __init__(self, words: pa.Array):
        texts = words.to_pylist()
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def counts(self) -> np.ndarray:
        cell = np.repeat(np.arange(len(self.lengths)) * COLUMNS, self.lengths) + self.codes % COLUMNS
        return np.bincount(cell, minlength=COLUMNS * len(self.lengths)).reshape(-1, COLUMNS)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether distinct words differ by exactly one inserted, deleted or replaced letter."""
        result = np.zeros(len(a), bool)
        shorter = np.minimum(self.lengths[a], self.lengths[b])
        longer = np.maximum(self.lengths[a], self.lengths[b])
        step = max(COMPARED_LETTERS // int(longer.max(initial=1)), 1)
        for part in (slice(i, i + step) for i in range(0, len(a), step)):
            n = shorter[part]
            place = np.arange(n.max())
            beyond = place >= n[:, None]
            first, second = self.starts[a[part]], self.starts[b[part]]
            same = self._equal(first[:, None] + place, second[:, None] + place) & ~beyond
            last, other_last = first + self.lengths[a[part]] - 1, second + self.lengths[b[part]] - 1
            same_back = self._equal(last[:, None] - place, other_last[:, None] - place) & ~beyond
            shared = np.logical_and.accumulate(same, 1).sum(1) + np.logical_and.accumulate(same_back, 1).sum(1)
            result[part] = shared >= longer[part] - 1
        return result

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.codes.take(a, mode="clip") == self.codes.take(b, mode="clip")


def near_pairs(words: pa.Array, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all near words within blocks; rows are ordered by block and length."""
    letters = Letters(words)
    counts = letters.counts()
    counts = counts.astype(np.float32 if counts.max(initial=0) < 500 else np.float64)  # exact sums of squares
    squares = (counts * counts).sum(1)
    starts = np.append(True, blocks[1:] != blocks[:-1])
    order = np.cumsum(starts) * (int(letters.lengths.max(initial=0)) + 3) + letters.lengths
    ends = np.searchsorted(order, order + 1, side="right")  # partners follow a word up to here
    found = [(np.empty(0, np.int64),) * 2]
    for start in range(0, len(words), TILE_WORDS):
        rows = slice(start, start + TILE_WORDS)
        for left in range(start, int(ends[rows].max()), BLOCK_WORDS):
            columns = slice(left, min(left + BLOCK_WORDS, int(ends[rows].max())))
            distances = squares[rows, None] + squares[columns] - 2 * (counts[rows] @ counts[columns].T)
            a, b = np.nonzero(distances <= 2)
            a, b = a + start, b + left
            follows = (b > a) & (b < ends[a])
            a, b = a[follows], b[follows]
            near = letters.one_edit_apart(a, b)
            found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _block_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once per two groups of letters, with a hash of its counts in them."""
    group = np.full(COLUMNS, len(LETTER_GROUPS) - 1)
    for i, members in enumerate(LETTER_GROUPS):
        group[[ord(c) % COLUMNS for c in members]] = i
    weights = mix64(np.arange(1, COLUMNS + 1, dtype=np.uint64))
    for batch in batches:
        letters = Letters(batch.column(0))
        hashes = [letters.counts().astype(np.uint64)[:, group == g] @ weights[group == g] for g in range(len(LETTER_GROUPS))]
        for i, (a, b) in enumerate(combinations(hashes, 2)):
            keys = mix64(mix64(a + np.uint64(i + 1)) + b).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(letters.lengths), *batch.columns], names=["block", "length", "word", "n"])


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of rows that arrive ordered by block and length.

    A pair found in several blocks reads the same in all of them: its first
    word comes first in code-point order, however the rows arrived.
    """

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        words, n = rows.column("word").combine_chunks(), rows.column("n").combine_chunks()
        a, b = near_pairs(words, rows.column("block").to_numpy())
        ordered = pc.less(words.take(a), words.take(b)).to_numpy(zero_copy_only=False)
        a, b = np.where(ordered, a, b), np.where(ordered, b, a)
        return pa.RecordBatch.from_arrays([words.take(a), n.take(a), words.take(b), n.take(b)], names=["word", "n", "near", "near_n"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        if not len(blocks):
            continue
        if waiting and blocks[-1] != waiting[0].column(0)[-1].as_py() or blocks[0] != blocks[-1]:
            last = int(np.argmax(blocks == blocks[-1]))  # the last block may go on in the next batch
            yield pairs(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting, batch = [], batch.slice(last)
        waiting.append(batch)
    if waiting:
        yield pairs(pa.Table.from_batches(waiting))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of near words of a table (word, n), each once.

    A block of over ``BLOCK_WORDS`` words is dealt out in slices, and every
    two slices meet in a task of their own.
    """
    keyed = save_table(counts.mapInArrow(_block_keys, "block bigint, length bigint, word string, n bigint"), new_work_dir(counts.sparkSession, "word-blocks"))
    large = keyed.groupBy("block").count().where(F.col("count") > BLOCK_WORDS).select(
        F.col("block").alias("large"), F.ceil(F.col("count") / BLOCK_WORDS).alias("slices")
    )
    own = F.pmod(F.xxhash64("word"), "slices")
    meetings = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1), lambda other: F.xxhash64("block", F.least(own, other), F.greatest(own, other)))
    dealt = keyed.join(large, F.col("block") == F.col("large"), "left").select(
        F.explode(F.when(F.col("slices").isNull(), F.array("block")).otherwise(meetings)).alias("block"), "length", "word", "n"
    )
    ordered = dealt.repartition("block").sortWithinPartitions("block", "length")
    return ordered.mapInArrow(_near_words, "word string, n bigint, near string, near_n bigint").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow forms to the last.  Each round doubles the steps taken."""
    spark = forms.sparkSession
    roots = save_table(forms.select("word", F.col("form").alias("root")), new_work_dir(spark, "word-roots"))
    while True:
        onward = roots.select(F.col("word").alias("middle"), F.col("root").alias("end"))
        joined = roots.join(onward, F.col("root") == F.col("middle"), "left")
        further = save_table(joined.select("word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")), new_work_dir(spark, "word-roots"))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual spelling of every word of a corpus.

    ``words`` holds one row per occurrence; nulls are ignored.  Words of at
    least ``min_length`` letters and ``min_count`` occurrences take part.  Two
    are near if one inserted, deleted or replaced letter turns one into the
    other.  A word's form is its most frequent near word (of equals, the first
    in code-point order), if that is at least ``ratio`` times as frequent.

    Returns one row per word: (word, form, root, n, n_near, form_n).  ``root``
    follows the forms to the last; without a form it is the word itself.
    """
    spark = words.sparkSession
    word = F.col(word_col)
    counts = words.where(F.char_length(word) >= min_length).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    counts = save_table(counts.where(F.col("n") >= min_count), new_work_dir(spark, "word-counts"))
    pairs = near_words(counts).select(F.explode(F.array(
        F.struct("word", F.col("near").alias("near"), F.col("near_n").alias("near_n")),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")).select("pair.*")
    best = pairs.groupBy(F.col("word").alias("of")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    found = save_table(
        counts.join(best, F.col("word") == F.col("of"), "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n"),
        ),
        new_work_dir(spark, "word-forms"),
    )
    roots = _roots(found.where("form IS NOT NULL")).withColumnRenamed("word", "of")
    return found.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
