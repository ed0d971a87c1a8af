"""Spelling variants against a comparison of all pairs of words."""

import collections
import itertools
import random

import pyarrow as pa
import pytest

from reelscore.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(words, min_length=5, min_count=3, ratio=2):
    n = {w: c for w, c in collections.Counter(words).items() if w and len(w) >= min_length and c >= min_count}
    near = collections.defaultdict(list)
    for a, b in itertools.combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


# Made-up words over few letters, so that many differ by one; one frequent
# word with a chain of rarer spellings, accents, and very long words.
def made_up_words(seed: int) -> list:
    draw = random.Random(seed)
    words = [w for _ in range(500) for w in ["".join(draw.choices("abeéz", k=draw.randint(4, 7)))] * draw.randint(1, 9)]
    chain = ["letters"] * 90 + ["leters"] * 40 + ["leter"] * 15 + ["liter"] * 6 + ["litre"] * 3
    return words + chain + ["x" * 3000] * 8 + ["x" * 2999] * 3 + ["x" * 1500 + "y" + "x" * 1499] * 4 + [None, "", "once upon"]


@pytest.mark.parametrize("block_words", [16_384, 20])
def test_matches_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)  # 20: most blocks are dealt out in slices
    words = made_up_words(4)
    df = spark.createDataFrame([(w, 1, "b") for w in words], "word string, n int, block string").repartition(3)
    got, want = found(spelling.spelling_variants(df)), brute_force(words)
    assert got == want
    assert got["liter"][1] == "letters" and got["x" * 2999][0] == "x" * 3000


def test_a_pair_reads_the_same_in_every_block():
    # Rows of equal length reach a block in any order when many executors send them.
    words = ["later", "laser", "laser", "later"]
    rows = pa.RecordBatch.from_arrays([pa.array([1, 1, 2, 2]), pa.array([5] * 4), pa.array(words), pa.array([3, 7, 7, 3])], names=["block", "length", "word", "n"])
    pairs = [tuple(r.values()) for batch in spelling._near_words([rows]) for r in batch.to_pylist()]
    assert pairs == [("laser", 7, "later", 3)] * 2


def test_words_of_texts(spark):
    texts = [None, "", "Ein Haus, ÄRGER-Bär!", "don't  İstanbul ×÷ 12ab34", "ABC abc"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = sorted(map(tuple, spelling.word_runs(df).collect()))
    want = [(2, "ein"), (2, "haus"), (2, "Ärger"), (2, "bär"), (3, "don"), (3, "t"), (3, "stanbul"), (3, "×÷"), (3, "ab"), (4, "abc"), (4, "abc")]
    assert got == sorted(want)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("abcde",)], "word string")).count() == 0
