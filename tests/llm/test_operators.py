"""Corpus operators on small rows: brute force, round trips, held-out accuracy and odd input."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelscore.llm import (
    decontamination,
    exact_dedup,
    language_id,
    main_text,
    mixing,
    near_dedup,
    quality,
    queries,
    token_counts,
    token_files,
    toxicity,
)
from reelscore.llm.components import connected_components
from reelscore.storage import new_work_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, id string, size int"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENGLISH = "the of and that with from this have which there their would about other these people could water first after".split()
GERMAN = "der und die nicht auch eine werden haben durch wurde zwischen jahr mehr sich ueber schon wieder gegen zeit noch".split()


def words(seed: int, n: int, vocabulary=ENGLISH) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


# Made-up texts: empty and missing ones, repeats, odd white space, a very long
# one, special strings and characters outside the basic plane.
TEXTS = [
    None, "", " \t\n", "one", "one", "One  two", "one two", "onetwo", "naïve Straße 东京 😀 12345 don't",
    "a <|endoftext|> b", words(1, 300), words(1, 300), words(1, 299) + " changed", words(2, 40), "x" * 3000,
    words(3, 30_000), "  wide\x85space\x1c", words(4, 60, GERMAN), "1 2 3 !!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de" if i == 17 else None if i % 5 == 0 else "en", ["b", "a", None][i % 3], 0, 0.5, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[13], (None, "no id", None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_token_counts_match_the_tokenizer(docs, empty):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    got = by_id(token_counts.token_counts(docs, BYTE_BPE), "n_bytes", "n_tokens", "over_limit")
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 512)
    assert token_counts.token_counts(empty, BYTE_BPE).count() == 0


def test_exact_duplicates(docs, empty):
    got = exact_dedup.exact_duplicates(docs, table_bytes=2000)  # so small that tasks spill
    assert got.count() == docs.count()
    squeeze = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    rows = [(i, t or "") for i, t in enumerate(TEXTS)] + [(13, TEXTS[13])]
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[squeeze(t)].append((-len(t), i))
    for i, (keep, size, kept, digest) in by_id(got.where("doc_id IS NOT NULL"), "keep_id", "group_size", "kept", "text_sha256").items():
        own = groups[squeeze(TEXTS[i])]
        assert (keep, size, kept) == (min(own)[1], len(own), min(own)[1] == i)
        assert digest == hashlib.sha256(squeeze(TEXTS[i]).encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_spilled_groups_are_complete():
    rows = [exact_dedup.Copies(hashlib.sha256(c).digest(), c, len(c), i, 1) for i in range(3000) if (c := str(i % 700).encode() * 9)]
    got = {g.content: (g.size, g.keep_id) for g in exact_dedup.grace_groups(rows, max_bytes=4000)}
    assert len(got) == 700 and got[b"5" * 9] == (5, 5)


def brute_components(texts: dict, size: int, percent: int) -> dict:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    component = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in texts}


@pytest.mark.parametrize("size, percent, blocks", [(3, 85, 4000), (5, 80, 7)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, size, percent, blocks):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", blocks)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", blocks * 300)
    rng = random.Random(5)
    texts = dict(enumerate(TEXTS[:15]))
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    for i in range(15, 75):  # copies with a few words replaced, on both sides of the threshold
        copy = list(base)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(300)] = f"n{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    got = by_id(near_dedup.near_duplicates(docs, size, percent), "n_shingles", "component_id", "kept")
    assert got == brute_components(texts, size, percent)


def test_near_duplicates_of_odd_rows(docs, empty):
    got = near_dedup.near_duplicates(docs)
    assert got.count() == docs.count() and near_dedup.near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_benchmark_passages_are_found(spark, docs, empty):
    items = [(1, words(50, 30, GERMAN)), (2, words(51, 60, GERMAN)), (3, None), (4, "too short"), (1, words(50, 30, GERMAN))]
    changed = items[1][1].split()
    changed[30] = "other"
    texts = [
        (1, f"{words(60, 80)}\n{items[0][1].upper()} {words(61, 5)}"), (2, " ".join(changed)), (3, words(62, 90, GERMAN)),
        (4, None), (5, items[0][1][:80]), (1, f"{items[0][1]}"), (6, "too short"),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.contaminated_windows(spark.createDataFrame(texts, "doc_id bigint, text string"), benchmark)
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 4) for r in found.collect()}
    assert got == {(1, 1): 1.0, (2, 2): round(51 / 61, 4)}
    assert decontamination.contaminated_windows(docs, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert decontamination.contaminated_windows(empty, benchmark).count() == 0


def best_window(text: list[str], item: list[str]) -> float:
    """Highest weighted similarity of five-word runs over all windows as long as the item."""
    runs = lambda ws: collections.Counter(tuple(ws[i : i + 5]) for i in range(len(ws) - 4))
    wanted, best = runs(item), 0.0
    for start in range(len(text)):
        window = runs(text[start : start + len(item)])
        best = max(best, (window & wanted).total() / (window | wanted).total())
    return best


@pytest.mark.parametrize("max_broadcast_rows", [10**6, 0])
def test_benchmark_passages_match_all_windows_checked_one_by_one(spark, max_broadcast_rows):
    rng = random.Random(5)
    stock = words(70, 12)  # a phrase that all items and many documents share
    items = {i: f"{stock} {words(500 + i, rng.choice([8, 30, 70]))}".split() for i in range(12)}
    texts = {}
    for d in range(60):
        passage = list(items[d % 12])
        for _ in range(rng.randrange(4)):  # replaced words, on both sides of the threshold
            passage[rng.randrange(len(passage))] = f"n{rng.randrange(1000)}"
        texts[d] = words(600 + d, rng.randrange(20)).split() + passage + words(700 + d, rng.randrange(8, 20)).split()
    texts |= {d: f"{words(d, 30)} {stock} {words(d + 1, 30)}".split() for d in range(60, 90)}
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{key} bigint, text string")
    found = decontamination.contaminated_windows(frame(texts, "doc_id"), frame(items, "item_id"), max_broadcast_rows=max_broadcast_rows)
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found.collect()}
    scores = {(d, i): best_window(t, item) for d, t in texts.items() for i, item in items.items()}
    assert got == {pair: round(s, 9) for pair, s in scores.items() if s >= 0.8}
    assert 10 < len(got) < 60


def test_mix_meets_its_targets(spark, docs, empty):
    sizes = {"a": 100, "b": 3000, "c": 2000, None: 900}
    rows = [(i, words(i, 10), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5)).toPandas()
    # Weights a 5, b 2, c 1, null 5; a stops at 300 and null at 2700, b and c share the rest 2 to 1.
    expected = {"a": 300, "b": 2000, "c": 1000, "none": 2700}
    for source, own in got.fillna({"source": "none"}).groupby("source"):
        assert own["target"].iloc[0] == pytest.approx(expected[source])
        assert abs(own["taken"].sum() - expected[source]) <= 30
    assert (got["taken"] <= 3 * got["size"]).all() and got["taken"].sum() <= 6000
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(empty).count() == 0


def test_languages_of_unseen_texts(spark, docs, empty):
    rows = [(i, words(i, 20, v), name) for i, (v, name) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 60)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    unseen = spark.createDataFrame([(i, words(i + 999, 6, GERMAN if i % 2 else ENGLISH)) for i in range(40)], "doc_id bigint, text string")
    assert all(p == ("de" if i % 2 else "en") for i, (p,) in by_id(language_id.identify_languages(unseen, model), "lang_pred").items())
    odd = by_id(language_id.identify_languages(docs, model), "lang_pred", "score")
    assert [odd[i][0] for i in (0, 1, 2, 18)] == ["und"] * 4 and all(0 <= s <= 1 for _, s in odd.values())
    none = language_id.fit_language_model(empty)
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, none).collect()} == {"und"}


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 59, 1023, 1024, 1025, 5000):
        ids = (rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2)) >> rng.integers(0, 64, n).astype(np.uint64)
        for case in (ids, ids % np.uint64(2), np.full(n, 2**64 - 1, np.uint64)):
            packed, starts = token_files.pack_ids(case)
            assert (token_files.unpack_ids(packed, starts, n) == case).all()
    assert len(token_files.pack_ids(np.ones(1024))[0]) == 18  # 60 ids to a word


def test_token_files_match_the_tokenizer(spark, docs, empty):
    path = new_work_dir(spark, "test-tokens")
    token_files.write_token_files(docs.where("doc_id IS NOT NULL").dropDuplicates(), path, WORD_BPE, end_id=1)
    got = by_id(token_files.read_token_files(spark, path), "start", "n_tokens", "ids_crc32")
    tokenizer, start = Tokenizer.from_file(WORD_BPE), 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path = new_work_dir(spark, "test-tokens")
    token_files.write_token_files(empty, path, WORD_BPE, end_id=1)
    assert token_files.read_token_files(spark, path).count() == 0


def test_toxicity_of_unseen_texts(spark, docs, empty):
    insults = ["grumpf", "blorkhead", "snivelwit"]  # made-up insults

    def text(i: int) -> str:
        w = words(i, 40).split()
        return " ".join([*w[:20], *([insults[i % 3], insults[(i + 1) % 3]] if i % 4 == 0 else []), *w[20:]])

    rows = [(i, text(i)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity_model(frame, labels)
    got = toxicity.score_toxicity(frame.where("doc_id >= 400"), model).collect()
    assert all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in got)
    for r in got:
        found = {text(r["doc_id"]).encode()[s["start"] : s["end"]].decode() for s in r["spans"]}
        assert found <= set(insults) and bool(found) == (r["doc_id"] % 4 == 0)
    assert toxicity.score_toxicity(docs, model).where("score NOT BETWEEN 0 AND 1").count() == 0
    untaught = toxicity.fit_toxicity_model(empty, labels)
    assert toxicity.score_toxicity(docs, untaught).where("predicted = 1").count() == 0


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    scores, transition = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    single, pairs = toxicity.chain_marginals(scores, np.array([5]), transition)
    weight = {y: np.exp(scores[0] @ y + sum(transition[a, b] for a, b in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=5)}
    total = sum(weight.values())
    for i in range(5):
        assert single[0, i] == pytest.approx(sum(w for y, w in weight.items() if y[i]) / total)
    assert pairs[3, 0, 1] == pytest.approx(sum(w for y, w in weight.items() if y[1] and y[2]) / total)


def test_long_texts_are_one_chain():
    rng = np.random.default_rng(3)
    sizes = [0, 1, 64, 65, 500, 0, 128, 3]
    offsets = np.append(0, np.cumsum(sizes))
    scores, transition = rng.normal(size=offsets[-1]), np.array([[3.0, -2.0], [-2.0, 3.0]])  # neighbours count much
    got = toxicity.token_marginals(scores, offsets, transition)
    for a, b in zip(offsets, offsets[1:]):
        if b > a:
            whole, _ = toxicity.chain_marginals(scores[None, a:b], np.array([b - a]), transition)
            assert got[a:b] == pytest.approx(whole[0], abs=1e-7)
    assert not len(toxicity.token_marginals(np.empty(0), np.array([0, 0]), transition))


def test_equal_texts_have_one_label(spark):
    rows = [(i, words(i // 2, 20) + (" grumpf" if i % 8 < 2 else "")) for i in range(400)]  # made-up insult; each text comes twice
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)], "doc_id bigint, toxic int")  # one copy of two is labelled toxic
    first, again = (toxicity.fit_toxicity_model(frame.repartition(n), labels) for n in (2, 5))
    assert first.keys.tolist() == again.keys.tolist() and len(first.keys)
    got = by_id(toxicity.score_toxicity(frame, first), "predicted")
    assert all(got[i] == (int(i % 8 < 2),) for i in range(400))


def page(i: int, body: str) -> str:
    menu = "".join(f'<li><a href="/{k}">item {k}</a></li>' for k in range(6))
    return (f"<html><head><title>T {i}</title><script>var a='<p>no</p>';</script></head><body><nav><ul>{menu}</ul></nav>"
            f'<div class="ad">{words(i, 12)}</div><article>{body}</article><footer>&copy; {words(i + 1, 15)}</footer></body>')


def test_main_text_of_pages(spark, empty):
    rows = [(i, "u", page(i, f"<h1>Head {i}</h1><p>{words(i, 5 + i)} &amp; <b>bo</b>ld<br>next\n\n line</p>")) for i in range(60)]
    pages = spark.createDataFrame([*rows, (90, None, None), (91, "", ""), (92, "", "plain &lt; text"), (93, "", page(1, ""))], "page_id bigint, url string, html string")
    weights = main_text.fit_page_weights(pages)
    got = {r["page_id"]: r for r in main_text.extract_main_text(pages, weights).collect()}
    for i in range(60):
        assert got[i]["text"] == f"Head {i} {words(i, 5 + i)} & bold next line"
        assert got[i]["n_chars"] == len(got[i]["text"])
    assert [got[i]["text"] for i in (90, 91, 93)] == ["", "", ""]
    assert main_text.extract_main_text(pages.limit(0), main_text.fit_page_weights(pages.limit(0))).count() == 0


def packed(gram: str) -> tuple[int, int]:
    """Six characters as two numbers of three, 21 bits each."""
    high, low = (sum(ord(c) << (21 * (2 - k)) for k, c in enumerate(half)) for half in (gram[:3], gram[3:]))
    return high, low


def test_quality_separates_noise(spark, docs, empty):
    rows = [(i, words(i, 40), "en") for i in range(300)] + [(i, "".join(random.Random(i).choices("qxzj#%&", k=200)), "en") for i in range(300, 330)]
    frame = spark.createDataFrame([*rows, (400, None, "en"), (401, "", None)], "doc_id bigint, text string, lang string")
    trusted = spark.range(200).withColumnRenamed("id", "doc_id")
    model = quality.fit_trusted_model(frame.join(trusted, "doc_id", "left_semi"))
    got = by_id(quality.score_quality(frame, model, trusted), "kept", "perplexity")
    assert sum(got[i][0] for i in range(300)) >= 285 and not any(got[i][0] for i in [*range(300, 330), 400, 401])
    in_chunks = by_id(quality.score_quality(frame.repartition(7), model, trusted), "kept", "perplexity")
    assert all(in_chunks[i][1] == pytest.approx(got[i][1]) for i in range(330))
    grams = quality.gram_probabilities(model.where(f"size = {quality.ORDER} AND share IS NOT NULL"), model).collect()
    p, text = {(r["high"], r["low"]): r["p"] for r in grams}, "\n" * 5 + words(7, 40)
    log_p = [np.log(p[packed(text[k : k + 6])]) for k in range(len(text) - 5)]
    assert got[7][1] == pytest.approx(np.exp(-np.mean(log_p)))
    assert quality.score_quality(empty, model, trusted).count() == 0


def test_quality_model_is_a_distribution(spark):
    model = quality.fit_trusted_model(spark.createDataFrame([(words(i, 30),) for i in range(50)], "text string"))
    # The line break of the padding is only ever a context, so it is as unseen as any other.
    letters = [chr(r["low"]) for r in model.where("size = 1 AND share IS NOT NULL").collect()]
    for context in (" the ", "water", "zzzzz"):
        grams = spark.createDataFrame([packed(context + x) for x in [*letters, "\u7777"]], "high bigint, low bigint")
        assert sum(r["p"] for r in quality.gram_probabilities(grams, model).collect()) == pytest.approx(1, abs=1e-6)


def test_quality_uses_five_characters_of_context(spark):
    texts = [("abcdeX" if i % 2 else "Zbcde!",) for i in range(40)]  # only the first character tells the last
    model = quality.fit_trusted_model(spark.createDataFrame(texts, "text string"))
    grams = spark.createDataFrame([packed("abcdeX"), packed("Zbcde!"), packed("abcde!")], "high bigint, low bigint")
    p = {(r["high"], r["low"]): r["p"] for r in quality.gram_probabilities(grams, model).collect()}
    assert p[packed("abcdeX")] > 0.9 and p[packed("Zbcde!")] > 0.9 and p[packed("abcde!")] < 0.1


def test_quality_scores_every_row_by_its_own_text(spark):
    rows = [(i, words(i, 40), "en") for i in range(40)]
    odd = [(None, words(50, 40), "en"), (None, "qxzj" * 30, "en"), (7, "zjqx" * 30, "en")]  # made-up noise, missing and repeated ids
    frame = spark.createDataFrame([*rows, *odd], "doc_id bigint, text string, lang string")
    model = quality.fit_trusted_model(frame.where("doc_id < 40 AND text NOT LIKE 'zjqx%'"))
    got = quality.score_quality(frame, model, spark.createDataFrame([(i,) for i in range(40) if i != 7], "doc_id bigint")).collect()
    assert len(got) == len(rows) + 3
    for i in (None, 7):
        low, high = sorted(r["perplexity"] for r in got if r["doc_id"] == i)
        assert high > 3 * low


def test_rare_articles_are_all_learned_from(spark, monkeypatch):
    monkeypatch.setattr(main_text, "learn_weights", lambda pages: len(list(pages)))
    rows = [(i, page(i, "<p>text</p>") if i % 20 == 0 else "<p>plain</p>") for i in range(400)]
    assert main_text.fit_page_weights(spark.createDataFrame(rows, "page_id bigint, html string"), max_pages=20) == 20


def test_main_text_without_known_articles_is_whole():
    pieces = main_text.pieces_of("<div><p>one two three</p><p>four</p><p>five six</p></div>")
    region = main_text.best_region(pieces, main_text.learn_weights([]))
    assert main_text.region_text(pieces[slice(*region)]) == "one two three four five six"


def test_main_text_leaves_out_what_stands_inside_an_article():
    weights = main_text.learn_weights([page(i, f"<h1>Head</h1><p>{words(i, 40)}</p>") for i in range(30)])
    extras = [
        '<aside class="ad">buy now</aside>', "<form><label>your mail</label><input name=a></form>", '<div class="ad">buy <div>more</div> now</div>',
        "<nav><ul><li>next page</li></ul></nav>",
    ]
    for extra in extras:
        got = main_text.main_text(page(99, f"<p>{words(5, 30)}</p>{extra}<p title='a > b' lang=\"x>y\">{words(6, 30)}</p>"), weights)
        assert got == f"{words(5, 30)} {words(6, 30)}", extra
    # A quote that never closes, an element that never ends, and a form around the whole page.
    assert main_text.main_text(page(9, f'<p title="a>{words(5, 30)}</p>'), weights) == words(5, 30)
    assert main_text.main_text(page(9, f"<p>{words(5, 30)}</p><aside><p>{words(6, 30)}</p>"), weights) == f"{words(5, 30)} {words(6, 30)}"
    assert main_text.main_text(page(9, f"<p>{words(5, 90)}</p>").replace("<body>", "<body><form>").replace("</body>", "</form></body>"), weights) == words(5, 90)


def test_quality_keeps_good_texts_it_has_not_seen(spark, tmp_path):
    vocabulary = ["".join(random.Random(i).choices("etaoinshrdlu", k=random.Random(-i).randint(3, 9))) for i in range(4000)]
    texts = [(i, words(i, 60, vocabulary), "en") for i in range(600)] + [(i, "".join(random.Random(i).choices("qxzj#%&", k=300)), "en") for i in range(600, 660)]
    spark.createDataFrame(texts, "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(300)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r["doc_id"]: r["kept"] for r in queries.document_quality(spark, str(tmp_path)).collect()}
    assert len(kept) == 660
    assert sum(kept[i] for i in range(300, 600)) >= 0.93 * 300  # nothing of these was learned from
    assert not any(kept[i] for i in range(600, 660))


def test_rare_toxic_texts_reach_the_chain(spark):
    def text(i: int) -> str:
        return words(i, 20) + (" grumpf blorkhead " if i % 400 == 0 else " ") + words(-i, 20)  # made-up insults

    frame = spark.createDataFrame([(i, text(i)) for i in range(4000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 400 == 0)) for i in range(4000)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity_model(frame, labels, max_chain_texts=50)
    got = by_id(toxicity.score_toxicity(frame.where("doc_id % 100 = 0"), model), "score", "spans")
    assert all(bool(spans) == (i % 400 == 0) for i, (_, spans) in got.items())
    assert min(s for i, (s, _) in got.items() if i % 400 == 0) > max(s for i, (s, _) in got.items() if i % 400)


def test_near_copies_of_each_text_of_an_id_are_linked(spark):
    texts = [" ".join(f"{c}{k}" for k in range(200)) for c in "abc"]
    rows = [(5, t) for t in texts] + [(10 + i, t + " more") for i, t in enumerate(texts)] + [(20, "something else entirely")]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == 7 and {(r["doc_id"], r["component_id"]) for r in got} == {(5, 5), (10, 5), (11, 5), (12, 5), (20, 20)}
