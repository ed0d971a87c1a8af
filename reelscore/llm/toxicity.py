"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Word forms and word
beginnings that occur (nearly) only in toxic documents mark the training
tokens.  A two-state chain over the tokens then learns how far to trust a
single marked word and how its neighbours count.  Forward-backward marginals
give the offending words and, through their expected number, a document score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import Words, byte_class, mix64, segment_sums, text_slices
from reelscore.storage import new_work_dir, save_table

MAX_LABELLED = 20_000
MAX_CHAIN_TEXTS = 1500
CHAIN = 64  # tokens worked on together; longer texts are pieces that pass their messages on
PREFIXES = (None, 5, 4)  # whole word, first five and first four bytes
MIN_TOXIC_DOCS = 4
MIN_ODDS = 20.0
# Everything in ASCII but letters and digits separates tokens.
_BREAKS = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass(frozen=True)
class ToxicityModel:
    keys: np.ndarray  # sorted hashes of marked words and beginnings
    log_odds: np.ndarray
    emission: np.ndarray  # bias, then one weight per entry of PREFIXES
    transition: np.ndarray  # log potentials [from, to]
    calibration: np.ndarray  # intercept and slope of the document score


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, list[np.ndarray]]:
    words = Words(data, offsets, _BREAKS)
    return words, [mix64(words.hashes(p) + np.uint64(k)) for k, p in enumerate(PREFIXES)]


def _features(hashes: list[np.ndarray], keys: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Token features: 1, and the log-odds of the word and its beginnings (0 if unmarked)."""
    out = np.zeros((len(hashes[0]), 1 + len(PREFIXES)))
    out[:, 0] = 1
    if len(keys):
        for k, h in enumerate(hashes):
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            out[:, k + 1] = np.where(keys[at] == h, log_odds[at], 0)
    return out


def _chains(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token and length of each chain, given the tokens of each text."""
    per_text = -(-np.diff(offsets) // CHAIN)
    number = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = np.repeat(offsets[:-1], per_text) + number * CHAIN
    return first, np.minimum(np.repeat(offsets[1:], per_text) - first, CHAIN)


def _onward(log_ratio: np.ndarray, t: np.ndarray) -> np.ndarray:
    """The message that a token sends to the next one; with ``t.T``, to the one before."""
    r = np.exp(log_ratio)
    return np.log((t[0, 1] + t[1, 1] * r) / (t[0, 0] + t[1, 0] * r))


def chain_messages(
    scores: np.ndarray, lengths: np.ndarray, t: np.ndarray, before: np.ndarray | float = 0.0, after: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """What each token learns from the left, its own score included, and from the right.

    ``before`` and ``after`` come from the pieces on either side.  Two states
    need only the log-ratio of the messages.
    """
    steps = scores.shape[1]
    forward, backward = scores.copy(), np.zeros_like(scores)
    forward[:, 0] += before
    for i in range(1, steps):
        forward[:, i] += _onward(forward[:, i - 1], t)
    backward[:, -1] = np.where(lengths == steps, after, 0)
    for i in range(steps - 2, -1, -1):
        message = _onward(scores[:, i + 1] + backward[:, i + 1], t.T)
        backward[:, i] = np.where(i + 1 < lengths, message, np.where(i + 1 == lengths, after, 0))
    return forward, backward


def chain_marginals(scores: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the toxic state, and of each pair of neighbouring states.

    ``scores`` (chains x tokens) are log potentials of the toxic state.
    Entries beyond a chain's length are meaningless.
    """
    t = np.exp(transition)
    forward, backward = chain_messages(scores, lengths, t)
    single = 1 / (1 + np.exp(-(forward + backward)))
    a, b = np.exp(forward[:, :-1]), np.exp(scores[:, 1:] + backward[:, 1:])
    pairs = np.stack([t[0, 0] * np.ones_like(a), t[0, 1] * b, t[1, 0] * a, t[1, 1] * a * b])
    return single, pairs / pairs.sum(0)


def token_marginals(scores: np.ndarray, offsets: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Toxic probability of every token, each text being one chain of any length.

    The pieces of a text run side by side.  A piece runs again when a message
    from its neighbours has changed, which soon stops: words far away hardly count.
    """
    first, lengths = _chains(offsets)
    padded, t = _padded(scores, first, lengths), np.exp(transition)
    follows = ~np.isin(first, offsets)  # pieces that continue a text
    before, after, to_next, to_last = np.zeros((4, len(first)))
    single, todo = np.zeros(padded.shape), np.arange(len(first))
    while len(todo):
        forward, backward = chain_messages(padded[todo], lengths[todo], t, before[todo], after[todo])
        single[todo] = 1 / (1 + np.exp(-(forward + backward)))
        to_next[todo] = _onward(forward[np.arange(len(todo)), lengths[todo] - 1], t)
        to_last[todo] = _onward(padded[todo, 0] + backward[:, 0], t.T)
        new_before, new_after = np.where(follows, np.roll(to_next, 1), 0), np.where(np.roll(follows, -1), np.roll(to_last, -1), 0)
        todo = np.flatnonzero(np.maximum(abs(new_before - before), abs(new_after - after)) > 1e-9)
        before, after = new_before, new_after
    return single[np.arange(CHAIN) < lengths[:, None]]


def _padded(values: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    at = first[:, None] + np.arange(CHAIN)
    inside = np.arange(CHAIN) < lengths[:, None]
    return np.where(inside, values[np.minimum(at, len(values) - 1)], 0)


def fit_chain(features: np.ndarray, tags: np.ndarray, offsets: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights that maximise the likelihood of the tags, with a small penalty on their size.

    Here each piece of a text is an example of its own.
    """
    first, lengths = _chains(offsets)
    inside = np.arange(CHAIN) < lengths[:, None]
    y = _padded(tags, first, lengths).astype(np.int64)
    both = inside[:, 1:]
    seen = np.bincount((2 * y[:, :-1] + y[:, 1:])[both], minlength=4)
    weights, moment, scale = np.zeros(features.shape[1] + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        w, t = weights[:-4], weights[-4:].reshape(2, 2)
        single, pairs = chain_marginals(_padded(np.clip(features @ w, -30, 30), first, lengths), lengths, t)
        missing = np.zeros(len(features))
        missing[(first[:, None] + np.arange(CHAIN))[inside]] = (y - single)[inside]
        gradient = np.concatenate([features.T @ missing, seen - pairs[:, both].sum(1)]) / len(features) - 1e-5 * weights
        moment, scale = 0.9 * moment + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        weights = weights + 0.2 * moment / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
    return weights[:-4], weights[-4:].reshape(2, 2)


def _expected_toxic(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, each word's toxic probability, and per text the sum over offending words."""
    words, hashes = _tokens(data, offsets)
    if not len(words.starts):
        return words, np.empty(0), np.zeros(len(offsets) - 1)
    scores = np.clip(_features(hashes, model.keys, model.log_odds) @ model.emission, -30, 30)
    p = token_marginals(scores, words.offsets, model.transition)
    return words, p, segment_sums(np.where(p > 0.5, p, 0), words.offsets)


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on one feature, by Newton's method."""
    design = np.stack([np.ones_like(x), x], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        beta += np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * beta)
    return beta


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
    max_labelled: int = MAX_LABELLED, max_chain_texts: int = MAX_CHAIN_TEXTS,
) -> ToxicityModel:
    """Learn from labelled documents; rows without text or label are left out.

    At most about ``max_labelled`` of them are used, picked by a hash of their
    id; repeated texts count once, as toxic if any copy is.  The chain is fitted on about
    ``max_chain_texts`` of the toxic and as many of the clean texts, or on all
    if there are fewer.  Without toxic examples every score is low.
    """
    known = labels.select(labels[id_col].alias("id"), labels[toxic_col].cast("int").alias("toxic")).where("toxic IS NOT NULL")
    total = known.count()
    picked = F.pmod(F.xxhash64("id", F.lit("toxicity sample")), F.lit(1_000_000)) < min(1.0, max_labelled / max(total, 1)) * 1_000_000
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text IS NOT NULL")
    rows = texts.join(known.where(picked), "id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    rows = save_table(rows, new_work_dir(docs.sparkSession, "labelled-texts"))  # read four times below

    def marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            words, hashes = _tokens(data, offsets)
            toxic = part.column(1).to_numpy()
            doc = np.repeat(np.arange(part.num_rows), np.diff(words.offsets))
            for h in hashes:
                order = np.lexsort((doc, h))
                new = np.ones(len(h), bool)
                new[1:] = (h[order][1:] != h[order][:-1]) | (doc[order][1:] != doc[order][:-1])
                keys, place = np.unique(h[order][new], return_inverse=True)
                hit = np.bincount(place, toxic[doc[order][new]], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(hit), pa.array(np.bincount(place, minlength=len(keys)) - hit)], names=["key", "toxic", "clean"]
                )

    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    odds = (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1))
    marked = (
        rows.mapInArrow(marks, "key bigint, toxic bigint, clean bigint").groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= MIN_TOXIC_DOCS) & (odds >= MIN_ODDS)).select("key", F.log(odds).alias("log_odds"))
    ).toArrow()
    keys, log_odds = marked["key"].to_numpy().view(np.uint64), marked["log_odds"].to_numpy()
    order = np.argsort(keys)
    keys, log_odds = keys[order], log_odds[order]

    # Toxic and clean examples for the chain, each picked by its own share so that rare toxic texts stay.
    toxic_share, clean_share = (min(1.0, max_chain_texts / max(n, 1)) for n in (n_toxic, n_clean))
    share = F.when(F.col("toxic") == 1, toxic_share).otherwise(clean_share)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    examples = sample.toArrow()
    emission, transition = np.array([-6.0, 1.0, 1.0, 1.0]), np.zeros((2, 2))
    if n_toxic and examples.num_rows:
        parts = []
        for part, data, offsets in text_slices(examples.to_batches(), "text"):
            words, hashes = _tokens(data, offsets)
            parts.append((_features(hashes, keys, log_odds), np.repeat(part.column(1).to_numpy(), np.diff(words.offsets)), np.diff(words.offsets)))
        features, toxic, sizes = (np.concatenate(c) for c in zip(*parts))
        if len(features):
            tags = (toxic == 1) & (features[:, 1:].max(1) > 0)
            emission, transition = fit_chain(features, tags, np.append(0, np.cumsum(sizes)))
    model = ToxicityModel(keys, log_odds, emission, transition, np.zeros(2))

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(_expected_toxic(model, data, offsets)[2]), part.column(1)], names=["n", "toxic"])

    fitted = rows.mapInArrow(counts, "n double, toxic int").toArrow()
    calibration = _calibrate(np.log1p(fitted["n"].to_numpy()), fitted["toxic"].to_numpy().astype(float)) if n_toxic else np.array([-5.0, 0.0])
    return ToxicityModel(keys, log_odds, emission, transition, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7, keep: Iterable[str] = ()
) -> DataFrame:
    """Toxicity of every whole text: id, kept columns, ``score``, ``predicted`` and ``spans``.

    ``spans`` lists the byte offsets (start, end) of the offending words in the
    UTF-8 text.  Null and empty texts get the score of a text without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for rows, data, offsets in text_slices(batches, "__text"):
            words, p, expected = _expected_toxic(m, data, offsets)
            hit = np.flatnonzero(p > 0.5)
            ends = np.searchsorted(hit, words.offsets)
            starts = words.starts[hit] - np.repeat(offsets[:-1], np.diff(ends))
            spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(starts + words.lengths[hit])], fields=list(span))
            scores = 1 / (1 + np.exp(-(m.calibration[0] + m.calibration[1] * np.log1p(expected))))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[1:], pa.array(scores), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)],
                names=[*rows.schema.names[1:], "score", "spans"],
            )

    source = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("__text"), docs[id_col], *[docs[c] for c in keep])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:])
    scored = source.mapInArrow(score, f"{fields}, score double, spans array<struct<start: bigint, end: bigint>>")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
