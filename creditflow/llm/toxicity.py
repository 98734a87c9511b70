"""Score documents for toxicity with a linear-chain conditional random field.

The chain has two states per word, neutral and toxic.  A word speaks through
hashed features of itself and its first letters, and neighbouring states through
transition weights.  Forward-backward gives every word's probability of being
toxic; those probabilities make the document's score and its offending spans.

Only documents are labelled, so the words are labelled from them: in a toxic
document, a word counts as toxic when it or one of its stems occurs in far more
toxic than clean documents of the training sample.

Defined cases: a null or empty text has no words and gets the score of a
document without any sign of toxicity; repeated rows are scored once each;
other columns are ignored; without both kinds of labelled documents every score
is the share of toxic ones among them, or 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.hashing import WHITESPACE, Words, words

#: Labelled documents of each kind that a model is fitted on, at most.
TRAINING_DOCUMENTS = 1500

#: The model has room for 2 ** SLOT_BITS features.
SLOT_BITS = 18
STEM_BYTES = (4, 5, 6, 8)
#: A telling feature is this many times as frequent in toxic as in clean documents.
TELLING_RATIO = 8

_SEPARATORS = WHITESPACE.copy()
_SEPARATORS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True


def _features(text: Words) -> np.ndarray:
    """One row per feature kind, one column per word: 64-bit features."""
    kinds = [text.hashes]
    for k in STEM_BYTES:
        stem = text.hash_bytes(text.starts, np.minimum(text.starts + k, text.ends))
        kinds.append(stem + np.uint64(k))
    return np.stack(kinds)


def _slots(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


class _Chains:
    """Words of many documents laid out by their place, to step through all at once."""

    def __init__(self, first: np.ndarray):
        sizes = np.diff(first)
        rank = np.empty(len(sizes), dtype=np.int64)
        rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
        longest = int(sizes.max(initial=0))
        alive = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), side="right")
        self.steps = np.concatenate([[0], np.cumsum(alive)]).astype(np.int64)
        place = np.arange(int(first[-1])) - np.repeat(first[:-1], sizes)
        self.at = self.steps[place] + np.repeat(rank, sizes)
        self.follows = place > 0

    def odds(self, x: np.ndarray, to_toxic: float, to_neutral: float, stay: float) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of toxic against neutral for each word.

        ``x`` are the words' own odds; the rest are the weights of entering,
        leaving and staying in the toxic state against staying neutral.
        """
        own, steps = np.empty_like(x), self.steps
        own[self.at] = x
        ahead, back = own.copy(), np.ones_like(own)
        for t in range(1, len(steps) - 1):
            a, b = steps[t], steps[t + 1]
            before = ahead[steps[t - 1] : steps[t - 1] + b - a]
            ahead[a:b] *= (to_toxic + stay * before) / (1 + to_neutral * before)
        for t in range(len(steps) - 2, 0, -1):
            a, b = steps[t], steps[t + 1]
            after = own[a:b] * back[a:b]
            back[steps[t - 1] : steps[t - 1] + b - a] = (to_neutral + stay * after) / (1 + to_toxic * after)
        return ahead[self.at], back[self.at]


def _per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


@dataclass
class ToxicityModel:
    """Feature weights, transition weights and the document score's two coefficients.

    Slot ``i`` of ``weights`` belongs to the feature in slot ``i`` of ``features``;
    a feature that is in no slot says nothing.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    intercept: float
    slope: float

    def word_probabilities(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.zeros(features.shape[1])
        for kind in features:
            slots = _slots(kind)
            total += np.where(self.features[slots] == kind, self.weights[slots], 0)
        own = np.exp(np.clip(total + self.transitions[3], -20, 20))
        ahead, back = _Chains(first).odds(own.astype(np.float64), *np.exp(self.transitions[:3]))
        return ahead * back / (1 + ahead * back)

    def document_scores(self, probabilities: np.ndarray, first: np.ndarray) -> np.ndarray:
        evidence = np.log(_per_document(probabilities, first).clip(0) + 0.01)
        return 1 / (1 + np.exp(-(self.intercept + self.slope * evidence)))


def _word_labels(features: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic documents with a feature that clean documents hardly have."""
    document = np.repeat(np.arange(len(toxic)), np.diff(first))
    telling = np.zeros(features.shape[1], dtype=bool)
    for kind in features:
        _, number = np.unique(kind, return_inverse=True)
        pairs = np.unique(number * len(toxic) + document)
        seen, numbers = toxic[pairs % len(toxic)], pairs // len(toxic)
        in_toxic = np.bincount(numbers[seen], minlength=number.max(initial=0) + 1) / toxic.sum()
        # Three more documents bound the true rate of a feature that few clean ones have.
        in_clean = (np.bincount(numbers[~seen], minlength=len(in_toxic)) + 3) / (~toxic).sum()
        telling |= (in_toxic > TELLING_RATIO * in_clean)[number]
    return telling & toxic[document]


def _first_copies(texts: pa.Array) -> np.ndarray:
    """Rows that are no copy of an earlier one by the least or greatest hash of their 5-word windows.

    The chance words of a text with many copies would else look telling.
    """
    ends = np.zeros((len(texts), 2), dtype=np.uint64)
    for text in words(texts, fold_case=True):
        at, hashes = text.windows(5)
        bounds = np.searchsorted(at, text.first)
        some = np.flatnonzero(np.diff(bounds))
        if len(some):
            ends[text.row + some, 0] = np.minimum.reduceat(hashes, bounds[some])
            ends[text.row + some, 1] = np.maximum.reduceat(hashes, bounds[some])
    new = np.ones(len(texts), dtype=bool)
    for column in ends.T:
        first = np.unique(column, return_index=True)[1]
        new &= np.isin(np.arange(len(texts)), first) | (column == 0)
    return np.flatnonzero(new)


def _no_features() -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(1 << SLOT_BITS, dtype=np.uint64), np.zeros(1 << SLOT_BITS, dtype=np.float32)


def train_model(texts: pa.Array, toxic: np.ndarray, share_toxic: float, rounds: int = 60) -> ToxicityModel:
    """Fit the chain on labelled texts; ``share_toxic`` is the share among all labelled documents."""
    rows = _first_copies(texts)
    texts, toxic = texts.take(pa.array(rows)), toxic[rows]
    if toxic.all() or not toxic.any():
        odds = np.log(max(share_toxic, 1e-6) / max(1 - share_toxic, 1e-6))
        return ToxicityModel(*_no_features(), np.zeros(4), odds, 0.0)
    # Only features and sizes are held of the parts; their byte tables are large.
    parts = [(_features(p), np.diff(p.first)) for p in words(texts, fold_case=True, between=_SEPARATORS)]
    features = np.concatenate([p[0] for p in parts], axis=1)
    first = np.concatenate([[0], *(p[1] for p in parts)]).cumsum()
    del parts
    target = _word_labels(features, first, toxic)
    chains, n = _Chains(first), max(1, int(target.sum()))
    model = ToxicityModel(*_no_features(), np.array([-1.0, 0.0, 0.0, -4.0]), 0.0, 1.0)
    uses = np.zeros(len(model.weights), dtype=np.int64)
    for kind in features:  # of features that share a slot the most frequent stays
        distinct, seen = np.unique(kind, return_counts=True)
        order = np.argsort(seen, kind="stable")
        distinct, seen = distinct[order], seen[order]
        more = seen > uses[_slots(distinct)]
        model.features[_slots(distinct[more])], uses[_slots(distinct[more])] = distinct[more], seen[more]
    local = [np.where(model.features[_slots(kind)] == kind, _slots(kind), len(model.weights)).astype(np.int32) for kind in features]
    weights = np.zeros(len(model.weights) + 5)
    weights[-4:] = model.transitions
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    joined = np.flatnonzero(chains.follows)
    was, now = target[joined - 1], target[joined]
    for step in range(1, rounds + 1):
        own = np.exp(np.clip(sum(weights[kind] for kind in local) + weights[-1], -20, 20)).astype(np.float32)
        enter, leave, stay = np.exp(weights[-4:-1]).tolist()
        ahead, back = chains.odds(own, enter, leave, stay)
        error = ahead * back / (1 + ahead * back) - target
        before, after = ahead[joined - 1], (own * back)[joined]
        total = 1 + enter * after + leave * before + stay * before * after
        slopes = np.zeros_like(weights)
        for kind in local:
            slopes[:-4] += np.bincount(kind, weights=error, minlength=len(weights) - 4)
        slopes[-4:] = (
            (enter * after / total - (~was & now)).sum(),
            (leave * before / total - (was & ~now)).sum(),
            (stay * before * after / total - (was & now)).sum(),
            error.sum(),
        )
        slopes = slopes / n + 1e-5 * weights
        slopes[-5] = 0  # words' features without a slot
        moment = 0.9 * moment + 0.1 * slopes
        spread = 0.99 * spread + 0.01 * slopes**2
        weights -= 0.3 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    model.weights[:], model.transitions = weights[:-5], weights[-4:]
    _fit_document_score(model, model.word_probabilities(features, first), first, toxic, share_toxic)
    return model


def _fit_document_score(model, probabilities, first, toxic, share_toxic, rounds: int = 30) -> None:
    """Logistic regression of the label on the logarithm of the expected toxic words."""
    x = np.stack([np.ones(len(toxic)), np.log(_per_document(probabilities, first).clip(0) + 0.01)])
    weight = np.where(toxic, share_toxic / toxic.mean(), (1 - share_toxic) / (1 - toxic.mean()))
    beta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-beta @ x))
        curve = (x * (weight * p * (1 - p))) @ x.T + 1e-2 * np.eye(2)
        beta += np.linalg.solve(curve, x @ (weight * (toxic - p)) - 1e-2 * beta)
    model.intercept, model.slope = map(float, beta)


def _train(share_toxic: float):
    """All training rows of one task to the fitted model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.bool_())]))
        toxic = rows["toxic"].to_numpy().astype(bool)
        model = train_model(pa.chunked_array(rows["text"].chunks, pa.string()).combine_chunks(), toxic, share_toxic)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    return run


def fit_toxicity(labelled: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on ``labelled (doc_id, text)`` with ``labels (doc_id, toxic)``.

    At most ``training_documents`` of each label are used, chosen by a hash of
    their id.  One task fits the model; only the model, which has a fixed size,
    reaches Spark's driver.
    """
    known = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropna().dropDuplicates(["doc_id"])
    known = known.join(labelled.select("doc_id").distinct(), "doc_id", "left_semi")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = known.where("toxic").orderBy(*order).limit(training_documents).unionByName(
        known.where("NOT toxic").orderBy(*order).limit(training_documents)
    )
    share = counts.get(True, 0) / max(1, sum(counts.values()))
    # Two times training_documents rows of an id and a flag.
    rows = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions("doc_id", "text")
    fitted = rows.select(F.col("text").cast("string"), "toxic").mapInArrow(_train(share), "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train_model(pa.array([], pa.string()), np.empty(0, dtype=bool), share)


def _spans(text: Words, probabilities: np.ndarray) -> list[list[tuple[int, int]]]:
    """(start, length) in characters of every run of likely toxic words, per text."""
    out = [[] for _ in range(len(text))]
    found = np.flatnonzero(probabilities >= 0.5)
    if len(found):
        characters = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])
        document = np.searchsorted(text.first, found, side="right") - 1
        starts_run = np.concatenate([[True], (np.diff(found) > 1) | (np.diff(document) > 0)])
        begin = np.flatnonzero(starts_run)
        end = np.append(begin[1:], len(found)) - 1
        for b, e in zip(begin, end):
            base = characters[text.offsets[document[b]]]
            start = characters[text.starts[found[b]]]
            out[document[b]].append((int(start - base), int(characters[text.ends[found[e]]] - start)))
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score ``docs (doc_id, text, ...)``.

    Returns ``doc_id``, ``score`` from 0 to 1, and ``toxic_spans``: start and
    length in characters of each run of words that are likelier toxic than not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in words(batch.column(1), fold_case=True, between=_SEPARATORS):
                p = shared.value.word_probabilities(_features(text), text.first)
                spans = [[{"start": a, "length": b} for a, b in s] for s in _spans(text, p)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(text.row, len(text)),
                        pa.array(shared.value.document_scores(p, text.first)),
                        pa.array(spans, span),
                    ],
                    names=["doc_id", "score", "toxic_spans"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, toxic_spans array<struct<start:long,length:long>>")
