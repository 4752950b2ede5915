"""Toxic passages tagged by a linear-chain conditional random field with two states.

Only documents are labelled, so token labels come from them: in toxic documents, the tokens with a
feature (a word or its beginning) that clean documents hold far too rarely for chance. The field is
trained on those tokens. Forward and backward passes over a whole text give each token's probability
of being toxic; the highest one is the document's score, and tokens of one half or more are reported
with their offsets.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain as joined

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sessionkit.llm.near_duplicates import shingles
from sessionkit.llm.worker_memory import keep

PREFIXES = (4, 5, 6)
SEGMENT_TOKENS = 256
CHARS_PER_STEP = 3_000_000
KNOWN_WORDS = 200_000
TOKENS_PER_STEP = 400_000
EDGE = re.compile(r"^\W+|\W+$")
SCORE_FIELDS = "score double, offending array<struct<start:int,stop:int>>"


def features(word: str) -> list[str]:
    """The word in lower case without edge punctuation, and its beginnings (marked by a star)."""
    core = EDGE.sub("", word.lower())
    return [core] + [core[:n] + "*" for n in PREFIXES if len(core) >= n]


def chain(emit: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probability of state 1 at each token, expected moves) of sequences laid end to end.

    ``emit`` are log odds of state 1, ``moves`` the log weights of going from state i to j. The
    passes step through all sequences at once; shorter ones drop out as they end.
    """
    t00, t01, t10, t11 = np.exp(moves).ravel()
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # sequences longer than t
    base = np.r_[0, np.cumsum(alive)]
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    begin = np.cumsum(lengths) - lengths
    step = np.arange(len(emit)) - np.repeat(begin, lengths)
    at = base[step] + np.repeat(rank, lengths)  # each token's place when tokens are laid out step by step
    gain = np.empty(len(emit))
    gain[at] = np.exp(np.clip(emit, -20, 20))
    ahead, behind = np.empty(len(emit)), np.ones(len(emit))  # odds from the left; weight ratio from the right
    for t in range(len(alive)):
        a, b = base[t], base[t + 1]
        if t:
            odds = ahead[base[t - 1] : base[t - 1] + b - a]
            ahead[a:b] = gain[a:b] * (t01 + odds * t11) / (t00 + odds * t10)
        else:
            ahead[a:b] = gain[a:b]
    for t in range(len(alive) - 2, -1, -1):
        a, n = base[t], alive[t + 1]
        right = gain[base[t + 1] : base[t + 1] + n] * behind[base[t + 1] : base[t + 1] + n]
        behind[a : a + n] = (t10 + t11 * right) / (t00 + t01 * right)
    odds = ahead * behind
    left = np.flatnonzero(step[:-1] < step[1:])  # tokens with a next one in their sequence
    x, right = ahead[at[left]], (gain * behind)[at[left + 1]]
    pairs = np.stack([np.full(len(left), t00), t01 * right, t10 * x, t11 * x * right])
    return (odds / (1 + odds))[at], (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


class Emissions(dict):
    """Log odds of the words a task has met, for a bounded number of them."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        value = self.model.emission(word)
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value


@dataclass
class ToxicityModel:
    """Feature weights (log odds), the weight of every token, and the moves between the states."""

    bias: float
    moves: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))


def label_features(texts: list[set[str]], toxic: np.ndarray, parts: dict) -> tuple[list[str], set[str]]:
    """(features of five or more texts, those that mark toxic tokens); ``parts`` has the words' features.

    Whole words are judged first. Beginnings are then judged by the other words that have them, so
    that one toxic word doesn't mark all words that begin alike.
    """
    share, common, marks = toxic.mean(), [], set()
    for own in (slice(0, 1), slice(1, None)):
        counts = [Counter(), Counter()]
        for words, label in zip(texts, toxic):
            counts[label].update({f for w in words if parts[w][0] not in marks for f in parts[w][own]})
        often = [f for f in counts[0].keys() | counts[1].keys() if f and counts[0][f] + counts[1][f] >= 5]
        common += often
        for f in often:
            t, n = counts[1][f], counts[0][f] + counts[1][f]
            surprise = t * np.log(max(t, 1) / (n * share)) + (n - t) * np.log(max(n - t, 1) / (n * (1 - share)))
            if t >= 0.95 * n and surprise >= np.log(len(often)) + 4:
                marks.add(f)
    return common, marks


def without_copies(texts: list[str]) -> list[int]:
    """Numbers of the texts that don't share a tenth of their five-word passages with earlier ones.

    A word that occurs in many copies of one text is no more telling than in one.
    """
    seen: set[int] = set()
    fresh = []
    for i, text in enumerate(texts):
        passages = shingles(text)
        own = set(passages[passages % np.uint64(4) == 0].tolist())
        if 10 * len(own & seen) <= len(own):
            fresh.append(i)
        seen |= own
    return fresh


def sequence_groups(lengths: np.ndarray) -> list[tuple[slice, slice]]:
    """(sequences, their tokens) in groups of about ``TOKENS_PER_STEP`` tokens, to bound memory."""
    ends = np.cumsum(lengths)
    cuts = np.searchsorted(ends, np.arange(TOKENS_PER_STEP, ends[-1] + TOKENS_PER_STEP, TOKENS_PER_STEP), "right")
    cuts = sorted({0, *np.minimum(cuts, len(lengths)).tolist(), len(lengths)})
    return [(slice(a, b), slice(int(ends[a] - lengths[a]), int(ends[b - 1]))) for a, b in zip(cuts, cuts[1:])]


def train(texts: list[str], toxic: list[int], rounds: int = 40) -> ToxicityModel:
    """Fit the field to labelled texts by gradient steps; without both labels nothing is toxic."""
    fresh = without_copies(texts)
    texts, labels = [texts[i] for i in fresh], np.array(toxic, np.int64)[fresh]
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(-20.0, np.zeros((2, 2)))
    words: dict[str, int] = {}
    split = [np.array([words.setdefault(w, len(words)) for w in t.split()], np.int64) for t in texts]
    once: dict[str, str] = {}  # many words share a beginning
    parts, names = {w: [once.setdefault(f, f) for f in features(w)] for w in words}, list(words)
    common, marks = label_features([{names[i] for i in ids} for ids in split], labels, parts)
    number = {f: i for i, f in enumerate(common)}
    ids = np.concatenate(split)
    rows = [[number[f] for f in parts[w] if f in number] for w in words]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used = np.array([i for r in rows for i in r], np.int64)
    marked = np.array([not marks.isdisjoint(parts[w]) for w in words], bool)
    del parts, names, once
    sizes = np.array([len(t) for t in split])
    want = (marked[ids] & np.repeat(labels == 1, sizes)).astype(float)
    # Long texts are cut into segments here, only to take fewer steps.
    lengths = np.concatenate([[SEGMENT_TOKENS] * (n // SEGMENT_TOKENS) + [n % SEGMENT_TOKENS] for n in sizes]).astype(int)
    lengths = lengths[lengths > 0]
    inner = np.ones(len(ids), bool)
    inner[np.cumsum(lengths) - 1] = False
    groups = sequence_groups(lengths)
    pairs = np.bincount((2 * want[:-1] + want[1:])[inner[:-1]].astype(int), minlength=4).reshape(2, 2)
    weight, bias, moves = np.zeros(len(common)), -4.0, np.zeros((2, 2))
    seen = [np.full(len(common), 1e-8), 1e-8, np.full((2, 2), 1e-8)]  # sums of squared gradients
    for _ in range(rounds):
        emit = bias + np.bincount(owner, weight[used], minlength=len(words))
        by_word, expected = np.zeros(len(words)), np.zeros((2, 2))
        for own, tokens in groups:
            found, expected_there = chain(emit[ids[tokens]], lengths[own], moves)
            by_word += np.bincount(ids[tokens], want[tokens] - found, minlength=len(words))
            expected += expected_there
        slopes = [np.bincount(used, by_word[owner], minlength=len(common)) - 0.01 * weight, by_word.sum(), pairs - expected]
        seen = [s + g * g for s, g in zip(seen, slopes)]
        weight, bias, moves = (v + 0.5 * g / np.sqrt(s) for v, g, s in zip((weight, bias, moves), slopes, seen))
    return ToxicityModel(float(bias), moves, {f: float(w) for f, w in zip(common, weight) if abs(w) > 0.1})


def labelled_rows(
    docs: DataFrame,
    labels: DataFrame,
    toxic_rows: int = 1200,
    clean_rows: int = 2400,
    most_chars: int = 5000,
    total_chars: int = 20_000_000,
) -> DataFrame:
    """(doc_id, text, toxic) of at most so many labelled documents of each kind, picked by a hash of the id.

    Those of over ``most_chars`` characters are taken, whole and shortest first, only where the others
    are too few: short texts show a toxic word's label best. Each kind ends before it passes
    ``total_chars``. Labels that are null are left out; of an id's several labels the highest counts, of
    its several texts the shortest.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    texts = docs.select("doc_id", "text", F.length("text").alias("chars")).where("chars is not null")
    there = texts.groupBy("doc_id").agg(F.min("chars").alias("chars")).join(known, "doc_id")
    order = [F.greatest("chars", F.lit(most_chars)), F.xxhash64("doc_id"), "doc_id"]
    picked = [there.where(F.col("toxic") == label).orderBy(*order).limit(most) for label, most in ((1, toxic_rows), (0, clean_rows))]
    so_far = F.sum("chars").over(Window.partitionBy("toxic").orderBy(*order))
    few = picked[0].union(picked[1]).withColumn("so_far", so_far).where(F.col("so_far") <= total_chars).drop("so_far")
    # Bounded by the row limits.
    return texts.join(F.broadcast(few), ["doc_id", "chars"]).dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, **limits: int) -> ToxicityModel:
    """A model trained on labelled documents (see ``labelled_rows`` for the ``limits``), in one task."""

    def learn(batches):
        rows = sorted((r["doc_id"], r["text"], r["toxic"]) for batch in batches for r in batch.to_pylist())
        model = train([text for _, text, _ in rows], [toxic for _, _, toxic in rows])
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    row = labelled_rows(docs, labels, **limits).repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(row.model) if row else train([], [])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1) and offending, the character spans of toxic tokens.

    Null and empty texts, and those without words, score 0. Columns with the new names are replaced.
    """
    known = Emissions(model)

    def score(texts: pa.Array) -> pa.Array:
        keep("toxicity")
        scores, spans, values, start = [], [], texts.to_pylist(), 0
        while start < len(values):
            stop, chars = start, 0
            while stop < len(values) and (stop == start or chars < CHARS_PER_STEP):
                chars += len(values[stop] or "")
                stop += 1
            some = values[start:stop]
            split = [(t or "").split() for t in some]
            lengths = np.array([len(w) for w in split])
            emit = np.fromiter(map(known.__getitem__, joined.from_iterable(split)), float, int(lengths.sum()))
            chances, _ = chain(emit, lengths, model.moves)
            ends = np.cumsum(lengths)
            for t, n, end in zip(some, lengths, ends):
                own = chances[end - n : end]
                scores.append(float(own.max(initial=0.0)))
                bad = set(np.flatnonzero(own >= 0.5).tolist())
                places = enumerate(re.finditer(r"\S+", t)) if bad else ()
                spans.append([{"start": m.start(), "stop": m.end()} for i, m in places if i in bad])
            start = stop
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)], names=["score", "offending"])

    old = [c for c in docs.columns if c not in ("score", "offending")]
    scored = arrow_udf(score, SCORE_FIELDS).asNondeterministic()(docs[text])
    return docs.select(*[docs[f"`{c}`"] for c in old], scored.alias("_toxic")).select(*[f"`{c}`" for c in old], "_toxic.*")
