"""How likely texts are under a language model that learns from the corpus itself.

Words are lower-cased (A-Z) and parted by ASCII white space; an end follows each text and counts as a
word. Every word of every training text is counted. The most frequent words are classes of their own,
the others are grouped by their last two bytes. The neural model gives a word's class a probability from
the words before it, and the counts give the word's share of its class, so that the probabilities of all
known words, and of one unknown word in each class of several, add up to 1.

Counts of frequent words are sent to the tasks, a bounded number of them. Occurrences of the others,
about one word in ten, are joined to the stored counts. Texts are parted into words once for the counts and
once for their classes, a byte each, which are stored for training and scoring.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm.log_bilinear import LogBilinear

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
END = b""
OWN_CLASSES = 64
ENDINGS = 190
FREQUENT_WORDS = 100_000
COUNTED_WORDS = 400_000
WORDS_PER_STEP = 300_000
ROUNDS = 2
# Added to every count, so that unknown words have a chance.
SMOOTH = 0.1


def words_of(text: str | None) -> list[bytes]:
    """Words of a text and its end; a null text has only an end."""
    words = (text or "").encode().translate(LOWER).split()
    words.append(END)
    return words


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts, combined in each task before the shuffle."""

    def count(batches):
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(words_of(value.as_py()))
                if len(seen) > COUNTED_WORDS:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    def table(seen):
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return texts.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequency_band(n: str = "n") -> Column:
    """Quarters of the count's power of two, to find a bounded number of frequent words."""
    return F.floor(4 * F.log2(n))


@dataclass
class Vocabulary:
    """What tasks know of the counts: frequent words, and the class of any word."""

    total: int  # all training words
    distinct: int
    least_band: int  # of the frequent words
    places: dict[bytes, int]  # of the frequent words in the arrays below
    classes: np.ndarray
    logs: np.ndarray  # log10 of the smoothed counts
    endings: dict[bytes, int]  # their classes; the last class holds all other endings
    class_counts: np.ndarray
    class_logs: np.ndarray  # log10 of the smoothed counts of classes of several words; 0 for one word

    @classmethod
    def build(cls, counts: DataFrame) -> Vocabulary:
        """From the stored counts. At most ``FREQUENT_WORDS`` words and all endings of two bytes are collected."""
        bands = counts.groupBy(frequency_band().alias("band")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
        total, distinct = sum(r.n for r in bands), sum(r.words for r in bands)
        least, room = 1 << 10, FREQUENT_WORDS
        for row in sorted(bands, key=lambda r: -r.band):
            room -= row.words
            if room < 0:
                break
            least = row.band
        frequent = [(bytes(r.word), r.n) for r in counts.where(frequency_band() >= least).collect()]
        frequent.sort(key=lambda r: (-r[1], r[0]))
        own = [END] + [w for w, _ in frequent if w != END][: OWN_CLASSES - 1]
        number = {w: i for i, w in enumerate(own)}
        by_ending = counts.where(F.length("word") > 0).groupBy(F.substring("word", -2, 2).alias("ending"))
        mass = {bytes(r.ending): [r.n, r.words] for r in by_ending.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
        known = dict(frequent)
        for word in own[1:]:
            mass[word[-2:]][0] -= known[word]
            mass[word[-2:]][1] -= 1
        chosen = sorted(mass, key=lambda e: (-mass[e][0], e))[:ENDINGS]
        endings = {e: len(own) + i for i, e in enumerate(chosen)}
        sizes = np.zeros((2, len(own) + len(endings) + 1))
        sizes[0, : len(own)] = [known.get(w, 0) for w in own]
        for ending, row in mass.items():
            sizes[:, endings.get(ending, -1)] += row
        class_logs = np.log10(sizes[0] + SMOOTH * (sizes[1] + 1))
        class_logs[: len(own)] = 0
        classes = np.array([number.get(w, endings.get(w[-2:], len(class_logs) - 1)) for w, _ in frequent], np.int64)
        logs = np.log10(np.array([n for _, n in frequent], float) + SMOOTH)
        places = {w: i for i, (w, _) in enumerate(frequent)}
        return cls(total, distinct, least, places, classes, logs, endings, sizes[0], class_logs)

    def shares(self) -> np.ndarray:
        """The classes' shares of all words."""
        smoothed = self.class_counts + SMOOTH
        return smoothed / smoothed.sum()

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(places among the frequent words or -1, classes, where the rare words are)."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(places < 0)
        classes = self.classes[places] if len(self.classes) else np.zeros(len(words), np.int64)
        other = len(self.class_logs) - 1
        classes[rare] = [self.endings.get(words[i][-2:], other) if words[i] else 0 for i in rare.tolist()]
        return places, classes, rare


def steps(batches, text: str):
    """(rows, words of their texts end to end, each text's number of words), for a bounded number of words."""
    for batch in batches:
        words, lengths, first = [], [], 0
        for i, value in enumerate(batch.column(text)):
            own = words_of(value.as_py())
            words += own
            lengths.append(len(own))
            if len(words) >= WORDS_PER_STEP or i == batch.num_rows - 1:
                yield batch.slice(first, len(lengths)), words, np.array(lengths)
                words, lengths, first = [], [], i + 1


def look_up_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """A row for each text, with the other columns of ``docs`` and what the vocabulary tells of its words.

    Added are row (unique), n_tokens, classes (a byte for each word), and without the rare words n_known, base
    and inside, the log10 of the smoothed counts and of the words' shares of their classes; and the rare words.
    """
    others = [c for c in docs.columns if c != text]

    def look_up(batches):
        number = TaskContext.get().partitionId() << 40
        logs, own_class = np.r_[vocabulary.logs, 0.0], vocabulary.class_logs == 0
        for rows, words, lengths in steps(batches, text):
            places, classes, rare = vocabulary.look_up(words)
            begins = np.cumsum(lengths) - lengths
            ends = np.r_[begins, len(words)].astype(np.int32)
            base = logs[places]
            inside = np.where(own_class[classes], 0, base - vocabulary.class_logs[classes])
            offsets = np.searchsorted(rare, ends).astype(np.int32)
            columns = {c: rows.column(c) for c in others} | {
                "row": pa.array(np.arange(number, number + len(lengths))),
                "n_tokens": pa.array(lengths),
                "classes": pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(classes.astype(np.uint8))]),
                "n_known": pa.array(lengths - np.diff(offsets)),
                "base": pa.array(np.add.reduceat(base, begins)),
                "inside": pa.array(np.add.reduceat(inside, begins)),
                "rare": pa.ListArray.from_arrays(pa.array(offsets), pa.array([words[i] for i in rare.tolist()], pa.binary())),
            }
            number += len(lengths)
            yield pa.RecordBatch.from_pydict(columns)

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    fields = "row long, n_tokens long, classes binary, n_known long, base double, inside double, rare array<binary>"
    return docs.mapInArrow(look_up, kept + fields)


def class_steps(batches):
    """(rows, classes of their words end to end, where each text begins, its number of words), for a bounded number of words."""
    for batch in batches:
        lengths = np.array([len(c) for c in batch.column("classes").to_pylist()], np.int64)
        parts = (np.cumsum(lengths) - lengths) // WORDS_PER_STEP
        cuts = np.r_[0, np.flatnonzero(np.diff(parts)) + 1, len(lengths)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if a < b:
                rows = batch.slice(a, b - a)
                classes = np.frombuffer(b"".join(rows.column("classes").to_pylist()), np.uint8).astype(np.int64)
                yield rows, classes, np.cumsum(lengths[a:b]) - lengths[a:b], lengths[a:b]


def train(texts: DataFrame, vocabulary: Vocabulary, text: str = "text", rounds: int = ROUNDS) -> np.ndarray | None:
    """Parameters learnt from all ``texts``; none without texts."""
    return train_on_classes(look_up_texts(texts.select(text), vocabulary, text), vocabulary.shares(), rounds)


def train_on_classes(looked_up: DataFrame, shares: np.ndarray, rounds: int = ROUNDS) -> np.ndarray | None:
    """Parameters learnt from the ``classes`` of all rows; none without rows.

    In each round every task goes through all words of its own texts, starting from the same parameters. The
    mean of what the tasks have learnt, weighted by their words, starts the next round.
    """
    packed = None
    for number in range(rounds):

        def learn(batches, start=packed, number=number):
            model, seen = LogBilinear(shares, start), 0
            random = np.random.default_rng([number, TaskContext.get().partitionId()])
            for _, classes, begins, lengths in class_steps(batches):
                model.learn(classes, np.repeat(begins, lengths), random)
                seen += len(classes)
            if seen:
                values = pa.array([model.packed()], pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), values], ["seen", "learnt"])

        learnt = looked_up.select("classes").mapInArrow(learn, "seen double, learnt array<float>")
        each = learnt.select("seen", F.posexplode("learnt").alias("place", "value")).groupBy("place")
        mean = each.agg((F.sum(F.col("seen") * F.col("value")) / F.sum("seen")).alias("value")).collect()
        if not mean:
            return None
        packed = np.array([r.value for r in sorted(mean, key=lambda r: r.place)], np.float32)
    return packed


def score_classes(looked_up: DataFrame, shares: np.ndarray, packed: np.ndarray | None) -> DataFrame:
    """(id, row, n_tokens, n_known, base, score): the model's log10 probability of every text, without the rare words' shares."""

    def score(batches):
        model = LogBilinear(shares, packed)
        for rows, classes, begins, lengths in class_steps(batches):
            chances = np.add.reduceat(model.log_chances(classes, np.repeat(begins, lengths)), begins) / np.log(10)
            columns = {c: rows.column(c) for c in ("id", "row", "n_tokens", "n_known", "base")}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(chances + rows.column("inside").to_numpy())})

    kind = looked_up.schema["id"].dataType.simpleString()
    fields = f"id {kind}, row long, n_tokens long, n_known long, base double, score double"
    return looked_up.drop("learn", "rare").mapInArrow(score, fields)


def score_texts(spark: SparkSession, docs: DataFrame, learn: Column, folder: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    The model learns from the rows for which ``learn`` is true. ``base_score`` is the log10 probability of
    the text under the smoothed counts alone, ``score`` under the model; n_known counts the words that
    training texts hold. Counts and the words' classes are stored below ``folder``, which all executors can
    reach. Null and empty texts have one word, their end. Repeated ids and rows are scored each on their
    own; other columns are ignored. With nothing to learn from, all words are unknown.
    """
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    count_words(rows.where("learn")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = Vocabulary.build(counts)
    look_up_texts(rows, vocabulary).write.parquet(f"{folder}/classes")
    looked_up = spark.read.parquet(f"{folder}/classes")
    shares = vocabulary.shares()
    score_classes(looked_up, shares, train_on_classes(looked_up.where("learn"), shares)).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    uncommon = counts.where(frequency_band() < vocabulary.least_band)
    met = looked_up.select("row", F.explode("rare").alias("word")).join(uncommon, "word", "left")
    added = met.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("more"), F.count("n").alias("found"))
    every = float(np.log10(vocabulary.total + SMOOTH * (vocabulary.distinct + 1)))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        F.col("id").alias(id),
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - every * F.col("n_tokens")).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
