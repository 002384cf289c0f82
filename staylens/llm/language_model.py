"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

A word's probability is that of its class, given the classes of the words before it, times the word's
share of its class.  The most frequent words are classes of their own; all others are dealt into
classes by their last two letters, which tell much about language and part of speech.  The class model
is log-bilinear: the vectors of the last words, each scaled by its distance, add up to a prediction
that is compared with every class's vector.

Counts cover all training documents, and so does training: every task trains on its own documents,
starting from the same parameters, and the results are averaged.  Scoring normalises over all classes by one matrix product
for many words at a time, so probabilities add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.text_arrays import LOWER, TextBlock, batch_blocks, mix, text_blocks
from staylens.plans.workspace import new_run_dir

#: Added to every word's count; one more word stands for all that were never seen.
SMOOTHING = 0.1
#: Frequent words whose counts all tasks know, and how many of them are classes of their own.
KNOWN_WORDS, OWN_CLASS = 32_768, 96
#: Classes of the other words, by ending; then come the end of a text and what is before its start.
ENDINGS = 64
END = OWN_CLASS + ENDINGS
CLASSES = END + 2
CONTEXT, DIMENSIONS = 3, 16
NOISE, BATCH, RATE = 32, 2048, 0.05

_U = np.uint64
#: Stands for the end of a text among word hashes.
_END_HASH = _U(0x0123456789ABCDEF)


@dataclass
class Vocabulary:
    """The hashes of frequent words in order, their training counts and their classes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, ending class, offsets): each text's words and its end."""
    cuts, ends = block.word_offsets, block.word_ends
    last = LOWER[block.data[ends - 1]].astype(_U)
    last |= np.where(ends - block.word_starts > 1, LOWER[block.data[ends - 2]], 0).astype(_U) << _U(8)
    ending = (mix(last) % _U(ENDINGS)).astype(np.int64) + OWN_CLASS
    return np.insert(block.words, cuts[1:], _END_HASH), np.insert(ending, cuts[1:], END), cuts + np.arange(len(cuts))


def _known(words: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the vocabulary and whether it is there."""
    at = np.minimum(np.searchsorted(vocabulary.words, words), len(vocabulary.words) - 1)
    return at, vocabulary.words[at] == words


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's most frequent words with their counts and endings.

    Before them come rows for whole endings, with the ending in place of a word's hash.
    """
    words, counts, endings = np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.zeros(CLASSES, np.int64)
    for _, block in text_blocks(batches):
        own, ending, _ = _tokens(block)
        total += np.bincount(ending, minlength=CLASSES)
        own, first, n = np.unique(own, return_index=True, return_counts=True)
        words, counts, endings = np.append(words, own), np.append(counts, n), np.append(endings, ending[first])
        if len(words) > 16 * KNOWN_WORDS:
            words, counts, endings = _most_frequent(words, counts, endings, 4 * KNOWN_WORDS)
    words, counts, endings = _most_frequent(words, counts, endings, KNOWN_WORDS)
    whole = np.arange(CLASSES)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(whole, words.view(np.int64))), pa.array(np.append(total, counts)),
                                      pa.array(np.append(whole, endings))], ["word", "n", "ending"])


def _most_frequent(words: np.ndarray, counts: np.ndarray, endings: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    words, first, place = np.unique(words, return_index=True, return_inverse=True)
    counts = np.bincount(place, counts, len(words)).astype(np.int64)
    top = np.argsort(-counts, kind="stable")[:most]
    return words[top], counts[top], endings[first][top]


def _vocabulary(training: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The most frequent words, and how often about each class occurs; exact counts come later.

    A word that makes up a 32,768th of the corpus is among the most frequent of some partition.
    """
    found = (training.mapInArrow(_frequent, "word long, n long, ending long").groupBy("word")
             .agg(F.sum("n").alias("n"), F.min("ending").alias("ending")).orderBy(F.desc("n"), "word")
             .limit(KNOWN_WORDS + CLASSES).toArrow())
    words, counts, classes = (found[c].to_numpy().copy() for c in ("word", "n", "ending"))
    whole = (words >= 0) & (words < CLASSES)
    frequency = np.bincount(classes[whole], counts[whole], CLASSES)
    words, counts, classes = words[~whole].view(_U), counts[~whole], classes[~whole]
    plain = np.flatnonzero(words != _END_HASH)[:OWN_CLASS]
    np.subtract.at(frequency, classes[plain], counts[plain])
    frequency[:len(plain)] = counts[plain]
    classes[plain] = np.arange(len(plain))
    if _END_HASH not in words:
        words, counts, classes = np.append(words, _END_HASH), np.append(counts, 1), np.append(classes, END)
    order = np.argsort(words)
    return Vocabulary(words[order], counts[order], classes[order]), np.maximum(frequency, 0) + 1.0


class LogBilinear:
    """Class vectors before and at a word, a scale for each distance, and a bias for each class."""

    def __init__(self, frequency: np.ndarray):
        rng = np.random.default_rng(0)
        self.before = rng.normal(0, 0.1, (CLASSES, DIMENSIONS)).astype(np.float32)
        self.at = rng.normal(0, 0.1, (CLASSES, DIMENSIONS)).astype(np.float32)
        self.scale = np.full((CONTEXT, DIMENSIONS), 0.5, np.float32)
        self.bias = np.log(frequency / frequency.sum()).astype(np.float32)
        self.squares = [np.zeros_like(x) for x in (self.before, self.at, self.scale, self.bias)]
        self.noise = (frequency / frequency.sum()).astype(np.float64)

    def flat(self) -> np.ndarray:
        return np.concatenate([x.reshape(-1) for x in (self.before, self.at, self.scale, self.bias)])

    def load(self, flat: np.ndarray) -> None:
        cut = 0
        for x in (self.before, self.at, self.scale, self.bias):
            x[...] = flat[cut:cut + x.size].reshape(x.shape)
            cut += x.size

    def predict(self, context: np.ndarray) -> np.ndarray:
        return np.einsum("cbd,cd->bd", self.before[context], self.scale)

    def log_probabilities(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The natural logarithm of each word's class probability, normalised over all classes."""
        scores = self.predict(context) @ self.at.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        chosen = scores[np.arange(len(word)), word]
        return chosen - np.log(np.exp(scores, out=scores).sum(axis=1))

    def train(self, context: np.ndarray, word: np.ndarray, rng: np.random.Generator) -> None:
        """One step: tell the words that follow from words drawn by frequency alone.

        Each parameter's rate falls with the changes that it has had.
        """
        noise = rng.choice(CLASSES, NOISE, p=self.noise)
        predicted = self.predict(context)
        level = np.log(NOISE * self.noise + 1e-12).astype(np.float32)
        true = 1 - _sigmoid((predicted * self.at[word]).sum(axis=1) + self.bias[word] - level[word])
        false = -_sigmoid(predicted @ self.at[noise].T + self.bias[noise] - level[noise])
        back = true[:, None] * self.at[word] + false @ self.at[noise]
        drawn = np.zeros((CLASSES, NOISE), np.float32)
        drawn[noise, np.arange(NOISE)] = 1
        forward = drawn @ (false.T @ predicted)
        _add_by(forward, word, true[:, None] * predicted)
        earlier, scales = np.zeros_like(self.before), np.zeros_like(self.scale)
        for i in range(CONTEXT):
            scales[i] = (back * self.before[context[i]]).sum(axis=0)
            _add_by(earlier, context[i], back * self.scale[i])
        biases = drawn @ false.sum(axis=0) + np.bincount(word, true, CLASSES).astype(np.float32)
        for i, (values, change) in enumerate(((self.before, earlier), (self.at, forward), (self.scale, scales), (self.bias, biases))):
            change /= len(word)
            self.squares[i] += change ** 2
            values += RATE * change / np.sqrt(self.squares[i] + 1e-8)


def _add_by(sums: np.ndarray, key: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``sums`` that ``key`` names."""
    order = np.argsort(key.astype(np.uint8), kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    sums[key[order[first]]] += np.add.reduceat(values[order], first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _contexts(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The classes of the words before each word, nearest first; before a text's start, the last class."""
    place = np.arange(len(classes)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = np.full((CONTEXT, len(classes)), CLASSES - 1)
    for i in range(CONTEXT):
        out[i, i + 1:] = np.where(place[i + 1:] > i, classes[:len(classes) - i - 1], CLASSES - 1)
    return out


def _classes(block: TextBlock, vocabulary: Vocabulary):
    words, ending, offsets = _tokens(block)
    at, known = _known(words, vocabulary)
    return words, at, known, np.where(known, vocabulary.classes[at], ending), offsets


def _train(vocabulary: Vocabulary, model: LogBilinear):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A partition's counts of frequent words and of all classes, then its parameters times its words."""
        rng, size = np.random.default_rng(1), len(vocabulary.words)
        counts = np.zeros(size + CLASSES)
        for _, block in text_blocks(batches):
            _, at, known, classes, offsets = _classes(block, vocabulary)
            counts[:size] += np.bincount(at[known], minlength=size)
            counts[size:] += np.bincount(classes, minlength=CLASSES)
            context = _contexts(classes, offsets)
            for part in np.array_split(rng.permutation(len(classes)), len(classes) // BATCH + 1):
                if len(part):
                    model.train(context[:, part], classes[part], rng)
        flat = np.append(counts, model.flat() * counts[size:].sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "x"])
    return train


_SCORED = ("doc_id long, training boolean, n_tokens long, n_known long, log_count double, log_own double, "
           "log_classes double, endings array<int>, words array<long>, times array<int>")


def _score(vocabulary: Vocabulary, model: LogBilinear):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What frequent words and the classes add to each document's score, and its other words."""
        log_count, seen = np.log10(vocabulary.counts + SMOOTHING), vocabulary.counts > 0
        for rows, (block,) in batch_blocks(batches):
            words, at, known, classes, offsets = _classes(block, vocabulary)
            context, size = _contexts(classes, offsets), len(block)
            owner = np.repeat(np.arange(size), np.diff(offsets))
            chance = np.concatenate([model.log_probabilities(context[:, i:i + 4096], classes[i:i + 4096])
                                     for i in range(0, len(classes), 4096)]).astype(np.float64) / np.log(10)
            ended = (classes >= OWN_CLASS) & (classes < END)
            endings = np.bincount(owner[ended] * ENDINGS + classes[ended] - OWN_CLASS, minlength=size * ENDINGS).astype(np.int32)
            # Of other words, the lowest bits give way to the class, which is the same wherever a word occurs.
            other = (words[~known] & ~_U(ENDINGS - 1)) | (classes[~known] - OWN_CLASS).astype(_U)
            order = np.lexsort((other, owner[~known]))
            other, holder = other[order], owner[~known][order]
            first = np.flatnonzero(np.append(True, (np.diff(other) != 0) | (np.diff(holder) != 0))[:len(other)])
            times = np.diff(np.append(first, len(other))).astype(np.int32)
            cuts = np.searchsorted(holder[first], np.arange(size + 1)).astype(np.int32)
            count = np.where(known, log_count[at], 0)
            total = lambda x: pa.array(np.bincount(owner, x, size))
            yield pa.RecordBatch.from_arrays([
                rows.column(0), rows.column(1), pa.array(np.diff(offsets)),
                pa.array(np.bincount(owner[known & seen[at]], minlength=size)), total(count), total(np.where(ended, 0, count)), total(chance),
                pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * ENDINGS, pa.array(endings)),
                pa.ListArray.from_arrays(cuts, pa.array(other[first].view(np.int64))), pa.ListArray.from_arrays(cuts, pa.array(times))],
                [c.split()[0] for c in _SCORED.split(", ")])
    return score


def score_documents(documents: DataFrame, training: str = "training") -> DataFrame:
    """Each document's score by word counts alone and by the model, learnt from the rows marked ``training``.

    ``documents`` has doc_id, text and the boolean ``training``.  Returns doc_id, training, n_tokens (the
    words and one end), n_known (those that occur in training), train_tokens, base_score and score, both
    the sum of log10 probabilities.  A null or empty text is only an end.  Repeated rows and those without
    a doc_id are scored like others.  Without training rows every word counts as never seen.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                             F.coalesce("text", F.lit("")).alias("text"))
    taught = texts.where("training").select("doc_id", "text")
    vocabulary, frequency = _vocabulary(taught)
    size = len(vocabulary.words)
    model = LogBilinear(frequency)
    learnt = taught.mapInArrow(_train(vocabulary, model), "place long, x double").groupBy("place").agg(F.sum("x").alias("x")).toArrow()
    flat = np.zeros(size + CLASSES + len(model.flat()))
    flat[learnt["place"].to_numpy()] = learnt["x"].to_numpy()
    vocabulary.counts, classes = flat[:size], flat[size:size + CLASSES]
    tokens = classes.sum()
    if tokens:
        model.load((flat[size + CLASSES:] / tokens).astype(np.float32))

    folder = new_run_dir(spark, "language-model")
    texts.mapInArrow(_score(vocabulary, model), _SCORED).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.parquet(folder)
    other = scored.select("row", "training", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", "training", "w.*")
    taught_times = F.sum(F.when(F.col("training"), F.col("times")).otherwise(0))
    distinct = (other.where("training").groupBy("words").count().groupBy(F.pmod("words", F.lit(ENDINGS)).alias("ending"))
                .count().collect())
    listed = np.bincount(vocabulary.classes[vocabulary.counts > 0], minlength=CLASSES).astype(float)
    for ending, n in distinct:
        listed[OWN_CLASS + ending] += n
    whole = log10(tokens + SMOOTHING * (listed.sum() + 1))
    mass = np.log10(classes + SMOOTHING * (listed + 1))[OWN_CLASS:END]

    counted = other.withColumn("c", taught_times.over(Window.partitionBy("words")))
    rare = counted.groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("c") + SMOOTHING)).alias("log_rare"),
                                      F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("n_rare"))
    in_class = F.aggregate(F.zip_with("endings", F.array(*map(F.lit, mass.tolist())), lambda n, m: n * m), F.lit(0.0), lambda a, x: a + x)
    log_counts = F.col("log_count") + F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), (log_counts - F.col("n_tokens") * whole).alias("base_score"),
        (log_counts - F.col("log_own") + F.col("log_classes") - in_class).alias("score"))
