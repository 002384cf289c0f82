"""Ranked lexical search: the documents that match each item of a query set best.

A document matters to the search only by how often it holds the items' words, and by its length.  So
documents are reduced to these counts; those with equal counts and length class are one class, which is
scored once against all items.  The classes with the highest scores then give back their documents in
order of doc_id.  Copies, and short or foreign texts that share a few words, cost next to nothing.

Scores follow BM25 in whole numbers, so every machine ranks alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.graphs import checkpointed
from staylens.llm.text_arrays import TextBlock, batch_blocks, text_blocks

#: Items are searched for together as long as they have about this many words in all.
ITEM_WORDS = 1 << 22
#: Classes scored at once, and scores held at once.
CLASSES, SCORES = 512, 1 << 20

#: Words are runs of ASCII letters, digits and all other characters beyond ASCII.
_SEPARATORS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def _counts(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, times) of each text's different words, and the number of all words of each text."""
    block.separators = _SEPARATORS
    lengths = np.diff(block.word_offsets)
    texts = np.repeat(np.arange(len(block)), lengths)
    words = block.words.view(np.int64)
    order = np.lexsort((words, texts))
    texts, words = texts[order], words[order]
    first = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (words[1:] != words[:-1]))[:len(words)])
    return texts[first], words[first], np.diff(np.append(first, len(words))), lengths


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items, block in text_blocks(batches):
        texts, words, times, _ = _counts(block)
        yield pa.RecordBatch.from_arrays([pa.array(items[texts]), pa.array(words), pa.array(times)], ["item", "word", "times"])


def _bags(vocabulary: np.ndarray):
    """Each document's length, and its counts of the vocabulary's words as pairs of 32-bit numbers."""
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, (block,) in batch_blocks(batches):
            texts, words, times, lengths = _counts(block)
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[at] == words
            pairs = np.stack([at[known], times[known]], axis=1).astype(np.int32)
            cuts = 8 * np.searchsorted(texts[known], np.arange(len(lengths) + 1)).astype(np.int64)
            bags = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(cuts), pa.py_buffer(pairs)])
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(lengths), bags.cast(pa.binary())], ["doc_id", "n", "bag"])
    return bags


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, times) of all bags of a column."""
    lists = [np.frombuffer(bag, np.int32).reshape(-1, 2) for bag in bags.to_pylist()]
    pairs = np.concatenate([np.zeros((0, 2), np.int32), *lists]).astype(np.int64)
    return np.repeat(np.arange(len(lists)), [len(pairs) for pairs in lists]), pairs[:, 0], pairs[:, 1]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each batch hold each word."""
    for batch in batches:
        found = np.bincount(_pairs(batch["bag"])[1])
        words = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(found[words])], ["word", "df"])


class _Best:
    """The ``k`` highest scores of each item so far; equal scores go by the least document."""

    def __init__(self, items: int, k: int):
        self.k, self.cutoff = k, np.ones(items, np.int64)
        self.rows, self.waiting = [np.zeros((4, 0), np.int64)], 0

    def add(self, scores: np.ndarray, first_item: int, classes: np.ndarray) -> None:
        """``scores`` by class and item; ``classes`` has each class's least document and hash."""
        at, item = np.nonzero(scores >= self.cutoff[first_item:first_item + scores.shape[1]])
        self.rows.append(np.stack([item + first_item, scores[at, item], *classes[:, at]]))
        self.waiting += len(at)
        if self.waiting > SCORES:
            self.reduce()

    def reduce(self) -> np.ndarray:
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, rank == self.k - 1]
        self.cutoff[last[0]] = last[1]
        self.rows, self.waiting = [rows[:, rank < self.k]], 0
        return self.rows[0]


def _scored(starts: np.ndarray, items: np.ndarray, times: np.ndarray, weights: np.ndarray, names: np.ndarray, k: int):
    """The best classes of each task; word ``w`` is in ``items[starts[w]:starts[w + 1]]``, so many ``times``."""
    width, n_items = max(1, SCORES // CLASSES), len(names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(n_items, k)
        for batch in batches:
            for begin in range(0, len(batch), CLASSES):
                rows = batch.slice(begin, CLASSES)
                at, word, tf = _pairs(rows["bag"])
                m = rows["m"].to_numpy()[at]
                value = weights[word] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
                # One entry for each item that has the word.
                number = starts[word + 1] - starts[word]
                entry = np.repeat(np.arange(len(word)), number)
                place = np.arange(len(entry)) + np.repeat(starts[word] - np.cumsum(number) + number, number)
                classes = np.stack([rows["first"].to_numpy(), rows["hash"].to_numpy()])
                for first in range(0, n_items, width):
                    inside = (items[place] >= first) & (items[place] < first + width)
                    e, p = entry[inside], place[inside]
                    scores = np.zeros((len(rows), min(width, n_items - first)), np.int64)
                    np.add.at(scores.reshape(-1), at[e] * scores.shape[1] + items[p] - first, value[e] * times[p])
                    best.add(scores, first, classes)
        item, *others = best.reduce()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[item], *others)], ["item", "score", "first", "hash"])
    return score


def _search(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item, doc_id, score): the ``k`` best documents of each of ``items`` (item, text), which have at least one word."""
    words = items.mapInArrow(_item_words, "item long, word long, times long").toArrow()
    vocabulary, word = np.unique(words["word"].to_numpy(), return_inverse=True)
    names, item = np.unique(words["item"].to_numpy(), return_inverse=True)
    order = np.argsort(word, kind="stable")
    starts = np.searchsorted(word[order], np.arange(len(vocabulary) + 1))

    bags = checkpointed(documents.mapInArrow(_bags(vocabulary), "doc_id long, n long, bag binary"))
    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("words")).first()
    if not total.words:
        return documents.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    counts = bags.select("bag").mapInArrow(_document_counts, "word long, df long").groupBy("word").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[counts["word"].to_numpy()] = counts["df"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in df.tolist()])

    # Length classes: 100 for an average document.
    m = F.expr(f"75 + (25 * n * {total.documents}L) div {total.words}L")
    members = bags.where("doc_id IS NOT NULL AND length(bag) > 0").select("doc_id", m.alias("m"), "bag")
    members = members.withColumn("hash", F.xxhash64("m", "bag"))
    classes = members.groupBy("hash", "m", "bag").agg(F.min("doc_id").alias("first"))
    score = _scored(starts, item[order], words["times"].to_numpy()[order], weights, names, k)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "first", "hash")
    found = classes.mapInArrow(score, "item long, score long, first long, hash long")
    found = checkpointed(found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).drop("n"))

    # The documents of these classes, at most k of each: equal hashes are compared by the bags themselves.
    near = members.join(found.select("hash").distinct(), "hash", "left_semi")
    own = Window.partitionBy("hash", "m", "bag")
    near = near.withColumn("n", F.row_number().over(own.orderBy("doc_id"))).where(F.col("n") <= k)
    near = near.withColumn("first", F.min("doc_id").over(own)).select("hash", "first", "doc_id")
    return found.join(near, ["hash", "first"]).select("item", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best.

    ``documents`` has doc_id and text, ``items`` item_id and text.  Only scores above 0 are returned; equal
    ones are ranked by ascending doc_id.  Capital letters A-Z count as small ones.

    Null and empty texts have no words.  Rows of documents without a doc_id count in the statistics but
    aren't returned; repeated rows each count and can each be returned.  Repeated items are searched for once;
    an item_id with different texts has a ranking for each.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    items = checkpointed(items.withColumn("item", F.monotonically_increasing_id()))
    words = items.select("item", "text").mapInArrow(_item_words, "item long, word long, times long")
    groups = -(-words.count() // ITEM_WORDS)
    own = items.join(words.select("item").distinct(), "item", "left_semi").select("item", "text")
    found = [_search(documents, own.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group), k) for group in range(groups)]
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), *(F.lit(0).cast("long").alias(x) for x in ("doc_id", "score"))).limit(0)
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
