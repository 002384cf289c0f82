"""Finding benchmark passages in documents, copied or paraphrased, by latent semantic retrieval.

Passages are weighted by TF-IDF over the words that occur in the benchmark, with frequencies among
all passages of the corpus.  A randomised singular value decomposition, computed by all tasks
together, gives a space of few dimensions in which rephrased passages stay close.  Stretches of
documents that are close to a benchmark passage there are then compared word by word: a copy has most
of the passage's words in their order, and a paraphrase has at least half of them and its answer, the
passage's last words.

A space of few dimensions can lose a passage, above all one of frequent words.  So stretches that have enough
of a passage's words, in whatever order, are compared with it as well, however far apart the two are there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.graphs import checkpointed
from staylens.llm.text_arrays import text_blocks

#: Benchmark items are cut into passages of at most so many words; stretches of documents are twice
#: as long and overlap by half, so every passage lies whole in one of them.
PASSAGE_WORDS = 48
#: A passage with fewer words cannot be told from chance.
LEAST_WORDS = 8
#: A latent space keeps apart about as many passages as it has dimensions; more passages get several.
SPACE_PASSAGES, SPARE = 240, 16
COSINE = 0.35
#: A copy has at least so many of the rarest terms of its passage, when as many more are listed as it may lack.
RAREST = 4
#: The latent space is learned from stretches that have so many of the so many rarest terms of any passage.
LEARNED, LEARNED_RAREST = 2, 8
#: Taken off each inverse frequency, so that words in more than about a fifth of all stretches hardly count.
COMMON, LEAST_WEIGHT = 1.5, 0.01
COPIED, REPHRASED, ANSWER_WORDS = 0.75, 0.5, 5
#: Terms are looked up by their first bits, in a table of about so many places for each.
PLACES = 16
#: Counts of pairs that are kept while stretches are sought; pairs that share one only make it greater.
COUNTS = 1 << 20
#: More benchmark text than this is searched for in several runs, so that what tasks share stays small.
BENCHMARK_BYTES = 1 << 23


@dataclass
class Benchmark:
    """Passages as numbers of the sorted ``terms``; ``weight`` is a term's inverse document frequency."""

    terms: np.ndarray
    item_ids: list[int]
    passages: list[np.ndarray]
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0))
    basis: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def numbers(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that gives each word's term, or the number of terms for a word that the benchmark lacks."""
        n, bits = len(self.terms), (PLACES * len(self.terms)).bit_length()
        shift = np.uint64(64 - bits)
        held = np.bincount((self.terms >> shift).astype(np.int64), minlength=1 << bits)
        first, most = np.cumsum(held) - held, int(held.max())
        terms = np.append(self.terms, self.terms[-1:])

        def find(words: np.ndarray) -> np.ndarray:
            at = first[words >> shift]
            for _ in range(most - 1):  # the few terms with the same first bits, in their order
                at += (terms[at] < words) & (at < n)
            return np.where(terms[at] == words, at, n)
        return find

    def groups(self) -> Iterator[Benchmark]:
        """The passages in groups that share a latent space; only a group's own terms have weight there."""
        for at in range(0, len(self.passages), SPACE_PASSAGES):
            own = self.passages[at:at + SPACE_PASSAGES]
            weight = np.zeros_like(self.weight)
            weight[np.concatenate(own)] = self.weight[np.concatenate(own)]
            yield Benchmark(self.terms, self.item_ids[at:at + SPACE_PASSAGES], own, weight)

    def rarest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(offsets, lists, needed): the lists that each term is in, and how many terms of a list a stretch needs.

        A passage has three lists: for copies, for paraphrases and for learning the latent space.  A stretch that
        has too few terms of the first two cannot hold the passage.
        """
        pairs, needed = [], []
        for passage in self.passages:
            lacking = len(passage) - int(np.ceil(COPIED * len(passage)))
            for words, spare in ((passage, lacking), (passage[-ANSWER_WORDS:], 0)):
                terms = sorted(np.unique(words).tolist(), key=lambda t: (-self.weight[t], t))[:spare + RAREST]
                pairs += [(t, len(needed)) for t in terms]
                needed.append(max(1, len(terms) - spare))
            pairs += [(t, len(needed)) for t in sorted(np.unique(passage).tolist(), key=lambda t: (-self.weight[t], t))[:LEARNED_RAREST]]
            needed.append(LEARNED)
        term, listed = np.array(sorted(pairs)).T
        return np.searchsorted(term, np.arange(len(self.terms) + 2)), listed, np.array(needed)

    def holders(self):
        """A function that tells which stretches have enough words of which passages to hold them."""
        terms = np.unique(np.concatenate(self.passages))
        column = np.full(len(self.terms) + 1, len(terms))
        column[terms] = np.arange(len(terms))
        words, answers = (np.zeros((len(terms) + 1, len(self.passages)), np.float32) for _ in range(2))
        for i, passage in enumerate(self.passages):
            np.add.at(words[:, i], column[passage], 1)
            np.add.at(answers[:, i], column[passage[-ANSWER_WORDS:]], 1)
        words[-1] = answers[-1] = 0
        sizes = np.array([len(p) for p in self.passages])

        def find(stretches: list[np.ndarray]) -> np.ndarray:
            has = np.zeros((len(stretches), len(terms) + 1), np.float32)
            has[np.repeat(np.arange(len(stretches)), [len(s) for s in stretches]), column[np.concatenate(stretches)]] = 1
            share = has @ words / sizes
            return (share >= COPIED - 1e-6) | ((share >= REPHRASED - 1e-6) & (has @ answers == ANSWER_WORDS))
        return find

    def rows(self, passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The passages' weighted terms as a sparse matrix of unit rows: (row, term, weight)."""
        row = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
        term = np.concatenate([*passages, np.zeros(0, np.int64)])
        used = np.append(self.weight, 0)[term] > 0
        pair, count = np.unique(row[used] * len(self.terms) + term[used], return_counts=True)
        row, term = np.divmod(pair, len(self.terms))
        weight = self.weight[term] * count
        return row, term, weight / np.sqrt(np.bincount(row, weight ** 2))[row]

    def latent(self, passages: list[np.ndarray]) -> np.ndarray:
        """The passages' directions in the latent space."""
        out = _times(*self.rows(passages), self.basis, len(passages))
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def _different(values: np.ndarray) -> np.ndarray:
    """The different values in their order; sorting is faster here than the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _times(row: np.ndarray, term: np.ndarray, weight: np.ndarray, matrix: np.ndarray, size: int) -> np.ndarray:
    """A sparse matrix of ``size`` rows, given in their order, times ``matrix``."""
    out, cuts = np.zeros((size, matrix.shape[1])), np.searchsorted(row, np.arange(size + 1))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        out[i] = weight[a:b] @ matrix[term[a:b]]
    return out


def _sum_by(key: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sums of the rows of ``values`` that have the same ``key``."""
    out, order = np.zeros((size, values.shape[1])), np.argsort(key, kind="stable")
    if len(key):
        present, first = np.unique(key[order], return_index=True)
        out[present] = np.add.reduceat(values[order], first)
    return out


def _read_benchmark(items: DataFrame) -> Benchmark | None:
    rows = items.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").toArrow().to_batches()
    ids, passages = [], []
    for item_ids, block in text_blocks(rows):
        for item, a, b in zip(item_ids.tolist(), block.word_offsets[:-1], block.word_offsets[1:], strict=True):
            pieces = max(1, round((b - a) / PASSAGE_WORDS + 0.49))
            for words in np.array_split(block.words[a:b], pieces):
                if len(words) >= LEAST_WORDS:
                    ids.append(item)
                    passages.append(words)
    if not ids:
        return None
    found = Benchmark(np.unique(np.concatenate(passages)), ids, [])
    found.passages = list(map(found.numbers(), passages))
    return found


def _stretch_frequency(benchmark: Benchmark):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many pieces of documents, as long as a passage, each term is; the last row counts the pieces."""
        total, n, numbers = np.zeros(len(benchmark.terms) + 1, np.int64), len(benchmark.terms), benchmark.numbers()
        for _, block in text_blocks(batches):
            term, cuts = numbers(block.words), block.word_offsets
            place = np.flatnonzero(term < n)
            owner = np.searchsorted(cuts, place, "right") - 1
            pieces = -(-np.diff(cuts) // PASSAGE_WORDS)
            piece = (np.cumsum(pieces) - pieces)[owner] + (place - cuts[owner]) // PASSAGE_WORDS
            total[:n] += np.bincount(_different(piece * n + term[place]) % n, minlength=n)
            total[n] += pieces.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n + 1)), pa.array(total)], ["term", "n"])
    return count


def _stretches(benchmark: Benchmark):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of documents that have enough rare terms of a passage: (doc_id, word, learned, terms)."""
        numbers, (offsets, lists, needed) = benchmark.numbers(), benchmark.rarest()
        for ids, block in text_blocks(batches):
            term, cuts = numbers(block.words), block.word_offsets
            pieces = -(-np.diff(cuts) // PASSAGE_WORDS)
            before = np.cumsum(pieces) - pieces
            listed = offsets[term + 1] - offsets[term]
            place = np.flatnonzero(listed)
            owner = np.searchsorted(cuts, place, "right") - 1
            piece = before[owner] + (place - cuts[owner]) // PASSAGE_WORDS
            # A word lies in the stretch that begins with its piece and in the one before, if there is one.
            times = listed[place]
            at = np.repeat(offsets[term[place]], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            key, word, piece = lists[at], np.repeat(term[place], times), np.repeat(piece, times)
            earlier = piece > np.repeat(before[owner], times)
            pair = piece * len(needed) + key
            pair, word = np.append(pair, pair[earlier] - len(needed)), np.append(word, word[earlier])
            # Most pairs of stretch and list have too few words even if repeated ones count.
            count = pair % COUNTS
            held = np.bincount(count, minlength=COUNTS)[count] >= needed[pair % len(needed)]
            shared = _different(pair[held] * len(benchmark.terms) + word[held]) // len(benchmark.terms)
            shared, n = np.unique(shared, return_counts=True)
            enough = shared[n >= needed[shared % len(needed)]]
            chosen, learned = np.unique(enough // len(needed)), enough[enough % 3 == 2] // len(needed)
            if len(chosen):
                owner = np.searchsorted(before + pieces, chosen, "right")
                first = cuts[owner] + (chosen - before[owner]) * PASSAGE_WORDS
                last = np.minimum(first + 2 * PASSAGE_WORDS, cuts[owner + 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[owner]), pa.array(first - cuts[owner]), pa.array(np.isin(chosen, learned)),
                    pa.array([term[a:b] for a, b in zip(first, last, strict=True)], pa.list_(pa.int64()))],
                    ["doc_id", "word", "learned", "terms"])
    return find


def _product(benchmark: Benchmark, passages: list[np.ndarray], start: np.ndarray) -> np.ndarray:
    """AᵀA times ``start``, the matrix A having a row for each passage."""
    row, term, weight = benchmark.rows(passages)
    along = _times(row, term, weight, start, len(passages))
    return _sum_by(term, weight[:, None] * along[row], len(start))


def _sketch(benchmark: Benchmark, start: np.ndarray):
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A partition's share of the product."""
        share = np.zeros_like(start)
        for passages in _few(batches):
            share += _product(benchmark, passages["terms"].to_list(), start)
        used = np.flatnonzero(share.any(axis=1))
        if len(used):
            yield pd.DataFrame({"term": used, "share": list(share[used])})
    return multiply


def _few(batches: Iterator[pd.DataFrame], n: int = 50) -> Iterator[pd.DataFrame]:
    return (batch.iloc[i:i + n] for batch in batches for i in range(0, len(batch), n))


def _sum_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of each term's shares; a partition has all rows of its terms."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for term, share in zip(batch["term"], batch["share"], strict=True):
            sums[term] = sums[term] + share if term in sums else share
    if sums:
        yield pd.DataFrame({"term": list(sums), "share": list(sums.values())})


def _latent_space(benchmark: Benchmark, stretches: DataFrame) -> np.ndarray:
    """An orthonormal basis of the strongest directions of all passages, with a row for each term."""
    size = min(len(benchmark.passages) + SPARE, len(benchmark.terms))
    start = np.random.default_rng(0).standard_normal((len(benchmark.terms), size))
    shares = stretches.mapInPandas(_sketch(benchmark, start), "term long, share array<double>")
    summed = shares.repartition("term").mapInPandas(_sum_shares, "term long, share array<double>").toArrow()
    product = np.zeros_like(start)
    if len(summed):
        product[summed["term"].to_numpy()] = summed["share"].combine_chunks().flatten().to_numpy().reshape(len(summed), size)
    product += _product(benchmark, benchmark.passages, start)
    vectors, strength, _ = np.linalg.svd(product, full_matrices=False)
    return vectors[:, strength > 1e-9 * strength[0]]


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b.tolist():
        if match := row & places.get(word, 0):
            row = (row + match) | (row - match)
            row &= full
    return len(a) - row.bit_count()


def _shared(passage: np.ndarray, stretch: np.ndarray) -> float:
    """The share of a passage's words in the stretch, in their order, or 0 if it is not found there.

    They have to lie within one and a half times the passage's length; further apart, frequent words
    would match by chance.
    """
    best, size = 0.0, len(passage) * 3 // 2
    held = np.isin(stretch, passage)
    up_to = np.append(0, np.cumsum(held)).tolist()
    for at in range(0, max(1, len(stretch) - size + len(passage) // 4), max(1, len(passage) // 4)):
        # The words in common, in whatever order, are at least as many as those in the passage's order.
        if up_to[min(at + size, len(stretch))] - up_to[min(at, len(stretch))] < REPHRASED * len(passage):
            continue
        part = stretch[at:at + size][held[at:at + size]]
        share = common_words(passage, part) / len(passage)
        if share >= COPIED or (share >= REPHRASED and common_words(passage[-ANSWER_WORDS:], part) == ANSWER_WORDS):
            best = max(best, share)
    return best


def _judge(benchmark: Benchmark):
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pairs of stretch and passage, close or with enough words in common, that pass the comparison word by word."""
        space, holders = benchmark.latent(benchmark.passages), benchmark.holders()
        for batch in _few(batches):
            stretches = batch["terms"].to_list()
            near = benchmark.latent(stretches) @ space.T
            found = []
            for row, item in zip(*np.nonzero((near >= COSINE) | holders(stretches)), strict=True):
                share = _shared(benchmark.passages[item], stretches[row])
                if share:
                    found.append((batch["doc_id"].iat[row], benchmark.item_ids[item], float(near[row, item]), share))
            if found:
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "shared"])
    return judge


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, shared) for each document and benchmark item found in it.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    ``shared`` is the share of the passage's words that the document has in their order.  Null and
    empty texts match nothing, and neither do items of fewer than eight words or rows without an id.
    Repeated rows give one row.  Empty tables give no rows.
    """
    schema = "doc_id long, item_id long, cosine double, shared double"
    documents = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = 1 + int((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BENCHMARK_BYTES)
    results = documents.sparkSession.createDataFrame([], schema)
    for run in range(runs):
        own = _read_benchmark(benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(runs)) == run))
        if own is None:
            continue
        counts = documents.mapInArrow(_stretch_frequency(own), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        seen = counts.toPandas().set_index("term")["n"].reindex(range(len(own.terms) + 1), fill_value=0).to_numpy()
        own.weight = np.maximum(np.log1p(max(1, seen[-1]) / np.maximum(seen[:-1], 1)) - COMMON, LEAST_WEIGHT)
        stretches = checkpointed(documents.mapInArrow(_stretches(own), "doc_id long, word long, learned boolean, terms array<long>"))
        for group in own.groups():
            group.basis = _latent_space(group, stretches.where("learned"))
            results = results.union(stretches.mapInPandas(_judge(group), schema))
    return results.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("shared").alias("shared"))
