"""How the tokens of two tokenizers line up over the same texts.

Every text is encoded twice, by a byte-level BPE and by a SentencePiece model.  Where tokens of both end
at the same byte, they cut the text into groups; two tokens whose bytes overlap are linked.  Tasks work
on Arrow arrays of many documents at once: lists are flattened, the lengths of tokens add up to their
ends, and a hash join of the ends finds the shared ones.

How often each pair of ids is linked is counted within tasks and added up by Spark.  A document then
looks up its own pairs: those that occur often are few, and every task holds them all; the others
meet their counts in a shuffle, where none of them is frequent enough to fill a task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.graphs import checkpointed
from staylens.llm.text_arrays import batch_blocks

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs that make up at least one in this many links are held by every task; there are at most as many.
FREQUENT = 1 << 20

_SCHEMA = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_COLUMNS = [field.split()[0] for field in _SCHEMA.split(", ")]

#: How the byte-level model splits texts before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokens:
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, content: str):
        spec = json.loads(content)
        special = {token["content"] for token in spec["added_tokens"]}
        vocabulary = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
        # Printable bytes stand for themselves, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self._model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._model.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceTokens:
    """A SentencePiece model that puts a space before each text."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = range(self._model.get_piece_size())
        self.bytes = [bytes([int(self._model.id_to_piece(i)[3:5], 16)]) if self._model.is_byte(i)
                      else self._model.id_to_piece(i).replace("▁", " ").encode() for i in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self._model.encode(texts, num_threads=1)]


class Tokens:
    """A tokenizer with what its ids stand for, as Arrow arrays."""

    def __init__(self, model: ByteTokens | PieceTokens):
        self.encode = model.encode
        self.bytes = pa.array(model.bytes, pa.large_binary())
        self.lengths = pc.binary_length(self.bytes)
        # An id as decimal text with what follows it, within a group and at its end.
        end = "|" if isinstance(model, ByteTokens) else ";"
        self.names = pa.array([f"{i}{mark}" for i in range(len(model.bytes)) for mark in (",", end)], pa.large_string())

    def lists(self, texts: list[str]) -> pa.LargeListArray:
        ids = self.encode(texts)
        cuts = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
        return pa.LargeListArray.from_arrays(cuts, pa.array(np.concatenate(ids), pa.uint32()))

    def spelled(self, lists: pa.LargeListArray) -> list[memoryview]:
        """The bytes that the ids of each list stand for."""
        joined = self.bytes.take(lists.flatten())
        cuts = np.frombuffer(joined.buffers()[1], np.int64)[np.asarray(lists.offsets)]
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        return [data[start:end] for start, end in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def _tokenizers(byte_model: str, piece_model: bytes) -> tuple[Tokens, Tokens]:
    """Both tokenizers, made once in each process."""
    return Tokens(ByteTokens(byte_model)), Tokens(PieceTokens(piece_model))


def _ends(tokens: Tokens, lists: pa.LargeListArray, name: str) -> pa.Table:
    """Where each token ends.  Texts lie back to back, so an end also tells the document."""
    lengths = tokens.lengths.take(lists.flatten())
    return pa.table({"end": pc.cumulative_sum(lengths), name: np.arange(len(lengths))})


def _align(a: Tokens, b: Tokens, a_lists: pa.LargeListArray, b_lists: pa.LargeListArray) -> dict[str, object]:
    """Groups and links of documents that both tokenizers spell out exactly; each has tokens."""
    a_ends, b_ends = _ends(a, a_lists, "a"), _ends(b, b_lists, "b")
    joined = a_ends.join(b_ends, "end", join_type="full outer", use_threads=False)
    ends = joined["end"].to_numpy()
    # Ends differ from one another, so writing each to its own place sorts them.
    place = np.full(ends.max() + 1, -1)
    place[ends] = np.arange(len(ends))
    joined = joined.take(place[place >= 0])
    in_a, in_b = (joined[name].is_valid().to_numpy() for name in "ab")
    # Up to each end in either list lies one link: the tokens that hold the byte before it.
    a_done, b_done = np.cumsum(in_a), np.cumsum(in_b)
    a_ids, b_ids = a_lists.flatten().to_numpy(), b_lists.flatten().to_numpy()
    pairs = b_ids[b_done - in_b].astype(np.int64) * len(a.bytes) + a_ids[a_done - in_a]

    shared = in_a & in_b
    last = np.flatnonzero(shared)
    group = np.cumsum(shared) - shared
    a_until, b_until = a_done[last], b_done[last]
    # A group's tokens are written one list after the other.
    a_place = np.arange(len(a_ids)) + np.append(0, b_until)[group[in_a]]
    b_place = np.arange(len(b_ids)) + a_until[group[in_b]]
    names = np.zeros(len(a_ids) + len(b_ids), np.int64)
    names[a_place], names[b_place] = 2 * a_ids.astype(np.int64), 2 * (b_ids.astype(np.int64) + len(a.bytes))
    names[a_place[a_until - 1]] += 1
    names[b_place[b_until - 1]] += 1
    written = pa.concat_arrays([a.names, b.names]).take(pa.array(names))

    a_cuts, b_cuts = np.asarray(a_lists.offsets), np.asarray(b_lists.offsets)
    text_cuts = np.frombuffer(written.buffers()[1], np.int64)[a_cuts + b_cuts]
    data = memoryview(written.buffers()[2]).cast("B")
    document_ends = a_ends["end"].to_numpy()[a_cuts[1:] - 1]
    in_order = joined["end"].to_numpy()
    n_links = np.diff(np.searchsorted(in_order, document_ends, "right"), prepend=0)
    n_groups = np.diff(np.searchsorted(in_order[last], document_ends, "right"), prepend=0)
    counts = pa.table({"document": np.repeat(np.arange(len(n_links)), n_links), "pair": pairs}).group_by(
        ["document", "pair"], use_threads=False).aggregate([([], "count_all")])
    counts = counts.take(np.lexsort((counts["pair"], counts["document"])))
    cuts = np.searchsorted(counts["document"].to_numpy(), np.arange(1, len(n_links)))
    return {"n_a": np.diff(a_cuts), "n_b": np.diff(b_cuts), "n_groups": n_groups, "n_links": n_links,
            "groups": [data[start:end - 1] for start, end in zip(text_cuts[:-1], text_cuts[1:], strict=True)],
            "pairs": np.split(counts["pair"].to_numpy(), cuts), "times": np.split(counts["count_all"].to_numpy(), cuts)}


def _encoded(byte_model: str, piece_model: bytes, digest: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(byte_model, piece_model)
        for rows, _ in batch_blocks(batches):
            texts = rows["text"].to_pylist()
            a_lists, b_lists = a.lists(texts), b.lists(texts)
            whole = [(" " + text).encode() if text else None for text in texts]
            kept = [text == own == other for text, own, other in zip(whole, a.spelled(a_lists), b.spelled(b_lists), strict=True)]
            found = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
            groups, links = [""] * len(texts), [b""] * len(texts)
            if any(kept):
                aligned = _align(a, b, a_lists.filter(pa.array(kept)), b_lists.filter(pa.array(kept)))
                for name, values in found.items():
                    values[kept] = aligned[name]
                for i, text, pairs, times in zip(np.flatnonzero(kept), aligned["groups"], aligned["pairs"], aligned["times"], strict=True):
                    groups[i] = hashlib.sha256(text).hexdigest() if digest else str(text, "ascii")
                    links[i] = zstandard.compress(np.stack([pairs, times]).tobytes())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, found.values()), pa.array(groups), pa.array(links)],
                                             ["doc_id", *found, "groups", "links"])
    return encode


def _links(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row number, pair, times) of all documents of a batch."""
    lists = [np.frombuffer(zstandard.decompress(x), np.int64).reshape(2, -1) if x else np.zeros((2, 0), np.int64)
             for x in rows["links"].to_pylist()]
    return np.repeat(np.arange(len(lists)), [x.shape[1] for x in lists]), *np.concatenate([np.zeros((2, 0), np.int64), *lists], axis=1)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _slices(batches):
        _, pairs, times = _links(rows)
        counts = pa.table({"pair": pairs, "n": times}).group_by("pair", use_threads=False).aggregate([("n", "sum")])
        yield from counts.rename_columns(["pair", "n"]).to_batches()


def _looked_up(frequent: Broadcast):
    """Sums over each document's frequent pairs, and its other pairs as a list."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = frequent.value
        for rows in _slices(batches):
            row, pairs, times = _links(rows)
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            hit = known[at] == pairs
            sums = np.zeros((2, len(rows)), np.int64)
            np.add.at(sums[0], row[hit], (times * best[at])[hit])
            np.add.at(sums[1], row[hit], (times * counts[at])[hit])
            rare = pa.StructArray.from_arrays([pa.array(pairs[~hit]), pa.array(times[~hit])], ["pair", "times"])
            cuts = np.searchsorted(row[~hit], np.arange(len(rows) + 1)).astype(np.int32)
            kept = [rows[name] for name in _COLUMNS]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), pa.ListArray.from_arrays(cuts, rare)],
                                             [*_COLUMNS, "n_best", "count_sum", "rare"])
    return look_up


def align_tokens(documents: DataFrame, byte_model: str, piece_model: bytes, digest: bool = False) -> DataFrame:
    """How both tokenizers' tokens line up, for each row of ``documents`` (doc_id, text).

    * n_a, n_b: tokens of the byte-level model and of the SentencePiece model, both with a space before the text
    * n_groups, groups: the groups, as ``a1,a2|b1;a3|b2,b3`` with ids; with ``digest``, the SHA-256 of that
      as hexadecimal digits, which spares moving several times the text's size
    * n_links: pairs of tokens that share bytes
    * n_best: links whose two ids are linked, in all documents, as often as any pair with the same second id
    * count_sum: how often the ids of each link are linked in all documents, summed over the links

    Texts that are null or empty, or that one of the models does not spell out exactly, have zeros and
    empty groups.  Repeated rows, and those without a doc_id, each count and are returned.  Other
    columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = documents.mapInArrow(
        _encoded(byte_model, piece_model, digest),
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")
    encoded = checkpointed(encoded.withColumn("row", F.monotonically_increasing_id()))

    width = len(ByteTokens(byte_model).bytes)
    counts = (encoded.select("links").mapInArrow(_partial_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("second", F.floor(F.col("pair") / width)))
    highest = F.max("n").over(Window.partitionBy("second"))
    counts = checkpointed(counts.select("pair", "n", (F.col("n") == highest).cast("long").alias("best")))
    links = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") * FREQUENT >= links).orderBy("pair").toArrow()
    held = [frequent[name].to_numpy() if len(frequent) else np.array([-1]) for name in ("pair", "n", "best")]
    looked_up = encoded.mapInArrow(_looked_up(documents.sparkSession.sparkContext.broadcast(held)), f"{_SCHEMA}, n_best long, "
                                   "count_sum long, rare array<struct<pair: long, times: long>>")
    rare = (looked_up.select("row", F.inline("rare")).join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return looked_up.join(rare, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", added("n_best", "more_best"),
                                                      added("count_sum", "more"), "groups")


def model_files(folder: str | None = None) -> tuple[str, bytes]:
    """The contents of the two model files in a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return a.read(), b.read()
