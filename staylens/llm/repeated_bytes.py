"""Removing every passage of 200 bytes that occurs more than once, by sorting suffixes digit by digit.

Only the first 200 bytes of a suffix matter here: those of equal suffixes are exactly the repeated
passages.  Sorting by the most significant digit first, a group is left alone as soon as it has one
member, and the digits are long:

1. The first digit is the passage's least run of 64 bytes, by hash.  Equal passages have it at the
   same place, and neighbouring passages mostly share it, so only one row for about 70 bytes of text
   is sorted.  A row stands for all passages that share the run, from the first to the last.
2. The second digit is the whole text that these passages cover.  Rows equal in it are repeated as a
   whole.
3. Where only the first digit is equal, as at the edges of copies, the passages themselves are
   compared.  This takes one row of each different text.  A run that very many texts hold, such as a
   line of a licence, is sorted by one more digit, the passage's own hash, and these are counted, so that
   no task holds all its surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.text_arrays import ByteRuns, TextBlock, batch_blocks, mix, sliding_least

PASSAGE = 200
DIGIT = 64
#: Runs with more different surroundings are split further.
SURROUNDINGS = 4096

_U = np.uint64
_RUN = "run long, cover long, sure boolean, document long, start int, stop int"


def _passage_starts(block: TextBlock) -> np.ndarray:
    """Where passages start that end in the same document."""
    inside = np.ones(len(block.data), bool)
    for start, end in zip(block.offsets[:-1], block.offsets[1:], strict=True):
        inside[max(start, end - PASSAGE + 1):end] = False
    return np.flatnonzero(inside)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, cover, sure, document, start, stop) for each run of passages with the same least run of bytes.

    Rows that are equal within a block are ``sure`` to be repeated.  Only the first of them has to meet
    other rows; the rest get a ``run`` of their own, so that text which repeats itself fills no task.
    """
    for rows, (block,) in batch_blocks(batches):
        starts = _passage_starts(block)
        if not len(starts):
            continue
        hashes = ByteRuns(block.data)
        digits = hashes.windows(DIGIT)
        bits = _U(int(len(digits)).bit_length())  # the lowest bits hold the place, so equal runs go by place
        place = (digits >> bits << bits) | np.arange(len(digits), dtype=_U)
        place = (sliding_least(place, PASSAGE - DIGIT + 1)[starts] & ((_U(1) << bits) - _U(1))).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        begin, end = starts[first], starts[last] + PASSAGE
        cover = mix(hashes.between(begin, end) + (place[first] - begin).astype(_U))
        run = digits[place[first]]
        _, one, same, times = np.unique(cover, return_index=True, return_inverse=True, return_counts=True)
        sure = times[same] > 1
        spare = np.flatnonzero(one[same] != np.arange(len(cover)))
        owner = np.searchsorted(block.offsets, begin, "right") - 1
        shift = block.offsets[owner]
        document = rows.column(0).take(pa.array(owner))
        run[spare] = mix(document.to_numpy()[spare].view(_U) + begin[spare].astype(_U))
        yield pa.RecordBatch.from_arrays([
            pa.array(run.view(np.int64)), pa.array(cover.view(np.int64)), pa.array(sure), document,
            pa.array((begin - shift).astype(np.int32)), pa.array((end - shift).astype(np.int32))],
            ["run", "cover", "sure", "document", "start", "stop"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each listed part (run, start, stop) of a document covers."""
    for rows, (block,) in batch_blocks(batches):
        parts = rows.column(1)
        owner = np.repeat(np.arange(len(rows)), parts.value_lengths().to_numpy(zero_copy_only=False))
        run, start, stop = (x.to_numpy(zero_copy_only=False) for x in parts.flatten().flatten())
        begin, size = block.offsets[owner] + start, (stop - start).astype(np.int64)
        cuts = np.concatenate([[0], np.cumsum(size)])
        data = block.data[np.arange(cuts[-1]) + np.repeat(begin - cuts[:-1], size)]
        covered = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([pa.array(run), rows.column(0).take(pa.array(owner)), pa.array(start), covered],
                                         ["run", "document", "start", "covered"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of documents that passages cover which occur again; rows come in order of ``run``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        run = batch.column(0).to_numpy()
        whole = int(np.searchsorted(run, run[-1])) if len(run) else 0  # the last run may go on
        if whole or (held and len(run) and held[-1].column(0)[0].as_py() != run[0]):
            yield from _repeated([*held, batch.slice(0, whole)])
            held = []
        held.append(batch.slice(whole))
    yield from _repeated(held)


def _repeated(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).combine_chunks() if batches else None
    if not table:
        return
    covered = table["covered"].chunk(0).cast(pa.large_binary())
    cuts = np.frombuffer(covered.buffers()[1], np.int64)[covered.offset:covered.offset + len(covered) + 1]
    block = TextBlock(np.frombuffer(covered.buffers()[2], np.uint8)[cuts[0]:cuts[-1]], cuts - cuts[0])
    starts = _passage_starts(block)
    _, same, times = np.unique(ByteRuns(block.data).windows(PASSAGE)[starts], return_inverse=True, return_counts=True)
    starts = starts[times[same] > 1]
    owner = np.searchsorted(block.offsets, starts, "right") - 1
    first = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    if len(first):
        last, owner = np.append(first[1:], len(starts)) - 1, owner[first]
        shift = table["start"].to_numpy()[owner] - block.offsets[owner]
        yield pa.RecordBatch.from_arrays([
            table["document"].chunk(0).take(pa.array(owner)), pa.array((starts[first] + shift).astype(np.int32)),
            pa.array((starts[last] + PASSAGE + shift).astype(np.int32))], ["document", "start", "stop"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(passage, document, start) of each passage in the listed parts (run, start, stop) of a document."""
    for rows, (block,) in batch_blocks(batches):
        parts = rows.column(1)
        owner = np.repeat(np.arange(len(rows)), parts.value_lengths().to_numpy(zero_copy_only=False))
        _, start, stop = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in parts.flatten().flatten())
        number = stop - start - PASSAGE + 1
        first = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number - start, number)
        owner = np.repeat(owner, number)
        passages = ByteRuns(block.data).windows(PASSAGE)[first + block.offsets[owner]]
        yield pa.RecordBatch.from_arrays([pa.array(passages.view(np.int64)), rows.column(0).take(pa.array(owner)), pa.array(first.astype(np.int32))],
                                         ["passage", "document", "start"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's bytes without its listed parts."""
    for rows, (block,) in batch_blocks(batches):
        parts = rows.column(1)
        owner = np.repeat(np.arange(len(rows)), parts.value_lengths().to_numpy(zero_copy_only=False))
        start, stop = (x.to_numpy(zero_copy_only=False) for x in parts.flatten().flatten())
        edges = np.bincount(block.offsets[owner] + start, minlength=len(block.data) + 1) - np.bincount(
            block.offsets[owner] + stop, minlength=len(block.data) + 1)
        kept = np.cumsum(edges[:-1]) == 0
        texts, spans = [], []
        for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
            own = kept[a:b]
            texts.append(block.data[a:b][own].tobytes())
            spans.append(int(np.count_nonzero(own[:-1] & ~own[1:])) + int(b > a and not own[0]))
        sizes = np.diff(block.offsets)
        yield pa.RecordBatch.from_arrays([
            rows.column(0), pa.array(sizes), pa.array(sizes - np.fromiter(map(len, texts), np.int64, len(texts))),
            pa.array(spans, pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``documents`` (doc_id, text).

    Texts count as UTF-8 bytes.  Every byte goes that lies in a passage of 200 bytes which also
    starts anywhere else, in the same document or another; all copies go.  ``n_spans`` counts the
    removed stretches, ``kept`` holds the bytes left, which may begin or end within a character.  A
    null text counts as empty; texts under 200 bytes stay whole.  Repeated rows count as copies of
    one another, and rows without a doc_id are documents too.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.xxhash64("doc_id", "text").alias("document"), "doc_id", text.alias("text"))
    runs = texts.select("document", "text").mapInArrow(_runs, _RUN)
    together, ordered = Window.partitionBy("run"), Window.partitionBy("run").orderBy("cover")
    runs = runs.select("*", F.lag("cover").over(ordered).alias("before"), F.lead("cover").over(ordered).alias("after"),
                       F.min("cover").over(together).alias("low"), F.max("cover").over(together).alias("high"),
                       (F.count("*").over(together) > SURROUNDINGS).alias("wide"))
    again = F.col("sure") | F.col("cover").eqNullSafe(F.col("before")) | F.col("cover").eqNullSafe(F.col("after"))
    edge = (F.col("low") < F.col("high")) & F.coalesce(F.col("cover") != F.col("before"), F.lit(True))
    runs = runs.select("run", "document", "start", "stop", again.alias("again"), edge.alias("edge"), "wide").where("again OR edge")

    listed = runs.groupBy("document").agg(
        F.collect_list(F.when(F.col("edge") & ~F.col("wide"), F.struct("run", "start", "stop"))).alias("edges"),
        F.collect_list(F.when(F.col("edge") & F.col("wide"), F.struct("run", "start", "stop"))).alias("wide"),
        F.collect_list(F.when(F.col("again"), F.struct("start", "stop"))).alias("parts"))
    found = texts.join(listed, "document", "left")
    edges = found.where(F.size("edges") > 0).select("document", "edges", "text")
    compared = (edges.mapInArrow(_surroundings, "run long, document long, start int, covered binary")
                .repartition("run").sortWithinPartitions("run").mapInArrow(_compare, "document long, start int, stop int"))
    passages = found.where(F.size("wide") > 0).select("document", "wide", "text").mapInArrow(_passages, "passage long, document long, start int")
    several = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    counted = passages.join(several, "passage").select("document", "start", (F.col("start") + PASSAGE).alias("stop"))
    more = compared.union(counted).groupBy("document").agg(F.collect_list(F.struct("start", "stop")).alias("more"))
    none = F.array().cast("array<struct<start:int,stop:int>>")
    return found.join(more, "document", "left").select(
        "doc_id", F.concat(F.coalesce("parts", none), F.coalesce("more", none)).alias("parts"), "text").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
