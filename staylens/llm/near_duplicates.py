"""Near-duplicate documents by weighted MinHash.

A document is the multiset of its runs of five words.  Two documents are near-duplicates if the
multisets' weighted Jaccard similarity is 0.8 or more; documents connected by such links form a
class.  Copies of the same multiset are first reduced to one representative.  Representatives meet
in buckets of equal signature bands: each is compared exactly with the least one of its bucket, and
then, where a bucket still holds several classes, with the members of the other classes.  So a
bucket of thousands of copies costs one comparison each, and no link found by the bands is lost.
The second step forms pairs only in small buckets.  A large one is dealt into tiles, and tasks
compare tile with tile by matrix products, passing on nothing but links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.bag_minhash import signatures
from staylens.llm.graphs import checkpointed, components
from staylens.llm.text_arrays import TextBlock, batch_blocks, mix, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 components: documents at similarity 0.8 share a band with probability 0.99993.
BANDS, BAND_ROWS = 24, 5

#: A bucket with more members than this is compared tile by tile, with about so many in each tile.
PAIRED_MEMBERS, TILE = 32, 1024

_U = np.uint64
_SALT = _U(0x9E3779B97F4A7C15)


def _multisets(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document number, shingle, count) for each document's different shingles."""
    hashes, offsets = block.shingles(SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(block)), np.diff(offsets))
    _, first, counts = np.unique(mix(hashes + owner.astype(_U) * _SALT), return_index=True, return_counts=True)
    return owner[first], hashes[first], counts


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's multiset digest (128 bits) and band keys."""
    for ids, block in text_blocks(batches):
        owner, shingle, count = _multisets(block)
        digests = []
        for salt in (_U(1), _U(2)):
            digest = np.zeros(len(block), _U)
            np.add.at(digest, owner, mix(mix(shingle + salt) + count.astype(_U)))
            digests.append(digest.view(np.int64))
        parts = signatures(owner, shingle, count, len(block), BANDS * BAND_ROWS).view(_U)
        keys = np.tile(np.arange(BANDS, dtype=_U) * _SALT, (len(block), 1))
        for i in range(BAND_ROWS):
            keys = mix(keys + parts[:, i::BAND_ROWS])
        lists = pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * BANDS,
                                         pa.array(keys.view(np.int64).reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, digests), lists],
                                         ["doc_id", "digest_1", "digest_2", "keys"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, text of a, text of b) whose multisets are similar enough."""
    for rows, blocks in batch_blocks(batches, 2):
        sides = [_multisets(block) for block in blocks]
        owner, shingle, count = (np.concatenate(x) for x in zip(*sides, strict=True))
        _, key = np.unique(mix(shingle + owner.astype(_U) * _SALT), return_inverse=True)
        cut, keys = len(sides[0][0]), key.max(initial=-1) + 1
        least = np.minimum(np.bincount(key[:cut], count[:cut], keys), np.bincount(key[cut:], count[cut:], keys))
        shared = np.bincount(owner[:cut], least[key[:cut]], len(rows))
        whole = np.bincount(owner, count, len(rows)) - shared
        yield rows.select([0, 1]).filter(pa.array(shared >= SIMILARITY * np.maximum(whole, 1)))


def _links(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are near-duplicates, compared on their whole texts."""
    a, b = (documents.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    joined = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(_similar, "a long, b long")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) for each row of ``documents`` (doc_id, text; other columns are ignored).

    ``class_id`` is the least doc_id of the class; a document without near-duplicates is a class of
    its own.  Null and empty texts, and texts of white space, are copies of one another.  Texts of
    fewer than five words are compared as one run.  Rows without a doc_id are left out; rows that
    share one are linked.  An empty table gives no rows.
    """
    documents = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    described = checkpointed(documents.mapInArrow(
        _describe, "doc_id long, digest_1 long, digest_2 long, keys array<long>"))
    digest = ["digest_1", "digest_2"]
    copies = described.groupBy(*digest).agg(F.min("doc_id").alias("rep"))
    reps = described.join(copies.select(*digest, F.col("rep").alias("doc_id")), ["doc_id", *digest], "left_semi")
    banded = reps.select(F.col("doc_id").alias("rep"), F.explode("keys").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("rep").alias("centre"), F.max("rep").alias("last")).where("centre < last")
    met = checkpointed(banded.join(buckets.select("key", "centre"), "key"))

    tried = met.where("rep > centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct()
    links = checkpointed(_links(tried, documents))
    placed = _unsettled(met, components(links))
    across = _pairs(placed.where(F.col("members") <= PAIRED_MEMBERS)).join(tried, ["a", "b"], "left_anti")
    links = links.union(_links(across, documents)).union(
        _tile_links(placed.where(F.col("members") > PAIRED_MEMBERS), documents))
    classes = components(links)
    return (described.join(copies, digest)
            .join(classes, F.col("rep") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "rep").alias("class_id")))


def _unsettled(met: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, rep, class, members) of the buckets that hold several classes."""
    placed = (met.join(classes, F.col("rep") == F.col("node"), "left")
              .select("key", "rep", F.coalesce("component", "rep").alias("class")))
    buckets = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                        F.count("*").alias("members")).where("low < high")
    return checkpointed(placed.join(buckets.select("key", "members"), "key"))


def _pairs(placed: DataFrame) -> DataFrame:
    """Pairs (a > b) of representatives that share a small bucket but not a class."""
    a, b = (placed.select("key", F.col("class").alias(f"class_{x}"), F.col("rep").alias(f"rep_{x}")) for x in "ab")
    pairs = a.join(b, "key").where("class_a < class_b")
    return pairs.select(F.greatest("rep_a", "rep_b").alias("a"), F.least("rep_a", "rep_b").alias("b")).distinct()


def _tile_links(placed: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a > b) between different classes in large buckets."""
    tiles = F.ceil(F.col("members") / TILE)
    own = F.pmod(F.xxhash64("rep"), tiles)
    dealt = placed.select("key", "rep", "class", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    dealt = dealt.select("key", "rep", "class", F.least("own", "other").alias("tile_a"),
                         F.greatest("own", "other").alias("tile_b"))
    texts = documents.select(F.col("doc_id").alias("rep"), "text")
    return (dealt.join(texts, "rep").groupBy("key", "tile_a", "tile_b")
            .applyInPandas(_compare_tiles, "a long, b long").distinct())


def _compare_tiles(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between classes among a few thousand documents, from a product of their incidence matrix."""
    batch = pa.RecordBatch.from_pandas(rows[["rep", "text"]], preserve_index=False)
    elements, owners, first = [], [], 0
    for _, block in text_blocks([batch]):
        owner, shingle, count = _multisets(block)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        # A shingle that occurs n times is n elements, so that shared elements are sums of minima.
        elements.append(mix(np.repeat(shingle, count) + nth.astype(_U) * _SALT))
        owners.append(np.repeat(owner, count) + first)
        first += len(block)
    element, owner = np.concatenate(elements), np.concatenate(owners)
    size = np.bincount(owner, minlength=len(rows))
    _, column, times = np.unique(element, return_inverse=True, return_counts=True)
    met = times[column] > 1
    _, column = np.unique(column[met], return_inverse=True)
    owner = owner[met]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(rows), len(rows)), np.float32)
    for begin in range(0, int(column.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(column, [begin, begin + 4096])
        part = np.zeros((len(rows), 4096), np.float32)
        part[owner[low:high], column[low:high] - begin] = 1
        shared += part @ part.T
    group, rep = rows["class"].to_numpy(), rows["rep"].to_numpy()
    linked = (shared >= SIMILARITY * (size[:, None] + size[None, :] - shared)) & (group[:, None] != group[None, :])
    a, b = np.nonzero(linked & (rep[:, None] > rep[None, :]))
    # One link between two classes joins them as well as many.
    _, one = np.unique(np.stack([np.minimum(group[a], group[b]), np.maximum(group[a], group[b])]), axis=1, return_index=True)
    return pd.DataFrame({"a": rep[a[one]], "b": rep[b[one]]})
