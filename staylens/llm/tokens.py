"""Encoding documents as SentencePiece ids, and decoding them again.

A document is encoded by one task unless it is very long.  A very long one is cut into chunks at any
character; tasks first find how the pieces across each chunk's two ends depend on each other, these
small matrices are combined for each document, and then every chunk is spelled out by itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.graphs import checkpointed
from staylens.llm.piece_lattice import PieceModel, max_plus
from staylens.llm.text_arrays import batch_blocks

#: Documents with more characters are encoded chunk by chunk.
LONG_DOCUMENT = 1 << 20
CHUNK = 1 << 17

MODEL_FILE = "piece_bpe_32k.model"
_CHUNK_SCHEMA = "row long, doc_id long, exact boolean, chunk long, text string, low long, high long"


def model_content(path: str | None = None) -> bytes:
    """The model file's content, by default of the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _model(content: bytes) -> PieceModel:
    """One model for all tasks of a process."""
    return PieceModel(content)


def _encode(content: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(content)
        for rows, _ in batch_blocks(batches):
            texts = rows.column(1).to_pylist()
            ids = [model.encode(text) for text in texts]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.frombuffer(i, np.int32) for i in ids])))
            exact = [model.decode(i) == text for i, text in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), lists, pa.array(exact)], ["doc_id", "ids", "exact"])
    return encode


def _cut(content: bytes):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Chunks, each with as much text around it as a piece can have."""
        around = _model(content).longest
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                exact, text = "▁" not in text, " " + text.replace("▁", " ")
                for chunk, at in enumerate(range(0, len(text), CHUNK)):
                    first, last = max(0, at - around), min(len(text), at + CHUNK)
                    yield pd.DataFrame({"row": [row], "doc_id": [doc_id], "exact": [exact], "chunk": [chunk],
                                        "text": [text[first:last + around]], "low": [at - first], "high": [last - first]})
    return cut


def _weigh(content: bytes):
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = [_model(content).transfer(*x) for x in zip(batch["text"], batch["low"], batch["high"], strict=True)]
            yield batch[["row", "chunk"]].assign(exits=[w.shape[1] for w in weights], weights=[w.reshape(-1) for w in weights])
    return weigh


def _choose(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk of a document, which piece lies across its start and which across its end."""
    rows = rows.sort_values("chunk")
    matrices = [np.asarray(w).reshape(-1, n) for w, n in zip(rows["weights"], rows["exits"], strict=True)]
    before = list(accumulate(matrices, max_plus))
    after = list(accumulate(reversed(matrices[1:]), lambda a, b: max_plus(b, a)))[::-1]
    ends = [int(np.argmax(b[0] + (a.max(axis=1) if a is not None else 0))) for b, a in zip(before, [*after, None], strict=True)]
    return rows[["row", "chunk"]].assign(entry=[0, *ends[:-1]], exit=ends)


def _spell(content: bytes):
    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(content)
        for batch in batches:
            ids = [np.frombuffer(model.spell(r.text, model.across(r.text, r.low)[r.entry], model.across(r.text, r.high)[r.exit]),
                                 np.int32) for r in batch.itertuples()]
            yield batch[["row", "doc_id", "exact", "chunk"]].assign(ids=ids)
    return spell


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, n_tokens, exact) for each row of ``documents`` (doc_id, text).

    ``ids`` are those that the SentencePiece library gives for the BPE model in ``model``.  ``exact``
    tells whether they decode to the very text; only a text that holds the model's own mark for a
    space does not.  A null or empty text has no ids.  Repeated rows and those without a doc_id are
    encoded like others; other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long_ = F.length("text") > LONG_DOCUMENT
    whole = documents.where(~long_).mapInArrow(_encode(model), "doc_id long, ids array<int>, exact boolean")

    chunks = checkpointed(documents.where(long_).withColumn("row", F.monotonically_increasing_id())
                          .mapInPandas(_cut(model), _CHUNK_SCHEMA).repartition("row", "chunk"))
    ends = (chunks.mapInPandas(_weigh(model), "row long, chunk long, exits long, weights array<double>")
            .groupBy("row").applyInPandas(_choose, "row long, chunk long, entry long, exit long"))
    spelled = chunks.join(ends, ["row", "chunk"]).mapInPandas(
        _spell(model), "row long, doc_id long, exact boolean, chunk long, ids array<int>")
    parts = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    joined = spelled.groupBy("row", "doc_id", "exact").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
    return whole.union(joined.select("doc_id", "ids", "exact")).select("doc_id", "ids", F.size("ids").alias("n_tokens"), "exact")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) for rows with ids; null ids give an empty text."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(text=[_model(model).decode(ids) for ids in batch["ids"]])

    ids = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return encoded.select("doc_id", ids).mapInPandas(decode, "doc_id long, text string")
