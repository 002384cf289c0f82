"""Mixing documents of many sources to target weights, by capped water-filling.

Each source wants its weight's share of all words, but none is repeated more than a few times.  Sources
whose share lies above that limit stop there, and what they leave goes to the others by weight, again
and again until no share is too large.

A source's target then means so many whole repetitions of all its documents and a rest.  The rest
goes to documents in a seeded random order; the last of them is repeated only in part, so a mix meets
its targets to the word, however long single documents are.  The place in that order where the rest ends
is found from sums over ranges of the order, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.graphs import checkpointed

MAX_EPOCHS = 3.0
#: The seeded order is cut into this many ranges.
RANGE_BITS = 12
#: Tables of sources with fewer rows are sent to every task.
SENT_SOURCES = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(documents: DataFrame) -> DataFrame:
    """(source, source_size) for each source of ``documents`` (source, size); null is a source too."""
    return documents.groupBy("source").agg(F.sum("size").alias("source_size"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a weight each: the given ones in turn, by code point, null last.

    Places are counted within sorted ranges and carried over, so any number of sources can be ranked.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranges = checkpointed(sources.repartitionByRange(*order).withColumn("range_", F.spark_partition_id()))
    before = F.sum("n").over(Window.orderBy("range_")) - F.col("n")  # one row for each partition
    starts = ranges.groupBy("range_").agg(F.count("*").alias("n")).select("range_", before.alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range_").orderBy(*order)) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    return ranges.join(starts, "range_").select(*sources.columns, weight.alias("weight"))


def capped_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with each one's ``target`` number of words.

    Targets add up to all words, unless the limits leave too few.  A weight that is null or not above
    zero gives a target of zero.
    """
    sources = checkpointed(sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total, level, capped = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        # Sources whose share at the last level exceeds their limit stop there; the rest share what is left.
        full = (F.col("weight") > 0) & (F.col("weight") * level >= limit)
        now, used, weight = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if now == capped or not weight:
            break
        capped, level = now, (total - (used or 0)) / weight
    return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level))


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _join_sources(documents: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    sources = sources.withColumnRenamed("source", "source_")
    joined = documents.join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("source_")), "left")
    return joined.drop("source_")


def mix_plan(documents: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How much of each source's documents a mix takes.

    ``documents`` has doc_id, source and size, ``targets`` source, source_size and target.  The result has,
    besides the columns of ``targets``:

    * epochs: whole repetitions of all documents
    * cut: documents whose place in the seeded order is lower are repeated once more
    * cut_share: how much of the document at that very place is repeated once more
    """
    few = targets.count() <= SENT_SOURCES
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long"))
    rest = (F.round("target") - F.col("epochs") * F.col("source_size")).cast("long")
    placed = documents.select("source", "size", _order(seed).alias("place")).withColumn("range_", F.shiftright("place", 64 - RANGE_BITS))

    # The range in which the rest ends, then the place in it.
    until = F.sum("n").over(Window.partitionBy("source").orderBy("range_"))
    ranges = placed.groupBy("source", "range_").agg(F.sum("size").alias("n")).withColumn("until", until)
    ranges = _join_sources(ranges, targets.select("source", rest.alias("rest")), few)
    last = checkpointed(ranges.where("until >= rest AND until - n < rest").select("source", "range_", (F.expr("rest - until + n")).alias("rest")))
    inside = _join_sources(placed, last.withColumnRenamed("range_", "last_"), few).where("range_ = last_")
    until = F.sum("n").over(Window.partitionBy("source").orderBy("place"))
    places = inside.groupBy("source", "place").agg(F.sum("size").alias("n"), F.first("rest").alias("rest")).withColumn("until", until)
    cuts = places.where("until >= rest AND until - n < rest").select(
        "source", F.col("place").alias("cut"), F.expr("(rest - until + n) / n").alias("cut_share"))
    return checkpointed(_join_sources(targets, cuts, few))


def taken(size: Column, seed: int = 0) -> Column:
    """Words that a mix takes of a document, by the columns of :func:`mix_plan`."""
    place = _order(seed)
    further = F.when(place < F.col("cut"), size).when(place == F.col("cut"), F.round(size * F.col("cut_share")).cast("long")).otherwise(0)
    return size * F.col("epochs") + further


def mix_documents(documents: DataFrame, weights: DataFrame | tuple[float, ...], max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for each row of ``documents`` (doc_id, text, source).

    ``weights`` is a table (source, weight) or numbers that sources get in turn, by code point.  Sizes are
    in words; ``taken`` counts repetitions and never exceeds ``max_epochs`` times the size by more than
    rounding.  The same seed gives the same mix.

    A null text is empty; empty texts have size 0 and are never taken.  Null is a source of its own, last in
    order.  Repeated rows count each; rows with one doc_id stand at one place in the order and share a cut
    there.  A source that is missing from a table of weights has a target of 0.  Other columns are ignored.
    """
    sized = checkpointed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = source_sizes(sized)
    if isinstance(weights, DataFrame):
        sources = _join_sources(sources, weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")), False)
    else:
        sources = cycled_weights(sources, weights)
    plan = mix_plan(sized, capped_targets(sources, max_epochs), seed)
    planned = _join_sources(sized, plan, plan.count() <= SENT_SOURCES)
    return planned.select("doc_id", "source", "size", "source_size", "target", taken(F.col("size"), seed).alias("taken"))


def mixed_texts(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: ``documents`` once for each repetition, a repetition in part cut after its last word.

    ``mix`` comes from :func:`mix_documents`; of rows with one doc_id, or without any, the first stands for all.
    """
    mix = mix.groupBy("doc_id").agg(F.min(F.struct("size", "taken")).alias("mix_")).select("doc_id", "mix_.*")
    texts = documents.dropDuplicates(["doc_id"]).join(mix.where("taken > 0").select(
        "doc_id", F.col("taken").alias("taken_"), F.col("size").alias("size_")), "doc_id")
    repetition = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken_") / F.col("size_"))))
    texts = texts.withColumn("repetition", repetition)
    words = (F.least("size_", F.expr("taken_ - (repetition - 1) * size_"))).cast("int")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), words), "")
    return texts.withColumn("text", F.when(words < F.col("size_"), part).otherwise(F.col("text"))).drop("taken_", "size_")
