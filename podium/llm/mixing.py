"""Mix sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is first taken whole, as often as the target
allows. The rest of the target is filled by Efraimidis-Spirakis sampling: each document
draws an exponential key divided by its quality weight, and documents are taken in the
order of their keys until the words are reached. The draw depends on the document alone,
so that the same documents give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.texts import WORD
from podium.operators.joins import join_measured
from podium.session import ensure_checkpoint_dir
from podium.sources.tables import read_table

# Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
# The words of the mix as a share of all words, and how often a source may be repeated.
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 20_260_801
# Documents of one source whose keys are sorted together in one task.
SORTED_ROWS = 4096


def quality_weight(text: Column) -> Column:
    """From 0.05 to 1: lower the more of a text is neither letters, with their marks, nor white space."""
    odd = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 4 * odd), F.lit(0.05))


def _drawn(docs: DataFrame) -> DataFrame:
    """Add ``_draw``: the words of each document, its key, and a second key for ties."""
    tie = F.xxhash64(F.lit(SEED), "doc_id", "text")
    uniform = (F.shiftrightunsigned(tie, 11) + 0.5) / float(2**53)
    draw = F.struct((-F.log(uniform) / quality_weight(F.col("text"))).alias("key"), tie.alias("tie"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    return docs.withColumn("_draw", F.struct(size.alias("size"), draw.alias("order")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``: words to take from each source.

    Targets share ``TOTAL_SHARE`` of all words by weight, but none exceeds ``MAX_EPOCHS``
    times its source; what a full source can't take goes to the others by weight. Names
    are ordered by code point, null last.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MAX_EPOCHS))
    # Sources fill up in the order of most / weight. At each, the words per unit of weight
    # if exactly those before it were full; the first it doesn't fill up at is the answer.
    fills = F.col("most") / F.col("weight")
    order = everything.orderBy(fills, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    words, full = F.sum("source_size").over(everything) * TOTAL_SHARE, F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (words - full) / open_weight)
    level = F.max(F.when(F.col("level") <= fills, F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return rows.withColumn("target", target).select("source", "source_size", "target")


def sampling_plan(drawn: DataFrame) -> DataFrame:
    """Per source (``_source``): its size, ``target`` and complete ``epochs``, and where its fractional one ends.

    ``drawn`` is checkpointed and has ``source``, ``size`` and ``order``. Keys are first summed
    by range, so that only the range in which a source's words are reached is sorted.
    ``last`` is the last order taken; where it is null, ``first`` is the first one not taken.
    """
    ranges = max(1, drawn.count() // SORTED_ROWS)
    ranged = drawn.withColumn("range", F.floor((1 - F.exp(-F.col("order.key"))) * ranges))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn("left", F.col("target") - epochs * F.col("source_size"))
    plan = plan.checkpoint().withColumnRenamed("source", "_source")
    by_range = Window.partitionBy("source").orderBy("range")
    sums = sums.withColumn("before", F.sum("words").over(by_range) - F.col("words"))
    reached = sums.join(plan, sums["source"].eqNullSafe(plan["_source"])).where("before < left AND before + words >= left")
    reached = reached.select(F.col("source").alias("_source"), F.col("range").alias("_range"), "before", "left")
    at = ranged["source"].eqNullSafe(reached["_source"]) & (ranged["range"] == reached["_range"])
    by_key = Window.partitionBy("source", "range").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.col("before") + F.coalesce(F.sum("size").over(by_key), F.lit(0))
    # The document that reaches the target is taken if at least half of it is still wanted.
    wanted = taken + F.col("size") / 2 <= F.col("left")
    cuts = ranged.join(reached, at).select("source", "order", wanted.alias("wanted")).groupBy("source")
    cuts = cuts.agg(F.max(F.when(F.col("wanted"), F.col("order"))).alias("last"), F.min("order").alias("first"))
    plan = plan.join(cuts, cuts["source"].eqNullSafe(plan["_source"]), "left")
    return plan.select("_source", "source_size", "target", "epochs", "last", "first").checkpoint()


def _times(order: Column, plan: str = "") -> Column:
    last, first = F.col(f"{plan}last"), F.col(f"{plan}first")
    within = F.when(last.isNotNull(), order <= last).otherwise(order < first)
    return (F.col(f"{plan}epochs") + F.coalesce(within, F.lit(False)).cast("int")).cast("int")


def _small(docs: DataFrame) -> DataFrame:
    drawn = _drawn(docs.select("doc_id", "source", "text"))
    return drawn.select("doc_id", "source", "_draw.size", "_draw.order").checkpoint()


def mix_counts(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document, by ``doc_id``.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``times`` (0 to
    ``MAX_EPOCHS``). A null text has no words and a null source is a source of its own. Equal
    rows draw equal keys and are taken alike. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _small(docs)
    plan = sampling_plan(rows)
    mixed = join_measured(rows, plan, rows["source"].eqNullSafe(plan["_source"]))
    return mixed.select("doc_id", "source", "size", "source_size", "target", _times(F.col("order")).alias("times"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its columns as they were."""
    ensure_checkpoint_dir(docs.sparkSession)
    plan = sampling_plan(_small(docs)).select("_source", F.struct("epochs", "last", "first").alias("_plan"))
    # Columns of the input stay within ``page``, where their names can't clash.
    page = F.struct(*[docs[name] for name in docs.columns]).alias("page")
    drawn = _drawn(docs.select("doc_id", "source", "text", page)).select("source", "page", "_draw")
    mixed = join_measured(drawn, plan, drawn["source"].eqNullSafe(plan["_source"]))
    times = _times(F.col("_draw.order"), "_plan.")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times))).select("page.*")


def document_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter the mix of sources."""
    mixed = mix_counts(read_table(spark, root, "documents", ["doc_id", "source", "text"]))
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)
