"""Rule-based quality filter whose limits follow each language and source.

Fixed rules reject texts that are too short or repeat themselves. The other limits come
from the corpus: for every measure, a quantile sketch per language and source gives the
quartiles, and a document far outside them is rejected. A sketch is a histogram of rounded
values, so sketches merge, and the same documents always give the same limits. The fewer
documents a group has, the more its quartiles lean towards those of its language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.texts import WHITE_SPACE, utf8, word_hashes
from podium.operators.joins import join_measured
from podium.session import ensure_checkpoint_dir
from podium.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A limit lies this many quartile distances outside the quartiles.
SPREADS = 4.0
# The measures with adaptive limits, and the least quartile distance assumed for each.
MEASURES = {"symbols_per_word": 0.05, "dup_line_share": 0.1, "word_length": 0.25}
# The quartiles of a language weigh as much as so many documents of a group.
LANGUAGE_WEIGHT = 10
# Sketches hold values to three decimals, larger ones as this one, which bounds their size.
LARGEST = 1000.0

_NOT_IN_WORDS = WHITE_SPACE + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found more than once in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = word_hashes(words)
    windows = np.zeros(n, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(text: bytes) -> tuple[int, ...]:
    """The counts named in ``_COUNTS``, for one whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_IN_WORDS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def text_counts(text: str) -> Column:
    """The counts of a text column, as a struct."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in _COUNTS) + ">")
    def counts(texts: pa.Array) -> pa.Array:
        rows = [measure_text(x) for x in utf8(texts)]
        columns = zip(*rows, strict=True) if rows else [()] * len(_COUNTS)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], list(_COUNTS))

    return counts.asNondeterministic()(text)


def _measures(counts: Column) -> dict[str, Column]:
    """Shares that don't depend on a text's length; null where there is nothing to divide by."""
    words, lines = F.nullif(counts["n_words"], F.lit(0)), F.nullif(counts["n_lines"], F.lit(0))
    return {
        "symbols_per_word": counts["n_symbols"] / words,
        "dup_line_share": counts["n_dup_lines"] / lines,
        "word_length": counts["word_chars"] / words,
    }


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """``limits`` per ``lang`` and ``source``: the lowest and highest accepted value of each measure."""
    values = F.array(*[F.struct(F.lit(name).alias("name"), F.round(F.least(name, F.lit(LARGEST)), 3).alias("value")) for name in MEASURES])
    sketches = measured.select("lang", "source", F.explode(values).alias("m")).select("lang", "source", "m.*").where("value IS NOT NULL")
    sketches = sketches.groupBy("lang", "source", "name", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    quartiles = F.percentile("value", [0.25, 0.75], F.col("n"))
    groups = sketches.groupBy("lang", "source", "name").agg(quartiles.alias("own"), F.sum("n").alias("n"))
    languages = sketches.groupBy(F.col("lang").alias("of"), F.col("name").alias("of_name")).agg(quartiles.alias("all"))
    both = groups.join(languages, groups["lang"].eqNullSafe(languages["of"]) & (groups["name"] == languages["of_name"]))
    low, high = ((F.col("own")[i] * F.col("n") + F.col("all")[i] * LANGUAGE_WEIGHT) / (F.col("n") + LANGUAGE_WEIGHT) for i in (0, 1))
    least = F.element_at(F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair]), F.col("name"))
    both = both.select("lang", "source", "name", low.alias("low"), high.alias("high"), (SPREADS * F.greatest(high - low, least)).alias("reach"))
    limit = F.struct((F.col("low") - F.col("reach")).alias("low"), (F.col("high") + F.col("reach")).alias("high"))
    limits = [F.max(F.when(F.col("name") == name, limit)).alias(name) for name in MEASURES]
    return both.groupBy("lang", "source").agg(F.struct(*limits).alias("limits"))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``quality``: a struct of the counts, ``base_failed`` and ``kept``.

    ``docs`` has ``lang``, ``source`` and the text; other columns pass through, and one
    named ``quality`` is replaced. A null text counts as empty and fails. Null languages and
    sources form groups of their own. Repeated rows are judged alike. An empty table gives
    an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = docs.select("lang", "source", text_counts(text).alias("c"))
    limits = adaptive_limits(measured.select("lang", "source", *[v.alias(k) for k, v in _measures(F.col("c")).items()]))
    limits = limits.checkpoint()
    # Columns of the input stay within ``page``, where their names can't clash.
    names = [name for name in docs.columns if name != "quality"]
    rows = docs.select(F.struct(*[docs[name] for name in names]).alias("page"), text_counts(text).alias("c"))
    same = rows["page"]["lang"].eqNullSafe(limits["lang"]) & rows["page"]["source"].eqNullSafe(limits["source"])
    judged = join_measured(rows, limits, same)
    c = F.col("c")
    failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
    usual = F.lit(True)
    for name, value in _measures(c).items():
        limit = F.col("limits")[name]
        usual = usual & F.coalesce(value.between(limit["low"], limit["high"]), F.lit(True))
    verdicts = F.struct("c.*", failed.alias("base_failed"), (~failed & usual).alias("kept"))
    return judged.select(*[F.col("page")[name].alias(name) for name in names], verdicts.alias("quality"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    return judge_documents(docs).where("quality.kept").select(*docs.columns)


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind each verdict."""
    docs = read_table(spark, root, "documents", ["doc_id", "lang", "source", "text"])
    return judge_documents(docs).select("doc_id", "quality.*").drop("n_lines")
