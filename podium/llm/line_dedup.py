"""Remove a site's boilerplate: lines that stand on a large share of its pages.

For every site, the pages holding a line are divided by the pages of the site. Lines above
the allowed share (menus, footers, notices) are removed from that site's pages; the same
line stays on sites where it is rare. Near copies of a page count as one page, since what
they share is their content and not a frame around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.near_duplicates import fingerprints, near_pairs
from podium.llm.texts import WHITE_SPACE
from podium.operators.joins import join_measured
from podium.session import ensure_checkpoint_dir
from podium.sources.tables import read_table

# A line on more than this share of a site's pages is boilerplate. The share decides from
# MIN_PAGES / MAX_SHARE = 500 pages on; on smaller sites a line must still stand on more than MIN_PAGES - 1.
MAX_SHARE = 0.01
# Pages that must hold a line before its share means anything.
MIN_PAGES = 5
# Pages whose fingerprints differ in no more bits are copies. It costs no more to find than two bits do.
COPY_BITS = 3


def _key(line: Column) -> Column:
    """Digest of a line without outer white space; null for a blank one."""
    own = F.btrim(line, F.lit(WHITE_SPACE.decode()))
    return F.when(own != "", F.xxhash64(own))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate(pages: DataFrame, site: str, text: str, max_share: float, min_pages: int) -> DataFrame:
    """Per site, the digests of its boilerplate lines.

    Their number is at most the mean number of different lines on a page, divided by ``max_share``.
    """
    digests = F.array_distinct(F.array_compact(F.transform(_lines(F.col(text)), _key)))
    named = pages.where(F.col(site).isNotNull())
    named = named.select(F.col(site).alias("site"), fingerprints(text).alias("fingerprint"), digests.alias("lines")).checkpoint()
    prints = named.select("fingerprint", F.col("fingerprint").alias("first_id")).distinct()
    linked = connected_components(near_pairs(prints, COPY_BITS))
    named = join_measured(named, linked, named["fingerprint"] == linked["node"])
    named = named.select("site", F.coalesce("component", "fingerprint").alias("page"), "lines")
    totals = named.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    held = named.select("site", "page", F.explode("lines").alias("line")).distinct()
    held = held.groupBy("site", "line").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= min_pages)
    common = held.join(totals, "site").where(F.col("holders") > max_share * F.col("pages"))
    return common.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from the text and add ``dropped_lines``, their number.

    Every row is returned. A page of nothing but boilerplate keeps its text: it is a copy
    of a whole page, not a page within a frame. Pages without a site keep theirs too. Null
    texts stay null, blank lines stay, and a line repeated on a page counts once for it.
    Repeated rows and near copies count as one page. Other columns pass through; one named
    ``dropped_lines`` is replaced.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    frames = boilerplate(pages, site, text, max_share, min_pages).checkpoint()
    # Columns of the input stay within ``page``, where their names can't clash.
    rows = pages.select(F.struct(*[pages[name] for name in pages.columns]).alias("page"))
    rows = join_measured(rows, frames, rows["page"][site] == frames["site"])
    own = _lines(F.col("page")[text])
    rows = rows.select("page", own.alias("all"), F.filter(own, lambda x: ~F.coalesce(F.array_contains("lines", _key(x)), F.lit(False))).alias("kept"))
    framed = F.coalesce((F.size("kept") < F.size("all")) & F.exists("kept", lambda x: _key(x).isNotNull()), F.lit(False))
    new = {text: F.when(framed, F.array_join("kept", "\n")).otherwise(F.col("page")[text])}
    dropped = F.when(framed, F.size("all") - F.size("kept")).otherwise(0)
    others = [name for name in pages.columns if name != "dropped_lines"]
    return rows.select(*[new.get(name, F.col("page")[name]).alias(name) for name in others], dropped.alias("dropped_lines"))


def documents_without_boilerplate_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many of its pages."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    return drop_boilerplate(docs)
