"""Boilerplate lines: lines that a large share of one site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgraph.llm.tables import saved, unused

MAX_RATIO = 0.1  # of a site's pages; a line on a larger share is boilerplate
MIN_PAGES = 5  # a line on fewer pages is kept, whatever the share: small sites prove little
BROADCAST_SITES = 100_000
SALTS = 64


def _line_keys(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of lines found on more than ``max_ratio`` of its pages.

    Pages are counted once per line, over whole texts. A site has at most (mean lines per page) /
    max_ratio such lines, however many pages it has, so each row's array is bounded.
    """
    page = docs.select(F.col(site).alias("site"), F.col("text"))
    pages = page.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    blank = F.xxhash64(F.lit(""))
    lines = page.select("site", F.explode(F.array_distinct(_line_keys(F.col("text")))).alias("line")).where(F.col("line") != blank)
    counts = lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    return (
        counts.join(pages, counts["site"].eqNullSafe(pages["site"]))
        .where(F.col("n") > F.col("pages") * max_ratio)
        .groupBy(counts["site"]).agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; rows and all other columns stay.

    Lines are compared without spaces around them; blank lines are never boilerplate. A null site is
    a site of its own. A null text stays null, and a text of nothing but boilerplate becomes empty.
    Repeated rows count as pages of their own. An empty table stays empty.
    """
    sites = saved(boilerplate_lines(docs, site, max_ratio, min_pages), "boilerplate")
    key, lines, salt = (unused(docs, f"boilerplate_{x}") for x in ("site", "lines", "salt"))
    sites = sites.select(F.col("site").alias(key), F.col("lines").alias(lines))
    match = docs[site].eqNullSafe(sites[key])
    if sites.limit(BROADCAST_SITES + 1).count() <= BROADCAST_SITES:
        joined = docs.join(F.broadcast(sites), match, "left")
    else:  # deal each site's pages over many tasks, so that a site with a third of all pages does no harm
        spread = docs.withColumn(salt, F.pmod(F.xxhash64("text"), F.lit(SALTS)))
        sites = sites.withColumn(salt + "_", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = spread.join(sites, spread[site].eqNullSafe(sites[key]) & (spread[salt] == sites[salt + "_"]), "left")
    kept = F.array_join(
        F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(F.col(lines), F.xxhash64(F.trim(line)))), "\n"
    )
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(kept)
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without its source's boilerplate lines, and how many characters went."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text")
    n = F.length("text").alias("n_chars_before")
    out = drop_boilerplate(docs.select("*", n))
    return out.select("doc_id", "source", "text", (F.col("n_chars_before") - F.length("text")).alias("n_chars_dropped"))
