"""Main text of web pages by the consensus of each host's pages.

Every page scores its containers. The scores are votes for the containers'
generalised tag-class paths, summed for each host, and the path with most
votes is where all pages of that host are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.markup import Page
from starloom.llm.texts import add_columns, read_documents, slices


def host_of(url: str) -> F.Column:
    """The host of an address, lower-cased, without port; null if there is none."""
    found = F.regexp_extract(F.lower(F.col(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", found)


def winning_paths(pages: DataFrame, url: str, html: str) -> DataFrame:
    """The path with most votes of each host, as ``(host, path)``; every page has one vote to share out."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                votes: dict[tuple[str, str], float] = {}
                for host, source in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    scores = Page(source).scores()
                    whole = sum(scores.values())
                    for path, score in scores.items():
                        votes[host, path] = votes.get((host, path), 0.0) + score / whole
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                     pa.array(votes.values(), pa.float64())], names=["host", "path", "votes"])

    votes = (pages.select(host_of(url).alias("host"), F.col(html).alias("html"))
             .where("host is not null and html is not null")
             .mapInArrow(vote, "host string, path string, votes double"))
    return (votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
            .groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of each page: blocks joined by line feeds, white space as single spaces.

    A page without its host's winning container, or without a host, is read
    at its own best container. Null, empty and textless pages give ''. Pages
    move once, to meet their host's path; adaptive execution splits a host with
    very many pages.
    """
    winners = winning_paths(pages, url, html).select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    joined = (pages.drop(out) if out != html else pages).withColumn("_host", host_of(url)).join(winners, "_host", "left")
    # The path travels in front of the page: neither can hold a zero byte that matters.
    both = joined.withColumn("_both", F.concat(F.coalesce("_path", F.lit("")), F.lit("\0"), F.coalesce(F.col(html), F.lit(""))))

    def prepare():
        def read(value: str) -> str:
            path, source = value.split("\0", 1)
            page = Page(source)
            text = page.text(path) if path else None
            if not text:
                scores = page.scores()
                text = page.text(max(scores, key=lambda p: (scores[p], p))) if scores else ""
            return text or ""
        return lambda values: [[read(value) for value in values.to_pylist()]]

    return add_columns(both.drop(html, "_host", "_path"), "_both", prepare, f"{out} string", drop=("_both",))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_documents(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
