"""Main content extraction for web pages, using per-host consensus on the article's DOM path.

Scoring a page in isolation fails when a short article has long comments. Pages on the same host share a few
layouts, so each page votes for the path of its best container, and the consensus paths are applied to all of them.
The same aggregation detects the host's boilerplate: blocks whose text is identical across different headlines.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    flatten,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    xxhash64,
)

from shelfsift.llm.containers import PageVotes, ScoredPage
from shelfsift.llm.corpus import map_texts
from shelfsift.operators.ordering import top_per_group
from shelfsift.operators.skew import filter_by_keys, lookup_join
from shelfsift.workspace import materialize

_PAGE_VOTES_SCHEMA = "host string, digest long, headline long, votes array<struct<path long, is_chosen boolean, text long>>"

# An embedded block is boilerplate if it appears on at least this many pages, always with the same text.
_MIN_REPEATS = 3


def _extract_host() -> Column:
    return nullif(
        lower(regexp_extract("url", r"^[^/?#]*//(?:[^/?#]*@)?([^/?#]*)", 1)), lit("")
    )


def _to_signed_int64(value: int) -> int:
    return value - (1 << 63)


def _listed(ballot: PageVotes) -> list[tuple]:
    container_votes = [
        (_to_signed_int64(path), path in ballot.chosen, None)
        for path in (*ballot.chosen, *ballot.passed_over)
    ]
    return container_votes + [
        (_to_signed_int64(path), False, _to_signed_int64(text_hash))
        for path, text_hash in ballot.inserts.items()
    ]


def _compute_batch_votes(pages: pa.RecordBatch) -> dict:
    page_votes = [ScoredPage(html).ballot() for html in pages["html"].to_pylist()]
    vote_columns = {
        "headline": [_to_signed_int64(votes.headline) for votes in page_votes],
        "votes": list(map(_listed, page_votes)),
    }
    return {"host": pages["host"], "digest": pages["digest"], **vote_columns}


def _compute_path_votes(pages: DataFrame) -> DataFrame:
    """Return one row per page and ``path``, skipping pages without a ``host``.

    ``is_chosen`` marks the paths the page voted for. For embedded blocks, ``text`` holds the hash of their text.
    """
    pages_with_host = pages.select("host", "digest", "html").filter(
        col("host").isNotNull()
    )
    return map_texts(
        pages_with_host, _compute_batch_votes, _PAGE_VOTES_SCHEMA, text="html"
    ).select("host", "digest", "headline", inline("votes"))


def _select_consensus_paths(pages: DataFrame, min_votes: int) -> DataFrame:
    """Return each host's content paths and boilerplate paths.

    A content ``path`` needs at least ``min_votes`` votes and a majority of the pages that contain it.
    """
    vote_counts = (
        _compute_path_votes(pages)
        .groupBy("host", "path")
        .agg(
            count_if("is_chosen").alias("votes"),
            count("*").alias("voters"),
            (
                (F.min("text") == F.max("text"))
                & (F.min("headline") < F.max("headline"))
            ).alias("is_constant"),
        )
    )
    is_content_path = (col("votes") >= min_votes) & (2 * col("votes") > col("voters"))
    return materialize(
        vote_counts.filter(
            is_content_path | col("is_constant") & (col("voters") >= _MIN_REPEATS)
        )
    )


def _with_consensus_paths(
    pages: DataFrame, consensus_paths: DataFrame, paths_per_host: int
) -> DataFrame:
    """Add a ``paths`` column that includes every consensus path present in the page.

    A host's top ``paths_per_host`` paths are joined to all of its pages. Hosts such as blog platforms can have any
    number of additional paths, so their pages are parsed again and each overflow path is joined only to the pages
    that contain it.
    """
    top_paths = top_per_group(
        consensus_paths, ["host"], [desc("votes"), "path"], paths_per_host
    )
    pages_with_paths = lookup_join(
        pages,
        top_paths.groupBy("host").agg(collect_list("path").alias("paths")),
        ["host"],
        "left",
    )
    overflow_paths = materialize(
        consensus_paths.join(top_paths, ["host", "path"], "left_anti")
    )
    if overflow_paths.isEmpty():
        return pages_with_paths
    overflow_matches = filter_by_keys(
        materialize(
            _compute_path_votes(filter_by_keys(pages, overflow_paths, ["host"]))
        ),
        overflow_paths,
        ["host", "path"],
    )
    overflow_by_page = overflow_matches.groupBy("host", "digest").agg(
        collect_set("path").alias("further")
    )
    all_paths = flatten(array_compact(array("paths", "further")))
    return lookup_join(
        pages_with_paths, overflow_by_page, ["host", "digest"], "left"
    ).withColumn("paths", all_paths)


def _extract_text_batch(pages: pa.RecordBatch) -> dict:
    extracted = [
        ScoredPage(html).main_text({path + (1 << 63) for path in paths or ()})
        for html, paths in zip(
            pages["html"].to_pylist(), pages["paths"].to_pylist(), strict=True
        )
    ]
    texts, by_consensus = zip(*extracted, strict=True)
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": texts,
        "by_consensus": by_consensus,
    }


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, paths_per_host: int = 8
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text``, ``n_chars`` and ``by_consensus`` for each row of ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed. Character
    references are decoded, and whitespace and block boundaries are collapsed to single spaces. A page with none of
    its host's consensus paths, or with no host in its ``url``, falls back to its own highest-scoring container.
    ``paths_per_host`` limits only how many paths are joined to every page of a host, not how many the host can have.

    Null or empty ``html`` yields empty text. Duplicate rows each vote and each produce an output row. Ties between
    containers go to the first. Pages are never truncated. Other columns are ignored, and empty input returns no
    rows.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    pages = pages.withColumns({"host": _extract_host(), "digest": xxhash64("html")})
    pages_with_paths = _with_consensus_paths(
        pages, _select_consensus_paths(pages, min_votes), paths_per_host
    )
    extracted = map_texts(
        pages_with_paths.select("page_id", "url", "html", "paths"),
        _extract_text_batch,
        "page_id long, url string, text string, by_consensus boolean",
        text="html",
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )
