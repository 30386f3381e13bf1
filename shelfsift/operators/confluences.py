"""Count the sidebar links that lead to a page when their pagination chains merge.

Each page has one next page, so merged chains never diverge. The sets of links that reach two pages are therefore either
disjoint or nested, and the links can be ordered so that each page's set is a contiguous range. A range represents any
number of links, and the links that reach any of several pages are the union of a few ranges.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from shelfsift.operators.ordering import OrderedGroups
from shelfsift.schemas import CRAWL_KEY
from shelfsift.workspace import materialize, ship_library

_INFLOW_COLUMNS = [*CRAWL_KEY, "link_no", "step", "inflow", "tree", "origin"]


def _compute_inflows(
    junctions: Iterable[tuple[int, int, int, int]],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``_INFLOW_COLUMNS`` rows, without the crawl key, from (link, count, target link, merge step) tuples.

    Links that merge into the same chain form a ``tree``. Within a tree, a link's own range ends at offset ``origin``,
    followed by the links that merge into it, in step order. ``inflow`` is the cumulative count merged up to a step.
    """
    junctions = sorted(junctions)
    cycle_starts = {link: step for link, _, parent, step in junctions if parent == link}
    subtree_counts = Counter()
    children = defaultdict(list)
    positions = {}
    for link, count, parent, step in junctions:
        if parent != link:
            subtree_counts[link] += count
            subtree_counts[parent] += subtree_counts[link]
            # A chain that enters a cycle reaches every page in it, so treat it as merging at the cycle's start.
            children[parent].append(
                (min(step, cycle_starts.get(parent, step)), link, count)
            )
    for parent in sorted(children, reverse=True):
        (tree, offset), merged_count = positions.get(parent, (parent, 0)), 0
        for step, link, count in sorted(children[parent]):
            positions[link] = tree, offset + merged_count + count
            merged_count += subtree_counts[link]
            yield link, 0, 0, *positions[link]
            yield parent, step, merged_count, tree, offset


def _compute_crawl_inflows(junctions: pa.Table) -> pa.Table:
    key_values = [junctions[name][0].as_py() for name in CRAWL_KEY]
    links = zip(
        *(
            junctions[name].to_pylist()
            for name in ("link_no", "link_count", "joins", "joins_at")
        ),
        strict=True,
    )
    rows = [
        dict(zip(_INFLOW_COLUMNS, (*key_values, *row), strict=True))
        for row in _compute_inflows(links)
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in _INFLOW_COLUMNS])
    )


def with_link_ranges(steps: DataFrame) -> DataFrame:
    """Return each visited page with the range of ``links`` that reach it.

    ``steps`` must be materialized and use ``link_no`` as its precedence. Only a crawl's junctions (merge points) are
    processed in a single task. There is at most one per link, and all the links come from one page.
    """
    visits, junctions = (
        steps.filter(col("ok") & (isnull("joins") == is_visit))
        for is_visit in (True, False)
    )
    merge_state = struct(
        lit(0).alias("inflow"), col("link_no").alias("tree"), lit(0).alias("origin")
    )
    if not junctions.filter(col("joins") != col("link_no")).isEmpty():
        ship_library(steps.sparkSession)
        inflows = junctions.groupBy(CRAWL_KEY).applyInArrow(
            _compute_crawl_inflows,
            ", ".join(f"{name} bigint" for name in _INFLOW_COLUMNS),
        )
        markers = materialize(
            inflows.select(
                *CRAWL_KEY,
                "link_no",
                "step",
                struct(_INFLOW_COLUMNS[-3:]).alias("mark"),
            )
        )
        # Marker rows have a null URL, so they sort before the page at the same step.
        chains = OrderedGroups.of(
            visits.unionByName(markers, True), [*CRAWL_KEY, "link_no"], ["step", "url"]
        )
        visits = chains.running_max("flow", col("mark")).rows.filter("ok")
        merge_state = coalesce("flow", merge_state)
    start = merge_state["origin"] - col("link_count")
    stop = merge_state["origin"] + merge_state["inflow"]
    link_range = struct(
        merge_state["tree"].alias("tree"), start.alias("first"), stop.alias("stop")
    )
    return visits.select(
        *steps.columns,
        link_range.cast("struct<tree: bigint, first: bigint, stop: bigint>").alias(
            "links"
        ),
    )


def count_links(ranges: Column) -> Column:
    """Count the links in the union of an array of ranges."""

    def build_state(tree: Column, stop: Column, count: Column) -> Column:
        return struct(tree.alias("tree"), stop.alias("stop"), count.alias("count"))

    def merge_range(acc: Column, link_range: Column) -> Column:
        uncounted_start = greatest(
            when(acc["tree"] == link_range["tree"], acc["stop"]), link_range["first"]
        )
        stop = greatest(uncounted_start, link_range["stop"])
        return build_state(
            link_range["tree"], stop, acc["count"] + stop - uncounted_start
        )

    initial_state = build_state(
        *(lit(value).cast("bigint") for value in (None, None, 0))
    )
    return aggregate(sort_array(ranges), initial_state, merge_range)["count"]
