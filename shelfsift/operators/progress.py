"""Progress and circuit breaker alerts for running crawls, computed from one status row per listing page.

Each page is exploded to the page numbers that follow it, so adjacent pages can be compared in an
aggregation without sorting a whole crawl in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    when,
)

from shelfsift.operators.skew import salted_join
from shelfsift.operators.walks import CIRCUIT_BREAKER_THRESHOLD
from shelfsift.schemas import CRAWL_KEY

ALERT_SCHEMA = "run_id bigint, site_id bigint, tripped_page int, pages_down bigint, pages_after bigint"
PROGRESS_SCHEMA = (
    "run_id bigint, site_id bigint, pages_fetched bigint, pages_delivered bigint, pages_finished bigint, "
    "resume_page int"
)


def breaker_alerts(pages: DataFrame) -> DataFrame:
    """Find the page at which each crawl first reaches three consecutive ``down`` pages, or null if it never does."""
    page_num = col("page_num").cast("bigint")
    window_ends = pages.filter("down").select(
        *CRAWL_KEY,
        explode(sequence(page_num, page_num + CIRCUIT_BREAKER_THRESHOLD - 1)).alias(
            "end"
        )
    )
    failed_windows = (
        window_ends.groupBy(*CRAWL_KEY, "end")
        .count()
        .filter(col("count") == CIRCUIT_BREAKER_THRESHOLD)
    )
    tripped_pages = failed_windows.groupBy(CRAWL_KEY).agg(
        F.min("end").cast("int").alias("tripped_page")
    )
    return (
        salted_join(pages, tripped_pages, CRAWL_KEY, "left")
        .groupBy(*CRAWL_KEY, "tripped_page")
        .agg(
            count_if("down").alias("pages_down"),
            count_if(page_num > col("tripped_page")).alias("pages_after"),
        )
    )


def crawl_progress(pages: DataFrame) -> DataFrame:
    """Count each crawl's fetched, delivered and finished (both) pages, and find its first unfinished page from 1."""
    page_num = col("page_num").cast("bigint")
    is_finished = col("fetched") & col("delivered")
    # The first unfinished page is page 1 or directly follows a known page. Position 0 is the row's own page number.
    candidates = pages.select(
        *CRAWL_KEY,
        "fetched",
        "delivered",
        posexplode(array(page_num, page_num + 1, lit(1))).alias("pos", "number")
    )
    is_current_page = col("pos") == 0
    page_status = candidates.groupBy(*CRAWL_KEY, "number").agg(
        *(
            bool_or(is_current_page & col(flag)).alias(flag)
            for flag in ("fetched", "delivered")
        )
    )
    return page_status.groupBy(CRAWL_KEY).agg(
        count_if("fetched").alias("pages_fetched"),
        count_if("delivered").alias("pages_delivered"),
        count_if(is_finished).alias("pages_finished"),
        F.min(when(~is_finished & (col("number") >= 1), col("number")))
        .cast("int")
        .alias("resume_page"),
    )
