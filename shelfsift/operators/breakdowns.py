"""Statistics for final records by category, author and tag pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from shelfsift.functions.text import split_tags
from shelfsift.operators.ordering import OrderedGroups
from shelfsift.operators.profiling import PRICE_STATS
from shelfsift.operators.skew import salted_join
from shelfsift.operators.statistics import compute_exact_summary
from shelfsift.workspace import materialize

# Longer tag lists are split into blocks of this size to spread pair generation across tasks.
_TAGS_PER_BLOCK = 10


def _distinct_tags() -> Column:
    return sort_array(array_distinct(split_tags(col("tags"))))


def compute_category_stats(final_books: DataFrame) -> DataFrame:
    """Compute book count, share, rank, price statistics and mean rating for each run and category."""
    category_key = ["run_id", "category"]
    books = materialize(final_books.select(*category_key, "price", "rating"))
    category_stats = books.groupBy(category_key).agg(
        count("*").alias("books"),
        (-count("*")).alias("largest_first"),
        avg("rating").alias("mean_rating"),
    )
    ranked = (
        OrderedGroups.of(category_stats, ["run_id"], ["largest_first", "category"])
        .numbered("rank")
        .overall("all_books", F.sum, col("books"))
    )
    return ranked.rows.join(
        compute_exact_summary(books, category_key, col("price")), category_key
    ).select(
        *category_key,
        "books",
        (col("books") / col("all_books")).alias("share"),
        col("rank").cast("int"),
        *(col(name).alias(f"{name}_price") for name in PRICE_STATS),
        "mean_rating",
    )


def compute_author_stats(final_quotes: DataFrame) -> DataFrame:
    """Count quotes, untagged quotes and distinct tags for each run and author, and find the most frequent tag."""
    author_key = ["run_id", "author"]
    quote_tags = final_quotes.select(
        *author_key, posexplode_outer(_distinct_tags()).alias("index", "tag")
    )
    # Count each quote once: under its first tag, or under the null tag if it has none.
    tag_counts = quote_tags.groupBy(*author_key, "tag").agg(
        count("tag").alias("uses"),
        count_if(coalesce("index", lit(0)) == 0).alias("quotes"),
    )
    return tag_counts.groupBy(author_key).agg(
        F.sum("quotes").alias("quotes"),
        F.sum(when(col("tag").isNull(), col("quotes")).otherwise(0)).alias("untagged"),
        count("tag").alias("distinct_tags"),
        min_by("tag", struct(-col("uses"), "tag")).alias("top_tag"),
        F.max("uses").alias("top_tag_quotes"),
    )


def _count_frequent_tag_lists(quotes: DataFrame, min_quotes: int) -> DataFrame:
    """Count ``quotes`` per distinct tag list, drop infrequent tags, and attach each remaining tag's ``total``."""
    tag_lists = quotes.groupBy(_distinct_tags().alias("tags")).agg(
        count("*").alias("quotes")
    )
    list_id = sha2(to_json("tags"), 256)
    exploded = materialize(
        tag_lists.select(
            list_id.alias("list_id"), "quotes", explode("tags").alias("tag")
        )
    )
    frequent_tags = (
        exploded.groupBy("tag")
        .agg(F.sum("quotes").alias("total"))
        .filter(col("total") >= min_quotes)
    )
    return (
        salted_join(exploded, frequent_tags, ["tag"])
        .groupBy("list_id", "quotes")
        .agg(sort_array(collect_list(struct("tag", "total"))).alias("tags"))
    )


def find_related_tags(quotes: DataFrame, min_cooccurrences: int = 2) -> DataFrame:
    """Find tag pairs that co-occur in at least ``min_cooccurrences`` quotes, with their Jaccard similarity.

    Pairs are generated once within each distinct tag list, after pruning tags that are too infrequent to qualify.
    Long lists are first split into blocks of left-hand tags and repartitioned.
    """
    tag_lists = _count_frequent_tag_lists(quotes, min_cooccurrences)
    cooccurrences = col("together")
    blocks = tag_lists.withColumn(
        "first", explode(sequence(lit(0), size("tags") - 1, lit(_TAGS_PER_BLOCK)))
    )
    is_long = size("tags") > _TAGS_PER_BLOCK
    following_tags = F.slice("tags", col("first") + col("index") + 2, size("tags"))
    return (
        blocks.filter(~is_long)
        .unionByName(blocks.filter(is_long).repartition("list_id", "first"))
        .select(
            "*",
            posexplode(F.slice("tags", col("first") + 1, _TAGS_PER_BLOCK)).alias(
                "index", "a"
            ),
        )
        .select("quotes", "a", explode(following_tags).alias("b"))
        .groupBy(col("a.tag").alias("tag_a"), col("b.tag").alias("tag_b"))
        .agg(
            F.sum("quotes").alias("together"),
            F.max("a.total").alias("quotes_a"),
            F.max("b.total").alias("quotes_b"),
        )
        .filter(cooccurrences >= min_cooccurrences)
        .withColumn(
            "jaccard",
            cooccurrences / (col("quotes_a") + col("quotes_b") - cooccurrences),
        )
    )
