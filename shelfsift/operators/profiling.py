"""Data quality figures of canonical records, over a whole record set or per ``keys``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)

from shelfsift.functions.numbers import is_finite, round_binary
from shelfsift.functions.text import split_tags, strip
from shelfsift.operators.ordering import top_per_group
from shelfsift.operators.statistics import compute_exact_summary
from shelfsift.schemas import BOOKS, CANONICAL_COLUMNS, CANONICAL_TYPES, QUOTES, RATINGS
from shelfsift.workspace import materialize, run_concurrently

TOP_VALUES = 10
PRICE_STATS = ("min", "max", "mean", "median")

# For each counted field: its section of the quality document, and the names of its two entries there.
COUNTED_FIELDS = {
    "category": (BOOKS, "categories_total", "top_categories"),
    "author": (QUOTES, "unique_authors", "top_authors"),
    "tag": (QUOTES, "unique_tags", "top_tags"),
}


def prepare_for_profiling(records: DataFrame) -> DataFrame:
    """Reduce to a mark the texts that a profile only tests for being empty, so that no shuffle carries them."""
    unread = (
        "name_or_title",
        "source_url",
        "scraped_at",
        "description",
        "availability",
        "author_url",
    )
    return records.withColumns({name: when(col(name) != "", "+") for name in unread})


def _empty_counts() -> Column:
    """The aggregate that maps each canonical column to its number of null or empty values."""
    filled = {
        name: f"nullif({name}, '')" if kind == "string" else name
        for name, kind in CANONICAL_TYPES.items()
    }
    entries = ", ".join(
        f"'{name}', count(*) - count({value})" for name, value in filled.items()
    )
    return expr(f"map({entries})")


def _rating_counts() -> Column:
    """The aggregate that maps each rating to its number of books."""
    entries = ", ".join(
        f"{stars}, count_if(source = '{BOOKS}' AND rating = {stars})"
        for stars in RATINGS
    )
    return expr(f"map({entries})")


def _percent(part: Column, whole: Column) -> Column:
    return round_binary(coalesce(try_divide(part, whole) * 100, lit(0.0)), 1)


def count_empty_values(records: DataFrame) -> DataFrame:
    """Per canonical column, how many values are null or the empty text."""
    totals = records.agg(
        F.count("*").alias("total_records"), _empty_counts().alias("empty")
    )
    columns = totals.select(
        "total_records", explode("empty").alias("column_name", "null_count")
    )
    share = _percent(col("null_count"), col("total_records"))
    return columns.select(
        "column_name", "total_records", "null_count", share.alias("null_pct")
    )


def count_books_per_rating(records: DataFrame) -> DataFrame:
    """The number of books for each rating from one to five, zeros included."""
    return records.agg(_rating_counts().alias("counts")).select(
        explode("counts").alias("rating", "books")
    )


def compute_price_stats(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The numbers of books and of finite prices, and the exact figures of those, rounded to cents."""
    books = records.filter(col("source") == BOOKS)
    summary = compute_exact_summary(
        books, keys, when(is_finite(col("price")), col("price"))
    )
    figures = [
        round_binary(col(name), 2).alias(f"{name}_price") for name in PRICE_STATS
    ]
    return summary.select(
        *keys, col("rows").alias("books"), col("values").alias("priced"), *figures
    )


def unpivot_field_values(
    records: DataFrame, keys: Sequence[str], tags: Column, **single: Column
) -> DataFrame:
    """One row per non-empty ``value`` of each named ``field``, and of the field 'tag' for each item of ``tags``."""
    values = posexplode(concat(array(*single.values()), split_tags(tags))).alias(
        "index", "value"
    )
    field = lit([*single, "tag"])[least("index", lit(len(single)))]
    return (
        records.select(*keys, values)
        .filter(col("value") != "")
        .select(*keys, field.alias("field"), "value")
    )


def find_top_values(
    records: DataFrame, keys: Sequence[str] = (), limit: int = TOP_VALUES
) -> DataFrame:
    """The most frequent book categories, quote authors and quote tags, with the number of different ones."""
    of_book = col("source") == BOOKS
    of_quote = col("source") == QUOTES
    values = unpivot_field_values(
        records,
        keys,
        tags=when(of_quote, col("tags")),
        category=when(of_book, strip(col("category"))),
        author=when(of_quote, strip(col("author"))),
    )
    field = [*keys, "field"]
    counts = values.groupBy(*field, "value").agg(F.count("*").alias("occurrences"))
    # Reading the same columns as the ranking lets both share the shuffle of the counts.
    variety = counts.groupBy(field).agg(
        count_if(col("occurrences") > 0).alias("distinct_values")
    )
    ranked = top_per_group(counts, field, [desc("occurrences"), "value"], limit)
    return ranked.join(variety, field).select(
        *field, "rank", "value", "occurrences", "distinct_values"
    )


def _ranking_entries(field: str) -> list[Column]:
    _, count_name, list_name = COUNTED_FIELDS[field]
    ranked = F.filter(
        coalesce("ranked", array()), lambda entry: entry["field"] == field
    )
    listed = transform(
        ranked,
        lambda entry: struct(
            entry["value"].alias(field), entry["occurrences"].alias("count")
        ),
    )
    return [
        coalesce(get(ranked, 0)["distinct_values"], lit(0)).alias(count_name),
        listed.alias(list_name),
    ]


def build_quality_profiles(
    final: DataFrame, all_runs: DataFrame | None = None
) -> DataFrame:
    """Per run, the nested profile ``data_quality`` of its final records, which should be materialized.

    With ``all_runs``, exactly those runs are profiled, and one without records gets zeros.
    """
    counts = final.groupBy("run_id").agg(
        F.count("*").alias("total"),
        count_if(col("source") == QUOTES).alias("quotes"),
        _empty_counts().alias("empty"),
        _rating_counts().alias("ratings"),
    )
    if all_runs is not None:
        counts = all_runs.select("run_id").join(counts, "run_id", "left")
    entry = struct("field", "rank", "value", "occurrences", "distinct_values")
    rankings = (
        find_top_values(final, ["run_id"])
        .groupBy("run_id")
        .agg(sort_array(collect_list(entry)).alias("ranked"))
    )
    counts, priced, rankings = run_concurrently(
        final.sparkSession,
        partial(materialize, counts),
        lambda: materialize(compute_price_stats(final, ["run_id"])),
        partial(materialize, rankings),
    )
    figures = counts.join(priced, "run_id", "left").join(rankings, "run_id", "left")

    def or_zeros(counts_by_name: str, names: Sequence) -> Column:
        return coalesce(
            counts_by_name,
            map_from_arrays(lit(list(names)), array_repeat(lit(0), len(names))),
        )

    def with_share(_: Column, count: Column) -> Column:
        return struct(
            count.alias("null"), _percent(count, col("total")).alias("null_pct")
        )

    prices = struct(*(col(f"{name}_price").alias(name) for name in PRICE_STATS))
    document = struct(
        col("total").alias("total_records"),
        transform_values(or_zeros("empty", CANONICAL_COLUMNS), with_share).alias(
            "null_counts"
        ),
        struct(
            col("books").alias("count"),
            when(col("priced") > 0, prices).alias("price"),
            or_zeros("ratings", RATINGS).alias("rating_distribution"),
            *_ranking_entries("category"),
        ).alias(BOOKS),
        struct(
            col("quotes").alias("count"),
            *_ranking_entries("author"),
            *_ranking_entries("tag"),
        ).alias(QUOTES),
    )
    return figures.fillna(0, ["total", "books", "quotes"]).select(
        "run_id", document.alias("data_quality")
    )


def flatten_quality_profiles(documents: DataFrame) -> DataFrame:
    """The quality documents as a long table of ``metric``, ``item``, ``value`` and, for the top values, ``rank``."""
    distinct = ", ".join(
        f"'{field}', {section}.{count}"
        for field, (section, count, _) in COUNTED_FIELDS.items()
    )
    metrics = {
        "records": "map('total', total_records, 'books', books.count, 'quotes', quotes.count)",
        "null_count": "transform_values(null_counts, (name, empty) -> empty.`null`)",
        "null_pct": "transform_values(null_counts, (name, empty) -> empty.null_pct)",
        "price": f"map_from_arrays(array{PRICE_STATS}, array(books.price.*))",
        "rating": "books.rating_distribution",
        "distinct": f"map({distinct})",
        **{
            f"top_{field}": f"map_from_entries({section}.{top})"
            for field, (section, _, top) in COUNTED_FIELDS.items()
        },
    }
    as_maps = [
        expr(items).cast("map<string,double>").alias(metric)
        for metric, items in metrics.items()
    ]
    rank = when(col("metric").startswith("top_"), col("index") + 1)
    return (
        documents.select("run_id", "data_quality.*")
        .unpivot("run_id", as_maps, "metric", "items")
        .select("run_id", "metric", posexplode("items").alias("index", "item", "value"))
        .filter(col("value").isNotNull())
        .select("run_id", "metric", "item", "value", rank.alias("rank"))
    )
