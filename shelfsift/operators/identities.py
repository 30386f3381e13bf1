"""Entity resolution for books and authors: link spelling variants through shared URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, min_by, struct

from shelfsift.functions.text import key_form
from shelfsift.operators.components import with_component
from shelfsift.operators.skew import salted_join
from shelfsift.workspace import materialize


def resolve_book_identities(valid_books: DataFrame) -> DataFrame:
    """Map each fingerprint to its connected component, linking fingerprints that share a detail page URL."""
    listings = materialize(valid_books.select("fingerprint", "source_url").distinct())
    components = materialize(with_component(listings, "fingerprint", "source_url"))
    component_stats = components.groupBy("component").agg(
        F.min("fingerprint").alias("group_id"),
        count_distinct("fingerprint").alias("group_size"),
        count_distinct("source_url").alias("group_urls"),
    )
    members = components.select("component", "fingerprint").distinct()
    return salted_join(
        members, component_stats, ["component"], sized_by=components
    ).drop("component")


def resolve_author_identities(valid_quotes: DataFrame) -> DataFrame:
    """Group author keys connected by shared biography URLs, and return each key's group and its most common name."""
    mentions = valid_quotes.groupBy("author", "author_url").agg(
        count_distinct("record_id").alias("records")
    )
    mentions = materialize(mentions.withColumn("author_key", key_form(col("author"))))
    components = with_component(mentions, "author_key", "author_url")
    name_counts = materialize(
        components.groupBy("component", "author_key", "author").agg(
            F.sum("records").alias("uses")
        )
    )
    component_stats = name_counts.groupBy("component").agg(
        F.min("author_key").alias("group_key"),
        count_distinct("author_key").alias("spellings"),
        F.sum("uses").alias("records"),
        min_by("author", struct(-col("uses"), "author")).alias("main_name"),
    )
    members = name_counts.select("component", "author_key").distinct()
    return salted_join(
        members, component_stats, ["component"], sized_by=name_counts
    ).drop("component")
