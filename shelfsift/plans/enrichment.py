"""Enrichment jobs: entity resolution and prediction of missing categories and tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, get

from shelfsift.functions.text import split_tags
from shelfsift.operators import labelling
from shelfsift.operators.identities import (
    resolve_author_identities,
    resolve_book_identities,
)
from shelfsift.operators.kinds import BOOK_SOURCE, QUOTE_SOURCE
from shelfsift.plans.inputs import read_validated_records, read_valid_records
from shelfsift.sources.exports import write_json
from shelfsift.sources.versions import publish
from shelfsift.workspace import materialize, write_table

SUGGESTED_TAGS = 3


def book_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify renamed books by grouping fingerprints that ever shared a detail page, directly or transitively."""
    return resolve_book_identities(read_valid_records(spark, input_dir, [BOOK_SOURCE]))


def author_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group author names that ever shared a biography page, directly or transitively, under the most common name."""
    return resolve_author_identities(
        read_valid_records(spark, input_dir, [QUOTE_SOURCE])
    )


def _train_and_suggest(
    examples: DataFrame, num_suggestions: int, folder: str, state_dir: str | None
) -> DataFrame:
    examples = materialize(examples)
    if state_dir is None:
        model = write_table(
            labelling.train(examples, num_suggestions), f"{folder}/model"
        )
    else:
        model = write_table(
            examples.sparkSession.read.parquet(f"{state_dir}/model"), f"{folder}/model"
        )
    predictions = materialize(labelling.suggest(examples, model, num_suggestions))
    write_json(labelling.evaluate(predictions, model), f"{folder}/evaluation")
    return predictions


def predict_missing_category(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Predict every book's category from the words in its title and description, to impute missing categories.

    Publishes the ``model`` and its ``evaluation``: held-out accuracy against a majority-class
    baseline. Pass the published directory as ``state_dir`` to reuse the model without retraining.
    """
    books = read_validated_records(spark, input_dir, [BOOK_SOURCE])
    examples = labelling.build_labelled_examples(
        books,
        concat_ws(" ", "name_or_title", "description"),
        array("category"),
        "category",
    )
    with publish(spark, output_dir, "predict_missing_category") as folder:
        predictions = _train_and_suggest(examples, 1, folder, state_dir)
    return predictions.select(
        "fingerprint",
        "category",
        "held_out",
        get("suggested", 0).alias("predicted_category"),
    )


def suggest_quote_tags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Suggest three tags for every quote from the words in its text, to impute missing tags.

    Publishes the ``model`` and its ``evaluation``: held-out hit rate against a baseline of the most frequent
    tags. Pass the published directory as ``state_dir`` to reuse the model without retraining.
    """
    quotes = read_validated_records(spark, input_dir, [QUOTE_SOURCE])
    examples = labelling.build_labelled_examples(
        quotes, col("name_or_title"), split_tags(col("tags")), "tags"
    )
    with publish(spark, output_dir, "suggest_quote_tags") as folder:
        predictions = _train_and_suggest(examples, SUGGESTED_TAGS, folder, state_dir)
    return predictions.select(
        "fingerprint", "tags", "held_out", col("suggested").alias("suggested_tags")
    )
