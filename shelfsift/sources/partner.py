"""A source for records imported from partners rather than crawled. Also an example of defining a custom source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfsift.operators.cleaning import reclean_rows
from shelfsift.operators.validation import common_rules
from shelfsift.sources.registry import RecordSource
from shelfsift.sources.tables import read_for_parsing


def partner_source(run_id: int = 1, name: str = "partner") -> RecordSource:
    """Build a single source for a run from all books and quotes in ``imported_records``, in import order.

    Prices may be null, but not negative or non-finite. Category and author distinguish records with the same name.
    """

    def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
        imported_df = read_for_parsing(spark, input_dir, "imported_records")
        return imported_df.withColumnRenamed("row_id", "record_id").withColumn(
            "run_id", lit(run_id)
        )

    def build_validation_rules() -> dict[str, Column]:
        # Spark orders NaN above infinity, so this also rejects NaN.
        return {
            **common_rules(),
            "invalid_price": (col("price") < 0) | (col("price") >= float("inf")),
        }

    return RecordSource(
        name,
        read_records,
        reclean_rows,
        build_validation_rules,
        identity=("source", "category", "author", "name_or_title"),
    )
