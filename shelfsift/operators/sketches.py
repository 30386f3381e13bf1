"""Build compact, mergeable sketches of valid records and compute estimates from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from shelfsift.operators.profiling import unpivot_field_values

# Sketch sizes (log2). The standard error is 0.4% for both distinct counts and set sizes.
_DISTINCT_LOG_BUCKETS = 16
_SET_LOG_ENTRIES = 16

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000
PERCENTILES = [5, 25, 50, 75, 95]

# A value is frequent if it makes up at least 1/200 of its field. The count error is below 1/3,000 of the total.
FREQUENCY_THRESHOLD = 1 / 200
_MAX_TRACKED_VALUES = 10_000

# Each sketch covers one run's rows in one version of one file.
SKETCH_KEY = ("run_id", "file", "stamp")


def unpivot_values(
    valid: DataFrame, *fields: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` and the tags to ``field``/``value`` rows, keeping ``keys`` and dropping empty values."""
    return unpivot_field_values(
        valid, keys, col("tags"), **{field: col(field) for field in fields}
    )


def build_distinct_sketches(values: DataFrame) -> DataFrame:
    """Count values and build a HyperLogLog sketch for each ``SKETCH_KEY`` and field."""
    return values.groupBy(*SKETCH_KEY, "field").agg(
        count("*").alias("occurrences"),
        hll_sketch_agg("value", _DISTINCT_LOG_BUCKETS).alias("sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct counts using only the sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("field").orderBy("run_id")
    )
    per_run = sketches.groupBy("run_id", "field").agg(
        F.sum("occurrences").alias("occurrences"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return per_run.select(
        "run_id",
        "field",
        "occurrences",
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )


def set_summaries(valid: DataFrame) -> DataFrame:
    """Build a Theta sketch of the fingerprints for each ``SKETCH_KEY``."""
    return valid.groupBy(*SKETCH_KEY).agg(
        theta_sketch_agg("fingerprint", _SET_LOG_ENTRIES).alias("sketch")
    )


def estimate_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate new, unchanged and removed records between each run and every earlier run, using only the sketches.

    Sketches are merged per run first, so the number of pairs does not grow with the record count.
    """
    sketches = sketches.groupBy("run_id").agg(
        theta_union_agg("sketch", _SET_LOG_ENTRIES).alias("sketch")
    )
    prior_runs_window = Window.orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    old_runs = sketches.select(
        col("run_id").alias("old_run_id"), col("sketch").alias("old")
    )
    new_runs = sketches.select(
        col("run_id").alias("new_run_id"),
        col("sketch").alias("new"),
        collect_list("run_id").over(prior_runs_window).alias("earlier"),
    )
    return (
        new_runs.withColumn("old_run_id", explode("earlier"))
        .join(old_runs, "old_run_id")
        .select(
            "old_run_id",
            "new_run_id",
            theta_sketch_estimate(theta_difference("new", "old")).alias("new_estimate"),
            theta_sketch_estimate(theta_intersection("new", "old")).alias(
                "unchanged_estimate"
            ),
            theta_sketch_estimate(theta_difference("old", "new")).alias(
                "gone_estimate"
            ),
        )
    )


def estimate_price_quantiles(valid_books: DataFrame) -> DataFrame:
    """Return each category's book count and approximate price at each of the ``PERCENTILES``."""
    prices = percentile_approx(
        "price", [percentile / 100 for percentile in PERCENTILES], _QUANTILE_ACCURACY
    )
    categories = valid_books.groupBy("category").agg(
        count("*").alias("books"), prices.alias("prices")
    )
    quantiles = explode(map_from_arrays(lit(PERCENTILES), "prices")).alias(
        "percent", "price"
    )
    return categories.select("category", "books", quantiles).select(
        "category", "percent", "books", "price"
    )


def estimate_frequent_values(values: DataFrame) -> DataFrame:
    """Find values that reach ``FREQUENCY_THRESHOLD`` within their field, using a frequent-items sketch per field.

    The cutoff is 75% of the threshold so that sketch error cannot cause false negatives.
    """
    top_k = call_function(
        "approx_top_k",
        col("value"),
        lit(int(2 / FREQUENCY_THRESHOLD)),
        lit(_MAX_TRACKED_VALUES),
    )
    field_stats = values.groupBy("field").agg(
        count("*").alias("total"), top_k.alias("leaders")
    )
    candidates = field_stats.select(
        "field", "total", inline("leaders").alias("value", "estimate")
    )
    frequent = candidates.filter(
        col("estimate") >= 0.75 * FREQUENCY_THRESHOLD * col("total")
    )
    return frequent.select("field", "value", "total", "estimate")


@dataclass(frozen=True)
class SeenFilter:
    """A blocked Bloom filter, stored as a DataFrame so that it can scale beyond a single machine.

    Each fingerprint sets a few bits in one 64-bit word, so a lookup is a single equi-join. With two
    fingerprints per word, the false positive rate is below 0.1%.
    """

    words: DataFrame
    size: int

    FINGERPRINTS_PER_WORD = 2
    BITS_PER_FINGERPRINT = 8

    @classmethod
    def of(cls, records: DataFrame) -> "SeenFilter":
        """Build a filter from the ``fingerprint`` column. Scans ``records`` twice."""
        size = (
            records.agg(approx_count_distinct("fingerprint")).first()[0]
            // cls.FINGERPRINTS_PER_WORD
            + 1
        )
        return cls(
            records.groupBy(cls._word_no(size).alias("word_no")).agg(
                bit_or(cls._mask()).alias("word")
            ),
            size,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeenFilter":
        """Load a filter written by ``save``."""
        saved = spark.read.schema("word_no bigint, word bigint, size bigint").parquet(
            path
        )
        first_row = saved.first()
        return cls(saved.drop("size"), first_row["size"] if first_row else 1)

    def save(self, path: str) -> None:
        """Write the non-zero words and the filter size to Parquet."""
        words_with_size = self.words.withColumn("size", lit(self.size).cast("bigint"))
        words_with_size.sortWithinPartitions("word_no").write.parquet(path)

    def check(self, records: DataFrame) -> DataFrame:
        """Add a ``maybe_seen`` flag for each fingerprint. False positives are possible; false negatives are not."""
        hashed = records.withColumns(
            {"word_no": self._word_no(self.size), "mask": self._mask()}
        )
        joined = hashed.join(self.words, "word_no", "left")
        all_bits_set = col("word").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
        return joined.select(*records.columns, all_bits_set.alias("maybe_seen"))

    @staticmethod
    def _word_no(size: int) -> Column:
        return pmod(xxhash64("fingerprint"), lit(size))

    @classmethod
    def _mask(cls) -> Column:
        bits = (
            f"shiftleft(1L, int(xxhash64(fingerprint, {seed}) & 63))"
            for seed in range(cls.BITS_PER_FINGERPRINT)
        )
        return expr(" | ".join(bits))
