"""Read and write fingerprint state as JSON: ``{"version": 1, "fingerprints": [...]}``. Bare lists are also read."""

import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    get_json_object,
    greatest,
    lit,
    sort_array,
)

from shelfsift.functions.documents import extract_string_list
from shelfsift.functions.text import pack_fingerprint, unpack_fingerprint
from shelfsift.operators.ordering import OrderedGroups
from shelfsift.operators.skew import find_hot_keys
from shelfsift.sources.tables import create_empty_df, read_if_present
from shelfsift.workspace import exists, materialize

log = logging.getLogger(__name__)

STATE_VERSION = 1
FINGERPRINTS_PER_PART = 100_000


def parse_state_fingerprints(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into one row per distinct ``fingerprint``. Malformed files produce no rows."""
    fingerprints = array_distinct(extract_string_list(col("body"), "fingerprints"))
    return files_df.withColumn("fingerprint", explode(fingerprints)).drop("body")


def read_state(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Read ``site_id`` and ``fingerprint`` from the ``state_files`` table or a folder written by ``write_state``."""
    if state_dir is None:
        files_df = read_if_present(spark, input_dir, "state_files").select(
            "site_id", "body"
        )
    elif exists(spark, state_dir):
        lines_df = spark.read.text(state_dir).toDF("body")
        files_df = lines_df.withColumn(
            "site_id", get_json_object("body", "$.site_id").try_cast("bigint")
        )
    else:
        log.warning("There is no state in %s, so every record counts as new", state_dir)
        files_df = create_empty_df(spark, "site_id bigint, body string")
    return parse_state_fingerprints(files_df)


def _group_fingerprints_by_site(state_df: DataFrame) -> Iterator[OrderedGroups]:
    """Group distinct fingerprints by site. They are packed and shuffled once, unless a site is too large for a task."""
    hot_keys = find_hot_keys(state_df, ["site_id"])
    if hot_keys:
        yield OrderedGroups.in_ranges(
            state_df.filter(hot_keys.test).distinct(), ["site_id"], ["fingerprint"]
        )
    non_skewed_df = state_df.filter(~hot_keys.test) if hot_keys else state_df
    deduplicated_df = (
        non_skewed_df.withColumn("fingerprint", pack_fingerprint("fingerprint"))
        .repartition("site_id")
        .distinct()
    )
    unpacked_df = deduplicated_df.withColumn(
        "fingerprint", unpack_fingerprint("fingerprint")
    )
    yield OrderedGroups(unpacked_df, ["site_id"], ["fingerprint"], is_sliced=False)


def write_state(
    state_df: DataFrame, path: str, part_size: int = FINGERPRINTS_PER_PART
) -> None:
    """Write one JSON line per ``site_id``, with its sorted fingerprints.

    A site with more than ``part_size`` fingerprints is split across lines, each with its ``part`` index and the total
    number of ``parts``. A row with a null fingerprint is a placeholder that ensures its site gets a line.
    """
    has_fingerprint = col("fingerprint").isNotNull().cast("bigint")
    part_number, num_parts = (
        greatest(ceil(col(name) / part_size), lit(1)) for name in ("place", "size")
    )

    def build_documents(groups: OrderedGroups) -> DataFrame:
        numbered_df = (
            groups.running_sum("place", has_fingerprint)
            .overall("size", F.sum, has_fingerprint)
            .rows
        )
        return numbered_df.groupBy(
            "site_id", (part_number - 1).alias("part"), num_parts.alias("parts")
        ).agg(
            lit(STATE_VERSION).alias("version"),
            sort_array(collect_list("fingerprint")).alias("fingerprints"),
        )

    reduce(
        DataFrame.union, map(build_documents, _group_fingerprints_by_site(state_df))
    ).write.json(path)
