"""Row count reconciliation: collected, cleaned, rejected, duplicate and final counts for each run."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from shelfsift.operators.cleaning import raw_value
from shelfsift.operators.kinds import Source, union_all
from shelfsift.operators.validation import CLEANING_ERROR, is_valid
from shelfsift.schemas import CRAWL_KEY, SOURCE_NAMES

COUNT_COLUMNS = (
    "collected",
    "cleaned",
    "rejected",
    "duplicates_removed",
    "final_count",
)
TALLY_SCHEMA = f"run_id bigint, source string, reasons array<string>, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}"

# A site is flagged when its reject rate reaches this threshold.
REJECT_RATE_THRESHOLD = 0.25

_RETYPED_FIELDS = ("price", "rating", "tags")


def _sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0L, (so_far, value) -> so_far + value)"


def _counts_sql(tallies_sql: str) -> str:
    """Build SQL expressions that sum an array of tallies and check whether the totals reconcile."""
    sums = {name: _sum_sql(f"{tallies_sql}.{name}") for name in COUNT_COLUMNS}
    reconciles_sql = (
        "{collected} - {rejected} - {duplicates_removed} = {final_count}".format(**sums)
    )
    return ", ".join(
        [
            *(f"{sums[name]} AS {name}" for name in COUNT_COLUMNS),
            f"{reconciles_sql} AS reconciles",
        ]
    )


def _build_source_section(tallies_sql: str) -> Column:
    rejected_sql = _sum_sql(
        f"filter({tallies_sql}, tally -> array_contains(tally.reasons, code)).collected"
    )
    by_reason_sql = f"transform(sort_array(array_distinct(flatten({tallies_sql}.reasons))), code -> (code, {rejected_sql}))"
    return expr(
        f"struct({_counts_sql(tallies_sql)}, map_from_entries({by_reason_sql}) AS rejected_by_reason)"
    )


def aggregate_tallies(
    tallies: DataFrame, sources: Sequence[str], all_runs: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``TALLY_SCHEMA`` rows into per-run ``per_source`` and ``totals`` structs; see ``reconcile_runs``."""
    # collect_list is safe here: a run has one tally per source and combination of reasons, a few hundred at most.
    runs = tallies.groupBy("run_id").agg(
        collect_list(struct("source", "reasons", *COUNT_COLUMNS)).alias("tallies")
    )
    if all_runs is not None:
        runs = all_runs.join(runs, "run_id", "left").withColumn(
            "tallies", coalesce("tallies", array())
        )

    def filter_tallies(source: str) -> Column:
        return F.filter("tallies", lambda tally: tally["source"] == source)

    split_by_source = runs.withColumn("parts", array(*map(filter_tallies, sources)))
    per_source = struct(
        *(
            _build_source_section(f"parts[{i}]").alias(source)
            for i, source in enumerate(sources)
        )
    )
    sections = {
        "per_source": per_source,
        "totals": expr(f"struct({_counts_sql('tallies')})"),
    }
    return split_by_source.withColumns(sections).drop("tallies", "parts")


def reconcile_runs(
    validated: DataFrame, all_runs: DataFrame | None = None
) -> DataFrame:
    """Return the ``per_source`` (counts and rejections by reason) and ``totals`` structs for each run.

    If ``all_runs`` is given, the result has exactly its rows and keeps its columns; missing counts default to 0.
    """
    row_count = col("count")
    group_counts = validated.groupBy(
        "run_id", "source", "reasons", when(is_valid(), col("fingerprint"))
    ).count()
    tallies = group_counts.groupBy("run_id", "source", "reasons").agg(
        F.sum(row_count).alias("collected"),
        F.sum(
            when(array_contains("reasons", CLEANING_ERROR), 0).otherwise(row_count)
        ).alias("cleaned"),
        F.sum(when(is_valid(), 0).otherwise(row_count)).alias("rejected"),
        F.sum(when(is_valid(), row_count - 1).otherwise(0)).alias("duplicates_removed"),
        count_if(is_valid()).alias("final_count"),
    )
    return aggregate_tallies(tallies, SOURCE_NAMES, all_runs)


def collect_input_tallies(validated: DataFrame) -> list[tuple]:
    """Return ``TALLY_SCHEMA`` rows of collected and cleaned counts. Output counts come from ``written_tallies``."""
    return [
        (
            run_id,
            source,
            reasons,
            row_count,
            0 if CLEANING_ERROR in reasons else row_count,
            0,
            0,
            0,
        )
        for run_id, source, reasons, row_count in validated.groupBy(
            "run_id", "source", "reasons"
        )
        .count()
        .collect()
    ]


def written_tallies(
    rows: DataFrame,
    write: Callable[[DataFrame], object],
    count: str,
    groups: Sequence[tuple[int, str]],
) -> list[tuple]:
    """Write ``rows`` and return ``TALLY_SCHEMA`` rows with the number written for each run and source.

    ``count`` names the column that receives that number. Counts are observed in the write tasks, so they need no
    extra pass and never include rows dropped upstream.
    """
    if not groups:
        write(rows)
        return []
    observation = Observation()
    conditions = (
        (col("run_id") == run_id) & (col("source") == source)
        for run_id, source in groups
    )
    write(
        rows.observe(
            observation,
            *(
                count_if(condition).alias(str(i))
                for i, condition in enumerate(conditions)
            ),
        )
    )
    return [
        (*group, [], *(rows_written if name == count else 0 for name in COUNT_COLUMNS))
        for group, rows_written in zip(groups, observation.get.values(), strict=True)
    ]


def reconcile_outputs(
    collected: DataFrame, sources: Sequence[str], **outputs: DataFrame
) -> DataFrame:
    """Compare ``collected`` and output row counts by run and source, with a 'total' row for each run.

    All DataFrames must have ``run_id`` and ``source``. ``unaccounted`` is positive when the outputs are missing rows
    and negative when they have extra rows. Output rows with an unknown source count only towards the total.
    """
    datasets = {"collected": collected, **outputs}
    rows = union_all(
        df.select("run_id", "source", lit(name).alias("place"))
        for name, df in datasets.items()
    )
    report_lines = (
        rows.groupBy(rows.columns)
        .count()
        .withColumn("line", explode(lit([*sources, "total"])))
    )
    matching_count = when(
        (col("line") == "total") | (col("line") == col("source")), col("count")
    )
    counts = [
        coalesce(F.sum(when(col("place") == name, matching_count)), lit(0)).alias(name)
        for name in datasets
    ]
    unaccounted = col("collected") - sum(map(col, outputs))
    reconciliation = (
        report_lines.groupBy("run_id", "line")
        .agg(*counts)
        .withColumnRenamed("line", "source")
    )
    return reconciliation.withColumns(
        {"unaccounted": unaccounted, "reconciles": unaccounted == 0}
    )


def flatten_reconciliation(reconciliation: DataFrame) -> DataFrame:
    """Flatten the reconciliation into one row per run and source, plus a 'total' row for each run."""
    sections = {
        **{source: f"per_source.{source}" for source in SOURCE_NAMES},
        "total": "totals",
    }
    rows = [
        struct(
            lit(source).alias("source"),
            *(col(f"{section}.{name}") for name in (*COUNT_COLUMNS, "reconciles")),
        )
        for source, section in sections.items()
    ]
    return reconciliation.select("run_id", inline(array(*rows)))


def _count_by_reason(validated: DataFrame, keys: list[str]) -> DataFrame:
    """Count by group and reason (null for valid rows). ``rows`` counts each row under its first reason only."""
    exploded = validated.select(
        *keys,
        size("reasons").alias("reason_count"),
        posexplode_outer("reasons").alias("index", "reason"),
    )
    return exploded.groupBy(*keys, "reason").agg(
        F.count("reason").alias("records"),
        count_if(col("reason_count") == 1).alias("only_reason"),
        count_if(coalesce("index", lit(0)) == 0).alias("rows"),
    )


def count_rejection_reasons(validated: DataFrame) -> DataFrame:
    """For each run and source, count the rows rejected for each reason, for that reason alone, and in total."""
    counts = _count_by_reason(validated.filter(~is_valid()), ["run_id", "source"])
    return counts.withColumn(
        "rejected", F.sum("rows").over(Window.partitionBy("run_id", "source"))
    ).drop("rows")


def detect_delivery_drift(validated: DataFrame) -> DataFrame:
    """Compare each crawl's volume and reject rate with the previous crawl of the same site."""
    crawls = (
        _count_by_reason(validated, CRAWL_KEY)
        .groupBy(CRAWL_KEY)
        .agg(
            F.sum("rows").alias("collected"),
            F.sum(when(col("reason").isNull(), 0).otherwise(col("rows"))).alias(
                "rejected"
            ),
            min_by("reason", struct(-col("records"), "reason")).alias("top_reason"),
        )
    )
    site_window = Window.partitionBy("site_id").orderBy("run_id")
    reject_rate = col("rejected") / col("collected")
    previous_collected = lag("collected").over(site_window)
    previous_rate = lag(reject_rate).over(site_window)
    crossed_threshold = (reject_rate >= REJECT_RATE_THRESHOLD) & (
        previous_rate < REJECT_RATE_THRESHOLD
    )
    return crawls.select(
        *CRAWL_KEY,
        "collected",
        "rejected",
        reject_rate.alias("reject_share"),
        "top_reason",
        previous_collected.alias("previous_collected"),
        previous_rate.alias("previous_share"),
        crossed_threshold.eqNullSafe(True).alias("rejects_jumped"),
        (2 * col("collected") < previous_collected)
        .eqNullSafe(True)
        .alias("volume_dropped"),
    )


def count_field_changes(cleaned: DataFrame, source: Source) -> DataFrame:
    """Count a source's values that were missing, nulled, retained or rewritten during cleaning, by run and field."""

    def build_field_counts(field: str) -> Column:
        before, after = raw_value(field), col(field)
        rewritten = (
            lit(None).cast("bigint")
            if field in _RETYPED_FIELDS
            else count_if(after != before)
        )
        return struct(
            lit(field).alias("field"),
            count_if(before.isNull()).alias("missing"),
            (F.count(before) - F.count(after)).alias("lost"),
            F.count(after).alias("kept"),
            rewritten.alias("rewritten"),
        )

    runs = (
        cleaned.filter(~col("cleaning_error"))
        .groupBy("run_id", "source")
        .agg(array(*map(build_field_counts, source.fields)).alias("fields"))
    )
    return runs.select("run_id", "source", inline("fields"))
