"""Validate page checkpoints, resume crawls from them, and build new ones.

A checkpoint is a JSON document in ``checkpoint_files``. Checkpoints written by this library store their first
records inline and the overflow as rows in ``checkpoint_records``; their ``count`` is the total of both.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    from_json,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_add,
    when,
    xxhash64,
)

from shelfsift.functions import documents as doc
from shelfsift.functions.binding import with_computed_columns
from shelfsift.operators.kinds import SOURCES, Source, by_source, union_all
from shelfsift.operators.ordering import OrderedGroups, first_per_group
from shelfsift.operators.pages import explode_items
from shelfsift.operators.skew import lookup_join, salted_join
from shelfsift.operators.walks import (
    LISTING,
    Scrape,
    parse_linked_pages,
    listing_starts,
    listing_steps,
    walk,
)
from shelfsift.schemas import BOOKS, CRAWL_KEY, CRAWL_URL_KEY, QUOTES
from shelfsift.workspace import materialize, stage

CHECKPOINT_VERSION = 1
FILE_SUFFIX = ".pages.json"
SITE_NAME_COLUMNS = ("slug", "scraper_name", "start_url")
MAX_INLINE_RECORDS = 1000

# Per source, the scraped field displayed next to the name of a resumed record.
DETAIL_FIELDS = {BOOKS: "price_raw", QUOTES: "author_raw"}

_CHECKPOINT_KEY = ["checkpoint_id", *CRAWL_KEY]
_KEEP_NULLS = {"ignoreNullFields": "false"}


def site_slug() -> Column:
    """Build a path-safe site slug from the scraper name and a hash of the start URL."""
    sanitized_name = lower(
        btrim(regexp_replace("scraper_name", "[^A-Za-z0-9_-]+", "-"), lit("-"))
    )
    return concat_ws("-", sanitized_name, substring(sha2("start_url", 256), 1, 12))


def read_checkpoints(
    files: DataFrame, overflow_records: DataFrame, sites: DataFrame
) -> DataFrame:
    """Parse checkpoints of known sites and add their ``state``; content is null unless it is 'open' or 'complete'."""
    members = col("members")

    def get_member(name: str) -> Column:
        return doc.get_member(members, name)

    joined = files.join(sites, "site_id").join(
        overflow_records.groupBy(_CHECKPOINT_KEY).count(), _CHECKPOINT_KEY, "left"
    )
    parsed = with_computed_columns(
        joined, slug=site_slug(), members=doc.parse_json_object(col("body"))
    )
    parsed = with_computed_columns(parsed, saved=doc.as_list(get_member("records")))
    record_count = size("saved") + coalesce("count", lit(0))
    is_valid = (doc.as_number(get_member("version")) == CHECKPOINT_VERSION) & col(
        "saved"
    ).isNotNull()
    is_valid &= ~doc.has_member(members, "count") | (
        doc.as_number(get_member("count")) == record_count
    )
    for name in SITE_NAME_COLUMNS:
        is_valid &= doc.as_text(get_member(name)) == col(name)
    state = (
        when(members.isNull(), "unreadable")
        .when(
            is_valid,
            when(doc.is_true(get_member("complete")), "complete").otherwise("open"),
        )
        .otherwise("mismatch")
    )
    is_usable = col("state").isin("open", "complete")
    return with_computed_columns(parsed, state=state).select(
        *_CHECKPOINT_KEY,
        "source",
        *SITE_NAME_COLUMNS,
        concat("slug", lit(FILE_SUFFIX)).alias("file_name"),
        "state",
        when(is_usable, transform("saved", doc.as_object)).alias("saved"),
        when(is_usable, record_count).alias("saved_records"),
        when(is_usable, doc.as_text(get_member("next_url"))).alias("next_url"),
        when(is_usable, doc.as_int(get_member("next_page"))).alias("next_page"),
        (is_usable & doc.is_true(get_member("had_failures"))).alias("had_failures"),
    )


def get_latest_checkpoint_files(crawls: DataFrame, files: DataFrame) -> DataFrame:
    """Return each crawl's checkpoint with the highest ID, or a placeholder with a null body if it has none."""
    latest = crawls.select(CRAWL_KEY).join(
        first_per_group(files, CRAWL_KEY, [desc("checkpoint_id")]), CRAWL_KEY, "left"
    )
    return latest.withColumn(
        "checkpoint_id", coalesce("checkpoint_id", xxhash64(*CRAWL_KEY))
    )


@dataclass(frozen=True)
class Checkpoints:
    """Parsed checkpoint metadata and saved records.

    ``heads`` holds each checkpoint's resume position: ``first_url`` (null if complete) and ``first_page``.
    ``saved`` has one row per saved ``record``, a JSON string, with its ``ordinal``.
    """

    heads: DataFrame
    saved: DataFrame

    @classmethod
    def of(
        cls, files: DataFrame, overflow_records: DataFrame, sites: DataFrame
    ) -> "Checkpoints":
        """Parse the checkpoint documents once. Unusable checkpoints restart from the site's first page."""
        parsed = stage(read_checkpoints(files, overflow_records, sites))
        first_url = when(
            col("state") != "complete",
            coalesce(nullif("next_url", lit("")), "start_url"),
        )
        heads = parsed.select(
            *_CHECKPOINT_KEY,
            "source",
            *SITE_NAME_COLUMNS,
            "state",
            "had_failures",
            coalesce("saved_records", lit(0)).alias("saved_records"),
            first_url.alias("first_url"),
            coalesce("next_page", lit(1)).alias("first_page"),
        )
        inline = parsed.select(
            *_CHECKPOINT_KEY, "source", posexplode("saved").alias("ordinal", "record")
        )
        usable = parsed.filter(col("saved_records").isNotNull()).select(
            *_CHECKPOINT_KEY, "source"
        )
        overflow = salted_join(overflow_records, usable, _CHECKPOINT_KEY)
        return cls(
            heads,
            inline.withColumn("ordinal", col("ordinal").cast("bigint") + 1).unionByName(
                overflow
            ),
        )

    def starts(self, crawls: DataFrame | None = None) -> DataFrame:
        """Return the start points of unfinished listing walks, applying the page limits of ``crawls`` if given."""
        columns = [
            *_CHECKPOINT_KEY,
            "source",
            "saved_records",
            "first_page",
            col("first_url").alias("start_url"),
        ]
        unfinished = self.heads.filter(col("first_url").isNotNull()).select(columns)
        if crawls is None:
            return listing_starts(
                unfinished.withColumn("max_pages", lit(None).cast("int"))
            )
        return listing_starts(
            unfinished.join(crawls.select(*CRAWL_KEY, "max_pages"), CRAWL_KEY)
        )

    def renewed(
        self, steps: DataFrame, records: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Build updated ``checkpoint_files`` and ``checkpoint_records`` rows from listing steps and all ``records``."""
        ok = col("ok")
        has_next_page = col("ok") & col("next_url").isNotNull()
        next_position = struct(
            when(ok, col("next_url")).otherwise(col("url")).alias("next_url"),
            try_add("page_num", has_next_page.cast("int")).alias("next_page"),
        )
        progress = steps.groupBy(_CHECKPOINT_KEY).agg(
            max_by(next_position, "step").alias("last"), bool_or(~ok).alias("failed")
        )
        is_inline = col("ordinal") <= MAX_INLINE_RECORDS
        grouped_records = records.groupBy(_CHECKPOINT_KEY).agg(
            count("*").alias("count"),
            sort_array(collect_list(when(is_inline, struct("ordinal", "record"))))[
                "record"
            ].alias("records"),
        )
        start_position = struct(
            col("first_url").alias("next_url"), col("first_page").alias("next_page")
        )
        had_failures = col("failed").eqNullSafe(True) | col("had_failures") & (
            col("state") != "complete"
        )
        metadata = struct(
            lit(CHECKPOINT_VERSION).alias("version"),
            *SITE_NAME_COLUMNS,
            "last.next_url",
            "last.next_page",
            (col("last.next_url").isNull() & ~had_failures).alias("complete"),
            had_failures.alias("had_failures"),
            coalesce("count", lit(0)).alias("count"),
        )
        json_prefix = regexp_replace(
            to_json(metadata, _KEEP_NULLS), r"\}\z", ',"records":['
        )
        files = (
            self.heads.join(progress, _CHECKPOINT_KEY, "left")
            .join(grouped_records, _CHECKPOINT_KEY, "left")
            .withColumn("last", coalesce("last", start_position))
            .select(
                *_CHECKPOINT_KEY,
                concat(json_prefix, concat_ws(",", "records"), lit("]}")).alias("body"),
            )
        )
        return files, records.filter(~is_inline).select(
            *_CHECKPOINT_KEY, "ordinal", "record"
        )


def _extract_step_records(
    steps: DataFrame, pages: DataFrame, items_col: str
) -> DataFrame:
    """Return one row per item on the visited listing pages, with ``ordinal`` continuing after the saved records."""
    visited_pages = steps.select(
        *_CHECKPOINT_KEY, "url", "source", "step", "page_num", "saved_records"
    ).join(
        pages.filter(size(items_col) > 0).select(
            *CRAWL_URL_KEY, "fetched_at", items_col
        ),
        CRAWL_URL_KEY,
    )
    running_totals = (
        OrderedGroups.of(visited_pages, _CHECKPOINT_KEY, ["step"], sized_by=steps)
        .running_sum("before", size(items_col))
        .rows
    )
    with_offsets = running_totals.withColumn(
        "before", col("saved_records") + col("before") - size(items_col)
    )
    return explode_items(with_offsets, items_col).withColumn(
        "ordinal", col("before") + col("pos")
    )


def resume(
    checkpoints: Checkpoints, captures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each checkpoint's remaining listing steps and all its records. Pages of complete crawls are not parsed.

    Each record has its ``ordinal`` in the checkpoint, the full ``record`` as JSON, and three extracted fields.
    """

    def serialize_records(records: Column) -> Column:
        return transform(
            records, lambda record: struct(to_json(record, _KEEP_NULLS).alias("record"))
        )

    starts = checkpoints.starts()
    pending_captures = lookup_join(
        captures, starts.select(*CRAWL_KEY, "source").distinct(), CRAWL_KEY
    )
    extractors = {
        source.name: source.extract()
        .then(serialize_records)
        .only_if(col("source") == source.name)
        for source in SOURCES
    }
    pages = parse_linked_pages(pending_captures, **extractors)
    steps = materialize(listing_steps(walk(pages, starts)))
    new_records = _extract_step_records(
        steps, pages.withColumn("records", concat(*extractors)), "records"
    )
    display_fields = {
        "source_url",
        *DETAIL_FIELDS.values(),
        *(source.fields["name_or_title"] for source in SOURCES),
    }
    parsed = from_json(
        "record", ", ".join(f"{name} string" for name in sorted(display_fields))
    )
    records = with_computed_columns(
        union_all([checkpoints.saved, new_records]), fields=parsed
    ).select(
        *_CHECKPOINT_KEY,
        "ordinal",
        "page_num",
        by_source(lambda source: col("fields")[source.fields["name_or_title"]]).alias(
            "name_raw"
        ),
        by_source(lambda source: col("fields")[DETAIL_FIELDS[source.name]]).alias(
            "detail_raw"
        ),
        "fields.source_url",
        "record",
    )
    return steps, records


class ResumedScrape(Scrape):
    """A scrape that restores each crawl's checkpointed records first, then visits only the remaining pages.

    ``record_id`` is a sequence number within the crawl. Restored records have a null ``page_num`` and use the
    run's start time as ``fetched_at``.
    """

    def __init__(
        self,
        captures: DataFrame,
        crawls: DataFrame,
        source: Source,
        checkpoints: Checkpoints,
    ) -> None:
        """``checkpoints`` must contain exactly one checkpoint per crawl in ``crawls``."""
        source_filter = col("source") == source.name
        self._checkpoints = Checkpoints(
            checkpoints.heads.filter(source_filter),
            checkpoints.saved.filter(source_filter),
        )
        super().__init__(captures, crawls, source, self._checkpoints.starts(crawls))

    def new_checkpoints(self) -> tuple[DataFrame, DataFrame]:
        """Build the ``checkpoint_files`` and ``checkpoint_records`` rows needed to resume each crawl again."""
        record = to_json(struct(*self._source.fields.values()), _KEEP_NULLS)
        records = self._listed.withColumns(
            {"ordinal": col("record_id"), "record": record}
        )
        unparsed_counts = (
            self.unparsed_pages()
            .filter(col("purpose") == LISTING)
            .groupBy(CRAWL_KEY)
            .count()
        )
        heads = self._checkpoints.heads.join(unparsed_counts, CRAWL_KEY, "left")
        flagged = heads.withColumn(
            "had_failures", col("had_failures") | col("count").isNotNull()
        ).drop("count")
        return Checkpoints(flagged, self._checkpoints.saved).renewed(
            listing_steps(self._steps), records
        )

    @cached_property
    def _listed(self) -> DataFrame:
        def extract_field(name: str) -> Column:
            return (doc.as_texts if name == "tags_raw" else doc.as_text)(
                doc.get_member(col("members"), name)
            ).alias(name)

        field_names = self._source.fields.values()
        timestamped = salted_join(
            self._checkpoints.saved,
            self._crawls.select(*CRAWL_KEY, "started_at"),
            CRAWL_KEY,
        )
        saved = with_computed_columns(
            timestamped, members=doc.parse_json_object(col("record"))
        ).select(
            *_CHECKPOINT_KEY,
            "ordinal",
            col("started_at").alias("fetched_at"),
            *map(extract_field, field_names),
        )
        records = union_all(
            [
                saved,
                _extract_step_records(
                    listing_steps(self._steps), self._pages, self._source.name
                ),
            ]
        )
        position_cols = ["page_num", "pos", col("ordinal").alias("record_id")]
        return stage(
            records.select(*_CHECKPOINT_KEY, *position_cols, "fetched_at", *field_names)
        )

    @property
    def _listed_at_most(self) -> DataFrame:
        return self._listed
