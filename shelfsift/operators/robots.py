"""Parse robots.txt files and check URLs against the rules that apply to the crawler."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lag,
    lit,
    lower,
    posexplode,
    regexp_extract,
    row_number,
    split,
    struct,
    substring,
    transform,
    when,
)

from shelfsift.functions.binding import let, with_computed_columns
from shelfsift.functions.text import strip
from shelfsift.functions.urls import has_authority, percent_decode, request_target
from shelfsift.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join_with_hot_keys,
)
from shelfsift.workspace import materialize

AGENT_NAME = "listingbot"
DISALLOWED = "disallowed"

# The robots.txt directives that belong to a user-agent group.
_RULE_FIELDS = ("allow", "disallow")
_DIRECTIVES = (*_RULE_FIELDS, "crawl-delay", "request-rate")


def get_applicable_rules(files: DataFrame, agent: str = AGENT_NAME) -> DataFrame:
    """Return the allow/disallow rules of the first group matching ``agent``, falling back to the first ``*`` group.

    Window partitions are bounded: each covers at most one file, which already fit in a single input row.
    """
    lines = files.filter(col("status") == 200).select(
        "site_id", posexplode(split("body", r"\r\n|\r|\n")).alias("line_no", "line")
    )
    pattern = "^([^:#]*):([^#]*)"
    lines = with_computed_columns(
        lines,
        field=lower(strip(regexp_extract("line", pattern, 1))),
        value=strip(regexp_extract("line", pattern, 2)),
    )
    field, value = col("field"), col("value")
    is_blank = col("line") == ""
    is_agent = field == "user-agent"
    is_directive = field.isin(*_DIRECTIVES)

    file_window = Window.partitionBy("site_id")
    line_window = file_window.orderBy("line_no")
    group_window = Window.partitionBy("site_id", "group_no")
    is_group_start = is_blank | (
        is_agent & ~lag(is_agent, default=False).over(line_window)
    )
    has_wildcard = bool_or(is_agent & (value == "*")).over(group_window)
    matches_agent = bool_or(is_agent & lit(agent).contains(lower(value))).over(
        group_window
    )
    is_applicable = bool_or(is_directive).over(group_window) & (
        has_wildcard | matches_agent
    )
    rules = (
        lines.filter(is_blank | is_agent | is_directive)
        .withColumn("opens_group", is_group_start.cast("int"))
        .withColumn("group_no", F.sum("opens_group").over(line_window))
        .withColumn(
            "claim",
            when(is_applicable, struct(has_wildcard.alias("is_fallback"), "group_no")),
        )
        .withColumn("best_claim", F.min("claim").over(file_window))
        .filter((col("claim") == col("best_claim")) & field.isin(*_RULE_FIELDS))
    )
    allows = (field == "allow") | (value == "")
    return rules.select(
        "site_id",
        row_number().over(line_window).alias("rule_no"),
        value.alias("path"),
        allows.alias("allows"),
    )


def apply_rules(
    urls: DataFrame, rules: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add ``allowed`` and the first matching ``rule_no`` to rows that are unique by ``site_id`` and ``url``.

    To avoid pairing each URL with every rule of its site, its request target is truncated to each
    distinct rule length and the resulting prefixes are equi-joined to the rules. Both joins are salted
    for hot sites, which are detected in ``urls``, or in ``sized_by`` if given as a cheaper DataFrame to count.
    """
    hot_sites = find_hot_keys(urls if sized_by is None else sized_by, ["site_id"])
    prefix = (
        when(col("path") == "*", "")
        .otherwise(percent_decode(col("path")))
        .alias("prefix")
    )
    prefixes = materialize(
        rules.groupBy("site_id", prefix).agg(
            F.min(struct("rule_no", "allows")).alias("rule")
        )
    )
    lengths = prefixes.groupBy("site_id").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )

    def extract_prefixes(target: Column) -> Column:
        return array_distinct(
            transform("lengths", lambda length: substring(target, 1, length))
        )

    url_prefix = explode_outer(
        let(percent_decode(request_target(col("url"))), extract_prefixes)
    )
    candidates = salted_join_with_hot_keys(
        urls, lengths, ["site_id"], "left", hot_sites
    ).select(*urls.columns, url_prefix.alias("prefix"))
    matched = salted_join_with_hot_keys(
        candidates, prefixes, ["site_id", "prefix"], "left", hot_sites
    )
    first_matches = matched.groupBy(urls.columns).agg(F.min("rule").alias("rule"))
    return first_matches.select(
        *urls.columns,
        coalesce("rule.allows", lit(True)).alias("allowed"),
        "rule.rule_no"
    )


def find_disallowed_urls(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct disallowed ``site_id``/``url`` pairs with ``rule_no``, ignoring URLs without an authority."""
    urls = visits.filter(has_authority(col("url"))).select("site_id", "url").distinct()
    return (
        apply_rules(urls, rules, sized_by=visits)
        .filter(~col("allowed"))
        .drop("allowed")
    )


def filter_allowed_captures(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop captures whose URL is disallowed by the rules."""
    return lookup_join(
        captures, find_disallowed_urls(captures, rules), ["site_id", "url"], "left_anti"
    )


def with_outcome(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace ``ok`` with ``outcome``: 'disallowed' (with the matching ``rule_no``), otherwise 'ok' or 'no_page'."""
    visits = materialize(visits)
    outcome = (
        when(col("rule_no").isNotNull(), DISALLOWED)
        .when(col("ok"), "ok")
        .otherwise("no_page")
    )
    return (
        visits.join(find_disallowed_urls(visits, rules), ["site_id", "url"], "left")
        .withColumn("outcome", outcome)
        .drop("ok")
    )
