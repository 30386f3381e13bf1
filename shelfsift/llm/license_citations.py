"""Distinguish license declarations from mentions using the sequence of words around each license name.

All patterns expect lowercase text normalized to the spelling "license".
"""

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    element_at,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from shelfsift.functions.binding import let, with_computed_columns
from shelfsift.llm.license_notices import AMBIGUOUS_NAMES, SHORT_NOTICES

NON_WORD_PATTERN = r"[\x00-/:-`{-\x7f]+"

_FILLER_PATTERN = r"(?:\W++(?:the|an?|either|both|terms|and|conditions|of|permissive|open|source)\b){0,8}+\W*+\z"

# Phrases that mark the name right after them as a declaration, even if the name is ambiguous.
_DECLARATION_PATTERN = (
    r"\b(?:(?:licens|relicens|releas|distribut|redistribut|publish|availab|provid|offer|shar|sourc)\w++"
    r"(?:\W++\w++){0,12}?\W++under|licensed\W++(?:as|with)|license[sd]?(?:\W++(?:identifier|is|are)|\s*+[:=])"
    rf"|terms(?:\W++and\W++conditions)?\W++of){_FILLER_PATTERN}"
)

# Weaker phrases that count as a declaration only before an unambiguous license name.
_INTRODUCTION_PATTERN = (
    r"(?:\w\W++under|\b(?:(?:governed|covered)\W++by|subject\W++to|(?:comes?|ships?)\W++with|uses|carries"
    rf"|(?:shared|released|published|marked)\W++as|received(?:\W++a\W++copy\W++of)?)){_FILLER_PATTERN}"
)

# Delimiters around a standalone name. Commas also count after a "label: value" pair and in attribution lines.
_OPENING = r"(?:\A[\W_]*+|[:(\[|–—]\s*+)\z"
_CLOSING = r"\A(?: international)? ?(?:[.;)\]|\r\n]|\(|\z)"
_COMMA_BEFORE = r"[,/]\s*+\z"
_COMMA_AFTER = r"\A ?[,/]"

# Separators between names in a list. If the first name is declared, so are the rest.
_LIST_PATTERN = r"\A(?:[\s,/+*#-]++|\([^()]*+\)|(?:licenses?|international|only|later|and|or|nor|the|an?|under)\b){0,16}+\z"
_NEGATION_OR_HEDGE_PATTERN = r"n['’]t\b|\b(?:not|never|no|neither|cannot|if|whether|would|formerly|previously|once|unlike|than|instead)\b"
_SENTENCE_END = r"[.!?;](?=\s|\z)"
_CLAUSE_END = r"[,:]|\b(?:but|except|and)\b"


def wording_of(name: str) -> str:
    """Normalize a name to the form ``extract_citations`` returns: lowercase words separated by single spaces."""
    return re.sub(NON_WORD_PATTERN, " ", name.lower()).strip()


def _build_trie_pattern(phrases: Iterable[str]) -> str:
    """Build a longest-match regex for the phrases. It branches per character like a trie, so most words fail fast."""
    phrases = sorted(set(phrases))
    branches = [
        (NON_WORD_PATTERN if first_char == " " else first_char)
        + _build_trie_pattern(phrase[1:] for phrase in group)
        for first_char, group in groupby(
            filter(None, phrases), key=lambda phrase: phrase[0]
        )
    ]
    if not branches or len(branches) == 1 and phrases[0]:
        return "".join(branches)
    return f"(?:{'|'.join(branches)})" + ("" if phrases[0] else "?")


def _is_notice(name: Column) -> Column:
    return name.isin(*map(wording_of, SHORT_NOTICES))


def _is_declared(name: Column, left_context: Column, right_context: Column) -> Column:
    def is_declared_in_sentence(sentence_prefix: Column) -> Column:
        is_creative_commons = name.rlike(r"\A(?:cc|creative)")
        has_left_delimiter = sentence_prefix.rlike(
            _OPENING
        ) | is_creative_commons & sentence_prefix.rlike(_COMMA_BEFORE)
        has_right_delimiter = right_context.rlike(_CLOSING) | (
            is_creative_commons | sentence_prefix.rlike(r":\s*+\z")
        ) & right_context.rlike(_COMMA_AFTER)
        has_declaration_cue = (
            _is_notice(name)
            | right_context.rlike(r"\A[\s-]licensed\b")
            | sentence_prefix.rlike(_DECLARATION_PATTERN)
            | ~name.isin(*map(wording_of, AMBIGUOUS_NAMES))
            & (
                sentence_prefix.rlike(_INTRODUCTION_PATTERN)
                | has_left_delimiter & has_right_delimiter
            )
        )
        is_negated_or_uncertain = element_at(
            split(sentence_prefix, _CLAUSE_END), -1
        ).rlike(_NEGATION_OR_HEDGE_PATTERN) | right_context.rlike(r"\A[^.!?]*+\?")
        return has_declaration_cue & ~is_negated_or_uncertain

    return let(
        element_at(split(left_context, _SENTENCE_END), -1), is_declared_in_sentence
    )


def extract_citations(paragraphs: DataFrame, phrases: Iterable[str]) -> DataFrame:
    """Return one row per phrase match in ``spelled``, replacing that column with ``wording`` and ``is_declared``."""
    pattern = f"(?<![a-z0-9]){_build_trie_pattern(phrases)}(?![a-z0-9])"
    matches = regexp_extract_all("spelled", lit(pattern), 0)
    with_names = with_computed_columns(
        paragraphs,
        names=transform(
            matches, lambda name: regexp_replace(name, NON_WORD_PATTERN, " ")
        ),
    )
    with_context = with_computed_columns(
        with_names.filter(size("names") > 0), gaps=split("spelled", pattern)
    )

    def append_declaration_flag(acc: Column, name: Column) -> Column:
        left_context = get("gaps", size(acc))
        right_context = get("gaps", size(acc) + 1)
        continues_list = (
            (size(acc) > 0) & left_context.rlike(_LIST_PATTERN) & ~_is_notice(name)
        )
        inherited_flag = when(continues_list, element_at(acc, -1))
        return array_append(
            acc,
            inherited_flag.otherwise(_is_declared(name, left_context, right_context)),
        )

    declaration_flags = aggregate(
        "names", array().cast("array<boolean>"), append_declaration_flag
    ).alias("is_declared")
    citations = inline(arrays_zip(col("names").alias("wording"), declaration_flags))
    return with_context.select(*paragraphs.drop("spelled").columns, citations)
