"""Decoding of HTML entities such as ``&pound;`` and ``&#8221;``."""

from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    expr,
    lit,
    regexp_extract_all,
    when,
)

from shelfsift.functions.binding import let

# Legacy entity names are valid without a trailing semicolon.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)

# All named entities in one lookup string, " &lt;=< &amp;=&", which keeps the query plan far smaller than a map of
# 2,000 entries. It is searched from the end, so low code points, which are the most common, come last.
_NAMED_ENTITIES = "".join(
    f" &{name}={html5[name]}" for name in sorted(html5, key=html5.get, reverse=True)
)

# Browsers decode numeric references 128 to 159 as Windows-1252 rather than as control characters.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_CP1252_CHARS = "".join(
    control.encode("latin-1").decode("cp1252", "ignore") or control
    for control in _C1_CONTROLS
)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@cache
def _build_entity_decoder() -> Column:
    """Build a lambda that decodes one entity and leaves plain text unchanged.

    It is written in SQL so that it can be built once and reused for all fields.
    """
    hex_code_point = (
        "conv(regexp_extract(piece, '(?i)x0*([0-9a-f]{1,6});?$', 1), 16, 10)"
    )
    code_point = f"try_cast(coalesce({hex_code_point}, regexp_extract(piece, '#([0-9]+)', 1)) AS INT)"
    character = f"""
        CASE WHEN code = {0xFEFF} THEN '\ufeff'
             WHEN code > 0 AND code < {0xD800} OR code > {0xDFFF} AND code <= {0x10FFFF}
             THEN translate(decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32'), '{_C1_CONTROLS}', '{_CP1252_CHARS}')
             ELSE '\ufffd' END"""
    named_lookup = f"substring_index(substring_index({_quote_sql_string(_NAMED_ENTITIES)}, piece || '=', -1), ' ', 1)"
    return expr(
        f"""
        piece -> CASE WHEN NOT startswith(piece, '&') OR piece = '&' THEN piece
                      WHEN startswith(piece, '&#') THEN transform(array({code_point}), code -> {character})[0]
                      ELSE transform(array({named_lookup}), found -> if(found = '', piece, found))[0] END"""
    )


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode HTML entities in a single pass, leaving unknown names unchanged.

    In an attribute, a name without a semicolon is not decoded if a letter, digit or ``=`` follows: ``?a=1&copy=2``.
    """
    legacy_pattern = f"(?:{'|'.join(_LEGACY_ENTITY_NAMES)})" + (
        "(?![A-Za-z0-9=])" if in_attribute else ""
    )
    token_pattern = (
        f"[^&]++|&(?:#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++;|{legacy_pattern})?"
    )

    def decode(text: Column) -> Column:
        decoded = call_function(
            "transform",
            regexp_extract_all(text, lit(token_pattern), 0),
            _build_entity_decoder(),
        )
        return when(text.contains("&"), array_join(decoded, "")).otherwise(text)

    return let(text, decode)
