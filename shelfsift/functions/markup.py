"""Single-pass HTML parser that finds element boundaries using a stack of open elements.

End tags are implied and ignored as in a browser, at any depth and in linear time. Misnested formatting
elements and misplaced table elements are not reparented or reopened.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

# Element categories used by the HTML standard's parsing rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
BLOCK_TAGS = _PARAGRAPH_CLOSING_TAGS | _TABLE_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title".split()
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
_SPECIAL_TAGS = BLOCK_TAGS | {"button", "noscript", "object", "select", "template"}
_SCOPE_TAGS = frozenset("caption object table td template th".split())

# Tag groups: elements that are closed interchangeably, and scope boundaries that limit what a tag can close.
_TAG_GROUPS = {
    "#heading": HEADING_TAGS,
    "#definition": {"dd", "dt"},
    "#cell": {"td", "th"},
    "#foreign": {"math", "svg"},
    "#special": _SPECIAL_TAGS,
    "#scope": _SCOPE_TAGS,
    "#list scope": _SCOPE_TAGS | {"ol", "ul"},
    "#item scope": _SPECIAL_TAGS - {"address", "div", "p"},
    "#table scope": {"table", "template"},
}

# Map each start or end tag to (tag or group that it closes, scope boundary).
_START_TAG_CLOSE_RULES = {
    "a": ("a", "#special"),
    "li": ("li", "#item scope"),
    "option": ("option", "#special"),
    "tr": ("tr", "#table scope"),
    **dict.fromkeys(HEADING_TAGS, ("#heading", "#special")),
    **dict.fromkeys(_TAG_GROUPS["#definition"], ("#definition", "#item scope")),
    **dict.fromkeys(_TAG_GROUPS["#cell"], ("#cell", "#table scope")),
}
_END_TAG_CLOSE_RULES = {
    **{
        name: (name, "#table scope" if name in _TABLE_TAGS else "#scope")
        for name in _SPECIAL_TAGS
    },
    **dict.fromkeys(HEADING_TAGS, ("#heading", "#scope")),
    "li": ("li", "#list scope"),
    "template": ("template", "template"),
}

_TAG = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)(>?)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?=[^A-Za-z]))[^>]*+>?)",
    re.ASCII | re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Workers cache only short attribute strings; one with an inline image can be as large as the page itself.
_MAX_CACHED_ATTRIBUTE_CHARS = 512


@dataclass(slots=True)
class Element:
    """An element spanning text nodes ``text_start:text_stop``. Descendants follow it, up to but excluding ``stop``."""

    name: str
    attributes: str
    parent: int
    text_start: int
    text_stop: int
    stop: int

    def attribute(self, name: str) -> str | None:
        """Return the undecoded value of an attribute's first occurrence, or None if it is missing."""
        parse = (
            _parse_attributes_cached
            if len(self.attributes) <= _MAX_CACHED_ATTRIBUTE_CHARS
            else _parse_attributes
        )
        return parse(self.attributes).get(name)


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value_groups)
        for name, *value_groups in reversed(_ATTRIBUTE.findall(attributes))
    }


_parse_attributes_cached = lru_cache(maxsize=1024)(_parse_attributes)

_KEYS_BY_TAG = {
    name: (name, *(group for group, members in _TAG_GROUPS.items() if name in members))
    for name in frozenset().union(*_TAG_GROUPS.values())
}


def parse_html(html: str) -> tuple[list[Element], list[str]]:
    """Parse a page into its elements in document order, starting with an unnamed root, and its undecoded text nodes.

    Comments, a truncated final tag and the contents of scripts, styles, frames and templates are omitted.
    """
    elements = [Element("", "", -1, 0, 0, 0)]
    texts = []
    stack = [0]
    open_by_key = defaultdict(list)
    pending_close = set()

    def close_in_scope(key: str, scope: str) -> bool:
        candidates = open_by_key[key]
        boundaries = open_by_key[scope]
        if not candidates or boundaries and boundaries[-1] > candidates[-1]:
            return False
        close_from(candidates[-1])
        return True

    def close_from(outermost: int) -> None:
        while stack[-1] >= outermost or stack[-1] in pending_close:
            index = stack.pop()
            pending_close.discard(index)
            element = elements[index]
            if element.name == "template":
                del elements[index + 1 :], texts[element.text_start :]
            element.text_stop, element.stop = len(texts), len(elements)
            for key in _KEYS_BY_TAG.get(element.name) or (element.name,):
                open_by_key[key].pop()

    position = 0
    while tag := _TAG.search(html, position):
        if tag.start() > position:
            texts.append(html[position : tag.start()])
        position = tag.end()
        is_end, name, attributes, is_complete = tag.groups()
        if not is_complete or (name := name.lower()) in _IMPLIED_TAGS:
            continue
        if is_end:
            if close_in_scope(*_END_TAG_CLOSE_RULES.get(name) or (name, "#special")):
                continue
            if name in _FORMATTING_TAGS:
                pending_close.update(open_by_key[name][-1:])
            if name not in ("p", "br"):
                continue
            attributes = ""
        else:
            if name in _START_TAG_CLOSE_RULES:
                close_in_scope(*_START_TAG_CLOSE_RULES[name])
            if name in _PARAGRAPH_CLOSING_TAGS and open_by_key["p"]:
                close_in_scope("p", "#scope")
        index = len(elements)
        elements.append(
            Element(name, attributes, stack[-1], len(texts), len(texts), index + 1)
        )
        if (
            is_end
            or name in _VOID_TAGS
            or attributes.endswith("/")
            and (name == "svg" or open_by_key["#foreign"])
        ):
            continue
        stack.append(index)
        for key in _KEYS_BY_TAG.get(name) or (name,):
            open_by_key[key].append(index)
        if name in _RAW_TEXT_END:
            position = _RAW_TEXT_END[name].search(html, position).start()
    if position < len(html):
        texts.append(html[position:])
    close_from(1)
    elements[0].text_stop, elements[0].stop = len(texts), len(elements)
    return elements, texts
