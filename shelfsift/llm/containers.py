"""Candidate containers for a page's main content, with their scores, tag-class paths and extracted text.

Only elements explicitly marked up as non-content and link-only lists are always excluded as *boilerplate*. A keyword in
a class or id only *penalizes* a block: its score drops, but it can still rank first or be selected by the host's vote.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate, pairwise
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from shelfsift.functions.markup import BLOCK_TAGS, HEADING_TAGS, Element, parse_html

_CONTAINERS = {"", "article", "div", "main", "section", "td"}
_LANDMARKS = ("article", "main")
_HEADLINES = ("h1", "h2")
_EXACT, _GENERAL = 0, 1

# Tags and ARIA roles that mark boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav noscript object select svg video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id keywords for off-topic content, which can be much longer than the article, and for layout elements.
_OFF_TOPIC_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments disqus promo related replies reply respond "
    "responses sponsor sponsored".split()
)
_LAYOUT_WORDS = frozenset(
    "aside banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup share sharing side sidebar signup "
    "social subscribe toolbar topbar widget".split()
)
_PENALIZED_WORDS = _OFF_TOPIC_WORDS | _LAYOUT_WORDS

# Captions that introduce off-topic content with no identifying class or id.
_OFF_TOPIC_CAPTION = re.compile(
    r"(?:\d+|readers?'?) (?:comments?|responses|replies):?|(?:comments|responses|replies) \(\d+\):?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|(?P<bare>comments:?)",
    re.IGNORECASE,
)

# Class prefixes that describe a specific page or its state rather than the layout.
_IGNORED_LABEL_PREFIX = re.compile(r"(?:author|category|has|is|lang|no|tag|with)[-_]")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"(?<=[-_])(?=[a-f]*+[0-9])[0-9a-f]++\b|[0-9]+")
_PROSE = re.compile(r"[^\W\d]|[.!?]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Fraction of a container's score propagated to its parent, so that a wrapper does not outrank its content.
# No decay applies to parts of the same text: containers in an article, or similar siblings under one headline.
_SCORE_DECAY = 0.55
_SINGLE_CHILD_SCORE_DECAY = 0.999
_ARTICLE_BONUS = 3

# Text weights: the layout weight applies per keyword, the off-topic weight once for any match.
_LAYOUT_WEIGHT = 0.1
_OFF_TOPIC_WEIGHT = 0.001

# Minimum link count and link density for a block to be classified as a menu.
_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.8


class _ElementFeatures(NamedTuple):
    steps: tuple[bytes, bytes]
    is_named: bool
    is_furniture: bool
    suspect_labels: frozenset[str]


@lru_cache(maxsize=4096)
def _traits(name: str, attributes: str) -> _ElementFeatures:
    get_attribute = Element(name, attributes, 0, 0, 0, 0).attribute
    classes = sorted(
        {
            word
            for word in (get_attribute("class") or "").split()
            if not _IGNORED_LABEL_PREFIX.match(word)
        }
    )
    element_id = get_attribute("id") or ""
    segment = (
        f"{name}#{element_id}"
        if element_id and not classes
        else ".".join([name, *classes])
    )
    is_hidden = (
        get_attribute("hidden") is not None
        or _HIDING_STYLE.search(get_attribute("style") or "") is not None
    )
    is_boilerplate = (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or get_attribute("role") in _BOILERPLATE_ROLES
    )
    penalized = {name} & {"form", "header"}
    for label in (
        [*classes, element_id]
        if name in BLOCK_TAGS and name not in HEADING_TAGS
        else ()
    ):
        # On a landmark, a qualified keyword such as "comments-open" describes state and is not penalized.
        words = _words(label)
        if words and (
            words <= _PENALIZED_WORDS
            if name in _LANDMARKS
            else words & _PENALIZED_WORDS
        ):
            penalized.add(label)
    return _ElementFeatures(
        (segment.encode(), _NUMBER.sub("0", segment).encode()),
        segment != name,
        is_boilerplate,
        frozenset(penalized),
    )


def _words(*labels: str) -> set[str]:
    return {word.lower() for label in labels for word in _WORD.findall(label)}


@lru_cache(maxsize=4096)
def _compute_label_weight(labels: frozenset[str]) -> float:
    words = _words(*labels)
    if not words.isdisjoint(_OFF_TOPIC_WORDS):
        return _OFF_TOPIC_WEIGHT
    return max(
        _LAYOUT_WEIGHT ** len(words & {"form", *_LAYOUT_WORDS}), 2 * _OFF_TOPIC_WEIGHT
    )


class PageVotes(NamedTuple):
    """The exact and generalized paths of a page's top-scoring container, and all other candidate paths.

    ``inserts`` maps the path of each minor named block in that container to a hash of its text. ``headline`` is a hash
    of the page's headlines. Together they identify embedded blocks that a host repeats across all its articles.
    """

    chosen: list[int]
    passed_over: list[int]
    inserts: dict[int, int]
    headline: int


class ScoredPage:
    """A parsed page with its containers scored by character count, excluding links and boilerplate.

    Deeply nested and penalized text is down-weighted. Each container has two hashed paths: an exact one with its
    ancestors' classes as written, and a generalized one with numbers normalized, so that ``div.post-17`` matches
    ``div.post-204``.
    """

    def __init__(self, html: str | None) -> None:
        self._elements, self._texts = parse_html(html or "")
        self._traits = [
            _traits(element.name, element.attributes) for element in self._elements
        ]
        self._chars_before = [0, *accumulate(len(text.strip()) for text in self._texts)]
        self._own_chars = list(map(self._chars, self._elements))
        self._suspect_labels = [features.suspect_labels for features in self._traits]
        self._holds_headline = [
            element.name in ("h1", "main") for element in self._elements
        ]
        is_boilerplate = self._find_furniture()
        self._paths = {0: (0, 1)}
        self._landmarks = {0: frozenset()}
        for idx, element in enumerate(self._elements):
            if element.parent in self._paths and not is_boilerplate[idx]:
                segments = self._traits[idx].steps
                parent_tag = self._elements[element.parent].name
                self._paths[idx] = tuple(
                    map(xxh3_64_intdigest, segments, self._paths[element.parent])
                )
                self._landmarks[idx] = self._landmarks[element.parent] | {
                    parent_tag
                }.intersection(_LANDMARKS)
        self._clear_anchors()
        self._suspect_captioned()
        self._scores = self._score_containers()

    def ballot(self) -> PageVotes:
        """Return the page's votes for content paths, which are empty if the page has no prose."""
        best = self._best(self._scores)
        if self._scores[best] <= 0:
            return PageVotes([], [], {}, 0)
        all_paths = {path for idx in self._scores for path in self._paths[idx]}
        block_hashes = {
            path: self._digest(blocks) for path, blocks in self._inserts(best).items()
        }
        headline_hash = self._digest(
            [idx for idx in self._paths if self._elements[idx].name in _HEADLINES]
        )
        return PageVotes(
            list(self._paths[best]),
            list(all_paths.difference(self._paths[best])),
            block_hashes,
            headline_hash,
        )

    def main_text(self, winning_paths: set[int]) -> tuple[str, bool]:
        """Return the main text and whether it came from one of ``winning_paths``.

        Uses the top-scoring container on a winning path, falling back to the top-scoring container overall.
        Embedded blocks on a winning path are host-level boilerplate and are excluded.
        """
        for path_type in (_EXACT, _GENERAL):
            if matches := [
                idx
                for idx in self._scores
                if self._paths[idx][path_type] in winning_paths
            ]:
                return (
                    self._text(
                        self._parts(self._best(matches), path_type), winning_paths
                    ),
                    True,
                )
        best = self._best(self._scores)
        return (
            self._text(self._parts(best, _EXACT), winning_paths)
            if self._scores[best] > 0
            else ""
        ), False

    def _best(self, containers) -> int:
        return max(containers, key=self._scores.get)

    def _chars(self, element: Element) -> int:
        return (
            self._chars_before[element.text_stop]
            - self._chars_before[element.text_start]
        )

    def _inside(self, idx: int) -> Iterator[int]:
        """Return the indices of an element's non-boilerplate descendants."""
        return filter(
            self._paths.__contains__, range(idx + 1, self._elements[idx].stop)
        )

    def _digest(self, indices: list[int]) -> int:
        texts = (
            self._texts[self._elements[i].text_start : self._elements[i].text_stop]
            for i in indices
        )
        return xxh3_64_intdigest(" ".join(map("".join, texts)).encode(errors="replace"))

    def _find_furniture(self) -> list[bool]:
        """Flag boilerplate elements. Links within a sentence and headline wrappers are not treated as menus."""
        num_elements = len(self._elements)
        chars = list(map(self._chars, self._elements))
        is_boilerplate = [False] * num_elements
        link_counts = [0] * num_elements
        link_chars = [0] * num_elements
        for idx in range(num_elements - 1, 0, -1):
            element = self._elements[idx]
            if element.name == "a":
                link_counts[idx], link_chars[idx] = 1, chars[idx]
            elif (
                link_counts[idx]
                and element.name == "p"
                and self._has_prose_between_links(idx)
            ):
                link_counts[idx], link_chars[idx] = 0, 0
            is_menu = (
                link_counts[idx] >= _MENU_MIN_LINKS
                and link_chars[idx] >= _MENU_LINK_DENSITY * chars[idx]
            )
            is_menu = (
                is_menu and element.name in BLOCK_TAGS and not self._holds_headline[idx]
            )
            if self._traits[idx].is_furniture or is_menu:
                is_boilerplate[idx], chars[idx] = True, 0
            else:
                self._holds_headline[element.parent] |= self._holds_headline[idx]
                link_counts[element.parent] += link_counts[idx]
                link_chars[element.parent] += link_chars[idx]
            chars[element.parent] -= self._chars(element) - chars[idx]
            self._own_chars[element.parent] -= self._chars(element)
        return is_boilerplate

    def _has_prose_between_links(self, idx: int) -> bool:
        paragraph = self._elements[idx]
        text_positions = set(range(paragraph.text_start, paragraph.text_stop))
        for link in (
            element
            for element in self._elements[idx : paragraph.stop]
            if element.name == "a"
        ):
            text_positions.difference_update(range(link.text_start, link.text_stop))
        return any(_PROSE.search(self._decoded(pos)) for pos in text_positions)

    def _clear_anchors(self) -> None:
        """Remove the penalty from section ids that only repeat the heading, unless it is an off-topic caption."""
        for idx, (section, heading) in enumerate(pairwise(self._elements)):
            if (
                self._suspect_labels[idx]
                and section.name == "section"
                and heading.name in HEADING_TAGS
            ):
                anchor = section.attribute("id") or ""
                title = "".join(self._texts[heading.text_start : heading.text_stop])
                if _words(anchor) == _words(title) and not _OFF_TOPIC_CAPTION.fullmatch(
                    title.strip()
                ):
                    self._suspect_labels[idx] -= {anchor}

    def _suspect_captioned(self) -> None:
        """Penalize the innermost container that starts with an off-topic caption.

        Inside an article, a plain "Comments" caption is treated as a regular section heading.
        """
        matches = (
            (pos, _OFF_TOPIC_CAPTION.fullmatch(text.strip()))
            for pos, text in enumerate(self._texts)
        )
        captions = {pos: match for pos, match in matches if match}
        for idx in reversed(self._paths) if captions else ():
            element = self._elements[idx]
            if idx and element.name in _CONTAINERS and self._chars(element):
                match = captions.pop(
                    bisect_right(
                        self._chars_before, self._chars_before[element.text_start]
                    )
                    - 1,
                    None,
                )
                if match and not (match["bare"] and "article" in self._landmarks[idx]):
                    self._suspect_labels[idx] |= {"comments"}

    def _own_weight(self, idx: int) -> float:
        labels = self._suspect_labels[idx]
        return (
            1
            if self._holds_headline[idx] and self._elements[idx].name != "header"
            else _compute_label_weight(labels)
        )

    def _headed(self) -> set[int]:
        """Return the elements that have a headline as a child, either directly or inside headline-only wrappers."""
        headline_parents = set()
        for element in (
            element for element in self._elements if element.name in _HEADLINES
        ):
            ancestor = element.parent
            while (
                ancestor
                and ancestor not in headline_parents
                and self._chars(self._elements[ancestor]) == self._chars(element)
            ):
                headline_parents.add(ancestor)
                ancestor = self._elements[ancestor].parent
            headline_parents.add(ancestor)
        return headline_parents

    def _score_containers(self) -> dict[int, float]:
        weights = {-1: 1}
        child_scores = Counter()
        scores = {}
        for idx in self._paths:
            weights[idx] = min(
                weights[self._elements[idx].parent], self._own_weight(idx)
            )
        headline_parents = self._headed()
        path_counts = Counter(paths[_GENERAL] for paths in self._paths.values())
        for idx in reversed(self._paths):
            element = self._elements[idx]
            score = (
                0
                if element.name == "a"
                else self._own_chars[idx] * weights[idx] + child_scores[idx]
            )
            if element.name in _CONTAINERS:
                scores[idx] = (
                    score * _ARTICLE_BONUS if element.name == "article" else score
                )
                is_text_part = (
                    element.parent in headline_parents
                    and path_counts[self._paths[idx][_GENERAL]] > 1
                )
                if not is_text_part and "article" not in self._landmarks[idx]:
                    parent = self._elements[element.parent]
                    is_only_child = parent.name in _CONTAINERS and self._chars(
                        parent
                    ) == self._chars(element)
                    score *= (
                        _SINGLE_CHILD_SCORE_DECAY if is_only_child else _SCORE_DECAY
                    )
            child_scores[element.parent] += score
        return dict(reversed(scores.items()))

    def _parts(self, best: int, path_type: int) -> list[int]:
        """Return the headline and all containers that share the best container's path.

        If they have no class or id, keep only the best container and those that contain paragraphs.
        """
        features = self._traits[best]
        path = self._paths[best][path_type]
        parts = [
            i
            for i in self._scores
            if self._paths[i][path_type] == path
            and self._traits[i].steps == features.steps
        ]
        if not features.is_named and len(parts) > 1:
            paragraph_parents = {
                element.parent for element in self._elements if element.name == "p"
            }
            parts = [idx for idx in parts if idx == best or idx in paragraph_parents]
        return [*self._headline_before(parts[0]), *parts]

    def _headline_before(self, container: int) -> list[int]:
        """Find the nearest ``h1`` in the preceding siblings of the container or its wrappers.

        Returns an empty list if the container has its own ``h1`` or the one found may be the site title.
        """
        if any(self._elements[idx].name == "h1" for idx in self._inside(container)):
            return []
        ancestor = self._elements[container].parent
        while ancestor > 0 and self._chars(self._elements[ancestor]) == self._chars(
            self._elements[container]
        ):
            ancestor = self._elements[ancestor].parent
        preceding = (
            idx for idx in range(container - 1, ancestor, -1) if idx in self._paths
        )
        headline = next(
            (idx for idx in preceding if self._elements[idx].name == "h1"), None
        )
        return (
            []
            if headline is None or self._may_name_the_site(headline, ancestor)
            else [headline]
        )

    def _may_name_the_site(self, headline: int, ancestor: int) -> bool:
        wrapper = self._elements[headline].parent
        while wrapper > ancestor:
            if (
                not ancestor
                or self._suspect_labels[wrapper]
                and not self._landmarks[wrapper]
            ):
                return True
            wrapper = self._elements[wrapper].parent
        return False

    def _inserts(self, container: int) -> dict[int, list[int]]:
        """Group nested containers that have a class or id by path, keeping groups with less than half of the text."""
        blocks_by_path = {}
        for idx in self._inside(container):
            if idx in self._scores and self._traits[idx].is_named:
                blocks_by_path.setdefault(
                    xxh3_64_intdigest(b"insert", self._paths[idx][_GENERAL]), []
                ).append(idx)
        char_limit = self._chars(self._elements[container]) / 2
        return {
            path: blocks
            for path, blocks in blocks_by_path.items()
            if sum(self._chars(self._elements[i]) for i in blocks) < char_limit
        }

    def _left_out(self, container: int, winning_paths: set[int]) -> set[int]:
        """Return descendants to exclude: host-level boilerplate and penalized blocks sharing no label with the body."""
        inherited_labels = {container: frozenset()}
        weighted_chars = Counter({frozenset(): self._own_chars[container]})
        for idx in self._inside(container):
            element = self._elements[idx]
            if (
                element.parent in inherited_labels
                and element.name != "a"
                and element.name not in HEADING_TAGS
            ):
                labels = inherited_labels[idx] = (
                    inherited_labels[element.parent] | self._suspect_labels[idx]
                )
                weighted_chars[labels] += self._own_chars[idx] * _compute_label_weight(
                    labels
                )
        body_labels = max(weighted_chars, key=weighted_chars.get)
        penalized = filter(self._suspect_labels.__getitem__, self._inside(container))
        excluded = {
            idx
            for idx in penalized
            if body_labels.isdisjoint(self._suspect_labels[idx])
        }
        return excluded.union(
            *(
                blocks
                for path, blocks in self._inserts(container).items()
                if path in winning_paths
            )
        )

    def _text(self, containers: list[int], winning_paths: set[int]) -> str:
        fragments = []
        for container in containers:
            descendants = self._elements[container + 1 : self._elements[container].stop]
            blocks = [
                element
                for element in descendants
                if element.name in BLOCK_TAGS or element.name == "br"
            ]
            breaks = {
                pos
                for element in blocks
                for pos in (element.text_start, element.text_stop)
            }
            excluded = self._left_out(container, winning_paths)
            headers = self._own_headers(container, excluded)
            included = {
                pos
                for idx in (container, *headers)
                for pos in self._shown(idx, excluded)
            }
            fragments += (
                " " * (pos in breaks) + self._decoded(pos) + " " * (pos + 1 in breaks)
                for pos in sorted(included)
            )
            fragments.append(" ")
        return " ".join("".join(fragments).split())

    def _shown(self, root_idx: int, excluded: set[int]) -> Iterator[int]:
        """Yield the positions of an element's text nodes, skipping boilerplate and excluded subtrees."""
        root = self._elements[root_idx]
        idx, start = root_idx + 1, root.text_start
        while idx < root.stop:
            if idx in excluded or idx not in self._paths:
                yield from range(start, self._elements[idx].text_start)
                idx, start = self._elements[idx].stop, self._elements[idx].text_stop
            else:
                idx += 1
        yield from range(start, root.text_stop)

    def _decoded(self, pos: int) -> str:
        return unescape(_LONG_ENTITY.sub(r"&#\1", self._texts[pos]))

    def _own_headers(self, container: int, excluded: set[int]) -> Iterator[int]:
        """Yield the headings and paragraphs in the article's headers, omitting metadata such as bylines and dates.

        A header belongs to the article if it is inside a landmark or alongside the paragraphs of a named container.
        """
        child_tags = (
            self._elements[i].name
            for i in self._inside(container)
            if self._elements[i].parent == container
        )
        is_body = (
            bool(excluded) and self._traits[container].is_named and "p" in child_tags
        )
        in_header = {container: False}
        for idx in self._inside(container) if excluded else ():
            element = self._elements[idx]
            is_header = (
                idx in excluded
                and (is_body or bool(self._landmarks[idx]))
                and (
                    self._holds_headline[idx]
                    or _words(*self._suspect_labels[idx]) & _PENALIZED_WORDS
                    == {"header"}
                )
            )
            if element.parent in in_header and (is_header or idx not in excluded):
                if in_header[element.parent] and (
                    element.name in HEADING_TAGS or element.name == "p"
                ):
                    yield idx
                else:
                    in_header[idx] = in_header[element.parent] or is_header
