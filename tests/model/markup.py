"""Parse pages into a DOM tree using the standard library's HTML tokenizer."""

from html.parser import HTMLParser

from tests.model.values import resolve, tidy

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
PARAGRAPH_CLOSING_TAGS = {
    "article",
    "aside",
    "div",
    "footer",
    "h1",
    "h2",
    "h3",
    "header",
    "hr",
    "li",
    "p",
    "section",
    "ul",
}
BLOCK_TAGS = PARAGRAPH_CLOSING_TAGS | {"ol"}
FORMATTING_TAGS = {"a", "b", "em", "i", "small", "strong"}


class Node:
    def __init__(self, name, attributes, parent):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.children = []
        self.has_ended = False

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    @property
    def elements(self):
        return [child for child in self.children if isinstance(child, Node)]

    def inside(self):
        stack = self.elements[::-1]
        while stack:
            yield (node := stack.pop())
            stack += node.elements[::-1]

    def matches(self, selector):
        name, _, css_class = selector.partition(".")
        return self.name == name and (
            not css_class or css_class in self.attributes.get("class", "").split()
        )

    def select(self, selector):
        """Return CSS selector matches in document order. Supports tag, class, descendant and ``>`` selectors."""
        matched = [self]
        for step in selector.replace("> ", ">").split():
            candidates = {
                node
                for ancestor in matched
                for node in (ancestor.elements if step[0] == ">" else ancestor.inside())
            }
            matched = [
                node
                for node in self.inside()
                if node in candidates and node.matches(step.lstrip(">"))
            ]
        return matched

    def first_text(self, selector):
        return next((node.text for node in self.select(selector)), None)

    def first_attribute(self, selector, name):
        return next((node.attributes.get(name) for node in self.select(selector)), None)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def open_element(self, name, not_past=()):
        node = self.current
        while node.parent and node.name != name and node.name not in not_past:
            node = node.parent
        return node if node.name == name else None

    def close_element(self, name, not_past=()):
        if node := self.open_element(name, not_past):
            self.current = node.parent
            while self.current.has_ended:
                self.current = self.current.parent
        return node

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "a", "h3"):
            self.close_element(
                tag, not_past=BLOCK_TAGS - {"div", "p"} if tag == "li" else BLOCK_TAGS
            )
        if tag in PARAGRAPH_CLOSING_TAGS:
            self.close_element("p")
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        """Close an element. Inline end tags never close a block; formatting elements close when that block ends."""
        not_past = (
            ("ul", "ol")
            if tag == "li"
            else BLOCK_TAGS if tag in FORMATTING_TAGS | {"span"} else ()
        )
        if tag in ("body", "html") or self.close_element(tag, not_past):
            return
        if tag == "p":
            self.current.children.append(Node("p", {}, self.current))
        elif tag in FORMATTING_TAGS and (node := self.open_element(tag)):
            node.has_ended = True

    def handle_data(self, data):
        if self.current.name not in ("script", "style"):
            self.current.children.append(data)


def parse(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def resolve_href(url, href):
    return resolve(url, href) if href else None


def parse_books(root, url):
    return [
        {
            "title": product.first_attribute("h3 > a", "title"),
            "source_url": resolve_href(url, product.first_attribute("h3 > a", "href")),
            "price_raw": product.first_text("p.price_color"),
            "rating_raw": tidy(product.first_attribute("p.star-rating", "class")),
            "availability_raw": product.first_text("p.availability"),
        }
        for product in root.select("article.product_pod")
    ]


def extract_hrefs(root):
    return [
        link.attributes["href"]
        for link in root.select("a")
        if "href" in link.attributes
    ]


def parse_quotes(root, url):
    return [
        {
            "quote_raw": block.first_text("span.text"),
            "author_raw": block.first_text("small.author"),
            "tags_raw": [tag.text for tag in block.select("div.tags a.tag")],
            "author_url": next(
                (
                    resolve(url, href)
                    for href in extract_hrefs(block)
                    if href.startswith("/author/")
                ),
                None,
            ),
            "source_url": url,
        }
        for block in root.select("div.quote")
    ]


def parse_page(html, url):
    root = parse(html)
    headings = [
        node
        for node in root.inside()
        if node.attributes.get("id") == "product_description"
    ]
    next_siblings = {
        sibling
        for node in headings
        for sibling in node.parent.elements[node.parent.elements.index(node) + 1 :][:1]
    }
    sidebar_links = [
        link
        for link in root.select("div.side_categories ul li ul li a")
        if link.attributes.get("href")
    ]
    return {
        "books": parse_books(root, url),
        "quotes": parse_quotes(root, url),
        "next_url": resolve_href(url, root.first_attribute("li.next > a", "href")),
        "category_links": [
            {
                "category": tidy(link.text) or "",
                "category_url": resolve(url, link.attributes["href"]),
            }
            for link in sidebar_links
        ],
        "has_heading": bool(headings),
        "description_raw": next(
            (node.text for node in root.select("p") if node in next_siblings), None
        ),
        "targets": [
            resolve(url, href.strip()).split("#")[0] for href in extract_hrefs(root)
        ],
    }
