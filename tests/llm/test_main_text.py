"""Tests for main-text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import random
import re
from collections import defaultdict

import pytest

from shelfsift.llm.containers import ScoredPage
from shelfsift.llm.main_text import extract_main_text
from shelfsift.llm.queries import extract_page_texts

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Contact</a></ul>"
STORY = "A story that is long enough to win."


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            f"<header><h1>Site</h1></header>{MENU}<main><p>{STORY}</main><footer>Legal</footer>",
            STORY,
        ),
        (
            "<article><h1>T</h1><p>a<b>b</b>\n c<br>d<p>&lt;p&gt; &amp;amp;&nbsp;&#233;</article>",
            "T ab c d <p> &amp; é",
        ),
        (
            "<article>a<script>'</p>'</script><!-- c --><div class='ad-slot'>Buy</div>b<form>Mail</form></article>",
            "a b",
        ),
        (
            "<article><header><h1>T</h1>By us</header><p>a<section id=comments><article>First!",
            "T a",
        ),
        (
            "<article><p>See <a href=x>this</a>.<p hidden>no<table><tr><td>1<td>2</table></article>",
            "See this. 1 2",
        ),
        (
            f"<div class='page has-sidebar'><h1>T</h1><div class=entry><p>{STORY}</div><div class=sideBar>x</div>",
            f"T {STORY}",
        ),
        (
            f"<form><div id=cookieNotice>We use cookies</div><div><h1>T</h1><p>{STORY}</div></form>",
            f"T {STORY}",
        ),
        (
            f"<div class=content-sidebar><article>{STORY}<p>{'<a href=/>Share</a> | ' * 3}</article></div>",
            STORY,
        ),
        (
            f"<div><h2>T</h2><section>{STORY}</section><section>End.</section></div>",
            f"T {STORY} End.",
        ),
        (
            f"<div><div class=a><h1>T</h1></div><div class=b>{STORY}</div></div>",
            f"T {STORY}",
        ),
        (
            f"<main><p>{STORY}<div class=x><h3>2 Comments</h3><p>First!</div></main>",
            STORY,
        ),
        (f"<nav>{STORY}</nav><article></article><aside>{STORY}</aside>", ""),
        (
            f"<div class=a>{STORY}</div><div class=b>{STORY.upper()}</div>".replace(
                "div", "article"
            ),
            STORY,
        ),
        (f"<div class=sidebar>{STORY}</div>", STORY),
        (f"{'<div>' * 5000}{STORY}</span>", STORY),
        (f"plain &#{'9' * 5000}; &#0000000000065; <unfinished", "plain � A"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert ScoredPage(markup).main_text(set()) == (expected, False)


def test_host_consensus_overrides_longer_unlabeled_sidebar(table):
    def make_page(page_id, article):
        return f"<div class=post-{page_id}><div class=k>{article}</div><div class=z>{STORY}</div></div>"

    rows = [
        (
            n,
            f"https://{'News' if n % 2 else 'news'}.test/{n}",
            make_page(n, f"{STORY} {STORY} {n}"),
        )
        for n in range(4)
    ]
    rows += [
        (4, "https://news.test/4", make_page(4, "Brief.")),
        (5, "https://other.test/", make_page(5, "Brief.")),
    ]
    rows += [(6, "https://news.test/6", f"<main>{STORY}</main>")]
    actual = {
        row.page_id: (row.text, row.by_consensus)
        for row in extract_main_text(table(PAGES_SCHEMA, rows)).collect()
    }
    assert [actual[n] for n in (0, 4, 5, 6)] == [
        (f"{STORY} {STORY} 0", True),
        ("Brief.", True),
        *[(STORY, False)] * 2,
    ]


def test_consensus_path_from_one_layout_does_not_affect_another(table):
    layouts = [f"<div>{STORY}</div>"] * 3 + [
        f"<div>Teaser</div><main>{STORY}</main>"
    ] * 2
    result_df = extract_main_text(
        table(
            PAGES_SCHEMA,
            [(n, "https://news.test/", page) for n, page in enumerate(layouts)],
        )
    )
    assert result_df.select("text", "by_consensus").collect() == [(STORY, True)] * 5


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_finds_consensus_per_layout_on_host_with_many_layouts(request, table, session):
    articles = [f"{STORY} {STORY}"] * 3 + ["Brief."]
    pages = [
        (
            f"<div class={'t' * theme}><div class=k>{article}</div><div class=z>{STORY}</div></div>",
            article,
        )
        for theme in range(1, 101)
        for article in articles
    ]
    rows = [(n, f"https://blogs.test/{n}", page) for n, (page, _) in enumerate(pages)]
    result_df = extract_main_text(
        table(PAGES_SCHEMA, rows, request.getfixturevalue(session))
    ).orderBy("page_id")
    assert result_df.select("text", "by_consensus").collect() == [
        (article, True) for _, article in pages
    ]


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_handles_edge_case_rows(request, table, session):
    rows = [
        (1, None, "<p>📚"),
        (2, "nonsense", None),
        (None, "http://a.test", ""),
        *[(3, "http://a.test", "<p>a")] * 30,
    ]
    rows.append((4, "http://a.test", "<p>word" * 50_000))
    result_df = extract_main_text(
        table(PAGES_SCHEMA, rows, request.getfixturevalue(session))
    ).select("page_id", "n_chars")
    assert result_df.orderBy("page_id").collect() == [
        (None, 0),
        (1, 1),
        (2, 0),
        *[(3, 1)] * 30,
        (4, 249_999),
    ]


LAYOUTS = [
    "<article class='post comments-open'><h1>{title}</h1>{body}{end}<section id=comments>{talk}</section></article>",
    "<article class='post comments-open'><h2>{title}</h2>{body}{end}</article><div class=comments>{talk}</div>",
    "<div class='site sticky-header'><main><article><h1>{title}</h1>{body}{end}</article></main></div>",
    "<main><div class='widget Blog'><article><h3>{title}</h3>{body}{end}</article></div></main>",
    "<article><h1>{title}</h1><div class=elementor-widget-container>{body}{end}</div></article>",
    "<div class=page><h1>{title}</h1><div class=elementor-widget-container>{body}{end}</div></div>",
    "<div class=wrap>"
    + "".join(
        f"<div class='elementor-widget elementor-{widget_id}'><div class=elementor-widget-container>{content}</div></div>"
        for widget_id, content in {
            "3fa{n}": "<h1>{title}</h1>",
            "b07{n}": "{body}",
            "c1d{n}": "{end}",
        }.items()
    )
    + "</div>",
    "<div class=post-{n}><h1>{title}</h1><div class=text>{body}</div><div class=text>{end}</div></div>",
    "<div class=post-{n}><div class=text><b>{title}</b> {body}</div><div class=text>{end}</div></div>",
    "<article><header><h2>{title}</h2>{body}</header>{end}</article><div id=replies>{talk}</div>",
    "<div class=story><header><h1>{title}</h1>Today</header>{body}{end}</div><div><h3>9 Replies</h3>{talk}</div>",
    "<article><div class=hero-banner><h1>{title}</h1></div>{body}{end}</article>",
    "<div><div class=header><h1>Site</h1>Motto</div><div class=post><h2>{title}</h2>{body}{end}</div></div>",
    "<form><div class=content-sidebar-wrap><div class=entry><h1>{title}</h1>{body}{end}</div></div></form>",
    "<article><h1>{title}</h1>{body}<div class=box>Support us today.</div>{end}</article>",
]
ARTICLE_BLOCKS = [
    "<p>{}</p>",
    "<p>See <a href=a>{0}</a>, <a href=b>{0}</a> and <a href=c>{0}</a>.</p>",
    "<pre><code>x = 1 <span class=hljs-comment># {}</span></code></pre>",
    "<section><h2>Responses</h2><p>{}</p></section>",
    "<section id=social-responses><h3>Social responses</h3><p>{}</p></section>",
    "<h2 id=related-work>Related work</h2><ul><li>{}</li></ul>",
    "<blockquote><p>{} &amp; <em class=ad-lib>more</em></p></blockquote>",
]
BOILERPLATE_BLOCKS = [
    "<div class=ad-slot>{}</div>",
    "<aside>{}</aside>",
    "<p class=share>{}</p>",
    "<form>{}</form>",
    MENU,
]


@pytest.fixture(scope="module")
def generated():
    """Return six (page_id, url, html) rows per layout and host, and the expected article text for each."""
    rng, rows, articles = random.Random(10), [], []

    def generate_sentence():
        return (
            " ".join(f"w{rng.randrange(999)}" for _ in range(rng.randrange(8, 30)))
            + "."
        )

    for host, layout in enumerate(LAYOUTS * 3):
        for n in range(6):
            title = generate_sentence()[:20]
            end = f"<p>The end {n}.</p>"
            blocks = [
                block.format(generate_sentence())
                for block in (ARTICLE_BLOCKS[0], *rng.sample(ARTICLE_BLOCKS, 3))
            ]
            blocks = [
                block
                for block in blocks
                if block.startswith("<p>") or "{body}</header>" not in layout
            ]
            body = (
                blocks[0]
                + rng.choice(BOILERPLATE_BLOCKS).format(generate_sentence())
                + "".join(blocks[1:])
            )
            comments = "".join(
                f"<article><p>{generate_sentence()}</p></article>"
                for _ in range(rng.randrange(40))
            )
            page = layout.format(title=title, body=body, end=end, talk=comments, n=n)
            full_page = f"<header><h1>Site</h1>{MENU}</header>{page}<div class=sidebar>{generate_sentence()}</div><footer>Legal"
            rows.append((len(rows), f"https://host{host}.test/{n}", full_page))
            block_markup = re.sub(
                "</?(?:a|em|span|code)\\b[^>]*>", "", f"{title} {''.join(blocks)}{end}"
            )
            articles.append(
                " ".join(html.unescape(re.sub("<[^>]*>", " ", block_markup)).split())
            )
    return rows, articles


def extract_with_reference_vote(rows):
    ballots_by_host = defaultdict(list)
    for _, url, page in rows:
        ballots_by_host[url.split("/")[2]].append(ScoredPage(page).ballot())

    def find_consensus_paths(ballots):
        for path in {path for ballot in ballots for path in ballot.chosen}:
            votes = sum(path in ballot.chosen for ballot in ballots)
            if votes >= 2 and votes > sum(
                path in ballot.passed_over for ballot in ballots
            ):
                yield path
        for path in {path for ballot in ballots for path in ballot.inserts}:
            path_ballots = [ballot for ballot in ballots if path in ballot.inserts]
            texts = {ballot.inserts[path] for ballot in path_ballots}
            headlines = {ballot.headline for ballot in path_ballots}
            if len(path_ballots) >= 3 and len(texts) == 1 < len(headlines):
                yield path

    return [
        ScoredPage(page).main_text(
            set(find_consensus_paths(ballots_by_host[url.split("/")[2]]))
        )
        for _, url, page in rows
    ]


def test_extracts_full_article_despite_misleading_classes_and_ids(generated):
    rows, articles = generated
    for (text, _), article, (*_, page) in zip(
        extract_with_reference_vote(rows), articles, rows, strict=True
    ):
        assert text == article, page


def test_consensus_matches_reference_vote(table, generated):
    result_df = extract_main_text(
        table(PAGES_SCHEMA, generated[0]), paths_per_host=2
    ).orderBy("page_id")
    assert result_df.select(
        "text", "by_consensus"
    ).collect() == extract_with_reference_vote(generated[0])


def test_extracts_articles_from_sample_pages(spark, sample_dir, sample_rows):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL).group(1)
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article(row["html"]) for row in sample_rows("pages")
    }
    assert (
        dict(extract_page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )


def test_handles_empty_table(table):
    assert extract_main_text(table(PAGES_SCHEMA, [])).isEmpty()
