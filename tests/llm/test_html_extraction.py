"""Tests for main text extraction, using synthetic sites with known article text."""

import math
import random
import re
from collections import Counter, defaultdict
from html import escape, unescape

import pytest

from tests.landing import values
from tests.llm.corpus import make_df, prose, with_conflicting_columns
from voltyard.llm import style_tree
from voltyard.llm.markup import Page
from voltyard.llm.page_tree import build_page_tree
from voltyard.llm.queries import main_texts, read_table
from voltyard.llm.style_tree import (
    extract_main_text,
    parse_pages,
    build_site_style_tree,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# Page templates by host. {title} and {body} form the article; {other} is non-article text that varies per page.
TEMPLATES = {
    "semantic.test": """<header><h1>The Site</h1></header><nav><a href=/>Home</a></nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{other}</div><footer>{other}</footer></article>
        <section id=comments><article><p>{other} {other} {other}</article></section></main><aside>{other}</aside>""",
    "classes.test": """<div id=topNav>{other}</div><div class=cookie_notice>We use cookies</div>
        <div class="page has-sidebar"><div class=post-{number}><h1>{title}</h1>{body}</div>
        <div class=sidebar><p>Short and new: {number}</div></div>
        <form><label>Name</label><button>Send</button></form>""",
    "nameless.test": """<div class=a><p>Welcome to the one site that tells you all there is to know, every day.</div>
        <div class=b><h1>{title}</h1><div class=c>Printed on day {number}. All rights are reserved.</div>{body}</div>
        <div class=d><ul><li><a href=x>{other}</a><li><a href=y>{other}</a></ul></div><div class=e>{other}</div>""",
    "tables.test": """<table class=layout><tr><td class=left><a href=/>Start</a><br><a href=/a>About</a>
        <td class=middle><h1>{title}</h1>{body}<td class=right>Always the same words on the right</table>""",
    "split.test": """<div class=top><h1>{title}</h1></div><div class=text>{body}</div>
        <div class=end>Printed on day {number}</div><div hidden>{other}</div>""",
    "bare.test": """<div>{other}</div><div><h1>{title}</h1>{body}<p><a href=/next>Next: {other}</a></div>
        <div><div><p>{other}<p>{other}</div><div><p>{other} {other}</div></div><div>Made by us</div>""",
    "cells.test": """<table><tr><td>{other}<tr><td><a href=/>Start</a> | <a href=/a>About</a>
        <td><h1>{title}</h1>{body}<td>{other}</table>""",
}


def blocks(html):
    return [block.text for block in Page(html).blocks]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P>a <B>b</B>c\n\t d<br/>e<p>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xe9;&eacute;&nbsp;&bogus; &",
            ["<p> &amp; ééé &bogus; &"],
        ),
        (
            'a<script>x="</p><p>"</SCRIPT >b<style>p{}</style><title>t</title><!-- <p>c -->',
            ["ab"],
        ),
        ("<p title=\"a>b\" x='<'>1 < 2 <3 > 0</p>", ["1 < 2 <3 > 0"]),
        (
            "a<svg><path/><text>b</text></svg>c<span class=ad>d<span>e</span>f</span>g",
            ["acg"],
        ),
        (
            "<pre>a <span class=comment># b</span><button>Copy</button></pre><code><b class=ad>c</b>",
            ["a # b", "c"],
        ),
        ("</div></p>a<div", ["a"]),
        ("a<!-- never closed", ["a"]),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, ["deep"]),
        ("<a " * 50_000, []),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_blocks_from_malformed_and_edge_case_html(html, expected):
    assert blocks(html) == expected


@pytest.mark.parametrize(
    "max_broadcast_rows", [1_000, 0], ids=["broadcast", "too many layouts to broadcast"]
)
def test_removes_boilerplate_and_preserves_full_articles(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(style_tree, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng, rows, expected = random.Random(17), [], []
    for host, template in TEMPLATES.items():
        for page_num in range(8):
            lines = [
                prose(rng, 5),
                prose(rng, 60),
                "A line that all articles share & <keep>",
                prose(rng, 50),
                "Ok.",
            ]
            body = (
                "".join(f"<p>{escape(line)}" for line in lines[1:-1])
                + f"<ul><li>{lines[-1]}</ul>"
            )
            html = template.format(
                title=lines[0], body=body, other=prose(rng, 30), number=page_num
            )
            rows.append((len(rows), f"https://{host}/{page_num}", html))
            expected.append("\n".join(lines))
    actual = extract_main_text(
        with_conflicting_columns(
            make_df(spark, PAGE_SCHEMA, rows), "text", "site", "layout", "nodes"
        )
    )
    assert values(actual, "text", "n_chars", by=["page_id"]) == [
        (text, len(text)) for text in expected
    ]


def test_block_is_boilerplate_only_when_repeated_within_its_site(spark):
    def render_page(story):
        return f"<article><p>{story}</p><div class=x>Read on</div></article>"

    stories = ["First story", "Second", "Third one"]
    rows = [
        (i, "http://many.test", render_page(story)) for i, story in enumerate(stories)
    ]
    rows += [
        (3, "http://once.test", render_page("Alone")),
        (4, None, render_page("No address")),
        (5, None, render_page("None either")),
    ]
    rows += [(6, "http://copies.test", render_page("The same on every page"))] * 3
    assert values(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "text", by=["page_id"]
    ) == [
        *stories,
        *(
            f"{story}\nRead on"
            for story in ["Alone", "No address", "None either"]
            + ["The same on every page"] * 3
        ),
    ]


def test_preserves_multi_container_article_and_trims_surrounding_boilerplate(spark):
    rng, rows, expected = random.Random(23), [], []
    templates = [
        "<div class=post><h1>{}</h1><div class=lead>{}</div><div class=text><p>{}<p>{}</div></div><div class=z>Hi",
        "<div class=post><p class=first>{}<p class=lead>{}<p class=long>{}<p class=last>{}</div><div class=z>Hi</div>",
        "<div><a href=/>Home</a></div><div><div>{}</div><div>{}</div><div>{}</div><div>{}</div></div>",
        "<p>Welcome, stranger<h1>{}</h1><p>{}<p>{}<p>{}<p>Please tell your friends about us.<p>Goodbye",
    ]
    for site, template in enumerate(templates):
        for _ in range(12):
            lines = [prose(rng, num_words) for num_words in (5, 20, 300, 10)]
            rows.append(
                (len(rows), f"https://site{site}.test", template.format(*lines))
            )
            expected.append("\n".join(lines))
    assert (
        values(
            extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "text", by=["page_id"]
        )
        == expected
    )


# Expected article text by page template. {0} is a title, {1}-{3} are paragraphs, {4}-{6} long comments, {n} a number.
FULL_ARTICLE_TEXT = "{0}\n{1}\n{2}\n{3}"
ARTICLES = {
    "<article><h1>{0}</h1><h2>Ingredients</h2><p>{1}<div class=q><h2>Method</h2></div><p>{2}</article>": (
        "{0}\nIngredients\n{1}\nMethod\n{2}"
    ),
    "<div class=z><h2>Summary</h2><p>{1}<p>Stir well.<p class=k>Then wait.<p>{2}</div>": (
        "Summary\n{1}\nStir well.\nThen wait.\n{2}"
    ),
    "<h1>{0}</h1><p>{1}<p>The closing price was {n} euros.": "{0}\n{1}\nThe closing price was {n} euros.",
    '<article class="post tag-cookies"><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>': FULL_ARTICLE_TEXT,
    '<h1>{0}</h1><div class="entry-content has-share-buttons"><p>{1}<p>{2}<p>{3}</div><div class=ad>{4}': FULL_ARTICLE_TEXT,
    "<article><h1>{0}</h1><div class=social-wrap><p>{1}<p>{2}<p>{3}<div class=social>Like us</div></div>": FULL_ARTICLE_TEXT,
    "<article><h1>{0}</h1><p>{1}<p>{2}<section id=related-work><p>{3}</section><section id=share>Pass it on": FULL_ARTICLE_TEXT,
    '<article><h1>{0}</h1><p>{1}<pre><code><span class="token comment">{2}</span></code></pre><p>{3}': FULL_ARTICLE_TEXT,
    "<h1>{0}</h1><p>{1}<ul><li><a href=a>One</a><li><a href=b>Two</a></ul><p>{2}<ul><li><a href=c>Home</a>": (
        "{0}\n{1}\nOne\nTwo\n{2}"
    ),
    "<div class=b><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><div class=kommentare><p>{4}<p>{5}<p>{6}</div>": FULL_ARTICLE_TEXT,
    "<div class=b><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><div class=k>{4}</div><div class=k>{5}</div>": FULL_ARTICLE_TEXT,
    "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<div class=commentaire>{4}</div><div class=commentaire>{5}": FULL_ARTICLE_TEXT,
    "<article><header><h1>{0}</h1><p>{4}<p>{5}</header><div class=k>{1}</div><div class=k>{2}</div>": (
        "{0}\n{4}\n{5}\n{1}\n{2}"
    ),
    "<div class=b><h1>{0}</h1><p>{1}</div><div class=comments><p>{4}{4}{4}<p>{5}{5}{5}<p>{6}{6}{6}": "{0}\n{1}",
    "<div class=sidebar><article><p>{4}<p>{5}</article></div><div class=b><h1>{0}</h1><p>{1}<p>{2}<p>{3}": FULL_ARTICLE_TEXT,
}


@pytest.mark.parametrize("pages_per_host", [2, 9, 10, 60])
def test_class_name_and_repetition_heuristics_preserve_articles_at_any_page_count(
    spark, pages_per_host
):
    rng, rows, expected = random.Random(24), [], []
    for site, (html, article) in enumerate(ARTICLES.items()):
        for page_num in range(100, 100 + pages_per_host):
            texts = [
                prose(rng, num_words) for num_words in (4, 30, 30, 30, 120, 120, 120)
            ]
            rows.append(
                (len(rows), f"https://site{site}.test", html.format(*texts, n=page_num))
            )
            expected.append(article.format(*texts, n=page_num))
    assert (
        values(
            extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "text", by=["page_id"]
        )
        == expected
    )


def test_duplicate_pages_count_once_even_with_different_ads(spark):
    rng = random.Random(25)
    articles = [
        [prose(rng, num_words) for num_words in (3, size, size)]
        for size in (10, 300, 300, 300, 300, 300)
    ]
    articles += [articles[0]] * 60
    html = "<div class=ad>{}</div><div class=b><h1>{}</h1><p>{}<p>{}</div>"
    rows = [
        (i, "https://one.test", html.format(prose(rng, 5), *lines))
        for i, lines in enumerate(articles)
    ]
    actual = values(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "text", by=["page_id"]
    )
    assert actual == list(map("\n".join, articles))


def test_style_tree_importance_scores_match_python_reference(spark):
    rng = random.Random(26)
    shared_texts = [prose(rng, 6) for _ in range(4)]
    html_pages = []
    for _ in range(25):
        body = (
            "".join(f"<p>{prose(rng, 9)}" for _ in range(rng.randint(1, 4)))
            + f"<p>{rng.choice(shared_texts)}"
        )
        html_pages.append(
            TEMPLATES["bare.test"].format(
                title=prose(rng, 3), body=body, other=rng.choice(shared_texts)
            )
        )
    style_counts = defaultdict(Counter)
    text_counts = defaultdict(Counter)
    char_counts = defaultdict(Counter)
    for nodes, page_blocks, _ in (build_page_tree(Page(html)) for html in html_pages):
        for node in nodes:
            style_counts[node["path"]][node["style"]] += 1
            char_counts[node["path"]].update(
                chars=node["chars"], links=node["link_chars"]
            )
        for path, text in {(block[0], block[-1]) for block in page_blocks}:
            text_counts[path][text] += 1

    rows = [
        (i, "https://one.test", html)
        for i, html in enumerate(html_pages + html_pages[:5])
    ]
    tree = build_site_style_tree(
        parse_pages(make_df(spark, PAGE_SCHEMA, rows))
    ).collect()
    assert {node.path for node in tree} == set(style_counts)
    for node in tree:
        num_pages, num_chars = style_counts[node.path].total(), max(
            char_counts[node.path]["chars"], 1
        )
        style_entropy = -sum(
            n / num_pages * math.log(n / num_pages, num_pages)
            for n in style_counts[node.path].values()
        )
        text_entropy = sum(
            len(text) * n / num_chars * math.log(n, num_pages)
            for text, n in text_counts[node.path].items()
        )
        non_link_ratio = (
            char_counts[node.path]["chars"] - char_counts[node.path]["links"]
        ) / num_chars
        assert node.presentation == pytest.approx(
            style_entropy * (1 - 0.9 ** len(style_counts[node.path])), abs=1e-8
        )
        assert node.content == pytest.approx(
            (1 - text_entropy * (num_pages - 1) / (num_pages - 0.5)) * non_link_ratio,
            abs=1e-8,
        )


def test_handles_edge_case_pages(spark):
    long_text = prose(random.Random(18), 200_000)
    expected = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "plain 😀": "plain 😀",
        f"<p>{long_text}": long_text,
    }
    expected["<div><a href=/>Home</div><a name=top><p>Never closed"] = "Never closed"
    expected[
        "<p>For more, see<p><a href=x>this</a><p>and judge.<p><a href=y>Up</a>"
    ] = "For more, see\nthis\nand judge."
    expected[
        "<article class=a>The first of a tie</article><article class=b>The other of a tie"
    ] = "The first of a tie"
    rows = [(i or None, f"not an address {i}", html) for i, html in enumerate(expected)]
    actual = values(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "url", "text", "n_chars"
    )
    assert actual == [
        (url, expected[html], len(expected[html])) for _, url, html in rows
    ]


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, medium_corpus):
    def extract_article(html):
        parts = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(unescape(part.replace("<b>", "")).split()) for part in parts),
            )
        )

    expected = list(
        map(
            extract_article,
            values(read_table(spark, medium_corpus, "pages"), "html", by=["page_id"]),
        )
    )
    assert values(main_texts(spark, medium_corpus), "text", by=["page_id"]) == expected
