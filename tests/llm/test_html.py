"""Tests for template inference and article extraction on synthetic websites."""

from random import Random

import pytest
from pyspark.sql import functions as F

from rowtide.llm.html_articles import extract_article_text, extract_articles
from rowtide.llm.html_pages import parse_page
from rowtide.llm.html_templates import Template, infer_templates
from tests.llm.prose import prose


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("just text & 1 < 2", "just text & 1 < 2"),
        (
            "<p>a\n  <b>b</b>c &lt;i&gt; &amp;amp; &#x1F642;<br>d<p>e",
            "a bc <i> &amp; 🙂\nd\ne",
        ),
        (
            "<title>t</title><SCRIPT>x='</p>'</SCRIPT><style>p{}</style><!-- <p>c --><p title='a>b'>kept",
            "kept",
        ),
        (
            "<p>a<button>b<svg><g>c</g></svg></button> <span hidden>d</span>e<p style='display: none'>f",
            "a e",
        ),
        (
            "<nav>menu</nav><footer>a footer</footer><div class='cookie-notice'>a long notice</div>",
            "",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body</article>",
            "Title\nBody",
        ),
        (
            "<article><p>Body<div class=ad>Buy</div><ul><li>x<li>y</ul><article>A long reply</article>",
            "Body\nx\ny",
        ),
        (
            "<article>Hi</article><div id=comments><article>A much longer comment</article></div>",
            "Hi",
        ),
        (
            "<main><h1>Title</h1><p>Body<div><h3>2 say</h3><div>Yes</div><div>No</div></div>",
            "Title\nBody",
        ),
        (
            "<article class='comments-open'><h1>Hi</h1></article><aside>Much more text</aside>",
            "Hi",
        ),
        (
            "<form><div class='sidebar-layout'><h1>Title</h1><p>Body text</p><aside>x</aside></div>",
            "Title\nBody text",
        ),
        (
            "<div><h1>Title</h1><p>Lead</p><div><p>The body text</div></div><div>x</div>",
            "Title\nLead\nThe body text",
        ),
        (
            "<div><section><p>One part</section><section><p>Two</section></div><div>x</div>",
            "One part\nTwo",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table></div></p>cut <a href='x",
            "a\nb\nc\ncut",
        ),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_without_template(markup, expected):
    assert extract_article_text(parse_page(markup), Template()) == expected


def test_only_ordered_and_nested_equivalence_classes_are_valid():
    classes = {1: (9, [1, 2, 3]), 2: (5, [4, 5]), 3: (4, [6, 7])}
    template = Template(
        {"token": token, "class": class_id, "support": support, "slot_prose": 0}
        for class_id, (support, tokens) in classes.items()
        for token in tokens
    )
    assert template.tokens_on([1, 4, 6, 99, 7, 5, 4, 5, 2, 3]) == {1, 2, 3, 4, 5, 6, 7}
    assert template.tokens_on([1, 4, 5, 5, 4, 2, 6, 7, 3]) == {1, 2, 3, 6, 7}
    assert template.tokens_on([1, 4, 5, 6, 2, 7, 3]) == {1, 2, 3, 4, 5}


def make_non_semantic_page(rng, headline, paragraphs):
    """Build a page with opaque class names, in-article boilerplate and an ad, and comments that may exceed the article."""
    links = "".join(
        f"<li><a href='/x'>{prose(rng, 4)}</a>" for _ in range(rng.randint(2, 5))
    )
    comments = "".join(
        f"<div class=e><p>{prose(rng, 25)}</div>" for _ in range(rng.randint(0, 6))
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class=a><ul>{links}</ul></div><div class=w><div class=b><h2>{headline}</h2>{body}"
        f"<p>Subscribe to read more like this.</p><div class=c><h4>From our partners</h4><p>{prose(rng, 12)}</div>"
        f"<ul>{links}</ul></div><div class=d><h3>Responses</h3>{comments}</div></div>"
        f"<div class=f><p>{'All the small print that nobody reads. ' * 60}</div>"
    )


def test_host_template_separates_article_from_boilerplate(spark, either_size):
    rng = Random(1)
    lengths = [1, 2, 5000, *[8, 3, 5] * 4]
    articles = [
        [prose(rng, 4), *(prose(rng, 12) for _ in range(length))] for length in lengths
    ]
    articles += [articles[3]] * 7
    url_formats = ("https://News.example/{}", "http://news.example:80/a?{}")
    pages = [
        (
            url_formats[i % 2].format(i),
            make_non_semantic_page(rng, article[0], article[1:]),
            "\n".join(article),
        )
        for i, article in enumerate(articles)
    ]
    assert extract_article_text(parse_page(pages[0][1]), Template()) != pages[0][2]

    mirror_html = "<div>{}</div><article><h1>One</h1><p>story</article>"
    pages += [
        ("https://mirror.example/", mirror_html.format(i), "One\nstory")
        for i in range(5)
    ]
    blog_html = "<header><h1>My blog</h1></header><div><header><h1>Day {0}</h1></header><p>The text {0}</p></div>"
    pages += [
        ("https://blog.example/", blog_html.format(day), f"Day {day}\nThe text {day}")
        for day in range(3)
    ]
    pages += [("https://once.example/", "<p>repeated row</p>", "repeated row")] * 4
    pages += [
        (None, "<p>no address</p>", "no address"),
        (url_formats[0], None, ""),
        ("::", "", ""),
    ]
    df = spark.createDataFrame(
        pages, "url string, html string, host string"
    ).withColumn("text", F.lit(1))
    articles_df = extract_articles(df)
    assert articles_df.columns == ["url", "host", "text"]
    assert sorted((row.host, row.text) for row in articles_df.collect()) == sorted(
        (text, text) for _, _, text in pages
    )


def test_infers_template_for_small_section_of_large_host(spark, either_size):
    rng = Random(2)
    articles = [
        [prose(rng, 4), *(prose(rng, 12) for _ in range(length))]
        for length in [8, 3, 5] * 2
    ]
    pages = [
        (make_non_semantic_page(rng, article[0], article[1:]), "\n".join(article))
        for article in articles
    ]
    pages += [(f"<article><p>Item {i}</article>", f"Item {i}") for i in range(300)]
    pages += pages[:1] * 5 + pages[-1:] * 300
    df = spark.createDataFrame(pages, "html string, expected string").withColumn(
        "url", F.lit("//large.example/")
    )
    assert sorted(map(tuple, extract_articles(df).drop("url").collect())) == sorted(
        (text, text) for _, text in pages
    )


def test_templates_count_distinct_pages_and_do_not_grow_with_host_size(spark):
    page_html = "<div class=s{}x><p>Small print</p><h2>Story {}</h2></div>"
    pages = [
        (1, page_html.format(section, story))
        for section in range(40)
        for story in range(3)
    ]
    pages += [(2, page_html.format(0, story)) for story in range(2)]
    tokens_df = infer_templates(
        spark.createDataFrame(pages * 2, "host long, html string"), 3
    )
    templates_df = (
        tokens_df.groupBy("host", "layout")
        .agg(F.count("*"), F.min("support"))
        .drop("layout")
    )
    assert (
        list(map(tuple, templates_df.collect()))
        == [(1, len(parse_page(pages[0][1]).tokens) - 1, 3)] * 40
    )


def test_handles_empty_input(spark):
    assert (
        extract_articles(spark.createDataFrame([], "url string, html string")).collect()
        == []
    )
