"""All pages in these tests are made up."""

import random

import pytest

from loxlake.llm.main_text import deduce_templates, extract_main_text, main_text


def _words(rng, n):
    return " ".join("".join(rng.choices("aeioustnr", k=rng.randint(2, 9))) for _ in range(n))


def test_template_without_article_elements(spark):
    rng, rows, expected = random.Random(5), [], {}
    for i in range(30):
        body = [_words(rng, rng.randint(5, 60)) for _ in range(rng.randint(1, 6))]
        extra = "".join(f"<div><span>{_words(rng, 3)}</span></div>" for _ in range(2))
        page = (f"<html><head><title>T {i}</title></head><body><div>Our site</div><div class=x1>{extra}</div><div class='story'>"
                f"<div>Read this first</div>{''.join(f'<p>{x}' for x in body)}</div><div class=z>All rights reserved</div></body>")
        rows.append((i, f"http://{'ab'[i % 2]}.example/{i}", page, "clash"))
        expected[i] = "\n".join(body)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, slot string").repartition(3)
    assert {r.slot for r in deduce_templates(pages).collect()} == {"/html/body/div.story"}
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == expected


def test_headline_lead_and_second_column_beside_the_body(spark):
    rng, rows, expected = random.Random(6), [], {}
    for i in range(12):
        title, lead, column = _words(rng, 3), _words(rng, 30), _words(rng, 25)
        body = [_words(rng, 40) for _ in range(rng.randint(1, 4))]
        links = "".join(f"<li><a href=/{x}>{_words(rng, 6)}</a>" for x in range(rng.randint(2, 5)))
        page = (f"<html><body><div class=page><h1>{title}</h1><div class=date>{_words(rng, 2)}</div><div class=lead>{lead}</div>"
                f"<div class=body>{''.join(f'<p>{x}' for x in body)}</div><div class=right><p>{column}</div>"
                f"<div class=latest><ul>{links}</ul></div></div><div>All rights reserved</div></body></html>")
        rows.append((i, f"http://a.example/{i}", page))
        expected[i] = "\n".join([title, lead, *body, column])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == expected


def test_three_equally_common_layouts(spark):
    rng, rows, expected = random.Random(7), [], {}
    for i in range(30):
        body, kind = [_words(rng, 40) for _ in range(rng.randint(1, 4))], ("news", "shop", "forum")[i % 3]
        if i in (0, 3, 6, 9):
            body = ["The same report under four addresses", "with a second part."]
        page = (f"<html><body><div>All about {kind}</div><div class={kind}><div>Rules of this {kind}</div>"
                f"{''.join(f'<p>{x}' for x in body)}</div></body></html>")
        rows.append((i, f"http://a.example/{i}", page))
        expected[i] = "\n".join(body)
    for i in range(30, 40):
        around = "".join(f"<p>{_words(rng, 200)}" for _ in range(rng.randint(2, 6)))
        rows.append((i, f"http://a.example/{i}", f"<html><body>{around}<article><p>Text {i}</article></body></html>"))
        expected[i] = f"Text {i}"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == expected


def test_elements_around_the_article_are_left_out():
    page = """<html><body><header><h1>Site</h1></header><nav><li>Menu</nav><div id="cookie-notice">We use cookies</div>
    <main><article class=post><header><h1>A &amp; B</h1></header><p>One <b>bold</b>
      word<br>next<p>Two &lt;tag&gt; 1 < 2<script>if (a < b) "</p>"</script><!-- <p>no --><div class="ad">Buy</div>
    <ul><li>x<li>y</ul><aside>Side</aside><section class="comments"><article>Great!</article></section></article></main>
    <form>Mail <input></form><footer>&copy; me</footer>"""
    assert main_text(page, None) == "A & B\nOne bold word next\nTwo <tag> 1 < 2\nx\ny"
    assert main_text("plain text", None) == "plain text" and main_text(None, "/html") == main_text("", None) == ""


def test_shared_passages_stay_in_articles_and_odd_rows(spark):
    page = "<html><body><nav>Menu</nav><article><h1>{0}</h1><p>Same licence for all.</p><p>Text {0}</p></article></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(9)]
    rows += [(9, None, page.format(9)), (10, "http://b.example/", None), (11, "http://a.example/", ""), (12, "x", "<p>Hi"), (12, "x", "<p>Hi")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    assert got == [(i, f"{i}\nSame licence for all.\nText {i}") for i in range(10)] + [(10, ""), (11, ""), (12, "Hi"), (12, "Hi")]
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("page", [
    '<article class="post category-social-media"><p>Body text.</p></article>',
    '<html class="js menu-closed"><body><p>Body text.</p></body></html>',
    '<div class="site has-sidebar"><main><p>Body text.</p></main><div class="sidebar-left">Other</div></div>',
    '<div class="sidebar"><main><p>Body text.</p></main></div>',
    '<body class="search"><svg class="i"/><p>Body text.</p><svg><text>no</text></svg></body>',
    '<div class="site-nav">Home</div><div id="cookie-banner">We use cookies</div><article>Body text.</article>',
])
def test_names_about_the_page_or_subject_drop_nothing(page):
    assert main_text(page, None) == "Body text."


def test_formulas_stay_in_their_sentence():
    page = "<p>So <math><semantics><mi>E</mi><mo>=</mo><mi>m</mi><annotation>tex</annotation></semantics></math> holds.</p>"
    assert main_text(page, None) == "So E=m holds."
