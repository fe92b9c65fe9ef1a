"""Main text of pages. All pages are made up for the test."""

from celltrace.llm import page_text

FRAME = (
    '<!DOCTYPE html><html><head><title>T</title><script>var t="</p><article>";</script></head><body class="with-sidebar">'
    '<header><h1>The Site</h1></header><nav><ul><li><a href="/{n}">Link {n}</a></ul></nav><div class="cookie-notice">We use cookies {n}</div>{body}'
    '<form><p>Your name</p></form><section id="comments"><article><p>Reader {n} says hi</p></article></section><footer>&copy; site {n}</footer></body></html>'
)


def test_articles_keep_their_text_only():
    body = (
        "<article class='post-{n}'><header><h1>A &amp; B</h1></header><p>One\n <b>bo</b>ld<i>er</i><br>two&nbsp;three<p>a < b &lt;p&gt;"
        "<ul><li>first<li>second</ul><aside>More</aside><table><tr><td>x<td>y</table><div class='ad-box'>Buy</div>"
        "<p>with <a href='?a>b'>a link</a>.</p></article>"
    )
    html = FRAME.replace("{body}", body).replace("{n}", "7")
    assert page_text.main_text(html) == "A & B One bolder two three a < b <p> first second x y with a link."
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p") == ""
    assert page_text.main_text("plain &eacute; text <b>only") == "plain é text only"
    assert len(page_text.main_text("<article><p>" + "word " * 200_000)) == 999_999


def read_pages(spark, pages, **options):
    rows = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string")
    found = page_text.page_text(rows, **options)
    assert found.columns == ["page_id", "url", "html", "host", "text"]
    return {r.page_id: r.text for r in found.collect()}


def test_what_all_pages_of_a_host_repeat_is_no_article_text(spark):
    """The follow-us line stands on every page of one host. Half of its pages copy one article, which must stay whole."""
    def page(n):
        story = "<p>Copied first.</p><h3>Copied</h3><p>Copied last.</p>" if n % 2 else f"<p>Story {n} begins.</p><p>Story {n} ends.</p>"
        return FRAME.replace("{body}", f"<article><h2>News {n}</h2><p>Follow us for more.</p>{story}</article>").replace("{n}", str(n))

    pages = [(f"https://news.example.org/{n}?x=1", page(n)) for n in range(30)]
    pages += [("http://small.example.org", page(0)), (None, page(2)), ("not a url", page(1)), ("https://NEWS.example.org:80/x", None), pages[4]]
    got = read_pages(spark, pages)
    assert got[1] == "News 1 Copied first. Copied Copied last."
    assert got[4] == got[34] == "News 4 Story 4 begins. Story 4 ends."
    assert got[30] == "News 0 Follow us for more. Story 0 begins. Story 0 ends."
    assert got[31].startswith("News 2 Follow us") and got[32].startswith("News 1 Follow us") and got[33] == ""
    assert read_pages(spark, []) == {}


def test_slots_of_links_are_no_main_text_where_names_say_nothing(spark):
    """On this host no element has a telling name: the lists of links and the text are both plain divisions."""
    html = "<body><div id=a1><a href=x>Go to {n}</a> <a href=y>Leave {n}</a></div><div id=b1><p>Story {n} has <a href=z>one</a> link.</p></div><div>All rights reserved.</div>"
    got = read_pages(spark, [(f"http://plain.example.com/{n}", html.replace("{n}", str(n))) for n in range(25)])
    assert got[3] == "Story 3 has one link."
