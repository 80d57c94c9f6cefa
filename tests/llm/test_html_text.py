from spoofscope.llm.html_text import extract_text

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style>
<script>var t = "</p><p>nor this</p>";</script></head><body>
<header><a href="/">Home</a> Site name</header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
<div class="cookie-notice">We keep crumbs. Agree?</div><!-- <p>hidden</p> -->
<article><h1>Tea &amp; cake</h1><p>The   first <b>bold</b> paragraph
goes on.<p>Short.</p><div class="ad">Buy more tea today, it is cheap.</div><p>caf&eacute; &#38; bar &lt;3</p>
<section id="comments"><p>First! I like this long comment about tea and cake very much.</p></section></article>
<aside>Related things to read</aside><form><label>Mail</label><input><button>Send</button></form>
<footer>&copy; nobody</footer></body></html>"""


def texts(spark, pages):
    df = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id long, html string, text string")
    return [r.got for r in df.select("page_id", extract_text(df).alias("got")).orderBy("page_id").collect()]


def test_article_only(spark):
    unmarked = "<body><div><a href=1>Home</a></div><div><a href=2>News</a></div><p>" + "Plain words that tell a story. " * 9
    cut_off = PAGE[: PAGE.index("Short") + 3]
    got = texts(spark, [PAGE, None, "", "<p", unmarked + "</p></body>", cut_off, "<div>" * 3000 + "<article>deep", "<![x<p>a"])
    assert got[0] == "Tea & cake\nThe first bold paragraph goes on.\nShort.\ncafé & bar <3"
    assert got[1] == got[2] == ""
    assert got[4] == ("Plain words that tell a story. " * 9).strip()
    assert got[5] == "Tea & cake\nThe first bold paragraph goes on.\nSho"
    assert got[6] == "deep"
    assert all(t is not None for t in got)


def test_long_page_is_whole(spark):
    lines = [f"Line {i} of the text." for i in range(20_000)]
    assert texts(spark, ["<article>" + "".join(f"<p>{x}</p>" for x in lines)]) == ["\n".join(lines)]
    assert texts(spark, []) == []


def test_text_after_unknown_marked_sections_is_kept(spark):
    pages = [f"<article><p>one</p>{x}<p>two</p></article>" for x in ("<![x]>", "<![ ]>", "<![]>", "<![if !IE]>", "<![CDATA[x]]>")]
    assert texts(spark, [*pages, "<article><p>one</p><![x"])[:5] == ["one\ntwo"] * 5


def test_names_of_the_layout_do_not_hide_the_article(spark):
    story = "<p>A short story about tea.</p><p>It ends well.</p>"
    beside = "<div class='sidebar'><p>Read this other thing.</p></div>"
    pages = [
        f"<div class='content has-sidebar'><article>{story}</article>{beside}</div>",
        f"<article class='post comments-open'>{story}{beside}</article>",
        f"<div class='layout--with-sidebar no-ads'><main>{story}</main></div>{beside}",
        f"<div id='header-content'><div class='widget'><article>{story}{beside}</article></div></div>",
        f"<article>{story}</article><section id='comments'><article><p>I like it.</p></article></section>",
    ]
    assert texts(spark, pages) == ["A short story about tea.\nIt ends well."] * 5


def test_paragraphs_and_items_end_where_the_next_one_starts(spark):
    pages = [
        "<article><p class='ad'>Buy more tea.<p>One.<p>Two.</article>",
        "<article><p class='ad'>Buy more tea.<h2>One.</h2>Two.</article>",
        "<article><ul><li class='ad'><div>Buy more tea.<li>One.<li>Two.</ul></article>",
        "<article><dl><dt class='ad'>Buy more tea.<dd>One.<dt>Two.</dl></article>",
        "<article><table><tr><td class='ad'>Buy more tea.<td>One.<tr><td>Two.</table></article>",
        "<article><ul><li>One.<ul class='menu'><li>Tea<li>Cake</ul><li>Two.</ul></article>",
    ]
    assert texts(spark, pages) == ["One.\nTwo."] * 6
