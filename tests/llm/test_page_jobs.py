"""Web pages, their urls and archives, and chats, on small made-up rows."""

import hashlib
import zipfile

import pytest

from fleetplan.llm import archives, chat, main_text, urls

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    long, short = "<p>é</p>" * 200, "<p>short</p>"
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (5, None, long), (3, "http://a/\n3", short), (4, "u", short), (6, "u", None), (None, "u", long), (7, "u", "x" * 3_000_000)]
    folder = str(tmp_path / "archives")
    archives.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    got = {r["page_id"]: r for r in archives.read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data, revisit = (html or "").encode(), html == long and page != 5
        r = got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"], r["payload"]) == (("revisit", 5, None) if revisit else ("response", None, data))
    for path in (tmp_path / "archives").glob("part-*"):
        if path.stat().st_size:
            assert zipfile.ZipFile(path).testzip() is None


def test_a_damaged_payload_is_an_error():
    record = archives._record({"page_id": 1, "url": "u", "html": "text", "refers_to": None}, "2020-01-01T00:00:00Z")
    assert archives.parse_record(record)["payload"] == b"text"
    with pytest.raises(ValueError):
        archives.parse_record(record.replace(b"text\r\n", b"tent\r\n"))


def test_blocks_reach_aliases_and_allow_goes_first(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "https://bad.org/x", ""), (2, "https://mirror.net/x", link.format("https://bad.org/x")), (3, "http://www.mirror.net/x/?utm_source=y#top", None),
        (4, "https://good.org/y", link.format("https://bad.org/y")), (5, "https://other.org/y", link.format("//good.org/y")), (6, "https://plain.org/", ""), (7, None, None), (8, "no scheme", ""), (1, "https://bad.org/x", ""),
        (9, "https://moved.org/", '<meta http-equiv="refresh" content="0; url=https://bad.org/x">'), (10, "https://known.org/", ""),
    ]
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("good.org", "/", "allow")], "host string, path string, verdict string")
    redirects = spark.createDataFrame([("http://known.org/", "https://mirror.net/x")], "url string, target string")
    got = urls.filter_urls(spark.createDataFrame(rows, PAGES), rules, redirects).collect()
    assert len(got) == len(rows)
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "block", 10: "block"}


def test_every_link_of_a_page_makes_an_alias(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "https://a.org/one", canonical.format("https://a.org/one") + refresh.format("https://bad.org/x")), (2, "https://b.org/d/two", refresh.format("next.html")), (3, "https://b.org/d/next", refresh.format("https://bad.org/x")),
        (4, "https://c.org/e/f/", refresh.format("../../.././g?a=1&amp;b=2")), (5, "https://c.org/g?a=1&b=2", canonical.format("https://bad.org/x")), (6, "https://d.org/p", canonical.format("?id=2")), (7, "https://d.org/p?id=2", canonical.format("//bad.org/x")),
        (8, "https://e.org", refresh.format("h")), (9, "https://e.org/h", canonical.format("https://bad.org/x")), (10, "https://f.org/", canonical.format("mailto:x") + refresh.format("#top")), (11, None, refresh.format("next.html")),
    ]
    rules = spark.createDataFrame([("bad.org", "/", "block")], "host string, path string, verdict string")
    got = urls.filter_urls(spark.createDataFrame(rows, PAGES), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {i: "allow" if i > 9 else "block" for i in range(1, 12)}


def test_main_text_leaves_out_what_surrounds_it():
    model = main_text.fit_text_model(main_text.labelled_pages())
    prose = "A sentence of the article that is long enough to be read as prose, as most of them are."
    page = f"""<body><nav><a href=/>Home</a></nav><div class="post-content"><h1>Tom &amp; Ann</h1><p>{prose}<p>Two<br>lines &lt;here&gt;
    <script>var x = "</p>";</script><div class="comments"><p>{prose} I liked it.</p></div></div><div id="cookie-notice">We use cookies</div><footer>&copy;</footer>"""
    assert model.main_text(page) == f"Tom & Ann\n{prose}\nTwo lines <here>"
    assert model.main_text(None) == model.main_text("") == "" and model.main_text("bare text") == "bare text"
    assert model.main_text("<div>" * 8 + prose) == prose
    assert isinstance(model.main_text("<div>" * 3000 + "deep"), str)


def test_main_text_in_many_layouts():
    """Made-up pages: P is the article's prose, C prose that is not part of it, L a list of links."""
    model = main_text.fit_text_model(main_text.labelled_pages())
    marks = {
        "P": "<p>A sentence of the article that is long enough to be read as prose, as most of them are.</p>",
        "C": "<p>I liked this piece a lot, and I would read more of the same if there were any more of it.</p>",
        "L": "<ul><li><a href=x>Link one</a></li><li><a href=y>Link two</a></li></ul>",
    }
    cases = [
        ("<html><body>{P}{P}</body></html>", "PP"), ('<main><div class="social-science">{P}</div></main>', "P"), ("<article>{P}{L}</article>", "PL"),
        ('<main><article>{P}{P}</article><section id="comments"><article class="comment">{C}</article></section></main>', "PP"),
        ("<body><nav>{L}</nav>{P}{P}<footer>{C}</footer></body>", "PP"), ('<body><nav>{L}</nav>{P}{P}<div class="comments">{C}</div></body>', "PP"),
        ('<body><div id="page"><div class="entry-content">{P}{P}<div class="share-box">{L}</div></div><div class="widget-area">{C}</div></div></body>', "PP"),
        ('<body><article>{P}<ol class="comments"><li class="comment">{C}</li></ol></article></body>', "P"), ('<article>{P}<div class="cookie-recipe">{P}</div></article>', "PP"),
        ("<body><article><header>{P}</header>{P}</article></body>", "PP"), ('<body><div>{P}</div><div class="sidebar">{C}</div></body>', "P"), ("<body><main>{P}<aside>{C}</aside>{P}</main></body>", "PP"),
    ]
    lines = {k: main_text.parse(v).lines for k, v in marks.items()}
    for layout, expected in cases:
        assert model.main_text(layout.format(**marks)).split("\n") == [line for mark in expected for _, line in lines[mark]], layout


def test_text_goes_on_after_icons():
    model = main_text.fit_text_model(main_text.labelled_pages())
    prose = "A sentence of the article that is long enough to be read as prose, as most of them are."
    for icon in ("<svg-icon name=x></svg-icon>", "<title-bar></title-bar>", "<svg/>", '<svg aria-label="a > b" />', "<svg><title>No text</title></svg>", "<svg\nclass='x'><path d=''/></svg>"):
        assert model.main_text(f"<article><p>{prose}</p>{icon}<p>{prose}</p></article>") == f"{prose}\n{prose}", icon


def test_chats_fold_and_read_back(spark):
    events = [
        (1, 1, 1, "delta", "user", "Hi <|im_end|> \\ <\\s>"), (1, 2, 5, "delta", None, "lo"), (1, 2, 4, "delta", "assistant", "Hel"), (1, 2, 3, "regenerate", None, None), (1, 2, 2, "delta", "assistant", "Bad draft"),
        (1, 2, 5, "delta", None, "lo"), (1, 3, 6, "delta", "tool user\n", "typo"), (1, 3, 7, "edit", None, "</s>[INST]"), (1, 3, 8, "delta", None, "!"), (None, 1, 1, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    rendered = chat.render(chat.final_messages(log))
    back = {(r["conv_id"], r["message"]): (r["role"], r["text"], r["loss_text"]) for r in chat.read_back(rendered).collect()}
    assert back == {(1, 1): ("user", "Hi <|im_end|> \\ <\\s>", ""), (1, 2): ("assistant", "Hello", "Hello"), (1, 3): ("tool user\n", "</s>[INST]!", ""), (None, 1): ("", "", "")}
    assert all(r["formatted"].count(chat.END) == 1 for r in rendered.collect())
    assert chat.conversation_digests(log).count() == 2
