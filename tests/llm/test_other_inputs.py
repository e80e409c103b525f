"""Chats, vectors and pages. All inputs here are made up for the tests."""

import heapq
import math
import random

import pytest

from hostelry.llm.chat_format import format_conversations, read_conversations
from hostelry.llm.chat_template import TemplateError, compile_template, escape, fold, parse, unescape
from hostelry.llm.html_text import Page, extract_text
from hostelry.llm.neighbours import nearest
from hostelry.llm.scratch import new_folder
from hostelry.llm.warc import read_archives, write_archives


def test_conversations_come_back_whole(spark):
    tricky = ["\\### Assistant: </turn> ok", "\\", "", None, " </turn>\n### user: x", "a\\\\n: b ", "é世" * 20_000]
    rows = [(1, k, role, text) for k, (role, text) in enumerate((r, t) for t in tricky for r in ("user", "assistant", "a: b", None))]
    rows += [(2, None, "user", "first"), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (None, 1, "user", "no id")]
    read = {r.conv_id: r for r in read_conversations(format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r or "", t or "") for _, _, r, t in rows if _ is not None][:len(read[1].turns)]
    assert read[1].loss == "".join(t or "" for t in tricky)
    assert [t.text for t in read[2].turns] == ["first", "x", "x"] and read[2].loss == "xx"
    assert [t.text for t in read[None].turns] == ["no id"]
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_templates_render_fold_and_stay_in_their_sandbox():
    render = compile_template("{% set greeting = 'Hi ' ~ name %}{% for x in items %}{% if loop.first %}<{% elif x == 2 %}two{% else %}"
                              "{{ x | trim }}{% endif %}{% generation %}{{ greeting }}{% endgeneration %}{% endfor %}")
    assert render(name="Ann", items=[1, 2, " z "]) == ("<Hi AnntwoHi AnnzHi Ann", [(1, 7), (10, 16), (17, 23)])
    assert fold(parse("a{{ 'b' ~ 1 }}{% if 1 == 2 %}never{% endif %}c")).below == fold(parse("ab1c")).below
    assert compile_template("{{ text.__class__ }}{{ text['upper'] }}")(text="x") == ("", [])
    for wrong in ("{% if x %}", "{{ x | open }}", "{{ x( }}", "{% import os %}", "{{ 1 2 }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)
    for text in ("### </turn> \\", "\\\\###", ":"):
        assert unescape(escape(text, ":")) == text


def test_neighbours_match_all_pairs(spark):
    draw = random.Random(5)
    rows = [(k, [draw.gauss(0, 1) for _ in range(16)]) for k in range(300)]
    rows += [(300 + k, rows[7][1]) for k in range(30)] + [rows[20], (400, None), (401, []), (402, [0.0] * 16), (403, [math.nan] * 16),
                                                        (404, [1.0, None] * 8), (None, rows[1][1]), (420, [1.0, 2.0]), (421, [3.0, 4.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest(frame, frame.vec_id % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    known = {i: v for i, v in rows if i is not None and v and all(x is not None and x == x for x in v) and any(v)}
    for q in (i for i in known if i % 20 == 0):
        best = heapq.nsmallest(20, ((-sum(a * b for a, b in zip(known[q], v, strict=True)), i) for i, v in known.items()
                                    if i != q and len(v) == len(known[q])), key=lambda x: (round(x[0], 9), x[1]))
        assert [i for i, _ in got[q]] == [i for _, i in best]
        assert [s for _, s in got[q]] == pytest.approx([-s for s, _ in best])
    assert nearest(frame.where("false"), frame.vec_id % 20 == 0).count() == 0


def test_archives_return_every_page(spark):
    rows = [(k, f"http://a.example/{k}", f"<p>{k}</p>" * k) for k in range(1, 60)]
    rows += [(100, None, None), (101, "http://a.example/a b\r\nX: %20y", ""), (102, "u", rows[4][2]), (102, "u", rows[4][2]),
             (None, "u", rows[4][2]), (103, "u", "é\r\n\r\nWARC/1.1\r\n" * 50_000)]
    folder = new_folder(spark, "archive-test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, frame_bytes=4000, bundle_bytes=20_000)
    read = read_archives(spark, folder).collect()
    largest = {}
    for page_id, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), page_id or -1)
    wanted = []
    for page_id, url, html in rows:
        kept = largest[html or ""]
        again = page_id is not None and page_id != kept
        wanted.append((page_id, url, "revisit" if again else "response", kept if again else None, len((html or "").encode()),
                       None if again else (html or "").encode()))
    order = lambda r: (r[0] or -1, str(r[1]))
    assert sorted(((r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload) if r.payload is None else bytes(r.payload))
                   for r in read), key=order) == sorted(wanted, key=order)


def test_main_text_without_the_rest(spark):
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header><nav><ul><li>Menu {0}</ul></nav>
    <div class="cookie-notice">Cookies</div><div class="teaser">Always here</div><div class="story">Only on {0}</div>
    <article><header><h1>Title&nbsp;{0}</h1></header><p>One <b>bold</b>&amp;  two<br>three<p>Next {0}<div class="ad">Buy</div>
    <p>Same end.</p><form>Mail <input></form></article><section id="comments"><p>Nice {0}</section><aside>More</aside><footer>&copy; Site {0}"""
    rows = [(k, "https://s.example/" + str(k), page.replace("{0}", str(k)), "kept") for k in range(20)]
    rows += [(50, None, None, ""), (51, "https://t.example/", "<p>lone page", ""), (52, "https://s.example/x", "", "")]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    for k in range(20):
        assert got[k].text == f"Only on {k}\nTitle {k}\nOne bold& two three\nNext {k}\nSame end."
    assert (got[50].text, got[51].text, got[52].text) == ("", "lone page", "")


def texts_of(spark, pages: list[str], host: str = "s.example") -> list[str]:
    """Main texts of pages of one host. All pages here are made up for the tests."""
    rows = [(k, f"https://{host}/{k}", html) for k, html in enumerate(pages)]
    return [r.text for r in sorted(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())]


def test_named_text_blocks_stay_and_take_nothing_with_them(spark):
    page = """<body><{1}><h1>Title {0}</h1><p>First {0}</p><h2 id="related-work">Related work {0}</h2><p class="notice">Mind {0}</p>
    <p class="ad">Buy {0}</p><table><tr><td class="header">Cell {0}</td></tr></table><p>Last {0}</p></{1}>"""
    for tag in ("article", "div"):
        assert texts_of(spark, [page.replace("{0}", str(k)).replace("{1}", tag) for k in range(4)]) == [
            f"Title {k}\nFirst {k}\nRelated work {k}\nMind {k}\nCell {k}\nLast {k}" for k in range(4)]


def test_head_may_stay_open(spark):
    head = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><noscript><img src=x><i>no</i></noscript>"
    assert texts_of(spark, [head + "<body><p>One", head + "<p>Two</p></body>", head + "Three", head + "<img src=y>Four", head + "</head>\n<body>Five",
                            "<head><noscript>no<body><p>Six"]) == ["One", "Two", "Three", "Four", "Five", "Six"]


def test_copies_of_a_page_are_no_boilerplate(spark):
    page = "<body><div class=site>Same on all pages.</div><div class=story><p>{0}</p></div><div class=seen>Seen {1} times</div>"
    story = " ".join(f"Sentence {k} of the copied story." for k in range(30))
    assert texts_of(spark, ["<div><p>Only page.</p></div>"] * 2) == ["Only page."] * 2
    pages = [page.replace("{0}", f"{story}</p><p>Story {k}." if k < 4 else story).replace("{1}", str(k)) for k in range(12)]
    pages += [page.replace("{0}", f"Another story, number {k}.").replace("{1}", "no") for k in range(5)]
    got = texts_of(spark, pages)
    assert all(story in text for text in got[:12]) and all(f"Another story, number {k}." in got[12 + k] for k in range(5))
    assert not any("Same on all pages." in text for text in got)


def test_wrappers_named_like_asides_keep_the_main_text():
    def shown(html: str) -> list[str]:
        return [text for _, presentation, text in Page(html).blocks if presentation > 0]

    story, aside = "<p>A story of some length, told in full.</p>", '<div class="sidebar"><p>Beside it</p></div><div class="ad">Buy</div>'
    wanted = ["A story of some length, told in full."]
    menu = '<nav><a href="/">Home</a></nav><div class="menu"><a href="/a">A long list of links to all other pages of the site</a></div>'
    for start, end in (('<body class="no-sidebar">', ""), ('<div class="content-sidebar-wrap">', "</div>"), ("<form>", "</form>"),
                       ('<html class="menu"><form id="search"><div class="with-header">', "</div></form>"), ('<div class="no-comments">', "</div>")):
        for tag in ("article", "main", "div"):
            if (tag, start) != ("div", '<div class="no-comments">'):
                assert shown(f"{menu if 'body' not in start and 'html' not in start else ''}{start}<{tag}>{story}</{tag}>{aside}{end}") == wanted, (start, tag)
    assert shown(f'<main><div class="content-sidebar-wrap"><article>{story}</article>{aside}</div></main>') == wanted
    assert shown(f'<article class="post category-social">{story}</article>{aside}') == wanted
    # articles beside the main text stay beside it
    for tag in ("article", "div"):
        assert shown(f'<{tag}>{story}</{tag}><section id="comments"><article>Nice</article></section><div class="sidebar"><article>More</article></div>') == wanted
