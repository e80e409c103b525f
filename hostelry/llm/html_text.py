"""Main text of web pages, by a style tree of each site.

All pages of a host are merged into one tree, whose nodes are the elements that hold text, by tag and class
from the root down. A node matters by its presentation, which is what its elements are for, and by its
content: the entropy with which its blocks of text spread over the site's pages is high for text that comes
back on every page. Branches that matter little are cut out of each page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import stored

HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# elements whose text runs on within the block around them
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "ruby", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"}
# text blocks: they take part in the style tree through the element around them
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "figcaption", "td", "th", "tr"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
MAIN = {"article", "main"}
# words of class, id and role that name a part beside the article
ASIDE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer header login masthead menu modal nav navbar navigation newsletter notice popup promo related search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# those that also stand in names of wrappers around the whole page, such as "content-sidebar-wrap"
LAYOUT_NAMES = set("banner footer header login masthead menu modal nav navbar navigation search sidebar signup social toolbar widget".split())
# those that say so of a single text block too; a table cell "header" or a paragraph "notice" is part of its text
BLOCK_NAMES = set("""ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments cookie cookies menu nav newsletter promo
    sponsor sponsored""".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SENTENCE_END = re.compile(r"(?<=[.!?。！？])\s*")
PRESENTATION_SHARE = 0.51
DOUBTFUL, CERTAIN = 1, 1 << 20  # marks of a part beside the article: it may wrap the article after all, or not


def _words(attrs: list[tuple[str, str | None]], keys: tuple[str, ...]) -> set[str]:
    return set(re.findall(r"[a-z]+", " ".join(v or "" for k, v in attrs if k in keys).lower()))


class Part(NamedTuple):
    """An element that isn't inline: the number of the one around it, its style path, its mark, and whether it is or is in main text."""

    around: int
    path: str
    mark: int
    main: bool
    in_main: bool


class Page(HTMLParser):
    """Text blocks of one page in order: (path of style nodes, presentation from 0 to 1, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parts = [Part(0, "", 0, False, False)]
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, number of its part, hidden, in a link
        self.found: list[tuple[int, str]] = []
        self.sizes = [0]  # characters outside links in each part itself
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        shown = presentations(self.parts, self.sizes)
        self.blocks = [(self.parts[part].path, shown[part], text) for part, text in self.found]

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.found.append((self.open[-1][1], text))

    def end_head(self) -> None:
        """Close an open head, whose end tag may be left out."""
        for k, element in enumerate(self.open):
            if element[0] == "head":
                del self.open[k:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
            while self.open[-1][0] in CLOSES.get(tag, {"p"} if tag not in HIDDEN else ()) or self.open[-1][0] in INLINE and any(
                    element[0] in CLOSES.get(tag, {"p"}) for element in self.open[-12:]):
                self.open.pop()
        _, part, hidden, linked = self.open[-1]
        hidden = hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)
        if tag not in INLINE and not hidden:
            self.parts.append(self.part_of(tag, attrs, part))
            self.sizes.append(0)
            part = len(self.parts) - 1
        self.open.append((tag, part, hidden, linked or tag == "a"))

    def part_of(self, tag: str, attrs: list[tuple[str, str | None]], around: int) -> Part:
        _, path, _, _, in_main = self.parts[around]
        names = _words(attrs, ("class", "id", "role"))
        if tag in BLOCKS:  # the id of a heading or paragraph is an anchor made of its words
            aside = BLOCK_NAMES & _words(attrs, ("class", "role"))
        else:
            path = f"{path}/{tag}.{'.'.join(sorted(names))}"
            aside = names & ASIDE_NAMES
        if tag in ("html", "body"):  # their names tell how the page is laid out
            return Part(around, path, 0, False, in_main)
        mark = 0
        if aside - LAYOUT_NAMES or tag in ASIDE and tag != "form" and not (tag == "header" and in_main):
            mark = CERTAIN
        elif aside or tag == "form":
            mark = DOUBTFUL
        main = tag in MAIN or "main" in names and not mark
        return Part(around, path, mark, main, in_main or main)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.end_head()
        _, part, hidden, linked = self.open[-1]
        if not hidden:
            self.text.append(data)
            if not linked:
                self.sizes[part] += len(data.strip())


def presentations(parts: list[Part], sizes: list[int]) -> list[float]:
    """What each part is for: 1 main text, 0 beside it, 0.5 unknown.

    A part marked as beside the article is so with all that it holds, unless it wraps the main text: where no `article`
    or `main` stands outside such parts, the ones in the fewest of them are the main text; without any, and within main
    text, a doubtful part counts as a wrapper where next to no text stands outside the marked ones.
    """
    marks = [part.mark for part in parts]

    def text_of(limit: int) -> list[int]:
        """Characters in each part, without those in parts within it that are marked `limit` or more."""
        held = sizes.copy()
        for k in range(len(parts) - 1, 0, -1):
            if marks[k] < limit:
                held[parts[k].around] += held[k]
        return held

    def nearest_mains() -> tuple[int, list[int]]:
        depth = marks.copy()
        for k in range(1, len(parts)):
            depth[k] += depth[parts[k].around]
        least = min((depth[k] for k, part in enumerate(parts) if part.main), default=-1)
        return least, [k for k, part in enumerate(parts) if part.main and depth[k] == least]

    whole, plain = text_of(CERTAIN), text_of(DOUBTFUL)
    least, mains = nearest_mains()
    if least > 0 and (max(whole[k] for k in mains) >= plain[0] if least < CERTAIN else not whole[0]):
        cleared = {0}
        for k in mains:
            while k not in cleared:
                cleared.add(k)
                marks[k], k = 0, parts[k].around
        least, plain = 0, text_of(DOUBTFUL)
    shown, holder = [0.5] * len(parts), [0] * len(parts)
    for k in range(1, len(parts)):
        around = parts[k].around
        shown[k], holder[k] = shown[around], holder[around]
        if marks[k] and shown[k]:
            if marks[k] == DOUBTFUL and whole[k] > 10 * plain[holder[k]] and (shown[k] == 1 or least != 0):
                holder[k] = k
            else:
                shown[k] = 0.0
        if parts[k].main and shown[k] == 0.5:
            shown[k], holder[k] = 1.0, k
    return shown


def page_code(blocks: list[tuple[str, float, str]]) -> int:
    """The smallest code of a sentence that isn't beside the article: copies of a page share it, near copies mostly."""
    own = [text for _, presentation, text in blocks if presentation > 0] or [text for _, _, text in blocks]
    return min((xxhash.xxh64_intdigest(part) >> 1 for text in own for part in SENTENCE_END.split(text)), default=0)


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, path, presentation, importance from 0 to 1) of each style node that holds text.

    A block of text found on every page of a node adds nothing, one found on a single page adds its full share.
    Copies and near copies of a page count as one page: their text comes back because the page does.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                blocks = Page(html or "").blocks
                page = page_code(blocks)
                rows.append((host, None, None, 0, page))  # counts the pages of the host
                rows += [(host, path, presentation, xxhash.xxh64_intdigest(text) >> 1, page) for path, presentation, text in dict.fromkeys(blocks)]
            kinds = {"host": pa.string(), "path": pa.string(), "presentation": pa.float64(), "code": pa.int64(), "page": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())], list(kinds))

    blocks = pages.select("host", "html").mapInArrow(read, "host string, path string, presentation double, code long, page long")
    spread = blocks.distinct().groupBy("host", "path", "presentation", "code").agg(F.count("*").alias("n"))
    entropy = F.sum(F.col("n") * F.log("n")) / F.sum("n")
    nodes = stored(spread.groupBy("host", "path", "presentation").agg(entropy.alias("entropy"), F.sum("n").alias("pages")), "style-nodes")
    size = nodes.where("path is null").select("host", "pages")
    content = F.when(F.col("pages") > 1, 1 - F.col("entropy") / F.log("pages")).otherwise(1.0)
    return nodes.where("path is not null").drop("pages").join(size, "host").select(
        "host", "path", "presentation", (PRESENTATION_SHARE * F.col("presentation") + (1 - PRESENTATION_SHARE) * content).alias("importance"))


def extract_text(pages: DataFrame, least: float = 0.5) -> DataFrame:
    """Add `text`, the page's blocks under style nodes of at least `least` importance, joined by newlines.

    Presentation decides where elements say what they are for: an article stays even where pages repeat it, and a
    menu goes even where it is new on each page. Content decides elsewhere. White space within a block becomes one
    space. Pages whose html is null or holds no such text get an empty text; pages without a host are one site.
    A column named `text` is replaced.
    """
    columns = [c for c in pages.columns if c != "text"]
    sites = pages.select(*columns, F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1)), F.lit("")).alias("_host"))
    tree = style_tree(sites.select(F.col("_host").alias("host"), "html"))
    weak = stored(tree.where(F.col("importance") < least).groupBy(F.col("host").alias("_site")).agg(F.collect_set(F.struct("path", "presentation")).alias("_weak")), "weak-branches")
    schema = pages.select(*columns).withColumn("text", F.lit("")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, weak in zip(batch.column("html").to_pylist(), batch.column("_weak").to_pylist(), strict=True):
                weak = {(node["path"], node["presentation"]) for node in weak or ()}
                texts.append("\n".join(text for path, presentation, text in Page(html or "").blocks if (path, presentation) not in weak))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())], [*columns, "text"])

    return sites.join(weak, F.col("_host") == F.col("_site"), "left").select(*columns, "_weak").mapInArrow(cut, schema)
