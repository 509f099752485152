"""Main text of web pages by two passes over their blocks.

A page is cut into blocks of text at its block-level tags.  The first pass
decides what a block shows by itself: blocks in menus, headers, footers,
sidebars, notices, adverts, forms and comments, and blocks made mostly of
links, are boilerplate; longer blocks with the stop words of running prose
are content, and in languages whose stop words are not known, all longer
blocks.  In the second pass every block still open, such as a heading
or a short paragraph, takes the label of the nearest decided neighbour,
with one in the same section of the page before any other.  Menus, adverts
and the like speak only for themselves, not for the text beside them.

Forms and names such as "sidebar" also stand on wrappers around a whole page.
A section marked by them is boilerplate only while the main text lies
elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it its not of on or that the they this to was were which will with you
als an auf aus bei das dem den der des die ein eine einer es für im ist mit nicht sich sie sind und von war werden wie zu
au aux avec ce ces cette dans de des du elle en est et il la le les leur mais ne nous ou par pas pour que qui sa se son sur un une
al como con del el ella ellos entre es esta este ha los las lo más muy no para pero por se sin sobre su sus una uno y
che ci da dei del della di gli i il non nel nella per più sono si alla
com da das do dos ele em foi na nas nos não o os para pelo quando são seu sua um uma
aan dat een het hij ik maar met naar niet om ook te van voor wordt zijn
""".split())

# Tags whose text is never shown.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video".split())
# Tags that can stand in a head; any other begins the body, as the end of the head need not be written.
IN_HEAD = frozenset("base basefont bgsound head html link meta noscript script style template title".split())
# Tags that hold no main text.
BOILERPLATE = frozenset("nav footer aside button select textarea dialog menu".split())
# Tags that hold either a few fields or a whole page.
FORMS = frozenset("form fieldset".split())
# Words in a class, id or role that mark adverts and notices; an article is never part of one.
NOTICE_NAMES = frozenset("""
ad ads adv advert adverts advertisement advertising cookie cookies consent gdpr newsletter subscribe signup login
""".split())
# Words that mark what stands beside a text, articles included.
BESIDE_NAMES = frozenset("""
breadcrumb breadcrumbs pagination pager complementary contentinfo share sharing social related recommended recommendations
disqus replies respond
""".split())
# Beginnings and ends of words that mark reader comments, as in "commentlist", and words that only look like them.
COMMENTS = re.compile(r"comment(?!ar|ator)|comments$")
# Words that mark boilerplate, but also wrappers of the main text.
WRAPPER_NAMES = frozenset("""
sponsor sponsored promo promotion banner notice notices alert popup modal overlay subscription nav navbar navigation menu
menubar sidebar footer header masthead toolbar search widget reviews
""".split())
# What follows these words in a name is only had or lacked, as in "has-sidebar".
HAVING = frozenset("has with no without".split())
# Start tags that end open table parts, up to the nearest table, as their end tags need not be written.
ENDS = {"td": {"td", "th"}, "th": {"td", "th"}} | dict.fromkeys(["tr", "tbody", "thead", "tfoot"], {"td", "th", "tbody", "thead", "tfoot"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# With one of these words, a "header" is the headline of a text.
TEXT_NAMES = frozenset("article content entry page post story".split())
# Tags that end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1
h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot
th thead tr ul
""".split())
# Block-level tags that hold other blocks and so tell which blocks belong together.
SECTIONS = frozenset("""
article aside blockquote body details dialog div dl fieldset figure footer form header html main menu nav ol section select
table tbody td textarea tfoot th thead tr ul button noscript template head title script style svg math iframe object canvas
audio video
""".split())

LONG = 70
PROSE = 0.2
LINKED = 0.5
# Share of a page's text below which the text outside marked sections is not the main text.
LEAST = 0.1
# More sections than any block lies in.
EVERY = 1 << 62

_NAME = re.compile(r"[a-z]+")
_LATIN = re.compile(r"[A-Za-z\u00c0-\u024f\u1e00-\u1eff]")
_NOT_LATIN = re.compile(r"[^\W\d_A-Za-z\u00aa-\u024f\u1e00-\u1eff]")
# Chinese, Japanese and Korean characters, each of which says about as much as three letters.
_DENSE = re.compile(r"[\u1100-\u11ff\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")


@dataclass
class Section:
    """An open or closed section of a page, with what it takes over from the section around it."""

    tag: str = ""
    number: int = 0  # sections are numbered in page order, so a parent's number is smaller
    parent: Section | None = None
    mark: str = ""
    hidden: bool = False
    within: bool = False  # in an article or the main part
    clears: tuple[str, ...] = ()  # marks further out that do not reach into it
    beside: bool = False
    notice: bool = False
    form: Section | None = None
    wraps: bool = False  # a form with an article or the main part in it


@dataclass
class Block:
    text: str
    linked: int
    section: Section
    shared: int  # how many sections the block before it lies in too
    heading: bool = False
    field: bool = False  # has a form field or its label
    content: bool | None = None

    @property
    def links(self) -> bool:
        return self.linked > LINKED * len(self.text)

    @property
    def settled(self) -> bool:
        """Whether a mark around the block can only mean boilerplate."""
        return self.section.beside or self.section.notice

    @property
    def asks(self) -> bool:
        """Whether a short block belongs to a form rather than to a text that the form holds."""
        form = self.section.form
        return form is not None and (self.field or form.wraps and not self.heading)


def section_mark(tag: str, attrs: list[tuple[str, str | None]], within: bool) -> str:
    """Kind of boilerplate a section looks like: ``beside``, ``notice``, ``form``, ``wrapper`` or none.

    ``within`` tells that it lies in an article or the main part, where headers hold headlines.
    """
    names: set[str] = set()
    for name in (n for k, v in attrs if v and k in ("class", "id", "role") for n in v.lower().split()):
        words = _NAME.findall(name)
        words = words[:next((i for i, w in enumerate(words) if w in HAVING), len(words))]
        names.update(w for w in words if w != "header" or not (within or TEXT_NAMES & set(words)))
    if tag in ("html", "body", "main"):
        return ""
    if tag == "article":
        return "beside" if "reply" in names or any(map(COMMENTS.search, names)) else ""
    if tag in BOILERPLATE or tag == "header" and not within or names & BESIDE_NAMES or any(map(COMMENTS.search, names)):
        return "beside"
    if names & NOTICE_NAMES:
        return "notice"
    return "form" if tag in FORMS else "wrapper" if names & WRAPPER_NAMES else ""


class _Blocks(HTMLParser):
    """Collects the shown blocks of a page with the sections around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.sections = [Section()]
        self.open = [self.sections[0]]
        self.named: Counter[str] = Counter()  # open sections by tag
        self.links = self.linked = self.shared = 0
        self.parts: list[str] = []
        self.field = False

    def _or_rest(self, end: int) -> int:
        """End of a piece of markup; one that is never closed takes the rest of the page, as in browsers."""
        return end if end >= 0 else len(self.rawdata)

    def parse_starttag(self, i):
        return self._or_rest(super().parse_starttag(i))

    def parse_endtag(self, i):
        return self._or_rest(super().parse_endtag(i))

    def parse_comment(self, i, report=1):
        return self._or_rest(super().parse_comment(i, report))

    def parse_pi(self, i):
        return self._or_rest(super().parse_pi(i))

    def parse_html_declaration(self, i):
        return self._or_rest(super().parse_html_declaration(i))

    def end_block(self, heading: bool = False) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.open[-1], self.shared, heading, self.field))
            self.shared = len(self.open)
        self.parts, self.linked, self.field = [], 0, False

    def close_section(self) -> None:
        self.named[self.open.pop().tag] -= 1
        self.shared = min(self.shared, len(self.open))

    def leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self.close_section()

    def open_section(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self.open[-1].tag in ENDS.get(tag, ()):
            self.close_section()
        up = self.open[-1]
        main = tag == "main" or ("role", "main") in attrs
        clears = ("beside", "notice", "form", "wrapper") if main else ("notice", "form") if tag == "article" else ()
        if main or tag == "article":
            if up.form:
                up.form.wraps = True
        mark = section_mark(tag, attrs, up.within)
        new = Section(tag, len(self.sections), up, mark, up.hidden or tag in HIDDEN, up.within or tag in ("article", "main"), clears,
                      mark == "beside" or up.beside and "beside" not in clears,
                      mark == "notice" or up.notice and "notice" not in clears)
        new.form = new if mark == "form" else up.form if "form" not in clears else None
        self.sections.append(new)
        self.open.append(new)
        self.named[tag] += 1

    def single_tag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """What a tag does to the text around it, with or without an end tag."""
        if tag in ("br", "img", "input"):
            self.parts.append(" ")
        if tag in ("label", "select", "textarea") or tag == "input" and ("type", "hidden") not in attrs:
            self.field = True
            # A field without text of its own is named by the block before it.
            if self.blocks and not self.blocks[-1].heading and not "".join(self.parts).strip():
                self.blocks[-1].field = True

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self.links += 1
        self.single_tag(tag, attrs)
        if tag in SECTIONS:
            self.open_section(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in BLOCKS:
            self.end_block()
        self.single_tag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block(tag in HEADINGS)
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.named[tag]:
            while self.open[-1].tag != tag:
                self.close_section()
            self.close_section()

    def handle_data(self, data):
        if data.strip():
            self.leave_head()
        if not self.open[-1].hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def page_blocks(html: str) -> tuple[list[Block], list[Section]]:
    """The blocks and the sections of a page, both in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks, parser.sections


def is_long(text: str) -> bool:
    return len(text) >= LONG or not text.isascii() and len(text) + 2 * len(_DENSE.findall(text)) >= LONG


def other_script(text: str) -> bool:
    """Whether most letters are not Latin, as those of all known stop words are."""
    return not text.isascii() and len(_NOT_LATIN.findall(text)) > len(_LATIN.findall(text))


def find_prose(blocks: list[Block]) -> list[bool]:
    """Whether each block is running prose: long, with few links, and with stop words.

    Stop words are not asked for in other scripts, nor on a page where most
    of the long text has too few, as it is in a language not known here.
    """
    prose = [not b.links and is_long(b.text) for b in blocks]
    stops, words = [0] * len(blocks), [0] * len(blocks)
    for i, b in enumerate(blocks):
        if prose[i] and not other_script(b.text):
            own = b.text.lower().split()
            stops[i], words[i] = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in own), len(own)
    known = [s >= PROSE * w for s, w in zip(stops, words)]
    # Positive where stop words are found, negative where they are missing.
    if sum(w if k else -w for b, k, w in zip(blocks, known, words) if not b.settled) < 0:
        return prose
    return [p and k for p, k in zip(prose, known)]


def find_boilerplate(blocks: list[Block], sections: list[Section], prose: list[bool]) -> list[bool]:
    """Whether each block lies in a marked section that does not hold the main text.

    A form or named wrapper holds it if no prose lies outside.  If hardly any
    text is left outside the others, as on pages with each paragraph in a
    widget, the outermost of them hold it too.
    """
    held = [0] * len(sections)
    for b, p in zip(blocks, prose):
        if p and not b.settled:
            held[b.section.number] += len(b.text)
    for s in reversed(sections[1:]):
        held[s.parent.number] += held[s.number]
    # Marks around each section, those that an article inside clears and the others.
    depths = [(0, 0)] * len(sections)
    for s in sections[1:]:
        cleared, lasting = depths[s.parent.number]
        cleared, lasting = cleared * ("form" not in s.clears), lasting * ("wrapper" not in s.clears)
        counts = bool(s.mark) and not 0 < held[0] == held[s.number]
        depths[s.number] = cleared + (counts and s.mark in ("form", "notice")), lasting + (counts and s.mark in ("beside", "wrapper"))
    depth = [sum(depths[b.section.number]) for b in blocks]
    texts: Counter[int] = Counter()
    for b, d in zip(blocks, depth):
        if not b.settled and not b.links:
            texts[d] += len(b.text)
    outside, least, enough = 0, 0, LEAST * texts.total()
    for least in sorted(texts):
        outside += texts[least]
        if outside >= enough:
            break
    return [b.settled or d > least for b, d in zip(blocks, depth)]


def _nearest(blocks: list[Block], decided: list[bool | None], step: int) -> list[tuple[int, int, bool] | None]:
    """For each block the sections in common with the decided one before it (after it for ``step`` -1), its distance and label."""
    found: list[tuple[int, int, bool] | None] = [None] * len(blocks)
    last = None
    for i in range(len(blocks))[::step]:
        if last is not None:
            # Two blocks share the sections that all blocks from the one to the other share.
            shared = min(last[0], blocks[i if step > 0 else i + 1].shared)
            found[i] = last = (shared, last[1] + 1, last[2])
        if decided[i] is not None:
            last = (EVERY, 0, decided[i])
    return found


def classify(blocks: list[Block], sections: list[Section]) -> None:
    """Set ``content`` on every block in two passes; a page on which nothing is decided is all content."""
    prose = find_prose(blocks)
    boilerplate = find_boilerplate(blocks, sections, prose)
    for b, p, spare in zip(blocks, prose, boilerplate):
        if spare or b.links or b.asks and not p:
            b.content = False
        elif p:
            b.content = True
    decided = [None if spare or b.asks and not b.content else b.content for b, spare in zip(blocks, boilerplate)]
    for b, *near in zip(blocks, _nearest(blocks, decided, 1), _nearest(blocks, decided, -1)):
        if b.content is None:
            # Most sections in common, then fewest blocks between, then content.
            best = min(filter(None, near), default=(0, 0, True), key=lambda n: (-n[0], n[1], not n[2]))
            b.content = best[2]


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, joined by a space; empty if there are none."""
    blocks, sections = page_blocks(html or "")
    classify(blocks, sections)
    return " ".join(b.text for b in blocks if b.content)


def main_text_column() -> Callable[[Column], Column]:
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return run


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    A null or empty page, and one without content, has an empty text.
    Repeated rows each get a result; other columns are ignored.
    """
    rows = pages.select("page_id", "url", main_text_column()(F.col("html").cast("string")).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("bigint"))
