"""Main text of web pages, by two passes over their blocks.

The first pass labels blocks by link density, stop-word density and length. The
second gives undecided blocks the label of their nearest decided neighbours.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from pitchspark.llm.batches import with_computed

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that it for was on are as with be at by this from or an not have what when "
    "le la les de des du et un une en est que qui dans pour par sur au aux avec pas ou il elle "
    "der die das und ist den dem ein eine nicht von mit zu auf für im als auch sich es "
    "el los las y se del una con por para su como más pero al lo no sus".split()
)
#: Elements whose content is no text of the page.
UNREAD = "script|style|title|noscript|template|textarea|select|option|button|svg|iframe|object|canvas|audio|video"
#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements for running text and its headings. The others hold labels and buttons as well.
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
#: Elements that can't hold main text.
ASIDE_ELEMENTS = frozenset("nav footer aside form menu dialog".split())
#: Words in a class, id or role that mark what stands around the main text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[/!?a-zA-Z][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """``section`` numbers the article, main part or page that the block belongs to; ``is_article`` is true for the first two."""

    text: str
    link_chars: int
    element: str
    section: int
    is_article: bool
    is_aside: bool
    main: bool | None = None


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE_ELEMENTS or (name == "header" and not in_article):
        return True
    values = (word for found in NAMES.finditer(attributes) for word in re.split(r"[^a-z]+", (found[1] or found[2] or found[3] or "").lower()))
    return name not in ("html", "body", "article", "main") and not ASIDE_NAMES.isdisjoint(values)


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without those that have no text."""
    blocks: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    opened: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # name, section, is_article, is_aside
    sections, in_link, at = 0, False, 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, len(" ".join(unescape("".join(links)).split())), *opened[-1]))
        parts.clear()
        links.clear()

    for found in MARKUP.finditer(html):
        parts.append(html[at : found.start()])
        if in_link:
            links.append(parts[-1])
        at = found.end()
        name = (found[3] or "").lower()
        if name == "a":
            in_link = not found[2]
        elif name in ("br", "td", "th"):
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            if found[2]:
                depth = next((depth for depth in range(1, len(opened)) if opened[-depth][0] == name), 0)
                if depth:
                    del opened[-depth:]
            else:
                if opened[-1][0] == "p":
                    opened.pop()
                _, section, article, aside = opened[-1]
                if name in ("article", "main"):
                    sections += 1
                    section, article = sections, True
                if name != "hr":
                    opened.append((name, section, article, aside or is_aside(name, found[4], article)))
    parts.append(html[at:])
    end_block()
    return blocks


def is_fluent(text: str, min_stop_density: float) -> bool:
    words = WORD.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) >= min_stop_density * len(words)


def label_blocks(blocks: list[Block], max_link_density: float, min_stop_density: float, min_chars: int) -> None:
    has_article = any(block.is_article for block in blocks)
    for block in blocks:
        if block.is_aside or block.link_chars > max_link_density * len(block.text):
            block.main = False
    long = [block for block in blocks if block.main is None and len(block.text) >= min_chars]
    # Where no long block has stop words, no list fits the language, and length decides alone.
    fluent = [block for block in long if is_fluent(block.text, min_stop_density)]
    for block in fluent or [block for block in long if block.is_article or not has_article]:
        block.main = True
    sections: dict[int, list[Block]] = {}
    for block in blocks:
        sections.setdefault(block.section, []).append(block)
    for members in sections.values():
        # Asides inside an article say nothing about the text around them, nor do those of a page with short blocks only.
        silent = members[0].is_article or not any(block.main for block in members)
        decided = [None if block.is_aside and silent else block.main for block in members]
        before, after = nearest(decided), nearest(decided[::-1])[::-1]
        for block, *sides in zip(members, before, after):
            if block.main is None:
                around = [side for side in sides if side is not None]
                # Outside an article, labels are main only between main blocks; a heading or paragraph of a page without one needs one neighbour.
                inherits = block.is_article or (not has_article and block.element in TEXT_ELEMENTS)
                block.main = (any(around) or not around) if inherits else all(sides)


def nearest(labels: list[bool | None]) -> list[bool | None]:
    """The last decided label up to each place."""
    last, found = None, []
    for label in labels:
        last = last if label is None else label
        found.append(last)
    return found


def main_text(html: str, max_link_density: float = 0.5, min_stop_density: float = 0.1, min_chars: int = 70) -> str:
    """The main blocks of a page, joined by an empty line."""
    blocks = page_blocks(html)
    label_blocks(blocks, max_link_density, min_stop_density, min_chars)
    return "\n\n".join(block.text for block in blocks if block.main)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page.

    Scripts, styles, menus, page headers and footers, sidebars, notices,
    adverts, forms and comments are left out. White space inside a block becomes
    one space and character references are decoded. A null or empty page has an
    empty text. Other columns pass through; one named ``text`` is replaced.
    """

    def extract(values: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(value.decode("utf-8", "replace")) for value in values.to_pylist()], pa.string())]

    return with_computed(pages, html, extract, "text string")
