"""Main text of web pages by two passes of rules over their blocks.

The first pass decides blocks by where they stand, how much of them is links, how long they are and, on
pages in a language whose stop words are listed, how many of their words are such. Length and links alone
decide in other languages. Short blocks that it can't decide take the label of the nearest decided blocks around them.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z) | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
HINTED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

#: Elements whose content isn't text of the page.
UNREAD = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object"}
#: Elements around text that isn't the article's.
AROUND = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu"}
#: Elements that hold the article.
MAIN = {"article", "main"}
#: Elements within a line; all others begin and end blocks.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Words in the class, id or role of elements that aren't the article's.
HINTS = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification overlay "
    "pager pagination popup promo promoted recommended related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription teaser toolbar widget".split()
)
MIN_LENGTH, MAX_LINKS = 70, 0.5
#: The commonest words of running text by language.
STOP_WORDS = {
    "de": set("als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in ist mit nach nicht oder sich sie sind so und von war werden wie wird zu zum zur".split()),
    "en": set("a all an and are as at be but by can for from had has have he her his i if in is it its not of on or she so that the their there they this to was we were which who will with would you".split()),
    "es": set("a al como con de del el en es esta este fue ha la las lo los más no o para pero por que se ser sin sobre son su sus también un una y ya".split()),
    "fr": set("a au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ont ou par pas plus pour qu que qui sa se ses son sont sur un une vous".split()),
}
#: The share of stop words from which a page's long blocks are in that language, and from which one of them is running text.
IN_LANGUAGE, RUNNING_TEXT = 0.3, 0.1
#: An element that holds the main text or heading, or a menu and a footer of its own, is the page, whatever its name says.
HOLDS_PAGE = ({"main"}, {"h1"}, {"nav", "footer"})
#: Elements that a visitor fills in; hidden ones hold what the server keeps.
FIELDS = {"input", "select", "textarea"}
HIDDEN_FIELD = re.compile(r"""\btype\s*=\s*["']?hidden""", re.IGNORECASE)


@dataclass(slots=True)
class Mark:
    """An element whose name or attributes say that it isn't the article's, and what it holds."""

    kind: str  # "sure", "form" or "hint"
    paragraphs: int = 0
    fields: int = 0
    holds: set[str] = field(default_factory=set)

    def stands(self) -> bool:
        """Whether the element's text is outside the article."""
        if self.kind == "sure":
            return True
        return not any(names <= self.holds for names in HOLDS_PAGE) and (self.kind == "hint" or self.paragraphs <= self.fields)


@dataclass(slots=True)
class Block:
    text: str
    linked: int  # characters inside links
    around: bool  # stands in a menu, footer, advert or the like
    main: int  # which article it stands in; 0 for none
    preformatted: bool


def read_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked, in_link, mains = 0, False, 0
    marked: list[tuple[Mark, ...]] = []  # for each block
    open_elements: list[tuple[str, tuple[Mark, ...], int]] = [("", (), 0)]  # name, marks, article

    def finish() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            _, marks, main = open_elements[-1]
            blocks.append(Block(text, linked, False, main, any(e[0] == "pre" for e in open_elements)))
            marked.append(marks)
            for mark in marks:
                mark.paragraphs += len(text) >= MIN_LENGTH and linked <= MAX_LINKS * len(text)
        parts.clear()
        linked = 0

    def close(names: set[str]) -> None:
        at = next((k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k][0] in names), 0)
        if at:
            del open_elements[at:]

    at = 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        if text := html.unescape(page[at : tag.start() if tag else len(page)]):
            parts.append(text)
            linked += in_link * len(text.strip())
        if not tag:
            break
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name == "a":
            in_link = not tag["end"]
        elif name == "br":
            parts.append(" ")
        if name in FIELDS and not tag["end"] and not HIDDEN_FIELD.search(tag["attributes"]):
            for mark in open_elements[-1][1]:
                mark.fields += 1
        if name in INLINE:
            continue
        finish()
        in_link = False
        if tag["end"]:
            close({name})
        elif name in UNREAD:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>]|\\Z)", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif name not in VOID:
            if open_elements[-1][0] == "p":
                open_elements.pop()
            _, marks, main = open_elements[-1]
            attributes = tag["attributes"]
            hints = {w for m in HINTED.finditer(attributes) for w in re.split(r"[^a-z]+", "".join(filter(None, m.groups())).lower())} if attributes else set()
            if name in AROUND - {"form"} or (name == "header" and not main) or (attributes and HIDDEN.search(attributes)):
                marks += (Mark("sure"),)
            elif name == "form":
                marks += (Mark("form"),)
            # An article's own names often list its topics; one inside another is a comment or a teaser.
            if not (name in MAIN and all(e[0] != "article" for e in open_elements)) and (hints & HINTS or (not main and "header" in hints)):
                marks += (Mark("hint"),)
            for mark in marks:
                mark.holds.add(name)
            if name in MAIN and not main:
                mains += 1
                main = mains
            if name != "body" and name != "html":
                open_elements.append((name, marks, main))
    finish()
    for block, marks in zip(blocks, marked):
        block.around = any(mark.stands() for mark in marks)
    return blocks


def _decide(block: Block, has_main: bool) -> bool | None:
    """First pass: whether the block is main text, or None if that isn't clear."""
    if block.around or has_main and not block.main or block.linked > MAX_LINKS * len(block.text):
        return False
    return True if len(block.text) >= MIN_LENGTH else None


def _drop_lists_of_names(blocks: list[Block], labels: list[bool | None]) -> None:
    """Unlabels long blocks almost without stop words before the first and after the last running text.

    These are menus, imprints and the like in plain text. Between running text they stay, as does preformatted text.
    """
    words = {k: re.findall(r"\w+", blocks[k].text.lower()) for k, label in enumerate(labels) if label and not blocks[k].preformatted}
    total = sum(map(len, words.values()))
    common = max(STOP_WORDS.values(), key=lambda stop: sum(w in stop for found in words.values() for w in found))
    shares = {k: sum(w in common for w in found) / max(1, len(found)) for k, found in words.items()}
    if sum(shares[k] * len(words[k]) for k in words) < IN_LANGUAGE * total or not total:
        return
    running = [k for k, share in shares.items() if share >= RUNNING_TEXT]
    for k in shares:
        labels[k] = running[0] <= k <= running[-1]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by a space.

    Where the page marks its articles, only blocks inside them count, all long ones whatever their words, and
    undecided blocks look no further than their own article. Without a decided block in reach a block is kept. An
    equal distance to text and to other content counts as text.
    """
    blocks = read_blocks(page or "")
    has_main = any(b.main and not b.around for b in blocks)
    labels = [_decide(b, has_main) for b in blocks]
    if not has_main:
        _drop_lists_of_names(blocks, labels)

    def nearest(order: range) -> list[tuple[float, bool]]:
        """For each block, how far the last decided one in this order is, and whether it isn't text."""
        found, last = [(float("inf"), False)] * len(blocks), {}
        for k in order:
            main = blocks[k].main
            if labels[k] is not None and not (has_main and blocks[k].around):
                last[main] = k
            if main in last:
                found[k] = abs(k - last[main]), not labels[last[main]]
        return found

    either = map(min, nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1)))
    return " ".join(b.text for b, label, (_, other) in zip(blocks, labels, either) if label or label is None and not other)


def _texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract_text(page: Column) -> Column:
    """The main text of each whole page; empty for NULL pages and pages without any."""
    return F.arrow_udf(_texts, "string")(page)
