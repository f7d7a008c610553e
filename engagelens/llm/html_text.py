"""Render web pages as text the way a reader sees them.

A small tree builder closes tags that HTML lets authors leave out and skips what
a browser would not show.  Blocks are set apart, list items get their bullets or
numbers, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNSEEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "datalist", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Blocks with an empty line around them, and blocks that only start a new line.
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section", "blockquote", "pre", "ul", "ol", "dl", "table", "hr",
         "figure", "form", "fieldset", "nav", "header", "footer", "main", "aside"}
LINES = {"div", "li", "dt", "dd", "tr", "address", "figcaption", "legend", "option", "caption", "body", "html", "details",
         "summary"}
#: An opening tag ends these elements, if one is open inside the nearest of the others.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}), "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
} | {tag: ({"p"}, {"td", "th", "li", "table", "button"}) for tag in APART | {"div", "address"}}
#: What may stand in a head; any other tag, and text, ends a head that is still open.
IN_HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "noframes", "template"}
HIDING = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
NEW_LINE, NEW_BLOCK = 1, 2


#: Keeps a space of preformatted text from being merged.
FIXED_SPACE = "\0"


@dataclass
class Element:
    """An open element with the list its content goes to.

    ``parts`` holds pieces of text, and numbers that ask for a new line or an
    empty line.  List items and table cells have a list of their own, all others
    write to that of their parent.  Nothing inside a ``hidden`` element shows;
    inside an ``unseen`` one, an element can make itself visible again.
    """

    tag: str
    hidden: bool
    unseen: bool
    parts: list[str | int]
    rows: list[list[str]] = field(default_factory=list)
    items: int = 0


def lay_out(parts: list[str | int]) -> str:
    """Join pieces of text; of several breaks in a row the largest counts."""
    out: list[str] = []
    gap = 0
    for part in parts:
        if isinstance(part, int):
            gap = max(gap, part)
            continue
        if gap or not out or out[-1].endswith(" "):
            part = part.lstrip(" ")
        if part:
            if gap and out:
                out += [out.pop().rstrip(" "), "\n" * gap]
            out.append(part)
            gap = 0
    return "".join(out).rstrip(" ")


def line_up(rows: list[list[str]]) -> str:
    """Table rows, each column as wide as its widest cell."""
    rows = [[" ".join(cell.split()) for cell in row] for row in rows if any(row)]
    columns = max(map(len, rows), default=0)
    widths = [0] * columns
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], len(cell))
    return "\n".join(" | ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in rows)


class Page(HTMLParser):
    """Builds the tree of open elements and lays out each one as it closes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, [])]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag's open elements

    def innermost(self, tags: set[str]) -> int:
        """Index of the innermost open element with one of the tags, else 0."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def nearest(self, tags: set[str], within: set[str]) -> int:
        """The innermost element with one of the tags, or 0 if one of ``within`` is open inside it."""
        found = self.innermost(tags)
        return found if found >= self.innermost(within) else 0

    def gap(self, tag: str) -> int | str:
        """The break around a tag; a list inside a list item only starts a new line."""
        if tag in {"ul", "ol"} and self.nearest({"li"}, {"td", "th"}):
            return NEW_LINE
        return NEW_BLOCK if tag in APART else NEW_LINE if tag in LINES or tag == "br" else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        if tag in IMPLIED and (i := self.nearest(*IMPLIED[tag])):
            self.close_from(i)
        parent, given = self.open[-1], dict(attrs)
        style = given.get("style") or ""
        hidden = parent.hidden or tag in UNSEEN or "hidden" in given or bool(HIDING.search(style))
        visibility = VISIBILITY.findall(style)
        unseen = visibility[-1].lower() != "visible" if visibility else parent.unseen
        if not hidden:
            parent.parts.append(self.gap(tag))
        if tag not in VOID:
            own = tag in {"li", "td", "th", "table"}
            self.places[tag].append(len(self.open))
            self.open.append(Element(tag, hidden, unseen, [] if own else parent.parts))
            if tag == "tr" and (i := self.nearest({"table"}, set())):
                self.open[i].rows.append([])

    def handle_endtag(self, tag: str) -> None:
        inner = set() if tag in {"table", "tr", "td", "th", "tbody", "thead", "tfoot"} else {"td", "th"}
        if i := self.nearest({tag}, inner):
            self.close_from(i)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not SPACE.fullmatch(data):
            self.close_from(len(self.open) - 1)
        if not self.open[-1].hidden and not self.open[-1].unseen:
            kept = self.nearest({"pre", "textarea"}, {"td", "th", "li"})
            self.open[-1].parts.append(data.replace(" ", FIXED_SPACE) if kept else SPACE.sub(" ", data))

    def close_from(self, index: int) -> None:
        """Close the element at ``index`` and all inside it, innermost first."""
        while len(self.open) > index:
            done = self.open.pop()
            self.places[done.tag].pop()
            if done.hidden:
                continue
            to = self.open[-1].parts
            if done.tag == "li":
                of = self.open[self.nearest({"ul", "ol"}, set())]
                of.items += 1
                mark = "" if done.unseen else f"{of.items}. " if of.tag == "ol" else "- "
                to += [NEW_LINE, mark + re.sub(r"\n(?=[^\n])", "\n" + " " * len(mark), lay_out(done.parts))]
            elif done.tag in {"td", "th"}:
                table = self.open[self.nearest({"table"}, set())]
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(lay_out(done.parts))
            elif done.tag == "table":
                to += [lay_out(done.parts), NEW_LINE, line_up(done.rows)]
            to.append(self.gap(done.tag))

    def text(self) -> str:
        self.close_from(1)
        root = self.open[0]
        loose = [NEW_LINE, line_up(root.rows)] if root.rows else []  # cells outside any table
        return lay_out(root.parts + loose).replace(FIXED_SPACE, " ").strip("\n")


def render(html: str | None) -> str | None:
    """The visible text of one page; null stays null, an empty page is empty."""
    if html is None:
        return None
    page = Page()
    page.feed(html.replace(FIXED_SPACE, ""))
    page.close()
    return page.text()


def extract(pages: DataFrame) -> DataFrame:
    """page_id and visible text of every page."""
    @F.pandas_udf("string")
    def rendered(html: pd.Series) -> pd.Series:
        return html.map(render, na_action="ignore")

    return pages.select("page_id", rendered("html").alias("text"))
