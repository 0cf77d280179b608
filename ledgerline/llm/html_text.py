"""Visible text of HTML pages, laid out as a browser would show it.

A tolerant parser builds the element tree: it closes elements that HTML lets
authors leave open (the head, paragraphs, list items, table cells, options) and
ignores stray end tags. Text and elements that stand in a table but outside its
cells and caption move in front of it. The tree is then rendered: hidden elements are skipped, white
space collapses outside preformatted text, blocks start on lines of their own
with a blank line between paragraphs, list items get marks, and table cells are
padded to aligned columns; a cell that spans columns is as wide as they are.

An element is hidden by its kind, its own style, or a simple rule of the page's
style sheets: one that names a tag, a class or an id and holds on every medium.

Defined results: NULL and empty pages have empty text; text outside any element
is kept; broken markup never fails, and declarations that HTML doesn't know are
comments. Extra columns are kept, but one with the new column's name is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title meta link object iframe select datalist desc defs symbol metadata".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = PARAGRAPHS | frozenset("html body div section article aside main nav header footer form fieldset address li dt dd tr caption details summary figcaption".split())
#: An opening tag on the left closes the open elements on the right, up to the nearest of the containers.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements that may stand in a head; any other closes it.
METADATA = frozenset("base basefont bgsound link meta title noscript noframes style script template head html".split())
SECTIONS = frozenset({"thead", "tbody", "tfoot"})
#: Parts of a table, and the open elements between it and them that stay open.
PARTS = {"caption": frozenset(), "colgroup": frozenset(), "col": frozenset({"colgroup"}), **dict.fromkeys(SECTIONS, frozenset()),
         "tr": SECTIONS, "td": SECTIONS | {"tr"}, "th": SECTIONS | {"tr"}}
#: Elements that hold only parts of a table, and those that hold its text.
FRAME, CELLS = SECTIONS | {"table", "tr"}, frozenset({"td", "th", "caption"})
CONTAINERS = frozenset({"table", "td", "th", "li", "dd", "div", "section", "article", "body", "button"})
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SHOWN = re.compile(r"display\s*:|visibility\s*:", re.I)
#: Parts of style sheets: comments and blocks that depend on the medium, rules, and the selectors that are followed.
NOT_ALWAYS = re.compile(r"/\*.*?\*/|@[^{};]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}", re.S)
RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
SELECTOR = re.compile(r"[a-z][a-z0-9]*|[a-z0-9]*[.#][\w-]+", re.I)


@dataclass
class Element:
    tag: str
    hidden: bool = False
    start: int = 1
    span: int = 1
    children: list = field(default_factory=list)
    text: str = ""  # of a table, once it is laid out


class TreeBuilder(HTMLParser):
    """Builds the tree of one page; ``open`` are the elements that are not closed yet."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.concealed: set[str] = set()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _read_styles(self, sheet: str) -> None:
        for selectors, style in RULE.findall(NOT_ALWAYS.sub("", sheet)):
            if SHOWN.search(style):
                named = {x for x in map(str.strip, selectors.split(",")) if SELECTOR.fullmatch(x)}
                self.concealed = self.concealed | named if INVISIBLE.search(style) else self.concealed - named

    def _is_concealed(self, tag: str, given: dict[str, str | None]) -> bool:
        names = [f".{x}" for x in (given.get("class") or "").split()] + [f"#{given.get('id')}"]
        return not self.concealed.isdisjoint([tag, *names, *(tag + x for x in names)])

    def _close(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while i > 1 and self.open[i - 1].tag in tags:
                    i -= 1
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def _table(self) -> int:
        """Place of the innermost open table, 0 without one."""
        return next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == "table"), 0)

    def _add(self, child: Element | str) -> None:
        """Add to the innermost open element, or in front of a table that can't hold the child."""
        table = self._table() if self.open[-1].tag in FRAME else 0
        if table and (child.strip() if isinstance(child, str) else child.tag not in PARTS and child.tag not in METADATA):
            self.open[table - 1].children.insert(-1, child)  # an open table is its parent's last child
        else:
            self.open[-1].children.append(child)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == tag == "head":
            return
        if self.open[-1].tag == "head" and tag not in METADATA or self.open[-1].tag == "colgroup" and tag != "col":
            self.open.pop()
        table = self._table() if tag in PARTS or tag in ("table", "form") else 0
        if table and tag in PARTS:
            keep = table + 1
            while keep < len(self.open) and self.open[keep].tag in PARTS[tag]:
                keep += 1
            del self.open[keep:]
        elif table and not any(e.tag in CELLS for e in self.open[table:]):
            if tag == "form":
                return
            del self.open[table:]
        elif tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in BLOCKS:
            self._close({"p"}, CONTAINERS)
        if tag == "body":
            self._close({"head"}, set())
        if tag in ("td", "th") and self.open[-1].tag in FRAME - {"tr"}:
            self.handle_starttag("tr", [])
        given = dict(attrs)
        hidden = tag in HIDDEN or "hidden" in given or bool(INVISIBLE.search(given.get("style") or "")) or self._is_concealed(tag, given)
        number, span = given.get("start") or "", given.get("colspan") or ""
        element = Element(tag, hidden, int(number) if re.fullmatch(r"-?[0-9]{1,9}", number) else 1,
                          min(1000, max(1, int(span))) if re.fullmatch("[0-9]{1,9}", span) else 1)
        self._add(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag == "table" or self.open[i].tag in CELLS and tag not in PARTS and tag != "table":
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "style":
            self._read_styles(data)
        if self.open[-1].tag in ("head", "colgroup") and data.strip():
            self.open.pop()
        self._add(data)


class Page:
    """Collects rendered text; ``gap`` is the number of line breaks owed before the next text."""

    def __init__(self):
        self.out: list[str] = []
        self.gap, self.space, self.mark = 0, False, ""

    def break_(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def write(self, text: str, keep: bool = False) -> None:
        words = text if keep else " ".join(text.split())
        if not words.strip("\n" if keep else None):
            self.space |= bool(text)
            return
        if self.gap:
            self.out.append("\n" * self.gap if self.out else "")
        elif self.out and (self.space or text[0].isspace()) and not keep:
            self.out.append(" ")
        self.out.append(self.mark + words)
        self.gap, self.mark, self.space = 0, "", text[-1].isspace()


def _rows(table: Element) -> Iterator[Element]:
    """Visible rows of a table, without those of tables inside it."""
    waiting = list(reversed(table.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, Element) and not child.hidden:
            if child.tag == "tr":
                yield child
            elif child.tag in SECTIONS:
                waiting += reversed(child.children)


def _table(table: Element) -> str:
    """Text of a table, whose inner tables are laid out already."""
    grid = []
    for row in _rows(table):
        cells, place = [], 0
        for cell in row.children:
            if isinstance(cell, Element) and cell.tag in ("td", "th") and not cell.hidden:
                cells.append((place, cell.span, " ".join(render(cell).split())))
                place += cell.span
        grid.append(cells)
    widths = [0] * max((cells[-1][0] + cells[-1][1] for cells in grid if cells), default=0)
    for place, span, text in (cell for cells in grid for cell in cells):
        if span == 1:
            widths[place] = max(widths[place], len(text))
    return "\n".join("  ".join(text.ljust(sum(widths[place:place + span]) + 2 * (span - 1)) for place, span, text in cells).rstrip()
                     for cells in grid if any(text for *_, text in cells))


def _lay_out_tables(root: Element) -> None:
    """Lay out all visible tables, inner ones first, so that no depth of nesting needs recursion."""
    tables, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if element.tag == "table":
            tables.append(element)
        waiting += [c for c in element.children if isinstance(c, Element) and not c.hidden]
    for table in reversed(tables):
        table.text = _table(table)


def render(root: Element) -> str:
    """Text of an element's contents, whose tables are laid out already."""
    page = Page()
    waiting: list[tuple] = [("in", child, root, False) for child in reversed(root.children)]
    counts: dict[int, int] = {}
    while waiting:
        step, node, parent, keep = waiting.pop()
        if step == "out":
            page.break_(2 if node.tag in PARAGRAPHS else 1)
            page.mark = "" if node.tag == "li" else page.mark
        elif isinstance(node, str):
            page.write(node, keep)
        elif node.hidden:
            continue
        elif node.tag == "br":
            page.gap, page.space = page.gap + 1 if page.gap < 2 else 2, False
        else:
            if node.tag in BLOCKS:
                page.break_(2 if node.tag in PARAGRAPHS else 1)
                waiting.append(("out", node, parent, keep))
            if node.tag == "li":
                counts[id(parent)] = number = counts.get(id(parent), parent.start - 1) + 1
                page.mark = f"{number}. " if parent.tag == "ol" else "- "
            if node.tag == "table":
                loose = [c for c in node.children if isinstance(c, str) or c.tag == "caption"]
                waiting += [("in", node.text, node, True)] if node.text else []
                waiting += [("in", c, node, False) for c in reversed(loose)]
            else:
                waiting += [("in", child, node, keep or node.tag == "pre") for child in reversed(node.children)]
    return "".join(page.out).strip("\n")


def extract(html: str | None) -> str:
    """Visible text of one page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _lay_out_tables(builder.root)
    return render(builder.root)


def add_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the visible text of every page."""

    @F.pandas_udf(T.StringType())
    def extracted(batch: pd.Series) -> pd.Series:
        return pd.Series([extract(x) for x in batch], dtype="object")

    return pages.withColumn(into, extracted(F.col(html)))
