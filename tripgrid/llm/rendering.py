"""The text that a web page shows, laid out as a reader sees it."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Set
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.blocks import text_blocks

TAG_START = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
TAG_NAME = re.compile(r"[^\s/>]+")
TAG_MARK = re.compile("[\"'>]")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
SPAN = re.compile(r"\s*([0-9]{1,5})")
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

# Elements by how HTML treats them.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe noframes xmp".split())
HIDDEN = frozenset("head script style template noscript iframe noframes title datalist object audio video canvas".split())
# Formulas and drawings, and what they hold but do not show.
DRAWN = frozenset({"svg", "math"})
UNDRAWN = frozenset("annotation annotation-xml mphantom clippath defs desc marker mask metadata pattern symbol".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
BLOCKS = APART | frozenset("address article aside body center dd details div dt fieldset figcaption footer form header html legend li main menu nav option section summary tr caption".split())
# An opening tag ends these elements if they are open, up to the nearest of the borders.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **{tag: ({"tr", "td", "th", "caption"}, {"table"}) for tag in ("tbody", "thead", "tfoot")}, "body": ({"head"}, {"html"}),
}
CELL_BORDERS = frozenset({"td", "th", "table", "caption"})

# Limits of the layout; no text is left out beyond them. Elements nested deeper than
# this become plain blocks side by side, and lists are indented no further.
DEEPEST = 200
INDENT = 64
# Cells wider than this, or further to the right, do not move those of other rows.
CELL_WIDTH, LINE_WIDTH = 80, 400
# The most columns and rows that HTML lets a cell span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


class Node:
    __slots__ = ("children", "attributes", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag, self.attributes, self.children = tag, attributes, []


def is_hidden(node: Node) -> bool:
    a = node.attributes
    return node.tag in HIDDEN or "hidden" in a or (node.tag == "input" and a.get("type", "").lower() == "hidden") or bool(UNSEEN.search(a.get("style", "")))


class OpenNodes:
    """Elements still open, with the places of each tag, so that closing one never searches them."""

    def __init__(self, root: Node) -> None:
        self.nodes, self.places = [root], defaultdict(list)
        # Where the content of each goes: beyond the deepest level, to the last element above it.
        self.holders = [root]

    def add(self, content: Node | str) -> None:
        self.holders[-1].children.append(content)

    def open(self, node: Node) -> None:
        flat = len(self.nodes) > DEEPEST and not is_hidden(node)
        if flat:
            self.end_line(node)
        else:
            self.add(node)
        self.places[node.tag].append(len(self.nodes))
        self.nodes.append(node)
        self.holders.append(self.holders[-1] if flat else node)

    def end_line(self, node: Node) -> None:
        """Stand in for the start or end of an element that lies too deep."""
        if node.tag in BLOCKS or node.tag in ("td", "th"):
            self.add(Node("div", {}))

    def innermost(self, tags: Set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def close(self, tags: Set[str], borders: Set[str], every: bool = False) -> None:
        """End the innermost open element of ``tags``, or all of them, this side of the borders."""
        border = self.innermost(borders)
        inside = [self.places[t][bisect_right(self.places[t], border) if every else -1] for t in tags if self.places[t] and self.places[t][-1] > border]
        if inside:
            first = min(inside) if every else max(inside)
            while len(self.nodes) > first:
                node = self.nodes.pop()
                self.places[node.tag].pop()
                if self.holders.pop() is not node:
                    self.end_line(node)


def tag_ends(html: str) -> tuple[list[int], list[int]]:
    """Places of all quotes and ``>``, and where a tag ends that meets each outside quotes (-1: nowhere)."""
    marks = [m.start() for m in TAG_MARK.finditer(html)]
    ends, following = [-1] * (len(marks) + 1), {}
    for k in range(len(marks) - 1, -1, -1):
        mark = html[marks[k]]
        if mark == ">":
            ends[k] = marks[k]
            continue
        if mark in following:
            ends[k] = ends[following[mark] + 1]
        following[mark] = k
    return marks, ends


def build_tree(html: str) -> Node:
    """The page's elements with end tags supplied where HTML lets authors omit them.

    Takes time in proportion to the page, however broken it is.
    """
    root = Node("", {})
    opened = OpenNodes(root)
    marks, ends = tag_ends(html)
    text_from = at = 0

    def add_text(until: int) -> None:
        if until > text_from:
            text = unescape(html[text_from:until])
            first = opened.nodes[-1].tag == "pre" and not opened.nodes[-1].children
            opened.add(text.removeprefix("\n") if first else text)

    while m := TAG_START.search(html, at):
        at = m.end()
        if m[0][1] in "!?":
            add_text(m.start())
            close = "-->" if m[0] == "<!--" else ">"
            end = html.find(close, at)
            text_from = at = len(html) if end < 0 else end + len(close)
            continue
        end = ends[bisect_left(marks, at)]
        if end < 0:
            # Not a tag, as it never ends.
            continue
        add_text(m.start())
        name = TAG_NAME.match(html, at - 1, end)
        text_from = at = end + 1
        tag, rest = name[0].lower(), html[name.end() : end]
        if m[0][1] == "/":
            opened.close({tag}, frozenset() if tag in ("table", "body", "html") else CELL_BORDERS - {tag})
            continue
        if tag in IMPLIED:
            opened.close(*IMPLIED[tag], every=True)
        elif tag in BLOCKS:
            opened.close({"p"}, CELL_BORDERS)
        node = Node(tag, {a[1].lower(): unescape(a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(rest)})
        if tag in VOID or (rest.endswith("/") and (tag in DRAWN or opened.innermost(DRAWN) > opened.innermost({"foreignobject"}))):
            # Apart from the void ones, only formulas and drawings have elements that end themselves.
            opened.add(node)
        elif tag in RAW:
            opened.add(node)
            end_tag = re.compile(rf"</{re.escape(tag)}\s*>|\Z", re.I).search(html, at)
            node.children.append(html[at : end_tag.start()])
            text_from = at = end_tag.end()
        else:
            opened.open(node)
    add_text(len(html))
    return root


class Page:
    """Lines written so far; blank lines between blocks never pile up."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent, self.mark, self.gap = 0, "", False

    def add(self, text: str) -> None:
        if text:
            self.line.append(text)

    def write(self, text: str, kept: bool) -> None:
        if kept:
            first, *rest = text.split("\n")
            self.add(first)
            for x in rest:
                self.end(True)
                self.add(x)
            return
        words = " ".join(text.split())
        if text[:1].isspace() and self.line and not self.line[-1].endswith(" "):
            self.add(" ")
        self.add(words + " " * bool(words and text[-1:].isspace()))

    def end(self, kept: bool = False) -> None:
        """End the line; an empty one counts only where line ends are ``kept``."""
        text = "".join(self.line).rstrip()
        if text or kept:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append((" " * min(self.indent - len(self.mark), INDENT) + self.mark + text).rstrip())
            self.gap, self.mark = False, ""
        self.line = []


class Cell:
    __slots__ = ("across", "down", "lines")

    def __init__(self, node: Node, lines: list[str]) -> None:
        self.across, self.down = self.span(node, "colspan", MOST_COLUMNS), self.span(node, "rowspan", MOST_ROWS)
        self.lines = lines

    @staticmethod
    def span(node: Node, name: str, most: int) -> int:
        m = SPAN.match(node.attributes.get(name, ""))
        if m and name == "rowspan" and int(m[1]) == 0:
            # Down to the end of the table.
            return most
        return min(max(int(m[1]), 1), most) if m else 1


def _placed(rows: list[list[Cell]]) -> Iterator[list[tuple[int, int, list[str]]]]:
    """First column, column after the last, and lines of each cell, beside those that reach down from above."""
    above: dict[int, tuple[int, int]] = {}
    for y, row in enumerate(rows):
        x, placed = 0, []
        for cell in row:
            while x in above and above[x][1] > y:
                x = above[x][0]
            placed.append((x, x + cell.across, cell.lines))
            if cell.down > 1:
                above[x] = (x + cell.across, y + cell.down)
            x += cell.across
        yield placed


def _aligned(rows: list[list[Cell]]) -> Iterator[str]:
    """Table rows with cells of a column below each other."""
    if all(len(row) < 2 and all(cell.down == 1 for cell in row) for row in rows):
        yield from (line for row in rows for cell in row for line in cell.lines)
        return
    placed = list(_placed(rows))
    # Only columns in which some cell starts take up room.
    columns = sorted({x for row in placed for x, _, _ in row})
    widths = [0] * len(columns)
    cells = [[(bisect_left(columns, x), bisect_left(columns, end), lines) for x, end, lines in row] for row in placed]
    # Cells across several columns widen the last of them where they need more.
    for first, end, lines in sorted((cell for row in cells for cell in row), key=lambda c: c[1] - c[0]):
        width = min(max(map(len, lines), default=0), CELL_WIDTH)
        widths[end - 1] = max(widths[end - 1], width - sum(widths[first : end - 1]) - 2 * (end - 1 - first))
    starts = [0]
    for width in widths:
        starts.append(min(starts[-1] + width + 2, LINE_WIDTH))
    for row in cells:
        written: list[tuple[list[str], int]] = []
        for first, _, lines in row:
            for k, text in enumerate(lines):
                if k == len(written):
                    written.append(([], 0))
                parts, length = written[k]
                if text:
                    gap = max(starts[first] - length, 2 if length else 0)
                    parts.append(" " * gap + text)
                    written[k] = parts, length + gap + len(text)
        yield from ("".join(parts) for parts, _ in written)


def render(html: str) -> str:
    """All visible text of a page: paragraphs apart, lists marked and indented, table cells aligned."""
    page, pages, tables, counts = Page(), [], [], []
    kept = drawn = 0
    todo: list[tuple] = [(build_tree(html), False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            page.write(node, kept > 0)
            continue
        tag = node.tag
        if not leaving:
            if is_hidden(node) or (drawn and tag in UNDRAWN):
                continue
            if tag == "br":
                page.end(True)
                continue
            if tag == "img":
                page.write(node.attributes.get("alt", ""), False)
                continue
            if tag in ("td", "th"):
                pages.append(page)
                page = Page()
            elif tag in BLOCKS:
                page.end()
                page.gap |= tag in APART and not (tag in ("ul", "ol") and counts)
            if tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("ul", "ol"):
                counts.append(0 if tag == "ol" else None)
            elif tag == "li":
                if counts and counts[-1] is not None:
                    counts[-1] += 1
                page.mark = f"{counts[-1]}. " if counts and counts[-1] else "- "
                page.indent += len(page.mark)
            elif tag == "pre":
                kept += 1
            elif tag in DRAWN:
                drawn += 1
            elif tag == "text" and drawn:
                page.write(" ", False)
            todo.append((node, True))
            todo += [(x, False) for x in reversed(node.children)]
            continue
        if tag in ("td", "th"):
            page.end()
            if tables:
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append(Cell(node, page.lines))
                page = pages.pop()
            else:
                outer = pages.pop()
                outer.end()
                outer.lines += page.lines
                page = outer
            continue
        if tag in BLOCKS:
            page.end()
        if tag == "table":
            for line in _aligned(tables.pop()):
                page.add(line)
                page.end()
        elif tag in ("ul", "ol"):
            counts.pop()
        elif tag == "li":
            width = len(f"{counts[-1]}. ") if counts and counts[-1] else 2
            page.indent, page.mark = max(page.indent - width, 0), ""
        elif tag == "pre":
            kept -= 1
        elif tag in DRAWN:
            drawn -= 1
        elif tag == "text" and drawn:
            page.write(" ", False)
        page.gap |= tag in APART and not (tag in ("ul", "ol") and counts)
    page.end()
    return "\n".join(page.lines)


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "html"):
        texts = [None if x is None else render(x) for x in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])


def render_pages(pages: DataFrame) -> DataFrame:
    """Visible text of every page.

    Needs ``page_id`` and ``html``. Returns a row per input row: ``page_id`` and
    ``text``, null for null html and empty for pages that show nothing. Broken
    markup is read as far as it goes. Repeated rows are rendered each; an empty
    table gives none.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "html").mapInArrow(_render, "page_id long, text string")
