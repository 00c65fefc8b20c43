"""The visible text of web pages, laid out as a reader sees it.

Tags are read into a stack of open elements that closes what HTML leaves implied, such as paragraphs,
list items and table cells. Text of hidden elements is left out. Blocks start on lines of their own,
paragraphs and headings are set off by a blank line, list items get their marker, and the cells of a
table column are aligned.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown.
HIDDEN = set("head title script style noscript template iframe object audio video canvas datalist".split())
#: Parts of drawings and formulas that are never shown.
HIDDEN_PARTS = set("defs desc metadata symbol annotation annotation-xml".split())
#: What may stand in a head; anything else ends it.
HEAD_CONTENT = set("head html base basefont bgsound link meta title style script noscript noframes template".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title iframe noscript xmp".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup html legend li main menu nav ol section summary table ul tr caption".split()
)
#: Other elements whose text stands on lines of its own.
LINES = set("text textarea select option optgroup".split())
#: Elements that keep blanks and line breaks.
KEPT = set("pre textarea xmp".split())
#: Blocks with a blank line before and after.
SPACED = set("p h1 h2 h3 h4 h5 h6 pre xmp ul ol dl table blockquote hr".split())
#: What an opening tag closes first, and the elements that stop the search.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
#: Wider columns hold page layout, not data, and are not padded.
MAX_PADDED = 60

#: A tag runs to the next ">" outside quoted values, or to the end of the page, and is read only once.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']\S*)))?")
_HIDING_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)
_NUMBER = re.compile(r"\s*(-?\d{1,9})")
_BLANKS = re.compile(r"[ \t\n\r\f]+")


def _attributes(rest: str) -> dict[str, str]:
    """Values by name of the attributes in a tag; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


class _Flow:
    """Text in lines; breaks between blocks are as wide as the widest one asked for."""

    def __init__(self) -> None:
        self._parts, self._breaks, self._space, self._marker = [], 0, False, ""

    def add(self, text: str, kept: bool = False) -> None:
        if kept:
            if text:
                self._start_line()
                self._parts.append(text)
            return
        words = _BLANKS.sub(" ", text)
        if words == " " or not words:
            self._space = self._space or bool(words)
            return
        self._space = self._space or words[0] == " "
        if not self._start_line() and self._space:
            self._parts.append(" ")
        self._parts.append(words.strip(" "))
        self._space = words[-1] == " "

    def _start_line(self) -> bool:
        fresh = self._breaks > 0 or not self._parts
        if self._parts:
            self._parts.append("\n" * self._breaks)
        if fresh:
            self._parts.append(self._marker)
            self._marker = ""
        self._breaks = 0
        return fresh

    def end_line(self, breaks: int = 1) -> None:
        self._breaks, self._space = max(self._breaks, breaks), False

    def line_feed(self) -> None:
        self._breaks, self._space = min(2, self._breaks + 1), False

    def mark(self, marker: str) -> None:
        self._marker = marker

    def text(self) -> str:
        return "".join(self._parts)


def _aligned(rows: list[list[str]]) -> str:
    """Table rows as lines, columns padded to their widest cell."""
    cells = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    widths: dict[int, int] = {}
    for row in cells:
        for n, lines in enumerate(row):
            widths[n] = max(widths.get(n, 0), *map(len, lines))
    padded = [width if width <= MAX_PADDED else 0 for _, width in sorted(widths.items())]
    lines = []
    for row in cells:
        for k in range(max(map(len, row))):
            line = "  ".join((c[k] if k < len(c) else "").ljust(padded[n]) for n, c in enumerate(row))
            lines.append(line.rstrip())
    return "\n".join(lines)


def _number(text: str, default: int) -> int:
    found = _NUMBER.match(text)
    return int(found[1]) if found else default


class _Table:
    """The cells of an open table; a cell that spans rows keeps its columns free below."""

    def __init__(self, outer: _Flow) -> None:
        self.outer, self.rows, self.cell = outer, [], (1, 1)
        self._taken: dict[int, int] = {}  # column: first row that is free again

    def add(self, text: str) -> None:
        if not self.rows:
            self.rows.append([])
        row, at = self.rows[-1], len(self.rows) - 1
        while self._taken.get(len(row), 0) > at:
            row.append("")
        columns, rows = self.cell
        for column in range(len(row), len(row) + columns) if rows > 1 else ():
            self._taken[column] = at + rows
        row += [text, *[""] * (columns - 1)]


class _Renderer:
    def __init__(self) -> None:
        self.flow = _Flow()
        self.open: list[tuple[str, bool, bool]] = []  # (name, hides, whether text around it is visible)
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` the elements of a name are
        self.hidden = self.kept = 0
        self.visible = True
        self.lists: list[int | None] = []
        self.tables: list[_Table] = []

    def text(self, text: str, escaped: bool = True) -> None:
        if self.hidden and text.strip():
            self._end_head()
        if not self.hidden and self.visible and text:
            self.flow.add(html.unescape(text) if escaped else text, kept=self.kept > 0)

    def _end_head(self) -> None:
        while self.open and self.open[-1][0] == "head":
            self._close()

    def start(self, name: str, rest: str) -> bool:
        """Open an element, unless it has no content."""
        if name not in HEAD_CONTENT:
            self._end_head()
        closes, stops = IMPLIED_ENDS.get(name, (set(), set()))
        if closes:
            self._close_any(closes, stops)
        if (name in BLOCKS or name in SPACED) and name != "html":
            self._close_any({"p"}, {"td", "th", "table", "li", "div", "body"})
        if name in VOID:
            if not self.hidden and name in ("br", "hr"):
                self.flow.line_feed() if name == "br" else self.flow.end_line(2)
            return False
        empty = rest.endswith("/")
        drawn = (empty or name in HIDDEN_PARTS) and (name in ("svg", "math") or bool(self.places["svg"] or self.places["math"]))
        if drawn and empty:
            return False
        attributes = _attributes(rest) if rest else {}
        style = attributes.get("style", "")
        hides = name in HIDDEN or drawn or "hidden" in attributes or bool(_HIDING_STYLE.search(style))
        hides = hides or (name == "dialog" and "open" not in attributes)
        self.places[name].append(len(self.open))
        self.open.append((name, hides, self.visible))
        if visibility := _VISIBILITY.findall(style):
            self.visible = visibility[-1].lower() == "visible"
        self.hidden += hides
        if self.hidden:
            return True
        self._block(name)
        if name in ("ul", "ol", "menu"):
            self.lists.append(_number(attributes.get("start", ""), 1) - 1 if name == "ol" else None)
        elif name == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] = _number(attributes.get("value", ""), self.lists[-1] + 1)
            number = self.lists[-1] if self.lists else None
            self.flow.mark("  " * (len(self.lists) - 1) + ("- " if number is None else f"{number}. "))
        elif name in KEPT:
            self.kept += 1
        elif name == "table":
            self.tables.append(_Table(self.flow))
        elif name == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif name in ("td", "th") and self.tables:
            # The most that browsers allow.
            columns, rows = (min(max(1, _number(attributes.get(span, ""), 1)), most) for span, most in (("colspan", 1000), ("rowspan", 65534)))
            self.tables[-1].cell = columns, rows
            self.flow = _Flow()
        return True

    def _block(self, name: str) -> None:
        if name in SPACED and not (name in ("ul", "ol") and self.lists):
            self.flow.end_line(2)
        elif name in BLOCKS or name in LINES:
            self.flow.end_line()

    def end(self, name: str) -> None:
        if name == "p" and not self.places["p"]:
            self.start("p", "")
        stops = {"table"} if name in ("td", "th", "tr", "li", "p", "div", "span") else set()
        self._close_any({name}, stops)

    def _close_any(self, names: set[str], stops: set[str]) -> None:
        """Close the innermost of ``names`` and all inside it, unless one of ``stops`` lies between."""
        at, stop = (max((self.places[name][-1] for name in some if self.places[name]), default=-1) for some in (names, stops))
        while at >= max(stop, 0) and len(self.open) > at:
            self._close()

    def _close(self) -> None:
        name, hides, self.visible = self.open.pop()
        self.places[name].pop()
        shown = not self.hidden
        self.hidden -= hides
        if not shown:
            return
        if name in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
        elif name == "li":
            self.flow.mark("")
        elif name in KEPT:
            self.kept -= 1
        elif name in ("td", "th") and self.tables:
            self.tables[-1].add(self.flow.text())
            self.flow = self.tables[-1].outer
        elif name == "table" and self.tables:
            table = self.tables.pop()
            self.flow = table.outer
            self.flow.end_line(2)
            self.flow.add(_aligned(table.rows), kept=True)
        self._block(name)


def visible_text(page: str) -> str:
    """The text that a page shows. Broken markup never fails; a tag left open ends with the page."""
    out, at = _Renderer(), 0
    while match := _MARKUP.search(page, at):
        out.text(page[at : match.start()])
        at, name = match.end(), (match["name"] or "").lower()
        if not name:
            continue
        if match["end"]:
            out.end(name)
            continue
        if out.start(name, match["rest"]) and name in RAW:
            close = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(page, at)
            end = close.start() if close else len(page)
            out.text(page[at:end], escaped=name != "xmp")
            at = end
    out.text(page[at:])
    while out.open:
        out._close()
    return out.flow.text().strip("\n")


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """All columns of ``pages`` but the markup, with its visible ``text``; null pages give null."""
    pages = pages.withColumnRenamed(column, "_markup").drop("text")
    schema = pages.drop("_markup").schema

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                text = [None if page is None else visible_text(page) for page in rows.column("_markup").to_pylist()]
                columns = [rows.column(f.name) for f in schema]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(text, pa.string())], [*schema.names, "text"])

    names = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema]
    return pages.mapInArrow(extract, ", ".join([*names, "text string"]))
