"""The visible text of web pages, laid out as a reader sees it.

A tree builder opens and closes elements as browsers do, end tags that pages
leave out included.  Invisible elements say nothing; blocks stand on lines of
their own, list items get their marks and indents, table cells are aligned in
the columns and rows that they span.

Time and size grow with the page, however deep it is nested: indents stop
growing after ``DEEPEST`` levels, and tables that are nested deeper than
``TABLES`` or have more than ``COLUMNS`` columns are not aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.storage import widened

VOID = set("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title iframe object audio video canvas svg math datalist".split())
#: What a head can hold; any other start tag ends it.
IN_HEAD = set("base basefont bgsound link meta title noscript noframes style script template".split())
GONE = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
BLOCKS = SPACED | set("address article aside body center dd details dialog div dt figcaption footer form header hgroup html legend li main menu nav option section summary tr caption".split())

#: For a start tag: the elements it ends if they are open, and those beyond which it does not look.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "caption"}, {"tr", "table"}),
    "th": ({"td", "th", "caption"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}
ENDS |= {"thead": ENDS["tbody"], "tfoot": ENDS["tbody"]}
SCOPE = {"td", "th", "caption", "table", "li", "button", "object"}

# Layout marks inside a text: kept line end, kept space, start of a line, start of a paragraph, start (its sign follows) and end of an indent.
LINE, SPACE, BREAK, GAP, IN, BEGUN, OUT = "\x01\x02\x03\x04\x05\x06\x07"
MARKS = str.maketrans("", "", "\x00" + LINE + SPACE + BREAK + GAP + IN + BEGUN + OUT)
WIDEST, DEEPEST, TABLES, COLUMNS = 60, 32, 6, 40


def _laid_out(parts: list[str]) -> str:
    """Join parts: white space collapses, breaks in a row count once, kept spaces and line ends stay, indented lines move right."""
    text = re.sub(r"[ \t\r\n\f]+", " ", "".join(parts))
    text = re.sub(f"(?<=[{BEGUN}])[ {BREAK}{GAP}]+|(?<![ {BREAK}{GAP}])[ {BREAK}{GAP}]+(?=[{OUT}])", "", text)
    text = re.sub(f"(?<! ) ?[{BREAK}{GAP}][ {BREAK}{GAP}]*", lambda m: "\n\n" if GAP in m.group() else "\n", text)
    text = re.sub(f"(?<! ) ?{LINE} ?", "\n", text.strip(" \n")).replace(SPACE, " ")
    if IN not in text:
        return text
    out, indents, by, fresh = [], [], 0, False
    for piece in re.split(f"({IN}[^{BEGUN}]*{BEGUN}|{OUT}|\n)", text):
        if piece == OUT:
            by -= indents.pop()
        elif piece == "\n":
            out.append(piece)
            fresh = True
        elif piece:
            sign = piece[1:-1] if piece[0] == IN else piece
            out.append(" " * by + sign if fresh else sign)
            fresh = False
            if piece[0] == IN:
                indents.append(len(sign) if len(indents) < DEEPEST else 0)
                by += indents[-1]
    return "".join(out)


def _kept(text: str) -> str:
    return text.replace("\n", LINE).replace(" ", SPACE)


def _aligned(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of cells ``(text, columns, rows)`` in columns, two spaces apart; columns wider than ``WIDEST`` are not filled up."""
    placed, below, last = [], {}, 0
    for row in rows:
        line, at = [], 0
        for text, across, down in row:
            while below.get(at, 0):
                at += 1
            across = min(across, COLUMNS + 1)
            line.append((at, across, text.split("\n")))
            for k in range(at, at + across):
                below[k] = down
            at += across
        last = max(last, at)
        if last > COLUMNS:
            return "\n".join("  ".join(text.replace("\n", " ") for text, *_ in row) for row in rows)
        below = {k: n - 1 for k, n in below.items() if n > 1}
        placed.append(line)
    width = [0] * last
    for across in range(1, last + 1):  # narrow cells first: wide ones stretch their last column where needed
        for at, own, lines in (cell for line in placed for cell in line if cell[1] == across):
            wide = max(map(len, lines)) - sum(width[at : at + own - 1]) - 2 * (own - 1)
            width[at + own - 1] = max(width[at + own - 1], wide)
    starts = [0]
    for w in width:
        starts.append(starts[-1] + (w if w <= WIDEST else 0) + 2)
    out = []
    for line in placed:
        for i in range(max((len(lines) for *_, lines in line), default=0)):
            text = ""
            for at, _, lines in line:
                if i < len(lines) and lines[i]:
                    text = (text + "  " if len(text) + 2 > starts[at] and text else text.ljust(starts[at])) + lines[i]
            out.append(text)
    return "\n".join(out)


class _Element:
    """An open element; ``shown``: something inside can be seen, ``seen``: text right inside is, ``around``: ``shown`` of what it stands in."""

    __slots__ = ("tag", "shown", "seen", "visible", "around", "parts", "rows", "count", "pre", "span", "indented")

    def __init__(self, tag: str, parts: list[str], shown: bool = True, visible: bool = True, around: bool = True, pre: bool = False):
        self.tag, self.parts, self.shown, self.visible, self.around, self.pre = tag, parts, shown, visible, around, pre
        self.seen = shown and visible
        self.rows: list[list[tuple[str, int, int]]] = []
        self.count, self.span, self.indented = 0, (1, 1), False


def _number(given: str | None) -> int:
    return max(1, int(given[:5])) if (given or "").isdecimal() else 1


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", [])]
        self.places: dict[str, list[int]] = {"": [0]}

    def _last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element of ``tags``, -1 if there is none."""
        return max((found[-1] for t in tags if (found := self.places.get(t))), default=-1)

    def _end(self, tags: set[str], until: set[str]) -> None:
        """Close the nearest open element of ``tags``, and all inside it, unless one of ``until`` comes first."""
        k = self._last(tags)
        if k > 0 and k >= self._last(until):
            while len(self.open) > k:
                self._close()

    def _around(self, *tags: str) -> _Element | None:
        k = self._last(tags)
        return self.open[k] if k >= 0 else None

    def _gap(self, tag: str) -> str:
        """What separates a block from its neighbours; lists inside lists stand close."""
        return GAP if tag in SPACED and not (tag in ("ul", "ol") and self._around("li")) else BREAK

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            if tag in ("html", "head"):
                return
            self._close()
        if tag in BLOCKS and tag not in ("html", "body"):
            self._end({"p"}, SCOPE)
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in ("td", "th") and self._around("table") and self._around("tr", "table").tag != "tr":
            self.handle_starttag("tr", [])
        around, given = self.open[-1], dict(attrs)
        style = given.get("style") or ""
        # A closed <details> shows its first line only.
        shown = (around.around if tag == "summary" and around.tag == "details" else around.shown) and tag not in UNSEEN and "hidden" not in given
        shown = shown and not GONE.search(style) and (tag != "dialog" or "open" in given)
        if tag == "br":
            if around.seen:
                around.parts.append(LINE)
        elif tag in BLOCKS and shown:
            around.parts.append(self._gap(tag))
        if tag in VOID:
            return
        visible = VISIBILITY.findall(style)
        visible = visible[-1].lower() == "visible" if visible else around.visible
        inside = shown and (tag != "details" or "open" in given)
        aligned = tag in ("td", "th", "table") and len(self.places.get("table", ())) < TABLES + (tag != "table")
        element = _Element(tag, [] if aligned else around.parts, inside, visible, shown, around.pre or tag in ("pre", "textarea"))
        if tag == "ol" and (given.get("start") or "").isdecimal():
            element.count = int(given["start"][:9]) - 1
        if tag in ("td", "th"):
            element.span = _number(given.get("colspan")), _number(given.get("rowspan"))
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(element)
        if tag == "tr" and inside and (table := self._around("table")):
            table.rows.append([])
        if element.seen and tag in ("li", "blockquote"):
            holder = self._around("ul", "ol", "menu") if tag == "li" else None
            if holder and holder.tag == "ol":
                holder.count += 1
            sign = "  " if tag == "blockquote" else f"{holder.count}. " if holder and holder.tag == "ol" else "- "
            element.parts.append(IN + _kept(sign) + BEGUN)
            element.indented = True

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "p" and not self._around("p"):
            self.open[-1].parts.append(GAP)
        elif tag == "br":
            self.open[-1].parts.append(LINE)
        else:
            self._end({tag}, SCOPE - {tag} if tag not in ("table", "ul", "ol", "body", "html", "tr", "tbody", "thead", "tfoot", "div") else set())

    def _close(self) -> None:
        element = self.open.pop()
        self.places[element.tag].pop()
        around = self.open[-1]
        if element.indented:
            element.parts.append(OUT)
        if not element.around:
            return
        if element.parts is not around.parts:
            text = _laid_out(element.parts)
            if element.tag == "table":
                text = "\n".join(x for x in (text, _aligned([row for row in element.rows if any(cell[0] for cell in row)])) if x)
            elif (table := self._around("table")) and table.rows and table.parts is not self.open[self._last(("table",)) - 1].parts:
                table.rows[-1].append((text, *element.span))
                return
            around.parts.append(_kept(text))
        if element.tag in BLOCKS:
            around.parts.append(self._gap(element.tag))
        elif element.tag in ("td", "th"):
            around.parts.append(" ")

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip(" \t\r\n\f"):
            self._close()
        element = self.open[-1]
        if element.seen:
            data = data.translate(MARKS).replace("\xa0", SPACE)
            element.parts.append(_kept(data.replace("\r\n", "\n")) if element.pre else data)


def visible_text(html: str | None) -> str:
    """All text that a reader of the page would see; empty for null or empty pages."""
    page = _Page()
    page.feed(html or "")
    page.close()
    while len(page.open) > 1:
        page._close()
    return _laid_out(page.open[0].parts)


def _texts(batches: Iterator[pa.RecordBatch], html: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([visible_text(batch.column(html)[i].as_py()) for i in range(batch.num_rows)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, found], [*map(str, range(batch.num_columns + 1))])


def extract(pages: DataFrame, into: str = "text") -> DataFrame:
    """``pages`` with the visible text of their ``html`` in ``into``; a column of that name is replaced.

    Null and empty pages have an empty text.  Every row is read by itself, so
    repeated rows give equal texts.
    """
    pages = pages.drop(into)
    return pages.mapInArrow(partial(_texts, html=pages.columns.index("html")), widened(pages, into, "string"))
