"""The visible text of web pages, laid out as a reader sees it.

A tree builder closes elements the way browsers do where their end tags are
left out.  Hidden elements vanish, blocks start lines of their own, list items
get their marks, and the cells of a table line up in columns.  Where a table
lays out a page, with long texts beside each other, its cells are read one after
the other like any other blocks.

Style rules count if they hold on every screen and select by tag, id, class and
elements around; of several for one element the one that browsers prefer
decides.  Rules with other selectors are left out, so their elements show.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.llm.common import map_rows

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content no browser shows as text.
UNSEEN = frozenset("head script style template title noscript iframe object audio video canvas datalist svg".split())
#: Elements that start a line of their own; those in SPACED also keep a blank line around them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset".split())
BLOCK = SPACED | frozenset("""html body div section article aside header footer nav main address form li dt dd tr
    caption figcaption details summary dialog legend hr option thead tbody tfoot""".split())
#: What an opening tag closes if it is still open, and the elements that such an end can't reach across.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}), "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, set()),
}
#: Elements a stray end tag or an implied end never reaches across.
SCOPES = frozenset({"table", "td", "th", "caption", "html"})
ENDS_PARAGRAPH = BLOCK - {"tr", "option", "thead", "tbody", "tfoot", "caption", "html", "body", "legend", "summary"}
#: Lines wider than this don't widen their column.
COLUMN = 40
#: Lists nested so deeply that their lines would start further right aren't indented any more.
DEEPEST_INDENT = 80
#: The most columns a cell may span in HTML.
WIDEST_SPAN = 1000
SHOWING = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.I)
#: Comments and strings of a style sheet, and its text up to each brace.
UNREAD_STYLE = re.compile(r"""/\*.*?(?:\*/|$)|"[^"\n]*"|'[^'\n]*'""", re.S)
BRACE = re.compile(r"([^{}]*)([{}])")
#: One step of a selector: a tag, classes and an id in any order; and the parts of it.
STEP = re.compile(r"(?:[\w-]+|\*)?(?:[.#][\w-]+)*")
STEP_PARTS = re.compile(r"[.#]?[\w-]+|\*")
BLANKS = re.compile(r"[ \t\n\r\f]+")


def on_screen(media: str) -> bool:
    """Whether a list of media queries holds on every screen, whatever its size."""
    queries = [" ".join(q.lower().split()) for q in media.split(",")]
    return any(q in ("", "all", "screen", "only screen", "only all", "not print") for q in queries)


def screen_rules(css: str):
    """Selectors and declarations of the rules of a style sheet that hold on every screen."""
    open_blocks: list[tuple[str, bool]] = []
    for text, brace in BRACE.findall(UNREAD_STYLE.sub(" ", css)):
        if brace == "{":
            head = text.rsplit(";", 1)[-1].strip()
            around, live = open_blocks[-1] if open_blocks else ("@", True)
            live = live and around.startswith("@")
            if head.startswith("@"):
                name, _, query = head[1:].replace("(", " (", 1).partition(" ")
                live = live and (on_screen(query) if name.lower() == "media" else name.lower() in ("supports", "layer"))
            open_blocks.append((head, live))
        elif open_blocks:
            head, live = open_blocks.pop()
            if live and not head.startswith("@"):
                yield head, text


class Rule(NamedTuple):
    """A declaration that hides or shows the elements with all ``names`` inside those of ``around``."""

    names: frozenset[str]
    around: int | None  # which chain of outer elements is asked for
    name: str
    hides: bool
    weight: tuple


class StyleRules:
    """Which elements the style sheets of a page hide."""

    def __init__(self):
        self.by_name: dict[str, list[Rule]] = defaultdict(list)
        self.chains: dict[tuple[frozenset[str], ...], int] = {}
        self.order = 0

    def add(self, css: str):
        for selectors, body in screen_rules(css):
            declared = SHOWING.findall(body)
            for selector in re.sub(r"\([^)]*\)", "(", selectors).split(",") if declared else ():
                steps = selector.split()
                if not steps or not all(map(STEP.fullmatch, steps)):
                    continue
                *outer, names = (frozenset(p if p[0] in ".#" and len(p) > 1 else p.lower() for p in STEP_PARTS.findall(step))
                                 for step in steps)
                kinds = [part[0] for step in (*outer, names) for part in step if part != "*"]
                special = (0, kinds.count("#"), kinds.count("."), len(kinds) - kinds.count("#") - kinds.count("."))
                around = self.chains.setdefault(tuple(outer), len(self.chains)) if outer else None
                for name, value, important in declared:
                    self.order += 1
                    self.by_name[max(names, key=lambda n: (n[0] in ".#", n))].append(
                        Rule(names, around, name.lower(), hides(value), (bool(important), special, self.order)))

    def inside(self, names: set[str], matched: dict[int, int]) -> dict[int, int]:
        """How many steps of each chain an element and those around it match, from those around it alone."""
        more = {i: matched.get(i, 0) + 1 for chain, i in self.chains.items()
                if matched.get(i, 0) < len(chain) and chain[matched.get(i, 0)] <= names}
        return matched | more if more else matched

    def decide(self, names: set[str], matched: dict[int, int], style: str) -> dict[str, bool]:
        """For ``display`` and ``visibility``, where declared: whether the element is hidden."""
        best: dict[str, tuple[tuple, bool]] = {}
        lengths = {i: len(chain) for chain, i in self.chains.items()} if self.chains else {}
        found = [(r.name, r.weight, r.hides) for n in names for r in self.by_name.get(n, ())
                 if r.names <= names and (r.around is None or matched.get(r.around, 0) == lengths[r.around])]
        found += [(name.lower(), (bool(important), (1, 0, 0, 0), i), hides(value))
                  for i, (name, value, important) in enumerate(SHOWING.findall(style))]
        for name, weight, hidden in found:
            if name not in best or weight > best[name][0]:
                best[name] = weight, hidden
        return {name: hidden for name, (_, hidden) in best.items()}


def hides(value: str) -> bool:
    return value.lower() in ("none", "hidden", "collapse")


class Element:
    """An open element and its content so far: text, line breaks (None), lists of inline content, and blocks."""

    __slots__ = ("tag", "hidden", "unseen", "matched", "content", "number", "cells", "rows", "span", "long")

    def __init__(self, tag: str, hidden: bool = False, number: int | None = None, unseen: bool = False,
                 matched: dict[int, int] | None = None, span: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.number, self.span = tag, hidden, number, span
        self.unseen = unseen  # its own text doesn't show, though elements within may
        self.matched = matched or {}
        self.content: list = []
        self.cells: list[Element] = []  # of a table row
        self.rows: list[list[Element]] = []  # of a table
        self.long = False  # holds a table that was too wide for columns


class Block:
    """Content on lines of its own, with a blank line around it if ``spaced`` and a mark before its first line."""

    __slots__ = ("content", "spaced", "mark", "finished")

    def __init__(self, content: list, spaced: bool = False, mark: str = "", finished: bool = False):
        self.content, self.spaced, self.mark = content, spaced, mark
        self.finished = finished  # its content is lines to be left as they are


def lines_of(content: list) -> list[str]:
    """Lines of an element's content: runs of text joined with single spaces, blocks on lines of their own."""
    lines: list[str] = []
    text: list[str] = []
    gap = False
    lead = indent = ""  # before the next line, and before those after it

    def add(line: str):
        nonlocal gap, lead
        if gap and lines:
            lines.append("")
        lines.append(lead + line)
        gap, lead = False, indent

    def end_line(forced: bool = False):
        line = BLANKS.sub(" ", "".join(text)).strip(" ")
        text.clear()
        if line or forced:
            add(line)

    within = [(iter(content), None, None)]
    while within:
        parts, block, before = within[-1]
        for part in parts:
            if isinstance(part, str):
                text.append(part)
            elif part is None:
                end_line(forced=True)
            elif isinstance(part, list):
                within.append((iter(part), None, None))
                break
            else:
                end_line()
                within.append((iter(() if part.finished else part.content), part, (gap, lead, indent, len(lines))))
                gap = gap or part.spaced
                lead += part.mark
                if len(indent) < DEEPEST_INDENT:
                    indent += " " * len(part.mark)
                if part.finished:
                    for line in part.content:
                        add(line)
                break
        else:
            within.pop()
            if block:
                end_line()
                gap_before, lead_before, indent, count = before
                if len(lines) == count:
                    gap, lead = gap_before, lead_before
                else:
                    gap, lead = gap or block.spaced, indent
    end_line()
    return lines


def placed(rows: list[list[Element]]) -> list[list[tuple[int, Element]]]:
    """The cells of each row with the columns they start in, past cells that reach down from rows above."""
    taken: dict[int, int] = {}  # rows that a column is still taken for
    out = []
    for row in rows:
        column, cells, below = 0, [], {}
        for cell in row:
            while taken.get(column):
                column += 1
            cells.append((column, cell))
            across, down = cell.span
            if down > 1:
                below |= dict.fromkeys(range(column, column + across), down - 1)
            column += across
        taken = {c: n - 1 for c, n in taken.items() if n > 1} | below
        out.append(cells)
    return out


def table_content(table: Element) -> list[Block]:
    """Rows with their cells in common columns, or the cells one by one where they don't fit beside each other.

    They don't where the table has one column of text only, or where a row has
    a cell of several lines and a line wider than a column.
    """
    cells = [cell for row in table.rows for cell in row]
    if not table.long and max(map(len, table.rows), default=0) > 1:
        rows = [[(at, lines) for at, cell in row if (lines := lines_of(cell.content))] for row in placed(table.rows)]
        columns = sorted({at for row in rows for at, _ in row})
        table.long = any(max(len(lines) for _, lines in row) > 1 and any(len(line) > COLUMN for _, lines in row for line in lines)
                         for row in rows if row)
        if len(columns) > 1 and not table.long:
            return [Block(grid(rows, columns), finished=True)]
    return [Block(cell.content) for cell in cells]


def grid(rows: list[list[tuple[int, list[str]]]], columns: list[int]) -> list[str]:
    """Lines of table rows, given the column and lines of each cell."""
    widths = dict.fromkeys(columns, 0)
    for row in rows:
        for (at, lines), (after, _) in zip(row, row[1:]):
            if columns[bisect(columns, at):][:1] == [after]:
                widths[at] = max([widths[at], *(len(line) for line in lines if len(line) <= COLUMN)])
    starts, start = {}, 0
    for at in columns:
        starts[at] = start
        start += widths[at] + 2 if widths[at] else 0
    out = []
    for row in rows:
        for i in range(max((len(lines) for _, lines in row), default=0)):
            line = ""
            for at, lines in row:
                if i < len(lines) and lines[i]:
                    line = (line + "  " if line else "").ljust(starts[at]) + lines[i]
            out.append(line)
    return out


class PageText(HTMLParser):
    """Builds the element tree of a page and renders each element as it closes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("html")]
        self.counts = defaultdict(int, html=1)  # of open elements by tag: most implied ends have nothing to close
        self.styles = StyleRules()
        self.preformatted = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and self.counts[tag]:
            return
        if tag in ENDS_PARAGRAPH:
            self.end({"p"}, SCOPES)
        if tag in IMPLIED_END:
            self.end(*IMPLIED_END[tag])
        given = dict(attrs)
        if tag in VOID:
            self.void(tag, given)
            return
        around = self.open[-1]
        if tag in ("td", "th") and around.tag in ("table", "thead", "tbody", "tfoot"):
            self.counts["tr"] += 1
            around = Element("tr", unseen=around.unseen, matched=around.matched)
            self.open.append(around)
        hidden, unseen, matched = "hidden" in given or tag == "dialog" and "open" not in given, around.unseen, around.matched
        if self.styles.order or given.get("style"):
            names = {"*", tag, f"#{given.get('id')}", *(f".{c}" for c in (given.get("class") or "").split())}
            decided = self.styles.decide(names, matched, given.get("style") or "")
            hidden, unseen = decided.get("display", hidden), decided.get("visibility", unseen)
            matched = self.styles.inside(names, matched)
        hidden = hidden or tag in UNSEEN
        if self.open[-1].tag == "details" and tag != "summary" and self.open[-1].number == 0:
            hidden = True
        number = None
        if tag == "ol":
            number = int(given["start"]) if re.fullmatch(r"-?\d{1,9}", given.get("start") or "") else 1
        elif tag == "details":
            number = int("open" in given)
        elif tag == "style":
            number = int(on_screen(given.get("media") or ""))
        self.preformatted += tag == "pre"
        self.counts[tag] += 1
        span = (number_in(given.get("colspan"), WIDEST_SPAN), number_in(given.get("rowspan"), 65534)) if tag in ("td", "th") else (1, 1)
        self.open.append(Element(tag, hidden, number, unseen, matched, span))

    def updatepos(self, i, j):
        """Line numbers aren't used; counting them would take a pass over the page."""
        return j

    def void(self, tag, given):
        if tag == "br":
            self.open[-1].content.append(None)
        elif self.open[-1].unseen:
            return
        elif tag == "hr":
            self.open[-1].content.append(Block(["---"]))
        elif tag == "input" and (given.get("type") or "").lower() in ("submit", "button", "reset"):
            self.open[-1].content.append(f" {given.get('value') or ''} ")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in VOID:
            self.end({tag}, SCOPES - {tag} if tag not in ("table", "html", "body") else set())

    def handle_data(self, data):
        top = self.open[-1]
        if top.tag == "details" and top.number == 0 or top.unseen and top.tag != "style":
            return
        elif self.preformatted:
            lines = data.replace("\r\n", "\n").split("\n")
            for i, line in enumerate(lines):
                if i:
                    top.content.append(None)
                top.content.append(line.replace("\t", "    ").replace(" ", " "))
        else:
            top.content.append(data)

    def end(self, tags, barriers):
        """Close the innermost of ``tags`` and all within it, unless a barrier stands between."""
        if not any(map(self.counts.__getitem__, tags)):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self.finish()
                return
            if self.open[i].tag in barriers:
                return

    def finish(self):
        """Render the innermost open element into the one around it."""
        element = self.open.pop()
        self.counts[element.tag] -= 1
        self.preformatted -= element.tag == "pre"
        if element.tag == "style" and element.number:
            self.styles.add("".join(filter(None, element.content)))
        if element.hidden:
            return
        around, tag = self.open[-1], element.tag
        around.long = around.long or element.long
        if tag in ("td", "th"):
            row = next((e for e in reversed(self.open) if e.tag in ("tr", "table")), around)
            if row.tag == "tr":
                row.long = row.long or element.long
                row.cells.append(element)
                return
        if tag == "tr" and element.cells:
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table:
                table.long = table.long or element.long
                table.rows.append(element.cells)
                return
            element.content += [Block(cell.content) for cell in element.cells]
        if tag not in BLOCK:
            around.content.append(element.content)
            return
        if tag == "table":
            element.content += table_content(element)
            around.long = around.long or element.long
        mark = "  " if tag == "dd" else ""
        if tag == "li":
            mark = "- "
            if around.tag == "ol":
                mark, around.number = f"{around.number}. ", around.number + 1
        nested = tag in ("ul", "ol") and around.tag in ("li", "ul", "ol")
        around.content.append(Block(element.content, tag in SPACED and not nested, mark))

    def text(self) -> str:
        while len(self.open) > 1:
            self.finish()
        return "\n".join(line.rstrip() for line in lines_of(self.open[0].content)).replace(" ", " ").strip("\n")


def number_in(value: str | None, most: int) -> int:
    """A span as browsers read it: 1 where it is missing or no number."""
    return min(max(int(value), 1), most) if re.fullmatch(r"\d{1,9}", value or "") else 1


def page_text(html: str | None) -> str:
    """All visible text of a page; an empty string for an empty, missing or wholly hidden one."""
    parser = PageText()
    parser.feed(html or "")
    parser.close()
    return parser.text()


def visible_text(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """``page_id``, ``text``, ``n_chars`` and ``n_lines`` for every row of ``pages``.

    Null and empty pages have an empty text.  Rows that repeat an id are
    rendered one by one.
    """
    def rows(part):
        out = []
        for page, source in zip(part.column("page_id").to_pylist(), part.column("html").to_pylist()):
            text = page_text(source)
            out.append((page, text, len(text), text.count("\n") + 1 if text else 0))
        return out

    source = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(html).cast("string").alias("html"))
    return map_rows(source, "page_id long, text string, n_chars long, n_lines long", rows, text="html")
