"""Main text of web pages, by markup and by differencing neighbouring pages.

Pages of one site share their furniture.  Markup settles most lines: what
stands in an ``article`` or ``main`` element is text, what stands in menus,
footers, forms, adverts or comment sections is not.  The lines that markup
leaves open are settled by differencing: every page that has some is paired
with the nearest page by URL path on the same host that is not a copy of it, the
lines of both are aligned by their longest common subsequence, and shared lines go.

Copies, such as print versions or one path with several query strings, share
their text as well as their furniture, so pages that have only copies keep their
open lines.  Differencing never touches lines inside an article.  Articles copied
to other pages would lose their text to it otherwise.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import materialize

ARTICLE, OPEN = "article", "open"
# Inside a form or an element marked as furniture, where an article may still follow.
WRAPPED = "wrapped"
# Elements whose content is never part of an article.
FURNITURE = frozenset(
    "aside button canvas datalist dialog footer form head header iframe menu nav noscript object script select style svg template textarea".split()
)
# Elements that begin a new line and end a paragraph; all others stand within a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li listing main menu nav ol optgroup option p plaintext pre search section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a head may hold; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags inside these never end an element outside.
SCOPES = frozenset("caption html object table td template th".split())
_ITEM_SCOPES = (BLOCKS | SCOPES) - {"address", "div", "p"}
_TABLE_SCOPES = frozenset(["table", "template"])
_ROW_PARTS = frozenset("tbody tfoot thead".split())
_CELLS = frozenset(["td", "th"])
# For a start tag, the open elements that it ends although their end tag is missing, and where the search for them stops.
_IMPLIED_ENDS = {
    "li": (frozenset(["li"]), _ITEM_SCOPES), **dict.fromkeys(["dd", "dt"], (frozenset(["dd", "dt"]), _ITEM_SCOPES)),
    "tr": (frozenset(["tr"]), _TABLE_SCOPES), **dict.fromkeys(_ROW_PARTS, (_ROW_PARTS, _TABLE_SCOPES)),
    **dict.fromkeys(_CELLS, (_CELLS, _TABLE_SCOPES | {"tr"})),
}
# Words that mark furniture where a class name or id begins or ends with them, as in "comment-list" or "user-comments".
_MARKING = (
    r"(?:ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|menu|modal|nav|navbar|navigation|newsletter|"
    r"popup|promo\w*|related|replies|share|sharing|sidebar|sponsor\w*|subscribe)"
)
_MARKED = re.compile(
    # These are common in names of an article's own parts, such as "entry-header", so they count as whole names only.
    r"(?<!\S)(?:(?:site[-_])?(?:banner|footer|header|notice|social|toolbar|widget)|"
    # Names such as "has-sidebar" or "no-ads" describe the layout around the text.
    rf"(?!(?:has|hide|no|not|with|without)[-_]|\S*layout)(?:{_MARKING}(?:[-_]\S*)?|\S*[-_]{_MARKING}))(?!\S)", re.IGNORECASE,
)
_ROLES = frozenset("banner navigation complementary contentinfo search form dialog alert menu menubar toolbar".split())
_SPACE = re.compile(r"\s+")
# Two pages are copies when so much of the shorter one's text, by characters, is in the other.
COPIED = 0.95


class _Lines(HTMLParser):
    """Collects a page's lines, each with the kind of place it stands in.

    Elements end where browsers end them: a missing ``</p>``, ``</li>`` or
    ``</head>`` is implied by what follows, and a stray end tag ends nothing outside
    its table cell.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.pieces: list[str] = []
        self.kind = OPEN  # where the current line stands
        # Open elements: name, what their content is, and whether they are within an article.
        self.stack: list[tuple[str, str | None, bool]] = []
        self.opened: Counter[str] = Counter()  # how often each name is on the stack

    def place(self) -> str | None:
        return self.stack[-1][1] if self.stack else OPEN

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.pieces)).strip()
        if text:
            self.lines.append((text, self.kind))
        self.pieces = []

    def end(self, names: frozenset[str], scopes: frozenset[str], alone: bool = False) -> None:
        """End the innermost open element of ``names`` with all it holds, or leave open the blocks it holds if ``alone``."""
        if not any(self.opened[name] for name in names):
            return
        held = False
        for depth in range(len(self.stack) - 1, -1, -1):
            name = self.stack[depth][0]
            if name in names:
                ended = slice(depth, depth + 1 if alone and held else None)
                self.opened.subtract(element[0] for element in self.stack[ended])
                del self.stack[ended]
                return
            if name in scopes:
                return
            held = held or name in BLOCKS

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack and self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self.end(frozenset(["head"]), SCOPES)
        if tag in BLOCKS:
            # Nothing inside a hidden button or advert breaks the line around it.
            if self.place() in (ARTICLE, OPEN) or tag in ("article", "main"):
                self.end_line()
            if tag in _IMPLIED_ENDS:
                self.end_implied(*_IMPLIED_ENDS[tag])
            self.end_implied(frozenset(["p"]), SCOPES | {"button"})
        elif tag == "br" and self.place() in (ARTICLE, OPEN):
            self.pieces.append(" ")
        if tag in VOID:
            return
        place = self.place()
        within = bool(self.stack) and self.stack[-1][2]
        values = dict(attrs)
        marks = f"{values.get('class') or ''} {values.get('id') or ''}"
        marked = bool(_MARKED.search(marks)) or (values.get("role") or "") in _ROLES
        if place is None:
            pass
        elif tag in ("article", "main"):
            # A wrapper around the page's article hides nothing of it; a marked one around comments or teasers does.
            place = None if place == WRAPPED and marked else ARTICLE
        elif tag == "header" and place == ARTICLE:
            pass  # an article's headline, whatever its class
        elif tag == "form" or (marked and tag not in FURNITURE and tag not in ("html", "body")):
            # Articles below furniture within an article are comments or teasers.
            place = None if within else WRAPPED
        elif tag in FURNITURE:
            place = None
        self.stack.append((tag, place, within or (tag == "article" and place == ARTICLE)))
        self.opened[tag] += 1

    def end_implied(self, names: frozenset[str], scopes: frozenset[str]) -> None:
        """End an element whose end tag is missing, and the line that it holds."""
        before = len(self.stack)
        self.end(names, scopes)
        if len(self.stack) < before:
            self.end_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # The slash in <div/> means nothing, except in drawings and formulas.
        if tag in ("script", "style", "svg", "math") or self.opened["svg"] or self.opened["math"]:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and self.place() in (ARTICLE, OPEN):
            self.end_line()
        if tag in ("html", "body"):
            return  # what follows still belongs to the page
        before = len(self.stack)
        if tag in HEADINGS:
            self.end(HEADINGS, SCOPES)
        elif tag in ("table", "tr") or tag in _ROW_PARTS or tag in _CELLS:
            self.end(frozenset([tag]), _TABLE_SCOPES)
        elif tag == "li":
            self.end(frozenset([tag]), SCOPES | {"ol", "ul"})
        else:
            self.end(frozenset([tag]), SCOPES, alone=tag == "form" or tag not in BLOCKS)
        if tag in BLOCKS and len(self.stack) < before and self.place() in (ARTICLE, OPEN):
            self.end_line()  # a hidden part without end tag ended with its block

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1][0] == "head" and data.strip():
            self.end(frozenset(["head"]), SCOPES)
        place = self.place()
        if place in (ARTICLE, OPEN):
            if not self.pieces:
                self.kind = place
            self.pieces.append(data)


def page_lines(html: str) -> list[tuple[str, str]]:
    """The page's lines in order, without furniture, each with ``article`` or ``open``."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def _common_lengths(lines: list[str], other: list[str]) -> list[int]:
    """Length of the longest common subsequence of ``lines`` with every prefix of ``other``.

    One bit per line of ``other`` is unset where the length grows, so a line of
    ``lines`` is compared with all of them by one addition.
    """
    places: dict[str, int] = defaultdict(int)
    for i, line in enumerate(other):
        places[line] |= 1 << i
    every = (1 << len(other)) - 1
    same = every
    for line in lines:
        met = same & places.get(line, 0)
        same = ((same + met) | (same - met)) & every
    grows = reversed(f"{same:0{len(other)}b}") if other else ""
    return list(accumulate((bit == "0" for bit in grows), initial=0))


def unshared(lines: list[str], other: list[str]) -> list[bool]:
    """For each line whether it is outside the longest common subsequence with ``other``.

    The lines are halved until single ones are left, each half with the part of
    ``other`` that it shares most with, so memory grows with the number of lines.
    """
    common = set(lines) & set(other)
    alone = [True] * len(lines)
    parts = [([i for i, line in enumerate(lines) if line in common], [line for line in other if line in common])]
    while parts:
        left, right = parts.pop()
        if len(left) == 1:
            alone[left[0]] = lines[left[0]] not in right
        elif left and right:
            half = len(left) // 2
            first = _common_lengths([lines[i] for i in left[:half]], right)
            second = _common_lengths([lines[i] for i in reversed(left[half:])], right[::-1])
            cut = max(range(len(right) + 1), key=lambda k: first[k] + second[len(right) - k])
            parts += [(left[:half], right[:cut]), (left[half:], right[cut:])]
    return alone


def _copies(lines: Column, others: Column) -> Column:
    """Whether two pages, given by ``_line_keys``, are the same or nearly the same, or one is within the other."""

    def characters(keys: Column) -> Column:
        return F.aggregate(keys, F.lit(0).cast("bigint"), lambda n, key: n + key.bitwiseAND(F.lit((1 << 20) - 1)))

    return characters(F.array_intersect(lines, others)) >= F.least(characters(lines), characters(others)) * COPIED


def _line_keys(lines: Column) -> Column:
    """A number for each different line: a hash above, its length in the lower 20 bits."""
    return F.array_distinct(F.transform(
        lines, lambda x: F.shiftleft(F.xxhash64(x), 20).bitwiseOR(F.least(F.char_length(x), F.lit((1 << 20) - 1)).cast("bigint"))
    ))


def _paired(pages: DataFrame) -> DataFrame:
    """(id, other): for each page with open lines the nearest page by URL path on its host that is no copy of it.

    In the order of paths, pages that are copies of the page before them form a
    run.  A page's partner is the last page before its run, or for a host's first
    run the page after it.  The order is cut into ranges, and each range gets what
    it needs of earlier and later ones, so a host of any size is spread over many
    tasks with the same result.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    keys = pages.filter("has_open and url is not null").select(host.alias("host"), path.alias("path"), "id", _line_keys(F.col("lines")).alias("keys"))
    ranged = materialize(keys.repartitionByRange("host", "path", "id").withColumn("range", F.spark_partition_id()), "page-order")
    page = F.struct("host", "path", "id", "keys")
    edges = ranged.groupBy("range").agg(F.max(page).alias("last")).select(
        "range", F.lag("last").over(Window.orderBy("range")).alias("earlier")  # one row per range
    )
    order = Window.partitionBy("range").orderBy("host", "path", "id", "keys")
    before = F.coalesce(F.lag(page).over(order), F.col("earlier"))
    near = ranged.join(edges, "range").withColumn("before", before)
    begins = (F.col("before.host") == F.col("host")) & ~_copies(F.col("keys"), F.col("before.keys"))
    runs = materialize(near.select("range", "host", "path", "id", F.when(begins, F.col("before.id")).alias("apart")), "page-runs")

    place = F.when(F.col("apart").isNotNull(), F.struct("path", "id"))
    by_range = Window.partitionBy("host").orderBy("range")  # one row per host and range
    carried = runs.groupBy("host", "range").agg(F.max_by("apart", place).alias("newest"), F.min_by("id", place).alias("second")).select(
        "host", "range", F.last("newest", True).over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("newest"),
        F.first("second", True).over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("second"),
    )
    upto = Window.partitionBy("host", "range").orderBy("path", "id").rowsBetween(Window.unboundedPreceding, 0)
    found = runs.withColumn("own", F.last("apart", True).over(upto)).join(carried, ["host", "range"])
    other = F.coalesce("own", "newest", "second")
    return found.select("id", other.alias("other")).filter("other is not null and other <> id").dropDuplicates(["id"])


def main_text(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Per page: ``id_col``, ``url``, ``text`` and ``n_chars``, the number of its code points.

    Character references are decoded, white space inside a line becomes one
    space, and lines are joined by a newline.  Null or empty html gives an empty
    text.  A page without a URL, or with nothing but copies on its host, keeps its open lines.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = [page_lines(html) for html in frame["html"]]
            yield pd.DataFrame(
                {
                    "id": frame["id"], "url": frame["url"],
                    "lines": [[text for text, _ in lines] for lines in found],
                    "open": [[place == OPEN for _, place in lines] for lines in found],
                }
            )

    rows = pages.select(F.col(id_col).alias("id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    kind = dict(rows.dtypes)["id"]
    parsed = materialize(
        rows.mapInPandas(read, f"id {kind}, url string, lines array<string>, open array<boolean>")
        .withColumn("has_open", F.exists("open", lambda x: x)), "page-lines",
    )
    pairs = materialize(_paired(parsed), "page-pairs")
    opened = parsed.select(F.col("id").alias("other"), F.expr("filter(lines, (line, i) -> open[i])").alias("others"))
    neighbours = pairs.join(opened.filter("size(others) > 0"), "other").select("id", "others").dropDuplicates(["id"])

    @F.pandas_udf("string")
    def settled(lines: pd.Series, open_lines: pd.Series, others: pd.Series) -> pd.Series:
        out = []
        for texts, places, other in zip(lines, open_lines, others):
            numbers = [i for i, place in enumerate(places) if place]
            shared = set()
            if other is not None:
                alone = unshared([texts[i] for i in numbers], list(other))
                shared = {i for i, keep in zip(numbers, alone) if not keep}
            out.append("\n".join(text for i, text in enumerate(texts) if i not in shared))
        return pd.Series(out, dtype=object)

    # Pages without open lines, usually nearly all, need no neighbour and no Python.
    plain = parsed.filter("not has_open").select("id", "url", F.array_join("lines", "\n").alias("text"))
    diffed = parsed.filter("has_open").join(neighbours, "id", "left").select(
        "id", "url", settled("lines", "open", "others").alias("text")
    )
    return plain.unionByName(diffed).select(
        F.col("id").alias(id_col), "url", "text", F.char_length("text").cast("bigint").alias("n_chars")
    )
