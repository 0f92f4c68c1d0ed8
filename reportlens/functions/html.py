"""HTML extraction for advisory and listing pages.

Pages are not XML (unclosed ``<p>``, ``</p>`` inside scripts), so the JVM's
XPath functions do not apply. Each page is parsed once, inside an Arrow-batched
pandas UDF, with the standard library's tolerant ``html.parser``; the helpers
below are plain functions of one HTML string so they can be tested alone.

Text follows what an HTML5 parser keeps as text nodes: markup, the doctype,
comments and the bodies of ``script`` and ``style`` are left out, character
references are decoded, and unclosed tags drop nothing.
"""

from __future__ import annotations

from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))
# Elements whose markup is text. Newer parsers know them; older ones are told to read on to the end tag.
PLAIN_TEXT = frozenset(() if hasattr(HTMLParser, "RCDATA_CONTENT_ELEMENTS") else ("title", "textarea"))
# A line break right after these tags is no text.
LEADING_BREAK = frozenset(("pre", "listing", "textarea"))
HTML_SPACE = "\t\n\f\r "

# Default selectors of the advisory site, as (tag, class) steps; each step takes
# the first match inside the previous one.
CODE_PATH = (("div", ("c-field--name-field-alert-code",)), ("div", ("c-field__content",)))
TITLE_PATH = (("h1", ("c-page-title__title",)), ("span", ()))
DATE_PATH = (
    ("div", ("c-field--name-field-release-date", "c-field--name-field-last-updated")),
    ("div", ("c-field__content",)),
    ("time", ()),
)


class _Path:
    """Follows one selector path and collects the text of its final element."""

    def __init__(self, steps):
        self.steps = steps
        self.level = 0          # steps matched so far
        self.depths = []        # stack depth of each matched element
        self.parts = None       # text of the final element, once entered
        self.done = False

    def start(self, tag, classes, depth):
        if self.done or self.parts is not None:
            return
        want_tag, want_classes = self.steps[self.level]
        if tag == want_tag and (not want_classes or classes.intersection(want_classes)):
            self.depths.append(depth)
            self.level += 1
            if self.level == len(self.steps):
                self.parts = []

    def data(self, text):
        if self.parts is not None and not self.done:
            self.parts.append(text)

    def closed(self, depth):
        """The element at ``depth`` was closed."""
        if self.done or not self.depths:
            return
        if self.depths[-1] >= depth:
            if self.parts is not None:
                self.done = True
            else:
                # The first match holds no complete path: the selector finds nothing.
                self.done = True
                self.depths = []

    def value(self):
        return None if self.parts is None else "".join(self.parts)


class _PageParser(HTMLParser):
    def __init__(self, separator="", paths=(), want_text=True, want_listing=False):
        super().__init__(convert_charrefs=True)
        self.separator = separator
        self.want_text = want_text
        self.nodes = []
        self.stack = []
        self.raw = 0
        self.paths = [_Path(p) for p in paths]
        self.want_listing = want_listing
        self.last_href = None
        self.view_depth = None
        self.view_seen = False
        self.rows = []          # hrefs of teaser rows (None when a row has no link)
        self.row_depth = None
        self.started = False    # past the start of the head, before which white space is no text
        self.same_node = False  # whether more text belongs to the last text node
        self.after_tag = None   # the start tag that the next text follows directly

    # element bookkeeping -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self.started = self.started or tag != "html"
        self.same_node, self.after_tag = False, tag
        if tag in PLAIN_TEXT:
            self.set_cdata_mode(tag)
        a = dict(attrs)
        classes = frozenset((a.get("class") or "").split())
        if tag in RAW_TEXT:
            self.raw += 1
        if self.want_listing:
            self._listing_start(tag, a, classes)
        if tag in VOID:
            depth = len(self.stack) + 1
            for p in self.paths:
                p.start(tag, classes, depth)
                p.closed(depth)
            return
        self.stack.append(tag)
        depth = len(self.stack)
        for p in self.paths:
            p.start(tag, classes, depth)

    def handle_comment(self, data):
        self.same_node, self.after_tag = False, None

    def handle_startendtag(self, tag, attrs):
        self.started, self.same_node, self.after_tag = True, False, None
        a = dict(attrs)
        classes = frozenset((a.get("class") or "").split())
        if self.want_listing:
            self._listing_start(tag, a, classes)
        depth = len(self.stack) + 1
        for p in self.paths:
            p.start(tag, classes, depth)
            p.closed(depth)

    def handle_endtag(self, tag):
        if tag in RAW_TEXT and self.raw:
            self.raw -= 1
        self.after_tag = None
        if tag not in self.stack:
            return
        self.same_node = False
        while self.stack:
            depth = len(self.stack)
            top = self.stack.pop()
            for p in self.paths:
                p.closed(depth)
            self._listing_closed(depth)
            if top == tag:
                break

    def handle_data(self, data):
        if self.raw:
            return
        if self.cdata_elem in PLAIN_TEXT:
            data = unescape(data)
        if self.after_tag in LEADING_BREAK:
            data = data.removeprefix("\n")
        self.after_tag = None
        if not self.started:
            data = data.lstrip(HTML_SPACE)
        if not data:
            return
        self.started = True
        if self.want_text and self.same_node:
            self.nodes[-1].append(data)
        elif self.want_text:
            self.nodes.append([data])
        self.same_node = True
        for p in self.paths:
            p.data(data)

    # listing pages -------------------------------------------------------
    def _listing_start(self, tag, a, classes):
        if tag == "a" and self.last_href is None and "c-pager__link--last" in classes:
            self.last_href = a.get("href") or ""
        if tag == "div" and "c-view" in classes and not self.view_seen:
            self.view_seen = True
            self.view_depth = len(self.stack) + 1
            return
        if self.view_depth is None:
            return
        if "c-teaser__row" in classes:
            self.rows.append(None)
            self.row_depth = len(self.stack) + 1
        elif tag == "a" and self.row_depth is not None and self.rows and self.rows[-1] is None:
            self.rows[-1] = a.get("href")

    def _listing_closed(self, depth):
        if self.row_depth is not None and depth <= self.row_depth:
            self.row_depth = None
        if self.view_depth is not None and depth <= self.view_depth:
            self.view_depth = None
            self.row_depth = None

    def text(self):
        return self.separator.join(map("".join, self.nodes))


def _parse(html, **kw):
    p = _PageParser(**kw)
    p.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
    p.close()
    return p


def page_text_of(html: str, separator: str = "") -> str:
    """Visible text of one page: text nodes in order, joined by ``separator``."""
    return _parse(html, separator=separator).text()


def advisory_fields_of(html: str, separator: str = "", want_text: bool = True) -> dict:
    """Alert code (spaces removed), title, date text and (optionally) page text of one advisory page."""
    p = _parse(html, separator=separator, paths=(CODE_PATH, TITLE_PATH, DATE_PATH), want_text=want_text)
    code, title, date_text = (x.value() for x in p.paths)
    return {
        "text": p.text() if want_text else None,
        "code": None if code is None else code.replace(" ", ""),
        "title": title,
        "date_text": date_text,
    }


def listing_of(html: str) -> dict:
    """Last-page link and teaser-row links (in order) of one listing page."""
    p = _parse(html, want_text=False, want_listing=True)
    return {"last_href": p.last_href, "hrefs": p.rows}


# Spark column functions --------------------------------------------------

ADVISORY_STRUCT = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("date_text", T.StringType()),
])
LISTING_STRUCT = T.StructType([
    T.StructField("last_href", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
])


def _advisory_udf(separator: str, want_text: bool):
    @F.pandas_udf(ADVISORY_STRUCT)
    def parse(html: pd.Series) -> pd.DataFrame:
        rows = [advisory_fields_of(h, separator, want_text) if h is not None else
                {"text": None, "code": None, "title": None, "date_text": None} for h in html]
        return pd.DataFrame(rows, columns=["text", "code", "title", "date_text"])

    return parse


def advisory_fields(html: Column, separator: str = "", with_text: bool = True) -> Column:
    """Struct of text, code, title and date text, parsed from an HTML column in one pass.

    Marked non-deterministic only so that the optimizer never copies the call
    into each field that reads the struct: every page is parsed exactly once.
    """
    return _advisory_udf(separator, with_text).asNondeterministic()(html)


def page_text(html: Column, separator: str = "") -> Column:
    """Visible text of an HTML column."""
    @F.pandas_udf(T.StringType())
    def text(h: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else page_text_of(x, separator) for x in h])

    return text.asNondeterministic()(html)


@F.pandas_udf(LISTING_STRUCT)
def _listing_udf(html: pd.Series) -> pd.DataFrame:
    rows = [listing_of(h) if h is not None else {"last_href": None, "hrefs": []} for h in html]
    return pd.DataFrame(rows, columns=["last_href", "hrefs"])


def listing_fields(html: Column) -> Column:
    """Struct of the last-page href and the teaser-row hrefs of a listing page (parsed once per page)."""
    return _listing_udf.asNondeterministic()(html)
