"""Extract a web page's main text by composite text density.

Every element of the page gets a density: characters for each tag inside it, lowered where much
of its text is link text (Sun, Song and Liao, 2011).  An element's density sum adds up those of
its children; articles, with many dense paragraphs side by side, have the highest.  From that
element the choice widens to the elements around it for as long as they stay denser than the
sparsest element on the way up to the body, which brings in a title beside the text but not the
rest of the page.

Elements that say what they are are left out before anything is measured, however much text they
hold: menus, footers and the like by their tag, adverts, notices and comments by their class, id or
role, and forms.  Such a name or a form may also stand on an element around the whole article;
what holds the page's articles, or all of its text, is never left out.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements whose content is not text.
RAW = {"script", "style", "template", "textarea", "title", "noscript", "iframe", "svg", "math", "object", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that are never part of an article.
ASIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
# Elements that may stand in a head; any other one, or text, ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Names in class, id or role that say the same, alone or as the first or last word ("cookie-notice", "site-footer").
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related",
    "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# With one of these words a name describes the layout around an article ("has-sidebar").
LAYOUT_WORDS = {"has", "layout", "no", "with", "without"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol",
    "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | ASIDE
# A start tag ends an open element of these kinds, unless one of the second kinds lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
SCOPE = {"table", "td", "th", "button", "object", "body", "html"}


class Element:
    __slots__ = (
        "name", "parent", "depth", "parts", "aside", "named", "own", "chars", "link_chars", "tags", "link_tags", "density", "sum",
    )

    def __init__(self, name: str, parent: Element | None, aside: bool = False, named: bool = False):
        self.name, self.parent, self.aside, self.named = name, parent, aside, named
        self.depth = parent.depth + 1 if parent else 0
        self.parts: list[str | Element] = []
        self.own = self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.sum = 0.0


def named_aside(attributes: str) -> bool:
    """Whether a name in class, id or role says that the element is no part of an article."""
    if "=" in attributes:
        for value in NAMED.findall(attributes):
            for name in value.lower().strip("\"'").split():
                words = [w for w in re.split(r"[^a-z]+", name) if w]
                if words and not ASIDE_NAMES.isdisjoint((words[0], words[-1])) and LAYOUT_WORDS.isdisjoint(words):
                    return True
    return False


class OpenElements:
    """The elements around the current place of a page, found by name without walking through them."""

    def __init__(self, root: Element):
        self.at = root
        self.by_name: dict[str, list[Element]] = {}

    def enter(self, x: Element) -> None:
        self.by_name.setdefault(x.name, []).append(x)
        self.at = x

    def leave(self, x: Element) -> None:
        """Close `x` and everything inside it."""
        while self.at.depth >= x.depth:
            self.by_name[self.at.name].pop()
            self.at = self.at.parent

    def innermost(self, names: set[str]) -> Element | None:
        return max((self.by_name[n][-1] for n in names if self.by_name.get(n)), key=lambda x: x.depth, default=None)

    def close(self, names: set[str], within: set[str]) -> None:
        """End the innermost open element of `names`, unless one of `within` lies between."""
        x, barrier = self.innermost(names), self.innermost(within)
        if x and not (barrier and barrier.depth > x.depth):
            self.leave(x)


def parse(page: str) -> tuple[Element, list[Element]]:
    """Body of the page and all its elements, parents first."""
    root = Element("body", None)
    elements, end, position = [root], 0, 0
    around = OpenElements(root)

    def add_text(text: str) -> None:
        if around.at.name == "head" and not text.isspace():
            around.leave(around.at)
        around.at.parts.append(text)

    while token := TOKEN.search(page, position):
        if token.start() > end:
            add_text(page[end : token.start()])
        position = end = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            if name not in ("html", "body"):
                around.close({name}, SCOPE - {name} if name in ("p", "li") else set())
            continue
        if around.at.name == "head" and name not in IN_HEAD:
            around.leave(around.at)
        if name in RAW:
            stop = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, end)
            position = end = stop.end() if stop else len(page)
            continue
        if name in ("html", "body"):
            continue
        if name in BLOCKS:
            around.close({"p"}, SCOPE)
        if name in ENDS:
            around.close(*ENDS[name])
        # the header of an article belongs to it
        aside = name in ASIDE or name == "header" and not around.innermost({"article", "main"})
        x = Element(name, around.at, aside, name != "main" and named_aside(token[3]))
        around.at.parts.append(x)
        elements.append(x)
        if name not in VOID and not token[3].endswith("/>"):
            around.enter(x)
    if end < len(page):
        add_text(page[end:])
    return root, elements


def leave_out(root: Element, elements: list[Element]) -> None:
    """Mark named elements and forms as aside, except those around the page's articles or around all of its text."""
    articles, inside, has_text = [], {id(root): (False, False)}, set()
    for x in reversed(elements):
        x.own = sum(len(" ".join(p.split())) for p in x.parts if isinstance(p, str))
        if x.own or id(x) in has_text:
            has_text |= {id(x), id(x.parent)}
    free_text = root.own > 0
    for x in elements[1:]:
        in_named, in_form = inside[id(x.parent)]
        in_named, in_form = in_named or x.named or x.aside, in_form or x.name == "form"
        inside[id(x)] = in_named, in_form
        free_text |= x.own > 0 and not in_named and not in_form
        if x.name in ("article", "main") and not x.named and not x.aside and id(x) in has_text:
            articles.append((in_named, x))
    # articles in a comment or a list of related stories count only where there are no others
    around = set()
    for named, x in articles:
        if named == all(n for n, _ in articles):
            while x and id(x) not in around:
                around.add(id(x))
                x = x.parent
    for x in elements[1:]:
        if id(x) not in around:
            x.aside |= x.named or x.name == "form" and (free_text or bool(around))


def measure(root: Element, elements: list[Element]) -> None:
    """Densities and density sums of all elements."""
    for x in reversed(elements):
        x.chars += x.own
        if x.name == "a":
            x.link_chars, x.link_tags = x.chars, x.tags + 1
        if x.parent and not x.aside:
            up = x.parent
            up.chars, up.link_chars = up.chars + x.chars, up.link_chars + x.link_chars
            up.tags, up.link_tags = up.tags + x.tags + 1, up.link_tags + x.link_tags
    linked = root.link_chars / max(root.chars, 1)
    for x in reversed(elements):
        if x.chars and not x.aside:
            c, lc, t, lt = x.chars, max(x.link_chars, 1), max(x.tags, 1), max(x.link_tags, 1)
            base = math.log(c / max(c - x.link_chars, 1) * x.link_chars + linked * c + math.e)
            x.density = c / t * max(math.log(max(c / lc * t / lt, 1)) / max(math.log(base), 1), 0)
            if x.parent:
                x.parent.sum += x.density


def main_elements(root: Element, elements: list[Element]) -> list[Element]:
    """Element with the highest density sum, widened within the threshold of its path to the body.

    Inside an article or main element it is that whole element.  Articles side by side are equal parts
    of the page's text, so all of them are returned, in page order.
    """
    hidden: set[int] = set()
    best = root
    for x in elements:
        if x.aside or x.parent and id(x.parent) in hidden:
            hidden.add(id(x))
        elif x.sum > best.sum or best is root and x.name in ("article", "main") and x.chars:
            best = x
    path, x = [], best
    while x:
        path.append(x)
        x = x.parent
    threshold = min(x.density for x in path)
    for x in path:
        if x.name == "article":
            return [y for y in x.parent.parts if isinstance(y, Element) and y.name == "article" and not y.aside]
        if x.name == "main":
            return [x]
    for x in path[1:-1]:
        if x.density <= threshold:
            break
        best = x
    return [best]


def blocks(element: Element) -> list[str]:
    """Texts of the element's blocks in page order, references decoded and white space folded."""
    found, run = [], []

    def flush() -> None:
        if text := " ".join(html.unescape("".join(run)).split()):
            found.append(text)
        run.clear()

    todo: list[str | Element | None] = [element]
    while todo:
        part = todo.pop()
        if part is None:
            flush()
        elif isinstance(part, str):
            run.append(part)
        elif part.name == "br":
            run.append(" ")
        elif not part.aside:
            if part.name in BLOCKS:
                flush()
                todo.append(None)
            todo.extend(reversed(part.parts))
    flush()
    return found


def main_text(page: str | None) -> str:
    """Main text of an HTML page, one line for each block; empty if there is none."""
    root, elements = parse(page or "")
    leave_out(root, elements)
    measure(root, elements)
    return "\n".join(block for x in main_elements(root, elements) for block in blocks(x))


def with_main_text(pages: DataFrame, source: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every row's whole HTML; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x) for x in batch], dtype="object")

    return pages.withColumn(out, extracted(F.col(source)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
