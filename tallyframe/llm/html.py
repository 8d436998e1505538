"""Main text of web pages from the distribution of text over lines.

Markup is stripped block by block, so every block of the page is a line. The
text lengths of a few lines in a row are summed; where the sum surges the
article begins, and where it dives to nothing it ends or pauses. Lines of menus, headers,
footers, sidebars, notices, adverts, forms and reader comments, which their tags
or names give away, count as bare, as do lines that are mostly links. On pages
that mark most of their text as the article, text inside weighs more than text
outside.
"""

from __future__ import annotations

import html
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines per window, and the summed length from which text surges.
WINDOW, SURGE = 3, 80
#: What a character weighs inside and outside of the elements that hold the
#: article, if these hold most of the text: there any line surges by itself.
WITHIN, OUTSIDE = SURGE, 0.25

#: Elements whose content is no text of the page.
_SILENT = {"script", "style", "noscript", "template", "svg", "math", "head", "title", "iframe", "object", "canvas",
           "select", "button", "textarea", "option", "audio", "video", "map"}
#: Elements beside the article.
_ASIDE = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "fieldset"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in class, id or role that tell what a block beside the article is.
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|header|"
    r"masthead|footer|sidebar|side|aside|widgets?|comments?|commentlist|disqus|replies|respond|cookies?|consent|gdpr|"
    r"notice|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|"
    r"complementary|contentinfo|search|dialog|alert)(?:$|[\s_-])", re.I)
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_SPACE = re.compile(r"\s+")


def lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """The page's blocks in order: text, characters inside links, whether the
    block is beside the article by its tags or names, and whether it is inside
    an element that holds the article."""
    out, text, linked = [], [], 0
    stack: list[tuple[str, bool, int, bool, bool]] = []  # tag, beside, element, in article, in link
    beside = inside = link = False
    element = -1  # the innermost of these elements: kind ("named", "article" or "main"), element around it
    elements: list[tuple[str, int]] = []
    titled: set[int] = set()

    def end():
        nonlocal text, linked
        line = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if line:
            out.append((line, linked, beside, inside, element))
        text, linked = [], 0

    at, size = 0, len(page)
    while at < size:
        found = _TOKEN.search(page, at)
        chunk = page[at:found.start() if found else size]
        text.append(chunk)
        linked += len(chunk) if link else 0
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1), (found.group(2) or "").lower(), found.group(3) or ""
        if not tag:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is None or tag in _INLINE and any(x[0] not in _INLINE for x in stack[depth + 1:]):
                continue
            if tag not in _INLINE:
                end()
            _, beside, element, inside, link = stack[depth]
            del stack[depth:]
            continue
        if tag in _SILENT:
            over = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if tag == "head" and not over:
                over = re.compile(r"(?=<body\b)", re.I).search(page, at)
            at = over.end() if over else at if tag == "head" else size
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag not in _INLINE:
            end()
        if tag in _VOID or attributes.endswith("/") and tag not in _INLINE:
            continue
        if tag in ("p", "li", "td", "th", "tr", "dt", "dd"):
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE), None)
            if depth is not None and stack[depth][0] == tag:  # its end tag was left out
                _, beside, element, inside, link = stack[depth]
                del stack[depth:]
        stack.append((tag, beside, element, inside, link))
        names = " ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(attributes))
        main = tag in ("article", "main") or "articlebody" in attributes.lower()
        holder = tag in ("html", "body") or main
        heading = tag == "header" and inside
        named = bool(names and _NAMES.search(names))
        if not holder and not heading and tag in _ASIDE or _HIDDEN.search(attributes):
            beside = True
        elif main and (tag == "main" or not named) or named and not holder and not heading:
            elements.append((("main" if tag == "main" else "article") if main else "named", element))
            element = len(elements) - 1
        around = element if tag in ("h1", "main") else -1
        while around >= 0 and around not in titled:
            titled.add(around)
            around = elements[around][1]
        inside = inside or main and not beside
        link = link or tag == "a"
    end()
    marked = _marked([(len(line), e) for line, _, beside, _, e in out if not beside], elements, titled)
    return [(line, linked, beside or e >= 0 and marked[e], inside) for line, linked, beside, inside, e in out]


def _marked(sizes: list[tuple[int, int]], elements: list[tuple[str, int]], titled: set[int]) -> list[bool]:
    """Whether each element is beside the article, from the sizes of blocks and
    their innermost elements.

    A name marks all that an element holds, unless that is most of the page's
    text with its title or with nothing of note outside: then it is a wrapper for
    layout. ``main`` ends the marks around it, and so does a large article."""
    held = [0] * len(elements)
    for size, e in sizes:
        if e >= 0:
            held[e] += size
    for e in range(len(elements) - 1, -1, -1):
        if elements[e][1] >= 0:
            held[elements[e][1]] += held[e]
    largest = max((n for n, (kind, _) in zip(held, elements) if kind == "article"), default=0)
    total = sum(size for size, _ in sizes)
    wrappers: set[int] = set()

    def marks() -> list[bool]:
        found: list[bool] = []
        for e, (kind, around) in enumerate(elements):
            beside = around >= 0 and found[around]
            if kind == "named":
                beside = beside or e not in wrappers
            elif kind == "main" or 2 * held[e] >= largest and 4 * held[e] >= total:
                beside = False
            found.append(beside)
        return found

    for e, (kind, _) in enumerate(elements):  # those with most of the text lie in each other, outer ones first
        if kind == "named" and 2 * held[e] > total:
            if e not in titled:
                marked, within = marks(), [False] * len(elements)
                for x in range(e, len(elements)):
                    within[x] = x == e or elements[x][1] >= 0 and within[elements[x][1]]
                outside = sum(size for size, x in sizes if x < 0 or not within[x] and not marked[x])
                if outside >= min(SURGE, held[e] / 10):
                    break
            wrappers.add(e)
    return marks()


def main_text(page: str | None) -> str:
    """The article's blocks joined by single spaces; empty if there is none."""
    blocks = lines(page or "")
    bare = [beside or 2 * linked > len(line) for line, linked, beside, _ in blocks]
    inside = sum(len(line) for (line, _, beside, inside) in blocks if inside and not beside)
    outside = sum(len(line) for (line, _, _, inside), b in zip(blocks, bare) if not inside and not b)
    trusted = inside > outside  # or else the marked elements are teasers
    parts = []
    for within, part in groupby(zip(blocks, bare), key=lambda x: trusted and x[0][3]):
        part = [(line, 0 if (beside if within else b) else len(line) * (WITHIN if within else OUTSIDE if trusted else 1))
                for (line, _, beside, _), b in part]
        size = [n for _, n in part]
        parts.append((part, [sum(size[max(0, i - WINDOW + 1):i + WINDOW]) for i in range(len(size))]))
    surge = SURGE if any(s >= SURGE for _, sums in parts for s in sums) else 0
    kept = []
    for part, sums in parts:
        article = False
        for (line, n), s in zip(part, sums):
            article = s > 0 and (article or n > 0 and s >= surge)
            if article and n:
                kept.append(line)
    return " ".join(kept)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id,
    url, html``), from the whole page. Null and empty pages, and pages without
    an article, have an empty text. Repeated rows each keep theirs; other
    columns are ignored."""
    def extract(batches):
        for batch in batches:
            found = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                 pa.array([len(t) for t in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
