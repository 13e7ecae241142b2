"""The main text of web pages, found as the best-scoring run of words and tags.

A page is a sequence of words and tags. Each word adds to a run's score, and each tag takes away the more
from it, the more it is one that stands outside articles. So the best-scoring run is the article, and one
linear pass finds it. The weights are log-likelihood ratios counted on labelled pages, those whose markup says
where their article is; they serve pages without such markup as well.

Elements that are no article text by their tag, role or class are passed over, also amid the article. The run
then grows to the element that holds it, so that an article's short last lines stay.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.llm.tables import hashed_share

LABELLED_PAGES = 5_000  # at most about so many are counted for the weights
PAGES_A_BATCH = 500

ARTICLE = {"article", "main"}
# Elements that hold plain text for programs, up to their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
# Elements that never hold article text.
ASIDE = RAW | {"aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "menu", "nav", "noscript", "object", "select", "svg",
               "template", "video"}
ASIDE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
# Words in class names and ids of menus, notices, adverts, comments and the like.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "advertising", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "disclaimer", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "notices", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "reply", "share",
               "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe"}
HEADER_NAMES = {"header", "masthead", "page-header", "site-header", "topbar"}
LACKS = {"has", "no", "with", "without"}  # 'no-sidebar' is said of the page around
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Tags that don't end a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "nobr", "q", "s", "samp", "script", "small", "span", "strike", "strong", "style", "sub", "sup", "template", "time",
          "tt", "u", "var", "wbr"}
# A start tag ends an open element of the given kinds, unless it is inside one of OWN_SCOPE.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
OWN_SCOPE = {"article", "body", "dl", "main", "ol", "select", "table", "ul"}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z) |
    <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*?)(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""\b(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
WORD = "a word"


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no article text, by its tag, role, class or id."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    if "=" not in attributes or name in ("html", "body"):
        return False
    for kind, *values in _NAMES.findall(attributes):
        for token in "".join(values).split():
            words = [w.lower() for w in _NAME_WORD.findall(token)]
            if kind.lower() == "role":
                found = token.lower() in ASIDE_ROLES
            elif name in ARTICLE:
                found = words[:1] in (["comment"], ["reply"])
            else:
                found = not LACKS & set(words) and bool(ASIDE_NAMES & set(words)) or not in_article and token.lower() in HEADER_NAMES
            if found:
                return True
    return False


@dataclass
class Page:
    """A page's blocks of text, and the words and tags that count for and against each."""

    blocks: list[str] = field(default_factory=list)
    tags: list[list[str]] = field(default_factory=list)  # since the block before, and in it
    element: list[int] = field(default_factory=list)  # number of the innermost element around each block
    parent: list[int] = field(default_factory=lambda: [-1])  # of each element; the page itself is element 0
    inside: Counter = field(default_factory=Counter)  # words and tags inside the marked article
    outside: Counter = field(default_factory=Counter)


def read_page(source: str) -> Page:
    """Split a page into blocks of possible article text. Broken and unclosed markup is taken as browsers do, roughly."""
    page, text, tags = Page(), [], []
    stack: list[tuple[str, int, bool]] = [("", 0, False)]  # name, element, aside
    opened: Counter = Counter()
    asides = at = 0

    def end_block() -> None:
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            page.blocks.append(block)
            page.tags.append(tags.copy())
            page.element.append(next(n for kind, n, _ in reversed(stack) if kind not in INLINE))
            tags.clear()

    def close(count: int) -> None:
        nonlocal asides
        for _ in range(count):
            name, _, aside = stack.pop()
            opened[name] -= 1
            asides -= aside

    def close_nearest(kinds: set[str], scope: set[str] = frozenset()) -> None:
        if any(opened[k] for k in kinds):
            for up, (name, _, _) in enumerate(reversed(stack), 1):
                if name in kinds:
                    return close(up)
                if name in scope:
                    return None
        return None

    def add(piece: str) -> None:
        if piece:
            piece = html.unescape(piece)
            in_article = opened["article"] or opened["main"]
            if not asides:
                text.append(piece)
                (page.inside if in_article else page.outside)[WORD] += len(piece.split())
            elif not in_article and not opened["head"]:
                page.outside[WORD] += len(piece.split())

    while markup := _MARKUP.search(source, at):
        add(source[at:markup.start()])
        at = markup.end()
        if not markup["name"]:
            continue
        name = markup["name"].lower()
        if name not in INLINE:
            end_block()
        elif name == "br":
            text.append(" ")
        in_article = bool(opened["article"] or opened["main"])
        if name in ARTICLE or not in_article:
            page.outside[name] += 1
        elif not asides:
            page.inside[name] += 1
        if not asides:
            tags.append(name)
        if markup["end"]:
            close_nearest({name})
            continue
        if name not in INLINE:
            close_nearest({"p"}, OWN_SCOPE)
        if name in ENDS:
            close_nearest(ENDS[name], OWN_SCOPE)
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(source, at)
            at = end.start() if end else len(source)
        aside = is_aside(name, markup["rest"], in_article)
        if aside and tags:
            tags.pop()
        page.parent.append(stack[-1][1])
        stack.append((name, len(page.parent) - 1, aside))
        opened[name] += 1
        asides += aside
    add(source[at:])
    end_block()
    return page


@dataclass(frozen=True)
class Weights:
    """What a word adds to a run's score, and what each tag takes away from it."""

    word: float
    tags: Mapping[str, float]
    other_tag: float


def weights(inside: Mapping[str, int], outside: Mapping[str, int]) -> Weights:
    """Log-likelihood ratios of words and tags, inside against outside marked articles.

    A word counts at least a little for the article, and a tag against it. Without labelled pages a word is worth 1, a tag -2.
    """
    if not inside:
        return Weights(1.0, {}, -2.0)
    kinds = set(inside) | set(outside)
    total_in, total_out = (sum(c.values()) + len(kinds) + 1 for c in (inside, outside))

    def ratio(kind: str) -> float:
        return math.log((inside.get(kind, 0) + 1) / total_in) - math.log((outside.get(kind, 0) + 1) / total_out)

    return Weights(max(ratio(WORD), 0.1), {k: min(ratio(k), -0.01) for k in kinds - {WORD}}, min(ratio(""), -0.01))


def best_run(gains: list[float], losses: list[float]) -> tuple[int, int]:
    """First and last position of the best-scoring run; ``losses`` come before each position. (0, -1) if there is none."""
    best, found, score, start = 0.0, (0, -1), 0.0, 0
    for i, (gain, loss) in enumerate(zip(gains, losses)):
        if score + loss <= 0:
            score, start = gain, i
        else:
            score += loss + gain
        if score > best:
            best, found = score, (start, i)
    return found


def main_text(source: str, model: Weights) -> str:
    """The article of one page as its blocks joined by single spaces; empty if there is none."""
    page = read_page(source)
    first, last = best_run([model.word * max(len(b.split()), len(b) // 8) for b in page.blocks],
                           [sum(model.tags.get(t, model.other_tag) for t in tags) for tags in page.tags])
    if last < 0:
        return ""
    # Elements are numbered in page order, so the higher of two can't hold the other: go up from it until they meet.
    around = page.element[first]
    for element in page.element[first:last + 1]:
        while around != element:
            around, element = (page.parent[around], element) if around > element else (around, page.parent[element])
    if around > 0 and page.parent[around] > 0:  # below the page's body
        held = {around}
        for number in range(around + 1, len(page.parent)):
            if page.parent[number] in held:
                held.add(number)
        return " ".join(b for b, e in zip(page.blocks, page.element) if e in held)
    return " ".join(page.blocks[first:last + 1])


def fit(pages: DataFrame, most: int = LABELLED_PAGES) -> Weights:
    """Weights from the pages that mark their article, by a fixed hash of ``page_id`` about ``most`` of them."""
    labelled = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    share = most / max(labelled.count(), 1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for source in batch.column(0):
                page = read_page(source.as_py())
                inside.update(page.inside)
                outside.update(page.outside)
        rows = [{"kind": k, "inside": inside[k], "outside": outside[k]} for k in inside | outside if len(k) <= 20]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("kind", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))

    counts = (labelled.where(hashed_share("page_id", share)).select("html").mapInArrow(counted, "kind string, inside long, outside long")
              .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .orderBy(F.desc(F.col("inside") + F.col("outside")), "kind").limit(1000).collect())
    return weights({r["kind"]: r["inside"] for r in counts if r["inside"]}, {r["kind"]: r["outside"] for r in counts if r["outside"]})


def extracted(pages: DataFrame, model: Weights) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` of every page; a null page counts as empty."""
    schema = "page_id long, url string, text string, n_chars long"

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), PAGES_A_BATCH):
                batch = whole.slice(start, PAGES_A_BATCH)
                found = [main_text(s.as_py() or "", model) for s in batch.column(2)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string()),
                                                  pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(texts, schema)
