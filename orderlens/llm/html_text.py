"""Main text of web pages by tag-path ratios.

A page is cut into blocks, each with the path of open tags above its text.  Content paths
hold much text and much punctuation per block; menus and link lists hold little of both.
The two ratios are gathered per path over the page, smoothed over neighbouring paths in
page order, and multiplied.  Paths whose fused ratio reaches a share of the page's best
are content.  An element that holds a content path is taken whole, so short paragraphs and
headings beside the long ones stay.

Elements that are never main text, by tag or by a word in their class, id or role
(menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles,
reader comments), are left out before the ratios are taken.  So is all that lies outside
the articles of a page that marks them.  An element that wraps the page's
article, or most of its text where no article is marked, is no such element and stays.

The work grows with the length of the page, however deeply its tags are nested and
whether or not they are closed: each path is one object that knows the path above it.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import map_rows, read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|title|svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary
table tbody td tfoot th thead tr ul""".split())
# Elements that an opening tag of the same kind ends, up to the list or table around them.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {tag: (set(ended.split()), set(around.split())) for tag, (ended, around) in ENDS.items()}

NEVER_TAGS = set("head nav aside footer form menu select button dialog header".split())
NEVER_WORDS = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies
consent notice notices popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header comment
comments disqus newsletter subscribe related share sharing social login signup contentinfo complementary""".split())

PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
SMOOTHING = (0.25, 0.5, 0.25)
LEAST_SHARE = 0.1


# A name such as "no-sidebar" tells how a page is laid out and not what the element holds.
LAYOUT_WORDS = set("no has with without".split())
NAME_PARTS = re.compile(r"[-_]+")
ARTICLES = ("article", "main")


class Path:
    """The tags from the root down to an element; equal paths of a page are one object."""

    def __init__(self, tag: str = "", above: Path | None = None):
        self.tag, self.above, self.below = tag, above, {}
        self.block = self if tag in BLOCKS and tag != "body" else above and above.block
        self.n_blocks = self.n_chars = self.n_marks = 0

    def down(self, tag: str) -> Path:
        if tag not in self.below:
            self.below[tag] = Path(tag, self)
        return self.below[tag]

    def holder(self) -> Path | None:
        """The path of the element that holds a text's block; None for the page itself."""
        if self.block is None:
            return None
        found = self.block if self.block.tag in ("article", "main", "section", "div") else self.block.above
        return found if found.tag else None


class Element:
    """An element that may be left out or that marks an article, and the nearest such one around it."""

    def __init__(self, tag: str, barred: bool, around: Element | None):
        self.tag, self.barred, self.around = tag, barred, around
        self.chars, self.kept, self.in_article = 0, True, False


def _never_text(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NEVER_TAGS:
        # A header within the article is its heading.
        return tag != "header" or not in_article
    if tag in ("html", "body"):
        return False
    for groups in ATTRIBUTE.findall(attributes):
        for name in "".join(groups).lower().split():
            words = NAME_PARTS.split(name)
            if words[0] not in LAYOUT_WORDS and any(
                    word in NEVER_WORDS and not (word == "header" and in_article) for word in words):
                return True
    return False


def _judge(elements: list[Element], n_chars: int) -> bool:
    """Set which elements are kept and which lie in an article, and tell whether text outside all of them counts.

    ``elements`` come in page order.
    """
    for element in reversed(elements):
        if element.around:
            element.around.chars += element.chars
    marked = [e for e in elements if e.tag in ARTICLES and e.chars]
    spared = set()
    if marked:
        wrapper = max(marked, key=lambda e: e.chars)
        while wrapper:
            spared.add(wrapper)
            wrapper = wrapper.around
    else:
        spared = {e for e in elements if 2 * e.chars > n_chars and (e.tag == "form" or e.tag not in NEVER_TAGS)}
    for element in elements:
        around = element.around
        element.kept = (around is None or around.kept) and (not element.barred or element in spared)
        element.in_article = not marked or element.tag in ARTICLES or (around is not None and around.in_article)
    return not marked


def text_blocks(page: str) -> list[tuple[Path, str]]:
    """Tag path and text of each block in page order, without what is never main text."""
    root = Path()
    stack: list[tuple[str, Path, Element | None]] = [("", root, None)]  # with the nearest element of note
    n_open: Counter[str] = Counter()
    elements: list[Element] = []
    # Each block's pieces of text, with the path and the element of note around them.
    blocks: list[list[tuple[str, Path, Element | None]]] = [[]]
    n_chars = 0

    def add(piece: str) -> None:
        nonlocal n_chars
        _, path, around = stack[-1]
        blocks[-1].append((piece, path, around))
        size = len(piece.strip())
        n_chars += size
        if around:
            around.chars += size

    def close(tags: set[str]) -> None:
        """Close elements up to and with the innermost of ``tags``, one of which is open."""
        while True:
            tag = stack.pop()[0]
            n_open[tag] -= 1
            if tag in tags:
                return

    position = 0
    for token in TOKEN.finditer(page):
        piece, position = page[position:token.start()], token.end()
        if piece:
            add(piece)
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            blocks.append([])
        elif tag == "br":
            add(" ")
        if token["end"]:
            if n_open[tag]:
                close({tag})
            continue
        if tag in BLOCKS:
            while n_open["p"]:
                close({"p"})
        if tag in ENDS:
            ended, limits = ENDS[tag]
            if any(n_open[name] for name in ended):
                nearest = next(name for name, _, _ in reversed(stack) if name in ended or name in limits)
                if nearest in ended:
                    close(ended)
        if tag not in VOID and not token["attributes"].endswith("/"):
            _, path, around = stack[-1]
            barred = _never_text(tag, token["attributes"], any(n_open[name] for name in ARTICLES))
            if barred or tag in ARTICLES:
                around = Element(tag, barred, around)
                elements.append(around)
            stack.append((tag, path.down(tag), around))
            n_open[tag] += 1
    add(page[position:])
    outside = _judge(elements, n_chars)
    found = []
    for block in blocks:
        pieces = [(piece, path) for piece, path, around in block if (around.kept and around.in_article if around else outside)]
        if text := " ".join(html.unescape("".join(piece for piece, _ in pieces)).split()):
            found.append((pieces[0][1], text))
    return found


def content_paths(blocks: list[tuple[Path, str]]) -> list[Path]:
    """Paths whose smoothed text and punctuation ratios, multiplied, reach a share of the best."""
    for path, text in blocks:
        path.n_blocks += 1
        path.n_chars += len(text)
        path.n_marks += len(PUNCTUATION.findall(text))

    def smoothed(values: list[float]) -> list[float]:
        padded = [values[0], *values, values[-1]]
        return [sum(w * v for w, v in zip(SMOOTHING, padded[i:i + 3])) for i in range(len(values))]

    paths = list(dict.fromkeys(path for path, _ in blocks))
    if not paths:
        return []
    texts = smoothed([path.n_chars / path.n_blocks for path in paths])
    marks = smoothed([(1 + path.n_marks) / path.n_blocks for path in paths])
    fused = [a * b for a, b in zip(texts, marks)]
    least = LEAST_SHARE * max(fused)
    return [path for path, value in zip(paths, fused) if value >= least]


def main_text(page: str | None) -> str:
    """The page's main text: its content blocks in page order, joined by one space."""
    blocks = text_blocks(page or "")
    holders = {path.holder() for path in content_paths(blocks)}
    # Whether an element on the way down is taken whole.
    whole: dict[Path | None, bool] = {None: False}

    def taken(path: Path) -> bool:
        way = []
        while path not in whole:
            way.append(path)
            path = path.above
        for below in reversed(way):
            whole[below] = whole[below.above] or (below in holders and below.tag not in ("html", "body"))
        return whole[way[0] if way else path]

    return " ".join(text for path, text in blocks if path.holder() in holders or taken(path))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of each page; a null or empty page, or one without content, has empty text."""
    rows = pages.select("page_id", "url", F.col("html").alias("html"))

    def maker():
        return lambda page: ((text := main_text(page)), len(text))

    return map_rows(rows, 2, maker, "text string, n_chars long")


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    return extract_pages(read_table(spark, folder, "pages"))
