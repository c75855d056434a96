"""The main text of web pages, found by tag-path ratios.

A page is read into blocks of text, each with its path of elements from the root.  Blocks
that repeat a layout share a path, so the paths of a page are few, and what each holds tells what
it is for: articles have long texts with punctuation, menus and notes have short ones or links.

1. Text length, linked text and punctuation are added up for every path.
2. Text and punctuation per block are fused into one ratio, together with what the page
   says itself: ``article`` and ``main`` mark the text, and elements and class names
   such as ``nav`` or ``comments`` mark what does not belong to it.
3. Ratios are smoothed: headings, lists and paragraphs share the ratio of the part of the
   page that they stand in, and a part inside a better one takes the better ratio.
4. Paths whose ratio comes near the page's best are kept, except lists of links.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.hashing import slices

#: A part of the page is kept if its ratio reaches this share of the best one.
NEAR_BEST = 0.25
#: How the page marks its article.  Marked text counts more than any amount of other text.
MARKS = {"main": 1, "article": 2}
MARKED = 1e9

#: Elements that end a block of text where they begin and end.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split())
#: Blocks that form a part of the page; others belong to the part around them.
PARTS = frozenset("article aside body center details div main section table td".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("button canvas iframe noscript object script select style svg template textarea title".split())
#: Those of them that run to the end of the page if they are never closed.
RAW = frozenset("iframe script style textarea title".split())
NOT_ARTICLE = frozenset("aside dialog fieldset footer form menu nav search".split())
#: For elements that end an open one of their kind: the kinds they end, and where to stop looking.
ENDS = {"li": ("li", "ul ol menu dir"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tbody": ("tbody thead tfoot", "table"),
        "thead": ("tbody thead tfoot", "table"), "tfoot": ("tbody thead tfoot", "table")}
#: Words in class names, ids and roles of what does not belong to an article.
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
OTHER_PARTS = COMMENTS | frozenset("""ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies dialog disclaimer footer form gdpr header login masthead menu menubar modal
    nav navbar navigation newsletter notice notices pager pagination popup promo promotion related search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar""".split())
#: Words before them that say how the rest of the page is laid out.
LAYOUT = frozenset("has is no with without".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)> | </?[a-zA-Z!?][^>]*(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


@dataclass(frozen=True)
class Element:
    """An open element, with the part of the page that it belongs to and the element around that part.

    Paths are numbered as they occur, so an outer one has a smaller number.
    """

    name: str
    path: int = 0
    part: int = 0
    around: Element | None = None
    mark: int = 0
    foreign: bool = False


@dataclass
class Block:
    """Text between two block elements, and how much of it is links."""

    at: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


@dataclass
class Sums:
    """What the blocks of a path, or of a part of the page, hold together."""

    chars: int = 0
    linked: int = 0
    punctuation: int = 0
    blocks: int = 0

    def add(self, text: str, linked: int) -> None:
        self.chars += len(text)
        self.linked += min(linked, len(text))
        self.punctuation += len(_PUNCTUATION.findall(text))
        self.blocks += 1

    @property
    def mostly_links(self) -> bool:
        return 2 * self.linked > self.chars

    def ratio(self) -> float:
        return (self.chars - self.linked) / self.blocks * (1 + self.punctuation / self.blocks)


def is_foreign(name: str, attributes: str, mark: int) -> bool:
    """Whether an element holds something other than the article around it."""
    if name in NOT_ARTICLE or (name == "header" and not mark):
        return True
    if name in ("html", "body", "main"):
        return False
    unwanted = COMMENTS if name == "article" else OTHER_PARTS
    for label in " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split():
        words = re.split(r"[^a-z]+", label)
        if words[0] not in LAYOUT and (words[0] in unwanted or words[-1] in unwanted):
            return True
    return False


class OpenElements:
    """The block elements around a place in the page."""

    def __init__(self) -> None:
        self._stack = [Element("")]
        self._names = Counter()
        self._paths: dict[tuple[int, str], int] = {}

    @property
    def innermost(self) -> Element:
        return self._stack[-1]

    def close(self, names: Sequence[str], within: Sequence[str] = ()) -> None:
        """Close the innermost element with one of these ``names``, unless one of ``within`` lies further in."""
        if not any(self._names[name] for name in names):
            return
        inner = next(i for i in range(len(self._stack) - 1, 0, -1) if self._stack[i].name in names or self._stack[i].name in within)
        if self._stack[inner].name in names:
            self._names.subtract(element.name for element in self._stack[inner:])
            del self._stack[inner:]

    def open(self, name: str, attributes: str) -> None:
        if self.innermost.name == "p":
            self.close(["p"])
        if name in ENDS:
            self.close(*(group.split() for group in ENDS[name]))
        if name == "hr":
            return
        outer = self.innermost
        label = name + "".join("." + "".join(found) for found in _NAMES.findall(attributes))
        path = self._paths.setdefault((outer.path, label), len(self._paths) + 1)
        mark = max(outer.mark, MARKS.get(name, 0))
        own_part = mark > outer.mark or (name in PARTS and not mark)
        self._stack.append(Element(name, path, path if own_part else outer.part, outer if own_part else outer.around, mark,
                                   outer.foreign or is_foreign(name, attributes, outer.mark)))
        self._names[name] += 1


def read_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order."""
    elements = OpenElements()
    blocks, in_link, at, unclosed = [Block(elements.innermost)], False, 0, set()
    while True:
        tag = _MARKUP.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            blocks[-1].pieces.append(unescape(text))
            blocks[-1].linked += len(text) if in_link else 0
        if not tag:
            return blocks
        at, name = tag.end(), (tag[2] or "").lower()
        if name in HIDDEN and not tag[1] and name not in unclosed:
            if end := re.compile(f"</{name}[^>]*>", re.I).search(html, at):
                at = end.end()
            elif name in RAW:
                return blocks
            else:
                unclosed.add(name)
        elif name == "a":
            in_link = not tag[1]
        elif name == "br":
            blocks[-1].pieces.append(" ")
        elif name in BLOCKS:
            if tag[1]:
                elements.close([name])
            else:
                elements.open(name, tag[3])
            blocks.append(Block(elements.innermost))


def main_text(html: str | None) -> str:
    """The text of a page's article: white space within a block is one space, blocks are joined by line feeds.

    References such as ``&amp;`` are decoded, and line breaks within a block are white space.  Pages without
    text, null ones included, give an empty string.  A page without any markup is all text.
    """
    found = [(block, " ".join("".join(block.pieces).split())) for block in read_blocks(html or "") if not block.at.foreign]
    found = [(block, text) for block, text in found if text]
    paths, parts, marks = defaultdict(Sums), defaultdict(Sums), {}
    for block, text in found:
        paths[block.at.path].add(text, block.linked)
        parts[block.at.part].add(text, block.linked)
        marks[block.at.part] = block.at
    ratios: dict[int, float] = {}
    for part in sorted(parts):  # those around others come first
        at = marks[part]
        own, around = parts[part].ratio() * MARKED ** at.mark, at.around
        while around and around.part not in ratios:
            around = around.around
        inherits = around and (at.mark or not parts[part].mostly_links)
        ratios[part] = max(own, ratios[around.part]) if inherits else own
    least = NEAR_BEST * max(ratios.values(), default=0)

    def kept(at: Element) -> bool:
        links = paths[at.path].mostly_links and paths[at.path].blocks > 1 and not at.mark
        return ratios[at.part] >= least and not links

    return "\n".join(text for block, text in found if kept(block.at))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of all ``pages`` (also ``html``), row by row, with its length ``n_chars``.

    Repeated pages and pages without id each keep their row.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(tables.read(spark, data_dir, "pages"))
