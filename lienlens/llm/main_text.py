"""Main text of web pages: text density of blocks, smoothed and clustered, decides on the content region.

The standard library's parser streams a page as events. They build blocks of text (headings,
paragraphs, list items, ...) with the number of tags inside, and leave out what the markup names as
page furniture, unless that name stands on a frame around the text itself. The density of a block,
its letters for each tag, is smoothed over its neighbours and split into a low and a high cluster. The
smallest part of the page that holds all blocks of the high cluster shows where the text is. It grows to
the article around it, or to the part whose other blocks are text and not links, and is kept whole.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.tables import read

SMOOTHING_WIDTH = 1.0
NAME_WEIGHT = 1 / 4  # of text inside an element that is named like furniture, for each such element
ARTICLE_WEIGHT = 8  # of text in an article or main element
MOST_LINKS = 1 / 3  # of the letters beside a text that still belong to it
LEAST_NAMED_TEXT = 200  # letters from which text in a named element, other than a whole article, can be the page's own

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead
    tr ul""".split())
REGIONS = frozenset("article body div main section table td".split())
FURNITURE = frozenset("""aside button datalist dialog footer head iframe label legend menu nav noscript object script select
    style svg template textarea title""".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
PARAGRAPHS = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())
DRAWINGS = ("svg", "math")  # inside them a tag may close itself
# Elements whose end tag may be left out, with the open ones that they end; lists and tables keep what is around them open.
ENDS = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody", "tfoot"})
SCOPES = frozenset([*ENDS, "table", "ul", "ol", "dl"])
# Words in class, id or role that name page furniture.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split())
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
COMMENT_WEIGHT = 1e-6  # so reader comments are a page's text only if there is no other
_NAME_PARTS = re.compile(r"[^a-z]+")


class Block(NamedTuple):
    """A block of text, the tags and the letters of links in it, its innermost region, and if it is a main heading."""

    text: str
    tags: int
    links: int
    region: int
    title: bool


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return read(spark, base_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def main_text(html: Column) -> Column:
    """The article of each page: its blocks in order, with an empty line between them.

    Character references are decoded and white space in a block becomes one space. Null, empty and
    textless pages give an empty text; cut-off pages give what they hold.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(page.as_py() or "") for page in pages], pa.string())

    return extract(html)


def extract_text(page: str) -> str:
    """Main text of one page."""
    parser = BlockParser()
    parser.feed(page)
    parser.close()
    blocks = parser.text_blocks()
    if not blocks:
        return ""
    dense = dense_blocks(np.array([len(block.text) / (1 + block.tags) for block in blocks]))
    region = parser.common_region([block.region for block, high in zip(blocks, dense) if high])
    path = parser.regions_around(region)
    shared = parser.shared_depths(path)
    depths = [shared[block.region] for block in blocks]
    depth = whole_text(blocks, depths, [parser.articles.get(k, "") for k in path])
    kept = [k for k, shared in enumerate(depths) if shared >= depth]
    if not any(blocks[k].title for k in kept):
        kept = [k for k in range(kept[0]) if blocks[k].title][-1:] + kept
    return "\n\n".join(blocks[k].text for k in kept)


def whole_text(blocks: list[Block], depths: list[int], tags: list[str]) -> int:
    """Depth of the region that holds the whole text, on the path to its dense part.

    `depths` says how much of that path each block shares, `tags` which of its regions are articles or
    main elements. The outermost article is taken whole, or else the main element. Regions around it
    are taken, inside the main element if there is one, while what they add is text and not links.
    """
    main = tags.index("main") + 1 if "main" in tags else 0
    article = tags.index("article") + 1 if "article" in tags else 0
    depth = article or main or len(tags)
    letters, links = Counter(), Counter()
    for block, shared in zip(blocks, depths):
        letters[shared] += len(block.text)
        links[shared] += block.links
    added = linked = 0
    for k in range(depth - 1, (main or article) - 1, -1):
        added, linked = added + letters[k], linked + links[k]
        if added and linked <= MOST_LINKS * added:
            depth, added, linked = k, 0, 0
    return depth


def dense_blocks(density: np.ndarray) -> np.ndarray:
    """Which blocks belong to the cluster of high density after Gaussian smoothing."""
    reach = int(3 * SMOOTHING_WIDTH)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_WIDTH) ** 2)
    smooth = np.convolve(np.pad(density, reach, mode="edge"), weights / weights.sum(), "valid")
    limit = smooth.mean()
    for _ in range(20):
        high = smooth >= limit
        if high.all():
            break
        limit, before = (smooth[high].mean() + smooth[~high].mean()) / 2, limit
        if limit == before:
            break
    return smooth >= min(limit, smooth.max())


class BlockParser(HTMLParser):
    """Collects every block of text outside page furniture.

    Elements named like furniture are judged at the end of the page: those around its main text are
    layout and stay, the others are left out.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.articles: dict[int, str] = {}  # tags of the regions that are articles or main elements
        self._blocks: list[tuple[list[tuple[str, int]], Block]] = []
        self._open: list[tuple[str, bool, int, int]] = []
        self._counts: Counter[str] = Counter()
        self._hidden = 0
        self._region = 0  # innermost open one; 0 is the page
        self._parents = [0]  # the region around each region, always one with a smaller number
        self._scopes: list[str] = []  # open elements that may end without a tag, and those that bound them
        self._text: list[tuple[str, int]] = []
        self._tags = 0
        self._links = 0
        self._named = 0  # innermost open element with a furniture name; 0 is none
        self._around = [(0, 1.0)]  # for each of them the next one around it, and the weight of text in it
        self._article = 0
        self._article_in = {0: 0}  # the innermost named element around each article
        self._letters: Counter[tuple[int, int]] = Counter()  # outside links, by named element and article

    def text_blocks(self) -> list[Block]:
        """The blocks of the page, once all of it is read."""
        self._end_block()
        shown = self._frames()
        texts = (" ".join("".join(part for part, named in parts if named in shown).split()) for parts, _ in self._blocks)
        return [block._replace(text=text) for text, (_, block) in zip(texts, self._blocks) if text]

    def _frames(self) -> set[int]:
        """The named elements around the main text: the article, or else the text, that weighs most."""
        best, named = 0.0, 0
        for (inside, article), letters in self._letters.items():
            weight = letters * self._around[inside][1] * (ARTICLE_WEIGHT if article else 1)
            if weight > best and (inside == self._article_in[article] or letters >= LEAST_NAMED_TEXT):
                best, named = weight, inside
        shown = {0}
        while named:
            shown.add(named)
            named = self._around[named][0]
        return shown

    def common_region(self, regions: list[int]) -> int:
        """The innermost region that holds all of these."""
        held = np.bincount(regions, minlength=len(self._parents)).tolist()
        for region in range(len(held) - 1, 0, -1):
            if held[region] == len(regions):
                return region
            held[self._parents[region]] += held[region]
        return 0

    def regions_around(self, region: int) -> list[int]:
        """The region and all around it, the outermost first."""
        path = []
        while region:
            path.append(region)
            region = self._parents[region]
        return path[::-1]

    def shared_depths(self, path: list[int]) -> list[int]:
        """How many regions of a path hold each region of the page."""
        depths, on_path = [0], {region: k for k, region in enumerate(path, 1)}
        for region in range(1, len(self._parents)):
            depths.append(on_path.get(region, depths[self._parents[region]]))
        return depths

    def _end_block(self) -> None:
        if self._text:
            self._blocks.append((self._text, Block("", self._tags, self._links, self._region, self._counts["h1"] > 0)))
        self._text, self._tags, self._links = [], 0, 0

    def _named_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element is named like furniture, and like reader comments; a form counts as furniture.

        For a paragraph of an article one word of a name is not enough: all words of `cookie-notice` say so.
        """
        names = [_NAME_PARTS.split(name) for key, value in attrs if key in ("class", "id", "role") and value
                 for name in value.lower().split()]
        enough = all if tag in PARAGRAPHS and (self._counts["article"] or self._counts["main"]) else any
        named = tag == "form" or any(enough(part in FURNITURE_NAMES for part in parts if part) for parts in names if any(parts))
        return named, any(next(filter(None, parts), "") in COMMENT_NAMES for parts in names)

    def _end_implied(self, tag: str) -> None:
        """Closes what this start tag ends: an open head, and cells, rows and items whose end tags are left out."""
        if self._counts["head"] and tag not in IN_HEAD and self._open[-1][0] == "head":
            self._close("head")
        while self._scopes and self._scopes[-1] in ENDS.get(tag, ()):
            self._close(self._scopes[-1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self._counts["p"]:
                self._close("p")
        self._end_implied(tag)
        if tag in ("br", "td", "th"):
            self._text.append((" ", 0))
        self._tags += 1
        if tag in VOID:
            return
        hidden = tag in FURNITURE or (tag == "header" and not self._counts["article"] and not self._counts["main"])
        self._open.append((tag, hidden, self._named, self._article))
        if tag in SCOPES:
            self._scopes.append(tag)
        if tag not in ("html", "body", "article", "main"):
            named, comments = self._named_furniture(tag, attrs)
            if named:
                weight = self._around[self._named][1] * (COMMENT_WEIGHT if comments else NAME_WEIGHT)
                self._around.append((self._named, weight))
                self._named = len(self._around) - 1
        if tag in REGIONS:
            self._parents.append(self._region)
            self._region = len(self._parents) - 1
        if tag in ("article", "main"):
            self.articles[self._region] = tag
        if tag in ("article", "main") and not self._counts["article"]:
            self._article = self._region
            self._article_in[self._article] = self._named
        self._counts[tag] += 1
        self._hidden += hidden

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in DRAWINGS or any(self._counts[name] for name in DRAWINGS):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if self._counts[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        closed = ""
        while closed != tag:
            closed, hidden, self._named, self._article = self._open.pop()
            self._counts[closed] -= 1
            self._hidden -= hidden
            if closed in SCOPES:
                self._scopes.pop()
            if closed in REGIONS:
                self._region = self._parents[self._region]

    def handle_data(self, data: str) -> None:
        if self._hidden and self._open[-1][0] == "head" and not data.isspace():
            self._close("head")
        if not self._hidden:
            self._text.append((data, self._named))
            letters = len(data.strip())
            if self._counts["a"]:
                self._links += letters
            elif letters:
                self._letters[self._named, self._article] += letters
