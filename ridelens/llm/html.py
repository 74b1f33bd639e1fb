"""The main text of web pages, found by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import read_table

#: Elements whose content is never read as text of the page.
SKIPPED = frozenset("head title script style noscript template iframe object svg canvas nav footer aside button select textarea dialog menu".split())
#: What a head can hold; any other element ends it.
METADATA = frozenset("base basefont bgsound link meta noframes noscript script style template title head".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre figcaption caption summary".split())
CONTAINERS = frozenset("html body main article section header div blockquote td th tr table tbody thead tfoot ul ol dl figure details address hr form".split())
BLOCKS = PARAGRAPHS | CONTAINERS
#: What an opening tag closes if it is still open: itself and its kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENCLOSING = {"ul", "ol", "dl", "table", "article", "body", "main", "section", "div", "blockquote"}
#: Words in a class or id that mark what isn't the article.
UNWANTED = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo "
    "promoted promotion related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that can stand beside them in a name without giving it another meaning.
NEUTRAL = frozenset(
    "area articles bar block body bottom box btn button buttons container content form global group icons inline inner item items left "
    "link links list main media outer page panel posts primary right row secondary section site slot stories thread top unit wrap wrapper".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar toolbar".split())
ARTICLES = ("article", "main")


class Element:
    """An open element; ``above`` is the block around it, ``article`` and ``outermost`` the articles it lies in."""

    __slots__ = ("tag", "parent", "above", "skipped", "marked", "doubted", "article", "outermost", "out", "kept", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False, marked: bool = False, doubted: bool = False):
        self.tag, self.parent, self.skipped, self.marked, self.doubted = tag, parent, skipped, marked, doubted
        self.above = parent if parent is None or parent.tag in BLOCKS else parent.above
        around = (parent.article, parent.outermost) if parent else (None, None)
        self.article, self.outermost = (self, around[1] or self) if tag in ARTICLES else around
        self.out = self.kept = False
        self.score, self.chars, self.linked = 0.0, 0, 0

    def merit(self) -> float:
        return self.score * (1 - self.linked / self.chars) if self.chars else 0.0

    def mostly_links(self) -> bool:
        return 2 * self.linked > self.chars


def hidden(tag: str, named: dict[str, str], inside_article: bool) -> bool:
    """Whether nothing in an element is text of the page, whatever it holds."""
    if tag in SKIPPED or (tag == "header" and not inside_article):
        return True
    return "hidden" in named or named.get("aria-hidden") == "true" or bool(re.search(r"display\s*:\s*none", named.get("style", "")))


def unwanted(tag: str, named: dict[str, str], inside_article: bool) -> tuple[bool, bool]:
    """Whether an element is named after something else than the article, and whether its name at least hints at it.

    "related-posts" says what it holds; "related-work" only hints and may well be a part of the article.
    """
    if tag == "form" or named.get("role") in ROLES:
        return True, True
    if tag in ("html", "body", *ARTICLES):
        return False, False
    words = UNWANTED if inside_article else UNWANTED | {"header"}
    names = [set(re.findall(r"[a-z]+", name)) for name in f"{named.get('class', '')} {named.get('id', '')}".split()]
    return any(name & words and name <= words | NEUTRAL for name in names), any(name & words for name in names)


class Page(HTMLParser):
    """Reads a page into blocks of text and scores the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]
        self.links = self.linked = 0
        self.text: list[str] = []
        self.blocks: list[tuple[Element, str, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.at.tag == "head" and tag not in METADATA):
            self.leave({"head"}, set())
        if tag in BLOCKS:
            self.end_block()
            self.leave({"p"} if tag != "p" else {"p", "h1", "h2", "h3", "h4", "h5", "h6"}, ENCLOSING)
        if tag in CLOSES:
            self.leave(CLOSES[tag], ENCLOSING if tag not in ("td", "th") else ENCLOSING | {"tr"})
        if tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            named = {k: (v or "").lower() for k, v in attrs}
            inside = self.at.article is not None
            skipped = self.at.skipped or hidden(tag, named, inside)
            marked, doubted = unwanted(tag, named, inside)
            # Only blocks can be wrappers of an article.
            self.at = Element(tag, self.at, skipped or (marked and tag not in BLOCKS), marked, doubted and not inside)
            if tag in BLOCKS:
                self.elements.append(self.at)
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.leave({tag}, set() if tag in BLOCKS or tag in SKIPPED else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self.leave({"head"}, set())
        if not self.at.skipped:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def leave(self, tags: set[str], stop: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``stop`` lies further in."""
        node = self.at
        while node.parent is not None and node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        if node.parent is not None:
            while self.at is not node.parent:
                self.links -= self.at.tag == "a"
                self.at = self.at.parent

    def end_block(self) -> None:
        if not self.text:
            return
        text, linked = " ".join("".join(self.text).split()), self.linked
        self.text, self.linked = [], 0
        if not text:
            return
        self.blocks.append((self.at if self.at.tag in BLOCKS else self.at.above, text, linked))


def points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def leave_out_marked(page: Page) -> None:
    """Set ``out`` on the elements that are marked or lie in a marked one.

    Marks don't count on what encloses the article or main element or, on pages without one, most of
    the text by points. Of several articles, those inside the fewest marked elements decide. Names
    that only hint at something else count outside of articles, on pages that have one.
    """
    articles = {owner.outermost: 0 for owner, *_ in page.blocks if owner.outermost}
    for element in page.elements:
        element.marked |= element.doubted and bool(articles)
    wrappers = set()
    if articles:
        depth: dict[Element | None, int] = {None: 0}
        for element in page.elements:
            depth[element] = depth[element.above] + element.marked
        fewest = min(depth[x] for x in articles)
        for node in (x for x in articles if depth[x] == fewest):
            while node is not None and node not in wrappers:
                wrappers.add(node)
                node = node.above
    else:
        held = Counter()
        for owner, text, _ in page.blocks:
            held[owner] += points(text)
        for element in reversed(page.elements[1:]):
            held[element.above] += held[element]
        wrappers = {x for x, sum_of_points in held.items() if sum_of_points > held[page.root] / 2}
    for element in page.elements:
        element.out = (element.above is not None and element.above.out) or (element.marked and element not in wrappers)


def score(page: Page, blocks: list[tuple[Element, str, int]]) -> None:
    """Give each block's points to the elements around it, half as many with each step outwards, and add up lengths."""
    for owner, text, linked in blocks:
        owner.chars, owner.linked = owner.chars + len(text), owner.linked + linked
        (owner.above if owner.tag in PARAGRAPHS and owner.above else owner).score += points(text)
    for element in reversed(page.elements[1:]):
        above = element.above
        above.score += element.score / 2
        above.chars, above.linked = above.chars + element.chars, above.linked + element.linked


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    leave_out_marked(page)
    blocks = [block for block in page.blocks if not block[0].out]
    score(page, blocks)
    best = max(page.elements, key=Element.merit)
    if not blocks or (best.merit() == 0 and page.root.chars == page.root.linked):
        return ""
    around, node = set(), (best.article or best).above
    while node is not None:
        around.add(node)
        node = node.above
    (best.article or best).kept = True
    beside = best.outermost.above if best.outermost else None
    for element in page.elements:
        if element.above is not None and element.above.kept:
            element.kept = True
        elif element.above in around and element not in around and not element.mostly_links():
            inside = element.outermost is best.outermost
            element.kept |= inside or (element.above is beside and (element.tag in ARTICLES or element.merit() >= best.merit() / 5))
    loose = {x for x in around if x.outermost is best.outermost}
    return "\n".join(text for owner, text, linked in blocks if owner.kept or (owner in loose and 2 * linked <= len(text)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html, ...) with ``text``, the page's main text, in place of html.

    Paragraphs give points for length and commas to the elements around them, nearer ones getting
    more, and an element loses its share of linked text. The best element, or the article around
    it, is kept with all that stands beside it and beside the elements around it, unless that is
    mostly links; what lies outside of an article must score well or be an article too. Menus,
    headers, footers, sidebars, notices, adverts, forms, comments and scripts give no text, but a
    form or an element named after them that encloses the article does. White space in a block
    becomes one space and blocks are joined by a line feed. The work grows in step with the page,
    however deeply its elements are nested.

    A null, empty or textless html gives an empty text; broken markup is read as far as it goes.
    Rows are independent, so repeated rows stay; other columns are kept and one named text is
    replaced.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], names=[*kept, "text"])

    schema = pages.select(*kept, F.col("html").alias("text")).schema
    return pages.select(*kept, "html").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
