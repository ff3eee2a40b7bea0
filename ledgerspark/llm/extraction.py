"""Extract the main text of web pages by scoring their DOM trees.

Each text block is scored by length and comma count, and the score propagates to its ancestors with decaying weights.
An element's score is penalized by its link density. The highest-scoring element is selected, along with
any siblings that appear to belong to the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tasks import map_text_chunks

# HTML tag categories: void elements, single text blocks, and containers of other blocks.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_WRAPPER_TAGS = set("blockquote dl figure ol table ul".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _WRAPPER_TAGS
    | set("article aside body center details div fieldset footer form header".split())
)
_BLOCK_TAGS |= set("html main menu nav section tbody td tfoot th thead tr".split())
_ROOT_TAGS = ("", "html", "body")
# Maps a start tag to the open tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Boilerplate is identified by tag, or by a token in the element's class, id or role.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
_COMMENT_NAMES = set("comment commentlist comments disqus replies".split())
_BOILERPLATE_NAMES = _COMMENT_NAMES | set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related share sidebar social sponsor sponsored subscribe toolbar".split()
)
# Tokens that indicate main content, and classes that only describe a page, such as "has-sidebar" or "tag-social".
_CONTENT_NAMES = set("article content entry main post story".split())
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SENTENCE_CHARS, _PARAGRAPH_CHARS = 25, 80
_CONTENT_BONUS = 2.0
_SIBLING_SHARE = 0.2
_PROSE_LINKS = 0.25
_MENU_LINKS = 0.75


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of the full ``html`` and its ``n_chars``, replacing any columns with those names.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space in
    document order. Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on a
    best-effort basis, with no length or depth limit, and score ties go to the first element. Rows are processed
    independently, so duplicates get the same result.
    """
    text = map_text_chunks(
        lambda chunk: pa.array(map(main_text, chunk.to_pylist()), pa.string()),
        "string",
        "html",
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def main_text(html: str) -> str:
    page = _Page(html)
    root = page.elements[0]
    for element in page.elements[1:]:
        # Some sites wrap everything in a form, or name the wrapper after the sidebar beside the article.
        contains_article = (
            element.holds_content or element.n_articles == root.n_articles > 0
        )
        wraps_page = contains_article and 2 * element.all_chars > root.all_chars
        element.is_dropped = (
            element.parent.is_dropped
            or element.is_dropped
            and not (element.may_wrap and wraps_page)
        )
    blocks = [block for block in page.blocks if not block[0].is_dropped]
    _score(page.elements, blocks)
    for element in _select_content_elements(page.elements):
        element.is_kept = True
    for element in page.elements[1:]:
        is_menu = (
            element.tag not in _PARAGRAPH_TAGS
            and element.n_links > 1
            and element.link_density > _MENU_LINKS
        )
        is_in_content = element.parent.is_kept and element.parent.tag not in _ROOT_TAGS
        element.is_kept = (element.is_kept or is_in_content) and not is_menu
    return " ".join(text for element, text, _ in blocks if element.is_kept)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    is_content: bool = False
    is_dropped: bool = False
    is_silent: bool = False
    is_kept: bool = False
    may_wrap: bool = False
    holds_content: bool = False
    all_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    n_links: int = 0
    n_articles: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(self.link_chars / max(self.chars, 1), 1)

    @property
    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density)
            * (_CONTENT_BONUS if self.is_content else 1)
        )


class _Page(HTMLParser):
    """Parse a page into elements (parents first) and text blocks as ``(element, text, link_chars)`` tuples."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.current = _Element("")
        self.current.block = self.current
        self.elements, self.blocks = [self.current], []
        self.open = Counter()
        self.parts = []
        self.link_chars = 0
        # HTMLParser raises on unknown marked sections, which browsers treat as comments.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        while self.current.parent:
            self._close()
        self._end_block()

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _VOID_TAGS:
            self.parts.append(" " if tag in ("br", "hr") else "")
            return
        if tag in _BLOCK_TAGS and self.current.block.tag == "p":
            self.handle_endtag("p")
        while (
            unclosed := self.current.block if tag in _BLOCK_TAGS else self.current
        ).tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(unclosed.tag)
        if tag in _BLOCK_TAGS:
            self._end_block()
        element = self._new_element(
            tag, {name: value or "" for name, value in attributes}
        )
        self.elements.append(element)
        self.current = element
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        n_open = self.open[tag]
        while n_open and self.open[tag] == n_open:
            self._close()

    def handle_data(self, data: str) -> None:
        if not self.current.is_silent:
            self.parts.append(data)
            self.link_chars += len(data.strip()) if self.open["a"] else 0

    def _new_element(self, tag: str, attributes: dict[str, str]) -> _Element:
        # Ignore heading ids, which repeat the heading text, and syntax-highlighting classes in code blocks.
        label_attrs = (
            ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
        )
        label_attrs = () if tag in _ROOT_TAGS or self.open["pre"] else label_attrs
        labels = _DESCRIPTIVE_CLASS.sub(
            "", " ".join(attributes.get(name, "") for name in label_attrs)
        )
        tokens = {word.lower() for word in _NAME_WORD.findall(labels)}
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )

        element = _Element(
            tag, self.current, n_links=int(tag == "a"), n_articles=int(tag == "article")
        )
        element.block = element if tag in _BLOCK_TAGS else self.current.block
        element.is_content, element.holds_content = bool(
            {tag, *tokens} & _CONTENT_NAMES
        ), tag in ("main", "h1")
        element.is_dropped = bool(
            is_hidden or tag in _BOILERPLATE_TAGS or tokens & _BOILERPLATE_NAMES
        )
        element.is_silent = tag not in _BLOCK_TAGS and (
            element.is_dropped or self.current.is_silent
        )
        element.may_wrap = tag in ("form", "div", "article", "main") and not (
            is_hidden or tokens & _COMMENT_NAMES
        )
        return element

    def _close(self) -> None:
        element = self.current
        if element.block is element:
            self._end_block()
        self.open[element.tag] -= 1
        self.current = element.parent
        self.current.all_chars += element.all_chars
        self.current.n_links += element.n_links
        self.current.n_articles += element.n_articles
        self.current.holds_content |= element.holds_content

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.current.block, text, self.link_chars))
            self.current.block.all_chars += len(text)
        self.parts, self.link_chars = [], 0


def _score(elements: list[_Element], blocks: list[tuple[_Element, str, int]]) -> None:
    for element, text, link_chars in blocks:
        element.chars += len(text)
        element.link_chars += link_chars
        score = (
            min(len(text) / _SENTENCE_CHARS, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",，、،"))
        )
        ancestor = element.parent.block if element.tag in _PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            ancestor.points += score * weight
            if not ancestor.parent:
                break
            ancestor = ancestor.parent.block
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _select_content_elements(elements: list[_Element]) -> list[_Element]:
    """Return the highest-scoring element, expanded to its enclosing article, and its related siblings.

    The page root is never treated as an article. If it scores highest, its children are evaluated as siblings.
    """
    best = article = max(elements, key=lambda element: element.score)
    if not (min_score := _SIBLING_SHARE * best.score):
        return []
    while article and article.tag != "article":
        article = article.parent
    best = article or best
    while (
        best.parent
        and best.parent.tag not in _ROOT_TAGS
        and best.parent.chars == best.chars
    ):
        best = best.parent

    def should_include(sibling: _Element) -> bool:
        if article:
            return sibling.is_content and sibling.score >= min_score
        if (
            sibling.tag in _PARAGRAPH_TAGS
            or sibling.tag in _WRAPPER_TAGS
            or sibling.tag not in _BLOCK_TAGS
        ):
            return sibling.link_density < (
                _MENU_LINKS if sibling.chars >= _PARAGRAPH_CHARS else _PROSE_LINKS
            )
        return (
            sibling.score >= min_score
            or sibling.holds_content
            and sibling.link_density < _PROSE_LINKS
        )

    parent = best if best.tag in _ROOT_TAGS else best.parent
    return [
        best,
        *(
            element
            for element in elements[1:]
            if element.parent is parent and should_include(element)
        ),
    ]
