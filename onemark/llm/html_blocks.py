"""Segment HTML into text blocks with shallow features (Kohlschütter et al., 2010).

No DOM is built: a block is the text between two block-level tags. Its features are its word count
and link density, those of its neighbours, and hints from the enclosing elements.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from onemark.llm.arrays import batch_udf

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_furniture",
    "in_article",
    "is_headline",
    # Whether the block follows the headline within the headline's container.
    "under_headline",
    # Non-link word count of the block's container, relative to the container with the most.
    "container_share",
    # Link density of the lowest common ancestor of those two containers.
    "enclosing_link_density",
    # Fractions of the page's non-link words with any article hint, and with a stronger hint than
    # this block's. The latter is 1 for boilerplate.
    "marked_share",
    "rival_share",
    # Fractions of non-link words before the block, and in containers sharing its container's name.
    "earlier_share",
    "box_share",
    # Whether the block is a list item, table cell, quotation or similar, rather than body text.
    "is_structured",
)

# HTML elements grouped by layout role.
_CONTAINERS = set(
    "article aside body dialog div footer form header main nav section td".split()
)
_BREAKS = _CONTAINERS | set(
    """address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5
    h6 hgroup hr legend li menu ol p pre summary table th tr ul""".split()
)
_STRUCTURED = set("blockquote caption dd dt figcaption li pre td th".split())
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that indicate boilerplate, a content area or an article. Ambiguous
# boilerplate keywords can also name a section's topic, so they only count where that is ruled out.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs byline comment comments
    complementary contentinfo cookie cookies footer masthead modal nav navbar newsletter pager
    pagination popup promo replies reply sidebar signup sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_AMBIGUOUS_WORDS = set(
    """alert aside banner consent copyright disclaimer discussion foot gdpr header menu navigation
    notice related share sharing side social""".split()
)
_CONTENT_WORDS = {"content", "main"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Keywords indicating that a name describes an element's state or topic, as in "has-sidebar".
_QUALIFIERS = set("category closed enabled has no open tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Inputs that make HTMLParser raise: marked sections and oversized numeric character references.
_MARKED_SECTION, _ENDLESS_REFERENCE = re.compile(r"<!\[[^<>]*>?"), re.compile(
    r"&#[0-9]{100,};?"
)


def extract_text_blocks(html: Column | str) -> Column:
    """Return a page's blocks in order as structs of `text` and `FEATURES`; empty for null HTML."""
    arrow_type = pa.list_(
        pa.struct({"text": pa.string(), **dict.fromkeys(FEATURES, pa.float64())})
    )

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_block_features(_Page(page or "")) for page in pages.tolist()],
            arrow_type,
        )

    fields = ", ".join(f"{feature}: double" for feature in FEATURES)
    return batch_udf(parse_batch, f"array<struct<text: string, {fields}>>")(
        F.make_valid_utf8(html)
    )


class _Scope(NamedTuple):
    """Parser state inside an open element.

    `article` is 1 in a content area and 2 in an article. `zone` identifies the innermost suspected
    boilerplate element. `furniture` is true if a tag, not just an attribute, marks it boilerplate.
    """

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    article: int = 0
    zone: int = 0
    furniture: bool = False
    linked: bool = False
    unseen: bool = False


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    scope: _Scope
    is_furniture: bool = False

    @property
    def prose(self) -> float:
        return 0 if self.is_furniture else self.words * (1 - self.link_density)

    @property
    def is_headline(self) -> bool:
        return self.scope.block_tag == "h1" and not self.is_furniture


class _Page(HTMLParser):
    """Parses a page into `blocks` and container `parents` and `names`, indexed in document order.

    Unmatched start and end tags are tolerated.
    """

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[_Block] = []
        self.parents = [0]
        self.names = [""]
        self.headers = set()
        self._outer_zones = [0]
        self._scopes = [_Scope()]
        self._open = Counter()
        self._parts = []
        self._linked_chars = 0
        self.feed(_ENDLESS_REFERENCE.sub("\ufffd", _MARKED_SECTION.sub("", html)))
        self.close()
        self._end_block()
        article_zones = self._zones_around_the_article()
        self.blocks = [
            b._replace(is_furniture=b.scope.zone not in article_zones)
            for b in self.blocks
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BREAKS:
            enclosing_tag = self._scopes[-1].block_tag
            if enclosing_tag == "p" or enclosing_tag == tag == "li":
                self.handle_endtag(enclosing_tag)
            self._end_block()
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID:
            scope = self._scope_of(tag, dict(attrs))
            if scope.zone != self._scopes[-1].zone:
                self._end_block()
            self._scopes.append(scope)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BREAKS:
            self._end_block()
        while self._open[tag]:
            if (
                self._scopes[-1].tag in _BREAKS
                or self._scopes[-1].zone != self._scopes[-2].zone
            ):
                self._end_block()
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.unseen:
            self._parts.append(data)
            if scope.linked:
                self._linked_chars += sum(map(len, data.split()))

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(_Block(text, len(words), link_density, self._scopes[-1]))
        self._parts, self._linked_chars = [], 0

    def _scope_of(self, tag: str, attrs: dict[str, str | None]) -> _Scope:
        (
            _,
            block_tag,
            container,
            article_level,
            zone,
            is_boilerplate,
            in_link,
            is_hidden,
        ) = self._scopes[-1]
        in_link = in_link or (tag == "a" and "href" in attrs)
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS or "hidden" in attrs
        is_hidden = is_hidden or bool(_INVISIBLE_STYLE.search(attrs.get("style") or ""))
        if tag in _CONTAINERS:
            self.parents.append(container)
            self.names.append(
                attrs.get("class") or tag == "div" and attrs.get("id") or ""
            )
            container = len(self.parents) - 1
            if tag == "header":
                self.headers.add(container)

        is_boilerplate_tag = tag in _BOILERPLATE_TAGS and (tag, article_level) != (
            "header",
            2,
        )
        in_code = self._open["pre"] or self._open["code"]
        if (
            is_boilerplate_tag
            or not in_code
            and _has_boilerplate_name(tag, attrs, article_level)
        ):
            self._outer_zones.append(zone)
            zone = len(self._outer_zones) - 1
        # Some sites wrap a whole page in a form, or never close their header.
        is_boilerplate = tag != "main" and (
            is_boilerplate or is_boilerplate_tag and tag != "form"
        )
        if tag in _BREAKS and tag != "body":
            block_tag = tag
            hints = _extract_attribute_hints(attrs) | {tag}
            article_level = max(
                article_level,
                2 if hints & _ARTICLE_WORDS else bool(hints & _CONTENT_WORDS),
            )
        return _Scope(
            tag,
            block_tag,
            container,
            article_level,
            zone,
            is_boilerplate,
            in_link,
            is_hidden,
        )

    def _zones_around_the_article(self) -> set[int]:
        """Return the article's enclosing zones, which aren't boilerplate even if named "sidebar".

        The article is in the outermost zone that has text and either a headline or an article hint.
        """
        depths = [0]
        word_counts = Counter()
        hint_scores = Counter()
        for parent in self._outer_zones[1:]:
            depths.append(depths[parent] + 1)
        for block in self.blocks:
            if not (scope := block.scope).furniture:
                word_counts[scope.zone] += 0 if block.is_headline else block.prose
                hint_scores[scope.zone] = max(
                    hint_scores[scope.zone], scope.article + block.is_headline
                )
        candidates = [
            zone
            for zone in +hint_scores
            if word_counts[zone] and word_counts[zone] >= word_counts[0]
        ]
        zones = [
            max(
                candidates,
                key=lambda zone: (-depths[zone], hint_scores[zone], word_counts[zone]),
                default=0,
            )
        ]
        while zones[-1]:
            zones.append(self._outer_zones[zones[-1]])
        return set(zones)


def _has_boilerplate_name(
    tag: str, attrs: dict[str, str | None], article_level: int
) -> bool:
    """Return whether an element's attributes contain boilerplate keywords.

    Inside an article, ambiguous keywords in ids are ignored because ids usually repeat a heading,
    and "header" is ignored because it refers to the article's own header.
    """
    if not attrs or tag in ("html", "body", "main"):
        return False
    block_hints = (
        _extract_attribute_hints(attrs | {"id": None} if article_level else attrs)
        if tag in _BREAKS
        else set()
    )
    ambiguous_words = (
        _AMBIGUOUS_WORDS - {"header"} if article_level == 2 else _AMBIGUOUS_WORDS
    )
    return bool(
        _extract_attribute_hints(attrs) & _BOILERPLATE_WORDS
        or block_hints & ambiguous_words
    )


def _extract_attribute_hints(attrs: dict[str, str | None]) -> set[str]:
    hints = set()
    for attribute in attrs.keys() & ("class", "id", "role", "itemprop"):
        for name in (attrs[attribute] or "").split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            if not words & _QUALIFIERS:
                hints |= words
    return hints


def _extract_block_features(page: _Page) -> list[tuple]:
    """Return a tuple of the text and `FEATURES` values for each block."""
    blocks = page.blocks
    containers = _find_shared_containers(page)
    words_by_container = Counter()
    words_by_level = [0.0, 0.0, 0.0]
    for block, container in zip(blocks, containers):
        words_by_container[container] += block.prose
        words_by_level[block.scope.article] += block.prose
    max_words = max(words_by_container.values(), default=0) or 1
    total_words = sum(words_by_level) or 1
    shallow_features = [
        (0, 0),
        *[(block.words, block.link_density) for block in blocks],
        (0, 0),
    ]
    under_headline = _find_blocks_under_headline(page, containers)
    same_name_words = _count_words_by_container_name(page)
    preceding_words = [0, *accumulate(block.prose for block in blocks)]
    enclosing_densities = _enclosing_link_densities(
        page, max(words_by_container, key=words_by_container.get, default=0)
    )
    return [
        (
            block.text,
            *shallow_features[i + 1],
            *shallow_features[i],
            *shallow_features[i + 2],
            float(block.is_furniture),
            float(block.scope.article > 0 and not block.is_furniture),
            float(block.is_headline),
            float(i in under_headline and not block.is_furniture),
            0 if block.is_furniture else words_by_container[containers[i]] / max_words,
            enclosing_densities[containers[i]],
            sum(words_by_level[1:]) / total_words,
            (
                1
                if block.is_furniture
                else sum(words_by_level[block.scope.article + 1 :]) / total_words
            ),
            preceding_words[i] / total_words,
            (
                0
                if block.is_furniture
                else min(same_name_words[block.scope.container] / total_words, 1)
            ),
            float(block.scope.block_tag in _STRUCTURED),
        )
        for i, block in enumerate(blocks)
    ]


def _sum_by_container(page: _Page, values: list[float]) -> list[float]:
    """Sum per-block values for each container, including blocks in nested containers."""
    totals = [0] * len(page.parents)
    for block, value in zip(page.blocks, values):
        totals[block.scope.container] += value
    for container in range(len(totals) - 1, 0, -1):
        totals[page.parents[container]] += totals[container]
    return totals


def _count_words_by_container_name(page: _Page) -> list[float]:
    """Count non-link words per name and return the minimum over each container and its ancestors.

    This is a language-independent signal: boilerplate embedded in an article tends to be in
    containers with few words. A container that holds the headline gets an infinite count.
    """
    words_by_name, min_counts = Counter(), [inf]
    word_counts = [inf if block.is_headline else block.prose for block in page.blocks]
    for name, count in zip(page.names, _sum_by_container(page, word_counts)):
        words_by_name[name] += count
    for name, parent in zip(page.names[1:], page.parents[1:]):
        min_counts.append(min(min_counts[parent], words_by_name[name] if name else inf))
    return min_counts


def _enclosing_link_densities(page: _Page, target: int) -> list[float]:
    """Return the mean link density of each container's lowest common ancestor with `target`."""
    density_sums = _sum_by_container(
        page, [block.link_density for block in page.blocks]
    )
    block_counts = _sum_by_container(page, [1] * len(page.blocks))
    ancestors = {0}
    while target:
        ancestors.add(target)
        target = page.parents[target]
    densities = []
    for container, parent in enumerate(page.parents):
        mean_density = density_sums[container] / max(block_counts[container], 1)
        densities.append(mean_density if container in ancestors else densities[parent])
    return densities


def _find_shared_containers(page: _Page) -> list[int]:
    """Return each block's innermost container that holds at least one other block."""
    block_counts = _sum_by_container(page, [1] * len(page.blocks))
    nearest_shared = [0]
    for container, parent in enumerate(page.parents[1:], 1):
        nearest_shared.append(
            container if block_counts[container] > 1 else nearest_shared[parent]
        )
    containers = [nearest_shared[block.scope.container] for block in page.blocks]
    # Group a headline with the article body, even if it is nested in the article's header.
    for i, block in enumerate(page.blocks):
        if block.is_headline and containers[i] in page.headers:
            containers[i] = nearest_shared[page.parents[containers[i]]]
    return containers


def _find_blocks_under_headline(page: _Page, containers: list[int]) -> set[int]:
    """Return the indices of the blocks from the last headline to the end of its container."""
    headline_idx = max(
        (i for i, block in enumerate(page.blocks) if block.is_headline), default=None
    )
    if headline_idx is None:
        return set()
    subtree = {containers[headline_idx]}
    for container, parent in enumerate(page.parents):
        if parent in subtree:
            subtree.add(container)
    return {i for i in range(headline_idx, len(containers)) if containers[i] in subtree}
