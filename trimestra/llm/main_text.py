"""Extract the main text of web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Both
paragraph and container scores are discounted by link density. The top-scoring container is kept,
along with any siblings that continue it. If the page marks up its main content, only containers in
that region are candidates. Pages are processed within their partitions, without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimestra.llm.blocks import to_python_strings, with_computed_columns
from trimestra.llm.html_tree import Block, Element, parse_page

# Tags that hold no prose, followed by the tags and roles that indicate boilerplate.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
_BOILERPLATE_ROLES = frozenset("alertdialog form menubar search".split())
# Tokens in a class, id, role or label that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget "
    # Comments and adverts in German, French and Spanish.
    "kommentare werbung commentaires publicite comentarios publicidad".split()
)
# Tokens that indicate boilerplate only outside <article>; inside, they may name a section.
_PERIPHERAL_NAMES = frozenset(
    "aside discussion feedback foot ftr hdr respond responses side".split()
)
# Tokens that indicate a single story, the article or its wrapper, and its title, respectively.
_STORY_NAMES = frozenset("article entry post story".split())
_ARTICLE_NAMES = _STORY_NAMES | {"body", "content", "main", "text"}
_TITLE_NAMES = frozenset(["headline", "title"])

_ARTICLE_TAGS = frozenset(["article", "main"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that are part of the body text and so cannot be its container.
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_NEVER_BOILERPLATE_TAGS = _HEADING_TAGS | {"html", "body", "main", "th", "thead"}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Labels that describe a topic or a nearby element, such as "tag-social" or "has-sidebar".
_INDIRECT_LABEL_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|has|with|no)(?:-\S+|footer|sidebar)"
)
# Keywords that are distinctive enough to match as substrings, as in "sitefooter".
_BOILERPLATE_SUBSTRING_PATTERN = re.compile(
    "breadcrumb|cookie|footer|navbar|newsletter|sidebar"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Headings of comment and related-article sections, and advert captions.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"((\d+ |reader )?(comments?|replies|kommentare|commentaires|comentarios)( \(\d+\))?"
    r"|leave a (comment|reply)) ?:?",
    re.IGNORECASE,
)
_RELATED_HEADING_PATTERN = re.compile(
    r"(more|related) (articles|posts|stories):?", re.IGNORECASE
)
_ADVERT_CAPTION_PATTERN = re.compile(
    "advertisement|sponsored|anzeige|publicité|publicidad", re.IGNORECASE
)
_COMMAS = ",،、，"

# The fraction of a paragraph's score propagated to its container and each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 1.5
# The fraction of the top score that a sibling must reach. If the container has <p> elements and the
# sibling has none (typical of adverts), the threshold is raised by _LOOSE_TEXT_SCORE.
_SIBLING_SCORE_RATIO = 0.2
_LOOSE_TEXT_SCORE = 10
_MENU_LINK_DENSITY = 0.5
# Prose up to this length may be just a byline or tagline.
_BYLINE_CHARS = 140


class _Paragraph(NamedTuple):
    element: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        length = len(self.text)
        base_score = (
            min(length / 25, 1) + length / 100 + sum(map(self.text.count, _COMMAS))
        )
        return base_score * (1 - self.link_chars / length)


@lru_cache(maxsize=1024)
def _tokenize_labels(labels: str) -> frozenset[str]:
    labels = _INDIRECT_LABEL_PATTERN.sub("", labels)
    return frozenset(
        [
            *map(str.lower, _NAME_TOKEN_PATTERN.findall(labels)),
            *_BOILERPLATE_SUBSTRING_PATTERN.findall(labels),
        ]
    )


def _get_name_tokens(element: Element) -> frozenset[str]:
    keys = ("class", "id", "role", "itemprop") + (
        () if element.in_link else ("aria-label",)
    )
    return _tokenize_labels(" ".join(filter(None, map(element.attributes.get, keys))))


def _is_named_article(element: Element) -> bool:
    return element.tag in _ARTICLE_TAGS or bool(
        _get_name_tokens(element) & _ARTICLE_NAMES
    )


def _subtree_sums(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> Counter:
    sums = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(elements):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _with_descendants(
    elements: list[Element], roots: Iterable[Element]
) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _is_non_content(element: Element) -> bool:
    style = element.attributes.get("style") or ""
    return (
        element.tag in _NON_CONTENT_TAGS
        or "hidden" in element.attributes
        or _HIDDEN_STYLE_PATTERN.search(style)
    )


def _join_text(parts: Block) -> str:
    return " ".join("".join(text for _, text in parts).split())


def _find_trailing_comments(
    elements: list[Element], blocks: list[Block]
) -> Iterable[Element]:
    """Yield unwrapped comments: a final section with a comments heading, following body text."""
    prose_chars, comment_headings = Counter(), {}
    for block in blocks:
        element = block[0][0].block
        container = element.parent
        if element.tag == "p":
            prose_chars[container] += sum(len(text.strip()) for _, text in block)
        elif element.tag in _HEADING_TAGS and prose_chars[container] > _BYLINE_CHARS:
            is_link = any(part.in_link for part, _ in block)
            if not is_link and _COMMENTS_HEADING_PATTERN.fullmatch(_join_text(block)):
                comment_headings.setdefault(container, element)
            elif (
                container in comment_headings
                and element.tag <= comment_headings[container].tag
            ):
                del comment_headings[container]
    comment_parents = set()
    for element in elements:
        if (
            element.parent in comment_parents
            or comment_headings.get(element.parent) is element
        ):
            comment_parents.add(element.parent)
            yield element


def _find_comment_containers(
    elements: list[Element], blocks: list[Block], in_story: set[Element]
) -> Iterable[Element]:
    """Yield containers with a heading like "3 Comments", and nested articles after body text."""
    first_children = {
        child for parent, child in pairwise(elements) if child.parent is parent
    }
    for block in blocks:
        heading = block[0][0].block
        if (
            heading.tag in _HEADING_TAGS
            and heading.tag != "h1"
            and heading in first_children
        ):
            title = _join_text(block)
            heading_match = _COMMENTS_HEADING_PATTERN.fullmatch(
                title
            ) or _RELATED_HEADING_PATTERN.fullmatch(title)
            if heading_match and heading.parent.tag in ("div", "section"):
                yield heading.parent
    after_prose = False
    for element in elements:
        after_prose = element.parent in in_story and (after_prose or element.tag == "p")
        if element.tag == "article" and after_prose:
            yield element


def _find_boilerplate_candidates(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the elements whose tag, name or position suggests boilerplate."""
    in_story = _with_descendants(elements, (e for e in elements if e.tag == "article"))
    in_article = _with_descendants(
        elements, (e for e in elements if e.tag in _ARTICLE_TAGS)
    )
    in_code = _with_descendants(
        elements, (e for e in elements if e.tag in ("code", "pre"))
    )

    def is_candidate(element: Element) -> bool:
        name_tokens = _get_name_tokens(element)
        signals = name_tokens & _BOILERPLATE_NAMES | {element.tag} & _BOILERPLATE_TAGS
        signals |= {element.attributes.get("role")} & _BOILERPLATE_ROLES
        if element.attributes.get("aria-hidden") == "true" and element.block is element:
            signals |= {"aria-hidden"}
        if element not in in_story:
            signals |= name_tokens & _PERIPHERAL_NAMES
        if not signals or element.tag in _NEVER_BOILERPLATE_TAGS or element in in_code:
            return False
        if signals != {"header"}:
            return True
        if element.parent.tag != "body":
            name_tokens |= _get_name_tokens(element.parent)
        return element not in in_article and not name_tokens & _STORY_NAMES

    comments = [
        *_find_comment_containers(elements, blocks, in_story),
        *_find_trailing_comments(elements, blocks),
    ]
    return {*filter(is_candidate, elements), *comments}


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements to exclude from the article based on their markup.

    A layout element such as "sidebar-right", or a page-wide form, may wrap the article. It is kept
    if it contains an ``h1`` or ``main``, most of the prose, and every ``article`` element.
    """
    candidates = _find_boilerplate_candidates(elements, blocks)
    landmark_counts = _subtree_sums(
        elements, ((e, 1) for e in elements if e.tag in ("h1", "main"))
    )
    ambiguous = candidates & landmark_counts.keys()
    excluded = _with_descendants(
        elements, [*filter(_is_non_content, elements), *candidates - ambiguous]
    )
    if not ambiguous:
        return excluded
    parts = ((e, text) for block in blocks for e, text in block if e not in excluded)
    prose_lengths = (
        (e, len(t.strip())) for e, t in parts if not e.in_link and e.block.tag != "h1"
    )
    chars = _subtree_sums(elements, prose_lengths)
    root = elements[0]
    articles = (e for e in elements if e.tag == "article" and e not in excluded)
    article_counts = _subtree_sums(elements, ((e, 1) for e in articles))
    wrappers = {
        e
        for e in ambiguous
        if 2 * chars[e] > chars[root] and article_counts[e] == article_counts[root]
    }
    return excluded | _with_descendants(elements, ambiguous - wrappers)


def _iter_paragraphs(
    blocks: list[Block], excluded: set[Element]
) -> Iterable[_Paragraph]:
    for block in blocks:
        parts = [(element, text) for element, text in block if element not in excluded]
        text = _join_text(parts)
        if text and not (
            parts[0][0].block.tag == "div" and _ADVERT_CAPTION_PATTERN.fullmatch(text)
        ):
            link_chars = sum(
                len(" ".join(part.split()))
                for element, part in parts
                if element.in_link
            )
            yield _Paragraph(parts[0][0].block, text, link_chars)


def _find_main_region(
    elements: list[Element], paragraphs: list[_Paragraph], h1_counts: Counter
) -> set[Element]:
    """Return the elements in articles with an ``h1``, falling back to ``main``, then the full page.

    A region qualifies only if its prose, excluding headings, is longer than a byline.
    """
    article_roots = [e for e in elements if e.tag == "article" and h1_counts[e]]
    main_roots = [
        e
        for e in elements
        if e.block is e and "main" in (e.tag, e.attributes.get("role"))
    ]
    for roots in filter(None, [article_roots, main_roots]):
        region = _with_descendants(elements, roots)
        prose = (
            p
            for p in paragraphs
            if p.element in region and p.element.tag not in _HEADING_TAGS
        )
        if sum(len(p.text) - p.link_chars for p in prose) > _BYLINE_CHARS:
            return region
    return set(elements)


def _score_containers(paragraphs: list[_Paragraph]) -> Counter:
    totals = Counter()
    for paragraph in paragraphs:
        element = paragraph.element
        score = paragraph.points
        while element.tag in _PROSE_TAGS:
            element = element.parent.block
        for weight in _ANCESTOR_WEIGHTS:
            totals[element] += weight * score
            if element.parent is None:
                break
            element = element.parent.block
    return totals


def _expand_container(container: Element, chars: Counter) -> Element:
    """Return the enclosing ``article``, or else the outermost wrapper with the same text."""
    article = container
    while article is not None and article.tag != "article":
        article = article.parent
    if article is not None:
        return article
    while container.parent is not None and chars[container.parent] == chars[container]:
        container = container.parent
    return container


def extract_article_blocks(html: str) -> list[str]:
    """Return the text blocks of a page's article, in document order."""
    elements, blocks = parse_page(html)
    paragraphs = list(_iter_paragraphs(blocks, _find_boilerplate(elements, blocks)))
    if not paragraphs:
        return []
    chars = _subtree_sums(elements, ((p.element, len(p.text)) for p in paragraphs))
    link_chars = _subtree_sums(
        elements, ((p.element, p.link_chars) for p in paragraphs)
    )
    p_counts = _subtree_sums(
        elements, ((p.element, 1) for p in paragraphs if p.element.tag == "p")
    )
    h1_counts = _subtree_sums(
        elements, ((p.element, 1) for p in paragraphs if p.element.tag == "h1")
    )
    base_scores = _score_containers(paragraphs)
    region = _find_main_region(elements, paragraphs, h1_counts)

    def score(element: Element) -> float:
        bonus = _ARTICLE_BONUS if _is_named_article(element) else 1
        return base_scores[element] * bonus * (1 - link_chars[element] / chars[element])

    def is_menu(element: Element) -> bool:
        return link_chars[element] > _MENU_LINK_DENSITY * chars[element]

    best = max(base_scores, key=lambda element: (element in region, score(element)))
    if not score(best):
        return []
    threshold = _SIBLING_SCORE_RATIO * score(best)
    container = _expand_container(best, chars)
    parent_is_article = container.parent is not None and _is_named_article(
        container.parent
    )

    def is_continuation(sibling: Element) -> bool:
        has_missing_title = h1_counts[sibling] and not h1_counts[container]
        if has_missing_title and (
            parent_is_article
            or _get_name_tokens(sibling) & (_TITLE_NAMES | _STORY_NAMES)
        ):
            return True
        if container.tag in _ARTICLE_TAGS:
            return sibling.tag == container.tag and score(sibling) >= threshold
        css_class = sibling.attributes.get("class")
        is_section = (
            parent_is_article and p_counts[sibling] and sibling.tag == container.tag
        )
        has_same_class = (
            css_class or is_section
        ) and css_class == container.attributes.get("class")
        penalty = (
            _LOOSE_TEXT_SCORE if p_counts[container] and not p_counts[sibling] else 0
        )
        return (
            sibling.tag in _PROSE_TAGS
            or has_same_class
            or score(sibling) >= threshold + penalty
        )

    siblings = (
        e
        for e in elements
        if e.parent is container.parent and chars[e] and not is_menu(e)
    )
    selected = {container, *filter(is_continuation, siblings)}
    for element in elements:
        is_link_list = element.tag in (
            "div",
            "ol",
            "section",
            "table",
            "ul",
        ) and is_menu(element)
        if element.parent in selected and not is_link_list:
            selected.add(element)
    return [paragraph.text for paragraph in paragraphs if paragraph.element in selected]


def extract_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Add the article from each row's full ``html`` as ``text``, and its length as ``n_chars``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are removed; article headings are kept. Whitespace within a block is collapsed to one
    space, and blocks are joined with ``separator``. Ties between containers resolve to the first.

    A page that is null, empty or has no article yields an empty string. Malformed markup and any
    nesting depth are supported. Duplicate rows are preserved, empty input gives empty output, and
    existing output columns are overwritten.
    """

    def extract(html_batch: pa.Array):
        return [
            pa.array(
                [
                    separator.join(extract_article_blocks(html))
                    for html in to_python_strings(html_batch)
                ]
            )
        ]

    extracted = with_computed_columns(pages, "html", "text string", extract)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
