"""Main content detection: select the text slots of a wrapper that contain the article.

The body is the container with the most prose per occurrence across all of a host's pages, so a long
comment or short article on one page does not skew the choice. Link text is excluded and template
text is heavily down-weighted. Trailing comment and teaser sections are then removed, and the title
and lead paragraphs that precede the body are added.
"""

from collections.abc import Iterator
from itertools import pairwise

from keelbook.llm.markup import ASIDE_SUFFIX, get_tag
from keelbook.llm.wrappers import TEXT, Node, descendants

_HEADINGS = {f"h{level}" for level in range(1, 7)}
# Elements whose text is attributed to the enclosing container.
_PROSE_TAGS = _HEADINGS | {TEXT}
_PROSE_TAGS |= set(
    "address blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
# Score multipliers for text inside a semantic content element or an element containing the title.
_BODY_TAG_WEIGHTS = {"article": 8, "main": 2}
_TITLE_WEIGHT = 3
_TEMPLATE_WEIGHT = 0.05
_MAX_LINK_SHARE = 0.7

Path = tuple[Node, ...]


def article_blocks(aligned: Node) -> list[int]:
    """Return the sorted indexes of the article's blocks for a page aligned with its wrapper."""
    path = max(_iter_body_candidates((aligned,)), key=_score_body_candidate)
    articles = [node for node in path if get_tag(node.label) == "article"]
    body = (articles or path)[-1]
    slots = list(_slots(body, "", path))
    keep_template = _is_duplicated_article(slots)
    selected = {
        n
        for slot, tag in slots
        if _is_content(slot, tag, keep_template)
        for n in slot.blocks
    }
    selected |= {
        n
        for slot, tag in slots
        if tag in _HEADINGS
        for n in slot.blocks
        if n + 1 in selected
    }
    if selected and not any(tag == "h1" for _, tag in slots):
        selected |= _find_lead_blocks(path, min(selected), max(selected))
    first_block = min(selected, default=0)
    return sorted(
        selected
        | {
            n
            for n in _iter_section_header_blocks(body)
            if n > first_block and n + 1 in selected
        }
    )


def _is_duplicated_article(slots: list[tuple[Node, str]]) -> bool:
    """Return whether static text dominates, indicating a duplicated article, not a template."""
    has_titles = any(tag == "h1" and not slot.is_template for slot, tag in slots)
    template_weight = _TEMPLATE_WEIGHT if has_titles else 1
    body_slots = (slot for slot, tag in slots if tag != "h1" or slot.is_template)
    return (
        sum(
            slot.chars * (template_weight if slot.is_template else -1)
            for slot in body_slots
        )
        > 0
    )


def _is_content(slot: Node, tag: str, keep_template: bool = False) -> bool:
    is_prose = slot.linked <= _MAX_LINK_SHARE * slot.chars
    return tag == "h1" or is_prose and (keep_template or not slot.is_template)


def _iter_matched_children(node: Node) -> Iterator[Node]:
    return (child for child in node.children if child.blocks is not None)


def _iter_body_candidates(path: Path) -> Iterator[Path]:
    """Yield the path from the root to each element that could be the article body."""
    yield path
    for child in _iter_matched_children(path[-1]):
        is_eligible = not child.label.endswith(ASIDE_SUFFIX) or _is_page_container(
            child, path[0]
        )
        if is_eligible and get_tag(child.label) not in _PROSE_TAGS:
            yield from _iter_body_candidates((*path, child))


def _is_page_container(node: Node, root: Node) -> bool:
    """Return whether an aside (e.g. a form) actually contains the title and most of the text.

    A lower-level heading is enough if the element has nested asides and the host has no content
    outside asides.
    """
    _, *inner_nodes = descendants(node)
    tags = {get_tag(inner.label) for inner in inner_nodes}
    if tags.isdisjoint(("h1", "main")):
        has_asides = any(
            inner.label.endswith(ASIDE_SUFFIX) and not inner.repeated
            for inner in inner_nodes
        )
        if not has_asides or tags.isdisjoint(_HEADINGS) or _has_content(root):
            return False
    return 2 * sum(inner.chars for inner in inner_nodes) > sum(
        n.chars for n in descendants(root)
    )


def _has_content(node: Node) -> bool:
    """Return whether any of the host's pages has prose under this node, excluding asides."""
    if node.label == TEXT:
        return _is_content(node, "")
    return not node.label.endswith(ASIDE_SUFFIX) and any(
        map(_has_content, node.children)
    )


def _score_body_candidate(path: Path) -> float:
    body = path[-1]
    title_chars = sum(
        _measure_prose(child) for child in body.children if child.label == "h1"
    )
    tag_weight = max(
        1 if node.repeated else _BODY_TAG_WEIGHTS.get(get_tag(node.label), 1)
        for node in path
    )
    title_weight = _TITLE_WEIGHT if any(map(_has_title, path)) else 1
    return (
        tag_weight
        * (title_chars + title_weight * (_measure_prose(body) - title_chars))
        / body.n_seen
    )


def _has_title(node: Node) -> bool:
    return any(
        child.label == "h1" and _has_content(child)
        for child in _iter_matched_children(node)
    )


def _measure_prose(node: Node) -> float:
    if node.label == TEXT:
        return (node.chars - node.linked) * (
            _TEMPLATE_WEIGHT if node.is_template else 1
        )
    return sum(_measure_prose(child) for child in node.children if _is_paragraph(child))


def _is_paragraph(node: Node) -> bool:
    """Return whether the node is a prose element or a repeated element containing only text."""
    if node.label.endswith(ASIDE_SUFFIX):
        return False
    is_repeated_text = node.repeated and all(
        child.label == TEXT for child in node.children
    )
    return is_repeated_text or get_tag(node.label) in _PROSE_TAGS


def _slots(node: Node, parent_tag: str, path: Path = ()) -> Iterator[tuple[Node, str]]:
    """Yield the page's (text slot, tag) pairs under a node, minus asides and trailing boilerplate."""
    if node.label == TEXT:
        yield node, parent_tag
        return
    children = [
        child
        for child in _iter_matched_children(node)
        if not child.label.endswith(ASIDE_SUFFIX)
    ]
    if any(node is path_node for path_node in path) and any(
        _is_trailing_boilerplate(c, path) for c in children
    ):
        prose = (
            c
            for c in children
            if _has_content(c) and not _is_trailing_boilerplate(c, path)
        )
        prose_end = max(map(_get_last_block_index, prose), default=-1)
        children = [
            c
            for c in children
            if _get_last_block_index(c) < prose_end
            or not _is_trailing_boilerplate(c, path)
        ]
    for child in children:
        yield from _slots(child, get_tag(node.label), path)


def _iter_section_header_blocks(
    node: Node, is_in_header: bool = False
) -> Iterator[int]:
    """Yield the block indexes of `h2`-`h6` headings inside a header, such as a section header."""
    for child in _iter_matched_children(node):
        is_header = child.label.endswith(ASIDE_SUFFIX) and _is_header(child.label)
        if is_in_header and child.label in _HEADINGS - {"h1"}:
            slots = (slot for slot, tag in _slots(child, "") if _is_content(slot, tag))
            yield from (index for slot in slots for index in slot.blocks)
        elif child.label not in _PROSE_TAGS and (
            is_header or not child.label.endswith(ASIDE_SUFFIX)
        ):
            yield from _iter_section_header_blocks(child, is_in_header or is_header)


def _is_header(label: str) -> bool:
    return get_tag(label) == "header" or label.endswith(f"header{ASIDE_SUFFIX}")


def _is_trailing_boilerplate(node: Node, path: Path) -> bool:
    """Return whether the node is boilerplate (e.g. comments or teasers) if it ends the article.

    Matches a list of records or, outside an `article`, a container starting with a template heading.
    """
    tag = get_tag(node.label)
    if (
        _is_paragraph(node)
        and tag not in ("ol", "ul")
        or any(node is path_node for path_node in path)
    ):
        return False
    if any(map(_is_record, descendants(node))):
        return True
    headings = [child for child in node.children[:1] if child.label in _HEADINGS]
    has_template_heading = any(
        slot.is_template for heading in headings for slot in heading.children
    )
    is_in_article = any(get_tag(path_node.label) == "article" for path_node in path)
    return has_template_heading and not is_in_article and _has_content(node)


def _is_record(node: Node) -> bool:
    """Return whether the node is a repeated multi-field container. `li` needs a non-prose field."""
    if not node.repeated or len(node.children) < 2:
        return False
    if get_tag(node.label) == "li":
        return any(field.label not in _PROSE_TAGS for field in node.children)
    return get_tag(node.label) in ("div", "article")


def _get_last_block_index(node: Node) -> int:
    return max(
        (index for inner in descendants(node) for index in inner.blocks or ()),
        default=-1,
    )


def _find_lead_blocks(path: Path, first_block: int, last_block: int) -> set[int]:
    """Return the blocks of a title preceding the body and of later paragraphs outside the body.

    Paragraphs in a separate container are included only if it is a sibling of the title and they
    precede the body.
    """
    titles = [
        index
        for depth, node in enumerate(path)
        for child in _iter_matched_children(node)
        for index in _iter_title_blocks(
            child, is_doubtful=depth == 0 and child.label.endswith(ASIDE_SUFFIX)
        )
        if index < first_block
    ]
    sibling_blocks = [
        (index, tag, _is_paragraph(child))
        for node, next_node in pairwise(path)
        for child in _iter_matched_children(node)
        if child is not next_node
        and not child.label.endswith(ASIDE_SUFFIX)
        and not _is_trailing_boilerplate(child, path)
        for slot, tag in _slots(child, "")
        if _is_content(slot, "")
        and (_is_paragraph(child) or tag == "p" and _has_title(node))
        for index in slot.blocks
    ]
    # Without an `h1`, fall back to a lower-level heading immediately before the body.
    titles = titles or [
        n for n, tag, _ in sibling_blocks if tag in _HEADINGS and n == first_block - 1
    ]
    start = max(titles, default=first_block)
    return {start} | {
        n
        for n, _, is_paragraph in sibling_blocks
        if start < n < (last_block if is_paragraph else first_block)
    }


def _iter_title_blocks(node: Node, is_doubtful: bool) -> Iterator[int]:
    """Yield `h1` block indexes. In a page-level header (`is_doubtful`), the text must have varied."""
    for heading in descendants(node):
        for slot in _iter_matched_children(heading) if heading.label == "h1" else ():
            if not slot.is_template and not (is_doubtful and slot.wording):
                yield from slot.blocks
