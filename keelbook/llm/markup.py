"""Tokenise possibly malformed HTML into a well-nested stream of tags and text blocks."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Label suffix for elements whose tag or attributes mark them as boilerplate.
ASIDE_SUFFIX = "!"
# Separates the label of an ambiguously named element from the label of its first child.
FIRST_CHILD_SEPARATOR = "/"
# Tags nested deeper than this still split text blocks, but do not open an element.
MAX_DEPTH = 80

# Element categories, based on the HTML standard.
_INLINE_TAGS = set(
    "abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_BOUNDARY_TAGS = set(
    "area base body br col embed head hr html input link meta param track".split()
)
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr"}} | dict.fromkeys(
    ("dt", "dd"), {"dt", "dd"}
)
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})
_SCOPE_TAGS = set("ul ol dl menu table".split())
_LAYOUT_TAGS = set("article div table tbody tr td".split())
_EMBEDDED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_ASIDE_TAGS = _EMBEDDED_TAGS | set("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_ASIDE_WORDS = _ADVERT_WORDS | set(
    "banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup related replies reply share sharing sidebar social subscribe toolbar".split()
)
# Values that indicate boilerplate as a role, but not necessarily as a class name.
_ASIDE_ROLES = set("alert alertdialog dialog menubar search status".split())
# `role` and `itemprop` values that make a `div` equivalent to a semantic element.
_TAG_ALIASES = {"article": "article", "articlebody": "article", "main": "main"}

_MARKUP_PATTERN = re.compile(
    r"<(?:(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)|\Z",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Classes that describe the page, its state or its topic, such as `has-sidebar` or `comments-open`.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?i:has|with|no|tag|category)(?:[-_]|(?<=[a-z])[A-Z])\S*"
    r"|\S*[-_](?i:open|closed|enabled|disabled|free)(?!\S))"
)
_CAMEL_CASE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """The text between two non-inline tags, and the number of its characters inside links."""

    text: str
    linked: int


def tokens(html: str) -> Iterator[str | Block | None]:
    """Yield a label for each element start, None for each end, and a `Block` for text in between.

    A label is the tag plus its first class or id with numeric IDs stripped, such as `p.note-`. It
    ends in `FIRST_CHILD_SEPARATOR` for a layout element that is unnamed or whose names the label
    does not fully capture. Scripts, styles and comments are skipped. Missing end tags are inferred
    and unmatched ones are ignored.
    """
    open_tags: list[str] = []
    fragments = []
    link_chars = 0
    in_link = False
    prev_end = 0
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > prev_end:
            fragments.append(_unescape_html(html[prev_end:start]))
            link_chars += in_link * len(fragments[-1].strip())
        prev_end = end
        _, end_slash, tag, attributes = match.groups()
        if tag is None and start < len(html):
            continue
        tag = (tag or "html").lower()
        if tag == "a":
            in_link = not end_slash and "href" in attributes.lower()
            continue
        label = (
            "" if end_slash or tag in _BOUNDARY_TAGS else _build_label(tag, attributes)
        )
        if tag in _INLINE_TAGS and not (
            tag in open_tags if end_slash else label.endswith(ASIDE_SUFFIX)
        ):
            continue

        if fragments and (text := " ".join("".join(fragments).split())):
            yield Block(text, min(link_chars, len(text)))
        fragments, link_chars = [], 0
        in_link = in_link and not end_slash
        for _ in range(
            _count_closed_elements(open_tags, tag, end_slash)
            if start < len(html)
            else len(open_tags)
        ):
            open_tags.pop()
            yield None
        if (
            label
            and len(open_tags) < MAX_DEPTH
            and not (tag in _EMBEDDED_TAGS and attributes[-1:] == "/")
        ):
            open_tags.append(tag)
            yield label


def get_tag(label: str) -> str:
    return (
        label.removesuffix(ASIDE_SUFFIX)
        .partition(FIRST_CHILD_SEPARATOR)[0]
        .partition(".")[0]
    )


def _unescape_html(text: str) -> str:
    """Unescape HTML entities, truncating decimal character references to eight digits.

    Python refuses to parse integers with thousands of digits, and eight already exceed Unicode.
    """
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _build_label(tag: str, attributes: str) -> str:
    if not attributes:
        return (
            tag
            + ASIDE_SUFFIX * (tag in _ASIDE_TAGS)
            + FIRST_CHILD_SEPARATOR * (tag in _LAYOUT_TAGS)
        )
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    cased_names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    names = cased_names.lower()
    role = attrs.get("role", "").lower()
    if tag == "div":
        tag = _TAG_ALIASES.get(role) or _TAG_ALIASES.get(
            attrs.get("itemprop", "").lower(), tag
        )
    # Match only advert keywords for headings and inline tags: a heading's id repeats its text, and
    # inline classes often come from syntax highlighting.
    is_heading = len(tag) == 2 and tag[1].isdigit()
    keywords = _ADVERT_WORDS if is_heading or tag in _INLINE_TAGS else _ASIDE_WORDS
    is_aside = (
        tag in _ASIDE_TAGS
        or role in _ASIDE_ROLES
        or not keywords.isdisjoint(re.findall("[a-z]+", names))
        or (
            names != cased_names
            and not keywords.isdisjoint(_split_camel_case(cased_names))
        )
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    # Keep short numbers in a class, since they are part of the name, as in `col-8`.
    numeric_id_pattern = "[0-9]{3,}" if attrs.get("class") else "[0-9]"
    name = re.sub(f"{numeric_id_pattern}|[^a-z0-9_-]", "", "".join(names.split()[:1]))
    is_ambiguous = tag in _LAYOUT_TAGS and names.split() != [name]
    suffix = ASIDE_SUFFIX if is_aside else FIRST_CHILD_SEPARATOR * is_ambiguous
    return tag + f".{name}" * bool(name and not is_heading) + suffix


def _split_camel_case(names: str) -> Iterator[str]:
    return map(str.lower, _CAMEL_CASE_WORD_PATTERN.findall(names))


def _count_closed_elements(open_tags: list[str], tag: str, end_slash: str) -> int:
    """Return the number of open elements that this tag closes, explicitly or implicitly."""
    if end_slash:
        return open_tags[::-1].index(tag) + 1 if tag in open_tags else 0
    if tag in _IMPLIED_END_TAGS:
        for depth, ancestor in enumerate(reversed(open_tags), 1):
            if ancestor in _IMPLIED_END_TAGS[tag]:
                return depth
            if ancestor in _SCOPE_TAGS:
                break
    allowed_in_paragraph = (
        tag in _INLINE_TAGS or tag in _BOUNDARY_TAGS or tag in _EMBEDDED_TAGS
    )
    return int(open_tags[-1:] == ["p"] and not allowed_in_paragraph)
