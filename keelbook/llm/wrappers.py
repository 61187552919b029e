"""Wrapper induction: building and aligning union-free regular expressions over web page tokens.

A wrapper is a tree of elements and text slots. Among siblings, a node may be optional or repeated,
and consecutive nodes may form a repeated group. There is no alternation. A single page is also a
wrapper, and aligning wrappers produces one that matches every page any of them matched:

- a node missing from some wrappers becomes optional;
- nodes whose count or order differs become repeated, individually or as a group;
- text that varies becomes a slot, while constant text is part of the template.

This follows RoadRunner (Crescenzi, Mecca and Merialdo, 2001), but aligns by label and so needs no
backtracking.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from keelbook.llm.markup import ASIDE_SUFFIX, FIRST_CHILD_SEPARATOR, Block, tokens

ROOT, TEXT = "body", "#text"
VARIABLE_CONTENT = 0

# Up to this many layout siblings with the same name are distinguished by position and first child.
_MAX_NUMBERED_SIBLINGS = 6


class Node(NamedTuple):
    """An element or a text slot, with statistics aggregated over the aligned pages.

    Attributes:
        joined: Whether the node is in the same repeated group as its previous sibling.
        n_seen: The number of occurrences.
        chars, linked: The total character count of its texts, and the count inside links.
        wording, page: Hashes of its text and source page; each is `VARIABLE_CONTENT` if it varies.
        blocks: The indices of its blocks on the current page, or None if absent from that page.
    """

    label: str
    children: Sequence["Node"] = ()
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    n_seen: int = 1
    chars: int = 0
    linked: int = 0
    wording: int = VARIABLE_CONTENT
    page: int = VARIABLE_CONTENT
    blocks: Sequence[int] | None = None

    @property
    def is_template(self) -> bool:
        """Whether the text appears on multiple distinct pages and is identical on all of them."""
        return self.wording != VARIABLE_CONTENT and self.page == VARIABLE_CONTENT


def read_page(html: str) -> tuple[Node, list[str]]:
    """Parse a page into a wrapper that matches it and its block texts in document order."""
    page_tokens = list(tokens(html))
    page_hash = _page_hash(page_tokens)
    texts, stack = [], [(ROOT, [])]
    for token in page_tokens:
        if token is None:
            element = _make_element(*stack.pop())
            stack[-1][1].append(element)
        elif isinstance(token, str):
            stack.append((token, []))
        else:
            text_fields = (
                len(token.text),
                token.linked,
                _hash(token.text),
                page_hash,
                (len(texts),),
            )
            stack[-1][1].append(Node(TEXT, (), False, False, False, 1, *text_fields))
            texts.append(token.text)
    return _make_element(*stack.pop()), texts


def merged(*nodes: Node) -> Node:
    """Merge nodes with the same label, aligning their children and aggregating their statistics."""
    if len(nodes) == 1:
        return nodes[0]
    fields = Node(*zip(*nodes))
    page_blocks = [blocks for blocks in fields.blocks if blocks is not None]
    return Node(
        fields.label[0],
        _align_siblings(fields.children) if any(fields.children) else (),
        any(fields.optional),
        any(fields.repeated),
        fields.joined[0],
        sum(fields.n_seen),
        sum(fields.chars),
        sum(fields.linked),
        fields.wording[0] if len(set(fields.wording)) == 1 else VARIABLE_CONTENT,
        fields.page[0] if len(set(fields.page)) == 1 else VARIABLE_CONTENT,
        list(chain(*page_blocks)) if page_blocks else None,
    )


def prune_wrapper(wrapper: Node, max_nodes: int) -> Node:
    """Drop the least frequent optional nodes if the wrapper has more than `max_nodes` nodes."""
    counts = sorted((node.n_seen for node in descendants(wrapper)), reverse=True)

    def prune(node: Node) -> Node:
        pruned_children, is_joined = [], True
        for child in node.children:
            is_joined &= child.joined
            if not child.optional or child.n_seen > counts[max_nodes]:
                pruned_children.append(prune(child)._replace(joined=is_joined))
                is_joined = True
        return node._replace(children=pruned_children)

    return prune(wrapper) if len(counts) > max_nodes else wrapper


def descendants(node: Node) -> Iterator[Node]:
    """Yield the node and all its descendants in pre-order."""
    yield node
    for child in node.children:
        yield from descendants(child)


def to_regex(node: Node) -> str:
    """Render a node's content as a regular expression, e.g. `<h1>#</> (<dt>#</> <dd>#</>?)+`."""
    groups: list[list[str]] = []
    for child in node.children:
        pattern = "#" if child.label == TEXT else f"<{child.label}>{to_regex(child)}</>"
        if not child.joined:
            groups.append([])
        groups[-1].append(
            pattern + ("", "?", "+", "*")[child.optional + 2 * child.repeated]
        )
    return " ".join(
        f"({' '.join(group)})+" if group[1:] else group[0] for group in groups
    )


def to_json(wrapper: Node) -> str:
    """Serialize a wrapper to JSON, omitting the page-specific `blocks` field."""

    def encode(node: Node) -> list:
        return [node.label, [*map(encode, node.children)], *node[2:-1]]

    return json.dumps(encode(wrapper), separators=",:")


def from_json(text: str) -> Node:
    def decode(fields: list) -> Node:
        return Node(fields[0], [*map(decode, fields[1])], *fields[2:])

    return decode(json.loads(text))


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) or 1


def _page_hash(page_tokens: list[str | Block | None]) -> int:
    """Hash the main content, so duplicate articles match regardless of their menus and adverts."""
    texts, aside_stack = [], [False]
    for token in page_tokens:
        if token is None:
            aside_stack.pop()
        elif isinstance(token, str):
            aside_stack.append(aside_stack[-1] or token.endswith(ASIDE_SUFFIX))
        elif not aside_stack[-1]:
            texts.append(token.text)
    return _hash(
        " ".join(texts or [t.text for t in page_tokens if isinstance(t, Block)])
    )


def _make_element(label: str, children: list[Node]) -> Node:
    if label.endswith(FIRST_CHILD_SEPARATOR):
        label += "".join(
            child.label.removesuffix(ASIDE_SUFFIX) for child in children[:1]
        )
    if len(children) > 1 and len({child.label for child in children}) < len(children):
        children = _generalise_siblings([children])
    return Node(label, children, blocks=())


def _align_siblings(sequences: Sequence[Sequence[Node]]) -> list[Node]:
    """Align several sibling sequences into one sequence that matches them all."""
    if (
        len({tuple((node.label, node.joined) for node in nodes) for nodes in sequences})
        == 1
    ):
        return [merged(*aligned_nodes) for aligned_nodes in zip(*sequences)]
    return _generalise_siblings(sequences)


def _generalise_siblings(sequences: Sequence[Sequence[Node]]) -> list[Node]:
    """Resolve mismatches by putting all nodes in one order and allowing each observed transition."""
    key_sequences = _alignment_keys(sequences)
    nodes_by_key, order = defaultdict(list), []
    for keys, nodes in zip(key_sequences, sequences):
        # Insert each new node after all the nodes that precede it in its own sequence.
        positions, max_pos = {key: (pos, 0) for pos, key in enumerate(order)}, -1
        for ordinal, (key, node) in enumerate(zip(keys, nodes), 1):
            max_pos = max(max_pos, positions.setdefault(key, (max_pos, ordinal))[0])
            nodes_by_key[key].append(node)
        order = sorted(positions, key=positions.get)
    positions = {key: pos for pos, key in enumerate(order)}

    transitions = set()
    for keys, nodes in zip(key_sequences, sequences):
        path = [positions[key] for key in keys]
        transitions.update(pairwise([-1, *path, len(positions)]))
        groups = pairwise(
            [*(i for i, node in enumerate(nodes) if not node.joined), len(nodes)]
        )
        transitions.update(
            (path[end - 1], path[start]) for start, end in groups if end - start > 1
        )
    return _apply_quantifiers(
        transitions, [merged(*nodes_by_key[key]) for key in positions]
    )


def _alignment_keys(sequences: Sequence[Sequence[Node]]) -> list[list[tuple[str, int]]]:
    """Return an alignment key for each node; nodes with equal keys are merged.

    Nodes are keyed by label. Layout elements also get an occurrence index, provided their count is
    the same in every sequence that contains them; otherwise they too are treated as repeats.
    """
    counts_by_label = defaultdict(set)
    for nodes in sequences:
        layout_nodes = [node for node in nodes if FIRST_CHILD_SEPARATOR in node.label]
        for label, n in Counter(node.label for node in layout_nodes).items():
            counts_by_label[label].add(n)
    numbered_labels = {
        label
        for label, counts in counts_by_label.items()
        if max(counts) == min(counts) <= _MAX_NUMBERED_SIBLINGS
    }
    key_sequences = []
    for nodes in sequences:
        next_index = defaultdict(int)
        key_sequences.append([])
        for node in nodes:
            key_sequences[-1].append((node.label, next_index[node.label]))
            next_index[node.label] += node.label in numbered_labels
    return key_sequences


def _apply_quantifiers(
    transitions: set[tuple[int, int]], nodes: list[Node]
) -> list[Node]:
    """Mark self-loops as repeated nodes, back edges as repeated groups, skipped nodes as optional."""
    joined, skipped = bytearray(len(nodes) + 1), set()
    for source, target in transitions:
        if target < source:
            joined[target + 1 : source + 1] = [True] * (source - target)
    for source, target in transitions:
        if target < source:
            skipped.update(range(source + 1, joined.index(False, source + 1)))
            skipped.update(range(joined.rindex(False, 0, target + 1), target))
        else:
            skipped.update(range(source + 1, target))
    return [
        node._replace(
            optional=node.optional or pos in skipped,
            repeated=node.repeated or (pos, pos) in transitions,
            joined=bool(joined[pos]),
        )
        for pos, node in enumerate(nodes)
    ]
