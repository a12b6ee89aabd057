"""Document fingerprints as Merkle trees over sentences, paragraphs and sections.

Equal root digests imply equal texts. Trees are diffed top-down, descending only into nodes whose digest has no
match in the other tree, until the edited sentences are reached. Each line is a paragraph. Sections use
content-defined chunking: a section ends at a blank line or at a boundary selected by a paragraph's digest, so an
insertion does not change the digests of other sections.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meterworks.llm.frames import select_texts

LEVELS = ("document", "section", "paragraph", "sentence")
_PARAGRAPHS_PER_SECTION = 8
_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n?|\n")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。\s]*|[.!?。\s]+")
_NODE_TYPE = pa.struct(
    {
        "level": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "digest": pa.binary(),
    }
)
_TREE_TYPE = pa.struct({"fingerprint": pa.string(), "nodes": pa.list_(_NODE_TYPE)})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "other_fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)

# (digest, length in code points, children)
Node = tuple[bytes, int, Sequence["Node"]]


def _build_parent_node(children: Sequence[Node]) -> Node:
    digest = blake2b(
        b"".join([child[0] for child in children]), digest_size=16, node_depth=1
    ).digest()
    return digest, sum([child[1] for child in children]), children


def _build_paragraph_node(text: str) -> Node:
    sentences = _SENTENCE_PATTERN.findall(text)
    return _build_parent_node(
        [
            (blake2b(sentence.encode(), digest_size=16).digest(), len(sentence), ())
            for sentence in sentences
        ]
    )


def _build_merkle_tree(
    text: str | None, build_paragraph: Callable[[str], Node] = _build_paragraph_node
) -> Node:
    sections: list[list[Node]] = [[]]
    for line in _PARAGRAPH_PATTERN.findall(text or ""):
        sections[-1].append(paragraph := build_paragraph(line))
        if line.isspace() or paragraph[0][0] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append([])
    return _build_parent_node(
        [_build_parent_node(section) for section in sections if section]
    )


def _expand_children(nodes: list[tuple[int, Node]]) -> list[tuple[int, Node]]:
    """Return the children of ``nodes``, each paired with its start offset in code points."""
    return [
        child
        for start, (_, _, children) in nodes
        for child in zip(
            accumulate([size for _, size, _ in children], initial=start), children
        )
    ]


def _find_unmatched_nodes(
    nodes: list[tuple[int, Node]], other_nodes: list[tuple[int, Node]]
) -> list[tuple[int, Node]]:
    """Return the multiset difference of ``nodes`` and ``other_nodes``, matching by digest."""
    digest_counts = Counter([node[0] for _, node in other_nodes])
    unmatched = []
    for entry in nodes:
        if digest_counts.get(digest := entry[1][0]):
            digest_counts[digest] -= 1
        else:
            unmatched.append(entry)
    return unmatched


def _nodes_to_spans(nodes: list[tuple[int, Node]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, (_, size, _) in nodes:
        spans.append(
            (spans.pop()[0] if spans and spans[-1][1] == start else start, start + size)
        )
    return spans


def _compare_trees(tree: Node, other_tree: Node) -> tuple:
    left, right = [(0, tree)], [(0, other_tree)]
    for level in LEVELS:
        if level != LEVELS[0]:
            left = _expand_children(left)
            right = _expand_children(right)
        left, right = _find_unmatched_nodes(left, right), _find_unmatched_nodes(
            right, left
        )
    removed = _nodes_to_spans(left)
    added = _nodes_to_spans(right)
    changed_length = sum(end - start for start, end in removed + added)
    return (
        tree[0].hex(),
        other_tree[0].hex(),
        1 - changed_length / max(1, tree[1] + other_tree[1]),
        removed,
        added,
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the hex root digest) and the tree's ``nodes`` in level order for each row.

    Each node has a ``level``, ``start`` and exclusive ``end`` offsets in code points, and a ``digest`` that can be
    used as a join key to find identical parts across documents. Null text is fingerprinted as an empty string.
    """

    def fingerprint_text(text: pa.Scalar) -> tuple:
        tree = _build_merkle_tree(text.as_py())
        level_nodes, nodes = [(0, tree)], []
        for level in LEVELS:
            nodes += [
                (level, start, start + size, digest)
                for start, (digest, size, _) in level_nodes
            ]
            level_nodes = _expand_children(level_nodes)
        return tree[0].hex(), nodes

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(fingerprint_text, texts), _TREE_TYPE, size=len(texts))

    tree = F.arrow_udf(fingerprint_batch, from_arrow_type(_TREE_TYPE))("text")
    return (
        select_texts(docs)
        .select("doc_id", tree.alias("tree"))
        .select("doc_id", "tree.*")
    )


def compare_texts(text: Column | str, *other_texts: Column | str) -> Column:
    """Return an array column comparing ``text`` with each of ``other_texts``. Nulls are treated as empty strings.

    Each element contains ``fingerprint``, ``other_fingerprint``, the spans ``removed`` from ``text``, the spans
    ``added`` in the other text, and ``likeness``: the fraction of both texts' code points outside those spans
    (1 if both are empty). Moving a part changes the root digest but does not count as an edit. When a repeated
    part is only partially matched, its last occurrences are reported as edited.
    """

    def compare(rows: pa.Array) -> pa.Array:
        build_paragraph = lru_cache(1024)(_build_paragraph_node)
        comparisons = []
        for row in rows:
            tree, *other_trees = (
                _build_merkle_tree(version, build_paragraph) for version in row.as_py()
            )
            comparisons.append(
                [_compare_trees(tree, other_tree) for other_tree in other_trees]
            )
        return pa.array(comparisons, pa.list_(_COMPARISON_TYPE))

    return F.arrow_udf(compare, from_arrow_type(pa.list_(_COMPARISON_TYPE)))(
        F.array(text, *other_texts)
    )
