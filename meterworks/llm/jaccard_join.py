"""Exact Jaccard self-join on word shingles using a token-group matrix (Li et al., "LES3", 2021).

1. Deduplicate identical shingle sets. Prune sets that share too few shingles with the rest of the corpus to have
   any match, first with a prefix filter and then with exact frequencies.
2. Partition the remaining sets into groups of similar sets. The matrix holds each group's union of shingles.
3. Probe the matrix with each set's rarest shingles. Shingles missing from a group's union give an upper bound on
   the overlap with every member, and only groups whose bound reaches the threshold become candidates.
4. Verify candidate groups in blocks of bounded size, emitting spanning forests instead of all matching pairs.

Two sets are *linked* if their similarity reaches the threshold. A group is *tight* if all its members are linked to
its leader. A set linked to that leader can skip verification against the other members, so a large cluster of
near-duplicates takes linear time. Shingles and sets are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterworks.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    splitmix64,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    to_struct_array,
)
from meterworks.llm.frames import (
    alias_unused_columns,
    apply_text_udf,
    stored,
    text_key,
    select_texts,
    with_hot_key_estimates,
)
from meterworks.llm.words import hash_shingles, tokenize_whitespace
from meterworks.operators.graph import find_connected_components
from meterworks.operators.relations import (
    null_safe_join,
    broadcast_if_small,
    aggregate_for_skew_join,
)

# Prefix length = (number of shingles a matching set may lack) + 1 + (set size // _PREFIX_MARGIN).
_PREFIX_MARGIN = 20
_SETS_PER_BLOCK = 1024
_DENSE_COLUMNS = 4096


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking texts whose sets of ``words``-word shingles have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer words forms a single shingle.
    ``block_shingles`` is the approximate shingle limit for each side of a comparison block; it never affects results.
    """

    words: int = 5
    threshold: float = 0.8
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1000).as_integer_ratio()

    def links[T](self, overlap: T, size: T, other_size: T) -> T:
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def least_overlap(self, size: str) -> str:
        """Return a SQL expression for the minimum overlap a set of this size needs to reach the threshold."""
        numerator, denominator = self.ratio
        return f"(({size} * {numerator}L + {denominator - 1}) DIV {denominator})"


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, with offsets. Long shingles tend to be rare, so they sort first."""
    hashes, byte_lengths, offsets = hash_shingles(tokenize_whitespace(texts), width)
    length_rank = (63 - np.minimum(3 * byte_lengths // width, 63)).astype(np.uint64)
    tokens = length_rank << 58 | hashes >> 6
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return tokens[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _build_set_prefixes(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, and its shingle set's ``set_id``, ``size`` and prefix (``head``)."""
    numerator, denominator = similarity.ratio

    def compute_prefixes(batch: pa.Array) -> pa.Array:
        tokens, offsets = _build_shingle_sets(batch, similarity.words)
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(
            sizes,
            sizes * (denominator - numerator) // denominator
            + 1
            + sizes // _PREFIX_MARGIN,
        )
        return to_struct_array(
            set_id=reduce_segments(np.add, splitmix64(tokens), offsets).view(np.int64),
            size=sizes,
            head=to_list_array(
                tokens[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64),
                sizes_to_offsets(prefix_lengths),
            ),
        )

    prefix_struct = apply_text_udf(
        compute_prefixes, "set_id long, size long, head array<long>"
    ).alias("outline")
    rows = texts.select("doc_id", text_key().alias("text_key"), prefix_struct)
    return stored(rows.select("doc_id", "text_key", "outline.*"), "shingle_outlines")


def _find_candidate_sets(
    texts: DataFrame, prefixes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``set_id`` and all ``tokens`` for sets whose prefix overlaps other prefixes enough to allow a link."""

    def build_postings(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", "set_id", F.explode("head").alias("token"))

    token_window = Window.partitionBy("token", "salt")
    hit_counts = (
        with_hot_key_estimates(prefixes, build_postings, "token")
        .selectExpr(
            "token",
            "IF(estimate IS NULL, NULL, hash(doc_id, set_id)) AS salt",
            "set_id",
        )
        .withColumn(
            "shared",
            F.min("set_id").over(token_window) < F.max("set_id").over(token_window),
        )
        .filter("shared OR salt IS NOT NULL")
        .groupBy("set_id")
        .agg(F.count("*").alias("hits"))
    )
    representatives = (
        prefixes.groupBy("set_id", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "text_key")).alias("example"),
        )
        .join(hit_counts, "set_id")
        .filter(
            f"hits >= copies * (1 + {similarity.least_overlap('size')} DIV {_PREFIX_MARGIN})"
        )
        .select("set_id", "example.*")
    )

    def compute_full_sets(batch: pa.Array) -> pa.Array:
        tokens, offsets = _build_shingle_sets(batch, similarity.words)
        return to_list_array(tokens.view(np.int64), offsets)

    candidates = null_safe_join(
        texts.withColumn("text_key", text_key()),
        broadcast_if_small(representatives),
        ["doc_id", "text_key"],
    )
    deduplicated = candidates.select("set_id", "text").dropDuplicates(["set_id"])
    return stored(
        deduplicated.select(
            "set_id", apply_text_udf(compute_full_sets, "array<long>").alias("tokens")
        ),
        "shingle_sets",
    )


def _assign_minhash_buckets(
    sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each set's ``size``, the ``tokens`` it shares with other sets (rarest first) and its bucket (``family``).

    The bucket is a MinHash over the shingles whose frequency is close to the set's lower quartile. This excludes
    both document-specific edits and boilerplate, so near-duplicates collide far more often than with plain MinHash.
    """

    def build_postings(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "set_id", "CAST(size(tokens) AS LONG) AS size", "explode(tokens) AS token"
        )

    token_window = Window.partitionBy(
        "token", F.expr("IF(estimate IS NULL, NULL, set_id)")
    )
    near_quartile_sql = "filter(shared, entry -> entry.holders * 2 > usual AND entry.holders < usual * 2)"
    return stored(
        with_hot_key_estimates(sets, build_postings, "token")
        .withColumn("holders", F.coalesce("estimate", F.count("*").over(token_window)))
        .filter("holders > 1")
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared"))
        .filter(f"size(shared) >= {similarity.least_overlap('size')}")
        .selectExpr("*", "shared[size(shared) DIV 4].holders AS usual")
        .selectExpr(
            "set_id",
            "size",
            "shared.token AS tokens",
            f"array_min(transform({near_quartile_sql}, entry -> xxhash64(entry.token))) AS family",
        ),
        "shingle_families",
    )


def _is_linked_to_leader(similarity: SimilaritySettings) -> Column:
    overlap = F.size(F.array_intersect("tokens", "leader_tokens")).cast("long")
    return (F.col("set_id") == F.col("leader")) | similarity.links(
        overlap, F.col("size"), F.col("leader_size")
    )


def _select_as_leaders(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        "set_id AS leader", "size AS leader_size", "tokens AS leader_tokens"
    )


def _assign_leader_groups(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign ``group_id`` by splitting each bucket into a tight group around its ``leader`` and a leaderless rest.

    The leader is the member with the fewest unshared shingles, which makes it the most likely original.
    """
    leaders = aggregate_for_skew_join(
        sets,
        ["family"],
        leader=F.expr("min_by(set_id, struct(size - size(tokens), set_id))"),
    )
    return stored(
        sets.join(leaders.join(_select_as_leaders(sets), "leader"), "family")
        .withColumn("leader", F.when(_is_linked_to_leader(similarity), F.col("leader")))
        .selectExpr(
            "set_id", "size", "tokens", "leader", "xxhash64(family, leader) AS group_id"
        ),
        "shingle_groups",
    )


def _find_candidate_groups(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``set_id``, ``group_id`` and ``leader`` for each set-group pair the token-group matrix cannot prune.

    Links are symmetric, so for any two groups only members of the smaller group probe the larger one.
    """
    matrix = members.select(F.explode("tokens").alias("token"), "group_id").distinct()
    group_stats = aggregate_for_skew_join(
        members,
        ["group_id", "leader"],
        sets=F.count("*"),
        least=F.min("size"),
        most=F.max("size"),
    )
    prefix_length_sql = f"least(size(tokens), size(tokens) - {similarity.least_overlap('size')} + 1 + size DIV {_PREFIX_MARGIN})"
    probes = members.selectExpr(
        "set_id",
        "size",
        "group_id AS own_group",
        f"size(tokens) - {prefix_length_sql} AS unasked",
        f"explode(slice(tokens, 1, CAST({prefix_length_sql} AS INT))) AS token",
    )
    max_overlap = F.least(F.col("found") + F.col("unasked"), "most")
    return (
        probes.join(matrix, "token")
        .groupBy("set_id", "size", "own_group", "unasked", "group_id")
        .agg(F.count("*").alias("found"))
        .filter(f"found + unasked >= {similarity.least_overlap('size')}")
        .join(group_stats, "group_id")
        .filter(
            similarity.links(
                max_overlap, F.col("size"), F.greatest("least", max_overlap)
            )
        )
        .join(
            group_stats.selectExpr("group_id AS own_group", "sets AS own_sets"),
            "own_group",
        )
        .filter(
            "IF(group_id = own_group, leader IS NULL, sets > own_sets OR sets = own_sets AND group_id > own_group)"
        )
        .select("set_id", "group_id", "leader")
    )


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Compute the intersection size of every left set with every right set by multiplying incidence matrices."""
    sides = [
        (
            len(side),
            offsets_to_segment_ids(
                sizes_to_offsets(pc.list_value_length(side).to_numpy())
            ),
            pc.list_flatten(side).to_numpy(),
        )
        for side in (left, right)
    ]
    common_tokens = np.intersect1d(sides[0][2], sides[1][2])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_tokens), _DENSE_COLUMNS):
        columns = common_tokens[start : start + _DENSE_COLUMNS]
        incidence = []
        for num_rows, row_indices, tokens in sides:
            column_indices = np.searchsorted(columns, tokens).clip(max=len(columns) - 1)
            is_present = columns[column_indices] == tokens
            incidence.append(np.zeros((num_rows, len(columns)), np.float32))
            incidence[-1][row_indices[is_present], column_indices[is_present]] = 1
        overlaps += (incidence[0] @ incidence[1].T).astype(np.int64)
    return overlaps


def _build_spanning_forest(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> pa.Table:
    """Reduce the bipartite graph ``adjacency`` to one edge per non-root node, preserving its connected components."""
    sentinel = np.iinfo(np.int64).max
    left_roots, right_roots = left_ids, right_ids
    while True:
        right_roots = np.minimum(
            right_roots,
            np.where(adjacency, left_roots[:, None], sentinel).min(0, initial=sentinel),
        )
        new_left_roots = np.minimum(
            left_roots,
            np.where(adjacency, right_roots, sentinel).min(1, initial=sentinel),
        )
        if np.array_equal(new_left_roots, left_roots):
            nodes = np.concatenate((left_ids, right_ids))
            roots = np.concatenate((left_roots, right_roots))
            return pa.table(
                {"set_id": nodes[nodes != roots], "partner": roots[nodes != roots]}
            )
        left_roots = new_left_roots


def _group_into_blocks(
    probes: DataFrame,
    members: DataFrame,
    similarity: SimilaritySettings,
    *extra_columns: str,
) -> GroupedData:
    """Partition each group into blocks of bounded size so that every probe-member pair is in exactly one block."""
    weight_sql = (
        f"greatest(size(tokens) / {similarity.block_shingles}, {1 / _SETS_PER_BLOCK})"
    )
    num_blocks = F.expr(f"CAST(ceil(sum({weight_sql})) AS INT)")
    probe_block_counts = aggregate_for_skew_join(
        probes, ["group_id"], n_rows=num_blocks
    )
    grid = broadcast_if_small(
        probe_block_counts.join(
            aggregate_for_skew_join(members, ["group_id"], n_columns=num_blocks),
            "group_id",
        )
    )

    def assign_blocks(
        sets: DataFrame, is_probe: bool, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return sets.join(grid, "group_id").selectExpr(
            "group_id",
            f"pmod(hash(set_id), n_{hash_axis}s) AS block_{hash_axis}",
            f"explode(sequence(0, n_{replicate_axis}s - 1)) AS block_{replicate_axis}",
            f"{is_probe} AS visits",
            "set_id",
            "size",
            "tokens",
            *extra_columns,
        )

    block_rows = assign_blocks(probes, True, "row", "column").unionByName(
        assign_blocks(members, False, "column", "row")
    )
    return block_rows.groupBy("group_id", "block_row", "block_column")


def _compare_block(
    block: pa.Table, similarity: SimilaritySettings
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a block's probe sets, its member sets, and a boolean matrix marking the linked pairs."""
    left = block.filter(block["visits"])
    right = block.filter(pc.invert(block["visits"]))
    overlaps = _compute_intersection_sizes(left["tokens"], right["tokens"])
    return (
        left,
        right,
        similarity.links(
            overlaps, left["size"].to_numpy()[:, None], right["size"].to_numpy()
        ),
    )


def _opened(
    probes: DataFrame, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Verify candidate groups and return spanning edges that connect each probe set to all its linked members."""

    def build_block_edges(block: pa.Table) -> pa.Table:
        left, right, adjacency = _compare_block(block, similarity)
        return _build_spanning_forest(
            adjacency, left["set_id"].to_numpy(), right["set_id"].to_numpy()
        )

    return _group_into_blocks(probes, members, similarity).applyInArrow(
        build_block_edges, "set_id long, partner long"
    )


def _build_edges(members: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return edges between sets that yield the same connected components as the full similarity graph."""
    probes = stored(
        _find_candidate_groups(members, similarity)
        .join(members.select("set_id", "size", "tokens"), "set_id")
        .join(_select_as_leaders(members.filter("set_id = leader")), "leader", "left")
        .withColumn(
            "settled", F.col("leader").isNotNull() & _is_linked_to_leader(similarity)
        )
        .drop("leader_size", "leader_tokens"),
        "group_visits",
    )
    leader_edges = (
        members.select("set_id", "leader")
        .dropna()
        .union(probes.filter("settled").select("set_id", "leader"))
    )
    return leader_edges.union(
        _opened(probes.filter("NOT settled"), members, similarity)
    )


def _count_links(
    prefixes: DataFrame, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``n_links`` per non-empty ``set_id``: the number of other rows linked to a row with that set."""
    copy_counts = (
        prefixes.filter("size > 0").groupBy("set_id").agg(F.count("*").alias("copies"))
    )
    counted_members = members.join(copy_counts, "set_id").withColumn(
        "own_group", F.col("group_id")
    )
    counted_members = stored(counted_members.drop("leader"), "counted_sets")
    candidates = (
        _find_candidate_groups(members, similarity)
        .drop("leader")
        .join(counted_members.drop("group_id"), "set_id")
    )
    probes = counted_members.unionByName(
        stored(candidates.filter("group_id != own_group"), "group_guests")
    )

    def count_block_links(block: pa.Table) -> pa.Table:
        left, right, adjacency = _compare_block(block, similarity)
        left_ids = left["set_id"].to_numpy()
        right_ids = right["set_id"].to_numpy()
        adjacency &= left_ids[:, None] != right_ids
        # Pairs within a group are compared in both directions. Cross-group pairs appear once, so count both ends.
        cross_group_copies = left["copies"].to_numpy() * (
            left["own_group"].to_numpy() != left["group_id"].to_numpy()
        )
        link_counts = np.concatenate(
            (adjacency @ right["copies"].to_numpy(), cross_group_copies @ adjacency)
        )
        return pa.table(
            {"set_id": np.concatenate((left_ids, right_ids)), "links": link_counts}
        )

    blocks = _group_into_blocks(
        probes, counted_members, similarity, "copies", "own_group"
    )
    link_counts = blocks.applyInArrow(
        count_block_links, "set_id long, links long"
    ).union(copy_counts.selectExpr("set_id", "copies - 1"))
    return aggregate_for_skew_join(link_counts, ["set_id"], n_links=F.sum("links"))


def _assign_components(
    docs: DataFrame, similarity: SimilaritySettings, count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``size``, component ``root`` set and, optionally, ``n_links``."""
    texts = select_texts(docs)
    prefixes = _build_set_prefixes(texts, similarity)
    members = _assign_leader_groups(
        _assign_minhash_buckets(
            _find_candidate_sets(texts, prefixes, similarity), similarity
        ),
        similarity,
    )
    roots = find_connected_components(
        _build_edges(members, similarity)
    ).withColumnRenamed("node", "set_id")
    assignments = prefixes.join(roots, "set_id", "left")
    columns = ["doc_id", "text_key", "size", "coalesce(root, set_id) AS root"]
    if count_links:
        assignments = assignments.join(
            _count_links(prefixes, members, similarity), "set_id", "left"
        )
        columns.append("zeroifnull(n_links) AS n_links")
    return stored(assignments.selectExpr(*columns), "shingle_classes")


def find_similar_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (in rows) for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all its IDs are
    null. Text that is null or has no words has no shingles and is never linked. Duplicate rows link to each other.

    ``count_links`` adds ``n_links``, the exact number of other rows each row is linked to. Identical sets are simply
    counted, but all distinct sets in a bucket must then be compared pairwise. Block sizes stay bounded, but this
    takes quadratic time.
    """
    assignments = _assign_components(docs, similarity, count_links)
    link_columns = ["n_links"] if count_links else []
    non_empty_docs = assignments.filter("size > 0")
    empty_docs = assignments.filter("size = 0")
    components = aggregate_for_skew_join(
        non_empty_docs,
        ["root"],
        component_id=F.min("doc_id"),
        component_size=F.count("*"),
    )
    clustered = non_empty_docs.join(components, "root").select(
        "doc_id", "size", "component_id", "component_size", *link_columns
    )
    singletons = empty_docs.selectExpr(
        "doc_id",
        "size",
        "doc_id AS component_id",
        "1L AS component_size",
        *link_columns,
    )
    return clustered.unionByName(singletons).withColumnRenamed("size", "n_shingles")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` (nulls last) in each connected component.

    Ties are broken by the smallest text hash, then the smallest full-row hash. Rows with no words are always kept.
    """
    assignments = _assign_components(docs, similarity)
    join_keys = ["doc_id", "text_key"]
    key_counts = assignments.groupBy(*join_keys, "size", "root").agg(
        F.count("*").alias("copies")
    )
    min_key = F.expr(
        "min(struct(doc_id IS NULL, doc_id, text_key, copies > 1 AS repeats)) AS first"
    )
    retained_keys = (
        key_counts.filter("size > 0")
        .groupBy("root")
        .agg(min_key)
        .select("first.*")
        .select(*join_keys, "repeats")
    )
    retained_keys = stored(
        retained_keys.union(
            key_counts.filter("size = 0").selectExpr(*join_keys, "false")
        ),
        "kept_documents",
    )

    aliased_docs = alias_unused_columns(docs, "doc_id", "text")
    keyed_docs = aliased_docs.withColumn("text_key", text_key())
    result = null_safe_join(
        keyed_docs, broadcast_if_small(retained_keys.filter("NOT repeats")), join_keys
    ).select(*aliased_docs.columns)
    if not retained_keys.filter("repeats").isEmpty():
        duplicates = null_safe_join(
            keyed_docs, broadcast_if_small(retained_keys.filter("repeats")), join_keys
        )
        row_struct = F.struct(*aliased_docs.columns)
        deduplicated = duplicates.groupBy(*join_keys).agg(
            F.min_by(row_struct, F.xxhash64(row_struct.cast("string"))).alias("row")
        )
        result = result.union(deduplicated.select("row.*"))
    return result.toDF(*docs.columns)
