"""Near-duplicate line removal using an exact set-similarity join, implemented in pure Spark SQL.

Each line is represented as the set of its lowercased, space-separated tokens, sorted by ascending frequency. The join
follows PPJoin (Xiao et al., 2008): prefix, length and positional filters, then exact Jaccard similarity. Vocabulary
size grows far more slowly than corpus size, so joining on single tokens would pair each line with a constant fraction
of all others. The prefix is therefore keyed by n-grams of up to three consecutive tokens in frequency order. This adds
no false negatives: a token missing from the other line breaks at most ``width`` n-grams and an extra one at most
``width - 1``, so two matching lines of ``size`` tokens share one of their first
``width * (1 - threshold) * size + 1`` n-grams.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.frames import (
    alias_unused_columns,
    stored,
    select_texts,
    with_hot_key_estimates,
)
from meterworks.operators.relations import (
    null_safe_join,
    broadcast_if_small,
    aggregate_for_skew_join,
)

_NUM_TOKEN_COUNTERS = 2**16
_LINES_PER_SHARD = 1024
_MAX_DUPLICATED_LINES = 100_000
# Collisions from truncating the n-gram hash only add false candidates for the filters to reject.
_GRAM_KEY_SPACE = 2**40
_LINE_KEY_COLUMNS = ["line_hash", "line_check"]
# 64 parity bits distinguish lines of up to about this many tokens. Longer lines use 128 bits, or 256 at twice this length.
_PARITY_TOKENS = 96


def _parity_sql(part: int) -> str:
    """Return SQL for a 64-bit parity bitmap of the tokens that have all bits of ``part`` set above their lowest six.

    Part 0 covers the whole line; the other parts split it into halves and quarters. The bitmap is 0 if the line is
    too short to use that part.
    """
    token_bit = f"IF(token & {part << 6} = {part << 6}, 1L, 0L)" if part else "1L"
    bitmap = f"aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft({token_bit}, CAST(token & 63 AS INT)))"
    return f"IF(size(tokens) >= {_PARITY_TOKENS * part.bit_length()}, {bitmap}, 0L)"


_SIGNATURE_EXPRS = {
    "size": "CAST(size(tokens) AS LONG)",
    **{f"parity_{part}": _parity_sql(part) for part in range(4)},
}
# Each posting column takes eight bytes, so small or rarely set values are packed. High-entropy columns are adjacent.
_POSTING_EXPRS = (
    f"IF(size >= {2 * _PARITY_TOKENS}, struct(parity_2, parity_3), NULL) AS quarters",
    "shiftleft(size, 32) | position AS slot",
    "parity_1",
    "parity_0",
    "line_hash",
)


def _posting_accessor_sql(alias: str) -> str:
    """Return the SQL prefix for reading ``position`` or a signature column from the packed posting ``alias``."""
    slot_fields = (
        f"shiftright({alias}.slot, 32) AS size, {alias}.slot & {2**32 - 1} AS position"
    )
    return f"struct({slot_fields}, {alias}.parity_0, {alias}.parity_1, {alias}.quarters.parity_2, {alias}.quarters.parity_3)."


def _with_signature(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _SIGNATURE_EXPRS.items())
    )


@dataclass(frozen=True)
class _JaccardFilters:
    """Join filters for the Jaccard threshold ``above / below``, computed with integer arithmetic."""

    above: int
    below: int

    @property
    def width(self) -> int:
        """The largest n-gram size whose prefix stays within the rarest 40% of a line's tokens."""
        return max(
            width
            for width in (1, 2, 3)
            if width == 1 or 5 * width * self.slack <= 2 * self.below
        )

    @property
    def slack(self) -> int:
        return self.below - self.above

    def prefix_grams(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        last_position = (
            f"CAST({self.width * self.slack}L * size(tokens) DIV {self.below} AS INT)"
        )
        gram_tokens = ", ".join(
            f"get(tokens, position + {offset})" for offset in range(self.width)
        )
        return lines.selectExpr(
            "*", f"explode(sequence(0, {last_position})) AS position"
        ).selectExpr(f"xxhash64({gram_tokens}) AS gram", "position", *passthrough_cols)

    def may_match(self, own: str = "", other: str = "other_") -> Column:
        """Return the length and bitmap filter condition. Each differing parity bit implies an unshared token.

        ``own`` and ``other`` are the column prefixes of the two lines, which are compared at the smaller bitmap width.
        """
        sizes = f"{own}size, {other}size"

        def hamming_distance_sql(*part_groups: tuple[int, ...]) -> str:
            xor_exprs = (
                " ^ ".join(
                    f"{own}parity_{part} ^ {other}parity_{part}" for part in parts
                )
                for parts in part_groups
            )
            return " + ".join(f"bit_count({expr})" for expr in xor_exprs)

        hamming_distance = (
            f"CASE WHEN least({sizes}) < {_PARITY_TOKENS} THEN {hamming_distance_sql((0,))}"
            f" WHEN least({sizes}) < {2 * _PARITY_TOKENS} THEN {hamming_distance_sql((0, 1), (1,))}"
            f" ELSE {hamming_distance_sql((0, 1, 2, 3), (1, 3), (2, 3), (3,))} END"
        )
        length_filter = (
            f"{self.below} * least({sizes}) >= {self.above} * greatest({sizes})"
        )
        bitmap_filter = f"{self.above + self.below} * {hamming_distance} <= {self.slack} * ({own}size + {other}size)"
        return F.expr(f"{length_filter} AND {bitmap_filter}")

    def may_start_match(self, own: str = "", other: str = "other_") -> Column:
        """Return the positional filter condition, which bounds the unshared tokens before the first shared n-gram."""
        divisor = self.above + self.below
        min_overlap = F.expr(
            f"({self.above} * ({own}size + {other}size) + {divisor - 1}) DIV {divisor}"
        )
        max_unshared = F.expr(f"{own}size") - min_overlap
        other_max_unshared = F.expr(f"{other}size") - min_overlap
        position = F.expr(f"{own}position")
        other_position = F.expr(f"{other}position")
        return (
            (
                position
                <= self.width * max_unshared + (self.width - 1) * other_max_unshared
            )
            & (
                other_position
                <= self.width * other_max_unshared + (self.width - 1) * max_unshared
            )
            & (position - other_position).between(-other_max_unshared, max_unshared)
        )

    def matches(self) -> Column:
        overlap = "size(array_intersect(tokens, other_tokens))"
        return F.expr(
            f"{self.above + self.below}L * {overlap} >= {self.above}L * (size(tokens) + size(other_tokens))"
        )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a reading-order sort key (``place``) and a 96-bit fingerprint."""
    # Trimming scans the whole line, so short-circuit on the first character where possible.
    has_token = (F.ascii("line") > ord(" ")) | (F.btrim("line", F.lit(" \t\r")) != "")
    return (
        texts.selectExpr("doc_id", "xxhash64(text) AS version", "text")
        .select(
            "doc_id",
            "version",
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .filter(has_token)
        .selectExpr(
            "struct(doc_id IS NULL AS unnamed, doc_id, version, number) AS place",
            "xxhash64(line) AS line_hash",
            "crc32(line) AS line_check",
            "line",
        )
    )


def _split_words() -> Column:
    normalized = F.replace(
        F.replace(F.lower("line"), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return F.split(normalized, " ")


def _sort_tokens_by_frequency(lines: DataFrame) -> Column:
    """Count token frequencies and return an expression for a line's distinct tokens, rarest first.

    Tokens are hashed into a fixed number of counters, so the lookup table's size is independent of the corpus. Each
    token is encoded as a long with its log frequency in the top byte and its hash in the remaining bytes.
    """
    counter_expr = f"CAST(xxhash64(word) & {_NUM_TOKEN_COUNTERS - 1} AS INT) AS counter"
    counts = (
        lines.select(F.explode(_split_words()).alias("word"))
        .selectExpr(counter_expr)
        .groupBy("counter")
        .count()
    )
    log_counts = dict(
        counts.selectExpr("counter", "CAST(2 * log2(count) AS INT)").collect()
    )
    log_count_lookup = F.split(
        F.lit(
            ",".join(
                str(log_counts.get(index, 0)) for index in range(_NUM_TOKEN_COUNTERS)
            )
        ),
        ",",
    ).cast("array<long>")

    def encode_token(token_hash: Column) -> Column:
        log_count = F.coalesce(
            log_count_lookup[token_hash.bitwiseAND(_NUM_TOKEN_COUNTERS - 1)], F.lit(0)
        )
        return F.shiftleft(log_count, 56).bitwiseOR(F.shiftrightunsigned(token_hash, 8))

    hashes = F.transform(
        F.array_remove(_split_words(), ""), lambda word: F.xxhash64(word)
    )
    return F.sort_array(F.array_distinct(F.transform(hashes, encode_token)))


def _drop_exact_duplicates(lines: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Drop all but the first occurrence of each line in ``exact_duplicates``, which must be small enough to broadcast."""
    is_duplicate = F.expr(
        "line_hash = other_line_hash AND line_check = other_line_check AND place > earliest"
    )
    duplicate_lookup = exact_duplicates.withColumnsRenamed(
        {name: f"other_{name}" for name in _LINE_KEY_COLUMNS}
    )
    return lines.join(F.broadcast(duplicate_lookup), is_duplicate, "left_anti")


def _apply_prefix_filter(
    texts: DataFrame,
    exact_duplicates: DataFrame,
    tokens: Column,
    filters: _JaccardFilters,
) -> DataFrame:
    """Return the ``line_hash`` of each line that shares a prefix n-gram with a different, potentially matching line.

    This is the only large shuffle. It carries a few numbers per row and is reused by both sides of the self-join.
    In a large corpus most lines share some n-gram by chance, so all filters are applied here, before any text or
    token set is shuffled. Hot n-grams, detected by sampling, are salted into odd join keys to avoid skew, and their
    lines bypass the filters.
    """

    def build_postings(texts_subset: DataFrame) -> DataFrame:
        lines_with_signature = _with_signature(
            _drop_exact_duplicates(
                _explode_lines(texts_subset), exact_duplicates
            ).withColumn("tokens", tokens)
        )
        return filters.prefix_grams(
            lines_with_signature, "line_hash", "place", *_SIGNATURE_EXPRS
        )

    join_key = f"IF(estimate IS NULL, gram & -2, xxhash64(gram, place.doc_id) | 1) & {_GRAM_KEY_SPACE - 1} AS key"
    postings = with_hot_key_estimates(texts, build_postings, "gram").selectExpr(
        *_POSTING_EXPRS, join_key
    )
    accessors = _posting_accessor_sql("own"), _posting_accessor_sql("other")
    passes_filters = filters.may_match(*accessors) & filters.may_start_match(*accessors)
    is_candidate = F.expr("own.key & 1 = 1") | (
        F.expr("own.line_hash != other.line_hash") & passes_filters
    )
    # Use aliases: renaming columns would give the two sides different plans and prevent shuffle reuse.
    other_postings = postings.alias("other").hint("merge")
    candidates = postings.alias("own").join(
        other_postings, F.expr("own.key = other.key") & is_candidate, "left_semi"
    )
    return stored(candidates.select("line_hash").distinct(), "line_candidates")


def _with_other_prefix(sets: DataFrame) -> DataFrame:
    return sets.withColumnsRenamed(
        {name: f"other_{name}" for name in ("rank", *_SIGNATURE_EXPRS, "tokens")}
    )


def _pair_with_heads(sets: DataFrame, filters: _JaccardFilters) -> DataFrame:
    """Pair each token set with every ``head``, the earliest set in the posting list of one of its prefix n-grams.

    ``likely`` marks pairs that pass the filters. Two sets that share an n-gram are paired with the same head, unless
    one of them is that head.
    """
    postings = filters.prefix_grams(sets, "rank")
    signatures = sets.select("rank", *_SIGNATURE_EXPRS)
    heads = aggregate_for_skew_join(
        postings,
        ["gram"],
        head=F.min("rank"),
        other_position=F.min_by("position", "rank"),
        holders=F.count("*"),
    )
    return stored(
        postings.join(heads.filter("holders > 1").hint("shuffle_hash"), "gram")
        .filter("head < rank")
        .groupBy("rank", "head")
        .agg(
            F.min("position").alias("position"),
            F.min("other_position").alias("other_position"),
        )
        .join(signatures, "rank")
        .join(_with_other_prefix(signatures), F.col("other_rank") == F.col("head"))
        .select(
            "head",
            *signatures.columns,
            (filters.may_match() & filters.may_start_match()).alias("likely"),
        ),
        "line_followers",
    )


def _find_sets_with_earlier_match(
    sets: DataFrame, filters: _JaccardFilters
) -> DataFrame:
    """Return the ``rank`` of every token set that matches a set with a lower rank.

    One match is enough, so each set is first compared with its heads, which resolves a cluster of near duplicates in
    linear time. The remaining sets probe the other sets paired with the same heads, one bounded shard per join key.
    The semi join stops at the first match, so candidate pairs are never materialized.
    """
    head_pairs = _pair_with_heads(sets, filters)
    tokens = sets.select("rank", "tokens")
    candidate_pairs = broadcast_if_small(
        head_pairs.filter("likely").selectExpr("rank", "head AS other_rank")
    )
    heads = _with_other_prefix(tokens).join(candidate_pairs, "other_rank", "left_semi")
    head_matches = broadcast_if_small(
        tokens.join(candidate_pairs, "rank")
        .join(heads, "other_rank")
        .filter(filters.matches())
        .select("rank")
    )

    shard_counts = aggregate_for_skew_join(
        head_pairs, ["head"], shards=F.ceil(F.count("*") / _LINES_PER_SHARD)
    )
    sharded = head_pairs.drop("likely").join(shard_counts, "head")
    shard_keys = ["head", "shard"]
    earlier_sets = _with_other_prefix(
        sharded.withColumn("shard", F.pmod(F.xxhash64("rank"), "shards"))
    )
    probes = sharded.join(head_matches, "rank", "left_anti").withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    candidate_probes = broadcast_if_small(
        _filter_matching_probes(probes, earlier_sets, filters.may_match())
    )
    probed_sets = broadcast_if_small(
        earlier_sets.join(candidate_probes, shard_keys, "left_semi")
    )
    probe_matches = _filter_matching_probes(
        tokens.join(candidate_probes, "rank"),
        _with_other_prefix(tokens).join(probed_sets, "other_rank"),
        filters.may_match() & filters.matches(),
    )
    return head_matches.union(probe_matches.select("rank"))


def _filter_matching_probes(
    probes: DataFrame, earlier_sets: DataFrame, condition: Column
) -> DataFrame:
    """Return the probes for which an earlier set in the same shard satisfies ``condition``."""
    other_sets = earlier_sets.withColumnsRenamed(
        {"head": "other_head", "shard": "other_shard"}
    )
    is_earlier = F.expr(
        "head = other_head AND shard = other_shard AND other_rank < rank"
    )
    return probes.join(other_sets, is_earlier & condition, "left_semi")


def find_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find the lines that match an earlier line.

    Returns ``doc_id``, ``version`` (the text's ``xxhash64``) and the zero-based line ``number``.

    Two lines match if the Jaccard similarity of their token sets is at least ``threshold``. The earlier line
    counts even if it is itself a duplicate. Lines are ordered by ``doc_id`` (nulls last), ``version`` and ``number``,
    so rows with the same ID and text are treated as one document. Blank lines never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    filters = _JaccardFilters(
        *Fraction(threshold).limit_denominator(1000).as_integer_ratio()
    )
    texts = select_texts(docs)
    lines = _explode_lines(texts)
    tokens = _sort_tokens_by_frequency(lines)
    line_positions = stored(lines.drop("line"), "line_places")
    line_counts = line_positions.groupBy(*_LINE_KEY_COLUMNS).agg(
        F.min("place").alias("earliest"), F.count("*").alias("mentions")
    )
    exact_duplicates = stored(line_counts.filter("mentions > 1"), "copied_lines")
    # Deduplicate the most frequent lines up front so each is tokenized once. The rest are merged after the prefix filter.
    top_duplicates = stored(
        exact_duplicates.orderBy(F.desc("mentions")).limit(_MAX_DUPLICATED_LINES),
        "most_copied_lines",
    )
    candidates = broadcast_if_small(
        _apply_prefix_filter(texts, top_duplicates, tokens, filters)
    )
    sets = stored(
        _drop_exact_duplicates(lines, top_duplicates)
        .join(candidates, "line_hash", "left_semi")
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.min("place").alias("place"), F.first("line").alias("line"))
        .orderBy("place")
        .select(
            *_LINE_KEY_COLUMNS,
            F.monotonically_increasing_id().alias("rank"),
            tokens.alias("tokens"),
        )
        .transform(_with_signature),
        "line_sets",
    )
    near_duplicates = sets.join(
        _find_sets_with_earlier_match(sets, filters), "rank", "left_semi"
    ).selectExpr(*_LINE_KEY_COLUMNS, "true AS near")
    duplicate_status = aggregate_for_skew_join(
        exact_duplicates.unionByName(
            stored(near_duplicates, "near_lines"), allowMissingColumns=True
        ),
        _LINE_KEY_COLUMNS,
        earliest=F.min("earliest"),
        near=F.count("near") > 0,
    )
    return (
        line_positions.join(duplicate_status, _LINE_KEY_COLUMNS)
        .filter("near OR place > earliest")
        .select("place.doc_id", "place.version", "place.number")
    )


def _rewrite_texts(docs: DataFrame, threshold: float) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``removed_lines``. Alias other columns first to avoid name collisions."""
    removals = find_duplicate_lines(docs, threshold).groupBy("doc_id", "version")
    removals = removals.agg(
        F.sort_array(F.collect_set("number")).alias("removed_lines")
    )
    versioned_docs = docs.withColumn("version", F.expr("xxhash64(coalesce(text, ''))"))
    removal_mask = """flatten(transform(removed_lines, (number, at) ->
        array_append(array_repeat(false, number - coalesce(get(removed_lines, at - 1), -1) - 1), true)))"""
    retained_lines = F.zip_with(
        F.split("text", "\n"),
        F.expr(removal_mask),
        lambda line, is_removed: F.when(~is_removed.eqNullSafe(True), line),
    )
    deduplicated_text = F.when(F.isnull("removed_lines"), F.col("text")).otherwise(
        F.concat_ws("\n", retained_lines)
    )
    docs_with_removals = null_safe_join(
        versioned_docs, broadcast_if_small(removals), ["doc_id", "version"], "left"
    )
    return docs_with_removals.withColumn("text", deduplicated_text)


def remove_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from each document.

    Returns one row per input row with ``doc_id``, the deduplicated ``text`` and the line numbers in ``removed_lines``.
    Null or empty text is unchanged, and text consisting only of duplicate lines becomes empty.
    """
    rewritten_docs = _rewrite_texts(
        alias_unused_columns(docs, "doc_id", "text"), threshold
    )
    return rewritten_docs.selectExpr(
        "doc_id", "text", "coalesce(removed_lines, array()) AS removed_lines"
    )


def deduplicate_document_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate lines like ``remove_duplicate_lines``, preserving all input columns.

    Documents left blank by deduplication are dropped; those that were already blank are kept. ``n_chars``, if
    present, is recomputed for modified texts.
    """
    aliased_docs = alias_unused_columns(docs, "doc_id", "text", "n_chars")
    retained_docs = _rewrite_texts(aliased_docs, threshold).filter(
        F.isnull("removed_lines") | F.col("text").rlike(r"[^ \t\r\n]")
    )
    if "n_chars" in aliased_docs.columns:
        text_length = F.length("text").cast(aliased_docs.schema["n_chars"].dataType)
        retained_docs = retained_docs.withColumn(
            "n_chars",
            F.when(F.isnull("removed_lines"), F.col("n_chars")).otherwise(text_length),
        )
    return retained_docs.select(*aliased_docs.columns).toDF(*docs.columns)
