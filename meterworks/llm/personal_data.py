"""Personal data (PII) detection using regex rules and bootstrapped context patterns, implemented in pure Spark SQL.

Rules find *seeds*: well-formed email addresses, IP addresses, card numbers and phone numbers. Any other token
that could be an identifier is a *candidate*. The words around seeds and candidates are *patterns*, and patterns
and values form a bipartite graph (Agichtein and Gravano, "Snowball", 2000). Each iteration scores a pattern by the
fraction of its values known to be of one kind, then propagates high-confidence scores to the unlabeled values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.frames import select_first_by_name, stored, text_key, select_texts
from meterworks.operators.relations import aggregate_for_skew_join

# Possessive quantifiers and lookbehinds do not change these matches; they avoid quadratic backtracking on long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_CANDIDATE_RULE = "candidate"
# Matches tokens of six or more characters containing a digit or "@", e.g. account numbers, handles, local phone numbers.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9@._/+#-])(?=[\p{L}._/+#-]*+[0-9@])[\p{L}0-9@._/+#-]{5,}[\p{L}0-9]"
)
_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class BootstrapSettings:
    iterations: int = 3
    least_confidence: float = 0.6
    least_support: int = 3
    """Minimum number of distinct known values of one kind that a pattern must occur with."""
    doubt: float = 2.0
    """Smoothing pseudocount of unknown values added to every pattern, which keeps the confidence of rare ones low."""


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(position: Column) -> Column:
        digit = F.ascii(F.substring(digits, -position, 1)) - ord("0")
        return (
            F.when(position % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    positions = F.sequence(F.lit(1), F.length(digits))
    return (
        F.aggregate(
            positions, F.lit(0), lambda acc, position: acc + luhn_term(position)
        )
        % 10
        == 0
    )


def _classify_seed_match() -> Column:
    """Return ``rule`` for a valid match, an empty string if only its checksum or range check fails, otherwise null."""
    rule, value = F.col("rule"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets_in_range = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(rule == "email", rule)
        .when(rule == "ip", F.when(octets_in_range, rule).otherwise(""))
        .when(
            (rule == "card") & F.length(digits).between(13, 19),
            F.when(_passes_luhn(digits), rule).otherwise(""),
        )
        .when((rule == "phone") & F.length(digits).between(9, 15), rule)
    )


def _build_context_patterns() -> Column:
    """Combine a value's shape with its preceding word, its two preceding words, and the word on each side."""
    word_regex = r"\p{L}+|[^\p{L}\s0-9]+"
    value = F.col("value")
    preceding_words = F.reverse(
        F.regexp_extract_all(F.lower("before"), F.lit(word_regex), 0)
    )
    next_word = F.nullif(F.regexp_extract(F.lower("after"), word_regex, 0), F.lit(""))
    shape = (
        F.when(value.contains("@"), "<address>")
        .when(value.rlike(r"\p{L}"), "<code>")
        .otherwise("<number>")
    )
    base_pattern = F.concat(F.get(preceding_words, 0), F.lit(" "), shape)
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            base_pattern,
            F.concat(F.get(preceding_words, 1), space, base_pattern),
            F.concat(base_pattern, space, next_word),
        )
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds, invalid matches and candidates overlapping neither from each distinct text, with spans and patterns."""
    text = F.col("text")
    has_digit = F.col("has_digit")
    has_at = text.contains("@")
    prefilters = {
        "email": has_at,
        "phone": text.contains("+"),
        _CANDIDATE_RULE: has_digit | has_at,
    }

    def extract_matches(rule: str, pattern: str) -> Column:
        values = F.when(
            prefilters.get(rule, has_digit),
            F.regexp_extract_all(text, F.lit(pattern), 0),
        )
        return values.alias(rule)

    def with_gaps(rule: str, pattern: str) -> Column:
        gaps = F.when(F.size(rule) > 0, F.split(text, pattern))
        return F.struct(
            F.lit(rule).alias("rule"), F.col(rule).alias("values"), gaps.alias("gaps")
        )

    rules = SEED_PATTERNS | {_CANDIDATE_RULE: _CANDIDATE_PATTERN}
    matches = (
        texts.select(text, text.rlike("[0-9]").alias("has_digit"))
        .select(text, *(extract_matches(*rule) for rule in rules.items()))
        .select(
            text_key().alias("text_key"),
            F.array(*(with_gaps(*rule) for rule in rules.items())).alias("rules"),
        )
        .select("text_key", F.inline_outer("rules"))
        .selectExpr(
            "text_key",
            "rule",
            f"""inline(transform(values, (value, number) -> struct(
                number, value, length(gaps[number]) + length(value) AS advance,
                right(gaps[number], {_CONTEXT_CHARACTERS}) AS before,
                left(gaps[number + 1], {_CONTEXT_CHARACTERS}) AS after)))""",
        )
        .withColumn("seed", _classify_seed_match())
        .distinct()
    )
    # Matches and the gaps between them cover the whole text, so a running sum of their lengths gives the offsets.
    end = F.sum("advance").over(
        Window.partitionBy("text_key", "rule").orderBy("number")
    )
    forward_window = Window.partitionBy("text_key").orderBy("start", F.isnull("seed"))
    backward_window = Window.partitionBy("text_key").orderBy(
        F.desc("start"), F.isnull("seed")
    )
    prev_rule_end = F.max(F.when(F.col("seed").isNotNull(), F.col("end"))).over(
        forward_window
    )
    next_rule_start = F.min(F.when(F.col("seed").isNotNull(), F.col("start"))).over(
        backward_window
    )
    overlaps = F.coalesce(
        (prev_rule_end > F.col("start")) | (next_rule_start < F.col("end")),
        F.lit(False),
    )
    return stored(
        matches.withColumns({"end": end, "start": end - F.length("value")})
        .filter(F.col("seed").isNotNull() | (F.col("rule") == _CANDIDATE_RULE))
        .withColumn("overlaps", overlaps)
        .filter(F.col("seed").isNotNull() | ~F.col("overlaps"))
        .select(
            "text_key",
            "start",
            "end",
            "value",
            "seed",
            _build_context_patterns().alias("patterns"),
        ),
        "mentions",
    )


def _bootstrap_values(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each ``value`` that is a seed or is labeled by a high-confidence pattern."""

    def select_best_kind(scored_values: DataFrame) -> DataFrame:
        return aggregate_for_skew_join(
            scored_values, ["value"], best=F.max(F.struct("confidence", "kind"))
        ).select("value", "best.*")

    seed_values = mentions.filter("seed != ''").selectExpr("value", "seed AS kind")
    if seeds is not None:
        seed_values = seed_values.union(
            select_first_by_name(seeds, "value", "kind").dropna()
        )
    known_values = stored(
        select_best_kind(seed_values.withColumn("confidence", F.lit(1.0))),
        "known_values",
    )
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    pattern_degrees = aggregate_for_skew_join(
        edges, ["pattern"], reach=F.count("*")
    ).filter(F.col("reach") >= settings.least_support)
    graph = stored(edges.join(pattern_degrees, "pattern"), "pattern_graph")
    for _ in range(settings.iterations):
        confident_patterns = (
            graph.join(known_values, "value")
            .groupBy("pattern", "reach", "kind")
            .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
            .withColumn("rating", F.col("evidence") / (F.col("reach") + settings.doubt))
            .filter(
                (F.col("support") >= settings.least_support)
                & (F.col("rating") >= settings.least_confidence)
            )
            .selectExpr("pattern", "kind", "rating AS confidence")
        )
        unlabeled_edges = graph.join(known_values, "value", "left_anti")
        discovered_values = stored(
            select_best_kind(unlabeled_edges.join(confident_patterns, "pattern")),
            "discovered_values",
        )
        if discovered_values.isEmpty():
            break
        known_values = known_values.unionByName(discovered_values)
    return known_values


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each row's ``doc_id`` and personal data ``spans`` in reading order. Null or empty text has no spans.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``confidence`` and ``by_rule``.
    Each rule takes its leftmost non-overlapping matches, then drops IP addresses with an octet above 255, card
    numbers that fail the Luhn check or do not have 13 to 19 digits, and phone numbers that do not have 9 to 15 digits.

    Spans discovered from context never overlap rule matches or override a failed checksum or range check. ``seeds``
    (``value``, ``kind``) supplies additional known identifiers of any kind. Duplicate texts do not increase a
    pattern's support.
    """
    texts = select_texts(docs)
    mentions = _extract_mentions(texts)
    rule_matches = mentions.filter("seed != ''").withColumns(
        {"kind": F.col("seed"), "confidence": F.lit(1.0)}
    )
    context_matches = mentions.filter("seed IS NULL").join(
        _bootstrap_values(mentions, seeds, settings), "value"
    )
    span = F.struct(
        "start", "end", "kind", "confidence", F.col("seed").isNotNull().alias("by_rule")
    )
    spans = aggregate_for_skew_join(
        rule_matches.unionByName(context_matches),
        ["text_key"],
        spans=F.sort_array(F.collect_list(span)),
    )
    doc_keys = texts.select("doc_id", text_key().alias("text_key"))
    return doc_keys.join(spans, "text_key", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )
