"""Secret scanning with proximity linking of credential parts: identifiers, secrets and endpoints.

Strong matches are always reported. Weak matches, such as usernames, URLs or random-looking strings, are reported
only if a complementary part occurs nearby in the same scope (a paragraph or an INI section).

Uses only built-in Spark functions. All patterns run in a single scan, and only match positions are shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationmart.llm.documents import (
    IDENTITY_COLUMNS,
    wrap_documents,
    identity_columns,
    materialize_with_shuffle_cleanup,
    text_of,
    unwrap_documents,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Rule(NamedTuple):
    """A Java regex rule. The capture `group` must end the match and is reported if it is at least `min_length` long.

    Every match must contain one of the `clues` substrings, which act as a prefilter much cheaper than the regex.
    """

    kind: str
    role: str
    pattern: str
    clues: Sequence[str] = ("",)
    group: int = 0
    min_length: int = 1
    strong: bool = False

    @classmethod
    def setting(
        cls,
        kind: str,
        role: str,
        key_pattern: str,
        value_pattern: str,
        min_length: int,
        strong: bool = False,
    ) -> "Rule":
        """Build a case-insensitive rule that captures the value in `key = value` or `"key": "value"`."""
        return cls(
            kind,
            role,
            rf"""(?i)({key_pattern})["']? *[:=] *["']?({value_pattern})""",
            (":", "="),
            2,
            min_length,
            strong,
        )


STRONG_RULES = (
    Rule.setting(
        "assign",
        SECRET,
        "password|passwd|secret|token|api_?key",
        "[a-z0-9+/_.=-]+",
        6,
        strong=True,
    ),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", ["AKIA"], strong=True),
    Rule("hex", SECRET, "[0-9a-f]{24,}", strong=True),
)
WEAK_RULES = (
    Rule.setting(
        "account",
        IDENTIFIER,
        "user(?:_?name)?|login|(?:client|account|key)_?id",
        r"[\w.@-]+",
        3,
    ),
    Rule.setting(
        "passcode",
        SECRET,
        "(?<![a-z])(?:pwd|pass|pin|auth|access_key)",
        r"""[^\s"',;]+""",
        4,
    ),
    Rule.setting(
        "host",
        ENDPOINT,
        "host(?:name)?|server|endpoint",
        r"[\w.-]++(?!://)(?::\d+)?",
        4,
    ),
    Rule(
        "url",
        ENDPOINT,
        r"://(?:[^\s/@]{1,200}@)?([\w-][\w.-]*(?::\d+)?)",
        ["://"],
        group=1,
    ),
    Rule(
        "base64",
        SECRET,
        "(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{32,}={0,2}",
    ),
)
RULES = STRONG_RULES + WEAK_RULES

# A blank line or a section header starts a new scope.
_SCOPE_DELIMITER_RULE = Rule("", "", r"\n[ \t\r]*+(?:\n|\[[^\]\n]{1,200}\])", ["\n"])


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 256
) -> DataFrame:
    """Add a `findings` array of (`start`, `end`, `kind`, `role`, `linked_to`, `match_start`), sorted by start and rule.

    Offsets are zero-based code point positions, and `end` is exclusive. `start` is the offset of the value, and
    `match_start` is the offset of the full match, including any setting key. Each rule's matches are leftmost and
    non-overlapping. `linked_to` lists the roles of complementary parts within `reach` code points: secrets link
    to identifiers and endpoints, and vice versa.

    Null or empty text has no findings. Duplicate rows get the same findings, and IDs do not affect the result.
    """
    candidates = materialize_with_shuffle_cleanup(
        _find_candidates(docs, rules), "credential-parts"
    )
    links = _link_nearby_candidates(candidates, reach)
    reported = candidates.join(
        links, [*IDENTITY_COLUMNS, "rule", "start"], "left"
    ).filter("strong or linked_to is not null")
    linked_to = F.coalesce("linked_to", F.array()).alias("linked_to")
    finding_struct = F.struct(
        "start", "rule", "end", "kind", "role", linked_to, "match_start"
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding_struct)),
        lambda finding: finding.dropFields("rule"),
    )
    findings = reported.groupBy(*IDENTITY_COLUMNS).agg(
        sorted_findings.alias("findings")
    )
    return unwrap_documents(
        wrap_documents(docs).join(findings, IDENTITY_COLUMNS, "left"),
        {"findings": F.coalesce("findings", F.array())},
    )


def _find_candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the matches that meet their rule's minimum length, with their offsets and scope index."""

    def get_rule_field(field: str) -> Column:
        return F.get(F.lit([getattr(rule, field) for rule in rules]), "rule").alias(
            field
        )

    # Explode a one-element array so the patterns are evaluated once. Only the few matching texts are split into scopes.
    matches_by_rule = F.array(*(_measure_matches(text_of(), rule) for rule in rules))
    scanned = docs.select(
        "doc_id", "text", F.explode(F.array(matches_by_rule)).alias("by_rule")
    )
    with_delimiters = F.array_append(
        "by_rule", _measure_matches(text_of(), _SCOPE_DELIMITER_RULE)
    )
    matches = (
        scanned.filter(F.exists("by_rule", F.isnotnull))
        .select(
            *identity_columns(),
            F.posexplode_outer(with_delimiters).alias("rule", "matches"),
        )
        .select(
            *IDENTITY_COLUMNS, "rule", F.posexplode("matches").alias("index", "match")
        )
        .distinct()
        .repartition(*IDENTITY_COLUMNS)
    )
    end = F.sum("match.advance").over(
        Window.partitionBy(*IDENTITY_COLUMNS, "rule").orderBy("index")
    )
    with_offsets = matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("match.length")
    )
    is_delimiter = F.col("rule") == len(rules)
    with_scopes = with_offsets.withColumn(
        "scope",
        F.count_if(is_delimiter).over(
            Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start")
        ),
    )
    match_start = (F.col("end") - F.col("match.whole_length")).alias("match_start")
    return with_scopes.filter(
        ~is_delimiter & (F.col("match.length") >= get_rule_field("min_length"))
    ).select(
        *IDENTITY_COLUMNS,
        "scope",
        "rule",
        "start",
        "end",
        match_start,
        *map(get_rule_field, ("kind", "role", "strong")),
    )


def _measure_matches(text: Column, rule: Rule) -> Column:
    """Return each match's `whole_length`, capture group `length` and `advance` (end offset minus the previous one).

    Spark has no function that returns all match offsets, so they are derived from the gaps produced by `split`.
    """
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("group"),
    )

    def compute_lengths(segment: Column) -> Column:
        gap_length, match_length, group_length = (
            F.length(segment[name]) for name in ("gap", "whole", "group")
        )
        return F.struct(
            (gap_length + match_length).alias("advance"),
            match_length.alias("whole_length"),
            group_length.alias("length"),
        )

    matches = F.filter(segments, lambda segment: segment["whole"].isNotNull())
    passes_prefilter = reduce(or_, map(text.contains, rule.clues))
    return F.when(
        passes_prefilter & text.rlike(rule.pattern),
        F.transform(matches, compute_lengths),
    )


def _link_nearby_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Range-join complementary candidates via an equi-join on bins of `reach` code points. Each bin holds few matches."""

    def explode_bins(margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(offset / max(reach, 1))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        return candidates.withColumn("cell", F.explode(F.sequence(first_bin, last_bin)))

    join_keys = [*IDENTITY_COLUMNS, "scope", "cell"]
    neighbors = explode_bins(reach).select(
        *join_keys, F.struct("role", "start", "end").alias("partner")
    )
    gap = F.greatest(
        F.col("partner.start") - F.col("end"), F.col("start") - F.col("partner.end")
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("partner.role") == SECRET)
    pairs = (
        explode_bins(0)
        .join(neighbors.hint("merge"), join_keys)
        .filter(is_complementary & gap.between(0, reach))
    )
    return pairs.groupBy(*IDENTITY_COLUMNS, "rule", "start").agg(
        F.sort_array(F.collect_set("partner.role")).alias("linked_to")
    )
