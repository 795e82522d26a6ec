"""Licence detection by sentence matching (German et al., 2010), using only built-in DataFrame functions.

Each text is split into sentences. Those with a legal keyword are normalised and mapped to the ID of a known licence
sentence, or to UNKNOWN. Rules then match consecutive IDs, starting with the longest licence in each family, so that
reordered clauses or an inserted condition do not produce a false match.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tunemesh.llm.license_rules import (
    CATEGORIES,
    ADDITIONAL_GRANT_PATTERN,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_REPLACEMENTS,
    LicenseRule,
)

UNKNOWN = "UNKNOWN"
# Comment markers and list bullets at the start of a line.
_LINE_PREFIX = r"(?m)^[ \t]*+(?:[*#;%>!/-]++[ \t]*+)?(?:\(?[0-9a-z][.)][ \t]++)?"
# A sentence ends at terminal punctuation (except in abbreviations) or at a blank line.
# SPDX tags and copyright notices are treated as separate sentences.
_COPYRIGHT_NOTICE = (
    r"(?:copyright|©) *+(?:\(c\)|©|[0-9]{4})(?:.*all\s+rights\s+reserved|.*+)"
)
_STANDALONE_LINE = rf"(?m)^(spdx-licen[sc]e-identifier:.*+|{_COPYRIGHT_NOTICE})"
_SENTENCE_END = r"[.!?](?<!\bv\.|\binc\.|\bltd\.)\s|:[ \t\r]*+\n|\n[ \t\r]*+\n"


def _has_keyword(lowered: Column) -> Column:
    return lowered.rlike("|".join(KEYWORDS))


def _normalize_sentence(sentence: Column) -> Column:
    """Strip punctuation except `+` and dots inside numbers, collapse whitespace and standardise spelling."""
    cleaned = regexp_replace(
        regexp_replace(sentence, r"(?<![0-9])\.|\.(?![0-9])", " "),
        r"[^\p{L}\p{N}+©.]+",
        " ",
    )
    return trim(
        reduce(
            lambda acc, replacement: regexp_replace(acc, *replacement),
            SPELLING_REPLACEMENTS.items(),
            cleaned,
        )
    )


def _split_grants(sentence: Column) -> Column:
    """Normalise a sentence and split it into one sentence per granted licence, so that every grant is detected."""
    return split(
        regexp_replace(
            _normalize_sentence(sentence),
            ADDITIONAL_GRANT_PATTERN,
            "$1\nlicensed under ",
        ),
        "\n",
    )


def _classify_sentence(normalized: Column, patterns: Mapping[str, str]) -> Column:
    cases = (
        when(normalized.rlike(rf"(?:^| )(?:{pattern})(?: |$)"), name)
        for name, pattern in patterns.items()
    )
    return coalesce(*cases, lit(UNKNOWN))


def extract_sentence_ids(
    text: Column | str = "text", patterns: Mapping[str, str] = SENTENCE_PATTERNS
) -> Column:
    """Return the IDs of all legal sentences in a text, in order. Each gets the ID of its first matching pattern."""
    lowered = lower(text)
    cleaned = regexp_replace(
        regexp_replace(lowered, _LINE_PREFIX, ""), _STANDALONE_LINE, "\n\n$1\n\n"
    )
    legal_sentences = flatten(
        transform(F.filter(split(cleaned, _SENTENCE_END), _has_keyword), _split_grants)
    )
    sentence_ids = transform(
        legal_sentences, lambda sentence: _classify_sentence(sentence, patterns)
    )
    return when(_has_keyword(lowered), sentence_ids).otherwise(
        array().cast("array<string>")
    )


def _rule_pattern(rule: LicenseRule) -> str:
    """Convert a rule's sequence to a regex over `<sentence ID>` tokens."""
    return re.sub(
        r"[\w.-]+", lambda match: f"(?:<{re.escape(match[0])}>)", rule.sequence
    ).replace(" ", "")


def match_rules(sentence_ids: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return the sorted, distinct licences whose rules match. Each rule consumes the sentences that it matches."""
    encoded_ids = concat_ws(
        "", transform(sentence_ids, lambda name: concat(lit("<"), name, lit(">")))
    )
    replacements = array(
        *(struct(lit(_rule_pattern(rule)), lit(f"[{rule.license}]")) for rule in rules)
    )
    rewritten = aggregate(
        replacements,
        encoded_ids,
        lambda acc, x: regexp_replace(acc, x["col1"], x["col2"]),
    )
    licenses = array_sort(
        array_distinct(regexp_extract_all(rewritten, lit(r"\[(.*?)\]")))
    )
    return when(size(sentence_ids) > 0, licenses).otherwise(sentence_ids)


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add or replace `sentence_ids`, the matched `licenses`, and the `category` of the most restrictive licence.

    If a sentence grants several licences, together or as alternatives, all of them are reported.
    The category is `unknown` if a text has legal sentences but no rule matches, and `none` if it has no legal
    sentences, including null or empty text. The scan is a single projection over the full `text`, with no shuffle.
    Every row, including duplicates, is scanned independently. Other columns are preserved.
    """
    category_cases = (
        when(arrays_overlap("licenses", lit(sorted(license_names))), category)
        for category in CATEGORIES
        if (
            license_names := {
                rule.license for rule in rules if rule.category == category
            }
        )
    )
    fallback_category = when(size("sentence_ids") > 0, "unknown").otherwise("none")
    return (
        docs.withColumn("sentence_ids", extract_sentence_ids("text", patterns))
        .withColumn("licenses", match_rules(col("sentence_ids"), rules))
        .withColumn("category", coalesce(*category_cases, fallback_category))
    )
