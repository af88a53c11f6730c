"""Column expressions that parse licence statements for SPDX tags, negations, versions and names."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

from crewledger.llm.expressions import bind

SPDX_TAG = "SPDX-License-Identifier: "

_SPDX_TAG_PATTERN = r"(?i)SPDX-Licen[cs]e-Identifier\s*:([^\n]*)"
_RESTRICTION_PATTERN = r"(?i)\b(?:proprietary|confidential)\b"
_LEGAL_KEYWORDS = (
    *(
        "licens",
        "licenc",
        "copyright",
        "rights reserved",
        "permission",
        "redistribution",
    ),
    *("public domain", "cc by", "cc-by"),
    *("proprietary and confidential", "confidential and proprietary"),
)
_GRANT_VERB_PATTERN = (
    r"(?:licen[cs]ed|released|distributed|available|published|provided)"
)
_DECLARATION_PATTERN = (
    rf"(?im)\b{_GRANT_VERB_PATTERN}\W+under\b|^[^\w\n]*licen[cs]e[^\w\n]*:"
)
_TITLE_PATTERN = (
    r"(?m)^[^\w\n]*(?:\p{Lu}[\w.-]* +){1,6}(?:Licen[cs]e|LICEN[CS]E)\b[^\n]{0,25}$"
)
# Matches from a phrase like "not licensed under" to the end of the clause, including any version.
_NEGATION_PATTERN = (
    rf"(?i)(?:\bnot|\bnever|\bno\s+longer|n['’]t)\W+(?:\w+\W+){{0,2}}?"
    rf"(?:under|covered\s+by|subject\s+to|licen[cs]ed)\b"
    r"(?:(?!\bbut\b)[^.,;]|[.,](?=\s*(?:\d|version\b|v\.?\s*\d)))*+"
)
_VERSION_PATTERN = r"(?:(?i:version\W{0,9}|v\.?\s*)|[A-Z]{2}[- ]?|(?<![\d.])(?=\d\.\d))(\d(?:\.\d+)?)\b"
_WORD_PATTERN = r"\p{L}+|\p{N}+(?:\.\p{N}+)?"


def is_legal(text: Column) -> Column:
    """Check whether the text contains a legal keyword."""
    return bind(
        lower(text), lambda lowered: reduce(or_, map(lowered.contains, _LEGAL_KEYWORDS))
    )


def has_license_declaration(text: Column) -> Column:
    """Check whether the text contains a licence declaration, including a negated one."""
    return is_legal(text) & text.rlike(_DECLARATION_PATTERN)


def has_restriction(text: Column) -> Column:
    """Check whether the text has a legal keyword and mentions "proprietary" or "confidential"."""
    return is_legal(text) & text.rlike(_RESTRICTION_PATTERN)


def has_license_title(text: Column) -> Column:
    """Whether a line of a text is a heading such as ``Business Source License 1.1``."""
    return text.rlike(_TITLE_PATTERN)


def extract_spdx_identifiers(text: Column) -> Column:
    """Extract identifiers from SPDX tags, dropping exceptions, ``-only`` and ``-or-later``."""
    expression = array_join(regexp_extract_all(text, lit(_SPDX_TAG_PATTERN)), " ")
    strip_pattern = (
        r"(?i)\sWITH\s+[\w.-]+|-only\b|-or-later\b|(?<![\w-])(?:AND|OR)(?![\w-])"
    )
    return regexp_extract_all(
        regexp_replace(expression, strip_pattern, " "), lit(r"\w[\w.-]*\w"), 0
    )


def affirmed(text: Column) -> Column:
    """Remove SPDX tags and negated licence clauses from the text."""
    return regexp_replace(
        regexp_replace(text, _SPDX_TAG_PATTERN, ""), _NEGATION_PATTERN, ""
    )


def extract_versions(text: Column) -> Column:
    """Extract the distinct version numbers from the text, stripping any trailing ``.0``."""
    versions = regexp_extract_all(text, lit(_VERSION_PATTERN))
    return array_distinct(transform(versions, lambda v: regexp_replace(v, r"\.0$", "")))


def tokenize_license_text(text: Column) -> Column:
    """Split the text into words and numbers, normalised so that ``GPLv3`` matches ``GPL-3.0``."""
    normalized = replace(lower(text), lit("licence"), lit("license"))
    cleaned = regexp_replace(normalized, r"v(?=\d)|\.0\b", " ")
    return regexp_extract_all(cleaned, lit(_WORD_PATTERN), 0)


def word_pairs(words: Column, offset: int = 1) -> Column:
    """Build bigrams by pairing each word with the one ``offset`` positions after it."""
    pairs = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + offset))
    )
    return array_compact(pairs)


def skip_bigrams(text: Column) -> Column:
    """Return the word pairs that occur with one word between them but never adjacently."""
    words = F.filter(tokenize_license_text(text), lambda word: word.rlike(r"\p{L}"))
    return bind(
        words, lambda tokens: array_except(word_pairs(tokens, 2), word_pairs(tokens))
    )
