"""Detect the licence of every file in a directory tree using only built-in Spark functions.

Notices are matched to licence templates by TF-IDF cosine similarity, computed with a join on their
shared terms. A file with no notice of its own inherits from the nearest ancestor directory that
contains a licence file.

When filtering training data, the costly error is labelling a file as more permissive than it is.
A file that mentions a licence without clearly matching one is therefore ``UNRECOGNISED`` and does
not inherit a licence.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_union,
    arrays_overlap,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    flatten,
    inline,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from crewledger.llm import license_statements as said
from crewledger.llm.documents import prepare_texts
from crewledger.llm.expressions import bind
from crewledger.llm.license_similarity import (
    LicensePrefilter,
    name_stem,
    compute_template_similarities,
)
from crewledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import compute_salts
from crewledger.operators.unions import union_all
from crewledger.session import create_small_dataframe
from crewledger.sources.workspace import materialize, temporary_tables

MIN_SIMILARITY = 0.55
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(^|/)(?:([^/]*[-_.])?((UN)?LICEN[CS]ES?|COPYING)([-_.\d][^/]*)?"
    r"|(?i:((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser|\w?gpl\w*))*))$"
)
# A newline ends a statement only at a sentence end or before a blank line. Others are line wraps.
_STATEMENT_END_PATTERN = r"\n(?:[^\p{L}\p{N}\n]*\n|(?<=[.!?]\r?\n))"
# Avoid splitting on punctuation between a licence name and its version.
_NO_VERSION_LOOKAHEAD = r"(?!(?:\p{L}+\s+)?version\b|v?\.?\s*\p{N})"
_SENTENCE_END_PATTERN = rf"(?i)[.!?][\"')]*\s++{_NO_VERSION_LOOKAHEAD}"
# Split before "under" to separate the licensed work, which can have any name, from its licence.
_CLAUSE_END_PATTERN = rf"{_SENTENCE_END_PATTERN}|(?:[,;]|\s[-–—|])\s++{_NO_VERSION_LOOKAHEAD}|\s(?=under\s)"
_SPLIT_PATTERNS = (
    r"\n",
    _SENTENCE_END_PATTERN,
    _CLAUSE_END_PATTERN,
    rf"{_CLAUSE_END_PATTERN}|\n",
)

# A later candidate within this many statements overrides "All rights reserved" or a bare title.
_SAME_HEADER = 3
# Sentinel position for a multi-statement notice, unless one statement has an equivalent match.
_ANY_POSITION = 2**31 - 1
# Candidate kinds in priority order. Each statement keeps only its highest-priority kind.
_GRANT, _UNKNOWN_GRANT, _RESERVATION, _HINT = range(4)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each file, given ``doc_id``, ``path`` and ``text`` columns.

    A file's header consists of all its statements with legal keywords, regardless of position or
    line wrapping. Its notices are that header, each such statement, line, sentence and clause on
    its own, and the full text if it is a licence file (``LICENSE``, ``COPYING``, etc.). A term's
    weight depends on the fraction of notices that contain it, not on their absolute count.

    Text without legal keywords is also a notice, unless it cannot match any template or shares
    only an isolated word or bigram with the templates, such as "mit" or "Version 2.0". Lines with
    legal keywords or template text are also scored together, excluding the surrounding text.

    A notice matches its most similar template if it contains that template's most distinctive
    word, inserts no extra word into the licence name, and states no conflicting version. Negated
    clauses are ignored, and an SPDX tag must name a template exactly. The first statement with a
    candidate determines the result; if it grants several licences, they are joined with ``AND``
    even if it offers a choice. A grant in the same header overrides "All rights reserved", unless
    the file is marked proprietary there.

    A declaration or licence file with no match is ``UNRECOGNISED``. Files inherit the combined
    result of all licence files in the nearest directory that has any, so a permissive licence
    higher in the tree cannot override them.

    A null text has no notice. A null path has no directory, so it inherits nothing; a path without
    a slash is in the root directory. Duplicate rows are preserved.

    Returns:
        One row per input row, with ``doc_id``, ``path``, ``license``, ``similarity``, ``origin``
        (``notice``, ``license_file``, ``inherited`` or ``none``) and ``license_path``, the file in
        which the licence was found. ``licenses`` also includes licences only mentioned later.
    """
    with temporary_tables(files.sparkSession) as persist_result:
        prefilter = LicensePrefilter(files.sparkSession, templates, min_similarity)
        file_statements = materialize(_extract_statements(files, prefilter), "files")
        files_with_notices = file_statements.filter(size("statements") > 0)
        statement_groups = files_with_notices.groupBy("statements").agg(
            count("*").alias("files")
        )
        matches = _resolve_licenses(
            _find_license_candidates(
                statement_groups, prefilter, templates, min_similarity
            )
        )

        hashed = file_statements.withColumn(
            "wording", _hash_statements("statements")
        ).drop("statements")
        has_notice = col("wording").isNotNull()
        salts = compute_salts(hashed.filter(has_notice), ["wording"])
        classified = lookup_join(
            hashed.filter(has_notice), matches, ["wording"], salts=salts
        )
        classified = classified.unionByName(
            hashed.filter(~has_notice), allowMissingColumns=True
        )
        return persist_result(
            _inherit_directory_licenses(
                materialize(classified.drop("wording"), "own-licenses")
            ),
            "licenses",
        )


def _extract_statements(files: DataFrame, prefilter: LicensePrefilter) -> DataFrame:
    """Extract each file's ``directory`` and candidate ``statements`` in the only full text scan.

    ``place`` is a statement's position in the file. For a licence file, the full text is appended
    as a final statement.
    """

    def build_statement(text: Column, position: Column) -> Column:
        return struct(position.alias("place"), text.alias("text"))

    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    statements = transform(split("text", _STATEMENT_END_PATTERN), build_statement)
    candidates = F.filter(
        statements, lambda stmt: prefilter.may_hold_notice(stmt["text"])
    )
    full_text = when(is_license_file, build_statement(col("text"), lit(_ANY_POSITION)))
    dir_parts = split(regexp_replace("path", "(^|/)[^/]*$", ""), "/")
    return prepare_texts(files, col("path").cast("string")).select(
        "doc_id",
        "path",
        F.filter(dir_parts, lambda name: ~name.isin("", ".")).alias("directory"),
        is_license_file.alias("is_license_file"),
        array_compact(array_append(candidates, full_text)).alias("statements"),
    )


def _split_statement(statement: Column) -> Column:
    """Return the statement and its distinct lines, sentences, clauses and per-line clauses."""
    parts = (split(statement, pattern) for pattern in _SPLIT_PATTERNS)
    return array_distinct(concat(array(statement), *parts))


def _hash_statements(col_name: str) -> Column:
    return when(size(col_name) > 0, unhex(sha2(to_json(col_name), 256)))


def _parse_statements(
    statement_groups: DataFrame,
    prefilter: LicensePrefilter,
    templates: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Extract notices and features: one row per statement, plus a combined row per ``wording``."""

    def combine_statements(statements: Column) -> Column:
        lines = F.filter(
            split(array_join(statements, "\n"), "\n"), prefilter.may_hold_notice
        )
        header = array_join(F.filter(statements, said.is_legal), "\n")
        joined_lines = F.filter(array(array_join(lines, "\n")), prefilter.could_match)
        return array_append(joined_lines, header)

    individual = F.filter("statements", lambda stmt: stmt["place"] != _ANY_POSITION)
    full_text = F.filter("statements", lambda stmt: stmt["place"] == _ANY_POSITION)[
        "text"
    ]
    combined_notices = concat(
        bind(transform(individual["text"], said.affirmed), combine_statements),
        full_text,
    )
    combined_entry = struct(lit(_ANY_POSITION).alias("place"), lit("").alias("text"))
    entries = array_append(
        transform(
            individual,
            lambda stmt: stmt.withField("joined", lit([]).cast("array<string>")),
        ),
        combined_entry.withField("joined", combined_notices),
    )
    file_versions = said.extract_versions(array_join(col("statements")["text"], "\n"))
    n_partitions = int(
        statement_groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    exploded = (
        statement_groups.withColumn("wording", _hash_statements("statements"))
        .repartition(n_partitions, "wording")
        .withColumn("in_file", file_versions)
        .select("wording", "files", "in_file", inline(entries))
        .withColumn("affirmed", said.affirmed(col("text")))
    )

    text = col("text")
    cleaned_text = col("affirmed")
    parts = F.filter(
        _split_statement(cleaned_text),
        lambda part: said.is_legal(part) | prefilter.could_match(part),
    )
    parts = concat(parts, F.filter(array(cleaned_text), prefilter.is_identifier))
    versions = said.extract_versions(cleaned_text)
    name_bigrams = sorted(
        {pair for texts in templates.values() for pair in _extract_name_bigrams(texts)}
    )
    return exploded.select(
        "wording",
        "files",
        "place",
        array_except(concat(parts, "joined"), lit([""])).alias("notices"),
        said.extract_spdx_identifiers(text).alias("tags"),
        when(size(versions) > 0, versions).otherwise(col("in_file")).alias("versions"),
        F.filter(
            said.skip_bigrams(cleaned_text), lambda pair: pair.isin(name_bigrams)
        ).alias("altered"),
        said.has_license_declaration(text).alias("declares"),
        said.has_restriction(text).alias("restricts"),
        said.has_license_title(text).alias("has_title"),
    )


def _find_license_candidates(
    statement_groups: DataFrame,
    prefilter: LicensePrefilter,
    templates: Mapping[str, Sequence[str]],
    min_similarity: float,
) -> DataFrame:
    """Find each matched or hinted ``license`` and its ``kind``, per ``wording`` and ``place``."""
    statements = materialize(
        _parse_statements(statement_groups, prefilter, templates), "statements"
    )
    known_ids = [name.lower() for name in templates]
    has_unknown_tag = exists("tags", lambda tag: ~lower(tag).isin(known_ids))
    kind = (
        when(has_unknown_tag, _GRANT)
        .when(col("declares"), _UNKNOWN_GRANT)
        .otherwise(_HINT)
    )
    has_license_signal = has_unknown_tag | expr("declares OR restricts OR has_title")
    fallbacks = statements.filter(has_license_signal).select(
        "wording",
        "place",
        "restricts",
        kind.alias("kind"),
        lit(UNRECOGNISED).alias("license"),
    )

    known_tags = F.filter("tags", lambda tag: lower(tag).isin(known_ids))
    tag_notices = transform(known_tags, lambda tag: concat(lit(said.SPDX_TAG), tag))
    notices = (
        statements.withColumn("text", explode(concat("notices", tag_notices)))
        .groupBy("wording", "files", "text")
        .agg(collect_list(struct("place", "versions", "altered")).alias("uses"))
    )
    notices = materialize(
        notices.withColumn("notice", monotonically_increasing_id()), "notices"
    )
    return union_all(
        [_find_best_matches(notices, prefilter, templates, min_similarity), fallbacks]
    )


def _find_best_matches(
    notices: DataFrame,
    prefilter: LicensePrefilter,
    templates: Mapping[str, Sequence[str]],
    min_similarity: float,
) -> DataFrame:
    """Find each notice's best match, then keep the best one per statement and licence family."""
    spark = notices.sparkSession
    has_distinctive_term = col("fewest_licenses") <= max(len(templates) // 3, 1)
    similarities = compute_template_similarities(notices, templates, prefilter)
    is_tag = col("text").startswith(said.SPDX_TAG).alias("is_tag")
    candidates = (
        similarities.filter(
            has_distinctive_term & (col("similarity") >= min_similarity)
        )
        .join(broadcast(_build_license_table(spark, templates)), "license")
        .join(notices.select("notice", "wording", is_tag, inline("uses")), "notice")
    )
    version_mismatch = (size("versions") > 0) & ~array_contains(
        "versions", col("version")
    )
    is_mismatch = (
        ~col("has_key_word")
        | arrays_overlap("altered", "name_pairs")
        | version_mismatch
    )
    is_reservation = col("license") == ALL_RIGHTS_RESERVED
    kind = (
        when(is_reservation, _RESERVATION)
        .when(is_mismatch, _UNKNOWN_GRANT)
        .otherwise(_GRANT)
    )
    match = struct(
        kind.alias("kind"),
        (-col("similarity")).alias("distance"),
        when(kind == _UNKNOWN_GRANT, UNRECOGNISED)
        .otherwise(col("license"))
        .alias("license"),
        when(col("is_tag"), col("license")).otherwise(col("family")).alias("family"),
    )
    best_matches = candidates.groupBy("wording", "place", "notice").agg(
        F.min(match).alias("match")
    )

    first_position = F.min("place").over(
        Window.partitionBy("wording", "match.family", "match.kind")
    )
    position = when(col("place") == _ANY_POSITION, first_position).otherwise(
        col("place")
    )
    similarity = when(col("license") != UNRECOGNISED, -col("distance")).alias(
        "similarity"
    )
    return (
        best_matches.withColumn("place", position)
        .groupBy("wording", "place", "match.family")
        .agg(F.min("match").alias("match"))
        .select("wording", "place", "match.*")
        .select("wording", "place", "kind", "license", similarity)
    )


def _resolve_licenses(candidates: DataFrame) -> DataFrame:
    """Build one ``match`` per ``wording``: ``leading`` licences, their similarity and ``all``."""
    statement_window = Window.partitionBy("wording", "place")
    wording_window = Window.partitionBy("wording")
    statement_matches = (
        candidates.repartition("wording")
        .withColumn(
            "is_firm", bool_or(col("restricts").eqNullSafe(True)).over(statement_window)
        )
        .withColumn("first_kind", F.min("kind").over(statement_window))
        .filter(col("kind") == col("first_kind"))
        .groupBy("wording", "place", "kind", "is_firm")
        .agg(collect_set("license").alias("names"), F.min("similarity").alias("least"))
        .withColumn("next", lead("place").over(wording_window.orderBy("place")))
    )
    has_next_in_header = (col("next") - col("place") <= _SAME_HEADER) | (
        col("next") == _ANY_POSITION
    )
    is_overridden = (col("kind") >= _RESERVATION) & ~col("is_firm") & has_next_in_header
    leading = min_by("names", "place")
    granted = flatten(collect_set(when(col("kind") == _GRANT, col("names"))))
    match = _build_match_struct(
        leading, min_by("least", "place"), array_union(leading, granted)
    )
    return (
        statement_matches.filter(~is_overridden.eqNullSafe(True))
        .groupBy("wording")
        .agg(match.alias("match"))
    )


def _build_match_struct(
    leading: Column, similarity: Column, licenses: Column
) -> Column:
    leading_ids, all_ids = (
        sort_array(array_distinct(ids)) for ids in (leading, licenses)
    )
    return struct(
        leading_ids.alias("leading"),
        similarity.alias("similarity"),
        all_ids.alias("all"),
    )


def _extract_name_bigrams(template_texts: Sequence[str]) -> list[str]:
    """Extract capitalised bigrams from a licence's first template, which contains its name."""
    words = re.findall(r"[^\W\d_]+", " ".join(template_texts[:1]))
    return [
        f"{a} {b}".lower()
        for a, b in pairwise(words)
        if a[0].isupper() and b[0].isupper()
    ]


def _build_license_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a lookup table of each licence's ``version``, ``name_pairs`` and ``family``.

    Related licences, such as GPL and LGPL, share a family.
    """

    def build_row(name: str) -> tuple:
        family = min(
            filter(name_stem(name).endswith, map(name_stem, templates)), key=len
        )
        version = re.search(r"-(\d+(\.\d+)?)$", name)
        return (
            name,
            family,
            version and version[1].removesuffix(".0"),
            _extract_name_bigrams(templates[name]),
        )

    schema = "license string, family string, version string, name_pairs array<string>"
    return create_small_dataframe(spark, list(map(build_row, templates)), schema)


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest ancestor directory that has a licence file."""
    unknown_match = _build_match_struct(
        lit([UNRECOGNISED]), lit(None).cast("double"), lit([UNRECOGNISED])
    )
    match = coalesce("match", when(col("is_license_file"), unknown_match))
    files = files.withColumn("own", match.withField("path", col("path")))
    leading_ids, all_ids = (
        flatten(collect_set(f"own.{field}")) for field in ("leading", "all")
    )
    merged_match = _build_match_struct(
        leading_ids, F.min("own.similarity"), all_ids
    ).withField("path", F.min("path"))
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(merged_match.alias("handed_down"))
    )

    depths = sequence(lit(0), size("directory"))
    ancestor = explode(transform(depths, lambda depth: F.slice("directory", 1, depth)))
    ancestors = (
        files.select("directory").dropna().distinct().withColumn("ancestor", ancestor)
    )
    ancestor_salts = compute_salts(ancestors, ["ancestor"])
    inherited_licenses = (
        lookup_join(
            ancestors, directory_licenses, ["ancestor"], "inner", salts=ancestor_salts
        )
        .groupBy("directory")
        .agg(max_by("handed_down", size("ancestor")).alias("handed_down"))
    )

    effective_match = coalesce("own", "handed_down")
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "notice")
        .when(col("handed_down").isNotNull(), "inherited")
        .otherwise("none")
    )
    return lookup_join(
        files,
        inherited_licenses,
        ["directory"],
        salts=compute_salts(files, ["directory"]),
    ).select(
        "doc_id",
        "path",
        array_join(effective_match["leading"], " AND ").alias("license"),
        effective_match["similarity"].alias("similarity"),
        origin.alias("origin"),
        effective_match["path"].alias("license_path"),
        effective_match["all"].alias("licenses"),
    )
