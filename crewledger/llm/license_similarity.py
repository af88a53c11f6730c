"""TF-IDF cosine similarity of notices to licence templates, with a corpus-independent bound."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_remove,
    bool_or,
    broadcast,
    btrim,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    lit,
    log,
    map_from_arrays,
    size,
    sqrt,
)

from crewledger.llm import license_statements as said
from crewledger.llm.expressions import bind
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import compute_salts
from crewledger.session import create_small_dataframe
from crewledger.sources.workspace import materialize

# Cap on how many documents the notices contribute to the IDF, in addition to the templates. Without
# it, the weight of a rare word, such as a copyright holder's name, would grow with the file count.
_CORPUS_PASSAGES = 5

# Shorter words, such as "so" or "on", are poor keywords even if only one licence uses them.
_KEYWORD_LETTERS = 5

_ROUNDING_DIGITS = 6


class LicensePrefilter:
    """Row-level predicates, built from the templates alone, that select texts worth scoring.

    Attributes:
        key_words: Keywords by licence and template index. A match must contain at least one.
    """

    def __init__(
        self,
        spark: SparkSession,
        templates: Mapping[str, Sequence[str]],
        min_similarity: float,
    ):
        template_terms = _count_terms(
            _build_template_table(spark, templates), "license", "template"
        )
        vectors = defaultdict(dict)
        for name, index, term, count in template_terms.collect():
            vectors[name, index][term] = 1 + math.log(count)
        doc_freqs = Counter(term for tf in vectors.values() for term in tf)

        def idf(doc_freq: int) -> float:
            return 1 + math.log((1 + _CORPUS_PASSAGES + len(vectors)) / (1 + doc_freq))

        # Bound each term's dot product contribution over all template unit vectors and all corpora.
        max_weights = {term: 0.0 for term, _ in doc_freqs.most_common()}
        for tf in vectors.values():
            norm = math.hypot(
                *(tf[t] * idf(doc_freqs[t] + _CORPUS_PASSAGES) for t in tf)
            )
            for term, freq in tf.items():
                max_weights[term] = max(
                    max_weights[term], freq * idf(doc_freqs[term]) ** 2 / norm
                )
        weight_map = map_from_arrays(
            lit(list(max_weights)), lit(list(max_weights.values()))
        )
        self._gains = weight_map.cast("map<string, double>")
        self._vocabulary = list(max_weights)
        self._least_unknown_weight = idf(_CORPUS_PASSAGES)
        self._least_cosine = min_similarity - 10**-_ROUNDING_DIGITS

        self.key_words = _select_keywords(vectors)
        self._any_key_word = sorted(set().union(*self.key_words.values()))
        self._identifiers = list(templates)
        stems = set(map(name_stem, templates))
        self._marks = [term for term in doc_freqs if " " in term or term in stems]
        # A one- or two-word template has at most three terms; the longest is the full template.
        self._whole = [max(tf, key=len) for tf in vectors.values() if len(tf) <= 3]

    def is_identifier(self, text: Column) -> Column:
        """Check whether the text is just a licence identifier, spelled as in the templates."""
        return btrim(text, lit(" \t\r\n#*/.")).isin(self._identifiers)

    def may_hold_notice(self, text: Column) -> Column:
        """Check whether the text has legal keywords or passes ``is_identifier`` or ``quotes``."""
        return said.is_legal(text) | self.is_identifier(text) | self.quotes(text)

    def quotes(self, text: Column) -> Column:
        """Check for a keyword plus either two template bigrams or name stems, or a full template."""
        return self._if_keyed(text, self._quotes)

    def could_match(self, text: Column) -> Column:
        """Check that the text passes ``quotes`` and its cosine upper bound meets the threshold."""
        return self._if_keyed(
            text, lambda terms: self._quotes(terms) & self._is_in_reach(terms)
        )

    def _if_keyed(self, text: Column, predicate: Callable[[Column], Column]) -> Column:
        def check_words(words: Column) -> Column:
            has_keyword = exists(words, lambda word: word.isin(self._any_key_word))
            return has_keyword & bind(concat(words, said.word_pairs(words)), predicate)

        return bind(said.tokenize_license_text(text), check_words)

    def _quotes(self, terms: Column) -> Column:
        marker_terms = array_distinct(
            F.filter(terms, lambda term: term.isin(self._marks))
        )
        return (size(marker_terms) > 1) | exists(
            terms, lambda term: term.isin(self._whole)
        )

    def _is_in_reach(self, terms: Column) -> Column:
        def check_upper_bound(known_terms: Column) -> Column:
            def add_contribution(acc: Column, term: Column) -> Column:
                count = size(known_terms) - size(array_remove(known_terms, term))
                return acc + (1 + log(count)) * self._gains[term]

            n_unknown = size(array_except(terms, known_terms))
            min_norm = sqrt(n_unknown) * self._least_unknown_weight
            max_product = aggregate(
                array_distinct(known_terms), lit(0.0), add_contribution
            )
            return max_product >= min_norm * self._least_cosine

        return bind(
            F.filter(terms, lambda term: term.isin(self._vocabulary)), check_upper_bound
        )


def _select_keywords(
    template_terms: Mapping[tuple[str, int], Collection[str]],
) -> dict[tuple[str, int], set[str]]:
    """Select each template's most distinctive words, preferring those that name its licence."""
    licenses = defaultdict(set)
    for (name, _), terms in template_terms.items():
        for term in terms:
            licenses[term].add(name)

    def find_rarest(terms: Collection[str]) -> set[str]:
        ranks = {
            t: (not t.isalpha(), len(licenses[t]), -min(len(t), _KEYWORD_LETTERS))
            for t in terms
        }
        return {term for term, rank in ranks.items() if rank == min(ranks.values())}

    return {
        (name, index): find_rarest(template_terms.get((name, 1), ())) & set(terms)
        or find_rarest(terms)
        for (name, index), terms in template_terms.items()
    }


def name_stem(name: str) -> str:
    """Return the lowercased first word of a licence identifier."""
    return re.split(r"[\W\d_]", name.lower())[0]


def compute_template_similarities(
    notices: DataFrame,
    templates: Mapping[str, Sequence[str]],
    prefilter: LicensePrefilter,
) -> DataFrame:
    """Compute the cosine ``similarity`` of each ``notice`` to every template it shares a term with.

    ``fewest_licenses`` is the number of licences that use the most distinctive shared term.
    ``has_key_word`` is true if a shared term is in the prefilter's ``key_words`` for the template.
    """
    templates_df = _build_template_table(notices.sparkSession, templates)
    # Partition by notice so that counting its terms needs no further shuffle.
    n_partitions = int(notices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    notice_terms = _count_terms(
        notices.repartition(n_partitions, "notice"), "notice", "files"
    )
    notice_terms = materialize(notice_terms, "terms")
    template_terms = _count_terms(templates_df, "license", "template")
    n_notices = notices.agg(F.sum("files")).first()[0] or 0
    idf = _compute_idf(notice_terms, template_terms, n_notices, templates_df.count())

    weight = (1 + log("count")) * col("idf")
    template_norm = sqrt(
        F.sum(weight**2).over(Window.partitionBy("license", "template"))
    )
    n_licenses = size(collect_set("license").over(Window.partitionBy("term"))).alias(
        "licenses"
    )
    template_weights = idf.join(broadcast(template_terms), "term").select(
        "term",
        "idf",
        "license",
        "template",
        n_licenses,
        (weight / template_norm).alias("unit_weight"),
    )
    keyword_keys = [
        f"{name} {n} {word}"
        for (name, n), words in prefilter.key_words.items()
        for word in words
    ]
    is_keyword = concat_ws(" ", "license", "template", "term").isin(keyword_keys)
    template_weights = template_weights.withColumn("is_key_word", is_keyword)
    dot_product = F.sum(weight * col("unit_weight")).alias("product")
    dot_products = (
        notice_terms.join(broadcast(template_weights), "term")
        .groupBy("notice", "license", "template")
        .agg(
            dot_product,
            F.min("licenses").alias("fewest_licenses"),
            bool_or("is_key_word").alias("has_key_word"),
        )
    )
    notice_norms = (
        lookup_join(
            notice_terms,
            idf,
            ["term"],
            "inner",
            salts=compute_salts(idf, ["term"], col("rows")),
        )
        .groupBy("notice")
        .agg(sqrt(F.sum(weight**2)).alias("norm"))
    )
    similarity = F.round(col("product") / col("norm"), _ROUNDING_DIGITS)
    return dot_products.join(notice_norms, "notice").withColumn(
        "similarity", similarity
    )


def _compute_idf(
    notice_terms: DataFrame, template_terms: DataFrame, n_notices: int, n_templates: int
) -> DataFrame:
    """Compute the smoothed ``idf`` of each ``term`` over all files' notices and the templates.

    Notice counts are scaled down to at most ``_CORPUS_PASSAGES``, which bounds every weight.
    """
    occurrences = notice_terms.select("term", "files", lit(0).alias("templates"))
    occurrences = occurrences.union(template_terms.select("term", lit(0), lit(1)))
    scale = _CORPUS_PASSAGES / max(n_notices, _CORPUS_PASSAGES)
    doc_freq = F.sum("files") * scale + F.sum("templates")
    idf = (1 + log((1 + n_notices * scale + n_templates) / (1 + doc_freq))).alias("idf")
    return materialize(
        occurrences.groupBy("term").agg(idf, F.count("*").alias("rows")), "idf"
    )


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        (name, index, text)
        for name, texts in templates.items()
        for index, text in enumerate([said.SPDX_TAG + name, *texts])
    ]
    return create_small_dataframe(
        spark, rows, "license string, template int, text string"
    )


def _count_terms(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``count`` of each ``term`` in the ``text`` column, per group."""
    terms = explode(_extract_terms(col("text"))).alias("term")
    return df.select(*group_cols, terms).groupBy(*group_cols, "term").count()


def _extract_terms(text: Column) -> Column:
    """Tokenize the text into words and numbers and return its unigrams and bigrams."""
    return bind(
        said.tokenize_license_text(text),
        lambda words: concat(words, said.word_pairs(words)),
    )
