"""Mix corpus sources to target weights using full epochs plus a weighted sample."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.llm.documents import (
    document_key,
    join_by_key,
    prepare_texts,
    split_words,
)
from crewledger.llm.expressions import bind
from crewledger.operators.joins import lookup_join
from crewledger.operators.running import with_prefix_sum
from crewledger.operators.skew import broadcast_if_small, compute_salts
from crewledger.operators.unions import union_all
from crewledger.sources.workspace import materialize

MAX_EPOCHS = 3.0
MIN_QUALITY = 1e-6
TOLERANCE = 0.01


def measure_documents(
    docs: DataFrame,
    size: ColumnOrName | None = None,
    quality: ColumnOrName | None = None,
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, ``size`` and ``quality`` for ``mix_sources``.

    Args:
        size: Token count per document. Null and negative values become 0. Defaults to the word
            count.
        quality: Sampling weight, such as a classifier score. Null, NaN and values below
            ``MIN_QUALITY`` become ``MIN_QUALITY``. Defaults to lexical diversity, which is near 1
            for prose and lower for repetitive text.
    """

    def compute_word_stats(words: Column) -> Column:
        diversity = log(F.size(array_distinct(words)) + 1) / log(F.size(words) + 2)
        return struct(F.size(words).alias("size"), diversity.alias("quality"))

    overrides = {"size": size, "quality": quality}
    override_cols = [
        as_column(col).alias(name) for name, col in overrides.items() if col is not None
    ]
    defaults = {
        name: F.col("of_words")[name] for name, col in overrides.items() if col is None
    }
    texts = prepare_texts(docs, "source", *override_cols).withColumn(
        "of_words", bind(split_words(), compute_word_stats)
    )
    weight = nanvl(F.col("quality").cast("double"), lit(0.0))
    doc_stats = texts.withColumns(defaults).select(
        "doc_id",
        "source",
        xxhash64("text").alias("checksum"),
        greatest(F.col("size").cast("long"), lit(0)).alias("size"),
        greatest(weight, lit(MIN_QUALITY)).alias("quality"),
    )
    return materialize(doc_stats, "sizes")


def assign_cyclic_weights(doc_stats: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sources = doc_stats.select("source").distinct()
    numbered = with_prefix_sum(sources, [asc_nulls_last("source")], lit(1), "number")
    weight = lit([float(value) for value in cycle])[F.col("number") % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def compute_source_targets(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Return the ``source_size`` and token ``target`` of each ``source``.

    The total budget is ``share`` times the corpus size. Targets are proportional to the weights and
    capped at ``max_epochs`` times the source size, with the excess redistributed until no target
    exceeds its cap. A source without a positive weight gets a target of 0. Weights of duplicate
    sources are summed.
    """
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        lookup_join(sizes, weights, ["source"], null_safe=["source"]), "sources"
    )
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    limit = F.col("source_size") * float(max_epochs)

    # Tokens per unit of weight. Increases monotonically as more sources reach their limit.
    rate = 0.0
    while True:
        is_capped = limit <= weight * rate
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        new_rate = (
            (share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if new_rate <= rate:
            break
        rate = new_rate
    return sources.select(
        "source", "source_size", least(limit, weight * rate).alias("target")
    )


def mix_sources(
    doc_stats: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute how many copies of each document bring every source close to its target.

    Each source is first repeated for as many full epochs as fit its target. The remainder is a
    weighted sample without replacement (Efraimidis and Spirakis, 2006): documents are sorted by an
    exponential key divided by their quality, and selected while their midpoint lies within the
    remaining budget. A source therefore misses its target by at most half a document. Keys come
    from a hash of ``seed``, the id and the text, so the result is deterministic. Null is treated as
    a regular source, duplicate rows are each eligible for sampling, and the sort of a skewed source
    is spread across tasks.

    Args:
        targets: The output of ``compute_source_targets`` for the same documents.
        tolerance: Allowed deviation as a fraction of the source's target. If a long document at
            the sample cutoff leaves a larger gap, shorter documents near the cutoff are added or
            removed to close it, as long as any fit.

    Returns:
        The columns of ``doc_stats``, plus ``source_size``, ``target``, ``copies`` and ``taken``
        (size times copies).
    """
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "checksum"), 12)
    keyed_docs = doc_stats.withColumn(
        "draw", -log((random_bits + 0.5) / 2.0**52) / F.col("quality")
    )
    remainder = F.col("target") - _num_full_epochs() * F.col("source_size")
    budgets = targets.withColumns({"queued": F.col("source_size"), "budget": remainder})
    salts = compute_salts(doc_stats, ["source"])
    sample = _mark_prefixes(keyed_docs, "draw", budgets, salts).withColumnRenamed(
        "in_prefix", "sampled"
    )
    return _adjust_sample_to_targets(sample, tolerance, salts).select(
        *doc_stats.columns,
        "source_size",
        "target",
        _num_copies().alias("copies"),
        (_num_copies() * F.col("size")).alias("taken"),
    )


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from ``mix_sources``, keeping all columns.

    Rows with the same id, source and text are sampled separately, so their counts are summed and
    one representative row is repeated.
    """
    join_key = struct("doc_id", "checksum", "source").alias("key")
    copies = (
        mixed.groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    return (
        join_by_key(
            docs, document_key().withField("source", F.col("source")), copies, "inner"
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _num_full_epochs() -> Column:
    return coalesce(floor(try_divide("target", "source_size")), lit(0))


def _num_copies() -> Column:
    return _num_full_epochs() + F.col("sampled").cast("long")


def _mark_prefixes(
    df: DataFrame, sort_key: str, budgets: DataFrame, salts: Mapping[int, int]
) -> DataFrame:
    """Add ``in_prefix``: whether a row's midpoint, in ``sort_key`` order, is within its budget.

    A single running total spans all sources, so ``budgets`` must provide each source's ``budget``
    and the total size of its rows (``queued``), which determines the next source's offset.
    """
    sort_cols = ["source", sort_key, "doc_id", "checksum", "size"]
    cumulative = with_prefix_sum(df, sort_cols, F.col("size"), "before")
    budgets = materialize(
        with_prefix_sum(budgets, ["source"], F.col("queued"), "base"), "budgets"
    )
    midpoint = F.col("before") - F.col("base") + F.col("size") / 2
    marked = _join_sources(cumulative, budgets, salts).withColumn(
        "in_prefix", midpoint < F.col("budget")
    )
    return marked.drop("before", "base", "queued", "budget")


def _adjust_sample_to_targets(
    sample: DataFrame, tolerance: float, salts: Mapping[int, int]
) -> DataFrame:
    """Add or remove sampled documents for sources that are outside the tolerance.

    A source under its target adds the next documents that fit the gap, and one over its target
    drops the last that fit. Each iteration at least halves a gap or exhausts the candidates, and
    reads only the sources still off target.
    """
    gap = F.max("target") - F.sum(_num_copies() * F.col("size"))
    gap_over_tolerance = when(F.abs(gap) > tolerance * F.max("target"), gap).alias(
        "gap"
    )
    reduces_gap = (F.col("sampled") == (F.col("gap") < 0)) & F.col("size").between(
        1, F.abs("gap")
    )
    converged = []
    while True:
        sample = materialize(sample, "sample")
        gaps = materialize(
            sample.groupBy("source").agg(gap_over_tolerance).dropna(subset="gap"),
            "gaps",
        )
        with_gaps = _join_sources(sample, gaps, salts)
        candidates = with_gaps.filter(reduces_gap).withColumn(
            "turn", F.col("draw") * signum("gap")
        )
        if gaps.isEmpty() or candidates.isEmpty():
            return union_all([*converged, sample])

        budgets = candidates.groupBy("source").agg(
            F.sum("size").alias("queued"), F.abs(F.max("gap")).alias("budget")
        )
        adjusted = _mark_prefixes(candidates, "turn", budgets, salts)
        adjusted = adjusted.withColumn(
            "sampled", F.col("sampled") != F.col("in_prefix")
        )
        is_off_target = F.col("gap").isNotNull()
        converged.append(with_gaps.filter(~is_off_target).drop("gap"))
        sample = (
            with_gaps.filter(is_off_target & ~reduces_gap)
            .drop("gap")
            .unionByName(adjusted.select(sample.columns))
        )


def _join_sources(
    df: DataFrame, sources: DataFrame, salts: Mapping[int, int]
) -> DataFrame:
    return lookup_join(
        df, broadcast_if_small(sources), ["source"], null_safe=["source"], salts=salts
    )
