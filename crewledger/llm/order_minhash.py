"""Order MinHash fingerprints (Marcais et al., 2019) using only built-in Spark functions.

A text is represented as a sequence of word k-mers, with repeated k-mers numbered by occurrence. For
each of several random permutations, the smallest few k-mers are selected, sorted by text position
and hashed as a tuple. Two texts match on a tuple only if they share those k-mer occurrences in the
same order, so similarity falls with edit distance even when the bag of words is unchanged.

The permutations are rotations of a single hash ring, so one sort per text covers all of them. All
computation is row-local and needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    array_sort,
    coalesce,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.llm.documents import WORD_PATTERN, null_to_empty
from crewledger.llm.expressions import bind, indices
from crewledger.llm.successors import with_next_document

# Each k-mer is packed into a non-negative long: hash in the high bits, text position in the low
# bits. A string is under 2 GB, so it has fewer than 2**30 words.
_POSITION_BITS = 30
_HASH_BITS = 33
_TUPLE_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash settings. Fingerprints are comparable only if built with the same settings.

    Attributes:
        kmer_words: Number of words per k-mer.
        tuple_size: Number of k-mers selected per permutation. Larger values are more sensitive to
            word order.
        tuples: Number of random permutations.
        word: Regex matching a word. Use ``\\S`` for character k-mers in scripts without spaces.
    """

    kmer_words: int = 2
    tuple_size: int = 2
    tuples: int = 64
    word: str = WORD_PATTERN

    def __post_init__(self):
        if min(self.kmer_words, self.tuple_size, self.tuples) < 1:
            raise ValueError(f"all settings must be at least 1: {self}")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text, as eight lowercase hex digits per tuple.

        A text with fewer than ``kmer_words`` words becomes one short k-mer, so null, empty and
        blank texts share a fingerprint. If there are fewer than ``tuple_size`` k-mers, they are
        repeated to fill the tuple.
        """
        words = regexp_extract_all(null_to_empty(text), lit(self.word), 0)
        ring = bind(bind(words, self._sorted_kmers), _build_occurrence_hash_ring)
        return bind(ring, self._hash_tuples)

    def neighbours(self, docs: DataFrame) -> DataFrame:
        """Pair each document with the next one using ``with_next_document``.

        Adds the ``fingerprint`` of both documents and their similarity as ``near_next``.
        """
        paired = with_next_document(docs, {"fingerprint": self.fingerprint("text")})
        return paired.withColumn(
            "near_next", self.likeness("fingerprint", "next.fingerprint")
        )

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return the fraction of matching tuples in two fingerprints, or null if either is null."""
        tuples = [
            regexp_extract_all(as_column(fingerprint), lit(f".{{{_TUPLE_DIGITS}}}"), 0)
            for fingerprint in (left, right)
        ]
        matches = zip_with(*tuples, lambda a, b: a == b)
        return array_size(array_remove(matches, False)) / self.tuples

    def _sorted_kmers(self, words: Column) -> Column:
        def build_kmer(position: Column) -> Column:
            parts = [get(words, position + offset) for offset in range(self.kmer_words)]
            return _pack_kmer(xxhash64(*parts), position)

        last_start = greatest(size(words) - self.kmer_words, lit(0))
        return sort_array(transform(sequence(lit(0), last_start), build_kmer))

    def _hash_tuples(self, ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            selected = [
                ring[(start + offset) % size(ring)] for offset in range(self.tuple_size)
            ]
            in_text_order = array_sort(
                array(*selected),
                lambda a, b: (_unpack_position(a) - _unpack_position(b)).cast("int"),
            )
            digest = xxhash64(transform(in_text_order, _unpack_hash))
            digits = F.hex(shiftrightunsigned(digest, 64 - 4 * _TUPLE_DIGITS))
            return lpad(digits, _TUPLE_DIGITS, "0")

        return lower(
            array_join(transform(self._smallest_per_order(ring), hash_tuple), "")
        )

    def _smallest_per_order(self, ring: Column) -> Column:
        """Binary search for the index of the first k-mer at or after each rotation's start."""
        strides = transform(
            sequence(floor(log2(size(ring) + 1)), lit(0)),
            lambda power: F.pow(lit(2), power).cast("int"),
        )

        def binary_search(strides: Column, rotation: Column) -> Column:
            start = shiftleft(
                rotation.cast("long") * (2**_HASH_BITS // self.tuples), _POSITION_BITS
            )

            def advance(index: Column, stride: Column) -> Column:
                is_before = get(ring, index + stride - 1) < start
                return when(is_before, index + stride).otherwise(index)

            return aggregate(strides, lit(0), advance)

        rotations = sequence(lit(0), lit(self.tuples - 1))
        return bind(
            strides,
            lambda steps: transform(
                rotations, lambda rotation: binary_search(steps, rotation)
            ),
        )


def _build_occurrence_hash_ring(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence number and sort by the new hash.

    Equal k-mers form a run in text order in the sorted input, so the occurrence number is the
    position within that run.
    """
    starts = F.filter(
        indices(kmers),
        lambda i: (i == 0) | (_unpack_hash(kmers[i]) != _unpack_hash(kmers[i - 1])),
    )

    def number_occurrences(starts: Column) -> Column:
        def enumerate_run(start: Column, run_index: Column) -> Column:
            return sequence(
                lit(1), coalesce(get(starts, run_index + 1), size(kmers)) - start
            )

        return flatten(transform(starts, enumerate_run))

    def rehash(kmer: Column, occurrence: Column) -> Column:
        return _pack_kmer(
            xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
        )

    return sort_array(zip_with(kmers, bind(starts, number_occurrences), rehash))


def _pack_kmer(full_hash: Column, position: Column) -> Column:
    return (
        shiftleft(shiftrightunsigned(full_hash, 64 - _HASH_BITS), _POSITION_BITS)
        + position
    )


def _unpack_hash(kmer: Column) -> Column:
    return shiftright(kmer, _POSITION_BITS)


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(2**_POSITION_BITS - 1)
