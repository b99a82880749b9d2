"""Compact MinHash fingerprints from one hash per shingle, as native column expressions.

One-permutation hashing (Li, Owen and Zhang, 2012) splits the hash range into bins and keeps the
minimum hash in each. Optimal densification (Shrivastava, 2017) fills each empty bin from the first
non-empty bin in its own probe sequence. Only the lowest bits of each bin are stored (b-bit MinHash;
Li and König, 2010), and similarity estimates correct for the resulting random collisions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    map_keys,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from starsift.llm.batches import text_or_empty

_HASHED_PROBES = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for use in `body`. Spark would otherwise recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _index_sequence(count: Column | int) -> Column:
    return sequence(lit(0), lit(count) - 1)


@dataclass(frozen=True)
class MinHash:
    """MinHash with `bins` values of `bits` bits each, over shingles of `shingle_words` words.

    Text is lowercased and split on ASCII whitespace. A text shorter than a shingle is treated as a
    single shingle. Null, empty and blank texts all get the fingerprint of an empty word list.
    """

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bins and bits must be powers of two, and bits at most 32")
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "A fingerprint needs at least 64 bits, and a shingle a word"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's fingerprint as `bins * bits / 64` longs, first bin most significant."""
        min_hashes = _let(sort_array(self.shingle_hashes(text)), self._least_per_bin)
        return _let(_let(min_hashes, self._densified), self._packed)

    def shingle_hashes(self, text: Column | str) -> Column:
        """Return a 64-bit hash for each shingle of a text."""

        def hash_shingles(word_hashes: Column) -> Column:
            width = self.shingle_words
            starts = sequence(lit(1), greatest(size(word_hashes) - width + 1, lit(1)))
            return transform(
                starts, lambda start: xxhash64(F.slice(word_hashes, start, width))
            )

        words = array_remove(split(lower(text_or_empty(text)), r"\s"), "")
        return _let(transform(words, lambda word: xxhash64(word)), hash_shingles)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate Jaccard similarity, in [0, 1], from two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        low_bit_mask = lit(low_bit_mask - 2**64 * (low_bit_mask >> 63)).cast("long")

        def count_differing_bins(left: Column, right: Column) -> Column:
            diff_bits = left.bitwiseXOR(right)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**step))
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        n_differing = aggregate(
            zip_with(first, second, count_differing_bins),
            lit(0),
            lambda acc, x: acc + x,
        )
        # Bins that hold different shingles still collide with probability 1 / 2^bits.
        estimate = 1 - n_differing / (self.bins * (1 - 2.0**-self.bits))
        return _let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _bin(self, value: Column) -> Column:
        return shiftrightunsigned(value, 65 - self.bins.bit_length()).cast("int")

    def _least_per_bin(self, sorted_hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash. A hash's top bits determine its bin."""

        def is_first_in_bin(value: Column, index: Column) -> Column:
            return ~self._bin(value).eqNullSafe(
                self._bin(get(sorted_hashes, index - 1))
            )

        def key_by_bin(min_hashes: Column) -> Column:
            return map_from_arrays(transform(min_hashes, self._bin), min_hashes)

        return _let(F.filter(sorted_hashes, is_first_in_bin), key_by_bin)

    def _densified(self, min_hashes: Column) -> Column:
        """Return a hash for every bin, filling empty bins from non-empty ones.

        An empty bin probes a few hashed positions, then all bins in its own pseudorandom order.
        The sequence is the same for all texts and terminates even if only one bin is non-empty.
        """

        def resolve_bin(bin_values: Column, bin_index: Column) -> Column:
            probes = (
                pmod(xxhash64(bin_index, lit(-attempt)), lit(self.bins)).cast("int")
                for attempt in range(1, _HASHED_PROBES + 1)
            )
            ranked_bins = transform(
                map_keys(min_hashes),
                lambda key: struct(xxhash64(bin_index, key), key.alias("bin")),
            )
            return coalesce(
                *(
                    get(bin_values, probe)
                    for probe in (bin_index, *probes, array_min(ranked_bins)["bin"])
                )
            )

        return _let(
            transform(
                _index_sequence(self.bins), lambda i: try_element_at(min_hashes, i)
            ),
            lambda bin_values: transform(
                _index_sequence(self.bins), lambda i: resolve_bin(bin_values, i)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        return transform(
            _index_sequence(self.bins // bins_per_long),
            lambda index: aggregate(
                F.slice(values, index * bins_per_long + 1, bins_per_long),
                lit(0).cast("long"),
                append_bits,
            ),
        )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))


def fingerprint_documents(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Add or replace a `fingerprint` column computed from `text`. No rows are shuffled or dropped."""
    return documents.withColumn("fingerprint", minhash.fingerprint("text"))
