"""Compact MinHash fingerprints for estimating the Jaccard similarity of texts' shingle sets.

Uses one permutation hashing: each shingle is hashed once and assigned to a bin, which keeps its
minimum hash (Li, Owen and Zhang, 2012). Empty bins are densified from the first non-empty bin in
their own fixed random probe sequence (Shrivastava, 2017). Only the low bits of each bin are stored,
as in b-bit MinHash (Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.functions.sql import Sql, to_column_map, literal, struct
from tillwatch.llm.formulas import let

_WHITESPACE = literal(r"\s+")

# Number of probes for an empty bin before falling back to ranking all non-empty bins.
_DIRECT_PROBES = 6


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme. Fingerprints are only comparable if they use the same scheme."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.bins.bit_count() != 1:
            raise ValueError("bins and bits must be powers of two, and bits at most 32")
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "A fingerprint needs at least 64 bits, and a shingle one word"
            )

    def fingerprint(self, text: Sql) -> Sql:
        """Return SQL that packs a text's ``bins`` values into an array of 64-bit words."""
        bins_per_word = 64 // self.bits
        # Rehash with the bin index so bins densified from the same donor collide independently.
        low_bits = f"(xxhash64({self._densified('bin')}, bin) & {2**self.bits - 1}L)"
        packed_word = f"""aggregate(
            sequence(first_bin, first_bin + {bins_per_word - 1}),
            0L,
            (word, bin) -> shiftleft(word, {self.bits}) | {low_bits})"""
        is_first_in_bin = (
            f"i = 0 OR {self._bin_of('one')} != {self._bin_of('shingles[i - 1]')}"
        )
        return let(
            f"transform(sequence(0, {self.bins - 1}, {bins_per_word}), first_bin -> {packed_word})",
            shingles=f"sort_array({self.shingle_hashes(text)})",
            minima=f"filter(shingles, (one, i) -> {is_first_in_bin})",
            filled=f"map_from_arrays(transform(minima, one -> {self._bin_of('one')}), minima)",
        )

    def similarity(self, left: Sql, right: Sql) -> Sql:
        """Return SQL for the fraction of matching bins (0 to 1), corrected for chance matches."""
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))
        any_bit_set = " | ".join(
            f"shiftrightunsigned(word, {shift})" for shift in range(self.bits)
        )
        mismatches = f"""aggregate(
            zip_with({left}, {right}, (one, other) -> one ^ other),
            0,
            (total, word) -> total + bit_count(({any_bit_set}) & {_signed(low_bit_mask)}L))"""
        mismatches_if_unrelated = literal(self.bins * (1 - 0.5**self.bits))
        estimate = f"1 - {mismatches} / {mismatches_if_unrelated}"
        return let("IF(estimate < 0, 0D, estimate)", estimate=estimate)

    def shingle_hashes(self, text: Sql) -> Sql:
        """Return SQL that hashes each shingle of ``shingle_words`` lowercased words.

        A text with fewer words produces a single shingle.
        """
        words = f"array_remove(split(lower(coalesce({text}, '')), {_WHITESPACE}), '')"
        starts = f"sequence(1, greatest(size(words) - {self.shingle_words - 1}, 1))"
        return let(
            f"transform({starts}, i -> xxhash64(slice(words, i, {self.shingle_words})))",
            words=f"transform({words}, word -> xxhash64({self.seed:d}L, word))",
        )

    def _bin_of(self, hash_expr: Sql) -> Sql:
        return f"int(shiftrightunsigned({hash_expr}, {65 - self.bins.bit_length()}))"

    def _densified(self, bin_index: Sql) -> Sql:
        """Return SQL for the minimum hash of the first non-empty bin in a bin's probe sequence.

        The sequence starts with the bin itself. After the direct probes, it ranks the non-empty
        bins in random order, which is equivalent to further random probing. This always finds a
        bin, even if only one is non-empty.
        """
        probes = [
            self._bin_of(f"xxhash64({bin_index}, {-attempt})")
            for attempt in range(1, _DIRECT_PROBES + 1)
        ]
        ranked = struct(
            turn=f"xxhash64({bin_index}, {self._bin_of('one')})", donor="one"
        )
        lookups = [f"try_element_at(filled, {probe})" for probe in [bin_index, *probes]]
        return f"coalesce({', '.join(lookups)}, array_min(transform(minima, one -> {ranked})).donor)"


def fingerprint_documents(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, without a shuffle.

    Texts with the same shingle set, including duplicate rows, get the same fingerprint. Null, empty
    and blank texts share one fingerprint, unrelated to all others. Empty input gives empty output.
    """
    return docs.withColumns(to_column_map(fingerprint=scheme.fingerprint("text")))


def to_hex(fingerprint: Sql) -> Sql:
    """Return SQL that formats a fingerprint as a lowercase hex string."""
    return f"lower(array_join(transform({fingerprint}, word -> lpad(hex(word), 16, '0')), ''))"


def _signed(word: int) -> int:
    return word - 2**64 if word >= 2**63 else word
