"""Order MinHash: fingerprints that estimate the similarity of two texts in both content and order.

Each k-mer (k consecutive words) is tagged with its occurrence number, so repeats are distinct. Each
fingerprint slot selects the first few tagged k-mers under a random permutation and hashes them in
text order. Two texts match in a slot only if they contain those k-mers in the same order, so the
match rate decreases with edit distance, even when plain MinHash would see identical
sets. See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance" (Bioinformatics 2019).

The slots' permutations are rotations of a single hash ring: slot j reads the ring starting at the
j-th evenly spaced marker, so one sort per text serves all slots. Everything is a column
expression of built-in functions, so fingerprinting requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring,
    transform,
    xxhash64,
)

from cardlake.llm.support.columns import index_range, let

_SLOT_DIGITS = 8
_LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``slots`` hashes, each over ``picks`` k-mers of ``k`` tokens.

    Text is tokenized by splitting on the ``separator`` regex. The default yields words; an empty
    pattern yields characters, which suits short strings and scripts without spaces.
    """

    k: int = 2
    picks: int = 2
    slots: int = 64
    separator: str = r"\s+"

    def __post_init__(self) -> None:
        if min(self.k, self.picks, self.slots) < 1:
            raise ValueError("k, picks and slots must be positive")

    def fingerprint(self, text: Column) -> Column:
        """Return eight hex digits per slot. Null is treated as empty, and fewer than ``k`` tokens form one k-mer."""
        tokens = array_remove(split(coalesce(text, lit("")), self.separator), "")
        by_kmer = sort_array(let(tokens, self._kmers))
        return let(sort_array(let(by_kmer, _rehash_by_occurrence)), self._signature)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return a similarity from 0 to 1: the ``picks``-th root of the fraction of matching slots.

        For texts in the same order, this estimates the fraction of shared k-mers. Reordering
        passages lowers the score. The result is null if either fingerprint is null.
        """

        def slot_matches(start: Column) -> Column:
            return substring(left, start, _SLOT_DIGITS) == substring(
                right, start, _SLOT_DIGITS
            )

        starts = sequence(lit(1), lit(self.slots * _SLOT_DIGITS), lit(_SLOT_DIGITS))
        match_count = aggregate(
            starts, lit(0), lambda acc, start: acc + slot_matches(start).cast("int")
        )
        return F.pow(match_count / self.slots, 1 / self.picks)

    def with_fingerprints(
        self, docs: DataFrame, input_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of the full ``input_col`` text as ``output_col``, replacing any column of that name."""
        return docs.withColumn(output_col, self.fingerprint(col(input_col)))

    def _kmers(self, tokens: Column) -> Column:
        def hash_kmer(start: Column) -> Column:
            return _pack_entry(
                F.hash(*(get(tokens, start + offset) for offset in range(self.k))),
                start + 1,
            )

        return transform(
            sequence(lit(0), greatest(size(tokens) - self.k, lit(0))), hash_kmer
        )

    def _signature(self, ring: Column) -> Column:
        """Compute the slot hashes from ``ring``, the sorted array of occurrence-tagged k-mers."""
        markers = lit(
            [(slot * 2**32 // self.slots - 2**31) << 32 for slot in range(self.slots)]
        )

        def find_markers(merged: Column) -> Column:
            return F.filter(
                index_range(size(merged)),
                lambda index: _entry_position(merged[index]) == 0,
            )

        def hash_slot(marker_index: Column, markers_before: Column) -> Column:
            selected = (
                ring[(marker_index - markers_before + step) % size(ring)]
                for step in range(self.picks)
            )
            in_text_order = sort_array(transform(array(*selected), _swap_halves))
            kmers = transform(
                in_text_order, lambda entry: entry.bitwiseAND(_LOW_32_MASK)
            )
            return lpad(
                F.hex(xxhash64(kmers).bitwiseAND(_LOW_32_MASK)), _SLOT_DIGITS, "0"
            )

        return array_join(
            transform(let(sort_array(concat(ring, markers)), find_markers), hash_slot),
            "",
        )


def _rehash_by_occurrence(by_kmer: Column) -> Column:
    """Rehash each entry with its k-mer's 0-based occurrence number. The input must be sorted by k-mer."""

    def is_boundary(index: Column) -> Column:
        return ~_entry_hash(get(by_kmer, index - 1)).eqNullSafe(
            _entry_hash(get(by_kmer, index))
        )

    def expand_run_starts(boundaries: Column) -> Column:
        def expand_run(start: Column, run_index: Column) -> Column:
            return array_repeat(
                start, coalesce(get(boundaries, run_index + 1), start) - start
            )

        return flatten(transform(boundaries, expand_run))

    def rehash(run_start: Column, index: Column) -> Column:
        return _pack_entry(
            F.hash(_entry_hash(by_kmer[index]), index - run_start),
            _entry_position(by_kmer[index]),
        )

    return transform(
        let(F.filter(sequence(lit(0), size(by_kmer)), is_boundary), expand_run_starts),
        rehash,
    )


def _pack_entry(hash_value: Column, position: Column) -> Column:
    """Pack a 32-bit hash and a 1-based position into a bigint that sorts by hash, then by position."""
    return shiftleft(hash_value.cast("bigint"), 32).bitwiseOR(position)


def _entry_hash(entry: Column) -> Column:
    return shiftright(entry, 32)


def _entry_position(entry: Column) -> Column:
    return entry.bitwiseAND(_LOW_32_MASK)


def _swap_halves(entry: Column) -> Column:
    return shiftleft(entry, 32).bitwiseOR(shiftrightunsigned(entry, 32))
