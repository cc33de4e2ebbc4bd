"""Month bitsets, which reduce intersections and lookups to a few bitwise operations.

A bitset is an array of 64-bit words, so it can cover a history of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    when,
)

# Bits used per word. The two spare bits keep arithmetic from overflowing into the sign bit.
WORD_SIZE = 62
FULL_WORD_MASK = 2**WORD_SIZE - 1


def _word_starts(members: range) -> range:
    return members[::WORD_SIZE]


def _shift_left(word: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", word, num_bits)


def _bit_mask(position: Column) -> Column:
    return _shift_left(lit(1).cast("long"), position)


def collect_months(month: Column, members: range) -> Column:
    """Aggregate ``month`` into a bitset, ignoring values outside ``members``."""
    words = []
    for start in _word_starts(members):
        in_word = month.between(start, min(start + WORD_SIZE, members.stop) - 1)
        words.append(bit_or(when(in_word, _bit_mask(month - start)).otherwise(0)))
    return array(*words)


def collect_lags(
    month: Column, condition: Column, window: WindowSpec, members: range
) -> Column:
    """Return a bitset of the lags in ``members`` where ``window`` has a row matching ``condition``.

    A window aggregate cannot reference the current row. Instead, each month sets a bit in a
    circular 64-bit mask (shifts are modulo 64), which is then rotated to the current month.
    """
    month_bit = when(condition, _bit_mask(-month))
    words = []
    for start in _word_starts(members):
        frame = window.rangeBetween(-(start + WORD_SIZE - 1), -start)
        mask = coalesce(bit_or(month_bit).over(frame), lit(0))
        rotation = month % 64 - start
        wrapped_bits = call_function("shiftrightunsigned", mask, -rotation)
        words.append(_shift_left(mask, rotation).bitwiseOR(wrapped_bits))
    return array(*words)


@dataclass(frozen=True)
class MonthSet:
    """A bitset of months or lags. ``words`` is keyed by each word's first member."""

    words: dict[int, Column]

    @classmethod
    def of(cls, column: str, members: range) -> MonthSet:
        """Wrap a bitset column that was collected with the same ``members``."""
        return cls(
            {start: col(column)[i] for i, start in enumerate(_word_starts(members))}
        )

    def __and__(self, other: MonthSet) -> MonthSet:
        return MonthSet(
            {
                start: word.bitwiseAND(other.words[start])
                for start, word in self.words.items()
            }
        )

    def __invert__(self) -> MonthSet:
        return MonthSet(
            {
                start: word.bitwiseXOR(FULL_WORD_MASK)
                for start, word in self.words.items()
            }
        )

    def contains(self, member: int) -> Column:
        """Return whether ``member`` is in the set."""
        for start, word in self.words.items():
            if start <= member < start + WORD_SIZE:
                return word.bitwiseAND(1 << (member - start)) != 0
        return lit(False)

    def below(self, limit: Column) -> MonthSet:
        """Return the subset of members strictly less than ``limit``."""
        masked_words = {}
        for start, word in self.words.items():
            num_bits = F.least(F.greatest(limit - start, lit(0)), lit(WORD_SIZE))
            masked_words[start] = word.bitwiseAND(_bit_mask(num_bits) - 1)
        return MonthSet(masked_words)

    def least(self) -> Column:
        """Return the smallest member, or null for an empty set."""
        lowest_bits = [
            when(word != 0, bit_count(word.bitwiseXOR(word - 1)) + (start - 1))
            for start, word in self.words.items()
        ]
        return coalesce(*lowest_bits)

    def greatest(self) -> Column:
        """Return the largest member, or null for an empty set."""
        highest_bits = [
            when(word != 0, octet_length(F.bin(word)) + (start - 1))
            for start, word in reversed(self.words.items())
        ]
        return coalesce(*highest_bits)
