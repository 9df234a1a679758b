"""Keyed format-preserving permutations, implemented with built-in column expressions.

A value is an array of mixed-radix digits. The Feistel network alternates between the digits at even and odd
positions: each round adds to every digit of one half an offset derived with SHA-256 from the key and the other
half. Subtracting the same offsets in reverse order inverts it, so distinct inputs never collide.
"""

import hashlib
import string
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from qrelmill.llm.expressions import let

# Small domains need more rounds than a block cipher does.
_ROUNDS = 18

_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"

DIGITS = (string.digits,)
LETTERS_AND_DIGITS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
)


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed family of permutations, or their inverses. The `tweak` selects one permutation from the family."""

    key: str = field(repr=False)
    inverse: bool = False

    def digits(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Permute an array of integers, each less than the radix at the same position."""
        derived_key = hashlib.sha256(f"{tweak}|{self.key}".encode()).hexdigest()
        first_round, last_round, sign = (
            (_ROUNDS - 1, 0, -1) if self.inverse else (0, _ROUNDS - 1, 1)
        )

        def apply_all_rounds(bases: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                def shift_digits(round_hash: Column) -> Column:
                    def shift_digit(digit: Column, position: Column) -> Column:
                        offset = F.pmod(
                            F.xxhash64(round_hash, position), bases[position]
                        )
                        is_active = position % 2 == round_idx % 2
                        return F.when(
                            is_active, F.pmod(digit + sign * offset, bases[position])
                        ).otherwise(digit)

                    return F.transform(state, shift_digit)

                other_half = F.filter(
                    state, lambda _, position: position % 2 != round_idx % 2
                )
                hash_input = F.concat(F.array(round_idx), bases, other_half).cast(
                    "array<string>"
                )
                return let(
                    F.sha2(F.concat_ws(",", F.lit(derived_key), hash_input), 256),
                    shift_digits,
                )

            return F.aggregate(
                F.sequence(F.lit(first_round), F.lit(last_round)),
                digits.cast("array<bigint>"),
                apply_round,
            )

        return let(radices, apply_all_rounds)

    def characters(
        self, text: Column, alphabets: tuple[str, ...], tweak: str
    ) -> Column:
        """Permute a string so that each character stays within its alphabet.

        Characters outside all alphabets are left unchanged. Neither they nor letter case affect the other characters.
        """

        def annotate_char(char: Column, position: Column) -> Column:
            alphabet = F.get(
                F.filter(
                    F.lit(list(alphabets)), lambda candidate: candidate.contains(char)
                ),
                0,
            )
            return F.struct(
                position.alias("place"),
                char.alias("character"),
                alphabet.alias("alphabet"),
            )

        def replace_char(entry: Column, digit: Column) -> Column:
            return entry.withField(
                "character", F.substr(entry["alphabet"], digit + 1, F.lit(1))
            )

        def permute_chars(entries: Column) -> Column:
            digits = F.transform(
                entries,
                lambda entry: F.position(entry["character"], entry["alphabet"]) - 1,
            )
            permuted = self.digits(
                digits,
                F.transform(entries, lambda entry: F.length(entry["alphabet"])),
                tweak,
            )
            return F.zip_with(entries, permuted, replace_char)

        def permute_and_merge(entries: Column) -> Column:
            permuted = let(
                F.filter(entries, lambda entry: entry["alphabet"].isNotNull()),
                permute_chars,
            )
            return F.sort_array(
                F.concat(
                    permuted,
                    F.filter(entries, lambda entry: entry["alphabet"].isNull()),
                )
            )["character"]

        chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
        return F.array_join(
            let(F.transform(chars, annotate_char), permute_and_merge), ""
        )
