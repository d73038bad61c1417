"""Identifiers derived from catalogue values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    conv,
    lit,
    sha1,
    substring,
)

# A variant id is the SHA-1 of 'card_id|price_type' modulo this number, so it fits a bigint.
VARIANT_ID_MODULUS = 10**18

_DIGEST_DIGITS = 40
_LIMB_DIGITS = 15
_MODULUS_SQRT = 10**9


def card_number(number_in_set: Column, printed_total: Column) -> Column:
    """Format the printed card number as '4/102', or '4' if the set has no printed total."""
    with_total = concat(number_in_set, lit("/"), printed_total.cast("string"))
    return coalesce(with_total, number_in_set)


def variant_id(card_id: Column, price_type: Column) -> Column:
    """Hash the card id and price type into a deterministic variant id that is stable across runs."""
    digest = sha1(concat(card_id, lit("|"), price_type))
    # The digest is a weighted sum of bigint limbs. Limbs and weights are multiplied in halves of
    # nine decimal digits to avoid overflow. The high * high term is a multiple of the modulus and is omitted.
    low = high = lit(0)
    for start in range(0, _DIGEST_DIGITS, _LIMB_DIGITS):
        limb = conv(substring(digest, start + 1, _LIMB_DIGITS), 16, 10).cast("bigint")
        limb_high = call_function("div", limb, lit(_MODULUS_SQRT))
        limb_low = limb % _MODULUS_SQRT
        remaining_digits = max(_DIGEST_DIGITS - start - _LIMB_DIGITS, 0)
        weight_high, weight_low = divmod(
            pow(16, remaining_digits, VARIANT_ID_MODULUS), _MODULUS_SQRT
        )
        low = low + limb_low * weight_low
        high = high + limb_low * weight_high + limb_high * weight_low
    return (high % _MODULUS_SQRT * _MODULUS_SQRT + low) % VARIANT_ID_MODULUS
