"""Composite keys for dispensing records in the store, and order-sensitive digests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName
from refillbook.functions.numbers import two_decimal_text


def build_composite_key(date_str: ColumnOrName) -> Column:
    """Concatenate date, person_name, hospital, medicine and total_amount; null if any is null."""
    amount = two_decimal_text("total_amount")
    return F.concat(date_str, "person_name", "hospital", "medicine", amount)


def sequence_digest(position: ColumnOrName, text: ColumnOrName) -> Column:
    """Aggregate a group's strings into a 128-bit digest of their content and order.

    Each string is hashed with its position and the hashes are XORed, which allows map-side partial
    aggregation under any partitioning. Null and empty strings hash differently.
    """
    digest = F.md5(F.concat_ws(":", position, text))
    halves = [
        F.conv(F.substring(digest, start, 16), 16, -10).cast("long")
        for start in (1, 17)
    ]
    return F.array(*[F.bit_xor(half) for half in halves])
