"""A size-bounded bitmap (single-hash Bloom filter) for ruling out keys that are not in a table.

It is only an optimization that drops non-matching rows before a join. The false positive rate
grows with the table size, but there are no false negatives.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frames import scratch_tables

BITS_PER_KEY = 16

# Spark builds bitmaps in pages of 2^15 bits. The full bitmap is capped at 2^28 bits (32 MiB).
PAGE_ADDRESS_BITS = 15
MAX_ADDRESS_BITS = 28
MIN_ADDRESS_BITS = 24


def build_filter(keys: DataFrame, n_keys: int) -> Broadcast:
    """Build and broadcast a bitmap indexed by the leading bits of `key`. Assumes no hot keys."""
    address_bits = min(
        max((n_keys * BITS_PER_KEY).bit_length(), MIN_ADDRESS_BITS), MAX_ADDRESS_BITS
    )
    address = F.shiftrightunsigned("key", 64 - address_bits)
    page = F.shiftright(address, PAGE_ADDRESS_BITS)
    bit = address % (1 << PAGE_ADDRESS_BITS)
    pages = (
        keys.select(page.alias("page"), bit.alias("bit"))
        .repartition("page")
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit"))
    )
    bitmap = np.zeros(
        (1 << (address_bits - PAGE_ADDRESS_BITS), 1 << (PAGE_ADDRESS_BITS - 3)),
        np.uint8,
    )
    with scratch_tables(keys.sparkSession) as checkpoint:
        for page_index, page_bytes in checkpoint(pages).collect():
            bitmap[page_index] = np.frombuffer(page_bytes, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap.ravel())


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask that is False for unsigned hashes that are definitely not in the table."""
    address_bits = (len(bitmap) * 8).bit_length() - 1
    address = (keys >> (64 - address_bits)).view(np.int64)
    return (bitmap[address >> 3] >> (address.astype(np.uint8) & 7) & 1).view(bool)
