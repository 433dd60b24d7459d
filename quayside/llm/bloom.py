"""A Bloom filter that prunes unmatched rows before a join's shuffle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.names import hidden

_KEYS_PER_SLOT = 4
_BITS_PER_KEY = 4
_SLOT = hidden("slot")
_BITS = hidden("bits")
_SEEN = hidden("seen")


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, max_slots: int = 1 << 20
) -> DataFrame:
    """Filter ``rows`` to those whose join key may be in ``keys``, without shuffling ``rows``.

    There are no false negatives, and the false positive rate is about 0.5%. The join key is all
    columns of ``keys``, which ``rows`` must have with the same types. ``keys`` is read twice. At
    most ``max_slots`` 64-bit slots are broadcast, regardless of the key count; above four keys per
    slot, the false positive rate increases.
    """
    num_slots = min(keys.count() // _KEYS_PER_SLOT + 1, max_slots)
    key_hash = F.xxhash64(*keys.columns)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    probe_cols = {
        _SLOT: F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_slots,
        _BITS: reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks),
    }
    bloom_df = (
        keys.withColumns(probe_cols).groupBy(_SLOT).agg(F.bit_or(_BITS).alias(_SEEN))
    )
    return (
        rows.withColumns(probe_cols)
        .join(F.broadcast(bloom_df), _SLOT)
        .filter(F.col(_SEEN).bitwiseAND(F.col(_BITS)) == F.col(_BITS))
        .drop(_SLOT, _BITS, _SEEN)
    )
