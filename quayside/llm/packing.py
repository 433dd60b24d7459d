"""Packs documents into training sequences with little padding, as a cutting-stock problem.

Only a length histogram is collected to the driver, to plan which lengths share a sequence. Each
piece is then assigned a slot in that plan by its rank among pieces of the same size.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm.cutting_stock import PackingPlan, plan_cuts
from quayside.llm.tokens import ID_TYPE
from quayside.names import hidden
from quayside.session import create_local_df

_ROW, _SIZE, _BLOCK, _RANK, _BEFORE = map(
    hidden, ("row", "size", "block", "rank", "before")
)
_FIRST_RANK = hidden("first_rank")
_END_RANK = hidden("end_rank")
_SLOTS = hidden("slots")
_FIRST_SEQUENCE = hidden("first_sequence")
_MIN_BLOCKS = 256
_PIECES_PER_BLOCK = 100_000


def cut_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split the output of ``tokenize`` every ``capacity`` ids. Documents that fit are not split.

    Returns ``doc_id``, ``start``, ``length``, the piece's ``ids`` and ``doc_tokens``.
    """
    width = ID_TYPE.itemsize
    start = F.col("start")
    total = F.col("doc_tokens")
    starts = F.sequence(F.lit(0).cast("long"), total - 1, F.lit(capacity))
    pieces = F.transform(
        starts, lambda pos: F.substring("ids", pos * width + 1, capacity * width)
    )
    return (
        tokens.select(
            "doc_id", "ids", F.expr(f"length(ids) DIV {width}").alias("doc_tokens")
        )
        .select(
            "doc_id",
            total,
            F.posexplode(F.when(total > 0, pieces)).alias("number", "ids"),
        )
        .withColumn("start", F.col("number").cast("long") * capacity)
        .withColumn("length", F.least(total - start, F.lit(capacity)))
        .select("doc_id", "start", "length", "ids", "doc_tokens")
    )


def pack_pieces(pieces: DataFrame, capacity: int, sizes: int = 512) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` ids and have no gaps. For planning,
    lengths are rounded up into ``sizes`` equal-width bins. Pieces in a bin are ranked by a hash of
    their id, so the result is independent of partitioning and adjacent pieces are unrelated.

    Every row is assigned once, including duplicates and rows with a null id. Empty input produces
    empty output. Other columns, such as ``ids``, are joined back in the last step, and existing
    ``sequence_id`` and ``offset`` columns are overwritten. Raises ``ValueError`` if a length is
    null or outside the range 1 to ``capacity``.
    """
    sizes = min(sizes, capacity)
    pieces = storage.materialize(pieces.drop("sequence_id", "offset"))
    # File name and row index form a key that distinguishes duplicates and is stable across retries.
    keyed = pieces.withColumn(
        _ROW, F.struct("_metadata.file_name", "_metadata.row_index")
    )
    size_bin = F.expr(f"(length * {sizes} + {capacity - 1}) DIV {capacity}")
    binned = keyed.select(_ROW, "doc_id", "start", "length", size_bin.alias(_SIZE))
    demand = np.zeros(sizes + 1, np.int64)
    valid_size = F.when(F.col("length").between(1, capacity), F.col(_SIZE))
    for size, count in binned.groupBy(valid_size).count().collect():
        if size is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        demand[size] = count

    ranked = _rank_pieces_within_size(
        binned, _MIN_BLOCKS + int(demand.max()) // _PIECES_PER_BLOCK
    )
    slots = _compute_slot_ranges(pieces, plan_cuts(demand))
    in_range = (F.col(_RANK) >= F.col(_FIRST_RANK)) & (F.col(_RANK) < F.col(_END_RANK))
    sequence_id = F.col(_FIRST_SEQUENCE) + F.expr(
        f"({_RANK} - {_FIRST_RANK}) DIV {_SLOTS}"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc(_SIZE), _RANK)
    assignments = (
        ranked.join(F.broadcast(slots), _SIZE)
        .filter(in_range)
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    return keyed.join(assignments.select(_ROW, "sequence_id", "offset"), _ROW).drop(
        _ROW
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``capacity`` and piece ``lengths``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return packed.groupBy("sequence_id").agg(
        F.rpad(concatenated, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        pieces["length"].alias("lengths"),
    )


def _rank_pieces_within_size(binned: DataFrame, num_blocks: int) -> DataFrame:
    """Rank pieces from 0 within each size bin, salting into blocks so no task sorts a whole bin."""
    salted = binned.withColumn(
        _BLOCK, F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_blocks))
    )
    size_window = Window.partitionBy(_SIZE).orderBy(_BLOCK)
    offset = F.sum("count").over(size_window) - F.col("count")
    offsets = (
        salted.groupBy(_SIZE, _BLOCK)
        .count()
        .select(_SIZE, _BLOCK, offset.alias(_BEFORE))
    )
    block_window = Window.partitionBy(_SIZE, _BLOCK).orderBy(
        "doc_id", "start", "length", _ROW
    )
    return salted.join(offsets, [_SIZE, _BLOCK]).withColumn(
        _RANK, F.col(_BEFORE) + F.row_number().over(block_window) - 1
    )


def _compute_slot_ranges(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Return the rank range assigned to each (pattern, size) pair, a few rows per size."""
    piece_counts = plan.patterns * plan.copies[:, None]
    end_ranks = np.cumsum(piece_counts, axis=0)
    first_sequences = np.cumsum(plan.copies) - plan.copies
    indices = pattern, size = np.nonzero(plan.patterns)
    rank_bounds = (end_ranks - piece_counts)[indices], end_ranks[indices]
    values = size, *rank_bounds, plan.patterns[indices], first_sequences[pattern]
    names = _SIZE, _FIRST_RANK, _END_RANK, _SLOTS, _FIRST_SEQUENCE
    schema = ", ".join(f"{name} long" for name in names)
    return create_local_df(
        pieces.sparkSession, np.column_stack(values).tolist(), schema
    )
