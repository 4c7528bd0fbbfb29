"""Pack token pieces into training sequences using bounded-space online best-fit bin packing.

Each piece goes into the open sequence with the tightest fit. If none has room, a new one is opened,
first closing the fullest if the limit on open sequences has been reached (Csirik and Johnson,
2001). Pieces are hash-partitioned into shards and each shard is packed independently in a fixed
order, so the output is deterministic across task retries and input partitionings.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tokenizing import SEQUENCE_TOKENS, tokenize_into_pieces
from shelfwise.llm.workers import map_batches

MAX_OPEN_SEQUENCES = 256
# Each shard wastes about one trailing sequence, roughly 0.1% overhead at this size.
DOCUMENTS_PER_SHARD = 4096
_SEQUENCE_BITS = 32


class BestFitPacker:
    """Best-fit packer that indexes open sequences by free space.

    Bit ``f`` of the bitset is set when an open sequence has exactly ``f`` tokens free.
    """

    def __init__(self, capacity: int, open_sequences: int):
        self._capacity = capacity
        self._vacancies = open_sequences
        self._with_free: dict[int, list[int]] = defaultdict(list)
        self._bitset = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return (sequence index, offset within the sequence)."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go in {self._capacity}"
            )
        if candidate_bits := self._bitset >> length:
            free_space = length + _lowest_set_bit_index(candidate_bits)
            sequence = self._take_out(free_space)
        else:
            free_space = self._capacity
            sequence = self._started
            self._started += 1
            if free_space > length and not self._vacancies:
                self._take_out(_lowest_set_bit_index(self._bitset))
        if free_space > length:
            self._with_free[free_space - length].append(sequence)
            self._bitset |= 1 << (free_space - length)
            self._vacancies -= 1
        return sequence, self._capacity - free_space

    def _take_out(self, free_space: int) -> int:
        sequences = self._with_free[free_space]
        if len(sequences) == 1:
            self._bitset ^= 1 << free_space
        self._vacancies += 1
        return sequences.pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids, sequence and offset."""
    pieces = tokenize_into_pieces(documents, tokenizer_file, end_id, capacity)
    return pack_pieces(pieces, compute_shard_count(documents), capacity)


def compute_shard_count(documents: DataFrame) -> int:
    return max(math.ceil(documents.count() / DOCUMENTS_PER_SHARD), 1)


def pack_pieces(
    pieces: DataFrame,
    num_shards: int,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to ``pieces`` (doc_id, piece, length).

    Existing columns with those two names are overwritten; others are preserved. Duplicate rows are
    packed separately, a null length counts as zero, and ties go to the most recently used sequence.
    """
    if min(num_shards, capacity, open_sequences) < 1:
        raise ValueError("shards, capacity and open sequences must all be positive")
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64("doc_id", "piece", "length")
    # Until a piece is packed, the two output columns hold its shard id and sort key.
    sharded = (
        pieces.withColumns(
            {"sequence_id": F.pmod(piece_hash, F.lit(num_shards)), "offset": piece_hash}
        )
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", "offset", "doc_id", "piece")
    )
    pack_fn = partial(_pack_partition, capacity, open_sequences)
    return map_batches(sharded, pack_fn, sharded.schema.toNullable().toDDL())


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _pack_partition(
    capacity: int, open_sequences: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard = packer = None
    for batch in batches:
        sequence_ids, offsets = [], []
        shards = batch["sequence_id"].to_pylist()
        lengths = batch["length"].to_pylist()
        for shard, length in zip(shards, lengths, strict=True):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity, open_sequences)
            sequence, offset = packer.place(length or 0)
            sequence_ids.append(shard << _SEQUENCE_BITS | sequence)
            offsets.append(offset)
        output_columns = [
            pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
        ]
        yield pa.record_batch(
            [*batch.columns[:-2], *output_columns], names=batch.schema.names
        )


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
