"""Pack tokenized documents into training sequences using minimum bin slack.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into
groups of bounded size, so each group reflects the corpus's length distribution. Each group fills
one sequence at a time: it starts with the longest remaining piece, then runs a subset-sum search
over the other lengths to find the combination that minimizes unused capacity.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import (
    lengths_to_bounds,
    slice_batches,
    pack_lists,
    concat_ranges,
)
from tillroll.llm.columns import column, select_id_and_text, row_hash
from tillroll.llm.tokenizer import SharedTokenizer
from tillroll.operators.frames import aggregate
from tillroll.scratch import materialize

# A group produces thousands of sequences and wastes only about half of its last one.
PIECES_PER_GROUP = 20_000
# When token ids are shuffled with the pieces, groups are also bounded by text size.
TEXT_BYTES_PER_GROUP = 16 << 20

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run ``split_into_pieces`` and ``pack_pieces`` in one job, shuffling token ids only once."""
    texts_df = select_id_and_text(docs, id_col, text_col)
    num_rows, total_bytes = texts_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    num_groups = math.ceil(
        max(num_rows / PIECES_PER_GROUP, total_bytes / TEXT_BYTES_PER_GROUP, 1)
    )
    pieces = split_into_pieces(
        texts_df, tokenizer_path, capacity=capacity, end_id=end_id
    )
    return pack_pieces(pieces, capacity, num_groups)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split after every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). Null or empty text produces one piece containing only ``end_id``. Duplicate rows and
    rows with null ids each get their own pieces. Empty input produces no pieces, and other columns
    are ignored.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = tokenizer.map_words(
                batch["text"], tokenizer.encode_words, pa.uint32()
            )
            token_lists, word_codes, word_bounds = encoded
            lengths = token_lists.value_lengths().to_numpy()[word_codes]
            ids = token_lists.values.to_numpy()[
                concat_ranges(token_lists.offsets.to_numpy()[word_codes], lengths)
            ]
            doc_bounds = lengths_to_bounds(lengths)[word_bounds]
            terminated_ids = np.insert(ids, doc_bounds[1:], end_id).astype(
                "<u4", copy=False
            )
            yield _build_piece_batch(
                batch["doc_id"], terminated_ids, np.diff(doc_bounds) + 1, capacity
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, num_groups: int | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, is assigned exactly once, and a sequence's pieces are
    contiguous from offset 0. For deterministic results, pieces of equal length are ordered by id,
    or by row hash if the id is null. Other columns are preserved, and existing ``sequence_id`` and
    ``offset`` columns are replaced. A length that is null or outside 1 to ``capacity`` raises an
    error; ``split_into_pieces`` never produces one. If ``num_groups`` is omitted, the pieces are
    materialized and counted first.
    """
    pieces = pieces.drop("sequence_id", "offset")
    if not num_groups:
        pieces = materialize(pieces)
        num_groups = max(math.ceil(pieces.count() / PIECES_PER_GROUP), 1)
    sort_cols = ["length", "doc_id", "piece", "stand_in"]
    keyed_df = pieces.select(
        *sort_cols[:-1],
        F.when(F.isnull("doc_id"), row_hash(pieces.columns)).alias("stand_in"),
        F.struct(*map(column, pieces.columns)).alias("row"),
    ).withColumn("group", F.pmod(F.xxhash64(*sort_cols), F.lit(num_groups)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (all_batches := list(batches)):
            return
        group = pa.Table.from_batches(all_batches).sort_by(
            [(name, "ascending") for name in sort_cols]
        )
        sequences, offsets = assign_sequences(
            group["length"].fill_null(0).to_numpy(), capacity
        )
        sequence_ids = sequences * num_groups + group["group"].to_numpy()
        columns = {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        yield from pa.table(columns).to_batches()

    # Each task reads one whole group before emitting output. With more groups queued, token ids
    # would fill the worker's socket buffers in both directions, which can deadlock the worker.
    partitioned_df = keyed_df.repartitionById(num_groups, F.col("group").cast("int"))
    added_fields = StructType.fromDDL("sequence_id bigint, offset bigint")
    packed_df = partitioned_df.mapInArrow(
        pack_partition, StructType([keyed_df.schema["row"], *added_fields])
    )
    return packed_df.select("row.*", *added_fields.names)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and piece ``doc_ids`` and ``offsets``."""
    sorted_pieces_expr = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    return aggregate(packed_df, ["sequence_id"], pieces=sorted_pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def assign_sequences(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence number and offset. ``lengths`` must be sorted ascending."""
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"A piece must have 1 to {capacity} tokens")
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    next_piece = lengths_to_bounds(length_counts)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    while length_counts.any():
        longest = int(np.flatnonzero(length_counts)[-1])
        remaining_counts = length_counts.copy()
        remaining_counts[longest] -= 1
        combination = [longest, *solve_subset_sum(remaining_counts, capacity - longest)]
        # Reuse this combination: it stays optimal as long as enough pieces remain.
        repeats = min(
            length_counts[length] // uses
            for length, uses in Counter(combination).items()
        )
        for length, offset in zip(combination, lengths_to_bounds(combination)):
            piece_slice = slice(next_piece[length], next_piece[length] + repeats)
            sequences[piece_slice], offsets[piece_slice] = (
                np.arange(num_sequences, num_sequences + repeats),
                offset,
            )
            next_piece[length] += repeats
            length_counts[length] -= repeats
        num_sequences += repeats
    return sequences, offsets


def solve_subset_sum(length_counts: np.ndarray, capacity: int) -> list[int]:
    """Return the piece lengths with the largest sum that does not exceed ``capacity``.

    ``length_counts[n]`` is the number of available pieces of length ``n``. Bit ``s`` of the
    ``sums`` bitset is set if a subset of the pieces tried so far sums to ``s``. Long pieces are
    tried first, which saves the short ones for filling later sequences.
    """
    capacity_mask = (2 << capacity) - 1
    capacity_bit = 1 << capacity
    sums, steps = 1, []
    lengths = np.flatnonzero(length_counts[: capacity + 1])[::-1]
    for length in np.repeat(
        lengths, np.minimum(length_counts[lengths], capacity // lengths)
    ).tolist():
        new_sums = (sums | sums << length) & capacity_mask
        if new_sums != sums:
            steps.append((length, sums))
            sums = new_sums
            if sums >= capacity_bit:
                break
    combination, remaining = [], sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        if not remaining:
            break
        if not prev_sums >> remaining & 1:
            combination.append(length)
            remaining -= length
    return combination


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": pack_lists(ids, lengths_to_bounds(lengths)),
    }
    return pa.record_batch(columns)
