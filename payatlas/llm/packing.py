"""Bin packing of tokenized documents into as few training sequences as possible."""

from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.llm.bin_search import best_fit_decreasing, improve_by_swaps
from payatlas.llm.frames import (
    BatchWorker,
    with_computed_columns,
    unwrap_records,
    wrap_records,
)
from payatlas.llm.scratch import store
from payatlas.llm.tokens import ID_TYPE, TextEncoder, pack_ids

SEQUENCE_LENGTH = 2048


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into pieces every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and the packed `ids`. Null or empty
    text yields only the EOS token. Each row is a separate document, even with a null or duplicate id.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoded = with_computed_columns(
        docs.select("doc_id", "text"),
        "text",
        "pieces array<binary>",
        lambda: _make_piece_worker(tokenizer_json, capacity, eos_id),
    )
    return encoded.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pool_size: int = 8192
) -> DataFrame:
    """Pack rows into sequences by `length`, adding a `sequence_id` and a contiguous `offset`.

    Full pieces form their own sequences and are not shuffled. The rest are hash-partitioned into
    pools of about `pool_size` rows, each packed with best-fit decreasing and a local search. A pool
    is a representative sample of all lengths, so it adds only about one partially filled sequence.
    Only lengths are sent to the pools; the other columns are joined to the assignments afterwards.

    Duplicate rows are all packed. Rows whose length is null or outside 1 to `capacity` cannot be
    packed and get nulls in both columns.
    """
    length = F.col("length")
    with_row_ids = wrap_records(
        pieces, length=length.cast("long"), row=F.monotonically_increasing_id()
    )
    # Use zstd: token ids leave most of their 32 bits unused, which only an entropy coder exploits.
    materialized = store(with_row_ids, "pieces", compression="zstd")
    is_partial = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    partial_pieces = materialized.filter(is_partial)
    n_pools = max(1, ceil(partial_pieces.count() / pool_size))

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity)

    pooled = partial_pieces.select(
        "row", "length", F.pmod(F.xxhash64("row"), F.lit(n_pools)).alias("pool")
    )
    schema = "row long, sequence_id long, offset long"
    assignments = (
        pooled.repartition(n_pools, "pool").groupBy("pool").applyInArrow(pack, schema)
    )
    packed = partial_pieces.join(assignments.hint("merge"), "row").select(
        "record", "sequence_id", "offset"
    )
    full_or_invalid = materialized.filter(~is_partial).select(
        "record",
        F.when(length == capacity, F.col("row")).alias("sequence_id"),
        F.when(length == capacity, F.lit(0).cast("long")).alias("offset"),
    )
    return unwrap_records(packed.unionByName(full_or_invalid), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed `ids`, its `doc_ids` and their start `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _make_piece_worker(tokenizer_json: str, capacity: int, eos_id: int) -> BatchWorker:
    encoder = TextEncoder(tokenizer_json)
    eos_bytes = pack_ids([eos_id])
    bytes_per_piece = capacity * ID_TYPE.itemsize

    def split_into_pieces(ids: bytes) -> tuple:
        return (
            [
                ids[offset : offset + bytes_per_piece]
                for offset in range(0, len(ids), bytes_per_piece)
            ],
        )

    return lambda texts: (
        split_into_pieces(ids + eos_bytes) for ids in encoder.encode_all(texts)
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack in `row` order so task retries are deterministic. A sequence's id is its first `row`."""
    row_ids = pool["row"].to_numpy()
    row_order = np.argsort(row_ids)
    lengths = pool["length"].to_numpy()[row_order]
    bins = improve_by_swaps(lengths, best_fit_decreasing(lengths, capacity), capacity)
    bin_order = np.argsort(bins, kind="stable")
    order = row_order[bin_order]
    bins = bins[bin_order]
    lengths = lengths[bin_order]
    bin_starts = np.searchsorted(bins, bins)
    prefix_sums = np.cumsum(lengths) - lengths
    row_ids = row_ids[order]
    return pa.table(
        {
            "row": row_ids,
            "sequence_id": row_ids[bin_starts],
            "offset": prefix_sums - prefix_sums[bin_starts],
        }
    )
