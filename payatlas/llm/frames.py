"""DataFrame utilities shared by the operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BatchWorker = Callable[[list[bytes]], Iterable[tuple]]

MAX_BROADCAST_ROWS = 500_000
_SLICE_BYTES = 2**19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22
_LAST_ID = 2**63 - 1
# The Bloom filter uses 16 bits per key and is capped at 32 MB.
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 64
_MAX_BLOCKS = 2**18


def with_computed_columns(
    rows: DataFrame, source_col: str, schema_ddl: str, start: Callable[[], BatchWorker]
) -> DataFrame:
    """Add the columns defined in `schema_ddl`, computed from a string or binary column.

    Each task calls `start` once to create a worker. The worker receives batches of about 0.5 MB of
    complete values as bytes, with nulls replaced by empty bytes, and returns one tuple per value.

    Sets a small Arrow batch size on the session unless one is already configured, because the JVM
    and each Python worker retain several times the memory of the largest batch they have processed.
    """
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = start()
        for batch in batches:
            for values in iter_byte_batches(batch):
                yield pa.array(list(worker(values)), arrow_type)

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    computed = process_batches.asNondeterministic()(F.col(source_col).cast("binary"))
    temp_col = f"result_{uuid.uuid4().hex}"
    output_cols = {name: F.col(temp_col)[name] for name in schema.names}
    return rows.withColumn(temp_col, computed).withColumns(output_cols).drop(temp_col)


def make_elementwise_worker(func: Callable[[bytes], tuple]) -> BatchWorker:
    """Return a batch worker that applies `func` to each value."""
    return lambda values: map(func, values)


def iter_byte_batches(values: pa.Array) -> Iterator[list[bytes]]:
    """Split a binary array into size-bounded batches to keep intermediate arrays small."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
        yield [value or b"" for value in values[start:end].to_pylist()]


def wrap_records(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest each row in a `record` struct alongside `columns` to avoid name collisions."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias("record"), *aliased_cols)


def unwrap_records(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `record` struct and append `extra_cols`, replacing fields of the same name."""
    field_names = [
        name
        for name in rows.schema["record"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(F.col("record")[name].alias(name) for name in field_names), *extra_cols
    )


def document_key() -> Column:
    """Return a key that sorts by `doc_id`, nulls last, with the text hash as a tiebreaker."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` is small, or a sort-merge join otherwise.

    Size is measured by counting rows, so `df` should be materialised with narrow, fixed-width rows.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def split_by_candidate_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `lookup_df` on `key`.

    Only possible matches need to be shuffled for a join. The keys of the materialised `lookup_df`
    are broadcast as a size-capped Bloom filter, whose false positive rate rises as it fills up.
    """
    num_blocks = min(lookup_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    hash_sql = f"xxhash64(`{key}`)"
    block_index = F.expr(f"pmod({hash_sql} >> 24, {num_blocks})")
    word_index = F.expr(f"int(pmod({hash_sql} >> 18, {_WORDS_PER_BLOCK}))")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    key_bits = lookup_df.select(
        block_index.alias("_block"), word_index.alias("word"), bitmask.alias("bits")
    )
    word_exprs = (
        F.expr(f"bit_or(if(word = {i}, bits, 0L))") for i in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = F.broadcast(
        key_bits.groupBy("_block").agg(F.array(*word_exprs).alias("_words"))
    )
    might_contain = (block_index == F.col("_block")) & (
        F.get("_words", word_index).bitwiseAND(bitmask) == bitmask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) by hashing `columns`."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52


def explode_block_pairs(block: Column, num_blocks: Column) -> Column:
    """Emit a (`low`, `high`) row pairing `block` with each of the first `num_blocks` blocks."""

    def make_pair(other: Column) -> Column:
        return F.struct(
            F.least(block, other).alias("low"), F.greatest(block, other).alias("high")
        )

    return F.inline(F.transform(F.sequence(F.lit(0), num_blocks - 1), make_pair))
