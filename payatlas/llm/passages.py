"""Removal of passages that occurred before, found as content-defined chunks with equal digests.

Equal passages belong to equal chunks, so only the contexts of repeated chunks matter. A context
that occurred before goes whole. Where a chunk has different contexts, every passage in the first
occurrence of each is compared by its own digest, so no variant or fragment can hide a repeat.
Repeats are never paired with each other: a passage in a third of all documents costs a few rows
per copy. Most chunks and texts have no part in a repeat, and are sifted out before each join.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payatlas.llm.chunking import Chunker
from payatlas.llm.frames import (
    with_computed_columns,
    document_key,
    make_elementwise_worker,
    split_by_candidate_keys,
    unwrap_records,
    wrap_records,
)
from payatlas.llm.scratch import ScratchSpace, store


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut from `text` each stretch of `min_words` words or more that repeats earlier text.

    Earlier means in a document with a smaller id, nulls last, or before it in the same one; that
    first occurrence stays. Text must be equal byte for byte. Every row is returned, with the added
    `removed_spans` (UTF-8 offsets in the original, end exclusive) and `removed_bytes`.

    Null, empty and short texts stay as they are, and a complete copy becomes empty. Rows with the
    same id and text are one document and get the same result; other texts of an id are ordered by
    their hash.
    """
    chunker = Chunker(min_words)
    texts = docs.select(document_key().alias("doc"), "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        chunks = _filter_repeated_spans(_chunk_texts(texts, chunker), "digest", scratch)
        contexts = scratch.store(_get_first_occurrences(chunks, "digest", "context"))
        passages = _extract_passages(
            _find_varying_context_spans(contexts, scratch), texts, chunker
        )
        passages = _filter_repeated_spans(passages, "high", scratch)
        originals = scratch.store(_get_first_occurrences(passages, "high", "low"))
        copies = _get_later_occurrences(chunks, contexts, "digest", "context")
        copies = copies.unionByName(
            _get_later_occurrences(passages, originals, "high", "low")
        )
        spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        repeats = store(
            _merge_spans(copies).groupBy("doc").agg(spans), "repeated-spans"
        )
    suspects, untouched = split_by_candidate_keys(
        wrap_records(docs, doc=document_key()), repeats, "doc"
    )
    joined = suspects.join(repeats, "doc", "left")
    original = F.col("record.text")
    affected = F.when(F.col("spans").isNotNull(), original.cast("binary"))
    cut = joined.withColumn("remains", _remove_spans(affected, F.col("spans")))
    cut = cut.unionByName(untouched, allowMissingColumns=True)
    text = F.coalesce(F.col("remains").cast("string"), original)
    removed = F.coalesce(F.octet_length(original) - F.octet_length("remains"), F.lit(0))
    result = cut.select(
        F.col("record").withField("text", text).alias("record"),
        F.coalesce("spans", F.array()).alias("removed_spans"),
        removed.cast("long").alias("removed_bytes"),
    )
    return unwrap_records(result, "removed_spans", "removed_bytes")


def _chunk_texts(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Every chunk's `digest`, with the digest and the span of its `context`."""
    fields = "digest array<long>, context array<long>, start array<int>, end array<int>"
    chunked = with_computed_columns(
        texts, "text", fields, lambda: make_elementwise_worker(chunker.chunks)
    )
    return chunked.select(
        "doc", F.inline(F.arrays_zip("digest", "context", "start", "end"))
    )


def _filter_repeated_spans(
    spans: DataFrame, digest: str, scratch: ScratchSpace
) -> DataFrame:
    """The spans whose digest occurs more than once. The others are kept only to be counted."""
    with ScratchSpace(spans.sparkSession) as counting:
        spans = counting.store(spans)
        repeated = counting.store(
            spans.groupBy(digest).count().filter("count > 1").select(digest)
        )
        return scratch.store(_join_stored(spans, repeated, digest, "left_semi"))


def _join_stored(rows: DataFrame, stored: DataFrame, key: str, how: str) -> DataFrame:
    """An inner or semi join with a stored table that grows with the corpus."""
    candidates, _ = split_by_candidate_keys(rows, stored, key)
    return candidates.join(stored.hint("merge"), key, how)


def _get_first_occurrences(spans: DataFrame, *digests: str) -> DataFrame:
    """The `first` of the spans with equal digests, and their `count`."""
    first = F.min(F.struct("doc", "start", "end")).alias("first")
    return spans.groupBy(*digests).agg(first, F.count("*").alias("count"))


def _get_later_occurrences(
    spans: DataFrame, firsts: DataFrame, *digests: str
) -> DataFrame:
    """The spans that repeat one of `firsts`."""
    place = ("doc", "start", "end")
    joined = spans.join(firsts.filter("count > 1"), list(digests))
    return joined.filter(F.struct(*place) != F.col("first")).select(*place)


def _find_varying_context_spans(
    contexts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """The spans in which chunks with more than one context first have each of them."""
    varying = scratch.store(
        contexts.groupBy("digest").count().filter("count > 1").select("digest")
    )
    firsts = _join_stored(contexts, varying, "digest", "left_semi").select("first.*")
    return scratch.store(_merge_spans(firsts))


def _extract_passages(
    spans: DataFrame, texts: DataFrame, chunker: Chunker
) -> DataFrame:
    """Every passage of the least length within `spans`, with its digest in `high` and `low`."""
    stretch = F.substring(
        F.col("text"), F.col("start") + 1, F.col("end") - F.col("start")
    )
    sources = texts.withColumn("text", F.col("text").cast("binary"))
    stretches = _join_stored(sources, spans, "doc", "inner").select(
        "doc", F.col("start").alias("offset"), stretch.alias("text")
    )
    fields = "high array<long>, low array<long>, start array<int>, end array<int>"
    passages = with_computed_columns(
        stretches, "text", fields, lambda: make_elementwise_worker(chunker.passages)
    ).select("doc", "offset", F.inline(F.arrays_zip("high", "low", "start", "end")))
    edges = {edge: F.col(edge) + F.col("offset") for edge in ("start", "end")}
    return passages.withColumns(edges).drop("offset")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Join the spans of a document that overlap or touch."""
    in_order = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.distinct().withColumn(
        "opens", F.when(reached >= F.col("start"), 0).otherwise(1)
    )
    runs = opened.withColumn("run", F.sum("opens").over(in_order)).groupBy("doc", "run")
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """What remains of a text without its sorted, separate spans; null if it has none."""

    def cut_one(text: bytes, spans: list[dict]) -> bytes:
        edges = [0, *(edge for span in spans for edge in span.values()), len(text)]
        return b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [cut_one(text, own) if own else None for text, own in pairs], pa.binary()
        )

    # Left deterministic, the function would be run a second time for a filter on its result.
    return cut.asNondeterministic()(text, spans)
