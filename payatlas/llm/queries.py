"""Queries that run each operator on the full `documents` or `embeddings` table in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm import sharding
from payatlas.llm.embedding_dedup import embedding_duplicates
from payatlas.llm.language import LanguageIdentifier
from payatlas.llm.licenses import scan_licenses
from payatlas.llm.minhash import near_duplicates
from payatlas.llm.neighbours import nearest_neighbours
from payatlas.llm.packing import pack_pieces, tokenize_pieces
from payatlas.llm.passages import remove_repeated_passages
from payatlas.llm.secret_scan import PATTERNS, CRF_KIND, SecretScanner
from payatlas.llm.sentence_pieces import encode_texts
from payatlas.llm.shingles import JaccardSimilarity
from payatlas.llm.tokens import ID_TYPE, resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def is_held_out() -> Column:
    """Flag the one third of documents held out from language identification training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label that are linked by a cosine similarity of at least 0.93."""
    return embedding_duplicates(
        read_embeddings(spark, data_dir), threshold=0.93, within="label"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, and the spans of all secrets found."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    scanned = SecretScanner.fit(docs).scan(docs)
    return scanned.select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(format_spans(filter_secrets(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(CRF_KIND),
        F.concat_ws(",", F.col("secrets.secret_start").cast("array<string>")).alias(
            "value_starts"
        ),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and its byte coverage."""
    docs = read_documents(spark, data_dir)
    return encode_texts(
        docs, resolve_tokenizer_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).alias(
            "aligned_bytes"
        ),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.word_count().alias("n_tokens"),
        sharding.text_group_key().alias("group"),
    )
    load_cols = F.col("size"), F.col("n_tokens")
    return sharding.assign_shards(doc_stats, SHARDS, F.col("group"), *load_cols).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard threshold on three-word shingles."""
    return near_duplicates(
        read_documents(spark, data_dir), JaccardSimilarity(words=3, percent=85)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 50 words, keeping the first occurrence of each."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = F.size("removed_spans").cast("long").alias("n_removed")
    return cleaned.select("doc_id", n_removed, "removed_bytes", "removed_spans", "text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive category."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )
