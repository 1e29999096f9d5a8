"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. All but the last preserve the input columns and update
`n_chars` for any text they modify. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.frames import unwrap_records, wrap_records
from payatlas.llm.language import LanguageIdentifier
from payatlas.llm.minhash import drop_near_duplicates
from payatlas.llm.packing import pack_pieces, tokenize_pieces
from payatlas.llm.passages import remove_repeated_passages
from payatlas.llm.queries import WORD_TOKENIZER, is_held_out, read_documents
from payatlas.llm.scratch import ScratchSpace, store, read_or_compute
from payatlas.llm.secret_scan import SecretScanner
from payatlas.llm.shingles import JaccardSimilarity
from payatlas.llm.tokens import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a top language probability below 0.5.

    The language is predicted from the text, so a null or incorrect `lang` does not drop a document.
    """
    return LanguageIdentifier.fit(docs.filter(~is_held_out())).keep_identified(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping one min-id row per group."""
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of passages of 50 or more words, and drop documents this leaves blank."""
    cleaned = remove_repeated_passages(_wrap_documents(docs), min_words=50)
    is_modified = F.col("removed_bytes") > 0
    return _replace_texts(
        cleaned.filter(~is_modified | F.col("text").rlike(r"\S")), is_modified
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, preserving all rows and null texts."""
    redacted = SecretScanner.fit(docs).redact(_wrap_documents(docs))
    return _replace_texts(redacted, F.col("n_secrets") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, checksum, sequence and offset."""
    pieces = tokenize_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage.

    Intermediate results are deleted once the final stage has been written.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir), last_name)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage under `work_dir` so a restart skips completed stages.

    `work_dir` must be accessible to all executors. Use a new directory whenever the input changes.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = read_or_compute(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Expose `doc_id` and `text`, nesting each row in a struct to avoid column name collisions."""
    rows = wrap_records(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return rows.withColumn("record", F.col("record").withField("text", F.lit("")))


def _replace_texts(rows: DataFrame, changed: Column) -> DataFrame:
    record = F.col("record").withField("text", F.col("text"))
    record_schema = rows.schema["record"].dataType
    if "n_chars" in record_schema.names:
        length = F.length("text").cast(record_schema["n_chars"].dataType)
        record = record.withField(
            "n_chars", F.when(changed, length).otherwise(record["n_chars"])
        )
    return unwrap_records(rows.withColumn("record", record))
