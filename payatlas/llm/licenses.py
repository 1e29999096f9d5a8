"""Sentence-based license notice detection using only built-in Spark functions.

See German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of
Source Code Files" (2010).
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.llm.frames import unwrap_records, wrap_records
from payatlas.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN_LICENSE = "other"
# Terminal punctuation followed by whitespace (except in "v." or a clause number), or a blank line.
_SENTENCE_END = r"(?:[.!?](?<!\bv\.)(?<!\n[\s*#/]{0,8}\d\.)\s|\n[ \t\r]*+\n)[\s*#/]*+"
_NOT_NEGATED = r"(?<!\bnot )(?<!\bnever )(?<!\bno longer )"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan the full `text` for license notices and add these columns, without a shuffle.

    - `license_sentences`: the ids of the matched known sentences, in order.
    - `licenses`: the distinct licenses whose rules match consecutive sentence ids, in order.
    - `license_category`: the most restrictive category of those licenses. A reservation of rights
      yields `proprietary` unless the text also has a license. Text with no notice yields `none`.

    Matching ignores case, punctuation, comment markers and line breaks within a sentence. Null or
    empty text has no notice. Each row is processed independently, regardless of its id.
    """
    df = wrap_records(docs, lowered=_normalize_text(F.col("text")))
    sentences = F.when(
        _has_keyword(F.col("lowered")), F.split("lowered", _SENTENCE_END)
    )
    sentence_ids = F.flatten(F.transform(sentences, _extract_sentence_ids))
    df = df.select("record", F.coalesce(sentence_ids, F.array()).alias("identifiers"))
    df = df.select(
        "record",
        F.array_remove("identifiers", UNKNOWN_LICENSE).alias("license_sentences"),
        _apply_rules(F.col("identifiers")).alias("licenses"),
    )
    df = df.withColumn("license_category", _license_category(F.col("licenses")))
    return unwrap_records(df, "license_sentences", "licenses", "license_category")


def _normalize_text(text: Column) -> Column:
    return F.lower(F.make_valid_utf8(text))


def _has_keyword(lowercase_text: Column) -> Column:
    """Check for a keyword. Every known sentence has one, so other text can skip the regex work."""
    return reduce(or_, (lowercase_text.contains(keyword) for keyword in KEYWORDS))


def _extract_sentence_ids(sentence: Column) -> Column:
    """Return all sentence ids in a segment. Headers often omit periods, so several may match."""
    words = F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")
    normalized = F.replace(words, F.lit("licenc"), F.lit("licens"))
    combined_pattern = rf"\b{_NOT_NEGATED}(?:{'|'.join(SENTENCE_PATTERNS.values())})\b"
    matched_ids = F.transform(
        F.regexp_extract_all(normalized, F.lit(combined_pattern), 0),
        _resolve_sentence_id,
    )
    joined_ids = F.when(
        _has_keyword(sentence), F.array_join(matched_ids, " ")
    ).otherwise("")
    return F.split(F.regexp_replace(joined_ids, "^$", UNKNOWN_LICENSE), " ")


def _resolve_sentence_id(known: Column) -> Column:
    cases = (
        F.when(known.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    return F.coalesce(*cases)


def _apply_rules(sentence_ids: Column) -> Column:
    """Replace each rule's id sequence with `[license]`, in rule order, and extract the licenses."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    sequence = F.regexp_replace(sequence, f"(?:<{UNKNOWN_LICENSE}>)++", " ")
    for rule in RULES:
        sequence = F.regexp_replace(sequence, _rule_pattern(rule), f"[{rule.license}]")
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.+?)\]"), 1))


def _rule_pattern(rule: LicenseRule) -> str:
    terms = (term.partition("?") for term in rule.sentences.split())
    return "".join(
        f"(?:<{re.escape(name)}>){quantifier}" for name, quantifier, _ in terms
    )


def _license_category(licenses: Column) -> Column:
    cases = []
    for category in (*CATEGORIES, "proprietary"):
        category_licenses = [
            rule.license for rule in RULES if rule.category == category
        ]
        cases.append(
            F.when(F.arrays_overlap(licenses, F.lit(category_licenses)), category)
        )
    return F.coalesce(*cases, F.lit("none"))
