"""Language identification by logistic regression on TF-IDF character n-grams."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.llm.frames import (
    with_computed_columns,
    iter_byte_batches,
    deterministic_uniform,
    make_elementwise_worker,
    unwrap_records,
    wrap_records,
)
from payatlas.llm.ftrl import Ftrl, SparseVector, fit_temperature, softmax

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Hold out every fifth example of each language for score calibration.
_CALIBRATION_STRIDE = 5
# Map digits, punctuation and line breaks to spaces, since they carry little language signal.
_ASCII_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Its size depends on the language count, not the corpus size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls, docs: DataFrame, max_examples: int = 4000, trainer: Ftrl = Ftrl()
    ) -> Self:
        """Train on rows with a non-null `lang` and at least one letter in `text`.

        Document frequencies are computed over all such rows. The weights and temperature are fitted
        on at most `max_examples` distinct, untruncated texts. Half of that budget is split equally
        across languages and half in proportion to their row counts. Returns an untrained model if
        no rows qualify.
        """
        is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        labelled_docs = docs.filter(is_valid).select("lang", "text")
        lang_counts = dict(labelled_docs.groupBy("lang").count().collect())
        if not lang_counts:
            return cls(
                (),
                np.ones(_NUM_FEATURES, np.float32),
                np.zeros((_NUM_FEATURES, 0)),
                1.0,
            )
        idf = _compute_idf(labelled_docs, sum(lang_counts.values()))
        languages = tuple(sorted(lang_counts))
        sample = _collect_training_sample(labelled_docs, lang_counts, max_examples)
        labels = [languages.index(language) for language in sample["lang"].to_pylist()]
        examples = [
            _tf_idf(features.values.to_numpy(), term_counts.values.to_numpy(), idf)
            for features, term_counts in zip(sample["features"], sample["tallies"])
        ]
        train_indices, calibration_indices = _split_train_calibration(labels)
        weights = trainer.fit(
            [examples[i] for i in train_indices],
            [labels[i] for i in train_indices],
            (_NUM_FEATURES, len(lang_counts)),
        )
        logits = np.array(
            [_compute_logits(examples[i], weights) for i in calibration_indices]
        )
        return cls(
            languages,
            idf,
            weights,
            fit_temperature(logits, [labels[i] for i in calibration_indices]),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its calibrated probability `score`, using only the full `text`.

        Text that is null or has no letters gets `und` with score 0, as does all text if the model
        is untrained. Ties go to the language that sorts first. Does not trigger a shuffle.
        """
        return with_computed_columns(
            docs,
            "text",
            "lang_pred string, score double",
            lambda: make_elementwise_worker(self.identify),
        )

    def identify(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language of a UTF-8 text and its probability."""
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0
        logits = _compute_logits(_tf_idf(*count_ngrams(text), self.idf), self.weights)
        probabilities = softmax(logits / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows classified as one of `languages` with a score of at least `min_score`.

        Rows are returned unchanged. `languages` defaults to all languages seen in training. An
        untrained model cannot classify, so it drops only texts with no letters.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        is_allowed = F.col("lang_pred").isin(
            list(self.languages if languages is None else languages)
        )
        predictions = self.predict(wrap_records(docs, text=F.col("text")))
        return unwrap_records(
            predictions.filter(is_allowed & (F.col("score") >= min_score))
        )


def count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of the lowercased text and their counts."""
    padded = f" {text.translate(_ASCII_LETTERS).decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[offset:])
            * _HASH_MULTIPLIER
        )
    features, term_counts = np.unique(
        np.concatenate(hashes) >> 32 - _FEATURE_BITS, return_counts=True
    )
    return features.view(np.int32), term_counts.astype(np.int32)


def _tf_idf(
    features: np.ndarray, term_counts: np.ndarray, idf: np.ndarray
) -> SparseVector:
    values = (1 + np.log(term_counts.astype(np.float32))) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _compute_logits(example: SparseVector, weights: np.ndarray) -> np.ndarray:
    features, values = example
    return (values @ weights.take(features, axis=0)).astype(np.float64)


def _compute_idf(docs: DataFrame, num_docs: int) -> np.ndarray:
    """Compute smoothed IDF. Each task pre-aggregates its counts and emits one row per feature."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_byte_batches(batch["text"]):
                for text in texts:
                    doc_freqs[count_ngrams(text)[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "holders": doc_freqs[features]})

    texts = docs.select(F.col("text").cast("binary"))
    partial_counts = texts.mapInArrow(count_doc_freqs, "feature long, holders long")
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["holders"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _collect_training_sample(
    labelled_docs: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> pa.Table:
    """Collect n-gram counts for a sample of up to `max_examples` distinct texts, in hash order."""
    num_docs = sum(lang_counts.values())
    fractions = [
        max_examples / 2 * (1 / num_docs + 1 / len(lang_counts) / count)
        for count in lang_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    sampled_docs = labelled_docs.filter(deterministic_uniform("text") < fraction)
    distinct_docs = sampled_docs.distinct().withColumn(
        "turn", F.xxhash64("lang", "text")
    )
    schema_ddl = "features array<int>, tallies array<int>"
    ngram_counts = with_computed_columns(
        distinct_docs, "text", schema_ddl, lambda: make_elementwise_worker(count_ngrams)
    ).drop("text")
    return ngram_counts.orderBy("turn").limit(max_examples).toArrow()


def _split_train_calibration(labels: list[int]) -> tuple[list[int], list[int]]:
    """Return training and calibration indices, with every language in the training set."""
    label_counts = dict.fromkeys(labels, 0)
    splits = ([], [])
    for i, label in enumerate(labels):
        label_counts[label] += 1
        splits[label_counts[label] % _CALIBRATION_STRIDE == 0].append(i)
    return splits
