"""Secret detection using three regex patterns, supplemented by a conditional random field (CRF)."""

import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf
from payatlas.llm.frames import (
    with_computed_columns,
    deterministic_uniform,
    make_elementwise_worker,
    unwrap_records,
    wrap_records,
)
from payatlas.llm.secret_examples import TrainingExample, generate_training_examples
from payatlas.llm.token_features import FeatureSpace, TokenStream, file_kind

# Maps each kind to (regex, minimum secret length). The first capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f][0-9a-f]{23,})", 24),
}
CRF_KIND = "crf"
KINDS = (*PATTERNS, CRF_KIND)
_CASE_INSENSITIVE_KINDS = ("assign",)
_COMPILED_PATTERNS = {
    kind: re.compile(pattern.encode()) for kind, (pattern, _) in PATTERNS.items()
}
_EXCERPT_WORDS = 24
_EXCERPT_CHARACTERS = 400
_IMPOSSIBLE_SCORE = -1e4


class Span(NamedTuple):
    """A match over the range [`start`, `end`). A key name may precede the secret value."""

    kind: str
    start: int
    end: int
    secret_start: int


@dataclass(frozen=True)
class SecretScanner:
    """A fitted secret tagger. Scanning processes every token of every text without a shuffle."""

    space: FeatureSpace
    crf: ChainCrf

    @classmethod
    def fit(cls, docs: DataFrame, examples: int = 5000) -> Self:
        """Train on `examples` synthetic examples, using excerpts of at most that many distinct texts."""
        sampled_df = docs.select("text").filter(
            deterministic_uniform("text") < examples / max(1, docs.count())
        )
        excerpts_df = with_computed_columns(
            sampled_df,
            "text",
            "excerpt string, kind int",
            lambda: make_elementwise_worker(_sample_excerpt),
        )
        training_df = (
            excerpts_df.drop("text")
            .distinct()
            .orderBy(deterministic_uniform("excerpt"), "kind")
            .limit(examples)
        )
        return cls.from_examples(
            generate_training_examples(training_df.collect(), examples)
        )

    @classmethod
    def from_examples(cls, examples: list[TrainingExample]) -> Self:
        """Train on labeled examples, treating regex matches as additional positive labels."""
        stream = TokenStream.of([example.text for example in examples])
        tags = np.full(len(stream.starts), OUTSIDE)
        for example, offset in zip(examples, stream.text_starts):
            for start, end in _merge_spans(
                _secret_offsets(match_patterns(example.text)) + example.spans
            ):
                first_token = np.searchsorted(stream.ends, offset + start, "right")
                tags[first_token : np.searchsorted(stream.starts, offset + end)] = (
                    INSIDE
                )
                tags[first_token] = BEGIN
        feature_space = FeatureSpace.of(stream)
        features = feature_space.features(
            stream, [example.file_kind for example in examples]
        )
        return cls(feature_space, ChainCrf.fit(features, tags, feature_space.size))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a `secrets` array of spans with code point offsets, sorted by `start`, then `kind`.

        `start` and `end` cover the full match. The secret value begins at `secret_start`, which
        equals `start` except in assignments. The array holds all regex matches, plus CRF spans not
        covered by their secret values. Null texts have no secrets, and each row is scanned
        independently, regardless of its id.
        """
        output_schema = "secrets array<struct<kind: string, start: int, end: int, secret_start: int>>"

        def scan_batch(texts: list[bytes]) -> list[tuple]:
            texts = [_make_valid_utf8(text) for text in texts]
            return [
                (_to_code_point_offsets(*text_and_spans),)
                for text_and_spans in zip(texts, self.find(texts))
            ]

        return with_computed_columns(docs, "text", output_schema, lambda: scan_batch)

    def redact(self, docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace secrets in `text` with `placeholder` and add the replacement count as `n_secrets`.

        Overlapping secrets are merged. Null texts and texts without secrets are unchanged.
        """
        mask = placeholder.encode()

        def redact_batch(texts: list[bytes]) -> list[tuple]:
            texts = [_make_valid_utf8(text) for text in texts]
            return [
                _redact(*text_and_spans, mask)
                for text_and_spans in zip(texts, self.find(texts))
            ]

        df = wrap_records(docs, text=F.col("text"))
        df = with_computed_columns(
            df, "text", "text string, n_secrets long", lambda: redact_batch
        )
        record = F.col("record").withField("text", F.coalesce("text", "record.text"))
        return unwrap_records(df.withColumn("record", record), "n_secrets")

    def find(self, texts: list[bytes]) -> list[list[Span]]:
        """Return the secret spans in each UTF-8 text, with byte offsets."""
        spans_by_text = []
        for text, crf_spans in zip(texts, self.tag(texts)):
            spans = match_patterns(text)
            covered_ranges = _merge_spans(_secret_offsets(spans))
            for start, end in crf_spans:
                index = bisect_right(covered_ranges, start, key=lambda span: span[0])
                if not index or covered_ranges[index - 1][1] < end:
                    spans.append(Span(CRF_KIND, start, end, start))
            spans_by_text.append(
                sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
            )
        return spans_by_text

    def tag(self, texts: list[bytes]) -> list[list[tuple[int, int]]]:
        """Return the byte spans that the CRF alone predicts as secrets in each text."""
        stream = TokenStream.of(texts)
        scores = self.crf.scores(
            self.space.features(stream, list(map(file_kind, texts)))
        )
        scores[stream.is_border] = _IMPOSSIBLE_SCORE
        tags = self.crf.decode(scores)
        secret_tokens = np.flatnonzero(tags != OUTSIDE)
        first_tokens = secret_tokens[
            (tags[secret_tokens] == BEGIN) | (tags[secret_tokens - 1] == OUTSIDE)
        ]
        starts = stream.starts[first_tokens]
        ends = stream.ends[secret_tokens[tags[secret_tokens + 1] != INSIDE]]
        text_indices = np.searchsorted(stream.text_starts, starts, "right") - 1
        offsets = stream.text_starts[text_indices]
        spans = [[] for _ in texts]
        for text_index, start, end in zip(
            text_indices, starts - offsets, ends - offsets
        ):
            spans[text_index].append((int(start), int(end)))
        return spans


def match_patterns(text: bytes) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that meet its minimum secret length."""
    return [
        Span(kind, *match.span(), match.start(1))
        for kind, (_, min_length) in PATTERNS.items()
        for match in _COMPILED_PATTERNS[kind].finditer(
            text.lower() if kind in _CASE_INSENSITIVE_KINDS else text
        )
        if len(match[1]) >= min_length
    ]


def _make_valid_utf8(text: bytes) -> bytes:
    return text if text.isascii() else text.decode(errors="replace").encode()


def _sample_excerpt(text: bytes) -> tuple[str, int]:
    """Return a short excerpt from a hash-selected position, and the file kind of the full text."""
    words = text.decode(errors="replace").split(" ")
    start = crc32(text) % max(1, len(words) - _EXCERPT_WORDS)
    return " ".join(words[start : start + _EXCERPT_WORDS])[
        :_EXCERPT_CHARACTERS
    ], file_kind(text)


def _secret_offsets(spans: list[Span]) -> list[tuple[int, int]]:
    return [(span.secret_start, span.end) for span in spans]


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _to_code_point_offsets(
    text: bytes, spans: list[Span]
) -> list[tuple[str, int, int, int]]:
    byte_offsets = sorted({offset for _, *offsets in spans for offset in offsets})
    segment_lengths = (
        len(text[start:end].decode()) for start, end in pairwise([0, *byte_offsets])
    )
    byte_to_code_point = dict(zip(byte_offsets, accumulate(segment_lengths)))
    return [(kind, *map(byte_to_code_point.get, offsets)) for kind, *offsets in spans]


def _redact(text: bytes, spans: list[Span], mask: bytes) -> tuple[str | None, int]:
    """Return the redacted text (None if nothing was replaced) and the number of replacements."""
    merged = _merge_spans(_secret_offsets(spans))
    boundaries = [0, *(offset for span in merged for offset in span), len(text)]
    unredacted_segments = (
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return mask.join(unredacted_segments).decode() if merged else None, len(merged)
