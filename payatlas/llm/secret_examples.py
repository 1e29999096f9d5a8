"""Synthetic training examples for the secret tagger.

Corpora have no secret labels, so random credentials and hard negatives are injected into corpus
excerpts and small config files. None of the generated credentials are real.
"""

from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from payatlas.llm.token_features import file_kind

_ALPHANUMERIC = ascii_letters + digits
_HEX = digits + "abcdef"
# Config keys that hold credentials, followed by keys that do not.
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey auth credential private_key"
    " client_secret access_key secret_key db_password auth_token signing_key"
).split()
_NON_SECRET_NAMES = (
    "name user host port path version timeout id url email color region date title mode request_id"
    " max_size log_level phone address"
).split()
# Prefixes of well-known access token formats.
_TOKEN_PREFIXES = "ghp_ gho_ glpat- sk- sk_live_ xoxb- AIza npm_ hf_".split()
_ASSIGNMENT_TEMPLATES = (
    "{}=@",
    "{} = @",
    '{} = "@"',
    "{}: @",
    '"{}": "@",',
    "{}='@'",
    "export {}=@",
)
_SECRET_PHRASES = (
    "Authorization: Bearer @",
    "Authorization: Basic @",
    "the {} is @",
    "--{} @",
    "https://example.com/v1?{}=@&page=2",
)
_PLACEHOLDERS = ("None", "null", "true", "${VALUE}", "<hidden>", "****", "[SECRET]", "")


class TrainingExample(NamedTuple):
    """A UTF-8 text, the byte spans of its injected secrets, and its file kind."""

    text: bytes
    spans: list[tuple[int, int]]
    file_kind: int


def generate_training_examples(
    excerpts: Sequence[tuple[str, int]], count: int
) -> list[TrainingExample]:
    """Generate `count` labeled examples from (corpus excerpt, file kind) pairs."""
    rng, examples = Random(0), []
    for i in range(count):
        if excerpts and rng.random() < 0.8:
            excerpt, kind = excerpts[i % len(excerpts)]
            parts, separator = excerpt.split(" "), " "
        else:
            parts = [_random_hard_negative(rng) for _ in range(rng.randrange(4))]
            kind, separator = None, "\n"
        insert_at = rng.randint(0, len(parts))
        prefix, secret, suffix = (
            _random_secret(rng)
            if rng.random() < 0.5
            else (_random_hard_negative(rng), "", "")
        )
        left_context = separator.join([*parts[:insert_at], prefix]).encode()
        text = (
            left_context
            + secret.encode()
            + separator.join([suffix, *parts[insert_at:]]).encode()
        )
        spans = [(len(left_context), len(left_context) + len(secret))] if secret else []
        examples.append(
            TrainingExample(text, spans, file_kind(text) if kind is None else kind)
        )
    return examples


def _random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int = 0
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_word(rng: Random) -> str:
    return _random_string(rng, ascii_lowercase, 3, 9)


def _random_context(
    rng: Random, templates: Sequence[str], names: Sequence[str]
) -> list[str]:
    """Return a prefix and suffix for a value, built from a random template and name."""
    return rng.choice(templates).format(rng.choice(names)).split("@")


def _random_secret(rng: Random) -> tuple[str, str, str]:
    """Generate a (prefix, secret, suffix) tuple. Self-identifying secrets may have no context."""
    self_identifying = (
        rng.choice(_TOKEN_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        "eyJ" + ".".join(_random_string(rng, _ALPHANUMERIC, 18, 60) for _ in range(3)),
        _random_string(rng, _ALPHANUMERIC, 28, 64),
    )
    password = rng.choice((str.lower, str.title))(_random_word(rng)) + _random_string(
        rng, digits, 1, 4
    )
    context_dependent = (
        password,
        password + rng.choice("!#$%") + _random_string(rng, _ALPHANUMERIC, 2, 6),
        _random_string(rng, _ALPHANUMERIC, 8, 24),
        _random_string(rng, _ALPHANUMERIC + "+/", 24, 44) + "=" * rng.randrange(3),
        _random_string(rng, ascii_uppercase + digits, 16, 32),
        _random_string(rng, _HEX, 12, 40),
    )
    draw = rng.random()
    if draw < 0.2:
        return "", rng.choice(self_identifying), ""
    if draw < 0.28:
        scheme = rng.choice(("postgres", "mysql", "https", "redis"))
        secret = rng.choice((password, context_dependent[2]))
        return (
            f"{scheme}://{_random_word(rng)}:",
            secret,
            f"@{_random_word(rng)}.example.com/db",
        )
    prefix, suffix = _random_context(
        rng, _ASSIGNMENT_TEMPLATES + _SECRET_PHRASES, _SECRET_NAMES
    )
    return prefix, rng.choice(self_identifying + context_dependent), suffix


def _random_hard_negative(rng: Random) -> str:
    """Generate non-secret text with digits, punctuation or a credential-like key name."""
    value = rng.choice(
        (
            _random_word(rng),
            _random_word(rng) + _random_string(rng, digits, 1, 3),
            "".join(_random_word(rng).title() for _ in range(rng.randint(2, 3))),
            rng.choice((str.lower, str.upper))(
                _random_string(rng, ascii_lowercase, 12, 40)
            ),
            _random_string(rng, digits, 1, 19),
            ".".join(
                _random_string(rng, digits, 1, 3) for _ in range(rng.randint(2, 4))
            ),
            "-".join(
                _random_string(rng, digits, length)
                for length in rng.choice(((4, 2, 2), (3, 4)))
            ),
            "-".join(_random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12)),
            f"{_random_word(rng)}.{rng.randrange(99)}@{_random_word(rng)}{rng.randrange(9)}.org",
            f"https://{_random_word(rng)}.example.com:8080/{_random_word(rng)}?page={rng.randrange(99)}",
        )
    )
    draw = rng.random()
    if draw < 0.35:
        return value
    if draw < 0.45:
        return rng.choice(_PLACEHOLDERS).join(
            _random_context(rng, _ASSIGNMENT_TEMPLATES, _SECRET_NAMES)
        )
    if draw < 0.6:
        return _random_word(rng).join(
            _random_context(rng, ("the {} is @", "{} @"), _SECRET_NAMES)
        )
    return value.join(_random_context(rng, _ASSIGNMENT_TEMPLATES, _NON_SECRET_NAMES))
