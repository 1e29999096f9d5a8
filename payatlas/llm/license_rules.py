"""Sentence patterns from common licence notices, and rules that map them to licences.

Patterns are regular expressions over normalised text: lowercase, American spelling, and each run of
non-alphanumeric characters replaced by a single space. Each pattern contains one of `KEYWORDS`.
"""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"
KEYWORDS = (
    "licen",
    "under",
    "rights",
    "permission",
    "redistribution",
    "software",
    "warranty",
    "domain",
    "option",
    "terms",
    "later",
)


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence ids that identifies it. `?` marks an optional id."""

    license: str
    category: str
    sentences: str


_LICENSED_UNDER_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    "(?: the terms of)?(?: the| an?)?|subject to the terms of the|license identifier|license)"
)
_PUBLISHED_BY_PATTERN = "(?: as published by the free software foundation)?(?: either)?"
# GNU licence family -> (name pattern, versions, category).
_GNU_LICENSES = {
    "AGPL": ("affero general public license|agpl", ("3.0",), "copyleft"),
    "LGPL": (
        "(?:lesser|library) general public license|lgpl",
        ("3.0", "2.1"),
        "weak_copyleft",
    ),
    "GPL": ("general public license|gpl", ("3.0", "2.0"), "copyleft"),
}
# Creative Commons licences, most specific first, followed by the patterns for their conditions.
_CC_LICENSE_CATEGORIES = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_CONDITION_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" ?(?:version |v ?)?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


# Licences that can be granted by name in a single sentence: id -> (name pattern, category).
_NAMED_LICENSES = {
    "MIT": ("mit(?: license)?", "permissive"),
    "ISC": ("isc(?: license)?", "permissive"),
    "Apache-2.0": (
        f"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
        "permissive",
    ),
    "BSD-3-Clause": ("(?:bsd 3 clause|3 clause bsd|new bsd)", "permissive"),
    "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "BSL-1.0": (
        f"(?:boost software license|bsl){_version_pattern('1.0')}",
        "permissive",
    ),
    "MPL-2.0": (
        f"(?:mozilla public license|mpl){_version_pattern('2.0')}",
        "weak_copyleft",
    ),
    "EPL-2.0": (
        f"(?:eclipse public license|epl){_version_pattern('2.0')}",
        "weak_copyleft",
    ),
    "CC0-1.0": ("(?:cc0|creative commons zero)", "public_domain"),
    "Unlicense": ("unlicense", "public_domain"),
    **{
        f"{family}-{version}": (
            f"(?:gnu )?(?:{pattern}){_PUBLISHED_BY_PATTERN}{_version_pattern(version)}",
            category,
        )
        for family, (pattern, versions, category) in _GNU_LICENSES.items()
        for version in versions
    },
    **{
        family: (f"(?:gnu )?(?:{pattern})", category)
        for family, (pattern, _, category) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{conditions}{suffix}": (
            " ".join(
                [
                    "(?:cc|creative commons)",
                    *map(_CC_CONDITION_PATTERNS.get, conditions.split("-")),
                ]
            )
            + suffix_pattern,
            category,
        )
        for conditions, category in _CC_LICENSE_CATEGORIES.items()
        for suffix, suffix_pattern in (
            ("-4.0", _version_pattern("4.0")),
            ("-3.0", _version_pattern("3.0")),
            ("", ""),
        )
    },
}

# If two patterns match at the same position, the one listed first takes precedence.
SENTENCE_PATTERNS = {
    **{
        f"under-{name}": f"{_LICENSED_UNDER_PATTERN} {pattern}"
        for name, (pattern, _) in _NAMED_LICENSES.items()
    },
    "later-version": "or(?: at your option)?(?: any)? later(?: version)?",
    "gnu-warranty": "is distributed in the hope that it will be useful but without any warranty",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee is hereby granted",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "as-is": "software is provided(?: by(?: [a-z0-9]+){1,12}?)? as is",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-address": "www apache org licenses license 2 0",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:released into|placed in|dedicated to) the public domain",
    "rights-reserved": "all rights reserved",
}

# Rules consume the sentences they match, so longer notices must precede rules for their parts.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement? as-is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary as-is?"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice as-is?"),
    LicenseRule("MIT-0", "permissive", "mit-grant as-is"),
    LicenseRule("ISC", "permissive", "isc-grant as-is?"),
    LicenseRule(
        "Apache-2.0", "permissive", "apache-compliance? apache-copy apache-address"
    ),
    LicenseRule("Unlicense", "public_domain", "unencumbered"),
    *(
        LicenseRule(
            f"{family}-{version}-or-later",
            category,
            f"under-{family}-{version} later-version",
        )
        for family, (_, versions, category) in _GNU_LICENSES.items()
        for version in versions
    ),
    *(
        LicenseRule(name, category, f"under-{name}")
        for name, (_, category) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", "public-domain"),
    LicenseRule(ALL_RIGHTS_RESERVED, "proprietary", "rights-reserved"),
)
