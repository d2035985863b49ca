"""Regex patterns for known licence sentences, and rules that map sentence sequences to licences."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and its ordered sentence IDs. A trailing ``?`` marks a sentence as optional."""

    license: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted")
# A standalone "all rights reserved" notice. Any licence in the same document takes precedence.
RESERVED = "reserved"

_VERSION_PREFIX_PATTERN = "(?:version |v ?)?"

# Name patterns and versions of the GNU licences.
_GNU_NAMES = {
    "AGPL": "(?:gnu affero general public license|(?:gnu )?agpl)",
    "LGPL": "(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)",
    "GPL": "(?:gnu general public license|(?:gnu )?gpl)",
}
_GNU_VERSIONS = {"AGPL": ["3.0"], "LGPL": ["3.0", "2.1", "2.0"], "GPL": ["3.0", "2.0"]}
_GNU_PUBLISHER_PATTERN = (
    " ?(?:as published by the free software foundation )?(?:either )?"
)

# Creative Commons licence terms and their combinations, longest combination first.
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_CATEGORIES = {
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}

# Licences that a single sentence can grant by name, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "Apache-2.0": (
        "permissive",
        f"apache (?:software )?(?:license )?{_VERSION_PREFIX_PATTERN}2",
    ),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSL-1.0": ("permissive", "(?:boost software license|bsl 1 0)"),
    "MPL-2.0": (
        "copyleft",
        f"(?:mozilla public license|mpl) {_VERSION_PREFIX_PATTERN}2",
    ),
    "EPL-2.0": (
        "copyleft",
        f"(?:eclipse public license|epl) {_VERSION_PREFIX_PATTERN}2",
    ),
    "CC0-1.0": ("public_domain", "(?:cc0|creative commons (?:zero|cc0))"),
    "Unlicense": ("public_domain", "unlicense"),
    **{
        f"{family}-{version}": (
            "copyleft",
            name
            + _GNU_PUBLISHER_PATTERN
            + _VERSION_PREFIX_PATTERN
            + version.replace(".0", "(?: 0)?").replace(".", " "),
        )
        for family, name in _GNU_NAMES.items()
        for version in _GNU_VERSIONS[family]
    },
    **{family: ("copyleft", name) for family, name in _GNU_NAMES.items()},
    **{
        f"CC-{terms}": (
            category,
            " ".join(
                [
                    "(?:cc|creative commons)",
                    *(_CC_TERMS[term] for term in terms.split("-")),
                ]
            ),
        )
        for terms, category in _CC_CATEGORIES.items()
    },
}
_GRANT_VERB_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    "|subject to|governed by)"
)
_GRANT_PREFIX_PATTERN = f"(?:{_GRANT_VERB_PATTERN}|spdx license identifier) (?:the terms of )?(?:the |an? )?"

# Regex for each sentence ID. Expects normalised text: lowercase, with one space between words.
SENTENCE_PATTERNS = {
    **{
        f"grant:{license}": _GRANT_PREFIX_PATTERN + name
        for license, (_, name) in _NAMED_LICENSES.items()
    },
    "denial": f"(?:not|never|no longer) {_GRANT_VERB_PATTERN}",
    "or_later": "(?:any later version|or later)",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "to endorse or promote products derived from this software",
    "unencumbered": "free and unencumbered software released into the public domain",
    "dedication": "(?:dedicated to|released into|placed in) the public domain",
    "as_is": "(?:is provided (?:by (?:[a-z0-9]| ){1,80}? )?as is|on an as is basis)",
    "rights_reserved": "all rights reserved",
}

# These phrases are common in ordinary text, so they only count within a legal sentence.
_QUALIFIERS = ("denial", "or_later")
# Matches all other known sentences. The grant prefix is factored out so it is tried once per word.
_KNOWN_SENTENCE_PATTERN = "|".join(
    [
        f"{_GRANT_PREFIX_PATTERN}(?:{'|'.join(name for _, name in _NAMED_LICENSES.values())})",
        *(
            regex
            for sentence_id, regex in SENTENCE_PATTERNS.items()
            if sentence_id not in _QUALIFIERS and not sentence_id.startswith("grant:")
        ),
    ]
).replace(" ", r"(?:[\W_]++)")

# Prefilter: only classify sentences with a legal term or known wording (ignoring punctuation).
LEGAL_TERMS_PATTERN = (
    r"(?i)licen[cs]|copyright|permission|redistribut|warrant|reserved|misrepresent"
    r"|advertising\W+materials|public\W+domain|(?:released|distributed|published|available)\W+under"
    rf"|(?<![a-z0-9])(?:{_KNOWN_SENTENCE_PATTERN})(?![a-z0-9])"
)

_BSD_BASE_CLAUSES = "bsd_permission bsd_source bsd_binary"

# The first rule to match at a position is used, so longer rules must precede their prefixes.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_CLAUSES} bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD_BASE_CLAUSES} bsd_endorsement as_is?"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_BASE_CLAUSES} as_is"),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice as_is?"),
    LicenseRule("ISC", "permissive", "isc_permission as_is"),
    LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unencumbered"),
    LicenseRule("Public-Domain", "public_domain", "dedication"),
    *(
        LicenseRule(
            f"{family}-{version}-or-later",
            "copyleft",
            f"grant:{family}-{version} or_later",
        )
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
    ),
    *(
        LicenseRule(license, category, f"grant:{license}")
        for license, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("All-Rights-Reserved", RESERVED, "rights_reserved"),
)
