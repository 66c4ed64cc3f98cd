"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lower-case words and version numbers separated by single spaces, the spelling
``license``, and versions without the word "version" or a trailing ".0".
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED = TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
)
RESERVED = "reserved"


class Rule(NamedTuple):
    """A licence name (usually its SPDX identifier), its category of terms, and the ordered sentence ids to match."""

    license: str
    terms: str
    sentences: tuple[str, ...]


_GRANT_VERBS = (
    "licensed",
    "released",
    "distributed",
    "published",
    "provided",
    "available",
    "covered",
    "modify it",
)

# Prefilter keywords: every known sentence contains one, so text without any can be skipped. They are matched before
# normalisation, when word separators are arbitrary, so none may contain a space or require a word boundary.
_VERB_CUES = "|".join(verb.split()[0] for verb in _GRANT_VERBS)
CUES = f"(?i){_VERB_CUES}|subject|licen[sc]e|permission|redistribut|reserved|domain|software|endorse"

_VERBS = f"(?:{'|'.join(_GRANT_VERBS)})"
_GRANT = f"(?:{_VERBS} (?:under|by)|subject to|spdx license identifier|^license) (?:the terms of )?(?:the |an? )?"

_GNU_FAMILIES = {
    "AGPL": ("agpl|affero general public license", ["3.0"]),
    "LGPL": ("lgpl|(?:lesser|library) general public license", ["2.1", "2.0", "3.0"]),
    "GPL": ("gpl|general public license", ["2.0", "3.0"]),
}
_CC_ELEMENTS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w+",
    "SA": "sa|share ?alike",
}
_CC_TERMS = {
    "BY-NC-ND": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-ND": RESTRICTED,
    "BY-SA": COPYLEFT,
    "BY": PERMISSIVE,
}


def _named_licenses() -> list[tuple[str, str, str]]:
    """Return ``(name, terms, pattern)`` for licences that one sentence can grant by name, more specific ones first."""
    licenses = [
        ("MIT", PERMISSIVE, "mit(?: license|$)"),
        ("ISC", PERMISSIVE, "isc(?: license|$)"),
        ("Apache-2.0", PERMISSIVE, "apache (?:software )?(?:license )?2"),
        ("BSD-3-Clause", PERMISSIVE, "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        ("BSD-2-Clause", PERMISSIVE, "bsd 2 clause|(?:2 clause|simplified) bsd"),
        ("MPL-2.0", COPYLEFT, "(?:mpl|mozilla public license) 2"),
        ("EPL-2.0", COPYLEFT, "(?:epl|eclipse public license) 2"),
        ("CC0-1.0", PUBLIC_DOMAIN, "(?:creative commons )?cc0|creative commons zero"),
        ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    ]
    for family, (title, versions) in _GNU_FAMILIES.items():
        pattern = f"(?:gnu )?(?:{title})(?: as published by the free software foundation)?(?: either)?"
        for version in versions:
            versioned = f"{pattern} {version.removesuffix('.0').replace('.', '[.]')}"
            or_later = (
                f"{versioned}(?: of the license)? or (?:at your option )?(?:any )?later"
            )
            licenses.append((f"{family}-{version}-or-later", COPYLEFT, or_later))
            licenses.append((f"{family}-{version}-only", COPYLEFT, versioned))
        licenses.append((family, COPYLEFT, pattern))
    for elements, terms in _CC_TERMS.items():
        pattern = "(?:cc|creative commons)" + "".join(
            f" (?:{_CC_ELEMENTS[part]})" for part in elements.split("-")
        )
        licenses += [
            (f"CC-{elements}-{version}.0", terms, f"{pattern} (?:license )?{version}")
            for version in (3, 4)
        ]
        licenses.append((f"CC-{elements}", terms, pattern))
    return licenses


_NAMED = _named_licenses()

# If several patterns match at the same position, the first takes precedence.
SENTENCES = {
    "denial": rf"(?:not|never|no longer) (?:\w+ )?{_VERBS} (?:under|by)",
    **{f"grant of {name}": f"{_GRANT}(?:{pattern})" for name, _, pattern in _NAMED},
    "mit permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "keep notice": "copyright notice and this permission notice shall be included in all copies",
    "isc permission": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "bsd permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "source clause": "redistributions of source code must retain the above copyright notice",
    "binary clause": "redistributions in binary form must reproduce the above copyright notice",
    "advertising clause": "all advertising materials mentioning features or use of this software must display",
    "endorsement clause": "be used to endorse or promote products derived from this software",
    "compliance": "you may not use this file except in compliance with the license",
    "as is": r"software is provided (?:\w+ ){0,12}as is",
    "unencumbered": "free and unencumbered software released into the public domain",
    "dedication": "(?:dedicated to|released into|placed in) the public domain",
    "reservation": "all rights reserved",
}

# If several rules match at the same sentence, the first takes precedence.
_BSD = ("bsd permission", "source clause", "binary clause")
RULES = (
    Rule(
        "BSD-4-Clause", PERMISSIVE, (*_BSD, "advertising clause", "endorsement clause")
    ),
    Rule("BSD-3-Clause", PERMISSIVE, (*_BSD, "endorsement clause")),
    Rule("BSD-2-Clause", PERMISSIVE, _BSD),
    Rule("MIT", PERMISSIVE, ("mit permission", "keep notice")),
    Rule("MIT-0", PERMISSIVE, ("mit permission", "as is")),
    Rule("ISC", PERMISSIVE, ("isc permission", "as is")),
    Rule("Apache-2.0", PERMISSIVE, ("grant of Apache-2.0", "compliance")),
    Rule("Unlicense", PUBLIC_DOMAIN, ("unencumbered",)),
    *(Rule(name, terms, (f"grant of {name}",)) for name, terms, _ in _NAMED),
    Rule("Public-Domain", PUBLIC_DOMAIN, ("dedication",)),
    Rule("All-Rights-Reserved", RESERVED, ("reservation",)),
)
