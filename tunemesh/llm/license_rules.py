"""Rules for the licence scanner: legal keywords, sentence patterns and the sentence sequences that identify a licence.

Licences use their SPDX identifiers. Sentence patterns apply to normalised sentences: lower case, no punctuation.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that detects a licence by a `sequence` of sentence IDs; `?`, `|` and parentheses work as in a regex."""

    license: str
    category: str
    sequence: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "reserved",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)
RESERVED, NON_COMMERCIAL, NO_DERIVATIVES, COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN = (
    CATEGORIES
)

# Sentences without any of these keywords are treated as unrelated to licensing.
KEYWORDS = (
    "licen[sc]",
    "copyright",
    "©",
    r"rights\s+reserved",
    "warrant",
    "permission",
    "redistribut",
    "liab(?:le|ility)",
    "advertising",
    r"public\s+domain",
    r"creative\s*commons",
    r"cc[\s-]by\b",
    r"cc0\b",
    r"gpl(?<!\w\wgpl)",
)

# Map spelling variants to a canonical form.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    r"\b(?:version|ver|v) ?(?=[0-9])": "",
    r"(?<=gpl)v?(?=[0-9])": " ",
    r"\b(?:gnu )?affero (?:general public license|gpl)\b": "agpl",
    r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)\b": "lgpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\b(?:gnu )?free documentation license\b": "gfdl",
    r"\bgnu (?=[al]?gpl|gfdl)": "",
    r"\bmozilla public license\b": "mpl",
    r"\beclipse public license\b": "epl",
    r"\bcreative ?commons (?:org licenses )?(?:attribution|by)\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s?(?: works)?\b": "nd",
}

# Required before a licence name, to distinguish a grant from a mention or a negation.
_GRANT_PREFIX = (
    r"(?:(?<!not |never |no longer )(?:licensed|released|distributed|available|published|provided|shared|offered)"
    r"(?: to you)? under|licenses this file to you under|(?:subject to|governed by|covered by)"
    r"|^spdx license identifier|^license)(?: the terms(?: and conditions)? of)?(?: either(?: of)?| both)?(?: the| an?)?"
)
# The first word of a licence name, and the words that can make up the rest of it.
_LICENSE_NAME = r"(?:[al]?gpl|gfdl|cc by|cc0|apache|mit|expat|bsd|[23] clause|isc|zlib|bsl|boost|mpl|epl|unlicense)\b"
_LICENSE_NAME_SUFFIX = r"(?: (?:[0-9.+]++|license|software|style|bsd|clause|only|or later|nc|sa|nd|international)){0,8}"
_CONJUNCTION = (
    "(?:and or|and|or)(?: at your option)?(?: under)?(?: the terms of)?(?: the| an?)?"
)
# Matches a granted licence (group 1) and the words linking it to another licence in the same sentence.
ADDITIONAL_GRANT_PATTERN = (
    rf"((?:\b{_GRANT_PREFIX} |\G(?!^)){_LICENSE_NAME}(?:{_LICENSE_NAME_SUFFIX}(?= {_CONJUNCTION} )|.*?(?= {_GRANT_PREFIX} )))"
    rf" (?:{_CONJUNCTION}|{_GRANT_PREFIX}) (?={_LICENSE_NAME}(?!{_LICENSE_NAME_SUFFIX} compatible))"
)
_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("3.0", "2.1", "2.0"),
    "GPL": ("3.0", "2.0", "1.0"),
    "GFDL": ("1.3", "1.2"),
}
_CC_TERMS = {
    "BY-NC-ND": NON_COMMERCIAL,
    "BY-NC-SA": NON_COMMERCIAL,
    "BY-NC": NON_COMMERCIAL,
    "BY-ND": NO_DERIVATIVES,
    "BY-SA": COPYLEFT,
    "BY": PERMISSIVE,
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


def _version_pattern(version: str) -> str:
    return version.replace(".0", "(?:.0)?").replace(".", r"\.")


def _gnu_notices():
    for family, versions in _GNU_VERSIONS.items():
        base_pattern = rf"(?:{_GRANT_PREFIX}|modify (?:it|this \w+) under the terms of the) {family.lower()}"
        publisher = "(?: as published by the free software foundation)?"
        grant = (
            rf"{base_pattern}(?: {family.lower()})?(?: license)?{publisher}(?: either)?"
        )
        for version in versions:
            or_later = (
                r"(?:\+|(?: of the license)? or(?: at your option)?(?: any)? later)"
            )
            yield f"{family}-{version}-or-later", COPYLEFT, f"{grant} {_version_pattern(version)}{or_later}"
            title = rf"^{family.lower()} {_version_pattern(version)}(?: [0-9]+)? [a-z]+ [0-9]{{4}}$"
            yield f"{family}-{version}-only", COPYLEFT, f"{grant} {_version_pattern(version)}|{title}"
        yield family, COPYLEFT, base_pattern


def _creative_commons_notices():
    for terms, category in _CC_TERMS.items():
        base_pattern = (
            f"(?:{_GRANT_PREFIX} |^|https? )cc {terms.lower().replace('-', ' ')}"
        )
        for version in _CC_VERSIONS:
            yield f"CC-{terms}-{version}", category, f"{base_pattern}(?: license)? {_version_pattern(version)}"
        yield f"CC-{terms}", category, base_pattern


# Sentences that grant a licence by name. The licence name is also the sentence ID.
_NOTICES = (
    *_gnu_notices(),
    *_creative_commons_notices(),
    (
        "Apache-2.0",
        PERMISSIVE,
        rf"{_GRANT_PREFIX} apache(?: software)?(?: license)? 2(?:\.0)?|^apache license 2\.0 january",
    ),
    (
        "MIT",
        PERMISSIVE,
        rf"{_GRANT_PREFIX} (?:mit|expat)(?: style)?(?: license|$)|^(?:the )?mit license(?: mit)?$",
    ),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        rf"{_GRANT_PREFIX} (?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    (
        "BSD-2-Clause",
        PERMISSIVE,
        rf"{_GRANT_PREFIX} (?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    ),
    ("BSD", PERMISSIVE, rf"{_GRANT_PREFIX} bsd(?: style)? license"),
    ("ISC", PERMISSIVE, rf"{_GRANT_PREFIX} isc(?: license|$)"),
    ("Zlib", PERMISSIVE, rf"{_GRANT_PREFIX} zlib(?: license|$)"),
    ("BSL-1.0", PERMISSIVE, rf"{_GRANT_PREFIX} (?:boost software license|bsl) 1\.0"),
    ("MPL-2.0", COPYLEFT, rf"{_GRANT_PREFIX} mpl 2(?:\.0)?|^mpl 2\.0$"),
    ("MPL-1.1", COPYLEFT, rf"{_GRANT_PREFIX} mpl 1\.1|^mpl 1\.1$"),
    ("EPL-2.0", COPYLEFT, rf"{_GRANT_PREFIX} epl 2(?:\.0)?"),
    ("EPL-1.0", COPYLEFT, rf"{_GRANT_PREFIX} epl 1(?:\.0)?"),
    (
        "CC0-1.0",
        PUBLIC_DOMAIN,
        rf"{_GRANT_PREFIX} (?:creative commons )?(?:cc0|creative commons zero)|^cc0 1\.0",
    ),
    (
        "Unlicense",
        PUBLIC_DOMAIN,
        rf"{_GRANT_PREFIX} unlicense|free and unencumbered software released into the public domain",
    ),
    (
        "Public-Domain",
        PUBLIC_DOMAIN,
        "(?<!not )(?:dedicated to|released into|placed in|work is in) the public domain",
    ),
)

# Clauses of licences that are recognised by their wording, and boilerplate that can accompany any licence.
_CLAUSES = {
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT_CONDITION": "^the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "MIT_AS_IS": "^the software is provided as is without warranty of any kind",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "ISC_AS_IS": "^the software is provided as is and .{1,80} disclaims? all warranties",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "^redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "^redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "^all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software without specific prior",
    "BSD_AS_IS": "^this software is provided (?:by .{1,200} )?as is and any express(?:ed)? or implied warranties",
    "ZLIB_AS_IS": "^this software is provided as is without any express or implied warranty",
    "ZLIB_GRANT": "^permission is granted to anyone to use this software for any purpose including commercial",
    "NO_LIABILITY": "^in no event (?:shall|will) .{1,200} be (?:held )?liable",
    "NO_WARRANTY": "distributed in the hope that it will be useful but without any warranty|on an as is basis",
    "COMPLIANCE": "you may not use this file except in compliance with the license",
    "WHERE_TO_OBTAIN": "you (?:may obtain|should have received) a copy of the",
    "RIGHTS_RESERVED": "all rights reserved",
    "COPYRIGHT": "^(?:copyright|©) ?(?:c|©|[0-9]{4})",
}

SENTENCE_PATTERNS = {name: pattern for name, _, pattern in _NOTICES} | _CLAUSES

# Licence rules consume a preceding copyright notice, which reserves only the rights that the licence does not grant.
_COPYRIGHT_HEADER = "(COPYRIGHT|RIGHTS_RESERVED)? COPYRIGHT?"
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_COPYRIGHT_HEADER} BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_COPYRIGHT_HEADER} BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT BSD_AS_IS",
    ),
    LicenseRule(
        "BSD-2-Clause",
        PERMISSIVE,
        f"{_COPYRIGHT_HEADER} BSD_GRANT BSD_SOURCE BSD_BINARY BSD_AS_IS",
    ),
    LicenseRule(
        "MIT", PERMISSIVE, f"{_COPYRIGHT_HEADER} MIT_GRANT MIT_CONDITION MIT_AS_IS"
    ),
    LicenseRule("MIT-0", PERMISSIVE, f"{_COPYRIGHT_HEADER} MIT_GRANT MIT_AS_IS"),
    LicenseRule("ISC", PERMISSIVE, f"{_COPYRIGHT_HEADER} ISC_GRANT ISC_AS_IS"),
    LicenseRule(
        "Zlib", PERMISSIVE, f"{_COPYRIGHT_HEADER} ZLIB_AS_IS NO_LIABILITY ZLIB_GRANT"
    ),
    *(
        LicenseRule(name, category, f"{_COPYRIGHT_HEADER} {name}")
        for name, category, _ in _NOTICES
    ),
    LicenseRule("All-Rights-Reserved", RESERVED, "RIGHTS_RESERVED"),
)
