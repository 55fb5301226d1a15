"""Sentence patterns and matching rules for licence detection.

Patterns match normalised sentences: lowercased, padded with a space at both ends, with each run of
punctuation and whitespace collapsed to one space and "licence" spelled "license". A plus after a
version becomes "or later", and the label "License:" becomes "licensed under". Licences use SPDX
identifiers; a notice without a version maps to the licence family.
"""

from typing import NamedTuple

# Only sentences containing one of these keywords count as legal text. Every pattern below implies
# a keyword, except "or-later", which only qualifies a notice and is meaningless elsewhere.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "distribut",
    "warrant",
    "software",
    "public domain",
    "under",
    "subject to",
    "governed by",
    "covered by",
)

_VERSION = (
    r" (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)
_LICENSE_CONTEXT = (
    r"(?: license|(?= $| or | and | licensed )|(?<=identifier ...)(?! 0 ))"
)
_GNU = r"(?:gnu )?"
_CREATIVE_COMMONS = r"(?:cc by|creative commons (?:license )?(?:attribution|by))"
_CC_TERMS = {
    "NC": r"(?:nc|non ?commercial)",
    "SA": r"(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?derivatives|no ?derivs)",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_GNU_FAMILIES = {
    "AGPL": ("affero general public license", ["3.0"]),
    "LGPL": ("(?:lesser|library) general public license", ["2.0", "2.1", "3.0"]),
    "GPL": ("general public license", ["1.0", "2.0", "3.0"]),
    "GFDL": ("free documentation license", ["1.1", "1.2", "1.3"]),
}
_NO_VERSION = rf"(?!(?: license)?{_VERSION}\d | instead )"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{major} {minor}" if minor != "0" else f"{major}(?: 0)?(?! 1 )"


def _gnu_name_pattern(family: str) -> str:
    full_name, _ = _GNU_FAMILIES[family]
    return f"{_GNU}(?:{full_name}(?: {family.lower()})?+|{family.lower()})"


def _gnu_license_patterns() -> dict[str, str]:
    return {
        f"{family}-{version}": (
            f"(?:(?:{_gnu_name_pattern(family)}(?: license)?{_VERSION}|{_GNU}{family.lower()}v?)"
            f"{_version_pattern(version)}"
            f"|version {_version_pattern(version)}(?: or later)? of the {_gnu_name_pattern(family)})"
        )
        for family, (_, versions) in _GNU_FAMILIES.items()
        for version in versions
    }


def _creative_commons_patterns() -> dict[str, str]:
    patterns = {}
    no_more_terms = f"(?! (?:{'|'.join(_CC_TERMS.values())}) )"
    for terms in ([], ["SA"], ["ND"], ["NC"], ["NC", "SA"], ["NC", "ND"]):
        family = "-".join(["CC-BY", *terms])
        family_pattern = " ".join([_CREATIVE_COMMONS, *map(_CC_TERMS.get, terms)])
        for version in _CC_VERSIONS:
            version_pattern = version.replace(".", " ")
            patterns[f"{family}-{version}"] = (
                f"{family_pattern}(?: license)?{_VERSION}{version_pattern}"
            )
        patterns[family] = f"{family_pattern}{no_more_terms}{_NO_VERSION}"
    return patterns


# Patterns for each licence's name as it appears in a notice.
LICENSE_NAME_PATTERNS = {
    "Apache-2.0": rf"apache(?: software)?(?: license)?{_VERSION}2(?: 0)?",
    "MIT": rf"(?:mit|expat){_LICENSE_CONTEXT}",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "ISC": rf"isc{_LICENSE_CONTEXT}",
    "BSL-1.0": rf"(?:boost software license|bsl){_VERSION}1 0",
    "MPL-1.1": rf"(?:mozilla public license|mpl){_VERSION}1 1",
    "MPL-2.0": rf"(?:mozilla public license|mpl){_VERSION}2(?: 0)?",
    "Artistic-2.0": rf"artistic(?: license)?{_VERSION}2(?: 0)?",
    "EPL-2.0": rf"(?:eclipse public license|epl){_VERSION}2",
    "CC0-1.0": r"(?:creative commons )?(?:cc0|cc zero|zero v1)",
    "Unlicense": r"unlicense",
    **_gnu_license_patterns(),
    **{family: _gnu_name_pattern(family) + _NO_VERSION for family in _GNU_FAMILIES},
    **_creative_commons_patterns(),
}

# Ignore notices that are negated or refer to another work.
_NOT_NEGATED = (
    r"(?<!(?: not| never| longer| cannot| nor|n t|with a work) (?:be |been |yet )?)"
)
_GRANT = (
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it"
    r"|modify this document) under|subject to|(?:governed|covered) by|spdx license identifier)"
    r"(?: .{1,80}? (?:or|and))?(?: either)?(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)

# Titles at the start of the full licence texts.
_TITLE_PATTERNS = {
    "GPL-1.0-only": r"gnu general public license version 1 february 1989",
    "GPL-2.0-only": r"gnu general public license version 2 june 1991",
    "GPL-3.0-only": r"gnu general public license version 3 29 june 2007",
    "LGPL-2.0-only": r"gnu library general public license version 2 june 1991",
    "LGPL-2.1-only": r"gnu lesser general public license version 2 1 february 1999",
    "LGPL-3.0-only": r"gnu lesser general public license version 3 29 june 2007",
    "AGPL-3.0-only": r"gnu affero general public license version 3 19 november 2007",
    "Apache-2.0": r"apache license version 2 0 january 2004",
    "MPL-1.1": r"(?<=^ )mozilla public license version 1 1(?= $)",
}


def notice_id(license_name: str) -> str:
    """Return the sentence ID for a notice that places a work under the given licence."""
    return f"under:{license_name}"


# Maps each sentence ID to a pattern for its distinctive wording in the public licence texts.
SENTENCE_PATTERNS = {
    "all-rights-reserved": r"all rights reserved",
    "public-domain": r"(?:released into|dedicated to|placed in(?:to)?) the public domain",
    "unencumbered": r"this is free and unencumbered software",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "good-not-evil": r"the software shall be used for good not evil",
    "as-is": r"the software is provided as is without warranty of any kind",
    "isc-permission": (
        r"permission to use copy modify and(?: or)? distribute this software for any purpose"
        r" with or without fee is hereby granted provided that"
    ),
    "isc-as-is": r"the software is provided as is and .{1,60} disclaims? all warranties",
    "bsd-permission": r"redistribution and use in source and binary forms .{0,40}are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"to endorse or promote products derived from this software without",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "artistic-intent": r"state the conditions under which a package may be copied",
    "cc0-purpose": r"the laws of most jurisdictions .{1,60} exclusive copyright and related rights",
    **{f"title:{name}": title for name, title in _TITLE_PATTERNS.items()},
    "or-later": r"\d (?:of the license )?or (?:at your option )?(?:any later version|later)",
    **{
        notice_id(
            name
        ): f"{_NOT_NEGATED}(?:{_GRANT} {pattern}|{pattern} licensed(?! under ))"
        for name, pattern in LICENSE_NAME_PATTERNS.items()
    },
}


class Rule(NamedTuple):
    """A licence and the sentence IDs that must appear consecutively to match it."""

    license: str
    sentences: tuple[str, ...]


_BSD = ("bsd-permission", "bsd-source", "bsd-binary")

# Rules are applied in order. A match consumes its sentences, so later rules cannot reuse them.
RULES = (
    Rule("BSD-4-Clause", (*_BSD, "bsd-advertising", "bsd-endorsement")),
    Rule("BSD-3-Clause", (*_BSD, "bsd-endorsement")),
    Rule("BSD-2-Clause", _BSD),
    Rule("JSON", ("mit-permission", "mit-notice", "good-not-evil", "as-is")),
    Rule("MIT", ("mit-permission", "mit-notice", "as-is")),
    Rule("MIT-0", ("mit-permission", "as-is")),
    Rule("ISC", ("isc-permission", "isc-as-is")),
    Rule("Zlib", ("zlib-permission", "zlib-origin")),
    Rule("Unlicense", ("unencumbered", "public-domain")),
    Rule("Artistic-1.0", ("artistic-intent",)),
    Rule("CC0-1.0", ("cc0-purpose",)),
    *(Rule(name, (f"title:{name}",)) for name in _TITLE_PATTERNS),
    *(
        Rule(f"{name}-or-later", (notice_id(name), "or-later"))
        for name in _gnu_license_patterns()
    ),
    *(Rule(f"{name}-only", (notice_id(name),)) for name in _gnu_license_patterns()),
    *(
        Rule(name, (notice_id(name),))
        for name in LICENSE_NAME_PATTERNS
        if name not in _gnu_license_patterns()
    ),
    Rule("LicenseRef-public-domain", ("public-domain",)),
    Rule("LicenseRef-all-rights-reserved", ("all-rights-reserved",)),
)
