"""Sentence patterns for the license scan, and the rules that map sequences of them to licenses."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A license and its ordered, space-separated sentence identifiers. A ``?`` suffix marks one as optional."""

    license: str
    category: str
    sentences: str


# Prefilter: every match of SENTENCE_PATTERNS contains one of these keywords, so other sentences can be skipped.
# Keywords are matched against lowercased text before normalization, so they must not span words.
CUE_KEYWORDS = (
    "licen",
    "right",
    "permi",
    "distribut",
    "public",
    "advertis",
    "under",
    "provided",
    "endorse",
)

_GRANT_VERB = "(?:licensed|released|distributed|published|available|provided)"
_GRANT = rf"(?<!not |never |longer |not be ){_GRANT_VERB} under (?:\w+ ){{0,12}}?"
_GNU_GRANT = rf"(?:{_GRANT}|modify it under the terms of the )"
_CC_GRANT = rf"{_GRANT}(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = "(?:sa|share ?alike)"
_GPL = "(?:gnu general public license|gpl)"


def _version(number: int) -> str:
    return rf"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?{number}"


# Regexes for the identifying phrase of each standard license sentence, matched against normalized text.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights-reserved": "all rights reserved",
    "apache-2": rf"{_GRANT}apache(?: software)?(?: license)?{_version(2)}|spdx license identifier apache 2",
    "mit": rf"{_GRANT}mit license|spdx license identifier mit",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-2": rf"(?:{_GRANT}|spdx license identifier )(?:bsd 2 clause|2 clause bsd)",
    "bsd-3": rf"(?:{_GRANT}|spdx license identifier )(?:bsd 3 clause|3 clause bsd)",
    "as-is": r"software is provided (?:\w+ ){0,12}?as is",
    "gpl-2": rf"{_GNU_GRANT}{_GPL}{_version(2)}|spdx license identifier gpl 2",
    "gpl-3": rf"{_GNU_GRANT}{_GPL}{_version(3)}|spdx license identifier gpl 3",
    "gpl": rf"{_GNU_GRANT}{_GPL}",
    "lgpl": rf"{_GNU_GRANT}(?:gnu (?:lesser|library) general public license|lgpl)|spdx license identifier lgpl",
    "agpl": rf"{_GNU_GRANT}(?:gnu affero general public license|agpl)|spdx license identifier agpl",
    "gnu-no-warranty": "distributed in the hope that it will be useful but without any warranty",
    "mpl-2": rf"(?:{_GRANT}|subject to the terms of the )mozilla public license{_version(2)}",
    "cc-by-nc-nd": f"{_CC_GRANT} {_NC} {_ND}",
    "cc-by-nc-sa": f"{_CC_GRANT} {_NC} {_SA}",
    "cc-by-nc": rf"{_CC_GRANT} {_NC}(?! (?:{_ND}|{_SA})\b)",
    "cc-by-nd": f"{_CC_GRANT} {_ND}",
    "cc-by-sa": f"{_CC_GRANT} {_SA}",
    "cc-by": rf"{_CC_GRANT}(?! (?:{_NC}|{_ND}|{_SA})\b)",
    "cc-version-3": rf"{_CC_GRANT}(?: [a-z]+){{0,4}} 3 0",
    "cc-version-4": rf"{_CC_GRANT}(?: [a-z]+){{0,4}} 4 0",
    "cc-zero": f"{_GRANT}(?:cc0|creative commons zero)",
    "unlicense": "free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:dedicated to|placed in|placed into) the public domain",
}

_CC_CATEGORIES = {
    "cc-by-nc-nd": "non-commercial",
    "cc-by-nc-sa": "non-commercial",
    "cc-by-nc": "non-commercial",
    "cc-by-nd": "no-derivatives",
    "cc-by-sa": "copyleft",
    "cc-by": "permissive",
}
_BSD_OPENING = "rights-reserved? bsd-grant bsd-source bsd-binary"

# Rules are evaluated in order. A match consumes its sentences, so a longer rule must precede any rule it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_OPENING} bsd-advertising bsd-endorsement as-is?",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_OPENING} bsd-endorsement as-is?"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_OPENING} as-is?"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd-3"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-2"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice as-is?"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc-grant as-is?"),
    LicenseRule("Apache-2.0", "permissive", "apache-2"),
    LicenseRule("AGPL", "copyleft", "agpl gnu-no-warranty?"),
    LicenseRule("LGPL", "copyleft", "lgpl gnu-no-warranty?"),
    LicenseRule("GPL-3.0", "copyleft", "gpl-3 gpl? gnu-no-warranty?"),
    LicenseRule("GPL-2.0", "copyleft", "gpl-2 gpl? gnu-no-warranty?"),
    LicenseRule("GPL", "copyleft", "gpl gnu-no-warranty?"),
    LicenseRule("MPL-2.0", "copyleft", "mpl-2"),
    *(
        LicenseRule(f"{variant.upper()}{version}", category, f"{variant}{sentence}")
        for variant, category in _CC_CATEGORIES.items()
        for version, sentence in (
            ("-4.0", " cc-version-4"),
            ("-3.0", " cc-version-3"),
            ("", ""),
        )
    ),
    LicenseRule("CC0-1.0", "public-domain", "cc-zero"),
    LicenseRule("Unlicense", "public-domain", "unlicense as-is?"),
    LicenseRule("Public-Domain", "public-domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)
