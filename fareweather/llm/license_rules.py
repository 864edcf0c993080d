"""Sentence patterns from public licence notices, and the rules that map them to licences."""

from typing import NamedTuple

# Pre-filter: only sentences containing one of these stems are matched against the patterns.
# Every known sentence contains at least one.
LEGAL_STEMS = (
    "licen[cs]|copyright|©|rights|permission|warrant|redistribut|domain|endorse|advertis"
    r"|(?:released|distributed|published|available|modify\W+it)\W+under"
)

_GRANT_PATTERN = (
    r"(?<!not )(?:licensed|released|distributed|published|available|modify it) under "
    r"(?:the terms of )?(?:the |an? )?"
)
_CC_BY_PATTERN = _GRANT_PATTERN + "(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_GPL_PATTERN = _GRANT_PATTERN + "(?:gnu )?(?:general public license|gpl)"
_VERSION_PATTERN = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)

# Sentence id -> regex. Patterns match normalised text: lower case, words and numbers separated by
# single spaces, and "license" spelt with an s.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "all_rights": "all rights reserved",
    "mit_notice": _GRANT_PATTERN + "mit license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted provided that",
    "isc_as_is": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "bsd2_notice": _GRANT_PATTERN + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_notice": _GRANT_PATTERN + "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "apache2_notice": _GRANT_PATTERN + "apache (?:license )?(?:version |v ?)?2",
    "apache_copy": "you may obtain a copy of the license at",
    "mpl2_notice": f"(?:{_GRANT_PATTERN}|subject to the terms of the )mozilla public license{_VERSION_PATTERN}2",
    "gpl_notice": _GPL_PATTERN + r"(?!" + _VERSION_PATTERN + r"\d)",
    "gpl2_notice": _GPL_PATTERN + _VERSION_PATTERN + "2",
    "gpl3_notice": _GPL_PATTERN + _VERSION_PATTERN + "3",
    "lgpl21_notice": f"{_GRANT_PATTERN}(?:gnu )?(?:lesser general public license|lgpl){_VERSION_PATTERN}2 1",
    "lgpl3_notice": f"{_GRANT_PATTERN}(?:gnu )?(?:lesser general public license|lgpl){_VERSION_PATTERN}3",
    "agpl3_notice": f"{_GRANT_PATTERN}(?:gnu )?(?:affero general public license|agpl){_VERSION_PATTERN}3",
    "or_later": "or (?:(?:at your option )?any later version|later)",
    "gnu_no_warranty": "distributed in the hope that it will be useful but without any warranty",
    "cc_by": f"{_CC_BY_PATTERN}(?!(?:{_NC}|{_SA}|{_ND})\\b)",
    "cc_by_sa": _CC_BY_PATTERN + _SA,
    "cc_by_nd": _CC_BY_PATTERN + _ND,
    "cc_by_nc": f"{_CC_BY_PATTERN}{_NC}(?!(?:{_SA}|{_ND})\\b)",
    "cc_by_nc_sa": _CC_BY_PATTERN + _NC + _SA,
    "cc_by_nc_nd": _CC_BY_PATTERN + _NC + _ND,
    "cc0": _GRANT_PATTERN + "(?:cc0|creative commons zero)",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseRule(NamedTuple):
    """A licence and the consecutive sentence ids that identify it. ``?`` marks an optional id."""

    license: str
    category: str
    sentences: str


# The first matching rule consumes its sentences, so longer rules must precede those they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd3_notice"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd2_notice"),
    LicenseRule("MIT", "permissive", "mit_grant mit_condition mit_as_is?"),
    LicenseRule("MIT", "permissive", "mit_notice"),
    LicenseRule("ISC", "permissive", "isc_grant isc_as_is?"),
    LicenseRule("Apache-2.0", "permissive", "apache2_notice apache_copy?"),
    LicenseRule("MPL-2.0", "copyleft", "mpl2_notice"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "agpl3_notice or_later"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl3_notice"),
    LicenseRule("LGPL-3.0-or-later", "copyleft", "lgpl3_notice or_later"),
    LicenseRule("LGPL-3.0", "copyleft", "lgpl3_notice"),
    LicenseRule("LGPL-2.1-or-later", "copyleft", "lgpl21_notice or_later"),
    LicenseRule("LGPL-2.1", "copyleft", "lgpl21_notice"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "gpl3_notice or_later"),
    LicenseRule("GPL-3.0", "copyleft", "gpl3_notice"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "gpl2_notice or_later"),
    LicenseRule("GPL-2.0", "copyleft", "gpl2_notice"),
    LicenseRule("GPL-1.0-or-later", "copyleft", "gpl_notice gnu_no_warranty?"),
    LicenseRule("CC-BY-NC-ND", "restricted", "cc_by_nc_nd"),
    LicenseRule("CC-BY-NC-SA", "restricted", "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC", "restricted", "cc_by_nc"),
    LicenseRule("CC-BY-ND", "restricted", "cc_by_nd"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenseRule("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC0", "public_domain", "cc0"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all_rights"),
)

# Optional prefix for every rule. An "all rights reserved" copyright line directly before a licence
# grant is treated as part of that licence.
PREAMBLE = "copyright all_rights"
