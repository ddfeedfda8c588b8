"""License sentence patterns and the rules that map sentence sequences to licenses.

Sentence patterns apply to normalized text: lowercase, "license" in American spelling, single
spaces between words, and no punctuation except the dot inside a version number.
"""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "noncommercial",
    "reserved",
    "copyleft",
    "unknown",
    "permissive",
    "public_domain",
)


class LicenseRule(NamedTuple):
    """A sequence of sentence ids that identifies a license. Ids ending in ``?`` are optional."""

    license: str
    category: str
    sentences: str


_TAG = "spdx license identifier"
_FURTHER_TAG = rf"(?:or|and)(?<={_TAG} [a-z0-9. ]{{1,40}})"
_GRANT = (
    rf"(?:under|subject to|governed by|{_TAG}|{_FURTHER_TAG}|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_ANY_LICENSE = r"(?<=released |distributed |available )under [a-z0-9. ]{1,80} license"
_GNU = r"(?:gnu )?(?:{words}general public license|{letter}gpl)"
_CONDITIONS = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv[a-z]*"}
_AFTER_CONDITION = (
    "(?<=(?:by|nc|sa|nd|attribution|commercial|alike|derivs|derivatives) )"
)


def _ambiguous_name_pattern(name: str) -> str:
    """Build a pattern that matches an ambiguous name only in a licensing context."""
    return rf"{_GRANT} {name} license|(?:(?<=licensed |released )|(?!under)){_GRANT} {name}\b"


def _version_pattern(version: str) -> str:
    return rf"(?: version | ?v ?| ){version}(?:\.0)?(?![.\d])"


def _gnu_pattern(
    name_prefix: str = "", acronym_prefix: str = "", version: str = ""
) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    name = _GNU.format(words=name_prefix, letter=acronym_prefix)
    return f"{_GRANT} {name}{publisher}{_version_pattern(version) if version else ''}"


def _creative_commons_pattern(*condition_codes: str) -> str:
    conditions = "".join(f" (?:{code}|{_CONDITIONS[code]})" for code in condition_codes)
    return rf"{_GRANT} (?:cc|creative commons) (?:by|attribution){conditions}\b"


def _creative_commons_rules(
    name: str, category: str, grant_id: str
) -> list[LicenseRule]:
    versioned_rules = [
        LicenseRule(f"{name}-{n}.0", category, f"{grant_id} cc_version_{n}")
        for n in (4, 3)
    ]
    return [*versioned_rules, LicenseRule(name, category, grant_id)]


# If several patterns match at the same position, the first one listed takes precedence.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": r"all rights reserved",
    "apache_2_grant": rf"{_GRANT} apache(?: software)?(?: license)?{_version_pattern('2')}",
    "apache_grant": _ambiguous_name_pattern("apache(?: software)?"),
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "license_copy": r"you may obtain a copy of the license at",
    "mit_grant": _ambiguous_name_pattern("(?:mit|expat)(?: style)?"),
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": _ambiguous_name_pattern("isc"),
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_3_grant": rf"{_GRANT} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_2_grant": rf"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_grant": _ambiguous_name_pattern("bsd(?: style)?"),
    "bsd_permission": r"redistribution and use in source and binary forms with or without",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "agpl_3_grant": _gnu_pattern("affero ", "a", "3"),
    "agpl_grant": _gnu_pattern("affero ", "a"),
    "lgpl_3_grant": _gnu_pattern("lesser ", "l", "3"),
    "lgpl_2_grant": _gnu_pattern("lesser ", "l", r"2\.1"),
    "lgpl_grant": _gnu_pattern("(?:lesser|library) ", "l"),
    "gpl_3_grant": _gnu_pattern(version="3"),
    "gpl_2_grant": _gnu_pattern(version="2"),
    "gpl_grant": _gnu_pattern(),
    "later_version": r"or (?:at your option )?any later version|(?<=\d )or later",
    "mpl_2_grant": rf"{_GRANT} (?:mozilla public license|mpl){_version_pattern('2')}",
    "mpl_grant": rf"{_GRANT} (?:mozilla public license|mpl)\b",
    "epl_grant": rf"{_GRANT} (?:eclipse public license|epl \d)",
    "gfdl_grant": rf"{_GRANT} (?:gnu free documentation license|gfdl)",
    "cc_by_nc_sa_grant": _creative_commons_pattern("nc", "sa"),
    "cc_by_nc_nd_grant": _creative_commons_pattern("nc", "nd"),
    "cc_by_nc_grant": _creative_commons_pattern("nc"),
    "cc_by_sa_grant": _creative_commons_pattern("sa"),
    "cc_by_nd_grant": _creative_commons_pattern("nd"),
    "cc_by_grant": _creative_commons_pattern(),
    "cc_version_4": rf"{_AFTER_CONDITION}4\.0",
    "cc_version_3": rf"{_AFTER_CONDITION}3\.0",
    "cc0_grant": rf"{_GRANT} (?:cc0|creative commons (?:zero|cc0))",
    "unlicense_release": r"this is free and unencumbered software",
    "public_domain": r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "no_warranty": r"provided (?:[a-z ]{1,60} )?as is|without any warranty|on an as is basis",
    "other_grant": rf"(?<=licensed )under|{_ANY_LICENSE}|{_TAG}",
}

# Rules are applied in order, and each consumes the sentences that it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_grant"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_grant"),
    LicenseRule("BSD", "permissive", "bsd_grant"),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice no_warranty?"),
    LicenseRule("MIT-0", "permissive", "mit_permission no_warranty"),
    LicenseRule("MIT", "permissive", "mit_grant"),
    LicenseRule("ISC", "permissive", "isc_permission no_warranty"),
    LicenseRule("ISC", "permissive", "isc_grant"),
    LicenseRule(
        "Apache-2.0", "permissive", "apache_2_grant apache_compliance? license_copy?"
    ),
    LicenseRule("Apache", "permissive", "apache_grant"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "agpl_3_grant later_version"),
    LicenseRule("AGPL-3.0-only", "copyleft", "agpl_3_grant"),
    LicenseRule("AGPL", "copyleft", "agpl_grant"),
    LicenseRule("LGPL-3.0-or-later", "copyleft", "lgpl_3_grant later_version"),
    LicenseRule("LGPL-3.0-only", "copyleft", "lgpl_3_grant"),
    LicenseRule("LGPL-2.1-or-later", "copyleft", "lgpl_2_grant later_version"),
    LicenseRule("LGPL-2.1-only", "copyleft", "lgpl_2_grant"),
    LicenseRule("LGPL", "copyleft", "lgpl_grant"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "gpl_3_grant later_version"),
    LicenseRule("GPL-3.0-only", "copyleft", "gpl_3_grant"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "gpl_2_grant later_version"),
    LicenseRule("GPL-2.0-only", "copyleft", "gpl_2_grant"),
    LicenseRule("GPL", "copyleft", "gpl_grant"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_2_grant"),
    LicenseRule("MPL", "copyleft", "mpl_grant"),
    LicenseRule("EPL", "copyleft", "epl_grant"),
    LicenseRule("GFDL", "copyleft", "gfdl_grant"),
    *_creative_commons_rules("CC-BY-NC-SA", "noncommercial", "cc_by_nc_sa_grant"),
    *_creative_commons_rules("CC-BY-NC-ND", "noncommercial", "cc_by_nc_nd_grant"),
    *_creative_commons_rules("CC-BY-NC", "noncommercial", "cc_by_nc_grant"),
    *_creative_commons_rules("CC-BY-ND", "reserved", "cc_by_nd_grant"),
    *_creative_commons_rules("CC-BY-SA", "copyleft", "cc_by_sa_grant"),
    *_creative_commons_rules("CC-BY", "permissive", "cc_by_grant"),
    LicenseRule("CC0-1.0", "public_domain", "cc0_grant"),
    LicenseRule("Unlicense", "public_domain", "unlicense_release public_domain"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("Unknown", "unknown", "other_grant"),
    LicenseRule("Unknown", "unknown", "bsd_permission"),
    LicenseRule("Unknown", "unknown", "mit_permission"),
    LicenseRule("Unknown", "unknown", "isc_permission"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)

# Any license may start with a copyright notice. "All rights reserved" in that notice is
# boilerplate, not a second license.
NOTICE = "copyright rights_reserved?"
