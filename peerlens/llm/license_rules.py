"""Sentence patterns and matching rules that the licence scanner uses to detect common notices.

Each pattern is a regular expression matching a whole normalised sentence: lower case, American
spelling, and only letters, digits and single spaces, so "Version 2.0" becomes "version 2 0".
Normalisation also replaces each licence name variant with its identifier in angle brackets.
"""

from typing import NamedTuple

# Categories from the least to the most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)

# Prefilter: every known sentence contains one of these keywords, so other sentences are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "permi",
    "redistribut",
    "warrant",
    "software",
    "endorse",
    "advertising",
    "domain",
    "under",
    "copyright",
    "commercial",
    "definitions",
    "reproduction",
    "subject",
    "governed",
)


class LicenseRule(NamedTuple):
    """A licence, its category and the sequence of consecutive sentence ids that identifies it."""

    license: str
    category: str
    sentences: tuple[str, ...]


_BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
_GPL = f"(?:gnu )?(?:general public license(?: gpl)?|gpl){_BY_FSF}"
_LGPL = (
    f"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl){_BY_FSF}"
)
_AGPL = f"(?:gnu )?(?:affero general public license(?: agpl)?|agpl){_BY_FSF}"
_MPL = "(?:mozilla public license|mpl)"
_VERSION = " ?(?:version |v ?)?"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_CC_VERSION = "(?: [1-4] [05])?(?: international| unported| universal)?"

# Licences matched by name, as (identifier, category, name pattern). Replacements are applied in
# this order, so a name must come before any shorter name that it contains.
NAMED_LICENSES = (
    (
        "Apache-2.0",
        "permissive",
        f"apache(?: software)?(?: license)?{_VERSION}2(?: 0)?",
    ),
    ("MIT", "permissive", "(?:mit|expat)"),
    ("ISC", "permissive", "isc"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    ("BSL-1.0", "permissive", f"(?:boost software license(?:{_VERSION}1 0)?|bsl 1 0)"),
    ("Zlib", "permissive", "zlib"),
    ("MPL-1.1", "weak_copyleft", f"{_MPL}{_VERSION}1 1"),
    ("MPL-2.0", "weak_copyleft", f"{_MPL}{_VERSION}2(?: 0)?"),
    ("EPL-2.0", "weak_copyleft", f"(?:eclipse public license|epl){_VERSION}2(?: 0)?"),
    ("LGPL-2.1", "weak_copyleft", f"{_LGPL}{_VERSION}2 1"),
    ("LGPL-2.0", "weak_copyleft", f"{_LGPL}{_VERSION}2(?: 0)?"),
    ("LGPL-3.0", "weak_copyleft", f"{_LGPL}{_VERSION}3(?: 0)?"),
    ("AGPL-3.0", "copyleft", f"{_AGPL}(?:{_VERSION}3(?: 0)?)?"),
    ("GPL-1.0", "copyleft", f"{_GPL}{_VERSION}1(?: 0)?"),
    ("GPL-2.0", "copyleft", f"{_GPL}{_VERSION}2(?: 0)?"),
    ("GPL-3.0", "copyleft", f"{_GPL}{_VERSION}3(?: 0)?"),
    ("GFDL", "copyleft", f"(?:gnu free documentation license|gfdl){_VERSION}1 [1-3]"),
    ("CC0-1.0", "public_domain", f"(?:creative commons (?:zero|cc0)|cc0){_CC_VERSION}"),
    ("Unlicense", "public_domain", "unlicense"),
    ("CC-BY-NC-SA", "noncommercial", f"{_CC_BY} {_NC} {_SA}{_CC_VERSION}"),
    ("CC-BY-NC-ND", "noncommercial", f"{_CC_BY} {_NC} {_ND}{_CC_VERSION}"),
    ("CC-BY-NC", "noncommercial", f"{_CC_BY} {_NC}{_CC_VERSION}"),
    ("CC-BY-SA", "copyleft", f"{_CC_BY} {_SA}{_CC_VERSION}"),
    ("CC-BY-ND", "no_derivatives", f"{_CC_BY} {_ND}{_CC_VERSION}"),
    ("CC-BY", "permissive", f"{_CC_BY}{_CC_VERSION}"),
)

# Regex fragments for sentences that grant licences by name.
_WORK = (
    "(?:the contents of )?(?:this|the|these|all) (?:source code(?: form)?|code|files?|works?"
    "|program|software|library|project|package|module|document|documentation|content|text|data)"
)
_SUBJECT = f"(?:(?:{_WORK}|it) (?:is|are) )?"
_FREE_SOFTWARE = "free software you can redistribute it and or modify it under"
GRANT_PATTERN = (
    "(?:(?:dual )?(?:licensed|released|distributed|published|(?:made )?available|provided) under"
    f"|{_FREE_SOFTWARE}|spdx license identifier)"
)
_LICENSE_NAME = (
    "(?:(?:either|both) )?(?:the |an? )?<[^>]+>(?: licenses?)?(?: of the license)?"
    "(?: only| or later| or (?:at your option )?any later version)?"
    "(?: with [a-z0-9]+ exception(?: [0-9])*)?"
)
_TERMS = "(?: the terms(?: and conditions)? of)?"
_OPTIONAL_CLAUSES = (
    "(?: at your option)?"
    "(?: the license(?: you may not use this file except in compliance with the license)?)?"
    "(?: see (?:it|the license file|license|copying)(?: txt| md)?(?: for details)?)?"
)
_COPYRIGHT_HOLDER = "[^ ]+(?: [^ ]+){0,9}"

# Patterns for sentences that name licences. Each name produces an id such as ``grants_MIT``.
NAMING_SENTENCES = {
    "grants": (
        f"{_SUBJECT}(?:{GRANT_PATTERN}|subject to|governed by|license){_TERMS}"
        f" {_LICENSE_NAME}(?:(?: and| or| and or)? {_LICENSE_NAME}){{0,9}}{_OPTIONAL_CLAUSES}"
    ),
    "title": "<[^>]+>(?: [0-9]+)?(?: [a-z]+ [0-9]{4})?(?: https? www apache org licenses)?",
}

# Maps each sentence id to a pattern for its wording in the published licence text.
SENTENCES = {
    "rights_reserved": f"(?:(?:copyright|c|[0-9]{{4}}) {_COPYRIGHT_HOLDER} )?all rights reserved",
    "mit_grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this"
        " software and associated documentation files the software to deal in the software"
        " without restriction including without limitation the rights to use copy modify merge"
        " publish distribute sublicense and or sell copies of the software and to permit persons"
        " to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit_notice": (
        "the above copyright notice and this permission notice(?: including the next paragraph)?"
        " shall be included in all copies or substantial portions of the software"
    ),
    "mit_as_is": (
        "the software is provided as is without warranty of any kind express or implied including"
        " but not limited to the warranties of merchantability fitness for a particular purpose"
        " and non ?infringement"
    ),
    "bsd_grant": (
        "redistribution and use in source and binary forms with or without modification are"
        " permitted provided that the following conditions are met"
    ),
    "bsd_source": (
        "redistributions of source code must retain the above copyright notice this list of"
        " conditions and the following disclaimer"
    ),
    "bsd_binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of"
        " conditions and the following disclaimer in the documentation and or other materials"
        " provided with the distribution"
    ),
    "bsd_advertising": (
        "all advertising materials mentioning features or use of this software must display the"
        f" following acknowledge?ment this product includes software developed by {_COPYRIGHT_HOLDER}"
    ),
    "bsd_endorse": (
        f"(?:neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may"
        f"|the name of {_COPYRIGHT_HOLDER} may not) be used to endorse or promote products derived from"
        " this software without specific prior written permission"
    ),
    "bsd_as_is": (
        f"this software is provided by {_COPYRIGHT_HOLDER} as is and any express(?:ed)? or implied"
        " warranties including but not limited to the implied warranties of merchantability and"
        " fitness for a particular purpose are disclaimed"
    ),
    "isc_grant": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose with"
        " or without fee is hereby granted provided that the above copyright notice and this"
        " permission notice appear in all copies"
    ),
    "isc_as_is": (
        f"the software is provided as is and {_COPYRIGHT_HOLDER} disclaims? all warranties with regard to"
        " this software including all implied warranties of merchantability and fitness"
    ),
    "zlib_as_is": "this software is provided as is without any express or implied warranty",
    "zlib_liability": (
        f"in no event will {_COPYRIGHT_HOLDER} be held liable for any damages arising from the use of this"
        " software"
    ),
    "zlib_grant": (
        "permission is granted to anyone to use this software for any purpose including"
        " commercial applications and to alter it and redistribute it freely subject to the"
        " following restrictions"
    ),
    "gnu_verbatim": (
        "everyone is permitted to copy and distribute verbatim copies of this license document"
        " but changing it is not allowed"
    ),
    "terms_heading": "definitions|terms and conditions for use reproduction and distribution",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "dedicated": f"(?:{_WORK} is in|{_SUBJECT}(?:placed in|dedicated to)) the public domain",
    "copyright": "(?:portions .{0,80})?copyright (?:c|[0-9]{4})(?: [^ ]+){0,16}",
}

_BSD_OPENING = ("bsd_grant", "bsd_source", "bsd_binary")
_BSD_CLOSING = ("bsd_endorse", "bsd_as_is")
# Sentence sequences that follow the title in a full licence text.
_AFTER_TITLE = (("copyright", "gnu_verbatim"), ("terms_heading",))

# Rules are evaluated in order. A match consumes its sentences, so longer rules come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", (*_BSD_OPENING, "bsd_advertising", *_BSD_CLOSING)
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_OPENING, *_BSD_CLOSING)),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_OPENING, "bsd_as_is")),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice", "mit_as_is")),
    LicenseRule("Zlib", "permissive", ("zlib_as_is", "zlib_liability", "zlib_grant")),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_as_is")),
    LicenseRule("Unlicense", "public_domain", ("unencumbered",)),
    *(
        LicenseRule(name, category, sentences)
        for name, category, _ in NAMED_LICENSES
        for sentences in (
            *((f"title_{name}", *rest) for rest in _AFTER_TITLE),
            (f"grants_{name}",),
        )
    ),
    LicenseRule("Public-Domain", "public_domain", ("dedicated",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)
