"""Sentence patterns for common licence notices, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lower case, single spaces, "licence" spelled "license", and no
punctuation except the dots inside version numbers.
"""

_LICENSED_UNDER = r"(?:licensed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_LICENSE_NAME_PREFIX = rf"(?:{_LICENSED_UNDER}|spdx license identifier )"
_FREE_SOFTWARE_NOTICE = (
    r"is free software you can redistribute it and or modify it under the terms of the "
)
_GNU_PREFIX = rf"(?:{_LICENSE_NAME_PREFIX}|{_FREE_SOFTWARE_NOTICE})(?:gnu )?"
_VERSION_PREFIX = r"(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"
_CC_PREFIX = rf"{_LICENSE_NAME_PREFIX}(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv(?:ative)?s)"
_SA = r" (?:sa|share ?alike)"

# Prefilter: only sentences containing one of these keywords are matched against the patterns.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "endorse",
    "public",
    "under",
    "permit",
    "commercial",
    "advertising",
    "developed by",
    "the name",
)

# (trigger pattern, separator pattern, replacement): expands a list of licences so that each one matches separately.
LIST_EXPANSIONS = (
    (
        r"^spdx license identifier ",
        r" (?:and|or|with) (?!(?:any )?later)",
        " spdx license identifier ",
    ),
    (
        rf"(?<!not )(?<!never )(?<!longer ){_LICENSED_UNDER}",
        r" (?:and or|and|or) (?:under )?(?=(?:the |an? )?(?:mit|isc|bsd|apache|gnu|[al]?gpl|mozilla|mpl|cc0?)\b)",
        " licensed under ",
    ),
)

# Patterns by sentence identifier. If two match at the same position in a sentence, the first takes precedence.
SENTENCE_PATTERNS = {
    "denial": rf"\b(?:not|never|no longer) {_LICENSED_UNDER}",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "mit_as_is": r"the software is provided as is without warranty of any kind",
    "mit_liability": r"in no event shall the authors or copyright holders be liable for any claim",
    "mit_name": rf"{_LICENSE_NAME_PREFIX}mit\b",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc_as_is": r"the software is provided as is and the authors? disclaims? all warranties",
    "isc_name": rf"{_LICENSE_NAME_PREFIX}isc\b",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_credit": r"this product includes software developed by",
    "bsd_holder": r"\bneither the names? of\b",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "bsd_as_is": r"this software is provided by .{1,200} as is and any express or implied warranties",
    "bsd_2_name": rf"{_LICENSE_NAME_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd_3_name": rf"{_LICENSE_NAME_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "apache_name": rf"{_LICENSE_NAME_PREFIX}apache(?: license)?{_VERSION_PREFIX}2\b",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"distributed under the license is distributed on an as is basis",
    "agpl_3_name": rf"{_GNU_PREFIX}(?:affero general public license|agpl){_VERSION_PREFIX}3\b",
    "lgpl_2_name": rf"{_GNU_PREFIX}(?:lesser general public license|lgpl){_VERSION_PREFIX}2\.1\b",
    "lgpl_3_name": rf"{_GNU_PREFIX}(?:lesser general public license|lgpl){_VERSION_PREFIX}3\b",
    "gpl_2_name": rf"{_GNU_PREFIX}(?:general public license|gpl){_VERSION_PREFIX}2\b",
    "gpl_3_name": rf"{_GNU_PREFIX}(?:general public license|gpl){_VERSION_PREFIX}3\b",
    "gnu_no_warranty": r"is distributed in the hope that it will be useful but without any warranty",
    "gnu_copy": r"you should have received a copy of the gnu (?:lesser |affero )?general public license",
    "mpl_name": rf"(?:{_LICENSE_NAME_PREFIX}|subject to the terms of the )(?:mozilla public license|mpl){_VERSION_PREFIX}2\b",
    "cc_by_nc_nd_name": rf"{_CC_PREFIX}{_NC}{_ND}\b",
    "cc_by_nc_sa_name": rf"{_CC_PREFIX}{_NC}{_SA}\b",
    "cc_by_nc_name": rf"{_CC_PREFIX}{_NC}\b",
    "cc_by_nd_name": rf"{_CC_PREFIX}{_ND}\b",
    "cc_by_sa_name": rf"{_CC_PREFIX}{_SA}\b",
    "cc_by_name": rf"{_CC_PREFIX}\b",
    "cc_zero_name": rf"{_LICENSE_NAME_PREFIX}(?:cc0|creative commons zero)\b",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "rights_reserved": r"\ball rights reserved\b",
    "copyright": r"\bcopyright (?:c )?\d{4}\b",
    "other_grant": r"\blicensed under\b|\bspdx license identifier\b|\bpermission is hereby granted\b",
    "restriction": (
        r"\b(?:non ?commercial|commercial (?:use|purposes)|(?:use|redistribution) (?:is|are) (?:not|prohibited))\b"
        r"|\blicense does not (?:permit|allow)\b|\b(?:may|must|shall) not (?:be )?redistribut"
    ),
    "formality": (
        r"^(?:the )?(?:mit|isc|bsd [234] clause) license(?: mit)?\b|^see the (?:gnu .{0,30})?license\b"
        r"|^in no event shall\b|^if a copy of the mpl was not distributed|^if not see\b"
    ),
}

# A sentence matching none of SENTENCE_PATTERNS is ``unknown`` if it contains one of these terms, otherwise ``prose``.
LEGAL_TERMS_PATTERN = r"\b(?:licens|permission|permit|redistribut|warrant)"

_BSD_BASE_CLAUSES = "rights_reserved? bsd_grant bsd_source bsd_binary"

# (licence, consecutive sentence identifiers); "?" marks an optional sentence. Rules are applied in
# order, and each consumes the sentences it matches.
RULES = (
    (
        "BSD-4-Clause",
        f"{_BSD_BASE_CLAUSES} bsd_advertising bsd_credit? bsd_holder? bsd_endorsement bsd_as_is?",
    ),
    ("BSD-3-Clause", f"{_BSD_BASE_CLAUSES} bsd_holder? bsd_endorsement bsd_as_is?"),
    ("BSD-2-Clause", f"{_BSD_BASE_CLAUSES} bsd_as_is?"),
    ("MIT", "rights_reserved? mit_grant mit_notice mit_as_is? mit_liability?"),
    ("ISC", "rights_reserved? isc_grant isc_as_is?"),
    ("Apache-2.0", "rights_reserved? apache_name apache_copy? apache_as_is?"),
    ("AGPL-3.0", "rights_reserved? agpl_3_name gnu_no_warranty? gnu_copy?"),
    ("LGPL-2.1", "rights_reserved? lgpl_2_name gnu_no_warranty? gnu_copy?"),
    ("LGPL-3.0", "rights_reserved? lgpl_3_name gnu_no_warranty? gnu_copy?"),
    ("GPL-2.0", "rights_reserved? gpl_2_name gnu_no_warranty? gnu_copy?"),
    ("GPL-3.0", "rights_reserved? gpl_3_name gnu_no_warranty? gnu_copy?"),
    ("MPL-2.0", "rights_reserved? mpl_name"),
    ("BSD-3-Clause", "rights_reserved? bsd_3_name"),
    ("BSD-2-Clause", "rights_reserved? bsd_2_name"),
    ("MIT", "rights_reserved? mit_name"),
    ("ISC", "rights_reserved? isc_name"),
    ("CC-BY-NC-ND", "cc_by_nc_nd_name"),
    ("CC-BY-NC-SA", "cc_by_nc_sa_name"),
    ("CC-BY-NC", "cc_by_nc_name"),
    ("CC-BY-ND", "cc_by_nd_name"),
    ("CC-BY-SA", "cc_by_sa_name"),
    ("CC-BY", "cc_by_name"),
    ("CC0-1.0", "cc_zero_name"),
    ("Unlicense", "unlicense_grant"),
    ("All-Rights-Reserved", "rights_reserved"),
    ("Unknown", "mit_grant"),
    ("Unknown", "bsd_grant"),
    ("Unknown", "bsd_advertising"),
    ("Unknown", "bsd_endorsement"),
    ("Unknown", "other_grant"),
)
