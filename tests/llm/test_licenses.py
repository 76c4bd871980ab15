import random
import re

import pytest

from factorloom.llm import license_rules, queries
from factorloom.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents, rows_of, stored

# The notices use the public wording of each license; the copyright holders are fictional.
BSD_LINES = [
    " * Copyright (c) 2020 Example Corp. All rights reserved.",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted"
    " provided that the following conditions are met:",
    " * 1. Redistributions of source code must retain the above copyright notice.",
    " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.",
    " * 3. Neither the name of Example Corp. nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
ADVERTISING_CLAUSE = (
    " * 3. All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement: This product includes software developed by Example."
)
RESTRICTION_CLAUSE = "This license does not permit commercial use or redistribution."
LICENSES_BY_NOTICE = {
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["GPL-3.0", "MIT"],
    "# SPDX-License-Identifier: (GPL-2.0-or-later OR LicenseRef-Own)\nimport this and that": [
        "GPL-2.0",
        "Unknown",
    ],
    "Licensed under the Apache License, Version 2.0 or the MIT license.": [
        "Apache-2.0",
        "MIT",
    ],
    "Licensed under CC BY-NC 4.0\nReleased under the MIT License": ["CC-BY-NC", "MIT"],
    " ".join([MIT[0], RESTRICTION_CLAUSE, *MIT[1:]]): ["Unknown"],
    " ".join([*MIT[:2], RESTRICTION_CLAUSE, MIT[2]]): ["MIT", "Unknown"],
    " ".join([*MIT, "Ask us for permission first."]): ["MIT", "Unknown"],
    " ".join(["All rights reserved.", *["Some prose follows."] * 500, *MIT]): [
        "All-Rights-Reserved",
        "MIT",
    ],
    "\n".join([*BSD_LINES[:4], ADVERTISING_CLAUSE, BSD_LINES[4]]): ["BSD-4-Clause"],
    "Name: example\nLicense: MIT\nVersion: 1": ["MIT"],
    "\n".join(BSD_LINES): ["BSD-3-Clause"],
    "\n".join(BSD_LINES[:4]): ["BSD-2-Clause"],
    "\n".join([BSD_LINES[1], BSD_LINES[3], BSD_LINES[2]]): ["Unknown"],
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software, to deal"
    " in it:\n#\n# The above copyright notice and this permission notice shall be included in all copies.": [
        "MIT"
    ],
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation; either version 2 of the License.": [
        "GPL-2.0"
    ],
    "It is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
    " Public License as published by the Free Software Foundation, either version 3.": [
        "LGPL-3.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: Apache-2.0\nint main();": ["Apache-2.0"],
    "RELEASED UNDER THE MIT LICENCE! Photos are licensed under CC BY-NC-SA 4.0.": [
        "CC-BY-NC-SA",
        "MIT",
    ],
    "© 2021 Someone. All rights reserved.": ["All-Rights-Reserved"],
    "Licensed under the Frobnitz Terms.": ["Unknown"],
    "This is not released under the MIT License.": [],
    "She studied at MIT and holds a driving license.": [],
    "": [],
    None: [],
}


def test_detects_licenses_from_sentence_sequences(spark):
    result = rows_of(scan_licenses(make_documents(spark, list(LICENSES_BY_NOTICE))))
    assert [row["licenses"] for row in result] == list(LICENSES_BY_NOTICE.values())
    bsd_2_clause_row = result[list(LICENSES_BY_NOTICE).index("\n".join(BSD_LINES[:4]))]
    assert bsd_2_clause_row["license_sentences"] == [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]


def plain_matcher(sentences):
    """Return the licenses in a list of sentences, using a reference implementation that makes one pass per rule."""
    labels = []
    for sentence in (
        " ".join(re.findall(r"\d+\.\d+|[a-z0-9]+", raw.lower())) for raw in sentences
    ):
        matches = [
            (re.search(pattern, sentence), label)
            for label, pattern in license_rules.SENTENCE_PATTERNS.items()
        ]
        last_match_end = 0
        for match, label in sorted(
            (pair for pair in matches if pair[0]), key=lambda pair: pair[0].start()
        ):
            if match.start() >= last_match_end:
                labels.append(label)
                last_match_end = match.end()
        if not last_match_end:
            labels.append(
                "unknown"
                if re.search(license_rules.LEGAL_TERMS_PATTERN, sentence)
                else "prose"
            )
    for license_id, rule in license_rules.RULES:
        for start in range(len(labels)):
            end = start
            for rule_token in rule.split():
                if labels[end : end + 1] == [rule_token.rstrip("?")]:
                    end += 1
                elif not rule_token.endswith("?"):
                    break
            else:
                labels[start:end] = [license_id]
    licenses = {label for label in labels if not label.islower()}
    has_adjacent_unknown = any(
        "unknown" in pair and licenses & set(pair) for pair in zip(labels, labels[1:])
    )
    return sorted(
        licenses | {"Unknown"}
        if has_adjacent_unknown or (licenses and "restriction" in labels)
        else licenses
    )


def test_shuffled_and_modified_notices_match_reference(spark):
    rng = random.Random(6)
    short_notices = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    noise_sentences = [
        *short_notices,
        RESTRICTION_CLAUSE,
        ADVERTISING_CLAUSE,
        "Nice weather today.",
        "Ask us for permission first.",
        *MIT,
    ]
    bsd_lines = [
        "All rights reserved.",
        *BSD_LINES[1:4],
        BSD_LINES[4].replace("Corp.", "Corp"),
    ]
    notices = [
        list(rng.choice([MIT, bsd_lines, short_notices, MIT + bsd_lines]))
        for _ in range(300)
    ]
    for notice in notices:
        for _ in range(rng.randrange(3)):
            sentence = (
                notice.pop(rng.randrange(len(notice)))
                if rng.random() < 0.4
                else rng.choice(noise_sentences)
            )
            notice.insert(rng.randrange(len(notice) + 1), sentence)
    result = rows_of(
        scan_licenses(
            make_documents(spark, ["\n\n".join(notice) for notice in notices])
        )
    )
    assert [row["licenses"] for row in result] == list(map(plain_matcher, notices))


def test_rejects_rule_with_unknown_sentence_label(spark):
    with pytest.raises(ValueError, match="no_such"):
        scan_licenses(make_documents(spark, []), rules=[("X", "mit_name no_such?")])


def test_query_detects_license_notices_in_sample_data(spark, data_dir):
    notice_by_license = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    expected = {
        doc["doc_id"]: ",".join(
            license_id
            for license_id, notice in notice_by_license.items()
            if notice in doc["text"]
        )
        for doc in stored(data_dir, "documents")
    }
    assert {
        row["doc_id"]: row["licenses"]
        for row in rows_of(queries.license_scan(spark, data_dir))
    } == expected
