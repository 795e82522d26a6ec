"""Test license detection on typical notices and clauses. The copyright holders are fictional."""

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tunemesh.llm import jobs
from tunemesh.llm.license_rules import RULES, SENTENCE_PATTERNS, LicenseRule
from tunemesh.llm.licenses import scan_licenses

COPYRIGHT_HEADER = "Copyright (c) 2021 Example Makers\nAll rights reserved.\n\n"
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without\n"
    "modification, are permitted provided that the following conditions are met:\n"
)
SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright\n   notice and this list of conditions.\n"
BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above copyright notice in the documentation.\n"
ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display our name.\n"
ENDORSEMENT_CLAUSE = (
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote\n"
    "   products derived from this software without specific prior written permission.\n"
)
WARRANTY_DISCLAIMER = '\nTHIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def comment_out(text: str, marker: str) -> str:
    return "\r\n".join(f"{marker} {line}" for line in text.splitlines())


CASES = [
    (
        COPYRIGHT_HEADER
        + BSD_GRANT
        + SOURCE_CLAUSE
        + BINARY_CLAUSE
        + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        comment_out(
            COPYRIGHT_HEADER
            + BSD_GRANT
            + SOURCE_CLAUSE
            + BINARY_CLAUSE
            + ENDORSEMENT_CLAUSE
            + WARRANTY_DISCLAIMER,
            " *",
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT
        + SOURCE_CLAUSE
        + BINARY_CLAUSE
        + ADVERTISING_CLAUSE
        + ENDORSEMENT_CLAUSE
        + WARRANTY_DISCLAIMER,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BINARY_CLAUSE + SOURCE_CLAUSE + WARRANTY_DISCLAIMER, [], "unknown"),
    (
        BSD_GRANT
        + SOURCE_CLAUSE
        + BINARY_CLAUSE
        + "3. Redistribution for profit is forbidden.\n"
        + WARRANTY_DISCLAIMER,
        [],
        "unknown",
    ),
    (comment_out(COPYRIGHT_HEADER + MIT, "//"), ["MIT"], "permissive"),
    (comment_out(GPL, "#"), ["GPL-3.0-or-later"], "copyleft"),
    (
        GPL.replace("GNU", "GNU Lesser").replace("version 3", "version 2.1"),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("Released under GPLv2.", ["GPL-2.0-only"], "copyleft"),
    ("Distributed under the GNU Affero General Public Licence.", ["AGPL"], "copyleft"),
    ("// SPDX-License-Identifier: GPL-2.0+\nint x;", ["GPL-2.0-or-later"], "copyleft"),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    (
        "This Form is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        'Licensed under the Apache\nLicense, Version 2.0 (the "License"); see it.',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "See https://creativecommons.org/licenses/by-nc-nd/3.0/ for terms.",
        ["CC-BY-NC-ND-3.0"],
        "non_commercial",
    ),
    (
        "Released under the MIT License. Photos: licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "# SPDX-License-Identifier: Apache-2.0 AND GPL-3.0-only",
        ["Apache-2.0", "GPL-3.0-only"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: (GPL-2.0-or-later OR ISC) AND MIT",
        ["GPL-2.0-or-later", "ISC", "MIT"],
        "copyleft",
    ),
    ("Dual licensed under the MIT and GPL licenses.", ["GPL", "MIT"], "copyleft"),
    (
        "Licensed under either of Apache License, Version 2.0 or MIT license.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Released under GPLv3\nArt is licensed under CC BY-NC 4.0",
        ["CC-BY-NC-4.0", "GPL-3.0-only"],
        "non_commercial",
    ),
    (
        "Released under the MIT License, which differs from BSD and GPL.",
        ["MIT"],
        "permissive",
    ),
    ("Released under the MIT License and GPL-compatible.", ["MIT"], "permissive"),
    (
        "Released under the MIT License and not licensed under the GPL.",
        ["MIT"],
        "permissive",
    ),
    ("This text is not licensed under the MIT License or the GPL.", [], "unknown"),
    ("released under the mit license " * 3000 + "1 " * 100_000, ["MIT"], "permissive"),
    (
        "This work is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("© 2020 Example Press. ALL RIGHTS\nRESERVED", ["All-Rights-Reserved"], "reserved"),
    ("This text is not licensed under the MIT License.", [], "unknown"),
    (
        "They compared the MIT License with the GPL. Bring your fishing licence.",
        [],
        "unknown",
    ),
    (
        generate_text(1, 300_000) + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        "Released under the MIT License. " * 3000 + "-" * 100_000 + "\n" * 100_000,
        ["MIT"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_detects_licenses_from_sentence_sequence(spark, capsys):
    result_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, [text for text, *_ in CASES])
        ).repartition(4)
    )
    expected = [
        (doc_id, licenses, category, "extra")
        for doc_id, (_, licenses, category) in enumerate(CASES)
    ]
    assert_same_rows(
        result_df.select("doc_id", "licenses", "category", "score"), expected
    )
    plan = get_query_plan(result_df, capsys)
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_sentence_ids_preserve_order_and_include_unknown(spark):
    row = scan_licenses(
        documents(spark, [COPYRIGHT_HEADER + "Some prose. Ask for a licence. " + MIT])
    ).first()
    assert row.sentence_ids == [
        "COPYRIGHT",
        "RIGHTS_RESERVED",
        "UNKNOWN",
        "MIT_GRANT",
        "MIT_CONDITION",
        "MIT_AS_IS",
    ]


def test_supports_custom_sentence_patterns_and_rules(spark):
    patterns = {"STAFF_ONLY": "licensed to staff only"} | SENTENCE_PATTERNS
    rules = [LicenseRule("In-House", "reserved", "COPYRIGHT STAFF_ONLY"), *RULES]
    docs = documents(
        spark,
        ["Copyright 2020 Example\nLicenced to STAFF only!", "Licensed to staff only."],
    )
    assert [row.licenses for row in scan_licenses(docs, patterns, rules).collect()] == [
        ["In-House"],
        [],
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_findings_match_substring_search_on_sample_data(spark, sample):
    notices = {
        "All-Rights-Reserved": "all rights reserved.",
        "Apache-2.0": "licensed under the apache license, version 2.0.",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0.",
        "GPL-3.0-only": "licensed under the gnu general public license, version 3.",
        "MIT": "released under the mit license.",
    }
    expected = [
        (
            doc["doc_id"],
            [name for name, notice in notices.items() if notice in doc["text"].lower()],
        )
        for doc in read_sample_rows(sample, "documents")
    ]
    assert_same_rows(
        jobs.license_findings(spark, sample).select("doc_id", "licenses"), expected
    )
