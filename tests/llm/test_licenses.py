import random

import pytest

from starblend.llm import queries
from starblend.llm.licenses import LicenseModel
from tests.brute_force import assert_same_rows
from tests.llm.made_up_corpus import (
    documents,
    rows_with_id,
    edge_case_rows,
    random_prose,
)

# Synthetic notices and their expected license families. None matches a template verbatim.
NOTICES = {
    "Our widget is released under the mit license, see the footer.": ["MIT"],
    "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this "
    "program and associated\ndocumentation files, to use it.": ["MIT"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later\n": ["LGPL"],
    "This tool is distributed under the terms of the GNU Affero General Public License.": [
        "AGPL"
    ],
    "Photos are licensed under CC BY-SA 4.0 unless noted.": ["CC-BY-SA"],
    "Maps are licensed under CC BY 4.0 unless noted.": ["CC-BY"],
    "(c) 2031 Nobody Ltd. ALL RIGHTS RESERVED.\nCode: licensed under the New BSD License.": [
        "Proprietary",
        "BSD",
    ],
    "Licensed under the Walnut Sharing License, Version 7.": [],
    "The general store lost its license, and all tables were reserved.": [],
}


def test_classifies_paraphrased_notices_and_ignores_other_text(spark):
    rng = random.Random(10)
    rows = [
        (n, f"{random_prose(rng, 5)}\n{text}\n{random_prose(rng, 5)}")
        for n, text in enumerate(NOTICES)
    ]
    rows += [(20, f"{random_prose(rng, 2000)}\n{next(iter(NOTICES))}")]
    rows += [(n, random_prose(rng, 9)) for n in range(100, 400)] + edge_case_rows()
    df = documents(spark, rows)
    actual = LicenseModel.fit(df).scan(df).collect()
    families = {**dict(enumerate(NOTICES.values())), 20: ["MIT"]}
    expected = [(doc_id, families.get(doc_id, [])) for doc_id, _ in rows_with_id(rows)]
    assert_same_rows([(row.doc_id, row.families) for row in actual], expected)
    assert all(row.license == [*row.families, "unknown"][0] for row in actual)

    (finding,) = next(row.findings for row in actual if row.doc_id == 0)
    paragraph = rows[0][1].encode()[finding.start_byte : finding.end_byte]
    assert paragraph.decode() == f"{next(iter(NOTICES))}\n"


def test_prediction_without_template_match_is_unconfirmed(spark):
    notices = {"Tea": ["Brew freely and share every pot with your neighbours."]}
    rows = [
        (1, "Brew freely and share every pot, please."),
        (2, notices["Tea"][0].upper()),
    ]
    model = LicenseModel.fit(documents(spark, []), notices)
    partial_match, full_match = sorted(model.scan(documents(spark, rows)).collect())
    assert [
        (finding.family, finding.confirmed) for finding in partial_match.findings
    ] == [("Tea", False)]
    assert partial_match.findings[0].similarity == pytest.approx(5 / 8)
    assert (partial_match.license, full_match.license) == ("unknown", "Tea")


def test_detects_licenses_named_in_sample_documents(spark, data_dir, sql):
    license_names = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "Proprietary": "All rights reserved",
    }
    expected = [
        (doc_id, [family for family, name in license_names.items() if name in text])
        for doc_id, text in sql("SELECT doc_id, text FROM documents")
    ]
    actual = queries.license_scan(spark, data_dir).collect()
    assert_same_rows([(row.doc_id, sorted(row.families)) for row in actual], expected)


def test_empty_input_returns_no_rows(spark):
    df = documents(spark, [])
    assert LicenseModel.fit(df).scan(df).collect() == []
