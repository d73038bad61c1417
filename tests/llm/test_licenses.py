"""Test the license scanner on wording not seen in training. All notices are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from cardlake.llm.filters.licenses import LicenseScanner
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    with_conflicting_columns,
)
from tests.planning import get_physical_plan

LICENSE_NOTICES = {
    "Our little parser is offered under the MIT license, enjoy.": "mit",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and associated"
    ' documentation\n# files (the "Software"), to deal in the Software without restriction': "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    'LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (THE "LICENSE");': "apache",
    "Frobnicator is free software; you can redistribute it under the terms of the GNU General Public License.": "gpl",
    "This library may be used under the terms of the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The server code is under the GNU Affero General Public License.": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "The solver ships under a BSD-style license.": "bsd",
    "Photo by A. Nonymous, shared under CC BY 4.0.": "cc-by",
    "All articles appear under CC BY-SA 3.0 unless noted.": "cc-by-sa",
    "Our slides are under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "© 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "These tables are hereby dedicated to the public domain.": "public-domain",
}

NON_LICENSE_TEXTS = [
    "Er kam mit dem Zug und ging mit dem Hund.",
    "The MIT team renewed the license of its radio station.",
    "An Apache helicopter flew under the bridge.",
    "The general public has the right to reserved parking.",
    "The terms of the lease were published by the landlord.",
    "Licensed under the Frobnicator Shared Source Agreement.",
]


@pytest.fixture(scope="module")
def scanner(spark):
    prose = [
        "This is the end of a story, and it was told with care.",
        "Sie ist mit der Arbeit fertig.",
    ]
    return LicenseScanner.fit(
        create_documents_df(
            spark, [*prose, "Released under the MIT License.", *EDGE_CASE_TEXTS]
        )
    )


def test_classifies_unseen_notices_and_hard_negatives(spark, scanner):
    result_df = scanner.scan(
        create_documents_df(spark, [*LICENSE_NOTICES, *NON_LICENSE_TEXTS])
    ).select("text", "license")
    assert_rows(
        result_df,
        [*LICENSE_NOTICES.items(), *((text, "unknown") for text in NON_LICENSE_TEXTS)],
    )


def test_scans_every_paragraph_of_long_text(spark, scanner):
    filler = "Nothing of note is in the text.\r\n\r\n" * 20_000
    text = f"All rights reserved.\n{filler}Released under the MIT License."
    (row,) = scanner.scan(create_documents_df(spark, [text])).drop("text").collect()
    assert row.licenses == ["mit", "proprietary"]
    assert [
        (finding.paragraph, finding.family, finding.template_match)
        for finding in row.findings
    ] == [
        (0, "proprietary", 1),
        (20_001, "mit", 1),
    ]
    assert all(0.9 < finding.probability <= 1 for finding in row.findings)


def test_prediction_is_unconfirmed_without_template_match(spark, scanner):
    text = "Redistribution and use in source and binary forms, with or without modification, are forbidden."
    (row,) = scanner.scan(create_documents_df(spark, [text])).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("bsd", False)
    ]
    assert (row.license, row.licenses) == ("unknown", [])


def test_edge_case_rows(spark, scanner):
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(
            spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
        )
    )
    assert_rows(
        scanner.scan(docs_df).select("license", "findings", "key"),
        [("unknown", [], "mine")] * 2 * len(EDGE_CASE_TEXTS),
    )


def test_custom_templates_and_empty_table(spark):
    scanner = LicenseScanner.fit(
        create_documents_df(spark, []),
        {"beerware": ["you can buy me a beer in return"]},
    )
    docs_df = create_documents_df(
        spark, ["If we meet, you can buy me a beer in return.", "Buy a beer."]
    )
    assert_rows(
        scanner.scan(docs_df).select("doc_id", "license"),
        [(0, "beerware"), (1, "unknown")],
    )
    assert scanner.scan(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        LicenseScanner.fit(docs_df, {"terse": ["word"]})


def test_plan_is_a_projection_that_classifies_once(spark, scanner):
    plan = get_physical_plan(
        scanner.scan(spark.range(3).select(col("id").cast("string").alias("text")))
    )
    assert "Exchange" not in plan and "Python" not in plan and plan.count("crc32(") == 1
