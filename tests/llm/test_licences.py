"""Licence detection tests using synthetic notices with wording held out from training."""

import pytest

from shopmill.llm import queries
from shopmill.llm.corpus import read_corpus
from shopmill.llm.licence_model import fit_licence_model
from shopmill.llm.licences import find_licences
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows

HOLDOUT_NOTICES = [
    ("MIT", "Our toolkit is published under the MIT licence."),
    ("MIT", "# SPDX-License-Identifier: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person\n"
        "obtaining a copy of this software and associated documentation",
    ),
    (
        "Apache",
        "// Copyright 2020 Nobody. Licensed under the Apache License,\n"
        "// Version 2.0 (the License)",
    ),
    ("BSD", "The library comes under the 3-clause BSD license."),
    (
        "GPL",
        "You may share this program under the GNU General Public License as published,"
        " either version 3 or later.",
    ),
    ("GPL", "LICENSED UNDER GPLV3"),
    (
        "LGPL",
        "This module is provided under the GNU Lesser General Public License, version 2.1.",
    ),
    (
        "AGPL",
        "The server is offered under the GNU Affero General Public License, version 3.",
    ),
    ("MPL", "These files are covered by the Mozilla Public License."),
    ("CC-BY", "Photo by Nobody, licensed under CC BY 4.0."),
    ("CC-BY-SA", "All articles are shared under CC BY-SA 4.0."),
    (
        "CC-BY-NC",
        "The dataset is available under Creative Commons Attribution-NonCommercial terms.",
    ),
    ("CC-BY-ND", "Republished under CC BY-ND 4.0."),
    ("proprietary", "© 2021 Nobody Ltd. All Rights Reserved."),
    ("public-domain", "The icons are released under CC0."),
    ("unknown", "Licensed under the Frobnitz Community License, Version 2.0."),
    ("unknown", "This work is licensed under the Example Public License."),
    ("unknown", "Released under the Beerware license."),
    ("unknown", "SPDX-License-Identifier: NCSA"),
    (None, "My brother has a fishing license."),
    (None, "The MIT campus lies on the river."),
    (None, "Er kommt mit einem Freund."),
    (None, "An Apache helicopter flew over the public square."),
    (None, "The table was reserved for all the guests."),
]
SAMPLE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_licence_model(read_corpus(spark, sample_dir))


def find_notices_by_id(docs, model):
    return {
        row["doc_id"]: row["notices"]
        for row in collect_rows(find_licences(docs, model))
    }


def test_classifies_holdout_notices(spark, model):
    notices_by_id = find_notices_by_id(
        documents(spark, list(enumerate(text for _, text in HOLDOUT_NOTICES))), model
    )
    families = [
        notices_by_id[n][0]["family"] if notices_by_id[n] else None
        for n in range(len(HOLDOUT_NOTICES))
    ]
    results = [(family, *case) for family, case in zip(families, HOLDOUT_NOTICES)]
    misclassified = [result for result in results if result[0] != result[1]]
    assert len(misclassified) <= 2, misclassified
    assert all(
        family in (None, "unknown") for family, *_ in misclassified
    ), misclassified


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = documents(spark, [(1, "Licensed under the Apache terms.")])
    (notice,) = find_notices_by_id(docs, model)[1]
    assert (
        notice["predicted"] == "Apache" and notice["confidence"] >= model.min_confidence
    )
    assert notice["family"] == "unknown" and notice["similarity"] < 0.8


def test_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    report = queries.licence_report(spark, sample_dir)
    assert not uses_python_udf(report)
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    {
                        family
                        for notice, family in SAMPLE_NOTICES.items()
                        if notice in text
                    }
                )
            ),
        )
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows(report.select("doc_id", "families"), expected)


def test_handles_edge_case_rows_and_notices_in_long_text(spark, model):
    paragraph_with_notice = f"{generate_text(1, 30_000)} Released under the MIT License. {generate_text(2, 9)}."
    long_text = f"{paragraph_with_notice}\nOk.\nAll rights reserved."
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (99, long_text)])
    )
    notices_df = find_licences(docs, model).select(
        "doc_id", "notices.paragraph", "notices.family"
    )
    expected = [(doc_id, [], []) for doc_id, *_ in make_edge_case_rows()]
    assert_rows(notices_df, [*expected, (99, [0, 2], ["MIT", "proprietary"])])


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_model_fits_on_empty_or_edge_case_corpus(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows(
        find_licences(docs, fit_licence_model(docs)), [(row[0], []) for row in rows]
    )
