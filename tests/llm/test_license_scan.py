"""Test the license classifier on text not seen during training."""

import random
import re

import pytest

from kithlens.llm import queries
from kithlens.llm.license_scan import (
    classify_paragraphs,
    sample_paragraphs,
    scan_licenses,
    train_license_model,
)
from kithlens.llm.license_texts import templates
from tests.llm.corpora import documents, prose
from tests.support import to_multiset, collect_multiset

pytestmark = pytest.mark.slow

UNSEEN_LICENSE_TEXTS = [
    ("MIT", "# This project is released under the MIT license, see the file COPYING"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and "
        "associated documentation\nfiles, to deal in the Software without restriction",
    ),
    ("Apache", '/* Licensed under the Apache License, Version 2.0 (the "License"); */'),
    (
        "GPL",
        "Foo is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("GPL", "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2."),
    (
        "LGPL",
        "The library is distributed under the terms of the GNU Lesser General Public License 2.1",
    ),
    ("AGPL", "Our server is licensed under the GNU Affero General Public License v3."),
    (
        "BSD",
        "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.",
    ),
    ("MPL", "// SPDX-License-Identifier: MPL-2.0"),
    ("CC-BY", "Photos are licensed under CC BY 4.0 by their owners."),
    (
        "CC-BY-SA",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    ("CC-BY-NC", "These slides are licensed under CC-BY-NC 4.0"),
    ("proprietary", "© 2020 Example Inc. All Rights Reserved"),
    (
        "public-domain",
        "This tool is free and unencumbered software released into the public domain",
    ),
    ("unknown", "My fishing license expired, and the general store is closed."),
    ("unknown", "The album was released under a different name."),
    ("unknown", "Sie ging mit dem Hund, and reserved a table for all of us."),
    ("unknown", "Licensed under the Frobnitz Shared Source Agreement."),
    ("unknown", "An Apache helicopter flew over the public park."),
]


@pytest.fixture(scope="module")
def model(odd_documents):
    return train_license_model(odd_documents)


def test_predicts_license_family_of_unseen_text(spark, model):
    df = documents(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(UNSEEN_LICENSE_TEXTS)]
    )
    license_by_doc_id = dict(
        scan_licenses(df, model).select("doc_id", "license").collect()
    )
    assert [
        (license_by_doc_id[doc_id], text)
        for doc_id, (_, text) in enumerate(UNSEEN_LICENSE_TEXTS)
    ] == UNSEEN_LICENSE_TEXTS


def test_confirms_templates_embedded_in_prose_with_calibrated_probabilities(
    spark, model
):
    rng = random.Random(3)
    labelled_templates = templates()
    df = documents(
        spark,
        [
            (doc_id, f"{prose(rng, 9)} {text} {prose(rng, 9)}")
            for doc_id, (_, text) in enumerate(labelled_templates)
        ],
    )
    predictions = classify_paragraphs(df, model).collect()
    accuracy = sum(
        row.confirmed and row.family == labelled_templates[row.doc_id][0]
        for row in predictions
    ) / len(labelled_templates)
    assert accuracy >= 0.99
    assert sum(row.probability for row in predictions) / len(
        predictions
    ) == pytest.approx(accuracy, abs=0.1)


def test_handles_edge_cases(spark, rows, model):
    multi_license_text = (
        f"Released under the MIT License.\n{rows[-1][1]}\n\nAll rights reserved."
    )
    extra_rows = [
        (500, multi_license_text),
        (500, multi_license_text),
        (501, "Licensed under the Apache License."),
        (501, "another part"),
    ]
    result = scan_licenses(documents(spark, [*rows, *extra_rows]), model)
    expected = (
        [(row[0], "", 0) for row in rows]
        + [(500, "MIT,proprietary", 2)] * 2
        + [(501, "Apache", 1)] * 2
    )
    assert collect_multiset(
        result.selectExpr("doc_id", "array_join(families, ',')", "n_confirmed")
    ) == to_multiset(expected)


def test_prediction_is_unconfirmed_without_a_similar_template(spark, model):
    scrambled_df = documents(spark, [(1, "Affero, GNU: license; AGPL")])
    assert collect_multiset(
        classify_paragraphs(scrambled_df, model).select("family", "confirmed")
    ) == to_multiset([("AGPL", False)])


def test_no_python_runs_on_the_executors(odd_documents, model, capsys):
    classify_paragraphs(odd_documents, model).explain("formatted")
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoop",
        capsys.readouterr().out,
    )


def test_query_finds_exactly_the_declared_licenses(
    spark, medium_dataset, given_documents
):
    marker_by_family = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU",
        "MIT": "MIT Lic",
        "proprietary": "All rights",
    }
    expected = to_multiset(
        (
            doc_id,
            ",".join(
                family
                for family, marker in marker_by_family.items()
                if marker in row["text"]
            ),
        )
        for doc_id, row in given_documents.items()
    )
    assert (
        collect_multiset(
            queries.document_licenses(spark, medium_dataset).select(
                "doc_id", "families"
            )
        )
        == expected
    )


def test_sampling_deduplicates_repeated_paragraphs(spark):
    paragraphs_df = spark.range(3000).selectExpr(
        "concat('this is paragraph number ', id) AS text"
    )
    sorted_by_hash_df = paragraphs_df.selectExpr(
        "xxhash64(text) AS key", "text"
    ).orderBy("key")
    duplicates_df = sorted_by_hash_df.limit(1).selectExpr(
        "explode(array_repeat(text, 1500)) AS text"
    )
    assert collect_multiset(
        sample_paragraphs(paragraphs_df.union(duplicates_df), 50)
    ) == collect_multiset(sorted_by_hash_df.limit(50))
