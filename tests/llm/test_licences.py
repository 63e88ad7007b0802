import random

import pyarrow.parquet as pq
import pytest

from marketloom.llm.licences import UNKNOWN, scan_licences, train_licence_model
from marketloom.llm.queries import document_licences
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from tests.support import executed_plan

# Synthetic test examples, none of which appear in the model's training data.
UNSEEN_LICENCE_TEXTS = {
    "Copyright 2020 Example Ltd. This file is distributed under the Apache Licence,\nVersion 2.0.": "Apache",
    "The package is open source and is released under the MIT license (see COPYING).": "MIT",
    "Everything here is licensed under the GNU General Public License version 2 or later.": "GPL",
    "Our bindings are licensed under the GNU Lesser General Public License.": "LGPL",
    "The server is published under the GNU Affero General Public License, version 3 only.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo by A. Person, licensed under CC BY-SA 4.0": "CC-BY-SA",
    "These notes are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "The data is licensed under CC BY 4.0, so please cite us.": "CC-BY",
    "© 2019 Example Corp. ALL RIGHTS RESERVED": "Proprietary",
    "He renewed his fishing license at the public office.": UNKNOWN,
    "The table was reserved for all of us.": UNKNOWN,
    "Version 2.0 of the app was released on Monday.": UNKNOWN,
}
SAMPLE_LICENCE_FAMILIES = {
    "GNU General Public": "GPL",
    "All rights reserved": "Proprietary",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(documents(spark, []))


def test_classifies_unseen_texts_by_licence_family(spark, model):
    rows = collect_by_id(
        scan_licences(documents(spark, list(UNSEEN_LICENCE_TEXTS)), model)
    )
    assert {
        text: rows[doc_id]["licence"]
        for doc_id, text in enumerate(UNSEEN_LICENCE_TEXTS)
    } == UNSEEN_LICENCE_TEXTS


def test_detects_exactly_the_sample_corpus_notices_without_python_udfs(
    spark, sample_dir
):
    scanned = document_licences(spark, sample_dir)
    assert "Python" not in executed_plan(scanned)
    expected = {
        doc["doc_id"]: sorted(
            family
            for phrase, family in SAMPLE_LICENCE_FAMILIES.items()
            if phrase in doc["text"]
        )
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    assert {
        doc_id: row["families"] for doc_id, row in collect_by_id(scanned).items()
    } == expected


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark, model):
    long_text = f"{random_text(random.Random(1), 30_000)}.\nAll rights reserved.\n\nReleased under the MIT License."
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, "All rights reserved."]
    rows = collect_by_id(
        scan_licences(documents(spark, texts, ids=[*range(9), 8, None]), model)
    )
    assert all(
        (rows[doc_id]["licence"], rows[doc_id]["findings"]) == (UNKNOWN, [])
        for doc_id in range(8)
    )
    assert [
        (finding["paragraph"], finding["family"]) for finding in rows[8]["findings"]
    ] == [(1, "Proprietary"), (2, "MIT")]
    assert rows[None]["licence"] == "Proprietary"


def test_prediction_below_template_match_threshold_is_unconfirmed(spark, model):
    row = scan_licences(
        documents(spark, ["Under the GNU General Public License."]),
        model,
        min_match=0.95,
    ).first()
    assert (
        row.licence,
        [(finding.family, finding.confirmed) for finding in row.findings],
    ) == (UNKNOWN, [("GPL", False)])


def test_empty_input_returns_no_rows(spark, model):
    assert not scan_licences(documents(spark, []), model).collect()
