"""Tests for detecting licence names and notices in synthetic files."""

import numpy as np
import pytest

from firmatlas.llm.jobs import licence_scan
from firmatlas.llm.jobs_sql import BASE_LICENCES_SQL
from firmatlas.llm.licence_templates import TEMPLATES, LicenceTemplate
from firmatlas.llm.licences import Vocabulary, find_licences, compute_idf
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_leading_columns_match_sql,
    make_df,
    random_text,
    read_sample_rows,
    write_corpus,
)

MIT_NOTICE = next(
    template.text for template in TEMPLATES if template.name == "mit notice"
)


def test_job_matches_reference_sql(spark, tmp_path):
    labels_by_text = {
        "MIT-License mit\nlicense, Apache_LICENSE; mit mit license": "apache,mit",
        "GNU Lesser General Public License": "gpl,lgpl",
        "general public general public license public license": "gpl",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "permit license, MIT licensed, general license, ends with MIT": "",
        "license begins this one": "",
        "": "",
        None: "",
    }
    tables_dir = write_corpus(
        tmp_path,
        documents=[
            *enumerate(labels_by_text, start=-20),
            *read_sample_rows("documents"),
        ],
    )
    result = licence_scan(spark, tables_dir)
    assert_leading_columns_match_sql(result, tables_dir, BASE_LICENCES_SQL)
    expected = [
        (doc_id, labels, float(bool(labels)))
        for doc_id, labels in enumerate(labels_by_text.values(), start=-20)
    ]
    assert_same_rows(
        result.filter("doc_id < 0").select("doc_id", "labels", "score"), expected
    )


def test_finds_all_templates_at_end_of_long_file(spark):
    text = " and ".join(
        [random_text(100_000, seed=1), *(template.text for template in TEMPLATES)]
    )
    for row in find_licences(make_df(spark, [(None, text)] * 2)).collect():
        assert {match.template for match in row.matches if match.score == 1} == {
            t.name for t in TEMPLATES
        }


def test_edited_notice_matches_only_if_key_phrases_and_word_order_are_preserved(spark):
    edited_notice = MIT_NOTICE.replace(
        "associated documentation files", "the Acme manuals that come with it"
    ).replace("merge, ", "")
    texts = [
        f"Copyright Acme. {edited_notice}",
        MIT_NOTICE.replace("free of charge", "for a fee"),
        " ".join(reversed(MIT_NOTICE.split())),
        f"Permission is hereby granted, free of charge, {random_text(20, seed=2)} without restriction",
    ]
    matches_per_doc = [
        row.matches
        for row in sorted(find_licences(make_df(spark, enumerate(texts))).collect())
    ]
    [match], *other_matches = matches_per_doc
    assert (match.label, match.first_word) == ("mit", 2) and 0.7 < match.score < 1
    assert other_matches == [[], [], []]


def test_idf_counts_documents_across_all_partitions(spark):
    vocabulary = Vocabulary(TEMPLATES)
    docs = make_df(
        spark, enumerate(["license License apache", "license", None, "other"])
    ).repartition(3)
    idf = compute_idf(docs, vocabulary)[vocabulary.terms_of("license apache mit")]
    assert idf == pytest.approx(1 + np.log([5 / 3, 5 / 2, 5]))


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert find_licences(make_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrases"):
        find_licences(
            make_df(spark, []),
            [LicenceTemplate("own", "own", "some words", ("other words",))],
        )
