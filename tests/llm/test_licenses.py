import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_corpus,
    make_edge_case_corpus,
    get_physical_plan,
    generate_text,
)
from touchpoint.llm.license_templates import (
    LICENSE_KEYWORDS,
    PERMISSIVE,
    TEMPLATES,
    LicenseTemplate,
)
from touchpoint.llm.licenses import MAX_DIFFERENCE, LicenseScanner, with_licenses

MIT_GRANT = max((t.wording for t in TEMPLATES if t.license == "MIT"), key=len)
UNKNOWN_GNU_HEADER = """This library is free software; you can redistribute it and/or modify it
    under the terms of the GNU Library General Public License as published by the Free Software
    Foundation; either version 2 of the License, or (at your option) any later version."""


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(TEMPLATES, LICENSE_KEYWORDS, MAX_DIFFERENCE)


def embed_in_text(notice: str, seed: int = 1) -> str:
    return f"{generate_text(seed, 300)} {notice} {generate_text(seed + 1, 300)}"


def test_each_template_matches_only_its_own_license(scanner):
    for seed, template in enumerate(TEMPLATES):
        for text in (template.wording, embed_in_text(template.wording, seed)):
            (notice,) = scanner.notices(text)
            assert (notice.license, notice.missing_words) == (template.license, [])
            assert text[notice.start : notice.end] == template.wording.rstrip(".")


def test_reports_missing_and_added_words(scanner):
    modified_text = MIT_GRANT.replace("hereby ", "").replace(
        "any person", "any natural person"
    )
    (notice,) = scanner.notices(
        embed_in_text(modified_text.upper().replace("\n", "\n# "))
    )
    assert (notice.missing_words, notice.added_words) == (["hereby"], ["natural"])
    assert notice.license == "MIT" and notice.saved_bytes > 300


# These altered notices are synthetic test data.
@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.0.",
        "Licensed under CC BY-NC 3.0.",
        "Released under the ACME License.",
        "This is not released under the MIT License.",
        "They lost their driving license under the bridge, all rights aside.",
        MIT_GRANT.replace("is hereby granted", "is not granted"),
    ],
)
def test_rejects_false_positives(scanner, text):
    assert scanner.notices(embed_in_text(text)) == []


@pytest.mark.parametrize("before", ["They said no.", "Like it or not\n"])
def test_negation_scope_ends_at_sentence_boundary(scanner, before):
    assert len(scanner.notices(f"{before} All rights reserved.")) == 1


def test_detects_each_consecutive_notice_once(scanner):
    text = "Released under the MIT License.\nLicensed under CC BY-SA 4.0.\n" * 60
    assert [notice.license for notice in scanner.notices(text)] == [
        "MIT",
        "CC-BY-SA-4.0",
    ] * 60


def test_rejected_header_does_not_mask_adjacent_notice(scanner):
    assert scanner.notices(UNKNOWN_GNU_HEADER) == []
    (notice,) = scanner.notices(f"{UNKNOWN_GNU_HEADER} Licensed under CC BY-NC 4.0.")
    assert (notice.license, notice.terms) == ("CC-BY-NC-4.0", "restricted")


def test_detects_every_template_adjacent_to_rejected_header(scanner):
    for template in TEMPLATES:
        parts = [UNKNOWN_GNU_HEADER, template.wording]
        for text in ("\n".join(parts), "\n".join(reversed(parts))):
            actual = [(n.license, text[n.start : n.end]) for n in scanner.notices(text)]
            assert actual == [(template.license, template.wording.rstrip("."))]


def test_most_restrictive_granted_terms_take_precedence(spark):
    texts = [
        "All rights reserved.",
        "All rights reserved. Released under the MIT License.",
        f"Released under the MIT License. {generate_text(1, 50_000)} Licensed under CC BY-NC 4.0.",
    ]
    annotated_df = with_licenses(make_corpus(spark, texts))
    assert "Exchange" not in get_physical_plan(annotated_df)
    rows = annotated_df.collect()
    assert [row.license_terms for row in rows] == [
        "reserved",
        "permissive",
        "restricted",
    ]
    assert rows[2].licenses == ["CC-BY-NC-4.0", "MIT"]


def test_rejects_template_without_license_keywords(spark):
    with pytest.raises(ValueError, match="cues"):
        with_licenses(
            make_corpus(spark, []),
            [LicenseTemplate("Own", PERMISSIVE, "Do as you like")],
        )


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = with_licenses(make_edge_case_corpus(spark)).collect()
    assert all(
        (r.licenses, r.license_terms, r.license_notices) == ([], None, []) for r in rows
    )
    assert_extra_columns_unchanged(rows)
    assert with_licenses(make_corpus(spark, [])).collect() == []
