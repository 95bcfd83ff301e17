"""Names are masked with and without their title, in texts made up for the test."""

from __future__ import annotations

from tabml.plans.text import mask_personal_data


def test_names_known_from_a_title(spark):
    texts = [
        "Dr. Ada Smith spoke. Later Smith wrote to ada@example.org, and Ada agreed.",
        "Then Ada Smith left. Smithson and a Smith stayed.",
        "No names here, only Mr Brown. Brown Bears are brown.",
        None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert found[0].masked_text == "[NAME] spoke. Later [NAME] wrote to [EMAIL], and [NAME] agreed."
    assert (found[0].person_name_count, found[0].email_count) == (3, 1)
    # Elsewhere only the full name is known to be a person's.
    assert found[1].masked_text == "Then [NAME] left. Smithson and a Smith stayed."
    assert found[2].masked_text == "No names here, only [NAME]. [NAME] Bears are brown."
    assert (found[3].masked_text, found[3].person_name_count, found[4].masked_text) == (None, 0, "")
