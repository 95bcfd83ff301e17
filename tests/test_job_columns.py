"""Jobs without a SQL statement run on the odd tables and return their documented columns."""

from __future__ import annotations

import pytest

from tabml.plans import churn, text


def test_mask_pii_masks_whole_text(spark, tmp_path):
    # Made-up contact details for the test; the long filler checks that masking reaches past any prefix.
    body = "x " * 50_000 + "mail jane.doe@example.org or call +1 555-123-4567, host 10.0.0.1, Dr. Ada Smith"
    spark.createDataFrame([(1, body, "en", "web", len(body))],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    row = text.mask_pii(spark, str(tmp_path)).first()
    assert row["email_count"] == 1 and row["ip_address_count"] == 1 and row["person_name_count"] == 1
    assert row["phone_count"] >= 1
    masked = row["masked_text"]
    for secret in ("jane.doe@example.org", "555-123-4567", "10.0.0.1", "Ada Smith"):
        assert secret not in masked
    assert masked.startswith("x x ") and len(masked) > 100_000
