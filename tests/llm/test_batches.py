"""Test that tasks receive texts in small batches and that batch boundaries do not affect results."""

from collections import Counter

import numpy as np
import pytest

from fleetwake.llm import key_tables
from fleetwake.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    limit_arrow_batch_size,
)


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    session, text_bytes = spark.newSession(), 100_000
    limit_arrow_batch_size(session)
    texts = session.range(0, 100, 1, 1).selectExpr(
        f"rpad(id, {text_bytes}, 'a') AS text", "id"
    )
    first_rows = texts.mapInArrow(
        lambda batches: (batch[:1] for batch in batches), texts.schema
    )
    batch_starts = [row.id for row in first_rows.collect()]
    assert np.diff([*batch_starts, 100]).max() * text_bytes <= BATCH_BYTES + text_bytes


def test_configured_batch_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "12345")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "12345"


@pytest.mark.parametrize("pending_keys", [5, 200, 10**6])
def test_partial_counts_sum_to_totals_per_part(monkeypatch, pending_keys):
    monkeypatch.setattr(key_tables, "_PENDING_KEYS", pending_keys)
    rng = np.random.default_rng(0)
    batches = [
        (size % 3, rng.integers(40, size=size, dtype=np.uint64)) for size in range(60)
    ]
    partial_counts = (
        (part, np.unique(keys, return_counts=True)) for part, keys in batches
    )
    totals = Counter()
    for part, (keys, counts) in key_tables._combine_partial_counts(partial_counts):
        totals.update({(part, key): count for key, count in zip(keys, counts)})
    assert totals == Counter((part, key) for part, keys in batches for key in keys)
