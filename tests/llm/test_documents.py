"""Tests for fetching the documents selected by an operator."""

from __future__ import annotations

from rollbook.llm.documents import fetch_documents, doc_key_columns
from rollbook.session import settings_applied
from rollbook.sources.scratch import materialize
from tests.llm.corpus import documents, get_executed_plan
from tests.support import collect_multiset


def test_shuffles_text_once_and_distinguishes_null_id_from_zero(spark):
    docs = materialize(documents(spark, [(0, "a"), (None, "a"), (None, "a"), (1, "b")]))
    selected_keys = materialize(
        documents(spark, [(None, "a"), (1, "b"), (1, "b")]).select(*doc_key_columns())
    )
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fetched = fetch_documents(docs, selected_keys)
        assert get_executed_plan(fetched).count("Exchange") == 2
        assert collect_multiset(fetched) == collect_multiset(
            documents(spark, [(None, "a"), (1, "b"), (1, "b")])
        )
