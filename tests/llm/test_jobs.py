"""The text jobs over a table folder."""

from __future__ import annotations

from galley.catalog import read_table
from galley.llm import jobs


def test_token_totals_cover_all_documents(spark, sf0001):
    assert not read_table(spark, sf0001, "labels").where("toxic = 1").isEmpty()
    totals = jobs.token_totals(spark, sf0001).toPandas()
    assert totals.documents.sum() == read_table(spark, sf0001, "documents").count()
