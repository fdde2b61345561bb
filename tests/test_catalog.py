"""The declared schemas match the tables they describe."""

from __future__ import annotations

import pytest

from galley.catalog import LOG_SCHEMAS, RAW_SCHEMAS, table_path
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted({**RAW_SCHEMAS, **LOG_SCHEMAS}))
def test_declared_schema_matches_the_files(spark, scale, name):
    declared = {**RAW_SCHEMAS, **LOG_SCHEMAS}[name]
    stored = spark.read.parquet(table_path(data_dir(scale), name)).schema
    assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in declared.fields]
