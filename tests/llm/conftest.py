"""Fixtures for the text operator tests."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def folder_of(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes the named tables to a new data folder."""

    def write_tables(**tables: DataFrame) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return write_tables


@pytest.fixture(scope="module", params=["made_up", "given"])
def rows(request) -> list[tuple]:
    """Parametrize over the test module's ``ROWS`` and the sample documents' IDs and texts."""
    if request.param == "made_up":
        return request.module.ROWS
    table = pq.read_table(f"{request.getfixturevalue('usual_dir')}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
