import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from hoodreach.llm.tokenizing import DEFAULT_VOCABULARY, END_ID


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def stored_rows(small_tables):
    """Return the ``(doc_id, text)`` rows of the smallest stored corpus."""
    table = pq.read_table(
        f"{small_tables}/documents.parquet", columns=["doc_id", "text"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that calls the tokenizers library directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture
def operators_used(monkeypatch):
    """Return a function that lists the physical operators of a DataFrame and of all intermediate Parquet writes."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        write_plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    def get_operators(df):
        plans = "\n".join(
            [*write_plans, df._jdf.queryExecution().sparkPlan().toString()]
        )
        return " ".join(set(re.findall(r"^\W*(\w+)", plans, re.MULTILINE)))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return get_operators
