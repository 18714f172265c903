import os

import pytest
from tokenizers import Tokenizer

from fairweather.llm.documents import DOCUMENTS_SCHEMA
from fairweather.llm.queries import TOKENIZER_FILENAME
from fairweather.llm.tokens import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import create_df


@pytest.fixture(scope="session")
def odd(spark):
    """Return documents with nulls in every column, blank and long texts, duplicate rows and ids, and conflicting column names."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def empty(spark):
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, []))


@pytest.fixture(scope="session")
def vocabulary_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}.")
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def vocabulary(spark, vocabulary_path):
    return Vocabulary.load(spark, vocabulary_path, end_id=0)


@pytest.fixture(scope="session")
def ids_of(vocabulary_path):
    """Return a function that encodes a full text directly with the tokenizer and appends the end-of-text token id."""
    tokenizer = Tokenizer.from_file(vocabulary_path)
    return lambda text, end_id=0: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
