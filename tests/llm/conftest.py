"""Small hand-made tables shared by the tests of these operators."""

from __future__ import annotations

import re

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Rows made up for the tests: nulls in every column, empty and one-word
# texts, repeated rows and repeated ids.
ODD_TEXTS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, "   \n\t ", "en", None, 6),
    (4, "one", "en", "b", 3),
    (4, "one", "en", "b", 3),
    (4, "another text with the same id", "en", "b", 29),
    (None, "a text without an id", "en", "c", 20),
    (5, "tab\tand\x0bother\x0cspaces\r\n\nEnd \U0001f600 ünï", "de", "c", 33),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(ODD_TEXTS, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
