import re

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A table of made-up texts from (doc_id, text) pairs, with a column whose name clashes."""
    def build(rows):
        return spark.createDataFrame([(i, text, "en", "a", [1]) for i, text in rows],
                                     "doc_id long, text string, lang string, source string, score array<int>")
    return build


@pytest.fixture(scope="session")
def words():
    def split(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return split
