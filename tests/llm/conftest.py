"""Shared fixtures for the corpus job tests."""

import pytest

from starmill.llm import components, simhash
from starmill.scratch import stash


@pytest.fixture
def explain_search(monkeypatch):
    """Print the query plan of every intermediate result that the near-duplicate search materializes."""

    def explain_and_materialize(df):
        df.explain()
        return stash(df)

    for module in (components, simhash):
        monkeypatch.setattr(module, "stash", explain_and_materialize)
