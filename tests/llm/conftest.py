import pytest


@pytest.fixture
def huge(crowded, no_broadcasts):
    """Force large-scale code paths on a small corpus: group splitting and salted lookup joins."""
