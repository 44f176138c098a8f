"""Helpers for counting how many times a job scans its input."""

from collections import Counter

from cropledger import archive
from cropledger.operators import structure


def count_passes(monkeypatch) -> Counter:
    """Force the large-archive code path and count calls to ``sheet_sizes`` and ``Archive.population``."""
    call_counts = Counter()

    def spy_on(target, name: str) -> None:
        original = getattr(target, name)

        def wrapper(*args):
            call_counts[name] += 1
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)

    monkeypatch.setattr(structure, "is_known_small", lambda df, **kwargs: False)
    spy_on(structure, "sheet_sizes")
    spy_on(archive, "sheet_sizes")
    spy_on(archive.Archive, "population")
    return call_counts
