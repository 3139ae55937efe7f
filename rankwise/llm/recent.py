"""A lookup table that fills itself and stays small."""

from __future__ import annotations

from collections.abc import Callable

LONGEST = 40  # characters of a key


class Recent(dict):
    """Key -> ``make(key)``. Once ``kept`` keys are held, a new generation
    starts; keys asked for again move over from the one before, all others go
    with the next change. So at most twice ``kept`` keys are held, and common
    ones stay. Keys longer than ``LONGEST`` aren't held, so the table takes little over
    a hundred megabytes at most, whatever the texts."""

    def __init__(self, make: Callable[[str], object], kept: int = 300_000):
        super().__init__()
        self.make, self.kept, self.before = make, kept, {}

    def __missing__(self, key: str) -> object:
        if len(key) > LONGEST:
            return self.make(key)
        if len(self) >= self.kept:
            self.before = dict(self)
            self.clear()
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value
