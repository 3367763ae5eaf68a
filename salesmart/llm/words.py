"""Values of words, computed once per distinct word and looked up for every text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MOST_WORDS = 300_000
_KEPT_LENGTH = 64


class WordTable:
    """Remembers the row of numbers that ``values`` gives for each word.

    Long words are not kept, and once the table is full it starts anew, so memory
    stays bounded whatever words a corpus has.
    """

    def __init__(self, values: Callable[[list[str]], np.ndarray]):
        self._values = values
        self._place: dict[str, int] = {}
        self._rows = values([])

    def look_up(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each list of words, their rows in order."""
        place = self._place
        if len(place) > _MOST_WORDS:
            place.clear()
        new = sorted(set().union(*texts).difference(place), key=lambda w: len(w) > _KEPT_LENGTH)
        used = len(place)
        if new:
            if used + len(new) > len(self._rows):
                room = np.zeros((2 * used + len(new), *self._rows.shape[1:]))
                room[:used] = self._rows[:used]
                self._rows = room
            self._rows[used : used + len(new)] = self._values(new)
            place.update(zip(new, range(used, used + len(new))))
        found = [self._rows[np.fromiter(map(place.__getitem__, t), np.int64, len(t))] for t in texts]
        while new and len(new[-1]) > _KEPT_LENGTH:
            del place[new.pop()]
        return found
