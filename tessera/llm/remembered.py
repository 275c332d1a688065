"""What a worker remembers about words, within a fixed amount of memory."""

from __future__ import annotations

from sys import getsizeof

_SLOT = 100  # bytes of a dictionary for each entry, on average


class Remembered(dict):
    """Results by word. When they take up ``room`` bytes, all are forgotten and it starts anew."""

    def __init__(self, room: int):
        super().__init__()
        self.room, self.used = room, 0

    def keep(self, key, value):
        """Remember ``value`` and return it."""
        self.used += getsizeof(key) + getsizeof(value) + _SLOT
        if self.used > self.room:
            self.forget()
        self[key] = value
        return value

    def forget(self) -> None:
        self.clear()
        self.used = 0
