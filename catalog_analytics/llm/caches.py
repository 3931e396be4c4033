"""Bounded caches of Python workers."""

from __future__ import annotations


def trim(cache: dict, most: int) -> None:
    """If the cache holds more than ``most`` entries, drop the newest until two thirds are left.

    Frequent words and pieces come early in any text, so the oldest entries are the most useful.
    """
    if len(cache) > most:
        for _ in range(len(cache) - 2 * most // 3):
            cache.popitem()
