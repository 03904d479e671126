"""Suffix order by Lyndon groups.

Every suffix starts with a longest Lyndon word. Suffixes that share it form a
group, groups are ordered as their words are, and inside a group the order is
that of what follows the word. Since what follows is a smaller suffix, one
ascending pass that walks back over previous-smaller pointers puts every suffix
in its place, with no renaming of groups and no recursion.
"""

from __future__ import annotations


def suffix_order(text: bytes) -> list[int]:
    """Start positions of all suffixes of a text in ascending order."""
    n = len(text)
    word: list[bytes] = [b""] * (n + 1)
    after = [n] * (n + 1)  # where the Lyndon word of each suffix ends: the next smaller suffix
    before = [-1] * (n + 1)  # the nearest smaller suffix to the left
    for i in range(n - 1, -1, -1):
        end, own = i + 1, text[i : i + 1]
        while end < n and own < word[end]:
            before[end] = i
            end = after[end]
            own = text[i:end]
        word[i], after[i] = own, end

    sizes: dict[bytes, int] = {}
    for own in word[:n]:
        sizes[own] = sizes.get(own, 0) + 1
    place, start = {}, 0
    for own in sorted(sizes):
        place[own] = start
        start += sizes[own]

    order = [-1] * n
    placed = bytearray(n + 1)
    for rank in range(-1, n):
        i = (order[rank] if rank >= 0 else n) - 1  # the empty suffix comes before all others
        while i >= 0 and not placed[i]:
            own = word[i]
            order[place[own]] = i
            place[own] += 1
            placed[i] = 1
            i = before[i]
    return order
