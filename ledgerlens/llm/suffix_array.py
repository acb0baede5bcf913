"""Suffix arrays by grouping suffixes with the same Lyndon prefix.

The first phase starts from groups of suffixes with the same first symbol and
takes the groups in descending order.  Each suffix of the group points to the
nearest one before it in a lower group; those pointed to are longer than was
known, so they move up into new groups right after their own, the ones with
more pointers further.  At the end a group holds the suffixes with the same
Lyndon prefix.  The second phase takes the suffixes in order, and along the
same pointers puts each at the front of what is left of its group.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order."""
    # An end smaller than all symbols makes every comparison end there.
    symbols = [s + 1 for s in text] + [0]
    size = len(symbols)
    first: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        first.setdefault(symbol, []).append(i)

    group = [0] * size  # of each suffix: the place of its group's first member in the order
    members: dict[int, list[int]] = {}
    length = {}  # of each group
    start_of = [0] * size  # of the group that ends at a place
    place = 0
    for symbol in sorted(first):
        found = first[symbol]
        for i in found:
            group[i] = place
        members[place], length[place] = found, len(found)
        start_of[place + len(found) - 1] = place
        place += len(found)

    before = [-1] * size
    end = size - 1
    while end >= 0:
        here = start_of[end]
        pointed: dict[int, int] = {}
        for i in sorted(members.pop(here)):
            if group[i] != here:
                continue  # has moved up
            j = i - 1
            while j >= 0 and group[j] >= here:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, count in pointed.items():
            moves.setdefault((group[j], count), []).append(j)
        for old, count in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            moving = moves[old, count]
            left = length[old] - len(moving)
            new = old + left
            if left:
                for j in moving:
                    group[j] = new
                length[old] = left
                start_of[new - 1] = old
            members[new], length[new] = moving, len(moving)
            start_of[new + len(moving) - 1] = new
        end = here - 1

    order = [-1] * size
    order[0] = size - 1
    placed = bytearray(size)
    filled: dict[int, int] = {}
    for at in range(size):
        j = order[at] - 1
        while j >= 0 and not placed[j]:
            own = group[j]
            front = filled.get(own, own)
            order[front] = j
            filled[own] = front + 1
            placed[j] = 1
            j = before[j]
    return order[1:]
