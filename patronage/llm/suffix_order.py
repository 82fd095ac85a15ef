"""Deep-shallow sorting of byte strings: their order and common prefixes.

The shallow part sorts by several keys at once, eight bytes to a key, down to
a fixed depth. Strings that still agree there go into a blind trie, which
stores only the depths at which strings part and compares each new string
with one stored string.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def common_prefix(x: bytes, y: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(x), len(y))
    if x[:n] == y[:n]:
        return n
    apart = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
    return n - (apart.bit_length() + 7) // 8


class Fork:
    """A branching of the trie: strings below it agree on ``depth`` bytes."""

    __slots__ = ("depth", "below")

    def __init__(self, depth: int, below: dict) -> None:
        self.depth, self.below = depth, below


def trie_order(strings: list[bytes], members: list[int]) -> tuple[list[int], list[int]]:
    """``members`` in the order of their strings, and each one's common prefix with the one before.

    A leaf is a list of members with equal strings. The end of a string sorts
    before every byte.
    """
    letter = lambda text, at: text[at] if at < len(text) else -1
    root: Fork | list[int] = [members[0]]
    for new in members[1:]:
        text, path, node = strings[new], [], root
        while isinstance(node, Fork):
            path.append(node)
            # A missing branch may be replaced by any: only the depth of the leaf's
            # common prefix counts.
            node = node.below.get(letter(text, node.depth)) or next(iter(node.below.values()))
        other = strings[node[0]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node.append(new)
            continue
        above = None
        for fork in path:
            if fork.depth >= shared:
                break
            above = fork
        place = above.below[letter(text, above.depth)] if above else root
        if isinstance(place, Fork) and place.depth == shared:
            place.below[letter(text, shared)] = [new]
            continue
        fork = Fork(shared, {letter(other, shared): place, letter(text, shared): [new]})
        if above:
            above.below[letter(text, above.depth)] = fork
        else:
            root = fork

    order: list[int] = []
    prefixes: list[int] = []
    stack: list[tuple[Fork | list[int], int]] = [(root, 0)]
    while stack:
        node, shared = stack.pop()
        if isinstance(node, Fork):
            first, *rest = sorted(node.below)
            stack.extend((node.below[c], node.depth) for c in reversed(rest))
            stack.append((node.below[first], shared))
        else:
            order.extend(node)
            prefixes.extend([shared] + [len(strings[node[0]])] * (len(node) - 1))
    return order, prefixes


def deep_shallow_order(groups: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings inside their groups; common prefixes with the string before, -1 at a group's start."""
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8")
    heads = heads.reshape(-1, SHALLOW // 8).astype(np.uint64)
    order = np.lexsort((*heads.T[::-1], groups))
    same_group = np.r_[False, groups[order[1:]] == groups[order[:-1]]]
    same_head = same_group & np.r_[False, (heads[order[1:]] == heads[order[:-1]]).all(axis=1)]
    result, prefixes = order.copy(), np.full(len(order), -1)
    starts = np.flatnonzero(~same_head)
    for at, to in zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True):
        if to - at > 1:
            result[at:to], prefixes[at:to] = trie_order(strings, order[at:to].tolist())
        prefixes[at] = (common_prefix(strings[result[at - 1]], strings[result[at]])
                        if same_group[at] else -1)
    return result, prefixes
