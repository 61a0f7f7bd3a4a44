"""Deep-shallow sorting of strings with long common prefixes, as suffixes of repetitive texts have.

All groups are first sorted together to a shallow depth, by a multikey quicksort over their next few words of eight
bytes. Strings that agree so far go into blind tries, which order them by one full comparison each and know the common prefixes of neighbours from
their branching depths.
"""

from __future__ import annotations

import numpy as np

from cartsift.llm import words as w

#: Words of eight bytes that are sorted by before the tries take over.
SHALLOW = 3


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Strings by number; an inner node is its branching depth and its children by the next byte (-1: the end)."""

    def __init__(self, strings: list[bytes]):
        self._strings = strings
        self._root: list | None = None

    def _next(self, number: int, depth: int) -> int:
        text = self._strings[number]
        return text[depth] if depth < len(text) else -1

    def add(self, number: int) -> None:
        if self._root is None:
            self._root = [None, [number]]
            return
        node = self._root
        while node[0] is not None:  # any leaf below the right branch shares as much as can be shared
            node = node[1].get(self._next(number, node[0])) or next(iter(node[1].values()))
        text, other = self._strings[number], node[1][0]
        depth = common_prefix(text, self._strings[other])
        if depth == len(text) == len(self._strings[other]):
            node[1].append(number)
            return
        node = self._root
        while node[0] is not None and node[0] < depth:
            node = node[1][self._next(number, node[0])]
        leaf = [None, [number]]
        if node[0] == depth:
            node[1][self._next(number, depth)] = leaf
        else:
            node[0], node[1] = depth, {self._next(other, depth): [node[0], node[1]], self._next(number, depth): leaf}

    def ordered(self) -> tuple[list[int], list[int]]:
        """Numbers in string order, and the common prefix of each with the one before (0 for the first)."""
        numbers, prefixes, stack = [], [], [(self._root, 0)]
        while stack:
            node, prefix = stack.pop()
            if node[0] is None:
                numbers += node[1]
                prefixes += [prefix] + [len(self._strings[node[1][0]])] * (len(node[1]) - 1)
            else:
                branches = sorted(node[1].items())
                stack += [(child, node[0]) for _, child in branches[:0:-1]] + [(branches[0][1], prefix)]
        return numbers, prefixes


def multikey_quicksort(words: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Places of the rows of ``words`` in order of group, then words; equal rows keep their order.

    Every range of rows that agree so far is split in three by the next word of its middle row: below it, equal to it
    (these go on with the word after), and above it. All ranges are split at once.
    """
    order = np.argsort(groups, kind="stable")
    first = np.flatnonzero(w.runs(groups[order]))
    size, depth = np.diff(np.append(first, len(order))), np.zeros(len(first), np.int64)
    while True:
        open_ = (size > 1) & (depth < words.shape[1])
        first, size, depth = first[open_], size[open_], depth[open_]
        if not len(first):
            return order
        own = np.repeat(np.arange(len(first)), size)
        at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        word = words[order[at], depth[own]]
        pivot = words[order[first + size // 2], depth][own]
        part = 3 * own + (word >= pivot) + (word > pivot)
        order[at] = order[at[np.argsort(part, kind="stable")]]
        sizes = np.bincount(part, minlength=3 * len(first))
        first = (first[:, None] + np.cumsum(np.insert(sizes.reshape(-1, 3)[:, :2], 0, 0, axis=1), axis=1)).ravel()
        size, depth = sizes, (depth[:, None] + [0, 1, 0]).ravel()


def sort_groups(groups: np.ndarray, strings: list[bytes], shared: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places in order of group, then string; and the common prefix of each with the one before, 0 across groups.

    ``shared`` bytes at the start of a group's strings are known to be equal, so sorting begins behind them.
    """
    width = 8 * SHALLOW
    heads = np.frombuffer(b"".join(s[shared : shared + width].ljust(width, b"\0") for s in strings), ">u8").reshape(-1, SHALLOW)
    at = multikey_quicksort(heads.astype(np.uint64), groups)
    near, apart = heads[at], w.runs(groups[at])
    tied = np.zeros(len(at), bool)
    tied[1:] = ~apart[1:] & (near[1:] == near[:-1]).all(axis=1)
    prefixes = np.zeros(len(at), np.int64)
    for i in np.flatnonzero(~apart & ~tied).tolist():
        prefixes[i] = -1  # known when both neighbours are in place
    begins = np.flatnonzero(~tied)
    ends = np.append(begins[1:], len(at))
    for a, b in zip(begins[ends - begins > 1].tolist(), ends[ends - begins > 1].tolist()):
        trie = BlindTrie(strings)
        for number in at[a:b].tolist():
            trie.add(number)
        numbers, own = trie.ordered()
        at[a:b], prefixes[a + 1 : b] = numbers, own[1:]
    for i in np.flatnonzero(prefixes < 0).tolist():
        prefixes[i] = common_prefix(strings[at[i - 1]], strings[at[i]])
    return at, prefixes
