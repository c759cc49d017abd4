"""The cheapest edits that turn a run of chat roles into a legal conversation.

Costs are minimised turn by turn for each role that a conversation may end in.
The edits made so far are linked nodes, so alternatives share their common
beginning. A node knows its ancestors 1, 2, 4, ... steps back and a hash of its
whole text: ties are settled at the end of the longest common beginning, found
by halving steps. Equal hashes are confirmed letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
DROP, CUT, SOUND = range(3)  # a turn that must go, one without an end, and any other

# A conversation is empty or reads s?(ua)+; the state is the last role's initial.
STATES = ("", "s", "u", "a")
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
BASE, MODULUS = 911382323, (1 << 61) - 1


class Edits:
    """A list of edits: its last letter and the list before it."""

    __slots__ = ("letter", "length", "code", "up")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter, self.length, self.code, self.up = letter, 0, 0, ()
        if before is not None:
            up = [before]
            while len(up[-1].up) >= len(up):
                up.append(up[-1].up[len(up) - 1])
            self.length, self.up = before.length + 1, tuple(up)
            self.code = (before.code * BASE + ord(letter)) % MODULUS

    def first(self, length: int) -> Edits:
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.up:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))

    def __lt__(self, other: Edits) -> bool:
        length = min(self.length, other.length)
        a, b = self.first(length), other.first(length)
        differ = a.code != b.code
        if differ:
            for k in reversed(range(len(a.up))):
                if k < len(a.up) and a.up[k].code != b.up[k].code:
                    a, b = a.up[k], b.up[k]
        p, q = (a.up[0], b.up[0]) if differ else (a, b)
        while p is not q and p.up:  # confirms what the hashes say
            if p.letter != q.letter:
                return self.text() < other.text()
            p, q = p.up[0], q.up[0]
        return a.letter < b.letter if differ else self.length < other.length


class Best(dict[str, tuple[int, Edits]]):
    """The cheapest edits per state; of equal costs the alphabetically least."""

    def offer(self, state: str, cost: int, before: Edits, letter: str) -> None:
        held = self.get(state)
        if held is None or cost < held[0]:
            self[state] = cost, Edits(before, letter)
        elif cost == held[0] and (edits := Edits(before, letter)) < held[1]:
            self[state] = cost, edits

    def with_inserts(self) -> Best:
        """One inserted turn at most: two in a row never pay."""
        out = Best(self)
        for state, (cost, edits) in self.items():
            out.offer(NEXT[state], cost + COSTS[INSERT], edits, INSERT)
        return out

    def after(self, initial: str, fault: int) -> Best:
        out = Best()
        extra = TRUNCATED_COST if fault == CUT else 0
        for state, (cost, edits) in self.with_inserts().items():
            out.offer(state, cost + COSTS[DELETE], edits, DELETE)
            if fault != DROP:
                follower = NEXT[state]
                out.offer(follower, cost + COSTS[REROLE] + extra, edits, REROLE)
                if initial == follower or (initial == "s" and state == ""):
                    out.offer(initial, cost + COSTS[KEEP] + extra, edits, KEEP)
        return out


class Path(NamedTuple):
    """The cheapest edits of some turns between two states."""

    start: str
    end: str
    cost: int
    audit: str


def paths_of(best: dict[str, Best]) -> list[Path]:
    return [Path(start, end, cost, edits.text()) for start, ends in best.items() for end, (cost, edits) in ends.items()]


def _cheapest(paths: Iterable[Path]) -> list[Path]:
    kept: dict[tuple[str, str], Path] = {}
    for path in paths:
        held = kept.get(path[:2])
        if held is None or path[2:] < held[2:]:
            kept[path[:2]] = path
    return list(kept.values())


def joined(parts: list[list[Path]]) -> list[Path]:
    """The cheapest edits over neighbouring parts of a conversation."""
    while len(parts) > 1:  # in pairs, so that long conversations are not copied part by part
        pairs = [_cheapest(Path(a.start, b.end, a.cost + b.cost, a.audit + b.audit)
                           for a in left for b in right if a.end == b.start) for left, right in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(parts) // 2 * 2:]
    return parts[0]


def finished(paths: list[Path]) -> tuple[int, str]:
    """Cost and audit of the whole conversation, which ends empty or with an answer."""
    ends = [p for p in paths if p.start == ""]
    ends += [Path("", NEXT[p.end], p.cost + COSTS[INSERT], p.audit + INSERT) for p in ends]
    return min((p.cost, p.audit) for p in ends if p.end in ("", "a"))


def apply_edit(edit: str, state: str, role: str = "", text: str = "") -> tuple[str, str, str]:
    """The new state, and the role and text of the turn that the edit leaves."""
    if edit == KEEP:
        return role[:1], role, text
    state = NEXT[state]
    return state, {"u": "user", "a": "assistant"}[state], text
