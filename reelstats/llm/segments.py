"""Per-process memory of what a split-pattern tokenizer makes of recurring pieces of text.

Split patterns of the byte-level BPE family never join text across a single space
between two visible characters: the space always opens the next piece. Nor do they
join a line break, or full stops and commas, to the letters beside them. Texts can
so be cut there, and what a part turns into does not depend on its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable


def atoms(segment: str) -> list[str]:
    """Cuts a segment (a space and visible text) where every such pattern has a boundary."""
    lines = segment.split("\n")
    if any(not x or x[-1].isspace() or (k and x[0].isspace()) for k, x in enumerate(lines)):
        return [segment]
    out = []
    for line in lines:
        if out:
            out.append("\n")
        stem = line.rstrip(".,")
        out += [stem, line[len(stem) :]] if len(stem) < len(line) and stem.lstrip(" ").isalpha() else [line]
    return out


class SegmentMemo:
    """Values of texts, made of the values of their parts, each distinct part worked out once.

    ``compute`` gets a list of strings and returns a value for each (never None);
    ``combine`` joins a list of values. At most ``limit`` parts are remembered; the
    memory starts afresh when full, which changes the time taken and never a result.
    """

    def __init__(self, compute: Callable[[list[str]], list], combine: Callable[[list], object], limit: int = 500_000):
        self.compute, self.combine, self.limit = compute, combine, limit
        self.words: dict[str, object] = {}  # by the segment without the space before it
        self.parts: dict[str, object] = {}

    def value(self, text: str):
        """The value of a whole text."""
        head, *rest = text.split(" ")
        found = list(map(self.words.get, rest))
        missing = {p for p, v in zip(rest, found) if v is None} if None in found else ()
        if head[-1:].isspace() and rest or any(not p or p[0].isspace() or p[-1].isspace() for p in missing):
            return self.compute([text])[0]  # runs of white space: only the whole text tells
        cut = {p: atoms(" " + p) for p in missing}
        start = atoms(head)
        self._learn({a for x in [*cut.values(), start] for a in x})
        part = self.parts.__getitem__
        new = {p: part(x[0]) if len(x) == 1 else self.combine(list(map(part, x))) for p, x in cut.items()}
        if len(self.words) + len(new) > self.limit:
            self.words.clear()
        self.words.update((p, v) for p, v in new.items() if len(p) < 30)
        if new:
            found = [new[p] if v is None else v for p, v in zip(rest, found)]
        return self.combine([*map(part, start), *found])

    def _learn(self, wanted: set[str]) -> None:
        if unknown := [a for a in wanted if a not in self.parts]:
            if len(self.parts) + len(unknown) > self.limit:
                self.parts.clear()
                unknown = list(wanted)
            self.parts.update(zip(unknown, self.compute(unknown)))
