"""Learning a probabilistic automaton from example strings.

The examples form a prefix tree with counts.  States are then merged, breadth
first, whenever their counts of endings and next characters, and those of the
states behind them, agree within Hoeffding's bound.  What stays is a compact
model of the strings' format.
"""

from __future__ import annotations

import math

UNSEEN = math.log(1e-5)


class FormatAutomaton:
    """States as parallel lists: visits, endings, and {character: [state, count]}."""

    def __init__(self, examples: list[str], alpha: float = 0.01) -> None:
        self.visits, self.endings, self.next = [0], [0], [{}]
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        for text in examples:
            self._add(text)
        self._merge_states()
        self._logs = [self._log_row(s) for s in range(len(self.visits))]

    def _add(self, text: str) -> None:
        state = 0
        self.visits[0] += 1
        for char in text:
            step = self.next[state].get(char)
            if step is None:
                step = self.next[state][char] = [len(self.visits), 0]
                self.visits.append(0)
                self.endings.append(0)
                self.next.append({})
            step[1] += 1
            state = step[0]
            self.visits[state] += 1
        self.endings[state] += 1

    def _agree(self, a: int, b: int) -> bool:
        """Whether two states, and all pairs of states they lead to, look alike."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            room = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if room >= 1:
                continue  # too few examples to tell apart, here and further on
            if abs(self.endings[a] / n - self.endings[b] / m) > room:
                return False
            x, y = self.next[a], self.next[b]
            for char in x.keys() | y.keys():
                i, j = x.get(char), y.get(char)
                if abs((i[1] if i else 0) / n - (j[1] if j else 0) / m) > room:
                    return False
                if i and j and i[0] != j[0]:
                    pairs.append((i[0], j[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and those behind it."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            self.visits[into] += self.visits[tree]
            self.endings[into] += self.endings[tree]
            for char, (state, count) in self.next[tree].items():
                if step := self.next[into].get(char):
                    step[1] += count
                    todo.append((step[0], state))
                else:
                    self.next[into][char] = [state, count]

    def _open_edge(self, kept: dict[int, None]) -> tuple[int, str] | None:
        """The first edge that leads from the kept states into the tree."""
        return next(((s, c) for s in kept for c, step in sorted(self.next[s].items()) if step[0] not in kept), None)

    def _merge_states(self) -> None:
        kept = {0: None}
        while edge := self._open_edge(kept):
            step = self.next[edge[0]][edge[1]]
            alike = next((state for state in kept if self._agree(state, step[0])), None)
            if alike is None:
                kept[step[0]] = None
            else:
                old, step[0] = step[0], alike
                self._fold(alike, old)
        number = {state: i for i, state in enumerate(kept)}
        self.visits, self.endings = [self.visits[s] for s in kept], [self.endings[s] for s in kept]
        self.next = [{c: [number[s], n] for c, (s, n) in self.next[k].items()} for k in kept]

    def _log_row(self, state: int) -> dict[str, tuple[int, float]]:
        total = self.visits[state]
        return {c: (s, math.log(n / total)) for c, (s, n) in self.next[state].items()}

    def log_likelihood(self, text: str) -> float:
        """Of the characters of ``text``, each given those before it; an unseen
        one costs UNSEEN and leaves the state as it is."""
        state, total = 0, 0.0
        for char in text:
            state, log = self._logs[state].get(char, (state, UNSEEN))
            total += log
        return total
