"""Find maximal repetitions (runs) in a word sequence using its suffix automaton.

The suffixes that end at a word lie on one path of suffix links. Each state is coloured with the
position where its strings last ended. Appending a word recolours that whole path, which is the
*access* operation of a link-cut tree (Sleator and Tarjan, 1983): the path consists of an amortized
O(log n) single-colour segments. If a segment's strings last ended d words ago and the longest has
at least d words, then a square (tandem repeat) of period d ends at the current position.
"""

from collections.abc import Hashable, Iterator, Sequence

NOBODY, ROOT = 0, 1


def find_maximal_runs(words: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Return the start, length and smallest period of every maximal run of at least two periods.

    A segment's longest string cannot be extended to the left, which fixes the run's start. Its
    last occurrence is the nearest one, so the period is the smallest. Each following word that
    yields a square of the same start and period extends the run.
    """
    lengths, links, prefix_states = build_suffix_link_tree(words)
    paths, run_ends = ColouredPaths(links), {}
    for end, state in enumerate(prefix_states, start=1):
        for deepest, previous_end in paths.recolour(state, end):
            if previous_end and end - previous_end <= lengths[deepest]:
                run_ends[previous_end - lengths[deepest], end - previous_end] = end
    return ((start, end - start, period) for (start, period), end in run_ends.items())


def build_suffix_link_tree(
    words: Sequence[Hashable],
) -> tuple[list[int], list[int], list[int]]:
    """Return the state lengths, suffix links and state of each prefix (Blumer et al., 1985)."""
    lengths = [0, 0]
    links = [NOBODY, NOBODY]
    transitions = [{}, {}]
    prefix_states, last = [], ROOT
    for word in words:
        state, last = last, len(lengths)
        lengths.append(lengths[state] + 1)
        links.append(ROOT)
        transitions.append({})
        prefix_states.append(last)
        while state and word not in transitions[state]:
            transitions[state][word], state = last, links[state]
        if not state:
            continue
        target = links[last] = transitions[state][word]
        if lengths[target] > lengths[state] + 1:
            clone = len(lengths)
            lengths.append(lengths[state] + 1)
            links.append(links[target])
            transitions.append(transitions[target].copy())
            links[target] = links[last] = clone
            while state and transitions[state][word] == target:
                transitions[state][word], state = clone, links[state]
    return lengths, links, prefix_states


class ColouredPaths:
    """Link-cut tree whose preferred paths each have one colour and are stored as splay trees.

    The root of each splay tree stores the path's colour and its path-parent pointer.
    """

    def __init__(self, parents: Sequence[int]):
        self._up = list(parents)
        self._higher = [NOBODY] * len(parents)
        self._deeper = [NOBODY] * len(parents)
        self._colours = [0] * len(parents)

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Recolour the node-to-root path and return each segment's deepest node and old colour."""
        segments = []
        child = NOBODY
        colours = self._colours
        right = self._deeper
        while node:
            old_colour = colours[self._splay(node)]
            segments.append((node, old_colour))
            colours[right[node]], right[node] = old_colour, child
            child, node = node, self._up[node]
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> int:
        """Make a node the root of its splay tree, and return the former root."""
        parents = self._up
        left = self._higher
        right = self._deeper
        old_root = node
        while node in (left[parent := parents[node]], right[parent]):
            old_root = parent
            if parent in (left[grandparent := parents[parent]], right[grandparent]):
                old_root = grandparent
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == node)
                self._rotate(parent if is_zig_zig else node)
            self._rotate(node)
        return old_root

    def _rotate(self, node: int) -> None:
        parents = self._up
        same_side = self._higher
        opposite_side = self._deeper
        parent = parents[node]
        grandparent = parents[parent]
        if same_side[grandparent] == parent:
            same_side[grandparent] = node
        elif opposite_side[grandparent] == parent:
            opposite_side[grandparent] = node
        if opposite_side[parent] == node:
            same_side, opposite_side = opposite_side, same_side
        subtree = same_side[parent] = opposite_side[node]
        parents[subtree] = opposite_side[node] = parent
        parents[parent], parents[node] = node, grandparent
