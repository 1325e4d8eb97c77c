"""Count greedy WordPiece tokens in linear time using the automaton of Song et al. (2021).

Greedy longest-match tokenization normally backtracks after each piece. Here each node of the
vocabulary trie stores the number of pieces emitted on a mismatch and a failure link to the node
for the remaining bytes, so no byte is read twice and no piece is materialized.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featurecast.llm.batches import map_texts
from featurecast.llm.words import flatten_strings

ROOT, NO_LINK = 0, -1

# Each distinct word is tokenized once per batch, so larger batches save more repeated work.
WORD_SLICE_BYTES = 2**23


@dataclass(frozen=True)
class PieceAutomaton:
    """A trie with edges keyed by ``node << 8 | byte``, failure links and popped-piece counts."""

    edges: dict[int, int]
    failure: list[int]
    popped: list[int]

    @classmethod
    def build(cls, pieces: Iterable[bytes]) -> "PieceAutomaton":
        """Build the automaton. Word-initial pieces start with a space; the rest continue a word."""
        pieces = set(pieces)
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        nodes = {b"": ROOT}
        edges = {}
        failure = [NO_LINK]
        popped = [0]
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            parent, byte = nodes[prefix[:-1]], prefix[-1]
            nodes[prefix] = edges[parent << 8 | byte] = len(failure)
            if prefix in pieces:
                link, count = ROOT, 1
            else:
                link, count = failure[parent], popped[parent]
                while link != NO_LINK and link << 8 | byte not in edges:
                    link, count = failure[link], count + popped[link]
                link = edges.get(link << 8 | byte, NO_LINK)
            failure.append(link)
            popped.append(count)
        return cls(edges, failure, popped)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        get_child = self.edges.get
        failure = self.failure
        popped = self.popped
        node, total = ROOT, 0
        for byte in b" " + word:
            while (child := get_child(node << 8 | byte)) is None:
                node, total = failure[node], total + popped[node]
                if node == NO_LINK:
                    return 0
            node = child
        while node > ROOT:
            node, total = failure[node], total + popped[node]
        return total if node == ROOT else 0


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on Unicode whitespace and may have any length. A word that cannot be tokenized
    is unknown and counts as one token. Use ``vocabularies.load_word_pieces`` to read ``pieces``
    from a file. All counts are 0 for a null or empty text. Rows with null or duplicate ids are all
    counted, other columns are ignored, and empty input returns no rows.
    """
    automaton = PieceAutomaton.build(pieces)

    def count_batch(texts):
        words, text_ids = flatten_strings(pc.utf8_split_whitespace(texts))
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        n_pieces = np.fromiter(
            map(automaton.count, encoded.dictionary.to_pylist()), np.int64
        )
        n_pieces = n_pieces[encoded.indices.to_numpy()]
        weights = (None, np.maximum(n_pieces, 1), n_pieces == 0)
        return [
            np.bincount(text_ids, weight, len(texts)).astype(np.int64)
            for weight in weights
        ]

    schema = "n_words long, n_tokens long, n_unknown long"
    return map_texts(
        docs.select("doc_id", "text"), count_batch, schema, WORD_SLICE_BYTES
    )
