"""Linear-time greedy WordPiece token counts, based on LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021).

Greedy tokenization takes the longest piece that starts a word, then the longest that continues it, and so on.
The vocabulary is stored as a byte-level trie. When the next byte has no edge, a failure link points to the node for
the suffix left after popping the longest matching pieces, and each node stores how many pieces are popped. Matching
never backtracks and never materializes the pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.corpus import doc_id
from slopewise.llm.support.spans import as_structs, find_words, sums, text_bytes
from slopewise.llm.support.tasks import broadcast, apply_text_udf
from slopewise.llm.tokenization import resolve_tokenizer_path

#: Prefix of word-initial pieces. All other pieces are continuations.
WORD_START = b" "
#: Words are matched in vectorized steps, one byte at a time, while at least this many are unfinished.
MIN_VECTORIZED_WORDS = 32

_ROOT, _STUCK = 0, -1


def count_tokens(docs: DataFrame, automaton: LongestMatchAutomaton) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words are delimited by ASCII whitespace and have no length limit. A word that cannot be tokenized counts as a
    single unknown token. Null and empty texts have zero counts. Each row is counted independently, even if its id is
    duplicated or null. Other columns are ignored, and empty input produces no rows.
    """
    automaton_bc = broadcast(docs.sparkSession, automaton)

    def count_batch(texts: pa.Array) -> pa.Array:
        data, bounds = text_bytes(texts)
        starts, ends, word_bounds = find_words(data, bounds)
        n_pieces = automaton_bc.value.count_pieces(data, starts, ends)
        n_unknown = sums(n_pieces == 0, word_bounds)
        return as_structs(
            n_words=np.diff(word_bounds),
            n_tokens=sums(n_pieces, word_bounds) + n_unknown,
            n_unknown=n_unknown,
        )

    counts = apply_text_udf(count_batch, "n_words long, n_tokens long, n_unknown long")
    return docs.select(doc_id(), counts.alias("counts")).select(
        "doc_id", F.col("counts.*")
    )


def read_pieces(vocabulary_file: str | None = None) -> list[bytes]:
    """Read the pieces from a WordPiece ``vocab.txt``, or from a WordPiece or byte-level ``tokenizers`` file."""
    path = resolve_tokenizer_path(vocabulary_file)
    content = path.read_text(encoding="utf-8")
    if path.suffix != ".json":
        return to_word_pieces(content.split("\n"))
    model = json.loads(content)["model"]
    if model["type"] == "WordPiece":
        return to_word_pieces(model["vocab"], model["continuing_subword_prefix"])
    if (
        model["type"] != "BPE"
        or model.get("end_of_word_suffix")
        or model.get("byte_fallback")
    ):
        raise ValueError(
            f"{path} holds neither word pieces nor byte-level tokens that mark the start of a word"
        )
    # Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_decoder = dict(enumerate(sorted(set(range(256)).difference(printable)), 256))
    return [token.translate(byte_decoder).encode("latin-1") for token in model["vocab"]]


def to_word_pieces(tokens: Iterable[str], subword_prefix: str = "##") -> list[bytes]:
    """Convert tokens that mark continuations with ``subword_prefix`` to pieces that mark word starts instead."""
    return [
        (
            token.removeprefix(subword_prefix).encode()
            if token.startswith(subword_prefix)
            else WORD_START + token.encode()
        )
        for token in tokens
        if token
    ]


class LongestMatchAutomaton:
    """An array-backed vocabulary trie with failure links.

    Nodes are numbered breadth-first in byte order, so a node's children are consecutive. Its 256 possible edges are
    stored as four 64-bit masks, and a child is located by a popcount of the mask bits below its own.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        pieces = set(pieces)
        prefixes = {
            piece[:size]
            for piece in pieces | {WORD_START}
            for size in range(len(piece) + 1)
        }
        paths = sorted(prefixes, key=lambda path: (len(path), path))
        node_by_path = {path: node for node, path in enumerate(paths)}
        edges = [0] * 4 * len(paths)
        links = [_STUCK]
        pop_counts = [0]
        final_counts = [0]

        for path in paths[1:]:
            parent, byte = node_by_path[path[:-1]], path[-1:]
            edges[4 * parent + (path[-1] >> 6)] |= 1 << (path[-1] & 63)
            if path in pieces:
                link, n_pops = _ROOT, 1
            else:
                link, n_pops = links[parent], pop_counts[parent]
                while link != _STUCK and paths[link] + byte not in node_by_path:
                    link, n_pops = links[link], n_pops + pop_counts[link]
                link = link if link == _STUCK else node_by_path[paths[link] + byte]
            links.append(link)
            pop_counts.append(n_pops)
            final_counts.append(
                n_pops + final_counts[link]
                if link == _ROOT or link != _STUCK and final_counts[link]
                else 0
            )

        self.start = node_by_path[WORD_START]
        self.edges = np.array(edges, np.uint64)
        degrees = np.bitwise_count(self.edges)
        self.first_child = (1 + np.cumsum(degrees) - degrees).astype(np.int32)
        self.links = np.array(links, np.int32)
        self.popped = np.array(pop_counts, np.int32)
        #: Number of pieces left to count when a word ends at each node, or 0 if the remainder cannot be tokenized.
        self.closing = np.array(final_counts, np.int32)

    def count_pieces(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the number of pieces in each word, or 0 for a word that cannot be tokenized."""
        totals = np.zeros(len(starts), np.int64)
        word_ids = np.arange(len(starts))
        positions = starts
        nodes = np.full(len(starts), self.start)
        counts = np.zeros(len(starts), np.int64)
        while len(word_ids) >= MIN_VECTORIZED_WORDS:
            has_edge, children = self._child(nodes, data[positions])
            counts = counts + self.popped[nodes] * ~has_edge
            nodes = np.where(has_edge, children, self.links[nodes])
            positions = positions + has_edge
            finished = positions == ends[word_ids]
            final_counts = self.closing[nodes[finished]]
            totals[word_ids[finished]] = (counts[finished] + final_counts) * (
                final_counts > 0
            )
            active = np.flatnonzero(~finished & (nodes != _STUCK))
            word_ids = word_ids[active]
            positions = positions[active]
            nodes = nodes[active]
            counts = counts[active]
        for word_id, position, node, count in zip(
            word_ids, positions, nodes, counts, strict=True
        ):
            totals[word_id] = self._finish(
                data[position : ends[word_id]].tobytes(), int(node), int(count)
            )
        return totals

    def _finish(self, suffix: bytes, node: int, count: int) -> int:
        """Finish counting one long word with a scalar loop, which is faster than NumPy on very small arrays."""
        edges, first_child, links, pop_counts = map(
            memoryview, (self.edges, self.first_child, self.links, self.popped)
        )
        for byte in suffix:
            mask_offset, bit = byte >> 6, 1 << (byte & 63)
            while not edges[4 * node + mask_offset] & bit:
                node, count = links[node], count + pop_counts[node]
                if node == _STUCK:
                    return 0
            node = (
                first_child[4 * node + mask_offset]
                + (edges[4 * node + mask_offset] & (bit - 1)).bit_count()
            )
        return count + int(self.closing[node]) if self.closing[node] else 0

    def _child(
        self, node: np.ndarray, byte: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each node has an edge for its byte, and the child node where it does."""
        mask_index = 4 * node + (byte >> 6)
        bit = np.uint64(1) << (byte & 63)
        edges = self.edges[mask_index]
        return edges & bit != 0, self.first_child[mask_index] + np.bitwise_count(
            edges & (bit - np.uint64(1))
        )
