"""Segmentation lattices that represent every tokenization of a batch of texts under a SentencePiece vocabulary.

Texts are split into words wherever no piece can span two adjacent bytes. Each distinct word's lattice is built once.
A node is a (word, remaining byte count) pair, and an edge is a piece.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.llm.arrays import (
    offsets_from_lengths,
    to_binary_array,
    distinct,
    flatten_bytes,
)
from shelfcast.llm.tokenization import SentencePieceTokenizer

# Few nodes have more remaining bytes than this, so their edges are found in one batch instead of layer by layer.
_LAYERED_BYTES = 256
_ZIPF_OFFSET = 10


@dataclass(frozen=True)
class PieceTrie:
    """Byte-level trie of the pieces. State 0 is the root; ``steps`` indexes the others by parent state and byte."""

    steps: pd.Index
    pieces: np.ndarray
    byte_pieces: np.ndarray
    log_weights: np.ndarray
    # Whether a piece or a character can span each pair of bytes.
    joined: np.ndarray

    @classmethod
    def of(cls, tokenizer: SentencePieceTokenizer, alpha: float) -> PieceTrie:
        """Build the trie, weighting each piece by its probability to the power ``alpha``.

        A unigram model's scores are log probabilities. A BPE model only ranks its pieces, so Zipf's law is assumed.
        """
        processor = tokenizer.processor
        piece_ids = range(len(tokenizer.spellings))
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in piece_ids], np.float64
        )
        if np.array_equal(scores, np.rint(scores)):
            frequencies = 1 / (np.arange(len(piece_ids)) + _ZIPF_OFFSET)
            scores = np.log(frequencies / frequencies.sum())
        byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        scores[byte_pieces] = scores.min()

        transitions: dict[int, int] = {}
        piece_by_state: dict[int, int] = {}
        can_span = np.zeros((256, 256), bool)
        can_span[:, 0x80:0xC0] = True
        for piece_id, piece_bytes in enumerate(tokenizer.spellings):
            if (
                piece_bytes
                and not processor.is_byte(piece_id)
                and not processor.is_unused(piece_id)
            ):
                state = 0
                for byte in piece_bytes:
                    state = transitions.setdefault(
                        state << 8 | byte, len(transitions) + 1
                    )
                piece_by_state[state] = piece_id
                can_span[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        pieces = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )
        return cls(
            pd.Index(list(transitions)),
            pieces,
            byte_pieces,
            alpha * scores,
            can_span.ravel(),
        )


@dataclass(frozen=True)
class Lattice:
    """Lattices for a batch of texts, with the exact probability of each edge given its source node.

    Word occurrence ``i`` starts at byte ``word_starts[i]`` in node ``word_nodes[i]``, and ``text_bounds`` holds each
    text's word offsets. A node's edges form a linked list that starts at ``first_edges`` and follows ``next_edges``.
    """

    word_starts: np.ndarray
    word_nodes: np.ndarray
    text_bounds: np.ndarray
    first_edges: np.ndarray
    next_edges: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    # The target node of each edge, or -1 at the end of a word.
    targets: np.ndarray
    log_chances: np.ndarray
    # The total probability of the edges that follow each edge in its linked list.
    later_chances: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, trie: PieceTrie) -> Lattice:
        """Build the lattice by finding all edges and summing path weights backwards from the end of each word."""
        text_bytes, text_offsets = flatten_bytes(texts)
        word_starts = _find_word_starts(text_bytes, text_offsets, trie)
        words, inverse_indices = distinct(to_binary_array(text_bytes, word_starts))
        word_bytes, word_offsets = flatten_bytes(words)
        # Sort longest words first, so nodes with the same remaining byte count are contiguous and can be vectorised.
        order = np.argsort(-np.diff(word_offsets), kind="stable")
        word_lengths, word_ends = np.diff(word_offsets)[order], word_offsets[1:][order]
        layer_offsets = offsets_from_lengths(
            np.cumsum(np.bincount(word_lengths, minlength=1)[::-1])[::-1]
        )

        log_totals, first_edges = np.full(layer_offsets[-1], -np.inf), np.full(
            layer_offsets[-1], -1, np.int32
        )
        log_totals[: layer_offsets[1]] = 0
        length_dtype = np.min_scalar_type(word_lengths.max(initial=0))
        columns = [
            [np.zeros(0, dtype)]
            for dtype in (
                np.int32,
                np.int32,
                np.int32,
                length_dtype,
                np.int32,
                float,
                float,
            )
        ]
        edge_count = 0

        def add_edges(
            length: int,
            node: np.ndarray,
            target: np.ndarray,
            piece: np.ndarray,
            totals: np.ndarray,
        ) -> None:
            nonlocal edge_count
            log_weight, log_tail = (
                trie.log_weights[piece] + totals[target],
                log_totals[node],
            )
            next_node = np.where(target < layer_offsets[1], -1, target)
            edge = (
                node,
                first_edges[node],
                piece,
                length,
                next_node,
                log_weight,
                log_tail,
            )
            for column, values in zip(columns, edge, strict=True):
                column.append(np.full(len(node), values, column[0].dtype))
            log_totals[node] = (
                np.logaddexp(log_tail, log_weight) if length > 1 else log_weight
            )
            first_edges[node] = np.arange(edge_count, edge_count + len(node))
            edge_count += len(node)

        for remaining in range(1, min(len(layer_offsets) - 1, _LAYERED_BYTES + 1)):
            positions = (
                word_ends[: layer_offsets[remaining + 1] - layer_offsets[remaining]]
                - remaining
            )
            for length, word, piece in _match_pieces(
                trie, word_bytes, positions, remaining
            ):
                add_edges(
                    length,
                    layer_offsets[remaining] + word,
                    layer_offsets[remaining - length] + word,
                    piece,
                    log_totals,
                )
        if word_lengths.max(initial=0) > _LAYERED_BYTES:
            deep_edges = _find_deep_edges(trie, word_bytes, word_ends, layer_offsets)
            deep_totals = _fill_deep_log_totals(trie, deep_edges, log_totals)
            for edges in deep_edges:
                add_edges(*edges, deep_totals)

        sources, next_edges, pieces, lengths, targets, log_weights, log_tail = map(
            np.concatenate, columns
        )
        start_nodes = np.empty(len(words), np.int32)
        start_nodes[order] = layer_offsets[word_lengths] + np.arange(len(words))
        return cls(
            word_starts,
            start_nodes[inverse_indices],
            np.searchsorted(word_starts, text_offsets),
            first_edges,
            next_edges,
            pieces,
            lengths,
            targets,
            log_weights - log_totals[sources],
            np.exp(log_tail - log_totals[sources]),
        )

    def edges_from(self, node: int) -> list[int]:
        """Return the outgoing edges of ``node``."""
        edges = [int(self.first_edges[node])]
        while (edge := int(self.next_edges[edges[-1]])) >= 0:
            edges.append(edge)
        return edges

    def descend(
        self, nodes: np.ndarray, positions: np.ndarray, uniforms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample paths by edge probability from ``nodes``, at byte offsets ``positions``, to the ends of their words.

        ``uniforms`` holds one random number per byte. Returns the sampled edges, in text order, and their positions.
        """
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        while len(nodes):
            edges = self.first_edges.take(nodes)
            draws = uniforms.take(positions)
            pending = np.flatnonzero(draws < self.later_chances.take(edges))
            while len(pending):
                edges[pending] = self.next_edges.take(edges[pending])
                pending = pending[
                    draws[pending] < self.later_chances.take(edges[pending])
                ]
            sampled_edges[positions] = edges
            nodes = self.targets.take(edges)
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            positions = positions[active] + self.lengths.take(edges[active])
        positions = np.flatnonzero(sampled_edges >= 0)
        return sampled_edges[positions], positions


def _find_word_starts(
    text_bytes: np.ndarray, text_offsets: np.ndarray, trie: PieceTrie
) -> np.ndarray:
    is_boundary = np.ones(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = ~trie.joined.take(
        text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _find_deep_edges(
    trie: PieceTrie,
    word_bytes: np.ndarray,
    word_ends: np.ndarray,
    layer_offsets: np.ndarray,
) -> list[tuple]:
    """Return ``(length, nodes, targets, pieces)`` edge groups for nodes with over ``_LAYERED_BYTES`` bytes remaining."""
    nodes = np.arange(
        layer_offsets[_LAYERED_BYTES + 1], layer_offsets[-1], dtype=np.int32
    )
    remaining = np.searchsorted(layer_offsets, nodes, side="right") - 1
    word_indices = nodes - layer_offsets[remaining]
    edges = []
    for length, matched, pieces in _match_pieces(
        trie, word_bytes, word_ends[word_indices] - remaining, remaining[-1]
    ):
        in_bounds = remaining[matched] >= length
        matched = matched[in_bounds]
        targets = layer_offsets[remaining[matched] - length] + word_indices[matched]
        edges.append(
            (length, nodes[matched], targets.astype(np.int32), pieces[in_bounds])
        )
    return edges


def _fill_deep_log_totals(
    trie: PieceTrie, deep_edges: list[tuple], log_totals: np.ndarray
) -> np.ndarray:
    """Copy ``log_totals`` and fill in the deep nodes. This is sequential because each depends on earlier nodes."""
    _, *columns = zip(*deep_edges, strict=True)
    nodes, targets, pieces = map(np.concatenate, columns)
    order = np.argsort(nodes, kind="stable")
    totals = log_totals.tolist()
    sorted_columns = (nodes[order], targets[order], trie.log_weights[pieces[order]])
    for node, target, log_weight in zip(*map(memoryview, sorted_columns), strict=True):
        node_total = totals[node]
        edge_total = log_weight + totals[target]
        totals[node] = max(node_total, edge_total) + math.log1p(
            math.exp(-abs(node_total - edge_total))
        )
    return np.array(totals)


def _match_pieces(
    trie: PieceTrie, word_bytes: np.ndarray, positions: np.ndarray, max_bytes: int
) -> list[tuple]:
    """Find the pieces that start at ``positions``, as ``(length, indices into positions, piece ids)`` groups.

    A character without a piece of its own falls back to the byte piece for its first byte.
    """
    first_bytes = word_bytes[positions]
    char_lengths = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), side="right")[
        first_bytes
    ]
    needs_fallback = np.ones(len(positions), bool)
    active = np.arange(len(positions))
    states = np.zeros(len(positions), np.int64)
    matches = []
    for length in range(1, max_bytes + 1):
        states = (
            trie.steps.get_indexer(
                states << 8
                | word_bytes.take(positions[active] + length - 1, mode="clip")
            )
            + 1
        )
        valid = np.flatnonzero(states)
        if not len(valid):
            break
        active, states = active[valid], states[valid]
        pieces = trie.pieces[states]
        terminal = np.flatnonzero(pieces >= 0)
        matched = active[terminal]
        matches.append((length, matched, pieces[terminal]))
        needs_fallback[matched[char_lengths[matched] == length]] = False
    return [
        (
            1,
            np.flatnonzero(needs_fallback),
            trie.byte_pieces[first_bytes[needs_fallback]],
        ),
        *matches,
    ]
