"""SentencePiece encoding and decoding, and sampling of distinct segmentations for subword regularisation.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples them without replacement
(Kool, van Hoof and Welling, 2019). An A-star search finds that top k without enumerating the rest (Maddison, Tarlow and
Minka, 2014). Its agenda is a priority queue of sets of segmentations, each keyed by its maximum perturbed score. That
score is exact, so the best set yields the next sample without backtracking, and the branches not taken are enqueued.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from shelfcast.llm.arrays import (
    offsets_from_lengths,
    to_binary_array,
    flatten_bytes,
    to_list_array,
)
from shelfcast.llm.piece_lattice import Lattice, PieceTrie
from shelfcast.llm.tasks import (
    Batches,
    map_batches,
    ship_library,
    split_text_batches,
    sanitize_text,
    with_text_columns,
)
from shelfcast.llm.tokenization import (
    SentencePieceTokenizer,
    load_tokenizer,
    with_leading_space,
)

DEFAULT_NUM_SAMPLES = 3

_SAMPLE_SCHEMA = "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"
_NO_EDGES = np.zeros(0, np.int32)


def encode(docs_df: DataFrame, model_file: str) -> DataFrame:
    """Add or replace ``ids``, the standard SentencePiece encoding of the full ``text``. Null and empty texts have no ids."""
    return with_text_columns(
        docs_df, "text", _encode_texts, load_tokenizer(model_file), "ids array<int>"
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Add or replace ``text``, decoded from ``ids``.

    A null list decodes to an empty string. Null, out-of-vocabulary and control piece ids are skipped, and invalid
    UTF-8 bytes become replacement characters.
    """
    ship_library(df.sparkSession)
    piece_bytes_broadcast = df.sparkSession.sparkContext.broadcast(
        _build_piece_bytes(load_tokenizer(model_file))
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_ids(piece_bytes_broadcast.value, ids)

    return df.withColumn(
        "text", make_valid_utf8(arrow_udf(decode_batch, "binary")("ids").cast("string"))
    )


def sample_segmentations(
    docs_df: DataFrame,
    model_file: str,
    num_samples: int = DEFAULT_NUM_SAMPLES,
    alpha: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Sample ``num_samples`` distinct segmentations of each full ``text``, or all of them if it has fewer.

    A segmentation's probability is proportional to the product of its pieces' probabilities to the power ``alpha``.
    Returns ``doc_id``, ``sample`` (zero-based, in sampling order), ``ids``, ``log_probability``, ``round_trip``
    (whether the ids decode to the text) and ``log_inclusion`` (the log inclusion probability). Weighting each sample
    by its probability divided by its inclusion probability gives unbiased estimates.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so it is deterministic across retries, partitioning and
    duplicate rows. A null id is treated as a regular key. A null or empty text has a single empty segmentation. Other
    columns are ignored.
    """
    if num_samples < 1:
        raise ValueError("at least one sample must be drawn")
    tokenizer = load_tokenizer(model_file)
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (PieceTrie.of(tokenizer, alpha), _build_piece_bytes(tokenizer))
    )

    def sample_batches(batches: Batches) -> Batches:
        trie, piece_bytes = vocab_broadcast.value
        for batch in split_text_batches(batches):
            lattice = Lattice.of(with_leading_space(batch["text"]), trie)
            samples = search_top_segmentations(
                lattice, batch["key"].to_numpy().view(np.uint64), num_samples
            )
            text_indices, sample_indices, paths, log_probability, log_inclusion = map(
                list, zip(*samples, strict=True)
            )
            ids = to_list_array(
                lattice.pieces.take(np.concatenate(paths)),
                offsets_from_lengths(np.array(list(map(len, paths)))),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "sample": pa.array(sample_indices, pa.int32()),
                    "ids": ids,
                    "log_probability": log_probability,
                    "log_inclusion": log_inclusion,
                    "round_trip": pc.equal(
                        _decode_ids(piece_bytes, ids),
                        batch["text"].cast(pa.large_binary()).take(text_indices),
                    ),
                }
            )

    doc_id = col("doc_id").cast("long")
    keyed_df = docs_df.select(
        doc_id, xxhash64(lit(seed), doc_id).alias("key"), sanitize_text("text")
    )
    return map_batches(keyed_df, sample_batches, _SAMPLE_SCHEMA)


class SegmentationSample(NamedTuple):
    """A sampled segmentation of one text in a lattice."""

    text: int
    number: int
    edges: np.ndarray
    log_probability: float
    log_inclusion: float


@dataclass(order=True)
class _SearchBranch:
    """The set of segmentations that start with the edges in ``prefix`` and whose next edge is not in ``barred``."""

    negated_value: float
    prefix: np.ndarray = field(compare=False)
    log_prefix: float = field(compare=False)
    barred: tuple[int, ...] = field(compare=False)


class _AStarSearch:
    """Gumbel-perturbed A-star search over a single non-empty text."""

    def __init__(self, lattice: Lattice, text: int, key: int) -> None:
        self.lattice, self.text = lattice, text
        self.random = np.random.default_rng(key)
        self.agenda = [_SearchBranch(-self.random.gumbel(), _NO_EDGES, 0.0, ())]
        self.found: list[tuple[np.ndarray, float]] = []

    def expand(self) -> tuple[_SearchBranch, int, int, int]:
        """Pop the best branch and extend it by the edge with the maximum perturbed score.

        Returns the child branch, and the word, byte position and node at which the edge ends.
        """
        lattice = self.lattice
        best = heapq.heappop(self.agenda)
        first_word = lattice.text_bounds[self.text]
        targets = lattice.targets[best.prefix]
        word = first_word + np.count_nonzero(targets < 0)
        node = (
            targets[-1]
            if len(targets) and targets[-1] >= 0
            else lattice.word_nodes[word]
        )
        edges = [edge for edge in lattice.edges_from(node) if edge not in best.barred]
        edge = edges.pop(
            int(
                np.argmax(
                    self.random.gumbel(size=len(edges)) + lattice.log_chances[edges]
                )
            )
        )
        if edges:
            log_remaining_mass = best.log_prefix + np.logaddexp.reduce(
                lattice.log_chances[edges]
            )
            self._add(
                best,
                log_remaining_mass + self.random.gumbel(),
                best.prefix,
                best.log_prefix,
                (*best.barred, edge),
            )
        prefix = np.append(best.prefix, np.int32(edge))
        position = lattice.word_starts[first_word] + lattice.lengths[prefix].sum(
            dtype=np.int64
        )
        child = _SearchBranch(
            best.negated_value, prefix, best.log_prefix + lattice.log_chances[edge], ()
        )
        return child, word, position, lattice.targets[edge]

    def record(
        self, branch: _SearchBranch, suffix: np.ndarray, num_remaining: int
    ) -> None:
        """Record the best path of ``branch``, completed by ``suffix``, and enqueue the alternative branches along it."""
        path = np.concatenate([branch.prefix, suffix])
        log_probs = self.lattice.log_chances.take(suffix)
        cumulative_log_probs = branch.log_prefix + np.cumsum(log_probs)
        self.found.append(
            (
                path,
                float(cumulative_log_probs[-1] if len(suffix) else branch.log_prefix),
            )
        )
        forks = np.flatnonzero(log_probs)
        prefix_log_probs = cumulative_log_probs[forks] - log_probs[forks]
        scores = prefix_log_probs + np.log(
            -np.expm1(log_probs[forks]) / self.random.standard_exponential(len(forks))
        )
        # Prune to the best num_remaining branches; the others can never reach the top of the queue.
        for index in np.argpartition(scores, -min(num_remaining, len(forks)))[
            -num_remaining:
        ]:
            depth = len(branch.prefix) + forks[index]
            self._add(
                branch,
                scores[index],
                path[:depth],
                prefix_log_probs[index],
                (int(path[depth]),),
            )

    def samples(self) -> list[SegmentationSample]:
        """Return the sampled segmentations, using the best score left in the queue as the inclusion threshold."""
        threshold = -self.agenda[0].negated_value if self.agenda else -math.inf
        return [
            SegmentationSample(
                self.text,
                index,
                path,
                log_probability,
                _gumbel_log_survival(log_probability - threshold),
            )
            for index, (path, log_probability) in enumerate(self.found)
        ]

    def _add(
        self,
        parent: _SearchBranch,
        score: float,
        prefix: np.ndarray,
        log_prefix: float,
        excluded: tuple,
    ) -> None:
        """Enqueue a branch, truncating its Gumbel ``score`` because no subset of ``parent`` can exceed its maximum."""
        heapq.heappush(
            self.agenda,
            _SearchBranch(
                np.logaddexp(parent.negated_value, -score), prefix, log_prefix, excluded
            ),
        )


def search_top_segmentations(
    lattice: Lattice, seeds: np.ndarray, num_samples: int
) -> list[SegmentationSample]:
    """Run the searches for all texts in lockstep, so that their paths are sampled in one vectorised traversal per round."""
    word_offsets = lattice.text_bounds
    byte_offsets = lattice.word_starts[word_offsets]
    is_empty = np.diff(word_offsets) == 0
    searches = [
        _AStarSearch(lattice, text, int(seeds[text]))
        for text in np.flatnonzero(~is_empty).tolist()
    ]
    uniforms = np.empty(byte_offsets[-1])
    for sample_index in range(num_samples):
        nodes = np.full_like(lattice.word_nodes, -1)
        positions = lattice.word_starts[:-1].copy()
        pending = []
        for search in (search for search in searches if search.agenda):
            branch, word, position, node = search.expand()
            remaining_words = slice(word + 1, word_offsets[search.text + 1])
            nodes[word], positions[word], nodes[remaining_words] = (
                node,
                position,
                lattice.word_nodes[remaining_words],
            )
            search.random.random(out=uniforms[position : byte_offsets[search.text + 1]])
            pending.append((search, branch))
        edges, edge_positions = lattice.descend(
            nodes[nodes >= 0], positions[nodes >= 0], uniforms
        )
        edge_offsets = np.searchsorted(edge_positions, byte_offsets)
        for search, branch in pending:
            search.record(
                branch,
                edges[edge_offsets[search.text] : edge_offsets[search.text + 1]],
                num_samples - sample_index,
            )
    empty_samples = [
        SegmentationSample(text, 0, _NO_EDGES, 0.0, 0.0)
        for text in np.flatnonzero(is_empty).tolist()
    ]
    return [
        *empty_samples,
        *(sample for search in searches for sample in search.samples()),
    ]


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that a Gumbel variable exceeds a threshold ``margin`` below its location."""
    return (
        float(margin)
        if margin < -30
        else math.log(-math.expm1(-math.exp(min(margin, 30))))
    )


def _encode_texts(tokenizer: SentencePieceTokenizer, texts: pa.Array) -> dict:
    return {"ids": to_list_array(*tokenizer.encode(texts))}


def _build_piece_bytes(tokenizer: SentencePieceTokenizer) -> pa.Array:
    """Build a lookup table from piece id to bytes, with a trailing empty entry for invalid ids."""
    return pa.array([*tokenizer.spellings, b""], pa.large_binary())


def _decode_ids(piece_bytes: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space that encoding adds."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    sentinel_id = len(piece_bytes) - 1
    content, offsets = flatten_bytes(
        piece_bytes.take(
            np.where((flat_ids >= 0) & (flat_ids < sentinel_id), flat_ids, sentinel_id)
        )
    )
    decoded = to_binary_array(
        content,
        offsets[offsets_from_lengths(ids.value_lengths().fill_null(0).to_numpy())],
    )
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )
