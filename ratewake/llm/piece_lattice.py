"""Segmentation lattice over a SentencePiece vocabulary."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ratewake.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    mix64,
    lengths_to_offsets,
    pack_binary,
    ranges,
)
from ratewake.llm.words import Words

_SPACE_MARK = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# End-of-word sentinel. This byte never occurs in UTF-8, so no piece can match across it.
_STOP = 0xFF
# Log-probability penalty for byte and unknown pieces relative to the rarest piece, in nats.
_FALLBACK_PENALTY = 10.0


class _Trie:
    """Byte trie for common-prefix search. Each state stores all pieces that are prefixes of it.

    Out-of-vocabulary characters fall back to byte pieces if available, else to the unknown piece.
    """

    def __init__(self, pieces: dict[bytes, int], byte_pieces: list[int], unk_id: int):
        prefixes = {
            piece[:size] for piece in pieces for size in range(2, len(piece) + 1)
        }
        state_texts = [bytes([byte]) for byte in range(256)] + sorted(prefixes)
        states = {text: state for state, text in enumerate(state_texts)}
        self._moves = pd.Index(
            [states[text[:-1]] << 8 | text[-1] for text in state_texts[256:]]
        )

        def find_prefix_matches(text: bytes) -> list[tuple[int, int]]:
            char_len = 1 + (text[0] >= 0xC0) + (text[0] >= 0xE0) + (text[0] >= 0xF0)
            candidates = (text[:size] for size in range(len(text), 0, -1))
            matches = [
                (pieces[prefix], len(prefix))
                for prefix in candidates
                if prefix in pieces
            ]
            if text[:char_len] not in pieces:
                matches.append(
                    (byte_pieces[text[0]], 1) if byte_pieces else (unk_id, char_len)
                )
            return matches

        by_state = [find_prefix_matches(text) for text in state_texts]
        self._offsets = lengths_to_offsets([len(matches) for matches in by_state])
        self._pieces, self._lengths = np.array(
            [m for matches in by_state for m in matches]
        ).T.copy()

    def match(self, data: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return offsets, ids and byte lengths of the matches at each position, longest first."""
        final_states = data.take(positions).astype(np.int64)
        active = np.arange(len(positions))
        states = final_states
        while len(active):
            positions = positions + 1
            transitions = self._moves.get_indexer(states << 8 | data.take(positions))
            hits = np.flatnonzero(transitions >= 0)
            active = active.take(hits)
            positions = positions.take(hits)
            states = transitions.take(hits) + 256
            final_states[active] = states
        starts = self._offsets.take(final_states)
        counts = self._offsets.take(final_states + 1) - starts
        entries = ranges(starts, counts)
        return (
            lengths_to_offsets(counts),
            self._pieces.take(entries),
            self._lengths.take(entries),
        )


class Vocabulary:
    """The pieces of a SentencePiece model, with their log probabilities.

    A unigram model stores log probabilities. A BPE model stores only its merge order, so piece
    probabilities are derived from merge rank using Zipf's law. No training is involved.
    """

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        spellings = [_piece_to_bytes(processor, piece) for piece in ids]
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        normal_ids = [
            p
            for p in ids
            if not (processor.is_unused(p) or any(f(p) for f in special_checks))
        ]
        byte_pieces = [piece for piece in ids if processor.is_byte(piece)]

        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.arange(len(normal_ids)) + 10.0)
            scores -= np.logaddexp.reduce(scores)
        self.log_probs = np.full(len(ids), scores.min() - _FALLBACK_PENALTY)
        self.log_probs[normal_ids] = scores
        self.spellings = pa.array(spellings, pa.binary())
        self.adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._apart = np.ones((256, 256), bool)
        self._apart[:, _CONTINUATION_BYTES] = False
        for pair in {
            pair for piece in normal_ids for pair in pairwise(spellings[piece])
        }:
            self._apart[pair] = False
        self._unknown = processor.unk_id()
        self.trie = _Trie(
            {spellings[p]: p for p in normal_ids}, byte_pieces, self._unknown
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization and replace its space marker with plain spaces."""
        normalized = [
            self._processor.normalize(text or "") for text in texts.to_pylist()
        ]
        return pc.replace_substring(pa.array(normalized, pa.string()), _SPACE_MARK, " ")

    def sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: character boundaries that no piece can span."""
        return self._apart.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def merge_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown pieces within each text into one, as SentencePiece does."""
        unk_positions = np.flatnonzero(ids == self._unknown)
        redundant = np.setdiff1d(
            unk_positions[1:][np.diff(unk_positions) == 1], offsets
        )
        return np.delete(ids, redundant), offsets - np.searchsorted(redundant, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to text, replacing invalid UTF-8 with U+FFFD."""
        data, bounds = get_byte_buffers(self.spellings.take(ids))
        prefix = b" " if self.adds_space else b""
        raw_texts = pack_binary(data, bounds[offsets]).to_pylist()
        texts = [
            text.removeprefix(prefix).decode(errors="replace") for text in raw_texts
        ]
        return pa.array(texts, pa.string())


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    if processor.is_byte(piece_id):
        return bytes([int(processor.id_to_piece(piece_id)[1:-1], 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()


@dataclass(frozen=True)
class Paths:
    """One lattice path per text, stored in ``edges`` starting at ``offsets[text]``."""

    edges: np.ndarray
    offsets: np.ndarray


class Lattice:
    """All segmentations of a batch of texts, weighted by piece probabilities raised to ``alpha``.

    Texts are split into words wherever no piece can span two adjacent bytes, including in scripts
    without spaces. A text's lattice is the concatenation of its word lattices. Each node represents
    a word suffix and is shared by all words with that suffix. Its outgoing edges, starting at
    ``first_edge[node]``, are the pieces that match a prefix of the suffix. ``log_prob`` is an
    edge's log probability conditioned on its source node. It includes the exact probability mass
    of all continuations, so a path's probability is the product of its edge probabilities.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        data, self.bounds = get_byte_buffers(vocabulary.normalize(texts))
        self._words = words = Words.cut(data, self.bounds, vocabulary.sure_cuts(data))
        codes, unique_indices = words.distinct()
        word_bytes, bounds = get_byte_buffers(words.strings(unique_indices))
        word_bytes = np.insert(word_bytes, bounds[1:], _STOP)
        stops = bounds[1:] + np.arange(len(unique_indices))
        self._stops = stops.take(codes)
        self._node_at, positions, levels = _index_shared_suffixes(
            word_bytes, stops, np.diff(bounds)
        )

        self.first_edge, pieces, self.length = vocabulary.trie.match(
            word_bytes, positions
        )
        self.piece = pieces.astype(np.int32)
        degrees = np.diff(self.first_edge)
        self._source = np.repeat(np.arange(len(positions), dtype=np.int32), degrees)
        self._target = self._node_at.take(np.repeat(positions, degrees) + self.length)
        self.log_prob = (alpha * vocabulary.log_probs).take(pieces)
        backward_scores = np.zeros(len(positions) + 1)
        for begin, end in pairwise(levels):
            edges = slice(self.first_edge[begin], self.first_edge[end])
            edge_scores = self.log_prob[edges] + backward_scores.take(
                self._target[edges]
            )
            log_mass = np.logaddexp.reduceat(
                edge_scores, self.first_edge[begin:end] - edges.start
            )
            backward_scores[begin:end] = log_mass
            self.log_prob[edges] = edge_scores - np.repeat(log_mass, degrees[begin:end])
        self._chance = np.exp(self.log_prob)
        self._chance[self.first_edge[1:] - 1] = np.inf

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``."""
        node = self._source.item(edge)
        return range(self.first_edge.item(node), self.first_edge.item(node + 1))

    def complete(self, prefixes: list[list[int] | None], seeds: np.ndarray) -> Paths:
        """Sample a completion of each text's path prefix. A None prefix yields an empty path."""
        words = self._words
        prefix_edges = np.array(
            [edge for prefix in prefixes for edge in prefix or ()], np.int64
        )
        counts = np.array([len(prefix or ()) for prefix in prefixes], np.int64)
        byte_offsets = lengths_to_offsets(self.length[prefix_edges])
        edge_offsets = lengths_to_offsets(counts)
        shift = self.bounds[:-1] - byte_offsets[edge_offsets[:-1]]
        edge_at = np.full(len(words.data), -1, np.int32)
        edge_at[np.repeat(shift, counts) + byte_offsets[:-1]] = prefix_edges

        has_prefix = [prefix is not None for prefix in prefixes]
        resume_pos = np.where(
            has_prefix, shift + byte_offsets[edge_offsets[1:]], self.bounds[1:]
        )
        pos = np.maximum(words.starts, np.repeat(resume_pos, words.counts))
        base_states = seeds - self.bounds[:-1].view(np.uint64) * GOLDEN_GAMMA
        state = (
            np.repeat(base_states, words.counts) + pos.view(np.uint64) * GOLDEN_GAMMA
        )
        node = self._node_at.take(self._stops - (words.ends - pos).clip(min=0))
        while len(active := np.flatnonzero(node >= 0)):
            state = mix64(state.take(active))
            pos = pos.take(active)
            edge = self._choose(
                node.take(active), (state >> np.uint64(11)).view(np.int64) * 2.0**-53
            )
            edge_at[pos] = edge
            node = self._target.take(edge)
            pos = pos + self.length.take(edge)
        positions = np.flatnonzero(edge_at >= 0)
        return Paths(
            edge_at.take(positions).astype(np.int64),
            np.searchsorted(positions, self.bounds),
        )

    def _choose(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample edges by inverse CDF, longest first; a node's last edge gets any residual mass."""
        edges = self.first_edge.take(nodes)
        uniform -= self._chance.take(edges)
        pending = np.flatnonzero(uniform >= 0)
        uniform = uniform.take(pending)
        candidates = edges.take(pending)
        while len(pending):
            edges[pending] = candidates = candidates + 1
            uniform -= self._chance.take(candidates)
            active = np.flatnonzero(uniform >= 0)
            pending = pending.take(active)
            uniform = uniform.take(active)
            candidates = candidates.take(active)
        return edges


def _index_shared_suffixes(
    data: np.ndarray, stops: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Assign node ids to distinct suffixes, shortest first, so nodes depend only on earlier ones.

    Returns the node at each byte position (-1 at an end-of-word sentinel), a representative
    position for each node, and the first node id for each suffix length.
    """
    longest_first = stops[np.argsort(-sizes, kind="stable")]
    node_at = np.full(len(data), -1)
    positions = np.empty(len(data), np.int64)
    levels = [0]
    nodes = np.zeros(len(stops), np.int64)
    for length, count in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))[:-1], 1):
        suffix_starts = longest_first[:count] - length
        codes, distinct = pd.factorize(nodes[:count] << 8 | data.take(suffix_starts))
        nodes = codes + levels[-1]
        node_at[suffix_starts], positions[nodes] = nodes, suffix_starts
        levels.append(levels[-1] + len(distinct))
    return node_at, positions[: levels[-1]], levels
