"""Sample distinct SentencePiece segmentations and decode piece ids back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k of
them without replacement (Kool, van Hoof and Welling, 2019). A* search finds those k without
enumerating the rest (Maddison, Tarlow and Minka, 2014). Each priority queue entry is a set of
lattice paths, ranked by its maximum perturbed score, which is itself Gumbel-distributed with the
set's log mass as its location.
"""

import heapq
import math
import os
import random
from collections.abc import Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from ratewake.llm.arrays import (
    to_list_array,
    null_unless,
    lengths_to_offsets,
    segment_sums,
)
from ratewake.llm.frames import (
    SLICE_BYTES,
    Columns,
    map_texts,
    quoted_col,
    broadcast_model,
)
from ratewake.llm.piece_lattice import Lattice, Vocabulary

RESULT_COLUMNS = (
    "sample int, ids array<int>, n_tokens long, log_prob double, log_inclusion double, "
    "round_trip boolean"
)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return Vocabulary(Path(path).read_bytes())


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    num_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample ``num_samples`` distinct segmentations of each full text, without a shuffle.

    Returns ``id_col``, the ``keep`` columns, ``sample`` (zero-based, in sampling order), ``ids``,
    ``n_tokens``, the segmentation's ``log_prob``, and ``log_inclusion``, its log inclusion
    probability given the highest unsampled score. ``exp(log_prob - log_inclusion)`` is its
    importance weight in an unbiased estimator. ``round_trip`` is true if the ids decode to the
    exact input, which holds unless the model normalizes the text or it contains the space marker
    U+2581. A smaller ``alpha`` gives more diverse segmentations.

    Sampling is seeded only by ``seed`` and the row id (which may be null), so results are
    deterministic across duplicate rows, retries and repartitioning. A text with fewer segmentations
    than requested returns them all, with ``log_inclusion`` 0. A null or empty text has a single
    segmentation with no ids. Result columns replace ``keep`` columns of the same name, and empty
    input produces empty output.
    """
    if num_samples < 1:
        raise ValueError("at least one sample is needed")
    vocab_bc = broadcast_model(docs.sparkSession, vocabulary)
    return map_texts(
        docs,
        {
            "text": quoted_col(text_col),
            "key": xxhash64(quoted_col(id_col).cast("string"), lit(seed)),
        },
        [id_col, *keep],
        RESULT_COLUMNS,
        lambda batch: _sample_batch(
            vocab_bc.value, batch["text"], batch["key"], num_samples, alpha
        ),
        SLICE_BYTES // 2,
    )


def decode_pieces(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each array of piece ids, returning the ``keep`` columns and ``text``.

    A null array decodes to null. Control pieces, null ids and out-of-vocabulary ids are
    skipped.
    """
    vocab_bc = broadcast_model(df.sparkSession, vocabulary)
    valid_ids = F.filter(
        quoted_col(ids_col),
        lambda piece: piece.between(0, len(vocabulary.spellings) - 1),
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["ids"]
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = vocab_bc.value.decode(ids.flatten().to_numpy(), offsets)
        return {"text": null_unless(ids.is_valid(), texts)}

    return map_texts(df, {"ids": valid_ids}, keep, "text string", decode_batch)


class _Search:
    """A* search over one text's segmentations, backed by a priority queue.

    Each entry, ``(-score, tie_breaker, path, depth, branch, log_prefix, log_suffix)``, represents
    paths that share their first ``depth`` edges with an emitted ``path``. If ``branch`` is set,
    they continue along that alternative edge. The best of them is distributed like an ordinary
    sample, so the lattice completes it, batched across all texts. If ``branch`` is None, they
    diverge from ``path`` at any later edge, and ``log_suffix`` is the log probability of not
    diverging.
    """

    def __init__(self, lattice: Lattice, key: int):
        self._lattice = lattice
        self.random = random.Random(key % 2**64)
        self._ties = count()
        self._agenda = [
            (-self._gumbel(0.0), next(self._ties), np.zeros(0), 0, [], 0.0, 0.0)
        ]

    def _gumbel(self, location: float) -> float:
        return location - math.log(-math.log(self.random.random() or 0.5))

    def next_prefix(self) -> list[int] | None:
        """Return the edge prefix of the next-best path, or None if no paths remain."""
        while self._agenda:
            neg_score, _, path, depth, branch, log_prefix, log_suffix = heapq.heappop(
                self._agenda
            )
            if branch is not None:
                self._open = (-neg_score, depth + len(branch), log_prefix)
                return path[:depth].tolist() + branch
            self._expand(-neg_score, path, depth, log_prefix, log_suffix)
        return None

    def _expand(
        self, score, path: np.ndarray, depth: int, log_prefix, log_suffix
    ) -> None:
        """Split a path set by next edge and sample child scores given a maximum of ``score``."""
        log_prob = self._lattice.log_prob
        path_edge = path.item(depth)
        children = []
        for edge in self._lattice.siblings(path_edge):
            log_extended = log_prefix + log_prob.item(edge)
            if edge != path_edge:
                children.append(
                    (self._gumbel(log_extended), depth, [edge], log_extended, 0.0)
                )
            elif _can_branch(
                path, depth + 1, log_remaining := log_suffix - log_prob.item(edge)
            ):
                log_mass = log_extended + _log_complement(log_remaining)
                children.append(
                    (
                        self._gumbel(log_mass),
                        depth + 1,
                        None,
                        log_extended,
                        log_remaining,
                    )
                )
        max_raw = max(children, default=[0])[0]
        for raw, *child in children:
            child_score = (
                score
                if raw == max_raw
                else _below(score, raw - _log_complement(raw - max_raw))
            )
            heapq.heappush(self._agenda, (-child_score, next(self._ties), path, *child))

    def emitted(self, path: np.ndarray, log_prob: float) -> None:
        """Requeue the remaining completions of the last prefix after ``path`` is emitted."""
        score, depth, log_prefix = self._open
        if _can_branch(path, depth, log_suffix := log_prob - log_prefix):
            next_score = _below(
                score, self._gumbel(log_prefix + _log_complement(log_suffix))
            )
            entry = (
                -next_score,
                next(self._ties),
                path,
                depth,
                None,
                log_prefix,
                log_suffix,
            )
            heapq.heappush(self._agenda, entry)

    def threshold(self) -> float:
        """Return the highest perturbed score among paths not yet emitted."""
        return -self._agenda[0][0] if self._agenda else -math.inf


def _below(bound: float, gumbel: float) -> float:
    """Convert a Gumbel sample to one with the same location, truncated above at ``bound``."""
    return min(bound, gumbel) - math.log1p(math.exp(-abs(bound - gumbel)))


def _can_branch(path: np.ndarray, depth: int, log_suffix: float) -> bool:
    return depth < len(path) and log_suffix < -1e-13


def _log_complement(log_prob: float) -> float:
    return math.log(-math.expm1(log_prob))


def _sample_batch(
    vocabulary: Vocabulary,
    texts: pa.Array,
    keys: pa.Array,
    num_samples: int,
    alpha: float,
) -> Columns:
    texts = texts.fill_null("")
    lattice = Lattice(vocabulary, texts, alpha)
    searches = [_Search(lattice, key) for key in keys.to_pylist()]
    batches = []
    for sample in range(num_samples):
        prefixes = [search.next_prefix() for search in searches]
        seeds = np.array(
            [search.random.getrandbits(64) for search in searches], np.uint64
        )
        paths = lattice.complete(prefixes, seeds)
        log_probs = segment_sums(
            lattice.log_prob[paths.edges], paths.offsets, np.float64
        )
        active_rows = [row for row, prefix in enumerate(prefixes) if prefix is not None]
        for row in active_rows:
            path = paths.edges[paths.offsets[row] : paths.offsets[row + 1]]
            searches[row].emitted(path, log_probs.item(row))
        ids, offsets = vocabulary.merge_unknown(
            lattice.piece[paths.edges], paths.offsets
        )
        columns = {
            "row": np.arange(len(texts)),
            "sample": np.full(len(texts), sample, np.int32),
            "ids": to_list_array(ids, offsets),
            "n_tokens": np.diff(offsets),
            "log_prob": log_probs,
            "round_trip": pc.equal(vocabulary.decode(ids, offsets), texts),
        }
        batches.append(pa.record_batch(columns).take(pa.array(active_rows, pa.int64())))

    result = pa.concat_batches(batches)
    thresholds = np.array([search.threshold() for search in searches])
    margin = result["log_prob"].to_numpy() - thresholds[result["row"].to_numpy()]
    log_inclusion = np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    columns = dict(zip(result.column_names, result.columns))
    return {**columns, "log_inclusion": np.minimum(margin, log_inclusion)}
