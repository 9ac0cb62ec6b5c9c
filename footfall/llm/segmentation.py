"""N-best SentencePiece segmentation of full texts, and decoding of token ids.

A segmentation's score is the sum of its pieces' scores in the model. For a unigram model, results
match the library's own n-best search. A BPE model's scores are negated merge ranks; the library
has no n-best search for BPE, and the top-scoring segmentation may differ from greedy merging.

Texts are split into words between any two characters that are never adjacent within a piece, which
also handles scripts without spaces. A text's lattice is then a chain of word lattices, and each
distinct word needs one Viterbi pass per worker. The n best paths can differ from the best path only
in the n - 1 words with the smallest margin between their top two segmentations, so the A* search is
limited to those. Alternatives are returned as edits to the best ids, which keeps the output close
to the size of a single segmentation.
"""

from __future__ import annotations

from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, concat, reverse, size
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import (
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_by_size,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from footfall.llm.lattice import Edge, Lattice, PieceTrie
from footfall.llm.tasks import Columns, with_computed_columns
from footfall.llm.texts import byte_slices, is_utf8_start_byte, text_bytes
from footfall.llm.tokens import EncodingCache, PreTokens, BroadcastFile

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_LATTICE_BYTES = 2**17
_RESULT_SCHEMA = (
    "ids array<int>, score double, alternatives array<struct<"
    "score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"
)


def segment(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Add the n best segmentations of each full `text`, replacing columns with the same names.

    - `ids` and `score`: the best segmentation, without BOS or EOS ids. Out-of-vocabulary
      characters fall back to byte pieces, or to the unknown id if the model has none.
    - `alternatives`: up to `n_best - 1` other segmentations, best first. Each has a `score` and
      `edits`. An edit replaces `length` ids at `start` with its own `ids`; see `apply_edits`.

    Tie-breaking depends only on the text, so duplicate rows get the same result. A null or empty
    text has no ids, a score of 0 and no alternatives. Empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    model_file = BroadcastFile.read(docs.sparkSession, model_path)
    return with_computed_columns(
        docs,
        lambda chunk: model_file.opened(PieceModel).segment(chunk["text"], n_best),
        _RESULT_SCHEMA,
    )


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative segmentation by applying its edits to the best ids."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        tail = F.slice(acc, edit["start"] + edit["length"] + 1, size(acc))
        return concat(F.slice(acc, 1, edit["start"]), edit["ids"], tail)

    return aggregate(reverse(edits), ids, apply_edit)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column, replacing it if it exists.

    Null `ids` decode to an empty string. Control ids produce no text, null or out-of-range elements
    are treated as unknown, and invalid UTF-8 becomes U+FFFD. As in the library, the decoded text is
    normalised and each U+2581 is replaced with a space.
    """
    model_file = BroadcastFile.read(df.sparkSession, model_path)
    return with_computed_columns(
        df,
        lambda chunk: [model_file.opened(PieceModel).decode(chunk["ids"])],
        "decoded string",
    )


class PieceModel:
    """Wrapper around a SentencePiece model's vocabulary, scores and normalisation."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        pieces, piece_bytes, self._byte_ids = {}, [], {}
        for id_, name in enumerate(map(model.id_to_piece, range(len(model)))):
            if model.is_byte(id_):
                piece_bytes.append(bytes.fromhex(name[3:5]))
                self._byte_ids[piece_bytes[-1][0]] = id_
            elif model.is_control(id_) or model.is_unknown(id_):
                piece_bytes.append(model.decode([id_]).encode())
            else:
                piece_bytes.append(name.replace(_SPACE_MARKER, " ").encode())
                if not model.is_unused(id_):
                    pieces[piece_bytes[-1].decode()] = id_
        self._is_word_end = _splittable_byte_pairs(list(pieces))
        scores = np.array([model.get_score(id_) for id_ in range(len(model))])
        scores[model.unk_id()] = scores[list(pieces.values())].min() - _UNKNOWN_PENALTY
        self._trie = PieceTrie(pieces, scores, model.unk_id())
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        adds_dummy_prefix = model.normalize("a").startswith(_SPACE_MARKER)
        self._opens_text = np.zeros(len(model), bool)
        self._opens_text[[id_ for piece, id_ in pieces.items() if piece[0] == " "]] = (
            adds_dummy_prefix
        )
        self._cache = EncodingCache(self._best_spellings, measures=2)

    def segment(self, texts: pa.Array, n_best: int) -> Columns:
        """Return the best ids, their score and the alternative segmentations for each text."""
        words, cache = self._words(texts), self._cache
        entries = cache.entries(words, np.arange(len(words.hashes)))
        lengths, (scores, margins) = cache.lengths(entries), cache.measures[entries].T
        ids = cache.ids[concat_ranges(cache.offsets[entries], lengths)]
        id_offsets = lengths_to_offsets(lengths)
        text_offsets = id_offsets[words.offsets]
        text_scores = segment_sums(scores, words.offsets)

        candidates = _smallest_k_indices(margins, words.offsets, n_best - 1)
        lattice = Lattice(words.strings(candidates), self._trie)
        position_to_word = lengths_to_segment_ids(np.diff(lattice.offsets)).tolist()
        spans = list(
            zip(id_offsets[candidates].tolist(), id_offsets[candidates + 1].tolist())
        )
        alternatives = []
        word_ranges = pairwise(np.searchsorted(candidates, words.offsets).tolist())
        for (start, end), score, base in zip(
            word_ranges, text_scores.tolist(), text_offsets.tolist()
        ):
            best_ids = {
                word: ids[slice(*spans[word])].tolist() for word in range(start, end)
            }
            text_alternatives = []
            for loss, path in islice(lattice.paths(start, end), n_best):
                path_ids = {word: [] for word in best_ids}
                for edge in path:
                    path_ids[position_to_word[edge[0]]] += self._ids_of(edge, lattice)
                edits = [
                    (spans[word][0] - base, len(best_ids[word]), path_ids[word])
                    for word in best_ids
                    if path_ids[word] != best_ids[word]
                ]
                if edits:
                    text_alternatives.append((score - loss, edits))
            alternatives.append(text_alternatives[: n_best - 1])
        return to_list_array(text_offsets, ids), text_scores, alternatives

    def decode(self, id_lists: pa.ListArray) -> pa.Array | list[str]:
        """Decode each list of ids to text."""
        offsets, ids = unpack_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._trie.unknown_id
        )
        data, bounds = text_bytes(self._spellings.take(ids))
        starts = bounds[offsets[:-1]]
        ends = bounds[offsets[1:]]
        non_empty = np.flatnonzero(starts < ends)
        first_ids = ids[np.searchsorted(bounds, starts[non_empty], "right") - 1]
        starts[non_empty] += self._opens_text[first_ids]
        raw_texts = byte_slices(data, starts, ends)
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            return [text.decode(errors="replace") for text in raw_texts.to_pylist()]

    def _words(self, texts: pa.Array) -> PreTokens:
        """Normalise the texts and split them at boundaries that no piece can span."""
        normalised = (self._model.normalize(text or "") for text in texts.to_pylist())
        unescaped = [text.replace(_SPACE_MARKER, " ") for text in normalised]
        data, bounds = text_bytes(pa.array(unescaped, pa.large_string()))
        split_points = np.flatnonzero(self._is_word_end[data[:-1], data[1:]]) + 1
        return PreTokens.cut(data, bounds, split_points)

    def _best_spellings(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return token counts, flattened ids, scores and margins for the words' best paths."""
        batches = split_by_size(pc.binary_length(words).to_numpy(), _LATTICE_BYTES)
        results = (
            self._read_best_paths(Lattice(words[batch], self._trie))
            for batch in batches
        )
        return tuple(map(np.concatenate, zip(*results)))

    def _read_best_paths(self, lattice: Lattice) -> tuple[np.ndarray, ...]:
        ends, pieces, margins = lattice.best_paths()
        unknown = np.flatnonzero(pieces == self._trie.unknown_id)
        edges = (
            (end - 1, end, self._trie.unknown_id) for end in ends[unknown].tolist()
        )
        fallbacks = [self._ids_of(edge, lattice) for edge in edges]
        counts = np.ones(len(pieces), np.int64)
        counts[unknown] = [len(fallback) for fallback in fallbacks]
        ids = np.repeat(pieces, counts)
        offsets = lengths_to_offsets(counts)
        ids[concat_ranges(offsets[unknown], counts[unknown])] = [
            id_ for fallback in fallbacks for id_ in fallback
        ]
        lengths = np.diff(offsets[np.searchsorted(ends, lattice.offsets)])
        return lengths, ids, lattice.forward[lattice.offsets[1:] - 1], margins

    def _ids_of(self, edge: Edge, lattice: Lattice) -> list[int]:
        start, _, piece_id = edge
        if piece_id != self._trie.unknown_id or not self._byte_ids:
            return [piece_id]
        return [self._byte_ids[byte] for byte in chr(lattice.codes[start]).encode()]


def _splittable_byte_pairs(pieces: list[str]) -> np.ndarray:
    """Return a 256x256 mask of byte pairs that span a character boundary and occur in no piece."""
    is_splittable = np.tile(is_utf8_start_byte(np.arange(256)), (256, 1))
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_splittable[pair] = False
    return is_splittable


def _smallest_k_indices(values: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """Return sorted indices of each segment's `k` smallest finite values, breaking ties by index."""
    remaining = values.copy()
    sizes = np.diff(offsets)
    selected = [np.zeros(0, np.int64)]
    for _ in range(k if len(values) else 0):
        minima = np.minimum.reduceat(remaining, offsets[:-1][sizes > 0])
        ties = np.flatnonzero(
            (remaining == np.repeat(minima, sizes[sizes > 0])) & (remaining < np.inf)
        )
        selected.append(ties[run_offsets(np.searchsorted(offsets, ties, "right"))[:-1]])
        remaining[selected[-1]] = np.inf
    return np.sort(np.concatenate(selected))
