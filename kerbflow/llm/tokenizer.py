"""SentencePiece encoding and decoding. The encoder builds a table of each prefix's last token.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text in isolation yields the same two tokens. Each prefix therefore has a unique
last token: the piece that ends there and is compatible with the last token of the preceding prefix.
An Aho-Corasick automaton finds the pieces ending at each position, and the ids are recovered by
backtracking through the table. This runs in linear time regardless of word length.

No shuffle is needed. The vocabulary, whose size is fixed by the model file, is serialised with the
tasks.
"""

from array import array
from collections.abc import Iterator
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import to_list_array, flatten_lists, lengths_to_offsets
from kerbflow.llm.frames import (
    Batches,
    rebatch_by_size,
    text_or_empty,
    with_computed_columns,
)
from kerbflow.llm.piece_model import SPACE_MARKER, PieceModel
from kerbflow.llm.texts import TextBatch, split_at_offsets

BATCH_BYTES = 2**22
# A task clears its word or pair cache at this many entries. Long words are never cached.
MAX_REMEMBERED = 300_000
LONG_WORD_BYTES = 100

# Each byte that is not valid UTF-8 decodes to one replacement character.
_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Tokenize each text in full and add ``token_ids``, without BOS or EOS tokens.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicates are
    preserved and other columns are unconstrained. Merges of equal rank are applied leftmost first.
    """

    def kernel(batches: Batches) -> Iterator[list]:
        encoder = Encoder(model)
        return (
            [encoder.encode(batch["text"])]
            for batch in rebatch_by_size(batches, size=BATCH_BYTES)
        )

    return with_computed_columns(
        docs, kernel, "token_ids array<int>", text=text_or_empty(text_col)
    )


def decode(docs: DataFrame, model: PieceModel, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``. A null array decodes to an empty string, and null ids are skipped.

    Ids outside the model's vocabulary raise an error.
    """

    def kernel(batches: Batches) -> Iterator[list]:
        decoder = Decoder(model)
        return ([decoder.decode(batch["ids"])] for batch in batches)

    return with_computed_columns(
        docs, kernel, "decoded_text string", ids=F.array_compact(ids_col)
    )


def round_trip(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""

    def kernel(batches: Batches) -> Iterator[list]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in rebatch_by_size(batches, size=BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            yield [ids, decoder.decode(ids)]

    schema = "token_ids array<int>, decoded_text string"
    return with_computed_columns(docs, kernel, schema, text=text_or_empty(text_col))


class Encoder:
    """Per-task text encoder that caches the token ids of each distinct word."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece, token in model.ids.items():
            self.automaton.add_word(piece, (token, len(piece)))
        self.automaton.make_automaton()

        # Two bytes can share a token only if they are adjacent in a piece or a UTF-8 character.
        pieces = np.frombuffer(b"\xff".join(map(str.encode, model.ids)), np.uint8)
        self.separable = np.ones((256, 256), bool)
        self.separable[pieces[:-1], pieces[1:]] = False
        self.separable[:, 0x80:0xC0] = False

        self.no_token = len(model.surfaces)
        self.pieces = {token: piece for piece, token in model.ids.items()}
        self.words: dict[bytes, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.histories: dict[int, list[tuple[str, str, float]]] = {}

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return each text's token ids, splitting into *words* at boundaries no token can cross."""
        column = pc.replace_substring(column, SPACE_MARKER, " ")
        if self.model.adds_space:
            prefixed = pc.binary_join_element_wise(" ", column, "")
            column = pc.if_else(pc.equal(column, ""), column, prefixed)
        texts = TextBatch(column)
        data = np.frombuffer(texts.data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)

        words = split_at_offsets(texts.data, bounds).dictionary_encode()
        encoded = [
            self.words.get(word) or self._solve(word)
            for word in words.dictionary.tolist()
        ]
        packed = TextBatch(pa.array(encoded, pa.large_binary()).take(words.indices))
        counts = np.diff(packed.offsets[np.searchsorted(bounds, texts.offsets)]) // 4
        return to_list_array(np.frombuffer(packed.data, np.int32), counts)

    def _solve(self, word: bytes) -> bytes:
        """Encode a word as packed int32 ids by backtracking through its last-token table."""
        text = word.decode(errors="replace")
        last_tokens, ids, end = self._last_tokens(text), array("i"), len(text)
        while end:
            if last_tokens[end] == self.no_token:
                end -= 1
                ids.extend(
                    self.model.byte_ids[byte] for byte in reversed(text[end].encode())
                )
            else:
                ids.append(last_tokens[end])
                end -= len(self.pieces[last_tokens[end]])
        for cache in (self.words, self.pairs):
            if len(cache) >= MAX_REMEMBERED:
                cache.clear()
        packed = ids[::-1].tobytes()
        if len(word) < LONG_WORD_BYTES:
            self.words[word] = packed
        return packed

    def _last_tokens(self, text: str) -> list[int]:
        """Return each prefix's last token, or ``no_token`` if it ends in an unknown character."""
        no_token, pair_cache = self.no_token, self.pairs
        last_tokens = [no_token] * (len(text) + 1)
        for position, (token, length) in self.automaton.iter(text):
            if last_tokens[position + 1] == no_token:
                prev_token = last_tokens[position + 1 - length]
                is_compatible = pair_cache.get(
                    pair_key := prev_token * no_token + token
                )
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._compatible(
                        prev_token, token
                    )
                if is_compatible:
                    last_tokens[position + 1] = token
        return last_tokens

    def _compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges by rank and check that no cross-boundary merge comes first."""
        right_history = self._history(right)
        if right_history[-1][0] != self.pieces[right]:
            return False
        if left == self.no_token:
            return True
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_rank), (head, _, right_rank) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self.model.ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _history(self, token: int) -> list[tuple[str, str, float]]:
        """Return a piece's BPE merge steps as (first symbol, last symbol, next merge rank)."""
        if token not in self.histories:
            symbols, steps = list(self.pieces[token]), []
            while not steps or steps[-1][2] < inf:
                ranks = [
                    self.model.ranks.get(a + b, inf)
                    for a, b in zip(symbols, symbols[1:])
                ] + [inf]
                merge_pos = ranks.index(min(ranks))
                steps.append((symbols[0], symbols[-1], ranks[merge_pos]))
                symbols[merge_pos : merge_pos + 2] = [
                    "".join(symbols[merge_pos : merge_pos + 2])
                ]
            self.histories[token] = steps
        return self.histories[token]


class Decoder:
    """Per-task decoder that converts lists of token ids to text."""

    def __init__(self, model: PieceModel) -> None:
        # The table's second half holds start-of-text surface forms, without the added prefix space.
        initial_surfaces = list(model.surfaces)
        for token in model.ids.values() if model.adds_space else ():
            initial_surfaces[token] = initial_surfaces[token].removeprefix(b" ")
        self.surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())
        self.visible = np.array([bool(surface) for surface in model.surfaces])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        values, counts = flatten_lists(id_lists)
        ids = values.to_numpy().copy()
        offsets = lengths_to_offsets(counts)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.visible):
            raise ValueError(
                f"Token ids must lie between 0 and {len(self.visible) - 1}"
            )
        is_visible = self.visible[ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += len(self.visible)
        pieces = TextBatch(self.surfaces.take(ids))
        # Split at control tokens so the bytes on either side cannot combine into one character.
        bounds = np.union1d(offsets, np.flatnonzero(~is_visible))
        parts = _decode_utf8(split_at_offsets(pieces.data, pieces.offsets[bounds]))
        return pc.binary_join(
            to_list_array(parts, np.diff(np.searchsorted(bounds, offsets))), ""
        )


def _decode_utf8(column: pa.Array) -> pa.Array:
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (value.decode(errors="surrogateescape") for value in column.tolist())
        return pa.array([text.translate(_REPLACEMENTS) for text in escaped])
