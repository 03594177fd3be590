"""SentencePiece encoding and decoding, using a backtracking BPE encoder.

A sequence of pieces is a text's byte-pair encoding if and only if re-encoding the text of each adjacent
pair yields the same pair, so the encoder does not need to replay merges over the whole text. It takes the
longest piece that an Aho-Corasick automaton matches at each position, falls back to shorter ones until
one is compatible with the previous piece, and backtracks if none is. A bitfield of failed positions
keeps the running time linear in the text length.
"""

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    slice_batches,
)
from riskloom.llm.documents import select_texts
from riskloom.llm.piece_model import SPACE_MARK, PieceModel

# No piece spans a word and its trailing spaces, so words can be encoded independently and cached.
_WORD_PATTERN = re.compile(" *[^ ]+| +")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_MAX_CACHED_CHARS = 3 << 20
_MAX_CACHED_PAIRS = 1 << 18


def encode_documents(
    docs: DataFrame, model: PieceModel, also_decode: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return its ``doc_id`` and token ``ids``, without BOS or EOS.

    ``also_decode`` decodes the ids in the same pass and adds the text as a ``decoded`` column.

    Rows are encoded independently with no shuffle, so duplicate rows and null ids pass through and an
    empty input returns an empty result. Null or empty text produces no tokens. Merges with equal scores
    are applied leftmost first. Texts and words may be of any length, and other columns are ignored.
    """

    def encode_texts(batches: Batches) -> Iterator[Columns]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in slice_batches(batches):
            encoded = [encoder.encode(text) for text in batch["text"].to_pylist()]
            columns = [
                batch["doc_id"],
                to_list_array(np.concatenate(encoded), [len(ids) for ids in encoded]),
            ]
            if also_decode:
                columns.append([decoder.decode(ids) for ids in encoded])
            yield columns

    schema = "doc_id long, ids array<int>" + (", decoded string" if also_decode else "")
    return map_batches(select_texts(docs), encode_texts, schema)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """

    def decode_ids(batches: Batches) -> Iterator[Columns]:
        decoder = Decoder(model)
        for batch in batches:
            yield batch["doc_id"], pa.array(
                decoder.decode(ids.values.to_numpy()) for ids in batch["ids"]
            )

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(model.surfaces) - 1)
    )
    ids = F.coalesce(valid_ids, F.array()).cast("array<int>").alias("ids")
    cleaned_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return map_batches(cleaned_df, decode_ids, "doc_id long, text string")


class Encoder:
    """Encodes text as token ids, with bounded caches for encoded words and pair compatibility checks."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._shorter = {piece: self._longest_prefix(piece[:-1]) for piece in model.ids}
        self._packed = {
            piece: np.int32(token_id).tobytes() for piece, token_id in model.ids.items()
        }
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(
            partial(_is_valid_token_pair, model.scores)
        )
        self._words: dict[str, bytes] = {}
        self._remembered_chars = 0

    def encode(self, text: str) -> np.ndarray:
        if text and self._model.dummy_prefix:
            text = " " + text
        get_cached = self._words.get
        words = _WORD_PATTERN.findall(text.replace(SPACE_MARK, " "))
        return np.frombuffer(
            b"".join([get_cached(word) or self._learn(word) for word in words]),
            np.int32,
        )

    def _learn(self, word: str) -> bytes:
        if self._remembered_chars > _MAX_CACHED_CHARS:
            self._words.clear()
            self._remembered_chars = 0
        packed_ids = b"".join(
            [
                self._packed.get(piece) or self._spell(piece)
                for piece in self.split(word)
            ]
        )
        self._words[word] = packed_ids
        self._remembered_chars += len(word)
        return packed_ids

    def _spell(self, character: str) -> bytes:
        return np.array(
            [self._model.byte_ids[byte] for byte in character.encode()], np.int32
        ).tobytes()

    def split(self, word: str) -> list[str]:
        """Split a word into pieces. Each out-of-vocabulary character becomes its own piece."""
        longest_match = list(word)
        for match_end, piece in self._automaton.iter(word):
            longest_match[match_end + 1 - len(piece)] = piece
        failed_positions = bytearray(len(word) // 8 + 1)

        pieces = [""]
        position = 0
        piece = longest_match[0]
        while True:
            end = position + len(piece)
            if not failed_positions[end >> 3] >> (end & 7) & 1 and self._compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == len(word):
                    return pieces[1:]
                position, piece = end, longest_match[end]
            elif len(piece) > 1:
                piece = self._shorter[piece]
            else:
                failed_positions[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def _longest_prefix(self, text: str) -> str:
        while len(text) > 1 and text not in self._model.ids:
            text = text[:-1]
        return text


def _is_valid_token_pair(scores_of: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether BPE-encoding ``left + right`` yields the same pieces. ``left`` may be empty."""
    symbols = list(left + right)
    while scores := [
        scores_of.get(first + second, -inf) for first, second in pairwise(symbols)
    ]:
        if (best_score := max(scores)) == -inf:
            break
        merge_idx = scores.index(best_score)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
    return symbols == ([left, right] if left else [right])


class Decoder:
    """Decodes token ids to text, skipping control ids and replacing each invalid UTF-8 byte with U+FFFD."""

    def __init__(self, model: PieceModel):
        vocab_ids = np.arange(len(model.surfaces))
        word_start_ids = [
            token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
        ]
        self._surfaces = np.array(model.surfaces, object)
        self._is_control = np.isin(vocab_ids, model.control_ids)
        self._has_dummy_prefix = np.isin(vocab_ids, word_start_ids) & model.dummy_prefix

    def decode(self, ids: np.ndarray) -> str:
        is_control = self._is_control[ids]
        if is_control.all():
            return ""
        text = "".join(map(self._join, np.split(ids, np.flatnonzero(is_control))))
        return text[1:] if self._has_dummy_prefix[ids[is_control.argmin()]] else text

    def _join(self, ids: np.ndarray) -> str:
        raw_bytes = b"".join(self._surfaces[ids].tolist())
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE_PATTERN.sub(
                "�", raw_bytes.decode(errors="surrogateescape")
            )
