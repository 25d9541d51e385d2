"""Encoding and decoding with a SentencePiece BPE model, matching the library's output exactly.

SentencePiece is used only to load the model file. Texts are encoded by :mod:`feedloom.llm.backtracking`, row by
row and without a shuffle.
"""

from __future__ import annotations

import codecs
import re
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from feedloom.errors import ConfigurationError
from feedloom.llm.arrays import (
    make_list_array,
    apply_model_udf,
    counts_to_offsets,
    to_bytes_and_offsets,
    make_struct_array,
)
from feedloom.llm.backtracking import BacktrackingEncoder, BoundedCache
from feedloom.llm.frames import with_struct_fields

# SentencePiece escapes spaces with this character, and treats it as a space in the input.
_SPACE_MARK = "▁"
_ID_BYTES = 4
_WORD_CACHE_SIZE = 500_000
# Detects models that normalize text or use a segmentation algorithm other than BPE.
_PROBE_TEXT = "  The unquestionably ﬁnest\tcafé of 1984,\r\nＡ́ \U00010000   internationalization "


class PieceModel:
    """A SentencePiece vocabulary with an encoder and decoder for Arrow arrays.

    Supports BPE models with byte fallback, a dummy prefix space and no other normalization.
    All other models are rejected.
    """

    def __init__(self, model_path: str) -> None:
        processor = SentencePieceProcessor(model_file=model_path)
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        initial_surfaces = []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surface = initial_surface = bytes([int(piece[1:-1], 16)])
                self._byte_ids[surface[0]] = _pack_token_id(token_id)
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surface = initial_surface = processor.decode([token_id]).encode()
            else:
                surface = piece.encode()
                initial_surface = piece.removeprefix(" ").encode()
                self._ids[piece], self._scores[piece] = _pack_token_id(
                    token_id
                ), processor.get_score(token_id)
            surfaces.append(surface)
            initial_surfaces.append(initial_surface)
        if (
            len(self._byte_ids) != 256
            or min(processor.bos_id(), processor.eos_id()) < 0
        ):
            raise ConfigurationError(
                f"{model_path} lacks byte pieces, or begin and end ids"
            )

        self._begin = _pack_token_id(processor.bos_id())
        self._end = _pack_token_id(processor.eos_id())
        self._unknown_id = processor.unk_id()
        # Decoding table: the mid-text surface forms of all ids, followed by their start-of-text forms.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._is_visible = np.array(list(map(bool, surfaces)))
        self._word_pattern = _build_pretokenizer_pattern(list(self._ids))
        self._word_ids = None
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            processor.encode(_PROBE_TEXT, add_bos=True, add_eos=True)
        ]:
            raise ConfigurationError(
                f"{model_path} normalizes text or isn't of the merge type"
            )

    def __getstate__(self) -> dict:
        """Exclude the automaton and word cache from pickling, so each process builds its own."""
        return self.__dict__ | {"_word_ids": None}

    def pack(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed little-endian uint32 token ids, including BOS and EOS.

        Duplicate texts, which are adjacent in a multi-epoch mix, are encoded only once.
        """
        if self._word_ids is None:
            encode_word = partial(
                _encode_word,
                BacktrackingEncoder(self._scores),
                self._ids,
                self._byte_ids,
            )
            self._word_ids = BoundedCache(encode_word, _WORD_CACHE_SIZE)
        dict_encoded = texts.fill_null("").dictionary_encode()
        packed = []
        for text in dict_encoded.dictionary.to_pylist():
            words = (
                self._word_pattern.findall(" " + text.replace(_SPACE_MARK, " "))
                if text
                else ()
            )
            packed.append(
                b"".join(
                    [self._begin, *map(self._word_ids.__getitem__, words), self._end]
                )
            )
        return pa.array(packed, pa.binary()).take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _unpack_token_ids(self.pack(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        vocab_size = len(self._is_visible)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())

        is_visible = self._is_visible[ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        data, byte_offsets = to_bytes_and_offsets(self._surfaces.take(ids))
        # Split at control tokens, since a multi-byte character can't span one.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        segments = list(
            map(_decode_utf8_lossy, np.split(data, byte_offsets[boundaries[1:]]))
        )
        return pa.array(
            (
                "".join(segments[start:end])
                for start, end in pairwise(np.searchsorted(boundaries, offsets))
            ),
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        packed = self.pack(texts)
        ids = _unpack_token_ids(packed)
        return make_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            packed_ids=packed,
            decoded=self.decode(ids),
        )


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each full text, including BOS and EOS. Null or empty text yields only those two."""
    return documents.withColumn(
        "ids", apply_model_udf(documents, model.encode, "text", "array<int>")
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into ``decoded``. A null array yields an empty string; null or out-of-range ids map to UNK."""
    return encoded.withColumn(
        "decoded", apply_model_udf(encoded, model.decode, "ids", "string")
    )


def encode_and_decode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    Ids are packed as little-endian uint32, the format that trainers read. Null or empty text encodes to
    BOS and EOS and decodes to an empty string. Duplicate rows get identical encodings.
    """
    fields = "n_tokens bigint, packed_ids binary, decoded string"
    return with_struct_fields(
        documents, apply_model_udf(documents, model.round_trip, "text", fields)
    )


def _build_pretokenizer_pattern(pieces: list[str]) -> re.Pattern:
    """Build a regex matching pre-tokens whose boundaries no piece crosses, so each can be encoded once and cached.

    Characters that co-occur in a piece form a character class, such as Latin letters or punctuation. A pre-token
    is a run of characters from one class, or any other single character, with its leading spaces.
    """
    if any(" " in piece.lstrip(" ") for piece in pieces):
        return re.compile(".+", re.DOTALL)
    char_classes = []
    for piece_chars in (
        set(stripped) for piece in pieces if len(stripped := piece.lstrip(" ")) > 1
    ):
        if not any(piece_chars <= chars for chars in char_classes):
            merged = piece_chars.union(
                *(chars for chars in char_classes if chars & piece_chars)
            )
            char_classes = sorted(
                [merged, *(chars for chars in char_classes if not chars & piece_chars)],
                key=len,
                reverse=True,
            )
    class_patterns = (
        f"[{re.escape(''.join(sorted(chars)))}]++" for chars in char_classes
    )
    return re.compile(f" *+(?:{'|'.join([*class_patterns, '[^ ]'])})| ++")


def _encode_word(
    encoder: BacktrackingEncoder,
    ids: dict[str, bytes],
    byte_ids: dict[int, bytes],
    word: str,
) -> bytes:
    pieces = encoder.encode(word)
    return b"".join(
        [
            ids.get(piece) or b"".join(byte_ids[byte] for byte in piece.encode())
            for piece in pieces
        ]
    )


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(_ID_BYTES, "little")


def _unpack_token_ids(packed: pa.BinaryArray) -> pa.ListArray:
    data, offsets = to_bytes_and_offsets(packed)
    return make_list_array(data.view("<i4"), offsets // _ID_BYTES)


def _decode_utf8_lossy(data: np.ndarray) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return codecs.decode(data)
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "�", codecs.decode(data, errors="surrogateescape")
        )
