"""SentencePiece model wrapper that encodes and decodes Arrow batches on executors."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from riskloom.errors import InputError

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Limit the batch size: SentencePiece returns Python lists, which use ten times the memory of Arrow's.
WORDS_PER_CALL = 2000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class PieceModel:
    """A BPE or unigram model with byte fallback. It travels to the tasks as its file's bytes."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized
        model = model_format.ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        piece_types = model_format.ModelProto.SentencePiece
        if (
            trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
            or not trainer.byte_fallback
        ):
            raise InputError(
                "the model must be of the BPE or unigram kind, with byte fallback"
            )
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ):
            raise InputError(
                "models with user-defined or unused pieces are not supported"
            )
        self.is_bpe = trainer.model_type == trainer.BPE
        self.scores = {
            p.piece: p.score for p in model.pieces if p.type == piece_types.NORMAL
        }
        self._words_are_apart = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.scores
        )

        self._whole = SentencePieceProcessor(model_proto=serialized)
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        model.normalizer_spec.precompiled_charsmap = b""
        self.verbatim = SentencePieceProcessor(model_proto=model.SerializeToString())

    def __reduce__(self):
        return type(self), (self.serialized,)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load the model at ``path``, or the default model in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                "name a SentencePiece model file, or its folder in TOKENIZER_DIR"
            )
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    def normalize(self, text: str) -> str:
        """Apply the normalisation that the model performs before segmentation."""
        return self._whole.normalize(text)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, preserving nulls."""
        normalized = (text and self.normalize(text) for text in texts.to_pylist())
        return self.segment(pa.array(normalized, pa.string()))

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode normalised chunks that start and end on piece boundaries as token ids.

        If no piece spans two words, each distinct word in the batch is segmented only once.
        """
        words = _split_words(chunks.fill_null(""), self._words_are_apart)
        dict_encoded = words.flatten().dictionary_encode()
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(dict_encoded.dictionary), WORDS_PER_CALL):
            word_batch = dict_encoded.dictionary.slice(
                start, WORDS_PER_CALL
            ).to_pylist()
            id_batches.append(
                pa.array(
                    self.verbatim.encode(word_batch, num_threads=1), _TOKEN_IDS_TYPE
                )
            )
        ids_by_word = pa.concat_arrays(id_batches).take(dict_encoded.indices)
        offsets = ids_by_word.offsets.take(words.offsets)
        return pa.ListArray.from_arrays(
            offsets, ids_by_word.values, mask=chunks.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, preserving nulls. Invalid ids map to the unknown token."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._whole.unk_id(),
        )
        offsets = np.cumsum(
            np.append(0, ids.value_lengths().fill_null(0)), dtype=np.int64
        )
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(flat_ids))
        texts = []
        for i, text_bytes in enumerate(pc.binary_join(surfaces, b"").to_pylist()):
            row_ids = flat_ids[offsets[i] : offsets[i + 1]]
            texts.append(self._finish(text_bytes, row_ids) if ids[i].is_valid else None)
        return pa.array(texts, pa.string())

    def _finish(self, text_bytes: bytes, ids: np.ndarray) -> str:
        """Decode the bytes and undo the model's space handling before the first non-blank piece."""
        non_blank_indices = (
            i for i, id_ in enumerate(ids) if self._surfaces[id_].as_py().strip(b" ")
        )
        prefix_ids = ids[: next(non_blank_indices, len(ids)) + 1].tolist()
        prefix = self._whole.decode(prefix_ids) if prefix_ids else ""
        try:
            return " " * (
                len(prefix) - len(prefix.lstrip(" "))
            ) + text_bytes.decode().lstrip(" ")
        except UnicodeDecodeError:
            return self._whole.decode(ids.tolist())

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table from token id to its surface form in bytes."""

        def id_to_bytes(id_: int) -> bytes:
            piece = self._whole.id_to_piece(id_)
            if self._whole.is_byte(id_):
                return bytes([int(piece[1:-1], 16)])
            if piece in self.scores:
                return piece.replace(SPACE_MARKER, " ").encode()
            return self._whole.decode([id_]).encode()

        return pa.array(
            map(id_to_bytes, range(self._whole.get_piece_size())), pa.binary()
        )


def _split_words(chunks: pa.Array, split_on_spaces: bool) -> pa.LargeListArray:
    """Split chunks into words with their leading spaces; keep them whole unless ``split_on_spaces``."""
    encoded = chunks.cast(pa.large_binary()).to_pylist()
    data = b"".join(encoded)
    chunk_offsets = np.cumsum([0, *map(len, encoded)])
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        first, second, third = SPACE_MARKER.encode()
        spaces = np.flatnonzero(byte_values == first)
        spaces = spaces[
            (byte_values[spaces + 1] == second) & (byte_values[spaces + 2] == third)
        ]
        is_boundary[spaces] = True
        is_boundary[spaces + 3] = False
    is_boundary[chunk_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, chunk_offsets), words
    )
