"""A common interface to byte-level BPE and SentencePiece tokenizers: encode text segments and map token ids to bytes."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from basketweave.llm.text import list_array

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

SEGMENTS_PER_CALL = 1_000


@dataclass(frozen=True)
class Encoder(ABC):
    """A tokenizer that is serialized as the ``content`` of its model file, so executors do not need the file."""

    content: bytes

    @staticmethod
    def load(path: str) -> Encoder:
        """Load a byte-level BPE tokenizer from a ``.json`` file, or a SentencePiece model from any other file."""
        return (ByteLevelEncoder if path.endswith(".json") else SentencePieceEncoder)(
            Path(path).read_bytes()
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @property
    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    @property
    @abstractmethod
    def restarts_at_words(self) -> bool:
        """Whether text can be split before any single space that precedes a word without changing its tokens."""

    @abstractmethod
    def encode(self, segments: list[str]) -> pa.Array:
        """Return the token ids of each segment, which must start with a space. Special tokens are not added or parsed."""


class ByteLevelEncoder(Encoder):
    """A byte-level BPE tokenizer in the format of the ``tokenizers`` library."""

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def token_bytes(self) -> pa.Array:
        non_printable_bytes = sorted(set(range(256)).difference(PRINTABLE_BYTES))
        code_point_to_byte = dict(enumerate(non_printable_bytes, 256))
        tokens = (
            self._model.id_to_token(i) or ""
            for i in range(self._model.get_vocab_size())
        )
        return pa.array(
            [
                token.translate(code_point_to_byte).encode("latin-1", "replace")
                for token in tokens
            ],
            pa.binary(),
        )

    @cached_property
    def restarts_at_words(self) -> bool:
        config = json.loads(self.content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
        )

    def encode(self, segments: list[str]) -> pa.Array:
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for batch in batched(segments, SEGMENTS_PER_CALL):
            encoded = self._model.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            chunks.append(
                list_array(
                    len(batch),
                    np.array(encoded.word_ids),
                    pa.array(encoded.ids, pa.int32()),
                )
            )
        return pa.concat_arrays(chunks)


class SentencePieceEncoder(Encoder):
    """A SentencePiece model that adds the leading space itself."""

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def token_bytes(self) -> pa.Array:
        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )

        return pa.array(map(decode_token, range(len(self._model))), pa.binary())

    @cached_property
    def restarts_at_words(self) -> bool:
        return not any(map(re.compile(b"[^ ] ").search, self.token_bytes.to_pylist()))

    def encode(self, segments: list[str]) -> pa.Array:
        return pa.array(
            self._model.encode([segment[1:] for segment in segments], num_threads=1),
            TOKEN_IDS_TYPE,
        )
