"""Load tokenizer files and split texts into pre-tokens at boundaries that preserve the token count.

If a tokenizer's configuration does not guarantee safe boundaries, the whole text is treated as one
pre-token. Counting is then slower but still exact.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from sentencepiece import SentencePieceProcessor

from tickloom.llm.words import pack_binary_lists, raw_bytes

# A flat array of pre-tokens for a batch of texts, and each text's offset into it.
type PreTokens = tuple[pa.Array, np.ndarray]
type Splitter = Callable[[pa.Array], PreTokens]

# SentencePiece encodes spaces as this character, and treats it as a space in the input.
_SPACE_MARK = "▁"

# A model that preserves all of these characters and spaces has no normalization rules.
_NORMALISATION_PROBE = " A  ﬁ\t é\n "

# Control characters, the space, and the UTF-8 lead bytes of the other whitespace characters.
_MAY_START_WHITE_SPACE = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Tokenizer:
    """A pre-tokenizer (``split``) and a token counter (``lengths``). Pre-token lengths sum to a text's token count."""

    split: Splitter
    lengths: Callable[[list[str]], list[int]]


def whole_texts(texts: pa.Array) -> PreTokens:
    return texts.cast(pa.string()), np.arange(len(texts) + 1)


def _split_at(
    data: np.ndarray, text_offsets: np.ndarray, split_positions: np.ndarray
) -> PreTokens:
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[split_positions] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary_lists(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _split_before_first_spaces(texts: pa.Array) -> PreTokens:
    """Split at the start of each run of spaces. Non-empty texts get a leading space, as in SentencePiece."""
    texts = texts.cast(pa.string())
    texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    data, text_offsets = raw_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    is_space = data == ord(" ")
    return _split_at(
        data, text_offsets, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    )


def _split_before_last_spaces(texts: pa.Array, not_before: bytes) -> PreTokens:
    """Split before the space a byte-level tokenizer attaches to the next word, regardless of preceding whitespace."""
    data, text_offsets = raw_bytes(texts)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    return _split_at(
        data,
        text_offsets,
        space_positions[
            ~np.isin(data[space_positions + 1], np.frombuffer(not_before, np.uint8))
        ],
    )


def _count_pieces(model: SentencePieceProcessor, texts: list[str]) -> list[int]:
    return [len(ids) for ids in model.encode(texts, num_threads=1)] if texts else []


def _count_pre_token_pieces(
    model: SentencePieceProcessor, pre_tokens: list[str]
) -> list[int]:
    """Count pieces per pre-token, dropping the leading space that the model adds back. A lone space is one token."""
    return [
        count or 1
        for count in _count_pieces(model, [pre_token[1:] for pre_token in pre_tokens])
    ]


def _token_counts(model: tokenizers.Tokenizer, texts: list[str]) -> list[int]:
    return [len(model.encode(text, add_special_tokens=False)) for text in texts]


def _from_sentencepiece(content: bytes) -> Tokenizer:
    model = SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(len(model))))
    preserves_text = model.normalize(
        _NORMALISATION_PROBE
    ) == f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK)
    has_multiword_pieces = any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
    )
    if preserves_text and not has_multiword_pieces and _SPACE_MARK in pieces:
        return Tokenizer(
            _split_before_first_spaces, partial(_count_pre_token_pieces, model)
        )
    return Tokenizer(whole_texts, partial(_count_pieces, model))


def _from_json(content: bytes) -> Tokenizer:
    """Load a Hugging Face tokenizer from JSON.

    Added tokens are extracted first, so a space before an added token belongs to the preceding text.
    """
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    pre_tokenizer = model.pre_tokenizer
    added_tokens = model.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
    )
    preserves_text = (
        is_byte_level
        and model.normalizer is None
        and not pre_tokenizer.add_prefix_space
    )
    consumes_spaces = any(
        token.lstrip or token.rstrip or " " in token.content for token in added_tokens
    )
    if preserves_text and not consumes_spaces:
        not_before = _MAY_START_WHITE_SPACE + bytes(
            {token.content.encode()[0] for token in added_tokens}
        )
        return Tokenizer(
            partial(_split_before_last_spaces, not_before=not_before),
            partial(_token_counts, model),
        )
    return Tokenizer(whole_texts, partial(_token_counts, model))


def load_tokenizer(path: Path) -> Tokenizer:
    """Load a SentencePiece ``.model`` file or a Hugging Face ``tokenizers`` ``.json`` file."""
    readers = {".model": _from_sentencepiece, ".json": _from_json}
    if path.suffix not in readers:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(readers)}, unlike {path.name!r}"
        )
    return readers[path.suffix](path.read_bytes())
