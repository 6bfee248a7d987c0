"""A byte-level BPE tokenizer that can concatenate the encodings of adjacent text chunks."""

import json
from collections.abc import Sequence

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID = np.dtype("<u4")

# The byte-level pre-tokenization regex, and the bytes that map to themselves in vocabulary files.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# A chunk boundary affects pre-tokenization for at most this many bytes, unless it falls inside a special token.
_SPLIT_BOUNDARY_MARGIN = 16


def check_supported(definition: str) -> None:
    """Raise ``ValueError`` unless the ``tokenizers`` JSON defines a lossless byte-level BPE with ids in merge order."""
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and spec["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        raise ValueError("only a plain byte-level BPE tokenizer is supported")
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("the tokenizer's ids must follow the order of its merges")


class Vocabulary:
    """Encoder and decoder matching ``tokenizers`` for the JSON ``definition``, without adding special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        non_printable_bytes = (
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        )
        codepoint_to_byte = dict(enumerate(non_printable_bytes, start=256))
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._codec = tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._margin = _SPLIT_BOUNDARY_MARGIN + max(
            (len(token.encode()) for token in special_tokens), default=0
        )
        self._definition = definition

    def encode(self, text: str) -> np.ndarray:
        try:
            return np.array(
                self._codec.encode(text, allowed_special="all", disallowed_special=()),
                ID,
            )
        except ValueError:
            # A run of a million whitespace characters overflows tiktoken's stack; fall back to the slower tokenizers.
            fallback = Tokenizer.from_str(self._definition)
            fallback.no_truncation()
            fallback.no_padding()
            return np.array(fallback.encode(text, add_special_tokens=False).ids, ID)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, including special tokens. Invalid UTF-8 bytes become replacement characters."""
        return self._codec.decode(ids.tolist())

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Combine the token ids of consecutive chunks into those of the full text by recursively merging halves."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the boundary, doubling its width until its ends match both input encodings.

        A BPE encoding is the unique sequence in which every adjacent token pair encodes the same way in isolation. If
        the window overlaps each side by more than the boundary margin, every such pair comes from a valid encoding.
        """
        margin, radius = self._margin, 2 * self._margin
        while True:
            start = max(len(left) - radius, 0)
            stop = min(radius, len(right))
            while start > 0 and self._continues_character(left[start]):
                start -= 1
            while stop < len(right) and self._continues_character(right[stop]):
                stop += 1
            window = self.encode(
                self.decode(np.concatenate([left[start:], right[:stop]]))
            )
            left_matches = start == 0 or np.array_equal(
                window[:margin], left[start : start + margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                window[-margin:], right[stop - margin : stop]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[stop:]])
            radius *= 2

    def _continues_character(self, token: int) -> bool:
        return self._codec.decode_single_token_bytes(token)[0] & 0xC0 == 0x80
