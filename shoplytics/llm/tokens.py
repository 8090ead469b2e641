"""Token ids of long texts at the cost of their distinct words.

Running text repeats its words. A batch of texts is cut into words, every
distinct word goes through the tokenizer's model once, and the ids of the texts
are gathered from those of the words. The ids equal
``Tokenizer.encode(text, add_special_tokens=False)``. Texts that spell out a special
token, such as an end mark, are rare and go through the tokenizer as a whole.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Split pattern of byte-level BPE tokenizers that carry no pattern of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes that byte-level BPE writes as the Latin-1 character of the same number.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]

#: Marks that, alone after a word, are a piece of their own.
_STOPS = frozenset(".,:;!?")

#: Stands between words while they are normalized together.
_BREAK = "\0"

#: Texts with a space before other white space or at the end cannot be cut at their spaces, nor those with a break.
_UNEVEN_SPACE = r" (?:[\s\x0b\x{85}\p{Z}]|$)|\x00"


def row_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most_bytes`` of text, one row at least.

    Memory that earlier batches and tasks of this worker left unused goes back to the system first.
    """
    pa.default_memory_pool().release_unused()
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file; ``text_encoder`` gives tasks theirs.

    ``remember`` bounds the pieces kept between batches, and with them the memory.
    """

    def __init__(self, tokenizer_path: str, remember: int = 1 << 18):
        self._tokenizer = tokenizer = Tokenizer.from_file(tokenizer_path)
        with open(tokenizer_path, encoding="utf-8") as file:
            split = json.load(file)["pre_tokenizer"].get("pretokenizers", [{}])[0]
        own_pattern = split.get("pattern", {}).get("Regex")
        self._split = regex.compile(own_pattern or BYTE_LEVEL_PATTERN).findall
        self._space = self._split(" a")[0][:-1]  # what a piece of letters has of the space before it
        self._normalizer = tokenizer.normalizer
        marks = [regex.escape(token.content, literal_spaces=True) for token in tokenizer.get_added_tokens_decoder().values()]
        self._marked = regex.compile("|".join(marks)).search if marks else lambda text: None
        self._uncut = "|".join([_UNEVEN_SPACE, *marks])
        self._model = tokenizer.model
        self.id_bits = max(1, (tokenizer.get_vocab_size() - 1).bit_length())
        others = [b for b in range(256) if b not in set(_PRINTABLE)]
        self._alphabet = {b: 256 + i for i, b in enumerate(others)}
        self._piece_ids = lru_cache(remember)(self._encode_piece)

    def encode_text(self, text: str) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers."""
        if self._marked(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return b"".join(map(self._piece_ids, self._split(text)))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words without spaces, each as it is after a space."""
        if self._normalizer is not None:
            words = self._normalizer.normalize_str(_BREAK.join(words)).split(_BREAK)
        ids, space = self._piece_ids, self._space
        return [ids(space + word) if word.isalpha()
                else ids(space + word[:-1]) + ids(word[-1]) if word[-1:] in _STOPS and word[:-1].isalpha()
                else b"".join(map(ids, self._split(" " + word))) for word in words]

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # all but the space stand for themselves
            symbols = piece.replace(" ", chr(self._alphabet[32]))
        else:
            symbols = piece.encode().decode("latin-1").translate(self._alphabet)
        return array("I", [token.id for token in self._model.tokenize(symbols)]).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin and the last end.

        A null text has no ids.
        """
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, self._uncut)
        words = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        first = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        flat = words.flatten()
        # What has no space before it: the first word, or the whole of a text that is not cut.
        leads = pc.if_else(uneven, texts, flat.take(pa.array(first))).to_pylist()
        coded = flat.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        known = self._encode_words(coded.dictionary.to_numpy(zero_copy_only=False))
        codes[first] = len(known) + np.arange(len(leads))
        known += map(self.encode_text, leads)

        whole = pa.array(known, pa.large_binary()).take(pa.array(codes))
        ends = np.frombuffer(whole.buffers()[1], np.int64, len(whole) + 1) // 4
        return np.frombuffer(whole.buffers()[2], "<u4", ends[-1]), np.append(ends[first], ends[-1])


@lru_cache(1)
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of a Python worker, which its later tasks use again with the pieces it knows."""
    return TextEncoder(tokenizer_path)
