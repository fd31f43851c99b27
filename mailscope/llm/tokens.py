"""Token counts by overlap resynchronisation.

A tokenizer needs about a hundred times a text's size in memory, so a long text is encoded in overlapping chunks.
The tokens near a cut may be wrong. But a tokenizer splits text into words from left to right and encodes each word
alone, so two encodings that both start a word at the same offset are in step from there on. Neighbouring chunks
are spliced at such a boundary, and where their overlap holds none, it is doubled until it does.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailscope.llm.blocks import blocks, sizes_to_offsets, to_list_array
from mailscope.llm.documents import select_id_and_text, map_batches

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128

_BLOCK_BYTES = 4 << 20
_WORD_BATCH_SIZE = 256
_MAX_CACHE_BYTES = 128 << 20
_BYTES_PER_ENTRY = 128


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    drops_white_space: bool = False,
    with_ids: bool = False,
) -> DataFrame:
    """Encode each row's whole text with a ``tokenizers`` JSON file, adding no special tokens and cutting nothing.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, the ``n_chunks`` that were spliced, how often an overlap was
    ``n_widened``, and with ``with_ids`` the ``token_ids``. The file is read where the application starts.

    Set ``drops_white_space`` for a tokenizer that ends words at white space and gives it no token. Chunks then share
    the encodings of their words and only overlaps get offsets, which gives the same tokens several times faster.

    Every input row gets a result row, also a repeated one or one without ``doc_id``. A null text is empty, other
    columns are ignored, and an empty table gives no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must lie between 1 and chunk_chars.")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = ChunkedEncoder(
            definition, chunk_chars, overlap_chars, drops_white_space
        )
        for block in blocks(batches, _BLOCK_BYTES):
            ids, n_chunks, n_widened = zip(*encoder.encode_all(block["text"]))
            n_tokens = [len(of_text) for of_text in ids]
            yield {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]),
                "n_tokens": n_tokens,
                "n_chunks": n_chunks,
                "n_widened": n_widened,
                "token_ids": to_list_array(
                    np.concatenate(ids), sizes_to_offsets(n_tokens)
                ),
            }

    schema = "doc_id long, n_bytes long, n_tokens long, n_chunks int, n_widened int"
    return map_batches(
        select_id_and_text(docs), encode, schema + ", token_ids array<int>" * with_ids
    )


class ChunkedEncoder:
    """Encodes texts of any length while holding the encodings of two chunks."""

    def __init__(
        self,
        definition: str,
        chunk_chars: int,
        overlap_chars: int,
        drops_white_space: bool = False,
    ) -> None:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # The other operators work without this package.
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory = _WordTokenCache(self.tokenizer) if drops_white_space else None
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        # A cut can break up a special token or a contraction, so words this close to one prove nothing.
        self.guard = max(
            [
                4,
                *(
                    len(token.content)
                    for token in self.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )

    def encode_all(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, int, int]]:
        """:meth:`encode` for each text. Those that are a single chunk look up their words together."""
        together = (pc.utf8_length(texts).to_numpy() <= self.chunk_chars) & (
            self.memory is not None
        )
        ids = iter(self.memory.encode(texts.filter(together)) if together.any() else ())
        return (
            (next(ids), 1, 0) if is_done else self.encode(text.as_py())
            for text, is_done in zip(texts, together)
        )

    def encode(self, text: str) -> tuple[np.ndarray, int, int]:
        """The token ids of ``text``, the number of chunks they come from, and how often an overlap was widened."""
        chunk = partial(_Chunk, self.tokenizer, self.memory, text)
        left, first = chunk(0, self.chunk_chars), 0
        pieces = []
        overlap = self.overlap_chars
        n_widened = 0
        while left.end < len(text):
            right = chunk(left.end - overlap, left.end + self.chunk_chars)
            if boundary := self._common_boundary(left, right):
                pieces.append(left.ids[first : boundary[0]])
                left = right
                first = boundary[1]
                overlap = self.overlap_chars
            else:
                left = chunk(left.start, left.end + overlap)
                overlap, n_widened = 2 * overlap, n_widened + 1
        return np.concatenate([*pieces, left.ids[first:]]), len(pieces) + 1, n_widened

    def _common_boundary(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """The token of either chunk at which to splice: between two words on whose offsets and ids both agree."""
        tail = left.with_offsets(right.start, left.end)
        head = right.with_offsets(right.start, left.end)
        safe = right.start + self.guard, left.end - self.guard
        in_right = dict(head.word_boundaries(*safe))
        for words, token in tail.word_boundaries(*safe):
            if words in in_right:
                return len(left.ids) - len(tail.ids) + token, in_right[words]
        return None


class _Chunk:
    """The token ``ids`` of ``text[start:end]``. They come with offsets unless a ``memory`` of words supplies them."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        memory: _WordTokenCache | None,
        text: str,
        start: int,
        end: int,
    ) -> None:
        self.tokenizer = tokenizer
        self.text = text
        self.start = start
        self.end = end
        if memory:
            self.encoding, (self.ids,) = None, memory.encode(
                pa.array([text[start:end]])
            )
        else:
            self.encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
            self.ids = np.array(self.encoding.ids, np.int32)

    def with_offsets(self, start: int, end: int) -> _Chunk:
        """A part of this chunk that has offsets and covers a stretch. It is cut at spaces, which changes no token."""
        if self.encoding is not None:
            return self
        before = self.text.rfind(" ", self.start, start)
        after = self.text.find(" ", end, self.end)
        return _Chunk(
            self.tokenizer,
            None,
            self.text,
            max(before, self.start),
            self.end if after < 0 else after,
        )

    def word_boundaries(self, start: int, end: int) -> Iterator[tuple[tuple, int]]:
        """Each pair of neighbouring words that lie wholly between two offsets, and the token that starts the second."""
        for (word, _), (next_word, token) in pairwise(self._words(start, end)):
            yield (word, next_word), token

    def _words(self, start: int, end: int) -> Iterator[tuple[tuple, int]]:
        tokens = range(len(self.ids))
        before = max(
            bisect_left(tokens, start, key=lambda token: self._span(token)[0]) - 1, 0
        )
        for _, of_word in groupby(tokens[before:], self.encoding.token_to_word):
            of_word = list(of_word)
            span = self._span(of_word[0])[0], self._span(of_word[-1])[1]
            if span[1] > end:
                return
            if span[0] >= start:
                yield (span, self.ids[of_word].tobytes()), of_word[0]

    def _span(self, token: int) -> tuple[int, int]:
        start, end = self.encoding.token_to_chars(token)
        return self.start + start, self.start + end


class _WordTokenCache:
    """Encodes texts word by word, and remembers each word's tokens until a fixed amount of memory is used."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known = {}
        self.size = 0

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        packed = self._packed_ids(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        return [
            np.frombuffer(ids, np.int32)
            for ids in pc.binary_join(
                to_list_array(packed, split.offsets), b""
            ).to_pylist()
        ]

    def _packed_ids(self, words: np.ndarray) -> pa.Array:
        if self.size > _MAX_CACHE_BYTES:
            self.known, self.size = {}, 0
        packed = pa.array(list(map(self.known.get, words)), pa.binary())
        new = words[np.asarray(packed.is_null())].tolist()
        learned = []
        for first in range(0, len(new), _WORD_BATCH_SIZE):
            learned += self._encode_words(new[first : first + _WORD_BATCH_SIZE])
        self.known.update(zip(new, learned))
        self.size += (
            sum(map(len, new)) + sum(map(len, learned)) + _BYTES_PER_ENTRY * len(new)
        )
        return pc.replace_with_mask(
            packed, packed.is_null(), pa.array(learned, pa.binary())
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's packed ids. One text of them all, parted by its offsets, costs far less than a text per word."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        spaces = sizes_to_offsets([len(word) + 1 for word in words]) - 1
        ids = np.array(encoding.ids, np.int32)
        edges = ids.itemsize * np.searchsorted(
            [start for start, _ in encoding.offsets], spaces
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(edges.tolist())]
