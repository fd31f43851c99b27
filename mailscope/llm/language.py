"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram vector binds (multiplies) its letter vectors, each rotated
by its position. A text profile is the sum of its trigram vectors, and a language prototype is the sum of its text
profiles (Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016). Letter vectors are derived by
hashing, so no vocabulary has to be built, and training shuffles only one vector per task and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm.blocks import GOLDEN, blocks, mix64
from mailscope.llm.documents import select_id_and_text, map_batches, map_blocks

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_PROTOTYPE_BYTES = 64 << 20

_CODE_BITS = 21
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class Prototypes:
    """The learned ``languages`` in alphabetical order, with one row of ``vectors`` per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    seed: int


def fit_prototypes(
    docs: DataFrame, dimensions: int = DIMENSIONS, seed: int = 0
) -> Prototypes:
    """Fit one prototype per language from the full ``text`` of every row with a non-null ``lang``.

    Languages whose texts contain no letters are skipped, and rows are not deduplicated. All sums are over integers,
    so the result is independent of partitioning. Raises ``ValueError`` if ``lang`` has so many distinct values that
    the prototypes would exceed ``MAX_PROTOTYPE_BYTES``.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError("dimensions must be a multiple of 64, and 256 at least.")
    examples = select_id_and_text(docs, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    if (
        8 * dimensions * examples.select("lang").distinct().count()
        > MAX_PROTOTYPE_BYTES
    ):
        raise ValueError("lang has too many distinct values to be a language.")

    def sum_profiles_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums = {}
        for block in blocks(batches):
            lang = block["lang"].dictionary_encode()
            vectors = build_profiles(
                block["text"], lang.indices.to_numpy(), dimensions, seed
            ).astype(np.int64)
            for label, vector in zip(lang.dictionary.to_pylist(), vectors):
                sums[label] = sums.get(label, 0) + vector
        for label, vector in sums.items():
            if vector.any():
                yield {
                    "lang": [label] * dimensions,
                    "dimension": np.arange(dimensions),
                    "value": vector,
                }

    partial_sums = map_batches(
        examples, sum_profiles_by_language, "lang string, dimension int, value long"
    )
    totals = (
        partial_sums.groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    totals = totals.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    languages = tuple(totals["lang"].unique().to_pylist())
    return Prototypes(
        languages, totals["value"].to_numpy().reshape(len(languages), dimensions), seed
    )


def predict_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict each row's language (``lang_pred``) from the nearest prototype, with cosine similarity as ``score``.

    Negative scores are clipped to 0, and ties are broken alphabetically. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if no language was learned. There is one output row per input row, including
    duplicates and rows with a null ``doc_id``. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    unit_prototypes = _l2_normalize(prototypes.vectors.astype(np.float64))

    def predict(block: pa.RecordBatch) -> dict:
        vectors = build_profiles(
            block["text"],
            np.arange(len(block)),
            unit_prototypes.shape[1],
            prototypes.seed,
        )
        cosines = np.where(
            vectors.any(axis=1, keepdims=True),
            _l2_normalize(vectors) @ unit_prototypes.T,
            -np.inf,
        )
        cosines = np.column_stack([cosines.round(12), np.full(len(block), -2.0)])
        best_idx = cosines.argmax(axis=1)
        score = cosines.max(axis=1).clip(0, 1)
        return {
            "doc_id": block["doc_id"],
            "lang_pred": labels[best_idx],
            "score": score,
        }

    return map_blocks(
        select_id_and_text(docs), predict, "doc_id long, lang_pred string, score double"
    )


def build_profiles(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Sum trigram vectors by group, adding those of text ``i`` to row ``group_ids[i]`` of the result.

    A trigram's weight in a text is ``1 + floor(log2(count))``, so a repeated word cannot dominate the profile.
    """
    trigrams, trigram_idx, text_idx, counts = _count_trigrams(texts)
    entry_groups = group_ids[text_idx]
    entry_weights = np.frexp(counts)[1]
    profiles = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        vectors = encode_trigrams(
            trigrams[start : start + _TRIGRAM_BATCH_SIZE], dimensions, seed
        )
        entries = slice(*np.searchsorted(trigram_idx, [start, start + len(vectors)]))
        flat_idx = entry_groups[entries] * len(vectors) + trigram_idx[entries] - start
        weights = np.bincount(
            flat_idx, entry_weights[entries], len(profiles) * len(vectors)
        ).reshape(len(profiles), -1)
        profiles += weights.astype(np.float32) @ vectors
    return profiles


def encode_trigrams(trigrams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Encode each trigram as the product of its three rotated letter vectors, computed as an XOR of sign bits."""
    column_seeds = mix64(
        (
            np.arange(dimensions // 64, dtype=np.uint64)
            + np.uint64(seed % (1 << 32) << 32)
        )
        * GOLDEN
        + 1
    )
    sign_bits = np.zeros((len(trigrams), len(column_seeds)), np.uint64)
    for position in range(3):
        letters = trigrams >> position * _CODE_BITS & (1 << _CODE_BITS) - 1
        sign_bits ^= np.roll(
            mix64(letters[:, None] * GOLDEN + column_seeds), position, axis=1
        )
    return (
        1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)
    ).astype(np.float32)


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the distinct trigrams as packed code points, then parallel arrays of trigram index, text index and count.

    Entries are sorted by trigram index, then text index. Each letter is the centre of one trigram, and all non-letters
    map to the same blank code.
    """
    lowered = pc.utf8_lower(texts)
    codes = np.frombuffer(
        " ".join(["", *lowered.to_pylist(), " "]).encode("utf-32-le"), np.uint32
    )
    letter_lookup = np.zeros(codes.max() + 1, np.uint64)
    for code in np.flatnonzero(np.bincount(codes)):
        letter_lookup[code] = code if chr(code).isalpha() else 0
    codes = letter_lookup.take(codes)
    is_letter = codes[1:-1] != 0
    packed = (codes[:-2] << _CODE_BITS | codes[1:-1]) << _CODE_BITS | codes[2:]
    encoded = pa.array(packed[is_letter]).dictionary_encode()
    text_idx = np.repeat(np.arange(len(texts)), pc.utf8_length(lowered).to_numpy() + 1)[
        is_letter
    ]
    entries, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | text_idx, return_counts=True
    )
    return encoded.dictionary.to_numpy(), entries >> 32, entries & 0xFFFFFFFF, counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
