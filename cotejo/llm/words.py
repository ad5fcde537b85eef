"""Word splitting and dictionary encoding for a chunk of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cotejo.llm.arrays import run_indices, run_sums, sorted_distinct

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: flattened `codes` into a per-chunk `vocabulary`, with per-text counts in `lengths`.

    This lets per-word computations run once per distinct word in the chunk rather than once per occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        return cls._without_blanks(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.value_lengths().to_numpy(),
        )

    @classmethod
    def _without_blanks(
        cls, vocabulary: pa.Array, codes: np.ndarray, lengths: np.ndarray
    ) -> Self:
        is_nonempty = codes != pc.index(vocabulary, "").as_py()
        return cls(
            vocabulary,
            codes[is_nonempty].astype(np.intp),
            run_sums(is_nonempty, lengths, np.int64),
        )

    def respelled(self, replacements: pa.Array) -> Self:
        """Return a copy with each vocabulary entry replaced, merging duplicate entries and dropping empty words."""
        encoded = replacements.dictionary_encode()
        return self._without_blanks(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.lengths
        )

    def distinct(self) -> Self:
        """Return the distinct words of each text, in vocabulary order."""
        pairs = sorted_distinct(run_indices(self.lengths) << 32 | self.codes)
        return type(self)(
            self.vocabulary,
            pairs & 0xFFFFFFFF,
            np.bincount(pairs >> 32, minlength=len(self.lengths)),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, which identifies the word across chunks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
