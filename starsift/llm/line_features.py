"""Language-independent structural features for each line of a text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    get_text_buffers,
    split_words,
)

# Character classes by UTF-8 leading byte. All other bytes count as letters or continuation bytes.
_CHAR_CLASSES = {
    "capitals": range(ord("A"), ord("Z") + 1),
    "digits": b"0123456789",
    "spaces": b" \t\r",
    "punctuation": b".,;:?'\"()-",
    "exclamations": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "oddities": [*range(0x09), *range(0x0E, 0x20), 0x7F, 0xC2, 0xE2, 0xEF, 0xF0],
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values())
            if byte in members
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)

FEATURES = (
    *_CHAR_CLASSES,
    "length",
    "few_words",
    "word_length",
    "repeated_words",
    "stutter",
    "ends_sentence",
    "repeats_a_line",
)


class LineFeatures(NamedTuple):
    """A row of `FEATURES` and a length for each line in a batch of documents, in order."""

    features: np.ndarray
    lengths: np.ndarray
    per_document: np.ndarray

    def with_neighbours(self) -> np.ndarray:
        """Return a bias term, position flags, and the current, previous and next line's features."""
        n_lines, n_features = self.features.shape
        doc_offsets = lengths_to_offsets(self.per_document)
        inputs = np.zeros((n_lines, 4 + 3 * n_features), np.float32)
        flags, current, previous, following = np.split(
            inputs, 4 + n_features * np.arange(3), axis=1
        )
        flags[:, 0] = flags[doc_offsets[:-1], 1] = flags[doc_offsets[1:] - 1, 2] = 1
        flags[:, 3] = flags[:, 1] * flags[:, 2]
        current[:], previous[1:], following[:-1] = (
            self.features,
            self.features[:-1],
            self.features[1:],
        )
        previous[doc_offsets[:-1]] = following[doc_offsets[1:] - 1] = 0
        return inputs

    def weights(self) -> np.ndarray:
        """Return each line's fraction of its document's characters. Blank lines have zero weight."""
        doc_indices = lengths_to_parent_indices(self.per_document)
        return (
            self.lengths
            / np.maximum(np.bincount(doc_indices, self.lengths), 1)[doc_indices]
        )


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute per-line features. An empty text is one empty line."""
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    line_counts = lines_by_doc.value_lengths().to_numpy()
    n_lines = len(lines)
    lengths = pc.utf8_length(lines).to_numpy()

    data, offsets = get_text_buffers(lines)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    columns = {
        name: np.sqrt(
            np.diff(np.flatnonzero(class_ids == class_id).searchsorted(offsets))
            / (lengths + 1)
        )
        for class_id, name in enumerate(_CHAR_CLASSES)
    }

    words, n_words = split_words(lines)
    line_word_keys = lengths_to_parent_indices(n_words) << 32 | words.indices.to_numpy()
    for name, keys in (
        ("stutter", line_word_keys),
        ("repeated_words", np.sort(line_word_keys)),
    ):
        repeat_line_indices = keys[1:][keys[1:] == keys[:-1]] >> 32
        columns[name] = np.bincount(repeat_line_indices, minlength=n_lines) / (
            n_words + 1
        )
    columns["length"] = np.log1p(lengths) / 5
    columns["few_words"] = np.exp(-n_words / 8)
    columns["word_length"] = np.log1p(lengths / (n_words + 1)) / 2
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    columns["ends_sentence"] = np.asarray(
        pc.is_in(last_chars, pa.array(list(".?!…。")))
    )
    doc_line_keys = (
        lengths_to_parent_indices(line_counts) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    columns["repeats_a_line"] = n_words > 0
    columns["repeats_a_line"][np.unique(doc_line_keys, return_index=True)[1]] = False
    features = np.stack([columns[name] for name in FEATURES], axis=1, dtype=np.float32)
    return LineFeatures(features, lengths * (n_words > 0), line_counts)
