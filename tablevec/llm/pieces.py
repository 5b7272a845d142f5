"""Encode texts as SentencePiece token ids with the `tokenizers` library, and decode them back.

Each task encodes every distinct word once, in multithreaded batches, and validates it against the
`sentencepiece` library, so parity is verified for all text at low cost. No shuffle is required.
"""

from __future__ import annotations

import os
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tablevec.llm.frames import annotate_documents, with_computed_columns
from tablevec.llm.piece_model import (
    BYTE,
    CONTROL,
    WORD_BOUNDARY_MARKER,
    UNKNOWN,
    PieceModel,
    without_normalizer,
)
from tablevec.llm.texts import (
    counts_to_offsets,
    to_binary_array,
    expand_group_indices,
    records,
    to_utf8_buffer,
)

_REMEMBERED_BYTES = 8 * 2**20
_ENTRY_BYTES = 24
_WORDS_PER_CALL = 4096

# A control token prevents the bytes on either side from combining into a character. This sentinel
# byte, which never occurs in valid UTF-8, is its placeholder until the text is decoded.
_BREAK = b"\xfe"
_STRAY_BYTES = {
    0xDC00 + byte: "" if byte in _BREAK else "\ufffd" for byte in range(0x80, 0x100)
}


def encode_texts(documents: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """Add `token_ids`, `n_tokens`, `parity` and `round_trip` using a serialized SentencePiece model.

    `parity` is true if the `sentencepiece` library produces the same normalized text and the same
    ids for every word. `round_trip` is true if the ids decode to exactly the original text; it is
    false if normalization changes the text or if the text contains the marker U+2581. Null or empty
    texts have no tokens, and strings such as `<s>` are treated as ordinary text. Rows are encoded
    independently, regardless of id.
    """
    PieceModel.parse(model)

    def make_encode_fn():
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        encoder = Encoder(model)
        decoder = Decoder(encoder.model)

        def encode_batch(texts: pa.Array) -> pa.StructArray:
            ids, parity = encoder.encode(texts)
            round_trip = pc.equal(decoder.decode(ids), texts)
            token_counts = pc.list_value_length(ids)
            return records(
                token_ids=ids,
                n_tokens=token_counts,
                parity=parity,
                round_trip=round_trip,
            )

        return encode_batch

    schema = "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    return annotate_documents(documents, make_encode_fn, schema)


def decode_texts(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Add a `text` column decoded from `token_ids`.

    Null or empty lists decode to an empty string. Control ids produce no output, null and
    out-of-vocabulary ids map to the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = Decoder(PieceModel.parse(model))

    def decode_batches(batches):
        return (records(text=decoder.decode(ids)) for ids in batches)

    return with_computed_columns(
        encoded_df, col("token_ids"), decode_batches, "text string"
    )


class Encoder:
    """Encodes batches of texts, using a bounded cache of token ids per word."""

    def __init__(self, model_proto: bytes):
        self.model = PieceModel.parse(model_proto)
        self._tokenizer = self.model.tokenizer()
        self._safe_cuts = self.model.safe_cuts().ravel()
        self._checker = SentencePieceProcessor(
            model_proto=without_normalizer(model_proto)
        )
        needs_normalizer = self.model.character_map or self.model.squeeze_spaces
        self._normalizer = (
            SentencePieceProcessor(model_proto=model_proto)
            if needs_normalizer
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether they match the `sentencepiece` library."""
        normalized = self.model.normalize(texts)
        words, word_offsets = self._words(normalized)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        ids_by_word = self._ids.take(cache_indices)
        ids_by_text = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )
        parity = (
            np.diff(counts_to_offsets(self._disputed[cache_indices])[word_offsets]) == 0
        )
        if self._normalizer is not None:
            expected = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), normalized.type
            )
            matches_expected = pc.equal(
                pc.replace_substring(expected, WORD_BOUNDARY_MARKER, " "), normalized
            )
            parity &= matches_expected.to_numpy(zero_copy_only=False)
        return ids_by_text, parity

    def _words(self, normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span; return the words and per-text word offsets."""
        data, offsets = to_utf8_buffer(normalized)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._safe_cuts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        return to_binary_array(data, split_offsets).view(
            pa.large_string()
        ), split_offsets.searchsorted(offsets)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any cache misses."""
        if self._bytes > _REMEMBERED_BYTES:
            self._forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        cache = self._entry_of
        cache_indices = np.fromiter(
            (cache.setdefault(word, len(cache)) for word in words), np.int64
        )
        for new_words in map(
            list, batched(words[cache_indices >= len(self._ids)], _WORDS_PER_CALL)
        ):
            encodings = self._tokenizer.encode_batch_fast(
                new_words, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            expected_ids = self._checker.encode(new_words, num_threads=1)
            mismatches = [
                actual != expected for actual, expected in zip(ids, expected_ids)
            ]
            self._ids = pa.concat_arrays([self._ids, pa.array(ids, self._ids.type)])
            self._disputed = np.concatenate([self._disputed, mismatches])
            self._bytes += sum(map(len, new_words)) + _ENTRY_BYTES * len(new_words)
        return cache_indices

    def _forget(self) -> None:
        self._entry_of: dict[str, int] = {}
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._disputed = np.zeros(0, bool)
        self._bytes = 0


class Decoder:
    """Decodes batches of token id lists by concatenating the bytes of their pieces."""

    def __init__(self, model: PieceModel):
        surfaces = [surface.replace(_BREAK, b"\xff") for surface in model.surfaces()]
        strip_leading_space = model.dummy_prefix or model.squeeze_spaces
        leading_surfaces = [
            (
                surface[1:]
                if strip_leading_space and piece.startswith(WORD_BOUNDARY_MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._surfaces = pa.array(
            [*surfaces, *leading_surfaces, _BREAK], pa.large_binary()
        )
        self._is_visible = np.array(model.kinds) != CONTROL
        # A model that collapses whitespace drops all leading standalone markers, not just the first.
        is_blank = np.array(
            [model.squeeze_spaces and not surface for surface in leading_surfaces]
        )
        self._begins_text = self._is_visible & ~is_blank
        self._is_byte = np.array(model.kinds) == BYTE
        self._unknown = model.kinds.index(UNKNOWN)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        vocab_size = len(self._is_visible)
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        start_candidates = np.append(np.flatnonzero(self._begins_text[ids]), len(ids))
        text_starts = start_candidates[start_candidates.searchsorted(offsets[:-1])]
        rows, positions = expand_group_indices(
            np.minimum(text_starts + 1, offsets[1:]) - offsets[:-1]
        )
        is_break = self._is_byte[ids[:-1]] & ~self._is_visible[ids[1:]]
        ids[offsets[rows] + positions] += vocab_size
        ids[1:][is_break] = 2 * vocab_size
        data, piece_offsets = to_utf8_buffer(self._surfaces.take(ids))
        raw_texts = to_binary_array(data, piece_offsets[offsets])
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw_texts.to_pylist()
            )
            return pa.array(
                [text.translate(_STRAY_BYTES) for text in escaped], pa.string()
            )
