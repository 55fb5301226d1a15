"""Tokenize text with the ``tokenizers`` library, caching encoded words on each worker.

A BPE tokenizer pre-tokenizes text into words and then encodes each word independently. Splitting
text at guaranteed word boundaries therefore preserves its token ids, and most of the pieces are
cache hits. Tokenizers that use different boundaries are detected and given unsplit text.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rinkcast.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    flat_bytes,
    mix64,
    concat_ranges,
    slice_by_size,
)
from rinkcast.llm.words import build_byte_table, make_byte_reader

ID_TYPE = np.dtype("<u4")

# Larger chunks have more duplicate words, and each distinct word is looked up once per chunk.
ENCODING_CHUNK_BYTES = 1 << 20

# Sizes of the per-worker word cache's hash table and token id buffer: 64 MB in total.
_SLOT_BITS = 20
KNOWN_ID_BYTES = 32 << 20

_BYTES_PER_CALL = 1 << 13

# End of the Latin, Greek and Cyrillic blocks, whose letters don't combine under normalization.
_ALPHABETS_END = 0x530

_ASCII_LETTER = build_byte_table(rb"[A-Za-z]")
_PUNCTUATION = build_byte_table(rb"[!-&(-/:;=?@]")
# UTF-8 leading bytes that never start a Unicode whitespace character.
_VISIBLE_START = build_byte_table(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")

_PROBE_TEXT = (
    "It's  a test, e.g. of the U.S.A.,\n\n  2,000.5 tons.\n"
    "Of the Café Ét \t(in the end)... so-called café; a&b! "
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the TOKENIZER_DIR directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points.

    These are spaces before a visible character and common punctuation after a Latin letter.
    """
    raw = data.tobytes()
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & np.frombuffer(
        raw.translate(_VISIBLE_START), bool
    )[1:]
    punct_idx = np.flatnonzero(np.frombuffer(raw.translate(_PUNCTUATION), bool)[2:]) + 2
    prev_bytes = data[punct_idx - 1]
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_accented = (
        (data[punct_idx - 2] == 0xC3) & (prev_bytes != 0x97) & (prev_bytes != 0xB7)
    )
    mask[punct_idx] = np.frombuffer(_ASCII_LETTER, bool)[prev_bytes] | is_accented
    return mask


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from characters to their normalized, pre-tokenized form.

    Covers the leading space and each letter that doesn't cause a word split.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        splitter = tokenizer.pre_tokenizer
        return (
            [w for w, _ in splitter.pre_tokenize_str(normalized)]
            if splitter
            else [normalized]
        )

    letters = [char for char in map(chr, range(_ALPHABETS_END)) if char.isalpha()]
    word_chars = [letter for letter in letters if len(pre_tokenize(f"a{letter}a")) == 1]
    return {ord(char): pre_tokenize(f"{char}a")[0][:-1] for char in [" ", *word_chars]}


class _WordCache:
    """Direct-mapped cache of token ids for words shorter than 24 bytes.

    Each slot stores the full word as its key, and a collision evicts the previous entry.
    """

    def __init__(self) -> None:
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self._ids = np.zeros(KNOWN_ID_BYTES, np.uint8)
        self._n_ids = 0

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of the distinct ``words``, calling ``encode`` on cache misses."""
        data, bounds = flat_bytes(words)
        read = make_byte_reader(data)
        ends = bounds[1:]
        lengths = np.diff(bounds)
        starts = (np.minimum(bounds[:-1] + offset, ends) for offset in (0, 8, 16))
        key = [read(start, ends - start) for start in starts]
        key[2] |= np.minimum(lengths, 24).view(np.uint64) << 56
        slot = (mix64(mix64(key[0]) + key[1] + 3 * key[2]) >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        *stored_key, location = self._slots.take(slot, axis=0).T
        is_hit = (
            (stored_key[0] == key[0])
            & (stored_key[1] == key[1])
            & (stored_key[2] == key[2])
        )
        offsets, sizes = np.divmod(location.astype(np.int64) * is_hit, 1 << 16)
        cached = binary_column(
            self._ids[concat_ranges(offsets, sizes)], lengths_to_bounds(sizes)
        )

        misses = np.flatnonzero(~is_hit)
        encoded = encode(words.take(misses))
        self._remember(
            slot[misses], [part[misses] for part in key], lengths[misses] < 24, encoded
        )
        indices = np.arange(len(words))
        indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached, encoded]).take(indices)

    def _remember(
        self, slot: np.ndarray, key: list, cacheable: np.ndarray, encoded: pa.Array
    ) -> None:
        ids, bounds = flat_bytes(encoded)
        if self._n_ids + len(ids) > len(self._ids):
            self._slots[:], self._n_ids = 0, 0
            return
        location = ((self._n_ids + bounds[:-1]) << 16 | np.diff(bounds)).view(np.uint64)
        self._slots[slot[cacheable]] = np.column_stack([*key, location])[cacheable]
        self._ids[self._n_ids : self._n_ids + len(ids)] = ids
        self._n_ids += len(ids)


class _WordEncoder:
    """Per-worker tokenizer with a cache of previously encoded words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._spellings = _spellings(tokenizer)
        self._known = _WordCache()
        self._plain_word = f"^ ?[a{''.join(map(chr, self._spellings))[1:]}]+$"
        self.may_cut = True
        self.may_cut = self._agrees_on_probe()

    def _agrees_on_probe(self) -> bool:
        """Check that word-by-word and whole-text encoding give the same ids for a probe text.

        The probe covers every kind of split point and every added token.
        """
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added, "end"])
        data = np.frombuffer(probe.encode(), np.uint8)
        expected = self._by_pipeline(pa.array([probe.encode()]))
        words = binary_column(
            data, np.array([0, *np.flatnonzero(_cuts(data)), len(data)])
        )
        return np.array_equal(
            *(flat_bytes(ids)[0] for ids in (self._encode_new(words), expected))
        )

    def _by_pipeline(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return binary_column(np.array(encoding.ids, ID_TYPE), bounds)

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode letter-only words directly with the tokenizer's model.

        They don't need pre-tokenization, which takes twice as long as the encoding itself.
        """
        data, bounds = flat_bytes(words)
        text = np.insert(data, bounds[1:-1], ord("\n")).tobytes().decode()
        ids, bounds = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, text.translate(self._spellings).split()
        ):
            ids += [token.id for token in tokens]
            bounds.append(len(ids))
        return binary_column(np.array(ids, ID_TYPE), np.array(bounds))

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.match_substring_regex(words.view(pa.string()), self._plain_word)
        is_alpha = is_alpha.to_numpy(zero_copy_only=False) & self.may_cut
        sizes = np.diff(flat_bytes(words)[1])
        encoded = [pa.array([], pa.binary())]
        for encode, mask in (
            (self._by_pipeline, ~is_alpha),
            (self._by_model, is_alpha),
        ):
            subset = words.filter(mask)
            encoded += [
                encode(subset[s]) for s in slice_by_size(sizes[mask], _BYTES_PER_CALL)
            ]
        order = (
            np.where(
                is_alpha, is_alpha.cumsum() + (~is_alpha).sum(), (~is_alpha).cumsum()
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(order)

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word independently and return its token ids."""
        return self._known.look_up(words, self._encode_new)


class Encoder:
    """Encode documents with a broadcast tokenizer definition, appending ``end_id`` to each.

    The tokenizer adds no special tokens. A special token that appears literally in the text is
    encoded as that token's id (the library default), unless ``special_as_text`` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, special_as_text: bool = False
    ):
        self.end_id = end_id
        self._special_as_text = special_as_text
        # Workers reuse a broadcast value across tasks, so anything cached in it persists too.
        self._state = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def _word_encoder(self) -> _WordEncoder:
        state = self._state.value
        if "words" not in state:
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = self._special_as_text
            state["words"] = _WordEncoder(tokenizer)
        return state["words"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts``, each followed by ``end_id``, and per-text bounds.

        Call this from within a Spark task.
        """
        word_encoder, (data, text_bounds) = self._word_encoder(), flat_bytes(texts)
        split_mask = (
            _cuts(data) if word_encoder.may_cut else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_bounds] = True
        word_bounds = np.flatnonzero(split_mask)
        words = binary_column(data, word_bounds).dictionary_encode()
        encoded_dictionary = word_encoder.encode(words.dictionary)
        raw, id_bounds = flat_bytes(encoded_dictionary.take(words.indices))
        bounds = (
            id_bounds[np.searchsorted(word_bounds, text_bounds)] // ID_TYPE.itemsize
        )
        ids = np.insert(raw.view(ID_TYPE), bounds[1:], self.end_id)
        return ids, bounds + np.arange(len(bounds))
