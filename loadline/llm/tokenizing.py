"""Token ids of whole texts from a ``tokenizers`` definition, without encoding any word twice."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadline.llm.arrays import to_binary_array, flatten_to_bytes, iter_text_slices

REMEMBERED_PIECES = 1_000_000
MAX_CACHED_WORD_LENGTH = 32
BYTES_PER_CALL = 1 << 15

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_DELIMITER_PATTERN = rb"[ \n,.]"
_IS_DELIMITER = bytes(
    bool(re.match(_DELIMITER_PATTERN, bytes([byte]))) for byte in range(256)
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class Encoder:
    """Gives the ids that the tokenizer gives for each whole text, without special tokens added.

    A plain byte-level tokenizer never merges across the end of a word. So texts are cut there, and
    only the pieces that were not seen lately go to the tokenizer. Any other gets whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, so a pool of threads would only get in the way of its neighbours.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_pieces = _is_plain_byte_level(json.loads(definition))
        self.known = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the bounds of each text among them."""
        data, bounds = flatten_to_bytes(texts)
        cuts = (
            np.sort(np.concatenate([bounds, _find_word_boundaries(data)]))
            if self.by_pieces
            else bounds
        )
        pieces = pc.dictionary_encode(to_binary_array(data, cuts))
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)],
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces, which then move to the front of the memory."""
        asked_as = pc.index_in(self.known, pieces).fill_null(-1).to_numpy()
        sources = np.full(len(pieces), -1)
        sources[asked_as[asked_as >= 0]] = np.flatnonzero(asked_as >= 0)
        new = np.flatnonzero(sources < 0)
        sources[new] = len(self.known) + np.arange(len(new))
        ids = pa.concat_arrays(
            [self.known_ids, *self._tokenize(pieces.take(new))]
        ).take(sources)
        if self.by_pieces:
            short = np.flatnonzero(
                pc.binary_length(pieces).to_numpy() <= MAX_CACHED_WORD_LENGTH
            )
            others = np.flatnonzero(asked_as < 0)[
                : max(0, REMEMBERED_PIECES - len(short))
            ]
            self.known = pa.concat_arrays([pieces.take(short), self.known.take(others)])
            self.known_ids = pa.concat_arrays(
                [ids.take(short), self.known_ids.take(others)]
            )
        return ids

    def _tokenize(self, pieces: pa.Array) -> list[pa.Array]:
        parts = []
        for some in iter_text_slices(pieces, BYTES_PER_CALL):
            raw = pieces[some].to_numpy(zero_copy_only=False)
            texts = [piece.decode(errors="replace") for piece in raw]
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            parts.append(
                pa.array([encoding.ids for encoding in encoded], _TOKEN_IDS_TYPE)
            )
        return parts


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """This process's encoder, whose memory of pieces outlasts a task."""
    return Encoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    spans_a_cut = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(_DELIMITER_PATTERN, token["content"].encode())
        for token in definition.get("added_tokens", [])
    )
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not (
            splitter["add_prefix_space"] or definition.get("normalizer") or spans_a_cut
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Places where the byte-level pattern splits whatever lies further left or right.

    They are white space after what is surely none, and a comma or full stop after a Latin letter
    or a digit. All white space beyond ASCII begins with one of the bytes C2, E1, E2 and E3.
    """
    places = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_DELIMITER), bool)
    )
    places = places[places >= 3]
    last, second, third = (data[places - back] for back in (1, 2, 3))
    after_no_space = (
        (last > 0x20) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))
    )
    after_letter = _IS_ALPHANUMERIC[last] | (second == 0xC3) & (last != 0x97) & (
        last != 0xB7
    )
    return places[np.where(data[places] <= 0x20, after_no_space, after_letter)]
