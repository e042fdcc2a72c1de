"""Byte-level BPE tokenization that splits text at stable boundaries and caches the encoded segments.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex into runs of letters, digits, other
symbols and whitespace, and only merges bytes within a pre-token. The regex has no lookbehind and only
uses lookahead after whitespace. Regardless of context, a pre-token therefore always ends between

- a non-whitespace character and a following space or line feed, and
- an ASCII letter or digit and a following ASCII punctuation mark,

unless an added token contains the pair. Encoding each side of such a *stable boundary* separately
yields the same tokens as encoding the whole text.
"""

import json
import os
import string
from collections.abc import Sequence
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_BYTES = 4
MAX_REMEMBERED_BYTES = 1 << 23

_ENCODE_BATCH_SIZE = 512


class Encoding(NamedTuple):
    """Concatenated token ``ids`` for a batch of texts, with a mapping from byte offsets to token offsets.

    ``bounds`` holds the sorted byte offsets of all stable boundaries and text boundaries.
    ``tokens_before`` holds the number of tokens preceding each of those offsets.
    """

    ids: np.ndarray
    bounds: np.ndarray
    tokens_before: np.ndarray
    text_edges: np.ndarray

    def token_edges(self) -> np.ndarray:
        """Return the start offset of each text in ``ids``, followed by the end offset of the last text."""
        return self.tokens_before[np.searchsorted(self.bounds, self.text_edges)]


class ByteBpe:
    """Tokenizer for Spark tasks, loaded from a ``tokenizers`` JSON file that is only needed on the driver.

    Does not add special tokens, pad or truncate. Special token strings in the input are encoded as
    their token IDs. Words repeat often in natural text, so each task caches the IDs of recent segments.
    """

    def __init__(self, spark: SparkSession, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _has_stable_boundaries(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._definition = spark.sparkContext.broadcast(
            json.dumps(config | {"truncation": None, "padding": None})
        )
        self._stable_pairs = _stable_pairs(
            [token["content"].encode() for token in config["added_tokens"]]
        )
        self._space_endings = _unicode_space_suffixes()
        self._token_bytes = _token_bytes(config)
        self._tokenizer = None
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: Sequence[bytes]) -> Encoding:
        """Encode each UTF-8 text independently. Invalid bytes are treated as the replacement character."""
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = self._is_stable(joined)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        packed = pa.array(
            self._packed_ids(segments.dictionary.to_pylist()), pa.large_binary()
        ).take(segments.indices)
        _, offsets, ids = packed.buffers()
        tokens_before = np.frombuffer(offsets, np.int64, len(boundaries)) // ID_BYTES
        return Encoding(
            np.frombuffer(ids, "<u4", tokens_before[-1]),
            boundaries,
            tokens_before,
            text_offsets,
        )

    def _is_stable(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_stable = np.zeros(len(data) + 1, bool)
        is_stable[1:-1] = self._stable_pairs.ravel()[pairs]
        is_stable[2:] &= ~self._space_endings.ravel()[pairs]
        return is_stable

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        if self._remembered_bytes > MAX_REMEMBERED_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        for uncached in batched(
            [seg for seg in segments if seg not in self._remembered], _ENCODE_BATCH_SIZE
        ):
            self._remembered.update(zip(uncached, self._encode_pieces(uncached)))
            self._remembered_bytes += sum(map(len, uncached))
        return [self._remembered[seg] for seg in segments]

    def _encode_pieces(self, segments: Sequence[bytes]) -> list[bytes]:
        """Encode segments, concatenating those that meet at stable boundaries to amortize per-call overhead."""
        if self._tokenizer is None:
            # Each task has one core, so stop the library from starting a thread per machine core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = Tokenizer.from_str(self._definition.value)
        sanitized = [seg.decode(errors="replace").encode() for seg in segments]
        joined = b"".join(sanitized)
        offsets = np.cumsum([0, *map(len, sanitized)])
        texts = [
            joined[start:end].decode()
            for start, end in pairwise(offsets[~self._is_stable(joined)[offsets]])
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        packed_offsets = (
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right")
            * ID_BYTES
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(packed_offsets.tolist())]


def _has_stable_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or model.get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by token ID."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _stable_pairs(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of byte pairs that form a stable boundary, not accounting for non-ASCII whitespace."""
    stable = np.zeros((256, 256), bool)
    stable[ord("!") :, list(b" \n")] = True
    stable[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    for token in added_tokens:
        for pair in pairwise(token):
            stable[pair] = False
    return stable


def _unicode_space_suffixes() -> np.ndarray:
    """Build a lookup table of the last two bytes of each non-ASCII whitespace character (the highest is U+3000)."""
    suffixes = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        suffixes[tuple(space.encode()[-2:])] = True
    return suffixes
