"""Token id storage format for the operators: contiguous little-endian unsigned 32-bit integers."""

import os
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4

# A cache outlives its task, so every worker on an executor may hold one, even while idle.
_MAX_CACHE_BYTES = 64 << 20
# Python's overhead in bytes for a key, a value and a dict slot, excluding the payload.
_ENTRY_OVERHEAD = 130


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> np.ndarray:
    """Deserialize token ids written by `pack_ids`."""
    return np.frombuffer(packed, "<u4")


class PieceCache(dict):
    """Cache of packed token ids for independently encoded text pieces, such as words.

    Most pieces in a corpus are duplicates, so few lookups call `encode_piece`. When the cache is
    full, the newest half is evicted, because frequent pieces tend to be cached early.
    """

    def __init__(
        self, encode_piece: Callable[[str], bytes], max_bytes: int = _MAX_CACHE_BYTES
    ):
        super().__init__()
        self._encode_new = encode_piece
        self._max_bytes = max_bytes
        self._n_bytes = 0

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Encode each text, given as a list of pieces, into packed token ids."""
        pieces = texts.values.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.binary()).take(
            pieces.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(texts.offsets, ids), b"")

    def __missing__(self, piece: str) -> bytes:
        if self._n_bytes > self._max_bytes:
            while self._n_bytes > self._max_bytes // 2:
                self._n_bytes -= sum(map(len, self.popitem())) + _ENTRY_OVERHEAD
        packed = self[piece] = self._encode_new(piece)
        self._n_bytes += len(piece) + len(packed) + _ENTRY_OVERHEAD
        return packed
