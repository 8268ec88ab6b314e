"""Numbers in few bytes, for columns of binaries."""

from __future__ import annotations

import ctypes
import sys

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers; bytes of equal weight stand together, which packs better."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8) + pa.Codec("zstd", compression_level=3).compress(planes, asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8])
    planes = pa.Codec("zstd").decompress(packed[8:], size, asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker lives on after its task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
        if trim:
            trim(0)
