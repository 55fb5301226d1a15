"""Memory cleanup to stop reused Python workers from retaining their peak allocation."""

import ctypes
import sys

import pyarrow as pa


def release_unused_memory() -> None:
    """Return memory to the OS that earlier tasks freed but the worker's allocators still hold."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
