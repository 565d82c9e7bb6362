"""Token ids of text columns, assembled from a cache of encoded segments.

Tokenizers cut a text at places no token can cross, so equal segments have equal ids
wherever they stand. Each worker keeps the segments it has met.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from marketlens.llm.terms import slices

CACHE_ENTRIES = 800_000
CACHED_LENGTH = 48
GROUP_BYTES = 1 << 18  # texts that are encoded together


class SegmentEncoder:
    """Encodes whole texts; ``encode`` gives each new segment's ids as 32-bit integers.

    The cache is emptied when it holds ``CACHE_ENTRIES`` segments, and keeps none longer than
    ``CACHED_LENGTH``, so its size is bounded.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]]):
        self.split, self.encode = split, encode
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        known, parts = self.known, [self.split(t) for t in texts]
        new = list(set().union(*parts).difference(known))
        if new:
            known.update(zip(new, self.encode(new), strict=True))
        out = [b"".join(map(known.__getitem__, segments)) for segments in parts]
        if len(known) > CACHE_ENTRIES:
            known.clear()
        else:
            for segment in new:
                if len(segment) > CACHED_LENGTH:
                    del known[segment]
        return out

    def column(self, texts: pa.Array, last: bytes = b"") -> pa.Array:
        """A list of ids per text, each followed by ``last``; a null text is an empty one."""
        parts = [p + last for own in slices(texts, GROUP_BYTES) for p in self.ids([t or "" for t in own.to_pylist()])]
        offsets = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))
