"""A cuckoo filter over 64-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from array import array
from collections.abc import Iterable

import numpy as np

SLOTS_PER_BUCKET = 4
_EMPTY_TAG = 0
_MAX_EVICTIONS = 200


class CuckooFilter:
    """A cuckoo filter for one shard. Each digest has a 16-bit tag (fingerprint) in one of two candidate buckets.

    Lookups check only the tags. There are no false negatives, and the false positive rate is about 1 in
    10,000 lookups. The full digests are stored to rebuild a larger table on overflow and to keep deletion safe.
    """

    def __init__(self, tags: bytes = b"", digests: bytes = b""):
        self.tags = array("H", tags or bytes(2 * SLOTS_PER_BUCKET * 16))
        self.digests = array("q", digests)

    def __contains__(self, digest: int) -> bool:
        tag, bucket = self._home(digest)
        return self._find(tag, bucket, self._other(bucket, tag)) is not None

    def admit(self, digests: Iterable[int]) -> np.ndarray:
        """Look up the digests in order and insert the new ones. Return the hits, including false positives."""
        hits = set()
        for digest in digests:
            if digest in self:
                hits.add(digest)
            else:
                self._insert(digest)
        hits = np.array(sorted(hits), np.int64)
        # A false positive needs its own tag, or deleting the colliding digest would cause a false negative.
        for digest in np.setdiff1d(hits, self.digests).tolist():
            self._insert(digest)
        return hits

    def delete(self, digests: Iterable[int]) -> None:
        """Remove the given digests, ignoring any that are not stored."""
        stored_digests = np.array(self.digests, np.int64)
        delete_mask = np.isin(stored_digests, np.fromiter(digests, np.int64))
        for digest in stored_digests[delete_mask].tolist():
            tag, bucket = self._home(digest)
            self.tags[self._find(tag, bucket, self._other(bucket, tag))] = _EMPTY_TAG
        self.digests = array("q", stored_digests[~delete_mask].tobytes())

    def _insert(self, digest: int) -> None:
        self.digests.append(digest)
        placed = self._place(digest)
        while not placed:
            self.tags = array("H", [_EMPTY_TAG]) * (2 * len(self.tags))
            placed = all(map(self._place, self.digests))

    def _place(self, digest: int) -> bool:
        """Store the digest's tag, evicting others to their alternate bucket as needed. Return False on overflow."""
        tag, bucket = self._home(digest)
        for eviction in range(_MAX_EVICTIONS):
            alt_bucket = self._other(bucket, tag)
            if (slot := self._find(_EMPTY_TAG, bucket, alt_bucket)) is not None:
                self.tags[slot] = tag
                return True
            bucket = alt_bucket
            slot = alt_bucket * SLOTS_PER_BUCKET + (tag + eviction) % SLOTS_PER_BUCKET
            tag, self.tags[slot] = self.tags[slot], tag
        return False

    def _home(self, digest: int) -> tuple[int, int]:
        return (digest >> 40) % 0xFFFF + 1, digest % (
            len(self.tags) // SLOTS_PER_BUCKET
        )

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ tag * 0x9E3779B1 >> 8) % (len(self.tags) // SLOTS_PER_BUCKET)

    def _find(self, tag: int, *buckets: int) -> int | None:
        for bucket in buckets:
            if tag in (
                slots := self.tags[
                    bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
                ]
            ):
                return bucket * SLOTS_PER_BUCKET + slots.index(tag)
        return None
