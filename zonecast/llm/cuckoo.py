"""A digest index shard: a cuckoo filter (Fan et al., 2014) and its backing keys."""

import random
import struct
from array import array
from collections.abc import Iterable

BUCKET_SLOTS = 4
INITIAL_BUCKETS = 8
MAX_EVICTIONS = 200
EMPTY_SLOT = 0


class CuckooShard:
    """A cuckoo filter with 16-bit fingerprints and a false positive rate of about 1 in 10,000.

    The full digests are stored in ``keys``, a plain list that lookups never scan. It is used to
    detect false positives on insert, validate deletions and rebuild the filter when it is resized.
    """

    def __init__(self, slots: bytes | None = None, keys: Iterable[bytes] = ()):
        self.slots = array(
            "H", slots or [EMPTY_SLOT] * (INITIAL_BUCKETS * BUCKET_SLOTS)
        )
        self.keys = list(keys)
        self._random = random.Random(0)

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._locate(digest)
        return self._find(fingerprint, buckets) is not None

    def insert(self, digests: Iterable[bytes]) -> set[bytes]:
        """Insert digests and return those that hit the filter; the rest are definitely new."""
        hits = set()
        for digest in digests:
            if digest in self:
                hits.add(digest)
            else:
                self._add(digest)
        # A false positive needs its own fingerprint, since the one it matched may be deleted later.
        for digest in sorted(hits.difference(self.keys)):
            self._add(digest)
        return hits

    def delete(self, digests: Iterable[bytes]) -> set[bytes]:
        """Delete digests and return those that were present."""
        existing = {digest for digest in digests if digest in self}.intersection(
            self.keys
        )
        for digest in sorted(existing):
            self.slots[self._find(*self._locate(digest))] = EMPTY_SLOT
        self.keys = [key for key in self.keys if key not in existing]
        return existing

    def _add(self, digest: bytes) -> None:
        self.keys.append(digest)
        placed = self._place(digest)
        while not placed:
            self.slots = array("H", [EMPTY_SLOT]) * (2 * len(self.slots))
            placed = all(map(self._place, self.keys))

    def _place(self, digest: bytes) -> bool:
        """Store a fingerprint, evicting others to alternate buckets. Return False on overflow."""
        fingerprint, buckets = self._locate(digest)
        for _ in range(MAX_EVICTIONS):
            slot = self._find(EMPTY_SLOT, buckets)
            if slot is not None:
                self.slots[slot] = fingerprint
                return True
            slot = buckets[0] * BUCKET_SLOTS + self._random.randrange(BUCKET_SLOTS)
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            buckets = (self._other_bucket(buckets[0], fingerprint),)
        return False

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        """Return a digest's fingerprint and its two candidate buckets."""
        fingerprint, bucket_hash = struct.unpack_from("<HQ", digest)
        fingerprint = fingerprint or 1
        bucket = bucket_hash % (len(self.slots) // BUCKET_SLOTS)
        return fingerprint, (bucket, self._other_bucket(bucket, fingerprint))

    def _other_bucket(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 12)) % (
            len(self.slots) // BUCKET_SLOTS
        )

    def _find(self, fingerprint: int, buckets: Iterable[int]) -> int | None:
        for bucket in buckets:
            first_slot = bucket * BUCKET_SLOTS
            if fingerprint in self.slots[first_slot : first_slot + BUCKET_SLOTS]:
                return self.slots.index(fingerprint, first_slot)
        return None
