"""HMAC-based pseudonymisation. An unkeyed hash is unsafe because the ID space is small enough to brute-force."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, sha2, unhex

# For demos only. This key is publicly known, so pseudonyms derived from it offer no protection.
DEMO_KEY = "demo-key"

# Block size and pad bytes of HMAC-SHA-256 (RFC 2104).
BLOCK_BYTES = 64
INNER_PAD = 0x36
OUTER_PAD = 0x5C


def pseudonymize(col_name: str, key: str | None) -> Column:
    """Return the hex HMAC-SHA-256 of the column's text as `pseudo_id`, preserving nulls. Raise if `key` is empty."""
    if not key:
        raise ValueError("a pseudonym key is required")
    key_bytes = key.encode()
    if len(key_bytes) > BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()

    def pad_key(pad: int) -> Column:
        return lit(bytes(byte ^ pad for byte in key_bytes.ljust(BLOCK_BYTES, b"\0")))

    inner_hash = sha2(
        concat(pad_key(INNER_PAD), col(col_name).cast("string").cast("binary")), 256
    )
    return sha2(concat(pad_key(OUTER_PAD), unhex(inner_hash)), 256).alias("pseudo_id")
