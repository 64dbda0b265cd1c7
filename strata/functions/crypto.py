"""Column fingerprints and reversible column protection (built-in functions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digest widths accepted by ``fingerprint``; md5 and sha1 have their own functions.
SHA2_BITS = {"sha224": 224, "sha256": 256, "sha384": 384, "sha512": 512}


def fingerprint(c: Column, algorithm: str = "sha256") -> Column:
    """Lower-case hex digest of the UTF-8 bytes of ``c``."""
    data = F.encode(c, "UTF-8")
    if algorithm == "md5":
        return F.md5(data)
    if algorithm == "sha1":
        return F.sha1(data)
    return F.sha2(data, SHA2_BITS[algorithm])


def encrypt_column(c: Column, key_hex: str) -> Column:
    """AES-256-CBC with PKCS#7 padding and a fresh random IV, returned as IV || ciphertext."""
    return F.aes_encrypt(F.encode(c, "UTF-8"), F.unhex(F.lit(key_hex)), F.lit("CBC"), F.lit("PKCS"))


def decrypt_column(c: Column, key_hex: str) -> Column:
    """Inverse of ``encrypt_column``: the original text."""
    return F.decode(F.aes_decrypt(c, F.unhex(F.lit(key_hex)), F.lit("CBC"), F.lit("PKCS")), "UTF-8")
