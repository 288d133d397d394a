"""Keyed pseudonyms from Spark's own hash functions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpwork.functions.common import as_column

#: Bytes that SHA-256 works on at a time.
BLOCK_BYTES = 64


def hmac_key(spark: SparkSession, secret: str) -> Column:
    """The inner and outer key of HMAC-SHA256 (RFC 2104) as one value for `hmac_sha256`.

    It comes from a one-row table, so that the secret stands in no query plan or event log.
    """
    import hashlib

    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    pads = tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
    schema = T.StructType([T.StructField(name, T.BinaryType()) for name in ("inner", "outer")])
    return spark.createDataFrame([pads], schema).select(F.struct("inner", "outer").alias("key")).scalar()


def hmac_sha256(key: Column, message) -> Column:
    """The message's HMAC-SHA256 in lower-case hex; NULL for NULL."""
    inner = F.sha2(F.concat(key["inner"], as_column(message).cast("binary")), 256)
    return F.sha2(F.concat(key["outer"], F.unhex(inner)), 256)
