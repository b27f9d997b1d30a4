"""Replace personal values by stable tokens, so that logs can be shared."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64


def token(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under the secret, in hexadecimal; NULL stays NULL.

    It is built from Spark functions and needs no Python in tasks. The derived
    keys are constants of the query plan, so keep plans and event logs private.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def share_logs(clean: DataFrame, secret: str) -> DataFrame:
    """Clean rows with ``user_token`` and ``ip_token`` in place of user ids and addresses."""
    hidden = {"user_id": "user_token", "ip_address": "ip_token"}
    return clean.select(*[token(F.col(c), secret).alias(hidden[c]) if c in hidden else F.col(c) for c in clean.columns])
