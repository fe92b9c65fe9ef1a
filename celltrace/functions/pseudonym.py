"""Pseudonymous user ids.

A user id is the first 15 hexadecimal digits (60 bits) of the SHA-256 digest of the subscriber
key's decimal text, read as an integer. 60 bits keep the id positive in a ``bigint`` and make
collisions negligible for any realistic subscriber base. The same expression is easy to state in
other engines, which lets exports be checked outside Spark.

An unsalted digest of a small key space can be reversed by hashing every key, so a salt may be
given. The salted digest is taken over ``salt + ':' + key``; the salt must stay fixed across runs
or history keys stop matching.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = 15


def pseudonym(key: Column | str, salt: str | None = None) -> Column:
    """Return the ``bigint`` pseudonym of a subscriber key column; null stays null."""
    key = F.col(key) if isinstance(key, str) else key
    text = key.cast("string")
    if salt is not None:
        text = F.concat(F.lit(f"{salt}:"), text)
    digest = F.sha2(text, 256)
    return F.conv(F.substring(digest, 1, HEX_DIGITS), 16, 10).cast("bigint")
