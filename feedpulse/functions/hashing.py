"""Deterministic hash bucketing of users.

A user's bucket is the whole 128-bit MD5 digest of ``'<id>-<salt>'`` read as an
unsigned big-endian integer, modulo the bucket count. Spark's ``conv`` cannot
hold 128 bits, so the digest is folded as four 32-bit words with
``acc = (acc * 2^32 + word) mod n``, which stays inside a signed long for any
``n < 2^31`` and equals the full-width remainder.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(id_col: Column, salt, n_buckets) -> Column:
    salt_col = salt if isinstance(salt, Column) else F.lit(str(salt))
    n = n_buckets if isinstance(n_buckets, Column) else F.lit(int(n_buckets))
    n = n.cast("long")
    digest = F.md5(F.concat(id_col.cast("string"), F.lit("-"), salt_col))
    acc = F.lit(0).cast("long")
    for i in range(4):
        word = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(1 << 32) + word, n)
    return acc.cast("int")
