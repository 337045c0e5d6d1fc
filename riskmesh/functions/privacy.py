"""Pseudonymise identifiers with keyed hashes."""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2


@dataclass(frozen=True)
class Secrets:
    """The pepper for all pseudonyms and the extra salt for companies. Excluded from `repr`."""

    pepper: str = field(repr=False)
    salt: str = field(repr=False)

    def __post_init__(self) -> None:
        if not (self.pepper and self.salt):
            raise ValueError("both a pepper and a salt are required")


def pseudonym(spark: SparkSession, identifier: Column | str, secret: str) -> Column:
    """Return the SHA-256 hex digest of the identifier followed by the secret, preserving nulls.

    The secret is passed as a scalar subquery because a literal would be exposed in query plans,
    and therefore in event logs and error messages.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    secret_subquery = spark.createDataFrame(pa.table({"secret": [secret]})).scalar()
    return sha2(concat(identifier, secret_subquery), 256)
