"""Content hashing to identify deliveries (input batches) for idempotent loads."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json, xxhash64

from strayfinder.sources.files import join_path
from strayfinder.sources.journal import record_or_validate_settings
from strayfinder.sources.versions import validate_path_segment


def content_digest(df: DataFrame) -> str:
    """Return a digest of all rows, including duplicates, that is independent of row order and partitioning."""
    row_hash = xxhash64(to_json(struct("*")))
    totals = (
        df.select(row_hash.alias("hash"))
        .selectExpr("count(*)", "sum(CAST(hash AS DECIMAL(38)))")
        .first()
    )
    return hashlib.sha256(repr(tuple(totals)).encode()).hexdigest()[:24]


def resolve_delivery_name(
    df: DataFrame, directory: str, name: str | None = None
) -> str:
    """Return the delivery's idempotency key for the tables in ``directory``: ``name``, or one derived from its content.

    Raises ValueError if ``name`` was already used there with different rows, since the new rows would otherwise
    be skipped as a replay.
    """
    digest = content_digest(df)
    if name is None:
        return f"rows-{digest}"
    record_or_validate_settings(
        df.sparkSession,
        join_path(directory, "_deliveries", validate_path_segment(name)),
        content=digest,
    )
    return name
