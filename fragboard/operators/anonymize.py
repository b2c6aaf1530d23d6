"""Pseudonymization of match ids, so that a table can be shared."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fragboard.functions.ids import keyed_uuid


def rekey_matches(
    rows: DataFrame, by: Sequence[str] = (), secret: str | None = None
) -> DataFrame:
    """Replace each match id with a new UUID v4, distinct for each value of ``by``.

    The new id is a keyed hash of the old one, so there is no mapping table to shuffle or leak.
    Anyone who knows ``secret`` can link the ids; by default it is generated randomly and discarded.
    The secret appears in the query plan, so Spark's event log is as sensitive as the original ids.
    """
    return rows.withColumn(
        "match_id", keyed_uuid(secret or secrets.token_hex(16), *by, "match_id")
    )
