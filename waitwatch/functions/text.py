"""Column expressions for decoding and normalizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, try_validate_utf8, upper


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input. No characters are replaced or trimmed."""
    return try_validate_utf8(raw_bytes.cast("string"))


def state_key(state_name: Column | str) -> Column:
    """Convert a state name to the join key used by the event totals: Unicode uppercase, not trimmed."""
    return upper(state_name)


def normalize_message(message: Column | str) -> Column:
    """Replace each digit sequence with ``#`` so messages differing only in ticket numbers or counts group together."""
    return regexp_replace(message, "[0-9]+", "#")
