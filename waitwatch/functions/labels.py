"""Column expressions for building and parsing labels and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    format_string,
    lit,
    substr,
    substring_index,
)

# Label and id formats: "<code> | <title>", "<category> - <office>", "202212250014".
CODE_SEPARATOR = " | "
SERIES_SEPARATOR = " - "
ID_DATE_FORMAT = "yyyyMMdd"
ID_OPTION_FORMAT = "%04d"


def series_label(
    category: Column | str = "category_key", office: Column | str = "office_key"
) -> Column:
    """Build a chart series label. The inputs may contain the separator, so the result cannot be reliably split."""
    return concat(category, lit(SERIES_SEPARATOR), office)


def form_code(label: Column | str) -> Column:
    """Return the text before the first ``CODE_SEPARATOR``, or the whole label if there is none."""
    return substring_index(label, CODE_SEPARATOR, 1)


def first_word(label: Column | str) -> Column:
    """Return the text before the first space, or the whole label if there is none."""
    return substring_index(label, " ", 1)


def observation_id_prefix(rundate: Column | str) -> Column:
    """Return the prefix shared by all observation ids for a run date."""
    return date_format(rundate, ID_DATE_FORMAT)


def observation_id(
    rundate: Column | str = "rundate", option_id: Column | str = "option_id"
) -> Column:
    """Build a deterministic id from the run date and option id, so a replay overwrites rather than duplicates rows."""
    return concat(
        observation_id_prefix(rundate), format_string(ID_OPTION_FORMAT, option_id)
    )


def option_number(id_col: Column | str) -> Column:
    """Extract the zero-padded option id from an observation id."""
    return substr(id_col, lit(len(ID_DATE_FORMAT) + 1))
