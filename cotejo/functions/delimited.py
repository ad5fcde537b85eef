"""Strict splitting of one line of delimited text.

`from_csv` needs the column count in advance and silently repairs malformed quoting. Uploads define
their own headers, and lines with malformed quoting must be rejected, so lines are split with a regex.
Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from cotejo.functions.cells import full_match

_QUOTED_CELL = r'"[^"]*+(?:""[^"]*+)*+"'


def split_cells(line: Column, separator: str) -> Column:
    """Split a line into unquoted cells, returning null if the line is null, empty or malformed."""
    separator_pattern = re.escape(separator)
    cell_pattern = f'{_QUOTED_CELL}|[^"{separator_pattern}]*+'
    terminated_line = concat(line, lit(separator))
    is_well_formed = (line != "") & full_match(
        terminated_line, f"(?:(?>{cell_pattern}){separator_pattern})++"
    )
    cells = regexp_extract_all(
        terminated_line, lit(f"({cell_pattern}){separator_pattern}"), 1
    )
    return when(is_well_formed, transform(cells, _unquote))


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
