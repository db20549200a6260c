"""Player names and position labels."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position code that boards use for team defences. Defences have no box scores.
DEFENCE = "TDSP"


def strip_periods(name: Column | str) -> Column:
    """Remove periods from a name, since boards use ``A.J.`` where rosters use ``AJ``."""
    return F.replace(name, F.lit("."))


def normalize_name(name: Column | str) -> Column:
    """Remove periods and spaces and lowercase ASCII letters. Accented characters are unchanged."""
    return F.translate(name, string.ascii_uppercase + ". ", string.ascii_lowercase)


def position_label(position: str, rank: str) -> Column:
    """Build a positional rank label such as ``RB1``, using ``NA`` for a null position."""
    return F.expr(f"concat(coalesce({position}, 'NA'), string({rank}))")


def is_individual(position: str = "position") -> Column:
    """Match individual players, excluding team defences and rows with a null position."""
    return F.col(position) != DEFENCE
