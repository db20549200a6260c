"""Parse flat HTML tables with Spark's built-in regex functions.

The patterns use possessive quantifiers and stop matching an unclosed tag at the next ``<``. This
avoids excessive backtracking and deep recursion on very large or malformed pages.
"""

from __future__ import annotations

import html
import html.entities
import itertools
import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_NAME_END = r"(?=[\s/>])"
_TAG_REST = rf"(?:[^<>=]++|=\s*+{_QUOTED}?+)*+>"
_ATTRIBUTE = rf"[^\s=/<>]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s<>]*+))?+"


def _pattern_through_attribute(name: str) -> str:
    """Build a regex matching a tag's attributes up to and including the attribute name ``name``."""
    target = rf"{name}(?=[\s=/>])"
    return rf"{_NAME_END}(?:[\s/]*+(?!{target}){_ATTRIBUTE})*+[\s/]*+{target}"


_IGNORED_CONTENT = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}.*?(?:</\1\s*+>|\z))"
)
_TABLE_END = r"(?i)</table\s*+>"
_NESTED_TABLE_OR_SPAN = (
    rf"(?i)<t(?:able{_NAME_END}|[dh]{_pattern_through_attribute('(?:col|row)span')})"
)
_ROW_START = rf"(?i)<tr{_NAME_END}{_TAG_REST}"
_CELL_END = rf"/?t(?:[dhr]|head|body|foot){_NAME_END}"
_CELL = rf"(?i)<t[dh]{_NAME_END}{_TAG_REST}((?:[^<]++|<(?!{_CELL_END}))*+)"
_TAG = rf"<[/!?]?[A-Za-z]{_TAG_REST}"
_PLAIN_VALUE = r"\A[\w.]*+\z"
_ENTITY = r"\A&(?:#[0-9]++|#[xX][0-9A-Fa-f]++|[A-Za-z0-9]++);?"

# All named entities, plus numeric references 128-159, which HTML decodes as Windows-1252. Spark map
# lookups are linear scans, so the entities are grouped by first character.
_ENTITY_NAMES = sorted(
    [*html.entities.html5, *(f"#{code};" for code in range(128, 160))]
)
_ENTITIES = {
    first_char: {f"&{name}": html.unescape(f"&{name}") for name in names}
    for first_char, names in itertools.groupby(_ENTITY_NAMES, key=lambda name: name[0])
}


def after_table_start(page: Column | str, table_id: str) -> Column:
    """Return the HTML after the opening tag of the first table with this ID, or null if not found.

    Comments, scripts and styles are removed first, so tables inside them are ignored.
    """
    escaped_id = re.escape(table_id)
    start_pattern = (
        rf"(?i)<table{_pattern_through_attribute('id')}\s*+=\s*+"
        rf"""(?-i:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>])){_TAG_REST}"""
    )
    return F.get(
        F.split(F.regexp_replace(page, _IGNORED_CONTENT, ""), start_pattern, 2), 1
    )


def split_at_table_end(markup: Column | str) -> Column:
    """Split HTML at the first closing table tag, returning a single element if there is none."""
    return F.split(markup, _TABLE_END, 2)


def is_flat_table(table: Column) -> Column:
    """Return whether a table's content has no nested tables, ``rowspan`` or ``colspan``."""
    return ~table.rlike(_NESTED_TABLE_OR_SPAN)


def extract_table_rows(table: Column) -> Column:
    """Extract the markup of each table row. Closing tags are optional, as in HTML."""
    return F.filter(F.split(table, _ROW_START), lambda _, index: index > 0)


def extract_row_cells(row: Column | str) -> Column:
    """Extract the inner HTML of each cell in a row."""
    return F.regexp_extract_all(row, F.lit(_CELL), 1)


def cell_text(cell: Column) -> Column:
    """Extract a cell's text: strip tags, decode entities, then collapse and trim whitespace."""
    text = F.regexp_replace(cell, _TAG, "")
    decoded = F.when(cell.contains("&"), decode_entities(text)).otherwise(text)
    cleaned = F.trim(F.regexp_replace(decoded, r"(?U)\s++", " "))
    return F.when(cell.rlike(_PLAIN_VALUE), cell).otherwise(cleaned)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in one pass, leaving unknown names unchanged."""
    return F.array_join(F.transform(F.split(text, "(?=&)"), _decode_leading_entity), "")


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _ENTITY, 0)
    entity_map = F.from_json(
        F.lit(json.dumps(_ENTITIES)), "map<string,map<string,string>>"
    )
    mapped = F.try_element_at(
        F.try_element_at(entity_map, F.substring(entity, 2, 1)), entity
    )
    decimal_digits, hex_digits = (
        F.nullif(F.regexp_extract(entity, pattern, 1), F.lit(""))
        for pattern in (r"#0*([0-9]{1,8})", r"#[xX]0*(\w{1,8})")
    )
    code_point = F.coalesce(decimal_digits, F.conv(hex_digits, 16, 10)).cast("bigint")
    suffix = F.substr(piece, F.length(entity) + 1)
    return F.coalesce(
        F.concat(F.coalesce(mapped, _code_point_to_char(code_point)), suffix), piece
    )


def _code_point_to_char(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return F.when(is_valid, character).when(
        code_point.isNotNull(), "\N{REPLACEMENT CHARACTER}"
    )
