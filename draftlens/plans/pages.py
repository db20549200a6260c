"""Validate captured HTML pages and extract their draft board rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions import markup
from draftlens.functions.fields import typed
from draftlens.operators.effort import repartition_if_needed, with_column_once
from draftlens.sources.schemas import (
    BOARD_KEYS,
    BOARD_HEADERS,
    BOARD_TYPES,
    TABLE_SCHEMAS,
)

# HTML id of the table element that contains the board.
BOARD_TABLE_ID = "adp"

ROW_SCHEMA = f"capture_id bigint, row_num int, {TABLE_SCHEMAS['adp_snapshots']}"
OUTCOME_SCHEMA = """
    market_id bigint, scrape_date date, attempts bigint, status string, captured_at timestamp,
    capture_id bigint, n_rows bigint"""

_N_ROWS_EXPR = "bigint(size(board.rows)) AS n_rows"


def filter_daily_captures(pages: DataFrame) -> DataFrame:
    """Return the captures requested for a single day."""
    return pages.filter("start_date IS NULL")


def filter_range_captures(pages: DataFrame) -> DataFrame:
    """Return the captures requested for a date range."""
    return pages.filter("start_date IS NOT NULL")


def extract_status(pages: DataFrame, table_id: str = BOARD_TABLE_ID) -> DataFrame:
    """Replace each page's ``html`` with its parse ``status`` and board row count, ``n_rows``.

    ``no_table``: the page has no board. ``bad_table``: the board is truncated, is not flat or lacks
    a required header. ``ok``: any other page. Malformed pages never raise an error.
    """
    page_cols = [name for name in pages.columns if name != "html"]
    boards = _find_boards(pages, table_id)
    return boards.selectExpr(*page_cols, "board.status", _N_ROWS_EXPR)


def extract_board_rows(pages: DataFrame, table_id: str = BOARD_TABLE_ID) -> DataFrame:
    """Return the typed rows of every ``ok`` board, with ``row_num`` and the page's columns.

    Columns are matched by header text. Empty cells, missing cells and non-numeric text in numeric
    columns become null; the row is not dropped.
    """
    return select_board_rows(parse_pages(pages, table_id))


def parse_pages(pages: DataFrame, table_id: str = BOARD_TABLE_ID) -> DataFrame:
    """Parse page statuses and board rows in one pass, for jobs that need both.

    Persist the result before selecting each part. Every row carries its page's ``status`` and
    ``n_rows``. A page without board rows produces one row with a null ``row_num``.
    """
    page_cols = [name for name in pages.columns if name != "html"]
    boards = _find_boards(pages, table_id).selectExpr(
        *page_cols, "board.*", _N_ROWS_EXPR
    )
    rows = boards.selectExpr(
        *page_cols,
        "status",
        "n_rows",
        "places",
        "posexplode_outer(rows) AS (row_index, row)",
    )
    # Repartition by chunks of rows so that even a single large board is spread across tasks.
    rows = repartition_if_needed(rows, *page_cols, F.expr("row_index div 1000"))
    rows = with_column_once(rows, "cells", markup.extract_row_cells("row"))
    required_cells = F.expr("transform(places, place -> get(cells, place))")
    rows = with_column_once(
        rows, "texts", F.transform(required_cells, markup.cell_text)
    )
    typed_cols = [
        typed(F.expr(f"texts[{index}]"), BOARD_TYPES[name]).alias(name)
        for index, name in enumerate(BOARD_HEADERS)
    ]
    return rows.select(
        *page_cols, "status", "n_rows", F.expr("row_index + 1 AS row_num"), *typed_cols
    )


def select_board_rows(parsed: DataFrame) -> DataFrame:
    """Select the :func:`extract_board_rows` result from the output of :func:`parse_pages`."""
    return parsed.filter("row_num IS NOT NULL").drop("status", "n_rows")


def select_page_statuses(parsed: DataFrame) -> DataFrame:
    """Select the :func:`extract_status` result from the output of :func:`parse_pages`."""
    return parsed.filter("row_num IS NULL OR row_num = 1").drop(
        "row_num", *BOARD_HEADERS
    )


def compute_daily_outcomes(page_statuses: DataFrame) -> DataFrame:
    """Aggregate page statuses into one :data:`OUTCOME_SCHEMA` row per market and day.

    The earliest capture with a board, even a malformed one, determines the day's final status. A
    day with only ``no_table`` pages remains eligible for retry.
    """
    return merge_outcomes(page_statuses.withColumn("attempts", F.lit(1)))


def merge_outcomes(outcomes: DataFrame) -> DataFrame:
    """Merge :func:`compute_daily_outcomes` results by market and day, regardless of input order."""
    earliest_capture = "min(struct(captured_at, capture_id, status, n_rows))"
    days = outcomes.groupBy(*BOARD_KEYS).agg(
        F.expr("sum(attempts) AS attempts"),
        F.expr(f"{earliest_capture} FILTER (WHERE status != 'no_table') AS deciding"),
    )
    return days.selectExpr(
        *BOARD_KEYS,
        "attempts",
        "coalesce(deciding.status, 'no_table') AS status",
        "deciding.captured_at",
        "deciding.capture_id",
        "coalesce(deciding.n_rows, 0) AS n_rows",
    )


def _find_boards(pages: DataFrame, table_id: str) -> DataFrame:
    """Add a ``board`` struct with the status, required column indices and HTML of the data rows."""
    table_html = F.expr("parts[0]")
    required_headers = F.lit(list(BOARD_HEADERS.values()))
    tables = (
        repartition_if_needed(pages)
        .withColumn(
            "parts",
            markup.split_at_table_end(markup.after_table_start("html", table_id)),
        )
        .withColumn("rows", markup.extract_table_rows(table_html))
    )
    header = F.transform(markup.extract_row_cells(F.get("rows", 0)), markup.cell_text)
    col_indices = F.transform(
        required_headers, lambda text: F.array_position("header", text).cast("int") - 1
    )
    is_complete = F.expr("size(parts) = 2 AND array_min(places) >= 0")
    status = (
        F.when(table_html.isNull(), "no_table")
        .when(is_complete & markup.is_flat_table(table_html), "ok")
        .otherwise("bad_table")
    )
    with_headers = with_column_once(tables, "header", header).withColumn(
        "places", col_indices
    )
    data_rows = "if(status = 'ok', slice(rows, 2, size(rows)), array())"
    board = F.expr(f"struct(status, places, {data_rows} AS rows)")
    return with_column_once(with_headers.withColumn("status", status), "board", board)
