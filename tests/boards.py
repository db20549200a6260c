"""Synthetic HTML pages and CSV files for the ingestion tests."""

from draftlens.sources.schemas import BOARD_HEADERS, DAILY_HEADERS

CSV_HEADER = ",".join(DAILY_HEADERS.values())
HEADER = (
    "<tr>" + "".join(f"<th>{title}</th>" for title in BOARD_HEADERS.values()) + "</tr>"
)


def make_page_row(rank: int = 1, player: str = "Abe Cole") -> str:
    """Build an HTML table row with all eight cells."""
    cells = [rank, player, "FA", "RB", f"{rank}.5", 1, 2, 3]
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


ROW = make_page_row()


def make_page(
    rows: str = ROW, header: str = HEADER, start: str = '<table id="adp">'
) -> str:
    """Build an HTML page containing a single table."""
    return f"<html><body>{start}{header}{rows}</table></body></html>"


def make_daily_csv(day: str, *players: str) -> str:
    """Build the contents of a daily CSV file that ranks the players in the given order."""
    lines = [
        f"{rank},{name},FA,RB,{rank}.5,1,2,3,{day}"
        for rank, name in enumerate(players, 1)
    ]
    return "\n".join([CSV_HEADER, *lines, ""])
