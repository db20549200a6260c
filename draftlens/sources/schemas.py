"""Input table schemas and column headers for published boards."""

TABLE_SCHEMAS = {
    "adp_snapshots": """
        market_id bigint, scrape_date date, rk int, player string, team string, position string,
        adp decimal(7,2), min_pick int, max_pick int, picks int""",
    "snapshot_files": """
        file_id bigint, market_id bigint, file_name string, arrived_at timestamp, content string""",
    "captured_pages": """
        capture_id bigint, market_id bigint, start_date date, scrape_date date,
        captured_at timestamp, html string""",
    "draft_picks": """
        draft_id bigint, market_id bigint, draft_date date, num_teams int, pick int, seat int,
        player string, team string, position string, picked_at timestamp""",
    "range_requests": """
        request_id bigint, market_id bigint, start_date date, end_date date, num_teams int""",
    "play_by_play": """
        season int, week int, game_id string, play_id bigint, posteam string, play_type string,
        play_desc string, down int, yardline_100 int, passer_player_id string,
        rusher_player_id string, receiver_player_id string, sack int, touchdown int,
        interception int, complete_pass int, pass_touchdown int, rush_touchdown int,
        fumble_lost int, yards_gained int, air_yards int, yards_after_catch int, cp double,
        xyac_mean_yardage double, xyac_median_yardage double""",
    "roster": """
        roster_seq bigint, player_id string, player string, full_player_name string,
        position string""",
    "rookies": "player string, rookie int",
    "name_aliases": "alias_seq bigint, draft_name string, roster_name string",
    "scoring_rules": "scoring string, stat string, points decimal(5,2)",
}

# Maps board columns to their published headers, in output order.
BOARD_HEADERS = {
    "rk": "Rk",
    "player": "Player",
    "team": "Team",
    "position": "Position(s)",
    "adp": "ADP",
    "min_pick": "Min",
    "max_pick": "Max",
    "picks": "# Picks",
}
DAILY_HEADERS = {**BOARD_HEADERS, "scrape_date": "ScrapeDate"}
RANGE_HEADERS = {
    **BOARD_HEADERS,
    "start_date": "StartDate",
    "scrape_date": "ScrapeDate",
}

# Data types of all columns that can appear in a published board.
BOARD_TYPES = {
    "market_id": "bigint",
    "capture_id": "bigint",
    "row_index": "int",
    "rk": "int",
    "player": "string",
    "team": "string",
    "position": "string",
    "adp": "decimal(7,2)",
    "min_pick": "int",
    "max_pick": "int",
    "picks": "int",
    "start_date": "date",
    "scrape_date": "date",
}

# Metadata columns of a delivered file, available without reading its contents.
DELIVERY_COLUMNS = ["file_id", "market_id", "file_name", "arrived_at"]

# Key columns for a board and for a player's history within a market.
BOARD_KEYS = ["market_id", "scrape_date"]
MARKET_PLAYER_KEYS = ["market_id", "player"]
