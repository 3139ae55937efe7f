"""Sources: sheets, category codes and the request log."""

from rankwise.sources.sheets import (
    CATEGORY_CODES,
    KEY_COLUMNS,
    OFFER_COLUMNS,
    as_text,
    rank_column,
    read_category_codes,
    read_cutoff_sheet,
    read_rank_requests,
    read_yearly_sheets,
    table_path,
)

__all__ = [
    "CATEGORY_CODES",
    "KEY_COLUMNS",
    "OFFER_COLUMNS",
    "as_text",
    "rank_column",
    "read_category_codes",
    "read_cutoff_sheet",
    "read_rank_requests",
    "read_yearly_sheets",
    "table_path",
]
