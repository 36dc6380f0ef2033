"""Column expressions used by every feed: number, date and label parsing."""

from tablero.functions.parsing import (
    excel_serial_to_date,
    month_key,
    nan_to_null,
    normalize_label,
    order_key,
    parse_dmy_date,
    parse_iso_date,
    parse_json,
    parse_locale_number,
    parse_month_or_date,
    parse_number,
    pct_change_expr,
    ratio,
    spread_pct,
    strip_ws,
)

__all__ = [
    "excel_serial_to_date",
    "month_key",
    "nan_to_null",
    "normalize_label",
    "order_key",
    "parse_dmy_date",
    "parse_iso_date",
    "parse_json",
    "parse_locale_number",
    "parse_month_or_date",
    "parse_number",
    "pct_change_expr",
    "ratio",
    "spread_pct",
    "strip_ws",
]
