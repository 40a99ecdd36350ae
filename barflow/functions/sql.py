"""DuckDB SQL equivalents of this package's column expressions, for the reference queries that jobs are tested against."""

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def to_double(text: str) -> str:
    pattern = rf"\s*({_DECIMAL_PATTERN}|[+-]?Infinity|NaN)\s*"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END)"


def to_finite(text: str) -> str:
    return f"(CASE WHEN isfinite({to_double(text)}) THEN {to_double(text)} END)"


def to_volume(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,15}}') THEN TRY_CAST({text} AS BIGINT) END)"


def label_date(label: str) -> str:
    is_iso_date = (
        rf"regexp_full_match({label}, '\d{{4}}-\d\d-\d\d') AND {label} >= '0001'"
    )
    return f"(CASE WHEN {is_iso_date} THEN TRY_CAST({label} AS DATE) END)"


def midpoint(open_price: str, close_price: str) -> str:
    """Average the prices, casting via VARCHAR to round the double's shortest decimal form, not its binary value."""
    return f"TRY_CAST(CAST(({open_price} + {close_price}) / 2 AS VARCHAR) AS DECIMAL(18, 4))"
