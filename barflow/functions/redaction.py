"""Redact API keys from the error messages of failed requests."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_replace

MASK = "***"

# An `apikey` value ends at the next query parameter, or at the whitespace, quote or parenthesis that ends the URL.
_API_KEY_PATTERN = r"""(?i)(apikey=)[^&'")\s]+"""


def redact_api_keys(text: Column) -> Column:
    """Mask the value of every `apikey=` parameter, leaving all other text unchanged."""
    return regexp_replace(text, _API_KEY_PATTERN, f"$1{MASK}")


def count_api_keys(text: Column) -> Column:
    """Count the values that `redact_api_keys` masks."""
    return regexp_count(text, lit(_API_KEY_PATTERN))
