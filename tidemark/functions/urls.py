"""Column expressions for parsing user-entered URLs. Malformed URLs never raise an error."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional scheme, a host with at least one dot, an optional port, then a path, query, fragment or end of string.
_HOST_PATTERN = (
    r"^(?:[A-Za-z]++://|//)?+([A-Za-z0-9-]*+\.[A-Za-z0-9.-]*+)(?::[0-9]++)?(?:[/?#]|\z)"
)


def url_domain(url: Column | str) -> Column:
    """Return the text before the first slash. If the URL has a scheme, this is the scheme, such as ``https:``."""
    return F.substring_index(url, "/", 1)


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host name, or null for bare paths, placeholders and email addresses."""
    host = F.nullif(F.regexp_extract(F.trim(url), _HOST_PATTERN, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)
