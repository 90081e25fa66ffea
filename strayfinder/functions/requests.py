"""Normalization of request lines in web server logs, so that equivalent requests group together."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace

# The page number and the default protocol do not affect the request type.
PAGE_NUMBER_PATTERN = r"\?page=[0-9]+"
DEFAULT_PROTOCOL = "HTTP/1.1"


def strip_page_number(request: Column) -> Column:
    """Remove every ``?page=N`` from the request."""
    return regexp_replace(request, PAGE_NUMBER_PATTERN, "")


def normalize_request(request: Column, trim: bool = False) -> Column:
    """Normalize a request by removing quotes, page numbers and the default protocol, in that order.

    The separator before the protocol, usually a space, is kept. Set ``trim`` to strip leading and trailing spaces.
    """
    unquoted = replace(request, lit('"'))
    normalized = replace(strip_page_number(unquoted), lit(DEFAULT_PROTOCOL))
    return F.trim(normalized) if trim else normalized
