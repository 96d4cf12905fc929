"""Column expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
# Matches a top-level domain, or a country-code TLD preceded by a common second-level label (e.g. co.uk).
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|or|org)\.[a-z]{2}|[^.]+)$"


def extract_host(url: str) -> Column:
    """Return the lowercase host without user info, port or trailing dot; empty if the URL is null or has no host."""
    return coalesce(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def extract_public_suffix(host: str) -> Column:
    """Return the public suffix of a host, such as ``de`` or ``co.uk``."""
    return regexp_extract(host, rf"(?:^|\.)({_SUFFIX_PATTERN})", 1)


def extract_registered_domain(host: str) -> Column:
    """Return the registered domain of a host: its public suffix plus the preceding label."""
    return regexp_extract(host, rf"(?:^|\.)((?:[^.]+\.)?{_SUFFIX_PATTERN})", 1)
