"""Convert, parse and format UTC ``timestamp_ntz`` values, independently of the session time zone."""

from riskloom.functions.sql import literal

# yyyy-MM-ddTHH:mm:ss with up to six optional fractional digits and no time zone.
_ISO_TIME_PATTERN = literal(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z")
_ISO_LENGTH_WITH_MICROS = len("2000-01-01T00:00:00.000000")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})"


def epoch_micros(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return f"(({timestamp} - {_EPOCH}) DIV INTERVAL 1 MICROSECOND)"


# In a stream, this is constant within a micro-batch and unchanged when the batch is replayed.
PROCESSING_TIME = to_utc_ntz("current_timestamp()")


def parse_iso_time(text: str) -> str:
    """Parse an ISO string as a timestamp, returning null for other formats or an invalid date or time."""
    return (
        f"IF({text} RLIKE {_ISO_TIME_PATTERN}, try_cast({text} AS timestamp_ntz), NULL)"
    )


def format_iso_time(timestamp: str) -> str:
    """Format a timestamp as an ISO string, with six fractional digits unless they are all zero."""
    unpadded = f"replace(CAST({timestamp} AS string), ' ', 'T')"
    return f"IF(contains({unpadded}, '.'), rpad({unpadded}, {_ISO_LENGTH_WITH_MICROS}, '0'), {unpadded})"


def format_display_time(text: str) -> str:
    """Reformat an ISO string as ``HH:mm:ss d/M/yyyy``, or return a dash if it cannot be parsed."""
    parts = (
        f"substr({text}, 12, 8), ' ', try_cast(substr({text}, 9, 2) AS int), '/', "
        f"try_cast(substr({text}, 6, 2) AS int), '/', substr({text}, 1, 4)"
    )
    return f"IF({parse_iso_time(text)} IS NULL, '-', concat({parts}))"
