"""Text cleaning and splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` leaves tabs and non-breaking spaces."""
    trimmed = F.trim(text)
    # Skip the slow Unicode trim when both ends are already printable ASCII.
    first, last = (F.substring(trimmed.cast("binary"), pos, 1) for pos in (1, -1))
    is_clean = first.between(b"!", b"~") & last.between(b"!", b"~")
    return F.when(is_clean, trimmed).otherwise(F.btrim(trimmed, F.lit(WHITESPACE)))


def clean_employer_name(company: Column | str) -> Column:
    """Trim a company name, returning null if it is blank."""
    return F.nullif(strip_whitespace(company), F.lit(""))


def codepoint_bucket(name: Column | str, num_buckets: int) -> Column:
    """Assign a name to a stable bucket: the sum of its Unicode code points modulo `num_buckets`."""
    codepoint_sum = F.aggregate(
        F.split(name, ""),
        F.lit(0).cast("bigint"),
        lambda acc, char: acc + F.ascii(char),
    )
    return codepoint_sum % num_buckets


def row_digest(*columns: str) -> Column:
    """Compute a null-safe, 32-byte SHA-256 digest of the values in `columns`."""
    # Cast to string first, as JSON serialization truncates timestamps to milliseconds.
    fields = (
        F.col(column).cast("string").alias(str(i)) for i, column in enumerate(columns)
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
