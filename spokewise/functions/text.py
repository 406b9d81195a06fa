"""String column functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this avoids loading Unicode case tables on the executors."""
    return translate(text, ascii_uppercase, ascii_lowercase)
