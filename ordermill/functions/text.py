"""Expressions that normalise text for comparison."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column | str) -> Column:
    """Trim spaces and convert to Unicode lower case, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mailbox(email: Column | str) -> Column:
    """Trim and lowercase an email address, and strip any ``+tag`` before its first ``@``."""
    return F.regexp_replace(folded(email), r"\A([^+@]*)\+[^@]*@", "$1@")
