"""Predicates for free-text columns."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_CHARACTERS = r"\p{L}\p{N}"


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or contains only spaces and control characters."""
    return ~F.coalesce(text.rlike(r"[^\x00-\x20]"), F.lit(False))


def has_phrase(text: Column, phrase: str) -> Column:
    """Check whether ``text`` contains ``phrase`` as a sequence of whole, consecutive tokens, ignoring case.

    A token is a run of Unicode letters and digits; all other characters are delimiters.
    """
    phrase_pattern = f"[^{_TOKEN_CHARACTERS}]++".join(phrase_tokens(phrase))
    return text.rlike(
        f"(?iu)(?<![{_TOKEN_CHARACTERS}]){phrase_pattern}(?![{_TOKEN_CHARACTERS}])"
    )


def phrase_tokens(phrase: str) -> list[str]:
    """Tokenize ``phrase`` for matching with ``has_phrase``."""
    tokens = re.findall(r"[^\W_]+", phrase)
    if not tokens:
        raise ValueError(f"the phrase {phrase!r} has no letters or digits")
    return tokens
