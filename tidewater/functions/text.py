"""Text normalisation expressions: trimming, link keys and lookup keys."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only strips spaces)."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def link_key(c: Column) -> Column:
    """Lower-case and drop every white-space character, comma and semicolon.

    Store sales spell names with doubled or missing blanks and dropped
    commas; this key makes those spellings meet the catalogue's.
    """
    return F.regexp_replace(F.lower(c), r"[\s\p{Z},;]", "")


def lookup_key_part(c: Column, drop_words: Collection[str] = ()) -> Column:
    """Lower-case and drop white space and Unicode punctuation; ``$``, ``+`` and accents stay.

    ``drop_words``, in lower case, go where they stand as whole words.
    """
    lower = F.lower(c)
    if drop_words:
        lower = F.regexp_replace(lower, rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(map(re.escape, drop_words))})(?![\p{{L}}\p{{N}}])", "")
    return F.regexp_replace(lower, r"[\s\p{Z}\p{P}]", "")


def lookup_key(artist: Column, title: Column, drop_words: Collection[str] = ()) -> Column:
    """The key users' song queries are matched on: ``artist_title``.

    With ``drop_words`` such as "and", "feat" and "vs", spellings with and
    without these words meet.
    """
    return F.concat(lookup_key_part(artist, drop_words), F.lit("_"), lookup_key_part(title, drop_words))
