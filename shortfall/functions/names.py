"""Company name normalization for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    translate,
    upper,
)

# Maps common words in company names to their canonical abbreviations.
ABBREVIATIONS = {
    "INCORPORATED": "INC",
    "INCORPOREE": "INC",
    "LIMITED": "LTD",
    "LIMITEE": "LTD",
    "LTEE": "LTD",
    "CORPORATION": "CORP",
    "COMPANY": "CO",
    "LABORATORIES": "LABS",
}

# Maps accented Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x180))
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def company_key(name: Column | str) -> Column:
    """Build a match key by normalizing a name's case, accents, whitespace, punctuation and abbreviations.

    Names with different legal forms or spellings get distinct keys, since unrelated companies
    often differ by a single letter. A name without letters or digits is returned unchanged.
    """
    unaccented = translate(
        upper(name), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    normalized = regexp_replace(
        regexp_replace(unaccented, r"[\u0300-\u036f]", ""), "&", " AND "
    )
    for word, abbreviation in ABBREVIATIONS.items():
        normalized = regexp_replace(normalized, rf"\b{word}\b", abbreviation)
    return coalesce(
        nullif(regexp_replace(normalized, r"[^\p{L}\p{M}\p{N}]", ""), lit("")), name
    )
