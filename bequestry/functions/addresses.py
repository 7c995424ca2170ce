"""Parse US and Canadian addresses into normalized components that tolerate spelling variations."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each street suffix's postal abbreviation to its alternate spellings.
STREET_SUFFIXES = {
    "ave": ("av", "avenue"),
    "blvd": ("boulevard",),
    "cir": ("circle",),
    "cres": ("crescent",),
    "ct": ("court",),
    "dr": ("drive",),
    "hwy": ("highway",),
    "ln": ("lane",),
    "pkwy": ("parkway",),
    "pl": ("place",),
    "rd": ("road",),
    "sq": ("square",),
    "st": ("str", "street"),
    "ter": ("terrace",),
    "way": (),
}


def _generate_typos(word: str) -> list[str]:
    """Return variants of a word with one letter deleted or two adjacent letters transposed.

    Short words are skipped because a typo could turn them into a different word.
    """
    positions = range(1, len(word)) if len(word) > 5 else ()
    deletions = [word[:i] + word[i + 1 :] for i in positions]
    return deletions + [
        word[:i] + word[i : i + 2][::-1] + word[i + 2 :] for i in positions
    ]


_SUFFIX_BY_SPELLING = {
    spelling: suffix
    for suffix, aliases in STREET_SUFFIXES.items()
    for word in (suffix, *aliases)
    for spelling in (word, *_generate_typos(word))
}
_SUFFIX_PATTERN = rf"(?:{'|'.join(_SUFFIX_BY_SPELLING)})\b"
_DIRECTION_PATTERN = r"(?:n|s|e|w|ne|nw|se|sw|north|south|east|west)\b"
_UNIT_PATTERN = r"(?:\b(?:apartment|apt|ste|suite|unit)\b|#)"
# Matches a house number, an optional direction and the street name. The name ends at a street
# suffix (optionally followed by a direction), a unit designator, a comma or the end of the string.
_STREET_PATTERN = (
    rf"^(?:.*?,)?? ?(\d+[a-z]?) (?:({_DIRECTION_PATTERN}) (?!{_SUFFIX_PATTERN}))?([^,]+?)"
    rf"(?: ({_SUFFIX_PATTERN})(?: ({_DIRECTION_PATTERN}))?| ?(?:{_UNIT_PATTERN}|,|$)).*"
)

# Maps accented Latin letters to their unaccented ASCII equivalents.
_ACCENT_TO_ASCII = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x180))
    if "a" <= (plain := unicodedata.normalize("NFD", letter)[0]) <= "z"
}


def normalize_address_text(text: Column | str) -> Column:
    """Lowercase the text and strip accents and punctuation.

    Commas and ``#`` are preserved, and line breaks are replaced with commas.
    """
    unaccented = F.translate(
        F.lower(text), "".join(_ACCENT_TO_ASCII), "".join(_ACCENT_TO_ASCII.values())
    )
    single_line = F.regexp_replace(unaccented, r"[\r\n]+", ",")
    return F.trim(F.regexp_replace(single_line, r"[^\p{L}\p{N},#]+", " "))


def parse_street(normalized_street: Column) -> dict[str, Column]:
    """Parse normalized text into ``house_number``, ``street_name``, ``street_kind`` and ``unit``.

    The house number includes any direction, and ``street_kind`` is the abbreviated street suffix.
    Text that is not a street address, such as a PO box, is treated entirely as the street name.
    Missing components are null.
    """
    parts = F.split(
        F.regexp_replace(normalized_street, _STREET_PATTERN, "|$1|$3|$4|$2$5"), r"\|"
    )
    number, name, suffix, direction = (F.get(parts, index) for index in (1, 2, 3, 4))
    suffix_map = F.map_from_arrays(
        F.lit(list(_SUFFIX_BY_SPELLING)), F.lit(list(_SUFFIX_BY_SPELLING.values()))
    )
    direction_abbr = F.regexp_replace(direction, "orth|outh|ast|est", "")
    # Preserve spaces between digits so that "box 1 23" does not match "box 12 3".
    compact_name = F.regexp_replace(
        F.coalesce(name, normalized_street), r"[,#]|(?<!\d) | (?!\d)", ""
    )
    return {
        "house_number": F.concat(number, F.lit(" "), direction_abbr),
        "street_name": F.nullif(compact_name, F.lit("")),
        "street_kind": suffix_map[suffix],
        "unit": F.nullif(
            F.regexp_extract(normalized_street, rf"{_UNIT_PATTERN}[ #]*(\w+)", 1),
            F.lit(""),
        ),
    }


def normalize_postal_code(postal_code: Column | str) -> Column:
    """Uppercase a postal code and strip separators and any ZIP+4 extension. Return null if empty."""
    compact_code = F.regexp_replace(F.upper(postal_code), "[^A-Z0-9]", "")
    return F.nullif(F.regexp_replace(compact_code, r"^(\d{5})\d{4}$", "$1"), F.lit(""))
