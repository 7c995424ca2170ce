"""Generate synthetic training data for the PII tagger when no labeled data is available.

Fake values in many formats, along with hard negatives that only resemble PII, are inserted between
ordinary corpus words. None of the values belongs to a real person.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from bequestry.llm.pii_patterns import Span, luhn_sum

# Template syntax: # is a digit, % a digit from 2 to 9, ~ a hex digit, and <name> a placeholder.
_ENTITY_TEMPLATES = {
    "email": (
        "<user>@<host>.<tld>",
        "<user>@<host>.<word>.<tld>",
        "<user> @ <host>.<tld>",
        "<user> [at] <host> [dot] <tld>",
        "<user>[at]<host>[dot]<tld>",
        "<user>[at]<host>.<tld>",
        "<user> (at) <host> (dot) <tld>",
        "<user>(at)<host>(dot)<tld>",
        "<user>(at)<host>.<tld>",
        "<user> [at] <host>.<tld>",
        "<user> at <host> dot <tld>",
        "<user> AT <host> DOT <tld>",
    ),
    "ip": (
        "<byte>.<byte>.<byte>.<byte>",
        "<byte>[.]<byte>[.]<byte>[.]<byte>",
        "2001:~~~:~~~~:~~~~:~~~~:~~~~:~~~:~~~~",
        "2001:0~~~:~~~~:0000:0000:~~~~:0~~~:~~~~",
    ),
    "card": (
        "4###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
        "37#############",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+%# ## #### ####",
        "+%# ### #######",
        "+%##########",
        "+%# # ## ## ## ##",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "%## %## ####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0### #######",
        "0###/#######",
    ),
    "ssn": ("%##-##-####",),
    "birthdate": ("<date>",),
    "address": ("<house> <Name> <street>", "<house> <Name> <Name> <street>"),
    "name": ("<Name>", "<Name> <Name>", "<Name> <Name>"),
}
# Text that may precede a value. Kinds with no empty prefix only count as PII after one of these.
_CONTEXT_PREFIXES = {
    "email": ("", "", "", "email: ", "contact ", "write to ", "mail "),
    "ip": ("", "", "", "IP ", "from ", "host: "),
    "card": ("", "", "", "card ", "card number: ", "Visa "),
    "phone": (
        "",
        "",
        "",
        "call ",
        "phone: ",
        "Tel. ",
        "fax ",
        "mobile ",
        "call me at ",
    ),
    "ssn": ("", "SSN ", "SSN: ", "social security number "),
    "birthdate": ("born ", "born on ", "Born: ", "DOB ", "DOB: ", "date of birth: "),
    "address": ("", "", "lives at ", "address: ", "ship to "),
    "name": (
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Mr ",
        "Dr ",
        "my name is ",
        "Name: ",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "%#######",
    "%#########",
    "%############",
    "#.#",
    "##.##",
    "#,###",
    "#,###,###",
    "$##.##",
    "## ## ###",
    "#### ####",
    "# # # # # #",
    "version #.#",
    "Version #.#.",
    "version #.",
    "v#.#.#",
    "#.##.#",
    "<NAME>-<NAME> #.#.",
    "#.#.%###.###",
    "%%#.9##.#.##",
    "<byte>.<byte>.<byte>.<byte>.<byte>",
    "<date>",
    "<date>",
    "on <date>",
    "released <date>",
    "Date: <date>",
    "##:##",
    "##:##:##",
    "19##-20##",
    "pages ###-###",
    "ISBN 978-#-###-#####-#",
    "order ###-#######-#######",
    "<not_a_card>",
    "<not_a_card>",
    "<not_a_card>",
    "## <Name> <word>",
    "### <Name> <Name>",
    "<Name> #",
    "<Name> <Name> ##",
    "@<user>",
    "<word> @ ##.##",
    "<word> dot <word>",
    "name is <word>",
    "name: <word>",
    "<word>_##.<word>",
    "<word>=~~~~~~~~~~~~~~~~~~",
    '<word> = "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"',
    "<NAME>#<NAME>##<NAME>",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "https://<host>.<tld>/<word>/####",
)
_PLACEHOLDER_TEMPLATES = {
    "user": (
        "<word>",
        "<word>.<word>",
        "<word>##",
        "<word>.##",
        "<word>_<word>",
        "<word>é<word>",
    ),
    "host": ("<word>", "<word>", "mail#", "example", "<word>-<word>"),
    "tld": ("com", "com", "org", "net", "edu", "io", "de", "fr", "es", "uk"),
    "house": ("%", "%#", "1##", "%##", "1###"),
    "street": (
        "Street",
        "St",
        "Avenue",
        "Ave",
        "Road",
        "Rd",
        "Lane",
        "Drive",
        "Boulevard",
        "Way",
    ),
    "date": (
        "19##-0%-1#",
        "0%/1#/19##",
        "1#.0%.19##",
        "<month> <day>, 19##",
        "<day> <month> 19##",
    ),
    "day": ("%", "1#"),
    "month": (
        "January",
        "February",
        "March",
        "April",
        "May",
        "June",
        "July",
        "August",
        "September",
        "October",
        "November",
        "December",
    ),
}
_WILDCARD_CHARACTERS = {"#": string.digits, "%": "23456789", "~": "0123456789abcdef"}
_SEPARATORS = (" ", " ", " ", " ", ". ", ", ", ".\n", "\n", "!! ", "; ", "*** ", ") ")
_COMMON_WORDS = (
    "the of and to in is that for it as was with on by at from this or we you".split()
)


class _ExampleGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self.random = Random(seed)
        self.words = [*words, *_COMMON_WORDS]

    def filled(self, template: str) -> str:
        return re.sub(r"[#%~]|<(\w+)>", self._filling, template)

    def _filling(self, match: re.Match) -> str:
        if match[0] in _WILDCARD_CHARACTERS:
            return self.random.choice(_WILDCARD_CHARACTERS[match[0]])
        if match[1] in _PLACEHOLDER_TEMPLATES:
            return self.filled(self.random.choice(_PLACEHOLDER_TEMPLATES[match[1]]))
        if match[1] == "byte":
            return str(self.random.randrange(self.random.choice((10, 256, 256))))
        if match[1] == "not_a_card":
            return self.card(error=self.random.randrange(1, 10))
        word = "".join(
            self.random.choices(string.ascii_lowercase, k=self.random.randint(4, 8))
        )
        return {"word": word, "Name": word.title(), "NAME": word.upper()}[match[1]]

    def card(self, error: int = 0) -> str:
        payload = self.filled(self.random.choice(_ENTITY_TEMPLATES["card"]))[:-1]
        return payload + str(
            (error - luhn_sum(re.sub("[^0-9]", "", payload) + "0")) % 10
        )

    def prose(self) -> str:
        start = self.random.randrange(len(self.words))
        return "".join(
            f"{word} " for word in self.words[start : start + self.random.randint(0, 5)]
        )

    def example(self) -> tuple[str, list[Span]]:
        text, spans = self.prose(), []
        kinds = list(_ENTITY_TEMPLATES)
        weights = [4 + len(templates) for templates in _ENTITY_TEMPLATES.values()]
        for kind in self.random.choices(kinds, weights, k=2):
            if self.random.random() < 0.4:
                text += self.filled(self.random.choice(_HARD_NEGATIVE_TEMPLATES))
            else:
                text += self.random.choice(_CONTEXT_PREFIXES[kind])
                template = self.random.choice(_ENTITY_TEMPLATES[kind])
                value = self.card() if kind == "card" else self.filled(template)
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value
            text += self.random.choice(_SEPARATORS) + self.prose()
        return text, spans


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Generate short texts with labeled PII spans, using prose words from ``texts`` as context."""
    words = [
        word
        for text in texts
        for word in re.findall(r"(?<!\S)[^\W\d_]+[.,]?(?!\S)", text)
    ]
    generator = _ExampleGenerator(words, seed)
    return (generator.example() for _ in range(num_examples))
