"""A small labelled dataset for training the PII tagger. All values are synthetic.

Templates are filled with random values and surrounded by random words, so that the tagger learns word shapes,
context cues and `word_classes` rather than a vocabulary. Values appear both with and without a cue. Non-PII
numbers, dates, digests, greetings, places and capitalised words serve as negative examples.
"""

import random
import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.word_classes import WORD_CLASSES

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind string, start bigint, end bigint>>"
)

# Template syntax: # is a digit, % a hex digit, ^ an uppercase letter, ~ a lowercase letter, * a letter or digit,
# _ a word and @ a capitalised word. <street> is a word from that word class; <Street> capitalises it and
# <STREET> uppercases it.
VALUE_TEMPLATES = {
    "name": ["@ @", "@ @", "@", "@ @-@", "<Given> @", "<Given>", "@ ^'@"],
    "address": [
        "# @ <Street>",
        "## @ <Street>",
        "### @ <Street>",
        "#### @ <Street>",
        "###^ @ <Street>",
        "##~ @ <Street>",
        "## @ @ <Street>",
        "#### @ @ <Street>",
        "### #th <Street>",
        "## <street_first> @",
        "<Street_first> @ ##",
    ],
    "birth_date": [
        "19##-0#-1#",
        "1#/0#/19##",
        "0#/2#/19##",
        "2#.0#.19##",
        "<Month> #, 19##",
        "<Month> 2#, 19##",
        "# <Month> 19##",
        "1# <Month> 200#",
        "<Month> #th, 200#",
    ],
    "id_number": [
        "###-##-####",
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "^^" + "#" * 20,
    ],
    "telephone": ["###-###-####", "###.###.####", "0## #### ####", "0# ## ## ## ##"],
    "secret": ["%" * 32, "%" * 40, "*#" + "*" * 22, "*#" + "*" * 38],
}

# Surrounding context for each kind of value; {} marks where the value goes.
CONTEXT_TEMPLATES = {
    "name": [
        "<Title> {}",
        "<Title> {}",
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "Name: {}",
        "my name is {}",
        "signed by {}",
    ],
    "address": ["{}", "{}", "at {}", "Address: {}", "to {}", "{}, @"],
    "birth_date": [
        "<birth> {}",
        "born on {}",
        "<BIRTH>: {}",
        "<birth>: {}",
        "<birth> is {}",
        "geboren am {}",
        "né le {}",
        "nacido el {}",
    ],
    "id_number": ["SSN {}", "account {}", "IBAN: {}", "card number {}"],
    "telephone": [
        "<phone> {}",
        "call me at {}",
        "<Phone>: {}",
        "Tel. {}",
        "<phone> _ {}",
    ],
    "secret": [
        '<secret> = "{}"',
        "<secret>: {}",
        "<SECRET>={}",
        "<secret>: '{}'",
        "<Secret> {}",
        "<secret> is {}",
    ],
}

# Values that are recognisable without a context cue.
UNAMBIGUOUS_TEMPLATES = [
    *[("name", "<Given> @")] * 8,
    ("name", "<Given> @-@"),
    ("name", "<Given> ^. @"),
    ("name", "<Given> <Given> @"),
    ("name", "<Given> <particle> @"),
    ("name", "<Given> ^'@"),
    ("name", "<Given> <Given>"),
    ("name", "<Given> ^~@"),
    ("id_number", "###-##-####"),
    ("id_number", "#### #### #### ####"),
    ("id_number", "^^" + "#" * 20),
    ("id_number", "4" + "#" * 15),
    ("id_number", "#" * 16),
    ("telephone", "###-###-####"),
]

# Numbers that are recognisable by format alone, even when several are adjacent, as in a table row.
STANDALONE_TEMPLATES = [
    ("telephone", "+", "# (###) ###-####"),
    ("telephone", "+", "## ## #### ####"),
    ("telephone", "+", "#-###-###-####"),
    ("id_number", "", "6" + "#" * 15),
    ("id_number", "", "3" + "#" * 14),
    ("id_number", "", "####-####-####-####"),
]

NON_PII_TEMPLATES = [
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "######",
    "#.#",
    "#.#.#",
    "##.##",
    "#,###",
    "#,###,###",
    "$##.##",
    "version #.#",
    "version #.",
    "page ##",
    "chapter #",
    "20##-0#-1#",
    "on 20##-0#-1#",
    "on 1#/0#/20##",
    "1#:##",
    "19##-20##",
    "## @",
    "### @ @",
    "@ @",
    "the @ @ @",
    "in @",
    "^^^",
    "^^ ^^-^^ #.#",
    "^#",
    "##kg",
    "# # #",
    "## ## ##",
    "ISBN ###-#-##-######-#",
    "the token",
    "a password",
    "the secret of",
    "the name is",
    "born in @",
    "call it",
    "the street",
    "dear",
    "commit %%%%%%%",
    'title = "@"',
    "size = ###",
    "Note: @",
    "###.##.###.##",
    "_.##\\@mail#.example.com",
    "_._",
    "_.@",
    "_-_",
    "_/_",
    "_'_",
    "_@",
    "@@",
    "___",
    "_____",
]

# Non-PII text that shares a format or context cue with PII.
HARD_NEGATIVE_TEMPLATES = [
    "Dear <Role>,",
    "Dear <Role> <Role>,",
    "Dear <Role>",
    "<When> 20## @ <Street>",
    "<when> 19## @ <Street>",
    "@ <Street>",
    "on <Month> #, 19##",
    "<Month> 2#, 20##",
    "1# <Month> 19##",
    "born in 19##",
    "<digest> " + "%" * 32,
    "<DIGEST>: " + "%" * 32,
    '<digest> = "' + "%" * 40 + '"',
    "<digest> is " + "%" * 32,
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "15" + "#" * 8,
    "16" + "#" * 11,
    "17" + "#" * 14,
    "18" + "#" * 14,
    "20" + "#" * 14,
    "20" + "#" * 12,
    "<Given>",
    "<Given>. @",
    "<Given>, @",
    "<given> _",
    "<Place_first> <Given>",
    "<Place_first> <Given> @",
    "<Given> @ <Body>",
    "<Given> <Body>",
    "<Given> <Street>",
    "## _ <street>",
    "<Place_first> @ @",
]

# Negative examples that resemble a title followed by a name but contain no real title.
NAME_LIKE_TEMPLATES = [
    "@. @",
    "@. @ @",
    "@ @",
    "@ @ @",
    "@: @ @",
    "_ _ @ @",
    "by @ @",
    "By @",
    "is @",
    "@. @.",
    "@ @,",
]
NAME_LIKE_TEMPLATES += ["^~. @", "^~~. @", "^~~~. @", "^~ @", "^~~ @"]

_CLASS_PLACEHOLDER = r"<\w+>"


def build_examples_df(spark: SparkSession, n_rows: int = 16_000) -> DataFrame:
    """Return a deterministic DataFrame of ``n_rows`` labelled examples."""
    return spark.createDataFrame(
        pa.Table.from_pylist(make_examples(n_rows)), EXAMPLES_SCHEMA
    )


def make_examples(n_rows: int, seed: int = 0) -> list[dict]:
    draw = random.Random(seed)
    return [_generate_example(draw) for _ in range(n_rows)]


def _generate_example(draw: random.Random) -> dict:
    text, spans = "", []
    separators = draw.choice(
        [[" "]] * 8
        + [[" | "], ["\n"], ["\t", "; "], [char * 2 + " " for char in "!?*#$%&-"]]
    )
    is_uppercase = draw.random() < 0.1
    for _ in range(draw.randint(1, 3)):
        text += _generate_filler(draw, separators)
        for kind, prefix, template, suffix in _sample_mentions(draw):
            value = _fill_template(draw, template)
            if kind:
                spans.append(
                    {
                        "kind": kind,
                        "start": len(text + prefix),
                        "end": len(text + prefix + value),
                    }
                )
            text += (
                prefix
                + value
                + suffix
                + draw.choice(["", "", "", ",", "."])
                + draw.choice(separators)
            )
    text = (text + _generate_filler(draw, separators)).rstrip()
    return {"text": text.upper() if is_uppercase else text, "spans": spans}


def _sample_mentions(draw: random.Random) -> list[tuple[str | None, str, str, str]]:
    """Sample one or more adjacent mentions as (kind, prefix, template, suffix). The kind is None for non-PII."""
    negative = (
        None,
        "",
        draw.choice(
            draw.choice(
                [
                    NON_PII_TEMPLATES,
                    NON_PII_TEMPLATES,
                    NAME_LIKE_TEMPLATES,
                    HARD_NEGATIVE_TEMPLATES,
                    HARD_NEGATIVE_TEMPLATES,
                ]
            )
        ),
        "",
    )
    rand = draw.random()
    kind = draw.choice([*VALUE_TEMPLATES, "name", "name"])
    if rand < 0.52:
        return [negative]
    if rand < 0.59:
        return draw.sample(
            [
                negative,
                *(
                    (*mention, "")
                    for mention in draw.choices(STANDALONE_TEMPLATES, k=2)
                ),
            ],
            draw.randint(1, 3),
        )
    if rand < 0.71:
        kind, template = draw.choice(UNAMBIGUOUS_TEMPLATES)
        return [
            (
                kind,
                _fill_template(draw, draw.choice(["", "", "", "", "@: ", "@, ", "@ "])),
                template,
                "",
            )
        ]
    prefix, suffix = re.sub(
        _CLASS_PLACEHOLDER,
        partial(_sample_class_word, draw),
        draw.choice(CONTEXT_TEMPLATES[kind]),
    ).split("{}")
    return [(kind, prefix, draw.choice(VALUE_TEMPLATES[kind]), suffix)]


def _generate_filler(draw: random.Random, separators: list[str]) -> str:
    """Generate random prose, or occasionally a headline or list in which all words have the same shape."""
    if draw.random() < 0.08:
        template = draw.choice(
            [
                "@",
                "@",
                "@",
                "^^^^^",
                "_",
                "@,",
                "@.",
                "_._",
                "_-_",
                "@.@",
                "@_",
                "_@",
                "##",
                "####",
            ]
        )
        words = [
            _fill_template(draw, template) + " " for _ in range(draw.choice([1, 24]))
        ]
        return "".join(draw.choices(words, k=draw.randint(3, 24)))
    text = ""
    punctuation = draw.choice(["", "", "", "."])
    for _ in range(draw.randint(0, 6)):
        word = (
            _random_word(draw).capitalize()
            if punctuation == "."
            else _random_word(draw)
        )
        punctuation = draw.choice(["", "", "", "", "", ",", "."])
        text += (
            word
            + punctuation
            + (
                "\n"
                if punctuation == "." and draw.random() < 0.3
                else draw.choice(separators)
            )
        )
    return text


def _random_word(draw: random.Random) -> str:
    length = draw.choice([1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, draw.randint(11, 24)])
    return "".join(draw.choices(string.ascii_lowercase, k=length))


def _fill_template(draw: random.Random, template: str) -> str:
    """Replace the template's placeholders with random values. A backslash escapes the next character."""
    alphabets = {
        "#": string.digits,
        "%": string.hexdigits[:16],
        "^": string.ascii_uppercase,
        "~": string.ascii_lowercase,
        "*": string.ascii_letters + string.digits,
    }

    def replace_placeholder(sign: re.Match) -> str:
        if sign[0].startswith("<"):
            return _sample_class_word(draw, sign)
        if sign[0] == "_":
            return _random_word(draw)
        if sign[0] == "@":
            return "".join(
                draw.choices(string.ascii_lowercase, k=draw.randint(3, 10))
            ).capitalize()
        return draw.choice(alphabets[sign[0]]) if sign[0] in alphabets else sign[0][1]

    return re.sub(rf"\\.|{_CLASS_PLACEHOLDER}|[#%^~*@_]", replace_placeholder, template)


def _sample_class_word(draw: random.Random, sign: re.Match) -> str:
    class_name = sign[0].strip("<>")
    word = draw.choice(WORD_CLASSES[class_name.lower()])
    return (
        word
        if class_name.islower()
        else word.upper() if class_name.isupper() else word.capitalize()
    )
