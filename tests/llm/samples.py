"""Small test corpora. All text is synthetic."""

import random
import re

from tillframe.session import create_local_dataframe

SYLLABLES = {
    "en": "th ing er ed ly sh ow ea ght wh".split(),
    "de": "sch ung ein keit pf ä ü tz ß ach".split(),
    "fr": "eau é è oi aux ç ier ment ê que".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE école no break space \x1c\x00\x01 İ ΟΔΟΣ é 😀 <|endoftext|> it's 12",
    "a line\n \n \na line\na line \n#*$%&|<> !",
    "ho ho ho ho hum",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key score kept verdict count size hash slot host declared bucket word copies start length"
    " serial address digest original slice lines query cells rank position leads _salt _slice"
).split()


def generate_text(seed, num_words, language="en"):
    """Generate pseudo-words from a language's syllables, with short words the most frequent."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.choice((1, 1, 2, 2, 3))))
        for _ in range(num_words)
    )


def split_into_words(text, lower=False):
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_edge_case_documents():
    """Build rows with edge-case texts, a very long text, a duplicate row, and duplicate and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 40_000),
        *(generate_text(seed, 80) for seed in range(20)),
    ]
    duplicate_row = (500, generate_text("again", 70))
    id_edge_cases = [
        duplicate_row,
        duplicate_row,
        (500, generate_text("same id", 70)),
        (None, generate_text("no id", 70)),
    ]
    return [*enumerate(texts), *id_edge_cases]


def add_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    extra_columns = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def create_documents_df(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(2)
    )
