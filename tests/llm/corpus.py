"""Small synthetic test corpora, with words generated from syllables."""

import random
import re

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "north": "sk al tr um be ng ord hv ar".split(),
    "south": "la mi co ción pe ra ñu te".split(),
    "east": "ка ро ни ст во ле ду".split(),
}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length, language="north"):
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def junk(seed, length):
    words = prose(seed, length).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
    ]
    return " ".join([*variants, words[:2] * (length // 2)][seed % 3])


def documents(spark, rows):
    """Build a multi-partition documents DataFrame from (id, text, ...) tuples."""
    return make_df(spark, list(rows), DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *[f"'clash' AS `{name}`" for name in names])
