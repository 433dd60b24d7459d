"""Helpers for building small test corpora. All words, toxic terms and defects are synthetic."""

import random
import re

from quayside.session import create_local_df

SYLLABLES = "an ber cho da el fi gu ha ïn jo ka lé mo nu or pa qui ro su te".split()
TOXIC_WORDS = ["zorgwit", "blaxhead", "vrexling"]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """score predicted kept label quality toxic n_words ids start length offset sequence_id
    bucket digest component_id count key of""".split()


def prose(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        stem = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        return stem + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0]

    return " ".join(generate_word() for _ in range(num_words))


def junk(rng: random.Random, num_words: int) -> str:
    words = prose(rng, num_words).split()
    variants = [
        " | ".join(words),
        "### ".join(words),
        " ".join(sorted(words[:6] * (num_words // 6))),
    ]
    return rng.choice(variants)


def insulting(rng: random.Random, num_words: int) -> str:
    words = prose(rng, num_words).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(num_words), rng.choice(TOXIC_WORDS))
    return " ".join(words)


LONG_TEXT = prose(random.Random(0), 220_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a\x00b     ▁x 😀 漢字 é J̌ İ <|endoftext|> it's 12.5,ok",
    " lead  and trail \n\n",
    "a b c a b c a b\na b\na b\n \n \n",
    "x" * 5_000,
    LONG_TEXT,
]
# The edge-case texts, plus a duplicate row, a duplicate text with a different ID, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 10_000),
    (10_003, "one"),
    (10_100, "one"),
    (None, "no id"),
]


def documents(spark, rows, num_partitions: int = 3):
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int, toxic int")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
