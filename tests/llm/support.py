"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from lakeprep.operators.reshape import create_literal_df

SYLLABLES = {
    "aa": "th er in an re on ed nd ha st ing ly".split(),
    "bb": "eau oi que ré è ment ier ou ç elle".split(),
    "cc": "ка ло ми ну ст ве ры да".split(),
}
COMMON_WORDS = {
    "aa": "the of and to in is".split(),
    "bb": "de la le et un qui".split(),
    "cc": "и в не на что он".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "one two three",
    "It's  John's\n\n\tthey'll 'S   ",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u0301",
    "日本語のテキスト 😀👩\u200d👩\u200d👧 \U0010ffff",
    "\ufeffmark \x00 nul \x1c\x1f \x85 \xa0 \u2028 \u3000 ▁ Ā",
    "<|endoftext|> <unk> <s> a<|startoftext|>b",
    "1234567890 3.14 ½ ٣",
    "x" * 5000,
    "ab " * 3000,
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate synthetic sentences in which about a third of the words are common words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        rare_word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[language]) if rng.random() < 1 / 3 else rare_word
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def create_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return create_literal_df(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def table(zone_path: str, name: str) -> list[dict]:
    return pq.read_table(f"{zone_path}/{name}.parquet").to_pylist()
