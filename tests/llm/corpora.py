"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hexcast.sources.schemas import create_local_df

SYLLABLES = {
    "aa": "ka ki ku ta to na ne mi mo ra su shi".split(),
    "bb": "sch ein ung ber keit pf ä ü ver ge ta ne".split(),
    "cc": "пра вет до ско ми на ль жи ть ый".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "word",
    "123 ... 456",
    "ÉCOLE école İstanbul ſ K\u00a0no\u2003break\u0085x \x1c\x00 😀 e\u0301 漢字",
    "it's  two   spaces \n\n and\ttabs ,.  don't. <|endoftext|> end ",
    "x" * 20_000,
    "a b " * 6_000,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences in a synthetic language, with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).rstrip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with their indices as `doc_id`, coalesced to two partitions."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "a.b")})


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, sorted by `doc_id` with nulls first."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"]),
    )
