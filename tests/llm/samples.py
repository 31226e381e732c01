"""Small test corpora. All texts are synthetic."""

import random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "north": ["kor", "vask", "ul", "dro", "gni", "rak", "tov", "brel", "sku", "om"],
    "south": ["la", "mia", "né", "oui", "sa", "lé", "pi", "fa", "eu", "cho"],
    "east": ["жи", "ра", "мо", "ту", "ля", "ко", "на", "ве", "шу", "ды"],
}

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "row key spans leaks entities terms changes stretches scan matches votes quality size copies n place shard slot "
    "draw score lang_pred vector kept number start segment entry col"
).split() + ["odd.name"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "?!",
    "x",
    "a\x00b",
    "İß ǅ 😀 “é”",
    "y" * 70_000,
]

edge_case_text_strategy = st.none() | st.text(
    "ab Z09\n\t\r\x0b\x00.,'#|<éİßж \u0085 “。😀", max_size=60
)


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame from the texts, with IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, a duplicate row and a duplicate ID."""
    rows = [
        (doc_id, text, "north", "web")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)])
    ]
    duplicate = (50, generate_text(2, 80), "north", None)
    return [
        *rows,
        duplicate,
        duplicate,
        (50, generate_text(3, 80), None, "web"),
        (None, generate_text(4, 80), "north", "web"),
        (None,) * 4,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMN_NAMES))
