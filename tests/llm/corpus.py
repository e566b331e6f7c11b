"""Generators for small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None, str | None]

# Synthetic languages: real function words, plus syllables used to generate all other words.
LANGUAGES = {
    "en": ("the of and to a in is that it for", "th er on an re he in ed nd ing sh wh"),
    "de": (
        "der die und in den von zu das sich mit",
        "en ch ung sch ein keit ü pf tz ge ä",
    ),
    "fr": ("de la le et les des en un du une", "é eau oi ment que è aux ou ier ç tre"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "one two three four",
    "ends in spaces  ",
    "x  y   z\n\n\nw \n v\nu",
    "It's 12,345.67; they'LL've 'twas\x00 nul",
    "a<|endoftext|>b <|endoftext|> c<|startoftext|> <|ENDOFTEXT|>",
    "no break   thin space 　wide\n line \x85 \x1c end",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ́x a≠",
    "漢字だけの文章です。한국어 😀👩‍👩‍👧 \U0010ffff",
    "▁mark ▁ ﬁ①",
    "12 34 !!! ### <b>|</b>",
    "same line\nsame line\n\n\n \n \nsame line \r\nsame line",
    "spam " * 80,
    "x" * 3000,
)


def generate_prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    function_words, syllables = (entries.split() for entries in LANGUAGES[lang])
    words = []
    for _ in range(n_words):
        if rng.random() < 0.3:
            word = rng.choices(function_words, [1 / rank for rank in range(1, 11)])[0]
        else:
            word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        starts_sentence = not words or words[-1].rstrip().endswith(".")
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 7, 6, 2])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).rstrip()


def generate_low_quality_text(rng: random.Random, n_words: int, kind: int) -> str:
    """Generate deliberately corrupted prose.

    ``kind`` modulo 4 selects markup noise, all caps, a navigation menu or keyword stuffing.
    """
    words = generate_prose(rng, n_words).split()
    return (
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 5),
        " ".join(word for word in words[: n_words // 10] for _ in range(10)),
    )[kind % 4]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_edge_case_corpus() -> list[Document]:
    """Build a corpus of edge-case texts, including one very long document.

    The IDs include null, duplicate, negative and boundary values.
    """
    rng = random.Random(0)
    regular_docs = [
        (100 + n, generate_prose(rng, 150, lang), lang)
        for n, lang in enumerate([*LANGUAGES] * 3)
    ]
    return [
        *((7 * index - 50, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)),
        *regular_docs,
        *regular_docs[:2],
        (100, "another text under a taken id", "en"),
        (200, generate_prose(rng, 180_000), "en"),
        (None, regular_docs[3][1], "en"),
        (None, "a text of its own without an id", None),
        (None, None, None),
        (None, None, None),
        (2**63 - 1, "the highest id", "en"),
        (-(2**63), "the lowest id", "en"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    return create_documents_df(
        spark, ((doc_id, text, lang) for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = """row fields spans SCORE predicted kept n_words words reference fit fingerprint own ids
        identity component_id n_tokens task piece length rank mixture lang_pred _salt a.b`c"""
    return docs.withColumns({name: F.lit("mine") for name in column_names.split()})
