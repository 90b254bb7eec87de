"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "an ber co da el fi gor hu in ja ko lem mi no or pa qui ras so tu ul ve wi zé".split()
_COMMON_WORDS = "the of and to a in is it".split()

# Synthetic edge cases for tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's   ONE,\n\ntwo...  they'LL see\n three!?",
    "a <|endoftext|>b<|startoftext|>  <|endoftext|> <|ENDOFTEXT|> <|endof",
    "é é İstanbul ΟΔΟΣ Straße ﬁn ́lead .̸",
    "no break 　 wide  \u0085 line \n\x1c \x00 end᠎ ​ ",
    "日本語のテキスト。 👩‍👩‍👧 ١٢٣ ²³ 3.14 \U0001e4d0\U00031350",
    "a" * 5001,
    "!" * 700 + " " * 700 + "ab" * 700,
]


def prose(seed: object, words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = Random(str(seed))

    def generate_word(position: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.25 else synthetic_word
        return (
            word.capitalize()
            if position % 12 == 0
            else f"{word}." if position % 12 == 11 else word
        )

    return " ".join(map(generate_word, range(words)))


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by appending symbols, uppercasing or inserting numbers, depending on ``seed``."""
    corruptions = (
        lambda word: f"{word}###",
        lambda word: word.upper(),
        lambda word: f"{word} {len(word) * 1234567 + seed}",
    )
    return " ".join(map(corruptions[seed % 3], prose(seed, words).split()))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    rows = list(rows)
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}),
        schema,
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def create_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Create documents from ``EDGE_CASE_TEXTS`` and one long text.

    Includes null, duplicate and boundary IDs, a duplicate row, and column names that may collide or need quoting.
    """
    duplicate = prose("copied", 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, prose("long", 30_000)),
        (None, duplicate),
        (None, None),
        (-(2**63), "least"),
    ]
    rows += [
        (101, duplicate),
        (101, duplicate),
        (101, prose("same id", 60)),
        (2**63 - 1, "greatest"),
    ]
    docs = table(spark, "doc_id long, text string", rows)
    names = (
        "key",
        "_key",
        "_record",
        "_entry__key",
        "_counter",
        "_origin",
        "document",
        "a.b c",
        *conflicting_columns,
    )
    return docs.selectExpr(
        "*", "map('k', 1) AS tags", *(f"'theirs' AS `{name}`" for name in names)
    )


def assert_preserves_input(
    result: DataFrame, docs: DataFrame, *output_columns: str
) -> list:
    """Assert that ``result`` keeps all rows and columns of ``docs`` and has each output column once. Return its rows."""
    assert all(
        [column.lower() for column in result.columns].count(name) == 1
        for name in output_columns
    )
    passthrough_columns = [
        column for column in docs.columns if column.lower() not in output_columns
    ]
    rows = result.collect()

    def normalize_rows(records: list) -> list[str]:
        return sorted(
            repr([row[column] for column in passthrough_columns]) for row in records
        )

    assert normalize_rows(rows) == normalize_rows(docs.collect())
    assert all(row[name] != "theirs" for row in rows for name in output_columns)
    return rows
