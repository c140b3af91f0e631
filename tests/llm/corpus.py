"""Small test corpora. All texts, addresses and insults are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe
from tests.compare import get_sample_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and   trailing  \n",
    "it's they'RE we'll 12345 3.14 a--b ...!?",
    "a  b  　c\x1c d\x85 e \x1f f\t \n\n g",
    "ÉCOLE ΟΔΟΣ İstanbul Straße é ́x ﬁ ①",
    "日本語のテキスト、空白なし。🙂👩‍👩‍👧",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|StartOfText|>\n <|endoftext|> <s> </s> <unk>",
    "nul\x00byte # hash",
    "x" * 3000,
    " " * 500 + "y",
]

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    _metadata bin_id block c0 c2 cluster_id component_id count digest fingerprint group host in_target keep_id kept
    leaf locator n_tokens origin path result root rule score shard size start targets tile toxic verdict word
""".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 2000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return make_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def read_sample_rows(name: str, scale_factor: str = "sf0.001") -> list[dict]:
    return pq.read_table(
        Path(get_sample_data_dir(scale_factor)) / f"{name}.parquet"
    ).to_pylist()


def load_test_texts() -> list[str | None]:
    """Return the edge-case texts, the sample document texts, one duplicate and one very long text."""
    texts = [row["text"] for row in read_sample_rows("documents")]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        texts[0],
        generate_text(0, 30_000) + " " + "word " * 20_000,
    ]


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])
