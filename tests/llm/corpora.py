"""Builders for small test corpora. All text is synthetic."""

import os
import random
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row row_id block bucket owner size key label fingerprint score start end ids term known origin weight copies "
    "reached kept spans features probability prediction suffix text_hash _segment a.b"
).split()

Document = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ta", "re", "mo", "ki", "sun", "él", "ña", "or", "be", "lu"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate rows and IDs, extreme IDs, unusual characters and very long text."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        (9003, "One"),
        (9004, "  TWO\twords\n"),
        (9005, "ÉL él\u00a0no\u2003parte\x1c \x00 日本語のテキスト 😀 e\u0301"),
        (9006, generate_text(900, 40)),
        (9006, generate_text(900, 40)),
        (9006, generate_text(901, 40)),
        (None, generate_text(901, 40)),
        (None, generate_text(902, 30)),
        (None, None),
        (-(2**63), generate_text(903, 20)),
        (2**63 - 2, generate_text(903, 20)),
        (9007, generate_text(904, 25_000)),
    ]


def make_documents_df(
    spark: SparkSession, documents: list[Document], clashing: bool = True
) -> DataFrame:
    ids = [doc_id for doc_id, _ in documents]
    texts = [text for _, text in documents]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def read_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.select(*columns).toArrow() if columns else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None, eos_id: int = 2) -> list[int]:
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]
