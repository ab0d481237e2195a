"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "the an in er on re ed nd ha at en es or nt ea ti st ly sh wh".split(),
    "de": "ein ich sch ung ber ge ver keit zu au ß ä ö ü pf tz der die ach heit".split(),
    "ru": "по ра ст но ко ли на ов ен то ть ся ый ая ие про при за вы же".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "\u00a0no-break\u2003spaces\u0085stay\x1cinside",
    "\ufeffÉcole İstanbul ǅ ß 😀 𝒳 \x00 e\u0301",
    "x" * 30_000,
    "again " * 3000,
]

# Column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMNS = """key row which spans gaps n_words n_removed repeats kept perplexity language content shared digest
    node root half component_id copy item piece start ids sequence_id offset count value kind""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts or ``(doc_id, text, lang)`` tuples."""
    rows = (
        entry if isinstance(entry, tuple) else (doc_id, entry, "en")
        for doc_id, entry in enumerate(texts)
    )
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, "test", row[1] and len(row[1]) or 0) for row in rows],
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def write_table(data_dir: Path, name: str, df: DataFrame) -> str:
    """Write ``df`` as a Parquet table in ``data_dir`` and return the directory path."""
    pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_texts_by_id(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
