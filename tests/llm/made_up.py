"""Small test corpora. All words, texts and defects are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricemill.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "ka ri sto vel un dra hek mor tis ul bren ska or fi ld".split(),
    "south": "lá me ção ri qui do ñe pa za vi ta gué bo al en".split(),
    "east": "ка ми ро шу да не ли во ст пе ны ж ой ту ар".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc_key row id size kind rank range hash words count chunks first removed vector scope distance kept digest "
    "weight signature item matches spans turns blocks segment directory passages own ids start piece origin withheld"
).split()


def generate_text(seed: int, num_words: int = 80, lang: str = "north") -> str:
    """Generate a single line of random sentences, deterministic for a given seed and language."""
    rng = random.Random(f"{seed} {lang}")
    words = []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + ("." if rng.random() < 0.1 or i == num_words - 1 else ""))
    return " ".join(words)


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case (id, text) rows: nulls, blanks, duplicate rows, a duplicate id and a very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\n"),
        (903, "?! 42"),
        (904, "İ ß ΟΔΟΣ J̌ é \U0001f600 x\x00y <|endoftext|> it's"),
        (905, generate_text(905)),
        (905, generate_text(905)),
        (905, generate_text(906)),
        (None, generate_text(907)),
        (None, None),
        (-3, "\n".join(generate_text(1000 + line, 500) for line in range(500))),
    ]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition documents DataFrame from rows of id, text and optionally language and source."""
    padded_rows = [
        (*row, *(None, None)[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def get_shingles(
    text: str | None, width: int = 5, whole_if_short: bool = False
) -> set[tuple[str, ...]]:
    words = re.findall(r"(?:[^\W_]|[̀-ͯ])+", (text or "").lower())
    if whole_if_short and 0 < len(words) < width:
        return {tuple(words)}
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }
