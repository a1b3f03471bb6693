"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row score Predicted kept keep_id serial salt content size key origin taken identity "
    "fingerprint root nearest spans kind start length piece passage words dice a.b"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "aeinrst") -> str:
    """Generate `num_words` space-separated random words from `alphabet`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def ngram_hash(ngram: str) -> int:
    """Compute the 32-bit hash the models use to bucket an n-gram, one character at a time."""
    value = 1
    for character in ngram:
        value = (value ^ ord(character)) * 0x9E3779B1 % 2**32
    return value


LONG_TEXT = generate_text(0, 60_000)

# Covers nulls in every column; empty, blank and very long texts; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "xx", "web", 0),
    (3, " \t\n\x0b\x0c\r", "xx", "web", 6),
    (4, "One", "xx", "Web", -3),
    (5, generate_text(5, 40), "xx", "books", None),
    (5, generate_text(5, 40), "xx", "books", None),
    (6, generate_text(6, 30, "klmou"), "yy", None, 150),
    (6, generate_text(7, 30, "klmou"), None, "web", 150),
    (None, generate_text(8, 20), "xx", "🏁", 100),
    (None, "One", "xx", "\uffe0", 3),
    (-7, "İß 🏁\xa0é\x00 1234", "yy", "", 12),
    (2**62, LONG_TEXT, "xx", "web", len(LONG_TEXT)),
    (9, LONG_TEXT + " end", "xx", "books", 2**62),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame with `CONFLICTING_COLUMNS`, padding short rows with nulls."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))
    )


def write_corpus(spark: SparkSession, output_dir: Path) -> str:
    """Write small inputs for all jobs: two languages, with junk, duplicates, licences and emails."""
    rng, docs = random.Random(0), []
    suffixes = ["", "", "", ". Released under the MIT License.", " ana@example.test"]
    for n in range(200):
        lang, alphabet = [("xx", "aeinrst"), ("yy", "klmoupb")][n % 2]
        text = (
            generate_text(n % 180, 30 + n % 180, alphabet) + suffixes[n % 5]
            if n % 7
            else "$$$ " * (n + 9)
        )
        docs.append((n, text, lang, ["web", "books", "news"][n % 3], len(text)))
    sites = ["example.org/es", "example.org/fr", "example.com/de", "example.net/en"]
    page_template = (
        "<div>A menu that all the pages of the site have</div><article><p>{}</article>"
    )
    tables = {
        "documents": (DOCUMENTS_SCHEMA, docs),
        "labels": (
            "doc_id bigint, quality int",
            [(n, int(n % 7 > 0)) for n in range(200)],
        ),
        "benchmark": (
            "item_id bigint, text string",
            [(n, generate_text(n, 9)) for n in range(5)],
        ),
        "pages": (
            "page_id bigint, url string, html string",
            [
                (n, f"http://{sites[n % 4]}/{n}", page_template.format(text))
                for n, text, *_ in docs[:60]
            ],
        ),
        "embeddings": (
            "vec_id bigint, embedding array<float>",
            [
                (n, [rng.gauss(n % 4 == axis, 0.2) for axis in range(8)])
                for n in range(300)
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)
