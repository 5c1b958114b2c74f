"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import hashlib
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
}
SYLLABLES = {
    "north": "th an ing er st wh ly".split(),
    "south": "ció que la do mi ña ez".split(),
    "east": "ко ва ни ло ст ый пр".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 345 !!!",
    "Two Words",
    "tie tie tie tie",
    "tie tie tie tie",
    "ÉCOLE école İstanbul ΟΔΟΣ Straße é",
    "no break line\x85next\x1cunit nul\x00byte",
    "漢字かな交じり文 \U0001f9f6\U0001f9f6 \U0001d4d0",
    "same line\r\nsame line\r\nSame Line\n same line",
    "a" * 5_000,
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all four corpus tables as Parquet. Missing columns are null and missing tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_text_rows(texts: list[str | None], id_column: str = "doc_id") -> list[dict]:
    return [{id_column: row_id, "text": text} for row_id, text in enumerate(texts)]
