"""Small corpora for testing the text operators. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
from tokenizers import Tokenizer

from tallymill.llm.tokens import tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
DOC_SCHEMA = "doc_id long, text string"

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "key",
    "row",
    "size",
    "start",
    "kept",
    "digest",
    "match",
    "slice",
    "node",
    "`a.b`",
)
EDGE_CASE_DOC_SCHEMA = f"{DOC_SCHEMA}, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "ve", "mu", "ni", "ra", "pe", "zo", "fé", "lün", "ba", "qui", "ho")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the words at the given positions with `mark` followed by the position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def reference_token_ids(
    tokenizer_name: str, texts: list, eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def make_edge_case_rows() -> list[tuple]:
    """Build `EDGE_CASE_DOC_SCHEMA` rows with null IDs and texts, blank and very long texts, and duplicate rows and IDs."""
    docs = [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, generate_text(4, 30_000)),
        (5, "y" * 20_000),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (6, generate_text(7, 40)),
        (None, generate_text(8, 40)),
        (None, None),
        (-(2**63), "ÀB Ab c \x00 😀 <|endoftext|>"),
        (2**63 - 1, "one"),
    ]
    return [
        (*doc, *[None if i % 2 else name for name in CONFLICTING_COLUMNS])
        for i, doc in enumerate(docs)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
        "documents"
    )
    return connection
