"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyforge.sources.tables import small_table

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc row edits count kind value start score fingerprint line position kept a.b".split()


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def generate_prose(num_words: int, seed: int, line_words: int = 12) -> str:
    """Generate `num_words` random words, with `line_words` words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeinorst", k=rng.randint(3, 7))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, num_words, line_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "One",
    "two  Words ",
    "It's they'RE  \n\n  we'll 12345 x²\x1c\x00y\xa0z 　!?",
    "ÉCOLE İstanbul ΟΔΟΣ ǅ é ﬁn K 😀👩‍👩‍👧 漢字かな \U00020000 \U000323b0a",
    "before<|endoftext|> after <|startoftext|><|ENDOFTEXT|>",
    "x" * 50_000,
    "la " * 3000,
    generate_prose(30_000, seed=1, line_words=100),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    *[(9100, generate_prose(80, seed=2))] * 2,
    (9100, generate_prose(70, seed=3)),
    (None, generate_prose(80, seed=2)),
    (None, generate_prose(60, seed=4)),
    (None, None),
    (-5, generate_prose(55, seed=5)),
]


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows and add the conflicting columns."""
    docs_df = small_table(spark, rows, "doc_id bigint, text string")
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
