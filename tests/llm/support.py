"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from funnelmart.llm.batches import Texts
from tests.support import make_df

# Names that collide, case-insensitively, with the operators' internal columns.
CLASHING_COLUMN_NAMES = [
    "key",
    "KEY_",
    "record",
    "words",
    "hash",
    "slot",
    "shard",
    "score",
    "ids",
    "features",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi tu re sa no vi da pe"
) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [16, 1, 2])[0] for word in words)


# Covers nulls, blanks, a very long text, a very long word, ties, and duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "Ünï ÇÖDÉ 語 🙂 a\x00b K  it's <|endoftext|>"),
    (5, generate_text(5, 60_000)),
    (6, "a" * 20_000),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (7, generate_text(8, 40)),
    (9, generate_text(7, 40)),
    (None, generate_text(10, 30)),
    (None, None),
    (-3, "12 + 34"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows, adding the clashing columns."""
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMN_NAMES}
    return (
        make_df(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def make_texts(values: Sequence[str | None]) -> Texts:
    """Wrap strings in a ``Texts`` batch, as a Spark task would receive them."""
    return Texts.from_arrow(pa.array(values, pa.string()))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER)


def tokenize_words(text: str | None) -> list[str]:
    """Split text into the word tokens that the set similarity joins compare."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the smallest non-null ID in each node's component. Edges are indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            for node in (merged := components[src] | components[dst]):
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
