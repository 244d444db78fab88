"""Small test corpora and brute-force reference implementations. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.llm.tables import CORPUS_TABLES
from tests.support.builders import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pa", "ri", "so", "te"),
    "bb": ("brz", "dzi", "grz", "szcz", "wy", "owy", "czy", "rzy"),
    "cc": ("é", "eau", "oui", "que", "ent", "aux", "ille", "è"),
}

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "node",
        "root",
        "copies",
        "digest",
        "keys",
        "band",
        "hub",
        "block",
        "count",
        "draw",
        "lane",
        "rank",
    ),
    *(
        "row",
        "slot",
        "score",
        "kept",
        "vector",
        "piece",
        "pieces",
        "length",
        "offset",
        "margin",
        "rejected",
    ),
    *(
        "lang_pred",
        "secrets",
        "notices",
        "n_words",
        "strength",
        "n_tokens",
        "counts",
        "a.b",
    ),
)


def generate_text(seed: int, words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(words)
        )
        + "."
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit}"
        ] * rng.randint(len(words) < 2, 1)
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, CORPUS_TABLES["documents"], rows)


def make_documents_df_from_texts(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(
        spark, (make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus_table(data_dir: Path, name: str, rows: Iterable[Mapping]) -> str:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(CORPUS_TABLES[name])),
        data_dir / f"{name}.parquet",
    )
    return str(data_dir)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_components(
    items: Mapping[int, object], is_linked: Callable[[object, object], bool]
) -> list[tuple]:
    """Return (id, n_links, component_id) for each item by comparing all pairs."""
    edges = [
        (src, dst)
        for src, dst in combinations(items, 2)
        if is_linked(items[src], items[dst])
    ]
    degrees = dict.fromkeys(items, 0)
    for edge in edges:
        for endpoint in edge:
            degrees[endpoint] += 1
    return [
        (node, degrees[node], root)
        for node, root in sorted(find_connected_components(items, edges).items())
    ]
