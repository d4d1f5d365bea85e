"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_tables_dir

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash score threshold rejected label line line_no zone context node root bucket block "
    "signature data anchor start end removed n_bytes kept_bytes n_lines n_removed n_words kept "
    "features ids length offset piece row rest _row _key0 host template payload count print_high"
).split()

_SYLLABLES = "ba ko ri té mu sa lo ne vi ßa do ña pe gu zi".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text whose words each have one to four random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (ID, text) rows, plus columns that collide with internal names."""
    return with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))


def load_fixture_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the selected columns of a fixture table as tuples."""
    arrow_table = pq.read_table(
        f"{get_tables_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n\v\f"),
    (903, "x"),
    (904, "Ünï çödé 日本語 👩‍👩‍👧   \x00\x1c end's <|endoftext|>\r\n\r\n  tail  "),
    (None, generate_text(905, 90)),
    (None, None),
    (906, generate_text(906, 90)),
    (906, generate_text(906, 90)),
    (906, generate_text(907, 90)),
]


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component. ``edges`` connect row indices."""
    roots = find_component_roots(range(len(ids)), edges)
    id_index_pairs = sorted(
        ((doc_id, i) for i, doc_id in enumerate(ids) if doc_id is not None),
        reverse=True,
    )
    min_id_by_root = {roots[i]: doc_id for doc_id, i in id_index_pairs}
    return [min_id_by_root.get(roots[i]) for i in range(len(ids))]
