"""Test corpus builders and pure-Python reference implementations. All texts are synthetic."""

from random import Random

import pyarrow as pa

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "record",
    "row",
    "doc",
    "node",
    "digest",
    "group",
    "start",
    "Score",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 345 !!!",
    "one",
    "Ünï cödé   İΣ é \U0001f680 日本語の文\r\nit's <|endoftext|> <s> ▁mark\x00\x1c end ",
    "x" * 5000,
    "la " * 3000,
]


def words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(2, 8))) for _ in range(count)
    ]


def make_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def table(spark, rows, schema: dict[str, pa.DataType]):
    """Create a three-partition DataFrame from `rows`, adding columns with conflicting names."""
    fields = enumerate(schema.items())
    columns = {
        name: pa.array([row[i] for row in rows], dtype) for i, (name, dtype) in fields
    }
    extra = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra)).repartition(3)


def documents(spark, rows):
    return table(spark, rows, {"doc_id": pa.int64(), "text": pa.string()})


def make_labelled_documents(spark, rows):
    return table(
        spark, rows, {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    )


def make_embeddings(spark, rows):
    schema = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    return table(spark, rows, schema)


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Append edge-case texts, a duplicate row, a duplicate ID with new text, and a null ID."""
    edge_cases = [(9000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_cases,
        rows[0],
        (rows[0][0], make_text(90_001, 60)),
        (None, make_text(90_002, 60)),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def components_of(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node in its connected component, using union-find."""
    parents = list(range(num_nodes))

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parents[high] = low
    return [find(node) for node in range(num_nodes)]


def min_component_ids(ids: list, edges) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    components = components_of(len(ids), edges)
    min_ids = {}
    for component, row_id in zip(components, ids):
        if row_id is not None:
            min_ids[component] = min(row_id, min_ids.get(component, row_id))
    return [min_ids.get(component) for component in components]
