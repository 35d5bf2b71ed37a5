"""Small test corpora and pure-Python helpers. All texts and URLs are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from aisleseat.operators.staging import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row id hash content count group size copies rate draw node item start length ids score"
    " guess _slot _salt"
).split()

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni ma mi".split(),
    "bb": "sch ung ber eit ach ör üb ver".split(),
    "cc": "eau ou oi é è ier ment que".split(),
}


def prose(seed, words=60, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


LONG_TEXT = "\n".join(prose(line, 40) for line in range(2500))

# (doc_id, text, lang, source) rows with nulls, duplicate rows, duplicate IDs and a very long text.
EDGE_CASE_DOCUMENTS = [
    (1, prose(1), "aa", "web"),
    (1, prose(1), "aa", "web"),
    (2, prose(1).upper(), "aa", "books"),
    (3, prose(3, lang="bb"), "bb", None),
    (3, prose(4, lang="bb"), None, "web"),
    (None, prose(5), "aa", "web"),
    (None, None, None, None),
    (6, None, "bb", "books"),
    (7, "", "aa", ""),
    (8, " \t\r\n\v\f", "aa", "web"),
    (9, "12 + 34", "aa", "web"),
    (-10, "É\0 İß 世界\N{NO-BREAK SPACE}🙂", "cc", "web"),
    (2**62, LONG_TEXT, "aa", "books"),
]


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    full_rows = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return create_literal_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'x' AS {name}" for name in CLASHING_COLUMNS), "map(1, 2) AS `a.b`"
    )


def write_corpus(data_dir, rows):
    """Write the four corpus tables as Parquet, one row per document, and return the directory."""
    ids, texts, langs, sources = zip(*rows) if rows else [[]] * 4
    ids = pa.array(ids, pa.int64())
    texts = pa.array(texts, pa.string())
    labels = pa.array([[0, 1, 1, None][i % 4] for i in range(len(rows))], pa.int32())
    vectors = [[[1.0, 2.0], None, [], [0.0, None]][i % 4] for i in range(len(rows))]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": pa.array(langs, pa.string()),
            "source": pa.array(sources, pa.string()),
            "n_chars": pa.nulls(len(rows), pa.int64()),
        },
        "labels": {"doc_id": ids, "quality": labels},
        "pages": {"page_id": ids, "url": pa.array(sources, pa.string()), "html": texts},
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": labels,
        },
    }
    for name, columns in tables.items():
        extra_columns = {
            column: pa.array(["x"] * len(rows), pa.string())
            for column in CLASHING_COLUMNS
        }
        pq.write_table(pa.table(columns | extra_columns), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def connected_components(nodes, is_linked):
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {}
    for start in sorted(nodes):
        frontier = [] if start in components else [start]
        components.setdefault(start, start)
        while frontier:
            current = frontier.pop()
            neighbors = [
                node
                for node in nodes
                if node not in components and is_linked(current, node)
            ]
            components.update(dict.fromkeys(neighbors, start))
            frontier += neighbors
    return components
