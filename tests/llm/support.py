"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from marketloom.llm.corpus import resolve_tokenizer_path

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "size",
    "row",
    "doc",
    "key",
    "repeats",
    "words",
    "term",
    "digest",
    "file",
    "a.b",
    "two words",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's  we'll\n\n  1234 ½ x y z \x1c\x00 <|endoftext|> ",
    "ΟΔΟΣ İstanbul é ́ 漢字かな交じり文 🙂👩‍👩‍👧",
    "a" * 5000,
    "ab" * 700 + " " * 300 + "=" * 999,
]


def documents(spark, texts, ids=None, **extra_columns):
    """Build a documents DataFrame that includes the conflicting columns. IDs start at 0 unless ``ids`` is given."""
    data = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array([name] * len(texts), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(data))


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = "ka lo mi nu re ta vi sho ben gar ul we".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def collect_by_id(df, key="doc_id"):
    """Collect the rows as dicts indexed by ``key``, asserting that it is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_components(ids, edges):
    """Return each node's degree and the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    degrees = Counter(node for edge in edges for node in edge)
    return {node: (degrees[node], min(components[node])) for node in ids}


def vocabulary(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    return resolve_tokenizer_path(name)
