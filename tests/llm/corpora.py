"""Small synthetic corpora and pure-Python tokenization helpers for the brute-force reference implementations."""

import re
from collections import Counter
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import functions as F

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "digest",
    "node",
    "start",
    "end",
    "size",
    "count",
    "n_words",
    "kept",
    "removed",
    "a.b",
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def random_text(seed, n_words, per_line=12):
    """Generate text from random words, so that different seeds share no phrases."""
    rng = Random(seed)
    tokens = [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def replace_words(text, *positions):
    """Change the words at the given positions by appending a suffix."""
    suffix = "-".join(map(str, positions))
    return " ".join(
        word + suffix if i in positions else word for i, word in enumerate(words(text))
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (None, None),
    (None, random_text("no id", 70)),
    (None, random_text("no id either", 70)),
    (9005, random_text("twin", 70)),
    (9005, random_text("twin", 70)),
    (9006, random_text("one id", 70)),
    (9006, random_text("two texts", 70)),
    (
        -7,
        "İstanbul ΣΊΣΥΦΟΣ K\u212a no\u00a0break line\u2028separator next\x85line nul\x00byte 😀 e\u0301 日本語\x1c.",
    ),
    (2**62, random_text("long", 30_000)),
    (9007, "again " * 3000),
    (9008, "w" * 20_000),
]


def documents(spark, rows, n_partitions=3):
    """Build a repartitioned DataFrame from ``(doc_id, text)`` rows and add ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return df.repartition(n_partitions).select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(_to_hashable, df.collect()))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected, missing = (
        [str(row)[:300] for row in rows]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (unexpected, missing) == ([], [])


def assert_equi_joins_only(operators):
    assert not re.search("Cartesian|NestedLoop", operators)


def assert_no_python_udfs(operators):
    assert_equi_joins_only(operators)
    assert "Generate" in operators and not re.search("Python|Pandas|Arrow", operators)
