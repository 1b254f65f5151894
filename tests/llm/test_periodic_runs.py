from itertools import product
from random import Random

import numpy as np
from pyspark.sql import functions as F

from hoodreach.llm import queries
from hoodreach.llm.basic_factors import find_maximal_runs
from hoodreach.llm.periodic_runs import collapse_runs, longest_run
from hoodreach.llm.words import lengths_to_offsets
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents, random_text, words


def brute_force_runs(sequence, min_length=12):
    """Return ``(start, length, period)`` for every run by checking each period at each position."""
    token_ids = np.unique(sequence, return_inverse=True)[1]
    runs = {}
    for period in range(1, len(token_ids) // 2 + 1):
        matches = np.concatenate(
            ([False], token_ids[period:] == token_ids[:-period], [False])
        )
        for start, end in (
            np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).tolist()
        ):
            if end + period - start >= max(min_length, 2 * period):
                runs.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(doc_id, text):
    sequence = words(text)
    runs = brute_force_runs(sequence)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        doc_id,
        len(sequence),
        runs,
        len(dropped),
        " ".join(w for i, w in enumerate(sequence) if i not in dropped),
    )


def assert_finds_all_runs(sequences, min_length):
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    starts, ends, periods = find_maximal_runs(
        np.concatenate(sequences), offsets, min_length
    )
    expected = [
        (offset + start, length, period)
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in brute_force_runs(sequence, min_length)
    ]
    assert list(zip(starts, ends - starts, periods, strict=True)) == expected


def test_finds_runs_in_all_short_binary_sequences():
    assert_finds_all_runs(
        [sequence for n in range(1, 13) for sequence in product((0, 1), repeat=n)], 2
    )


def test_nested_and_overlapping_repeats():
    rng, fibonacci = Random(5), [[0], [0, 1]]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])

    def make_nested_repeats(depth):
        if not depth:
            return [rng.randrange(3)]
        unit = [
            word
            for _ in range(rng.randint(1, 2))
            for word in make_nested_repeats(depth - 1)
        ]
        return (unit * 7)[: rng.randint(1, 7 * len(unit))]

    interrupted_runs = [
        [0] * 300 + [1] + [0] * 200,
        [0, 1] * 150 + [0] + [0, 1] * 170,
        [0, 1, 2] * 90 + [0, 1, 1, 2] * 70,
    ]
    assert_finds_all_runs(
        [
            *fibonacci,
            *interrupted_runs,
            *(make_nested_repeats(rng.randint(1, 3)) for _ in range(400)),
        ],
        12,
    )


def test_long_sequence_with_run_for_every_odd_period():
    half = [0, 1] * 50_000
    starts, ends, periods = find_maximal_runs(
        np.array([*half, 0, *half]), np.array([0, 200_001]), 12
    )
    assert (
        sorted(periods) == [2, 2, *range(7, 100_000, 2)]
        and (ends - starts >= 2 * periods).all()
    )


def test_edge_cases_and_stored_documents_match_brute_force(spark, stored_rows):
    periodic_text = f"{random_text('head', 9)} {(random_text('loop', 37) + ' ') * 3}{random_text('loop', 5)} end"
    rows = [
        *EDGE_CASE_ROWS,
        *stored_rows[:60],
        (1, periodic_text),
        (1, periodic_text),
        (2, "a A " * 6),
        (3, "a " * 11),
    ]
    assert_rows(
        collapse_runs(documents(spark, rows)),
        [reference_collapse_runs(*row) for row in rows],
    )
    assert collapse_runs(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_tables, stored_rows):
    assert_rows(
        queries.periodic_runs(spark, small_tables),
        [reference_collapse_runs(*row) for row in stored_rows],
    )


def test_collapses_runs_and_breaks_longest_run_tie_by_position(spark):
    rows = [(1, "go go go go\nthen a b a b stop"), (2, None)]
    result = collapse_runs(documents(spark, rows), min_words=4).select(
        "*", longest_run(F.col("runs"))
    )
    assert_rows(
        result,
        [
            (1, 10, [(0, 4, 1), (5, 4, 2)], 5, "go then a b stop", (0, 4, 1)),
            (2, 0, [], 0, "", None),
        ],
    )
