"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tastemine.scratch import materialize

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "it's 42 o'clock, isn't it?\n\n  Yes!\tIt's\r\nlate ",
    "naïve café — 東京 🙂🙂   x  　 y\u0085 z \x1c w",
    "zero\x00bytes\x00\x00 inside <|endoftext|> a text",
    "x" * 3000,
    "again " * 400,
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "row item start starts ends variant kind bucket data value label rank score length ids offset bin".split()


def prose(seed, n_words, vocabulary=5000):
    """Generate a text of random words. A small ``vocabulary`` produces many repeated phrases."""
    rng = random.Random(seed)
    return " ".join(
        f"{'wéñ'[(word := rng.randrange(vocabulary)) % 3]}{word:x}"
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"edit{seed}x{edit}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_corpus_with_duplicates(seed=0):
    """Build ``(doc_id, text)`` rows with exact and near duplicates, shared passages, periodic texts, and edge-case texts and IDs."""
    rng = random.Random(seed)
    passage = prose(-1 - seed, 70)
    texts = [prose(seed * 100 + n, rng.randrange(5, 300)) for n in range(25)]
    texts += [apply_random_edits(texts[n % 5], n, n % 4) for n in range(20)]
    texts += [
        f"{prose(1000 + n, n)} {passage[rng.randrange(40) :]}\n{prose(2000 + n, 30 - n)}"
        for n in range(30)
    ]
    texts += [prose(3000 + n, 400, vocabulary=2) for n in range(3)] + [
        "ab " * 90,
        "ab " * 60,
        "a b c " * 50,
    ]
    texts += [
        f"{prose(4000, 40)} between {prose(4000, 40)}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    ids = rng.sample([*range(-50, 200), 2**40, 2**62], len(texts))
    return [
        *zip(ids, texts),
        (None, passage),
        (None, None),
        (ids[7], texts[7]),
        (ids[8], f"{passage} {prose(9, 50)}"),
    ]


def make_parquet_df(spark, rows, **columns):
    """Return ``rows`` as a materialized DataFrame with the given Arrow column types."""
    arrays = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(columns.values())
    ]
    return materialize(spark.createDataFrame(pa.table(arrays, names=list(columns))))


def documents(spark, rows, extra=CONFLICTING_COLUMNS):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``extra`` columns that are null in every other row."""
    extended_rows = [
        (*row, *[None if i % 2 else "other"] * len(extra)) for i, row in enumerate(rows)
    ]
    return make_parquet_df(
        spark,
        extended_rows,
        doc_id=pa.int64(),
        text=pa.string(),
        **dict.fromkeys(extra, pa.string()),
    )


def read_stored_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def write_table(data_dir, table_name, rows, **columns):
    """Write ``rows`` to a Parquet table with the given Arrow column types and return ``data_dir`` as a string."""
    arrays = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(columns.values())
    ]
    pq.write_table(
        pa.table(arrays, names=list(columns)), f"{data_dir}/{table_name}.parquet"
    )
    return str(data_dir)
