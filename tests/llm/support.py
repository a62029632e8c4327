"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names the operators use internally, which input columns could collide with.
CONFLICTING_COLUMNS = (
    "size key row bundle bucket kept score unit origin block run span shard slot epoch words"
    " sort_key key_range trusted leaks spans tokens digest set_id text_hash start n_words copy"
).split()


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).repartition(
        num_partitions
    )


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate seeded random text. Different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "fi", "go", "hu", "ké", "lo", "mi", "ñu", "or", "st", "th"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls, blanks, unusual whitespace, long text, ties and duplicates."""
    duplicate_text = generate_text("twice", 70)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\r\x0b\x0c", None),
        (4, "one", "b"),
        (5, "no break spaces\x1c \x00 ſ İ 😀😀 \x85end", "B"),
        (6, generate_text("long", 60_000), "b"),
        (7, duplicate_text, "é"),
        (7, duplicate_text, "é"),
        (7, generate_text("same id", 60), None),
        (None, generate_text("no id", 80), "a"),
        (None, duplicate_text, "a"),
        (None, None, None),
        (-(2**63), generate_text("least id", 55), ""),
        (2**63 - 2, duplicate_text, "😀"),
        (8, "spam " * 5_000, "￿"),
    ]


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
