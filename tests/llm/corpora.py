"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

SYLLABLES = "ba ko mi tu re sa lo ne di fu".split()

# Each text is an edge case for at least one operator.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "!!! ...",
    "one",
    "a\0b c\x1fd e\x85f g\xa0h i j",
    "İSTANBUL ΟΔΟΣ straße é ́x 日本語のテキスト \U0001f600\U0001f600",
    "it's <|endoftext|> 1234 don't\r\nit's <|endoftext|> 1234 don't\r\n\n\n",
    "again " * 3000,
    "x" * 70_000,
]


def generate_text(seed, n_words=120, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts, doc_ids=None, partitions=2, **columns):
    """Build a documents DataFrame from ``texts``, with sequential IDs from 0 unless ``doc_ids`` is given."""
    doc_ids = pa.array(range(len(texts)) if doc_ids is None else doc_ids, pa.int64())
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string())} | columns
    )
    return spark.createDataFrame(table).coalesce(partitions)


def labels(spark, label_col, values):
    columns = {
        "doc_id": pa.array(range(len(values)), pa.int64()),
        label_col: pa.array(values, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def benchmark(spark, items):
    return documents(spark, list(items.values()), list(items)).withColumnRenamed(
        "doc_id", "item_id"
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
