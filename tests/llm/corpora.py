"""Small synthetic text corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th he in er an re on at nd st ing wh ou ea ly".split(),
    "de": "sch ei ch en ung ge ver keit ü ä ß zu pf tz au".split(),
    "es": "ción ñ os as que ue rr ll do ar mente í ó ja ez".split(),
    "ru": "ст но то на ен ов ни ра во ко щ жи ы ль ять".split(),
}
DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_table(schema, rows):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_document_table(rows):
    """Build an Arrow table of documents from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    records = [
        (doc_id, text, *(lang or ["en"]), "web", text and len(text) or 0)
        for doc_id, text, *lang in rows
    ]
    return make_table(DOCUMENTS, records)


def documents(spark, rows):
    return spark.createDataFrame(make_document_table(rows)).coalesce(3)


def write_corpus(folder, docs, labels=(), benchmark=()):
    pq.write_table(docs, folder / "documents.parquet")
    pq.write_table(make_table(LABELS, labels), folder / "labels.parquet")
    pq.write_table(make_table(BENCHMARK, benchmark), folder / "benchmark.parquet")
    return str(folder)


def read_rows(folder, name="documents", columns=("doc_id", "text")):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, a duplicate row and an id collision."""
    shared_text = generate_text("shared", 70)
    return [
        (1, generate_text(1, 80) + " " + shared_text, "en"),
        (2, None, "en"),
        (3, "", "en"),
        (4, " \t\n\x0b\x0c\r ", None),
        (5, "Word", "de"),
        (6, "two words   É😀\x00", None),
        (7, generate_text(7, 30_000) + "\n" + shared_text, "en"),
        (8, generate_text(8, 90, "de"), "de"),
        (8, generate_text(8, 90, "de"), "de"),
        (9, generate_text(9, 60, "es"), "es"),
        (9, generate_text(10, 60, "es") + " " + shared_text, "es"),
        (None, shared_text + " " + generate_text(11, 20), "en"),
        (None, None, None),
        (-5, "a" * 5_000, "en"),
        (12, "12345 !!! ---", "en"),
    ]
