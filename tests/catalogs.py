"""Test catalog builders. All people, titles and ids are synthetic, and malformed values are intentional."""

import gzip
import random
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from creditroll import schemas
from creditroll.schemas import MISSING

SCHEMAS = {
    "name_basics": schemas.NAMES,
    "title_basics": schemas.TITLES,
    "xwalk_people": schemas.CROSSWALK,
    "xwalk_titles": schemas.CROSSWALK,
    "name_dump_lines": schemas.DUMP_LINES,
    "title_dump_lines": schemas.DUMP_LINES,
    "name_changes": schemas.NAME_CHANGES,
    "title_changes": schemas.TITLE_CHANGES,
}

EDGE_CASE_NAMES = [
    None,
    MISSING,
    "",
    "  ",
    "NA",
    '"Bo',
    'a "b" c',
    "a,b",
    "back\\",
    "a\nb",
    "a\r\nb",
    " pad ",
    "Zoë 🎬",
]
EDGE_CASE_NUMBERS = [
    None,
    MISSING,
    "",
    "NA",
    "19??",
    "Inf",
    "NaN",
    "-Infinity",
    "1994-1995",
    "12d",
    "0x10",
    "\t1999",
    "1e99",
]
EDGE_CASE_YEARS = [
    "1999.0",
    " 2004 ",
    "1.999e3",
    "+1987",
    "1999.9",
    "-5",
    "0",
    "1850",
    "2031",
    "2147483647",
    "2147483648",
]
PROFESSIONS = (
    ["actor"] * 6
    + ["actress", "director", "writer", "editor"] * 2
    + ["", MISSING, " actor", "Actor", "NA"]
)
TYPES = ["movie", "tvEpisode"] * 3 + [
    "tvSeries",
    "tvMovie",
    "short",
    "video",
    "videoGame",
    "MOVIE",
    MISSING,
    None,
]
GENRES = ["Drama", "Comedy", "Drama", "News", "", MISSING, "Drama "]


def timestamp_at_hour(hours):
    """Return the timestamp ``hours`` hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def person(
    nconst,
    professions="actor",
    titles=MISSING,
    name="Ann Lee",
    born=MISSING,
    died=MISSING,
):
    return (nconst, name, born, died, professions, titles)


def title(tconst, title_type="movie", year="2000", adult="0", genres="Drama"):
    return (
        tconst,
        title_type,
        f"Title {tconst}",
        f"Title {tconst}",
        adult,
        year,
        MISSING,
        MISSING,
        genres,
    )


def upsert(change_id, made, record, received=None):
    return (
        change_id,
        timestamp_at_hour(made),
        timestamp_at_hour(made if received is None else received),
        "upsert",
        *record,
    )


def delete(change_id, made, record, received=None):
    null_fields = [None] * (len(record) - 1)
    return (
        change_id,
        timestamp_at_hour(made),
        timestamp_at_hour(made if received is None else received),
        "delete",
        record[0],
        *null_fields,
    )


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def write_catalog(folder, tables):
    """Write all catalog tables. Tables omitted from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(f"{folder}/{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_dump(path, schema, lines):
    """Write a gzipped dump file with a header. Each line may be a raw string or a record."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    formatted_lines = [
        line if isinstance(line, str) else format_dump_line(line)
        for line in [schema.names, *lines]
    ]
    Path(path).write_bytes(
        gzip.compress("".join(f"{line}\n" for line in formatted_lines).encode())
    )


def format_dump_line(record):
    return "\t".join("NA" if field is None else field for field in record)


def write_catalog_from_title_lists(folder, titles_by_person):
    """Write a catalog from each person's title ids, creating a title record for every referenced id."""
    people = [
        person(nconst, titles=",".join(title_ids) or MISSING)
        for nconst, title_ids in titles_by_person.items()
    ]
    titles = [
        title(tconst) for tconst in sorted(set().union(*titles_by_person.values()))
    ]
    return write_catalog(folder, {"name_basics": people, "title_basics": titles})


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_title_sets(data_dir):
    """Return each person's set of title ids that exist in the catalog, computed in pure Python."""
    known_ids = {row["tconst"] for row in read_rows(data_dir, "title_basics")}
    people = read_rows(data_dir, "name_basics")
    return {
        row["nconst"]: set((row["knownForTitles"] or "").split(",")) & known_ids
        for row in people
    }


def parse_int(text):
    """Parse a text field as a 32-bit int in pure Python, returning None if it is invalid or out of range."""
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    value = Decimal(text)
    return int(value) if -(2**31) - 1 < value < 2**31 else None


def small_tables():
    """Return catalog tables with eight people and nine titles, each covering one edge case."""
    return {
        "name_basics": [
            person("nm1", "actor,director", "tt1,tt2,tt3,tt4", "Ann"),
            person("nm2", "actor", "tt1,tt5", '"Bo'),
            person("nm3", MISSING, "tt6", "Cy"),
            person("nm4", "writer", MISSING, "Di"),
            person("nm5", None, "tt2", "Ed"),
            person("nm6", "actor,actor", "tt1,tt1,tt7", "Flo"),
            person("nm7", "director", "tt9,tt99", "Gus"),
            person("nm8", "writer", None, "Hal"),
        ],
        "title_basics": [
            title("tt1", "movie", "1994"),
            title("tt2", "tvSeries", "2000"),
            title("tt3", "tvMovie", "1999"),
            title("tt4", "short", MISSING),
            title("tt5", "video", "2010", adult="1"),
            title("tt6", "videoGame", MISSING),
            title("tt7", "movie", "1989"),
            title("tt8", "movie", "2020"),
            title("tt9", "podcast", "2021", adult=MISSING),
        ],
        "xwalk_people": [
            ("nm1", "Q9"),
            ("nm1", "Q10"),
            ("nm1", "Q9"),
            ("nm4", "Q40"),
            ("nm6", "Q60"),
            ("nm99", "Q99"),
        ],
        "xwalk_titles": [
            ("tt1", "Q101"),
            ("tt2", "Q102"),
            ("tt2", "Q103"),
            ("tt8", "Q108"),
        ],
    }


def messy_tables(seed, people=160, titles=90):
    """Generate a random catalog with many data quality issues and one hot title in about a third of the lists."""
    rng = random.Random(seed)

    def random_comma_list(make_token, lengths):
        if rng.random() < 0.15:
            return rng.choice([None, MISSING, "", ","])
        return ",".join(make_token() for _ in range(rng.choice(lengths)))

    def random_noisy_id(prefix, count):
        clean_id = f"{prefix}{rng.randrange(count + 8)}"
        return rng.choice(
            [clean_id] * 20
            + [
                f"{clean_id} ",
                f" {clean_id}",
                f"{clean_id}/",
                clean_id.upper(),
                "",
                MISSING,
            ]
        )

    def random_person(index):
        known_for_titles = random_comma_list(
            lambda: random_noisy_id("tt", titles), [1] * 12 + [2, 2, 2, 3, 3, 4, 4, 14]
        )
        if rng.random() < 0.33:
            known_for_titles = rng.choice(["tt0", f"{known_for_titles or 'tt1'},tt0"])
        name = rng.choice(
            EDGE_CASE_NAMES
            + ["Ann Lee", "ANN  LEE", " ann lee", "Éva", "éva", f"Person {index}"] * 2
        )
        born, died = (
            rng.choice(EDGE_CASE_NUMBERS + ["1950", "1950.0", "1971"] * 3)
            for _ in range(2)
        )
        professions = random_comma_list(
            lambda: rng.choice(PROFESSIONS), [1, 1, 2, 3, 7]
        )
        return person(f"nm{index}", professions, known_for_titles, name, born, died)

    def random_title(index):
        year = rng.choice(
            [rng.choice(EDGE_CASE_NUMBERS), rng.choice(EDGE_CASE_YEARS)]
            + [str(rng.randrange(1890, 2030))] * 3
        )
        adult = rng.choice(
            ["0"] * 6 + ["1", "1", "1.0", " 1", "1.5", "yes", "2016", MISSING, None]
        )
        name = rng.choice(EDGE_CASE_NAMES + [f"Title {index}"] * 9)
        runtime = rng.choice(EDGE_CASE_NUMBERS + ["90", "7.5"] * 5)
        genres = random_comma_list(lambda: rng.choice(GENRES), [1, 2, 3])
        return (
            f"tt{index}",
            rng.choice(TYPES),
            name,
            name,
            adult,
            year,
            rng.choice(EDGE_CASE_YEARS),
            runtime,
            genres,
        )

    def random_crosswalk(prefix, other_prefix, count):
        ids = [
            random_noisy_id(rng.choice([prefix] * 15 + [other_prefix]), count)
            for _ in range(count * 2 // 3)
        ]
        pairs = [
            (imdb, rng.choice([None, "Q0"] + [f"Q{rng.randrange(count)}"] * 8))
            for imdb in [*ids, None, None]
        ]
        return pairs + rng.choices(pairs, k=10)

    def random_dump_lines(stem, schema, existing_records, make_record):
        records = rng.sample(existing_records, len(existing_records) * 2 // 3) + [
            make_record(len(existing_records) - 10 + n) for n in range(20)
        ]
        lines = [
            format_dump_line(record).replace("\n", " ")
            for record in records + rng.choices(records, k=10)
        ]
        lines += [
            "",
            " \t ",
            "\tno id",
            "NA\tno id",
            f"{lines[0]}\tsurplus",
            f" {records[1][0]} ",
            "x1\t",
            "#2\t'",
        ]
        rng.shuffle(lines)
        return [
            (f"{stem}-{part}.tsv.gz", line_number, line)
            for part in range(3)
            for line_number, line in enumerate(
                [format_dump_line(schema.names), *lines[part::3]], start=1
            )
        ]

    def random_edits(make_record, count):
        edits = []
        for change_id in rng.sample(range(10 * count), count):
            event_hour = 6 * rng.randrange(20)
            record = make_record(
                rng.choice(
                    [
                        0,
                        count + rng.randrange(8),
                        rng.randrange(count),
                        rng.randrange(count),
                    ]
                )
            )
            make_edit = delete if rng.random() < 0.2 else upsert
            edits.append(
                make_edit(
                    change_id,
                    event_hour,
                    record,
                    received=event_hour + rng.choice([0, 0, 1, 24, 25, 200]),
                )
            )
        return edits + rng.choices(edits, k=10)

    name_records = [random_person(n) for n in range(people)]
    title_records = [random_title(n) for n in range(titles)]
    return {
        "name_basics": name_records,
        "title_basics": title_records,
        "xwalk_people": random_crosswalk("nm", "tt", people),
        "xwalk_titles": random_crosswalk("tt", "nm", titles),
        "name_dump_lines": random_dump_lines(
            "names", schemas.NAMES, name_records, random_person
        ),
        "title_dump_lines": random_dump_lines(
            "titles", schemas.TITLES, title_records, random_title
        ),
        "name_changes": random_edits(random_person, people),
        "title_changes": random_edits(random_title, titles),
    }
