"""Ingest profession rows from people dump files as they arrive in a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from creditroll import schemas
from creditroll.jobs.outputs import Outputs
from creditroll.plans.professions import explode_professions
from creditroll.sources.dumps import read_dump_stream
from creditroll.streaming.feeds import CATCH_UP, StreamOptions, start

TABLE = "landed_professions"


def start_profession_loader(
    landing_dir: str,
    out: Outputs,
    files_per_batch: int = 1000,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Append one row per profession token, skipping null ids. The file sink's log guarantees exactly-once output."""
    people = read_dump_stream(
        out.spark, landing_dir, schemas.NAMES, files_per_batch
    ).filter(isnotnull("nconst"))
    writer = (
        explode_professions(people)
        .writeStream.format("parquet")
        .option("path", out.path(TABLE))
    )
    return start(writer, out, TABLE, options)


def read_landed_professions(out: Outputs) -> DataFrame:
    """Read the profession rows from all committed batches."""
    return out.spark.read.schema(f"nconst string, {schemas.PROFESSION} string").parquet(
        out.path(TABLE)
    )
