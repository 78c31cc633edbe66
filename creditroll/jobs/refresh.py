"""Full refresh pipeline that builds both published reports from the raw dumps in resumable stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditroll import schemas
from creditroll.jobs import outputs, publish
from creditroll.jobs.ingest import store_professions
from creditroll.jobs.load import (
    RawInputs,
    read_dumps,
    store_linked_people,
    store_linked_titles,
)
from creditroll.jobs.outputs import Outputs
from creditroll.plans.credits import build_credits
from creditroll.plans.profiles import build_profiles
from creditroll.session import run_concurrently
from creditroll.sources import files
from creditroll.sources.crosswalks import read_crosswalk


def run_full_refresh(
    spark: SparkSession,
    inputs: RawInputs | str,
    output_dir: str,
    by_header: bool = False,
) -> DataFrame:
    """Refresh ``output_dir`` from the inputs and return the profession report's ``Summary`` rows.

    A completed stage writes a marker file, named after the input fingerprint, to each of its outputs. Overwriting a
    table removes its marker. Later runs skip stages whose markers all exist and rerun the rest, so partial or stale
    output is never read. With ``by_header``, the dumps' columns are resolved by name.
    """
    raw = RawInputs.locate(spark, inputs)
    out = Outputs(spark, output_dir)
    fingerprint, (names, titles) = run_concurrently(
        spark,
        lambda: fingerprint_inputs(spark, raw),
        lambda: read_dumps(spark, raw.name_dump, raw.title_dump, by_header),
    )
    marker_name = f"_DONE-{fingerprint}{'-by-header' if by_header else ''}"

    def make_stage(
        write_fn: Callable[[], DataFrame], *paths: str
    ) -> Callable[[], None]:
        def run_stage() -> None:
            if not all(files.exists(spark, f"{path}/{marker_name}") for path in paths):
                write_fn()
                for path in paths:
                    files.write_marker(spark, f"{path}/{marker_name}")

        return run_stage

    def make_report_stage(
        publish_fn: Callable[[Outputs], DataFrame], name: str
    ) -> Callable[[], None]:
        return make_stage(lambda: publish_fn(out), out.path(name), out.csv_path(name))

    run_concurrently(
        spark,
        make_stage(
            lambda: store_linked_people(names, raw.people_crosswalk, out),
            out.path(outputs.LINKED_PEOPLE),
        ),
        make_stage(
            lambda: store_linked_titles(titles, raw.title_crosswalk, out),
            out.path(outputs.LINKED_TITLES),
        ),
    )
    run_concurrently(
        spark,
        make_stage(
            lambda: store_professions(_read_linked_people(out), out),
            out.path(outputs.PROFESSIONS),
        ),
        make_stage(lambda: _store_credits(out), out.path(outputs.CREDITS)),
    )
    run_concurrently(
        spark, make_stage(lambda: _store_profiles(raw, out), out.path(outputs.PROFILES))
    )
    run_concurrently(
        spark,
        make_report_stage(publish.publish_profession_report, outputs.PROFESSION_REPORT),
        make_report_stage(publish.publish_decade_report, outputs.DECADE_REPORT),
    )
    report = out.read(outputs.PROFESSION_REPORT, schemas.REPORT)
    return report.filter(col("content") == schemas.SUMMARY).drop(
        "content", *schemas.FLAGS
    )


def fingerprint_inputs(spark: SparkSession, raw: RawInputs) -> str:
    """Return a fingerprint that changes whenever any dump or crosswalk file changes."""
    return files.fingerprint_files(
        spark, raw.name_dump, raw.title_dump, raw.people_crosswalk, raw.title_crosswalk
    )


def _read_linked_people(out: Outputs) -> DataFrame:
    return out.read(outputs.LINKED_PEOPLE, schemas.LINKED_PEOPLE)


def _store_credits(out: Outputs) -> DataFrame:
    titles = out.read(outputs.LINKED_TITLES, schemas.LINKED_TITLES)
    return out.store(outputs.CREDITS, build_credits(_read_linked_people(out), titles))


def _store_profiles(raw: RawInputs, out: Outputs) -> DataFrame:
    # Repartition by person so that deduplication and aggregation share one shuffle.
    credits = (
        out.read(outputs.CREDITS, schemas.CREDITS)
        .drop("QID")
        .repartition("nconst")
        .distinct()
    )
    return out.store(
        outputs.PROFILES,
        build_profiles(credits, read_crosswalk(out.spark, raw.people_crosswalk)),
    )
