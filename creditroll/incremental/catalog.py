"""Incrementally refresh the published reports from the edit logs, one batch at a time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, isnotnull, lit, when

from creditroll.functions.lists import tokens
from creditroll.incremental.credits import (
    CREDIT_KEY,
    credit_changes,
    read_active_credits,
    init_credits_table,
)
from creditroll.incremental.edits import (
    EDIT_COLUMNS,
    batch_by_arrival_time,
    is_delete,
    read_active_records,
    merge_edits,
    init_table,
)
from creditroll.jobs import outputs
from creditroll.jobs.outputs import Outputs
from creditroll.jobs.publish import publish_report
from creditroll.operators.joins import filter_by_batch_keys
from creditroll.operators.reshape import union_by_name
from creditroll.operators.sieves import KeyBloomFilter
from creditroll.plans.credits import build_distinct_credits, mentions
from creditroll.plans.linking import cast_titles
from creditroll.plans.profiles import build_profiles, distinct_members
from creditroll.plans.reports import (
    decade_report_from_members,
    profession_report_from_members,
)
from creditroll.schemas import CORE_NAMES, CORE_TITLES, PROFESSION
from creditroll.session import run_concurrently
from creditroll.sources.workspace import RollingTable, materialize

NUM_BATCHES = 3


class IncrementalCatalog:
    """Maintains people, titles, professions, credits and profiles as upsert tables with one version per batch.

    A batch writes only the rows its edits affect. Each table version is derived from persisted upstream versions and
    profiles are committed last, so an interrupted batch can be resumed without its edits. The crosswalk must not
    change; use a new output directory when it is replaced.
    """

    def __init__(self, out: Outputs, people_crosswalk: DataFrame) -> None:
        self._out, self._crosswalk = out, people_crosswalk
        self.people = out.upsert_table("people", ["nconst"])
        self.titles = out.upsert_table("titles", ["tconst"])
        self.professions = out.upsert_table(outputs.PROFESSIONS, ["nconst"])
        self.credits = out.upsert_table(outputs.CREDITS, CREDIT_KEY)
        self.profiles = out.upsert_table(outputs.PROFILES, ["nconst"])

    def start(self, names: DataFrame, titles: DataFrame) -> None:
        """Initialize the tables from the base snapshot, skipping any that already exist."""
        run_concurrently(
            self._out.spark,
            lambda: init_table(self.people, names.select(*CORE_NAMES.names)),
            lambda: init_table(self.titles, titles.select(*CORE_TITLES.names)),
            lambda: self.professions.create(
                _profession_lists(names.withColumn("change_type", lit("upsert")))
            ),
            lambda: init_credits_table(
                self.credits, build_distinct_credits(names, cast_titles(titles))
            ),
        )
        self.profiles.create(
            build_profiles(read_active_credits(self.credits, 0), self._crosswalk)
        )

    def catch_up(
        self,
        name_changes: DataFrame,
        title_changes: DataFrame,
        batches: int = NUM_BATCHES,
    ) -> DataFrame:
        """Apply the edit logs in arrival order, publishing after each batch. Replaying edits is idempotent."""
        report = None
        for batch in batch_by_arrival_time(
            union_by_name([name_changes, title_changes]), batches
        ):
            self.apply(
                batch.filter(isnotnull("nconst")), batch.filter(isnotnull("tconst"))
            )
            report = self.publish()
        return self.publish() if report is None else report

    def apply(self, name_edits: DataFrame, title_edits: DataFrame) -> None:
        """Apply one batch of edits to all tables, first completing any interrupted batch."""
        if max(self.people.version, self.titles.version) > self.profiles.version:
            self._advance(name_edits.limit(0), title_edits.limit(0))
        self._advance(name_edits, title_edits)

    def publish(self) -> DataFrame:
        """Republish both reports from the last completed batch and return the profession report."""
        version, out = self.profiles.version, self._out
        memberships = self.professions.read(version).select(
            "nconst", explode("professions").alias(PROFESSION)
        )
        with RollingTable("members") as members_table:
            members = members_table.replace(
                distinct_members(memberships, self.profiles.read(version)).drop(
                    "nconst"
                )
            )
            return run_concurrently(
                out.spark,
                lambda: publish_report(
                    out,
                    outputs.PROFESSION_REPORT,
                    profession_report_from_members(members),
                ),
                lambda: publish_report(
                    out, outputs.DECADE_REPORT, decade_report_from_members(members)
                ),
            )[0]

    def _advance(self, name_edits: DataFrame, title_edits: DataFrame) -> None:
        prev_version = self.profiles.version
        people, titles = run_concurrently(
            self._out.spark,
            lambda: merge_edits(
                self.people,
                name_edits.select(*CORE_NAMES.names, *EDIT_COLUMNS),
                prev_version + 1,
            ),
            lambda: merge_edits(
                self.titles,
                title_edits.select(*CORE_TITLES.names, *EDIT_COLUMNS),
                prev_version + 1,
            ),
        )
        old_credits = materialize(
            read_active_credits(
                self.credits, prev_version, KeyBloomFilter(nconst=people, tconst=titles)
            ),
            "reached",
        )
        old_titles = cast_titles(
            read_active_records(
                self.titles, prev_version, KeyBloomFilter(tconst=mentions(people))
            )
        )
        changed_credits, _ = run_concurrently(
            self._out.spark,
            lambda: self.credits.upsert(
                credit_changes(old_credits, old_titles, people, titles),
                prev_version + 1,
            ),
            lambda: self.professions.upsert(
                _profession_lists(people), prev_version + 1
            ),
        )
        affected_credits = filter_by_batch_keys(
            read_active_credits(
                self.credits, prev_version + 1, KeyBloomFilter(nconst=changed_credits)
            ),
            changed_credits,
            "nconst",
        )
        affected_crosswalk = filter_by_batch_keys(
            self._crosswalk, changed_credits.withColumnRenamed("nconst", "imdb"), "imdb"
        )
        # People with no remaining credits get an empty profile, which the reports exclude.
        updated_profiles = (
            changed_credits.select("nconst")
            .distinct()
            .join(
                build_profiles(affected_credits, affected_crosswalk), "nconst", "left"
            )
        )
        self.profiles.upsert(updated_profiles, prev_version + 1)


def _profession_lists(people: DataFrame) -> DataFrame:
    """Return one array of professions per person, so an upsert replaces them all. Null for deleted people."""
    professions = coalesce(tokens("primaryProfession"), array(lit(None).cast("string")))
    return people.select("nconst", when(~is_delete(), professions).alias("professions"))
