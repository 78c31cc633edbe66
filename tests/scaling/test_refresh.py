"""Test that an incremental batch shuffles only the affected rows, not the full stored tables."""

from creditroll import schemas
from creditroll.incremental.catalog import IncrementalCatalog
from creditroll.jobs.outputs import Outputs
from creditroll.operators.sieves import KeyBloomFilter
from creditroll.sources.catalog import Catalog
from tests.catalogs import write_catalog_from_title_lists, person, title, upsert
from tests.helpers import rows, settings, shuffled_rows


def test_small_batch_does_not_shuffle_stored_credits(spark, tmp_path):
    title_lists = {f"nm{n}": {f"tt{n}", f"tt{n + 1}"} for n in range(5000)}
    catalog = Catalog(
        spark, write_catalog_from_title_lists(tmp_path / "catalog", title_lists)
    )
    incremental_catalog = IncrementalCatalog(
        Outputs(spark, f"{tmp_path}/live"), catalog.people_crosswalk
    )
    incremental_catalog.start(catalog.names, catalog.titles)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffled_rows(
        spark
    ) as shuffle:
        incremental_catalog.apply(
            spark.createDataFrame(
                [upsert(1, 1, person("nm9", titles="tt2"))], schemas.NAME_CHANGES
            ),
            spark.createDataFrame(
                [upsert(1, 1, title("tt2", year="1950"))], schemas.TITLE_CHANGES
            ),
        )
    updated_df = (
        incremental_catalog.profiles.read()
        .filter("minReleaseYear = 1950")
        .select("nconst")
    )
    assert rows(updated_df) == rows([("nm1",), ("nm2",), ("nm9",)])
    assert shuffle.total < 500


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    matched_ids = {
        row.id
        for row in KeyBloomFilter(words=4, id=spark.range(0, 2000, 10))(
            spark.range(2000)
        ).collect()
    }
    assert set(range(0, 2000, 10)) < matched_ids < set(range(2000))
