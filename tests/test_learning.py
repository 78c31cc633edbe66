"""Test model accuracy on held-out sample data and output validity on small synthetic and messy catalogs."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from creditroll.functions.categories import CATEGORIES
from creditroll.learning import professions, queries
from tests.catalogs import (
    write_catalog_from_title_lists,
    person,
    read_rows,
    read_title_sets,
    title,
    parse_int,
    write_catalog,
)
from tests.helpers import rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def split_train_test(result_df):
    pdf = result_df.toPandas()
    return pdf[pdf.subset == "train"], pdf[pdf.subset == "test"]


def split_holdout(title_sets):
    """Return each person's training titles and the held-out title for each person in the holdout set."""
    holdout = {
        nconst: max(titles)
        for nconst, titles in title_sets.items()
        if len(titles) > 1 and nconst[-1] in "05"
    }
    return {
        nconst: titles - {holdout.get(nconst)}
        for nconst, titles in title_sets.items()
        if titles
    }, holdout


def test_profession_model_beats_majority_baseline_and_accuracy_rises_with_confidence(
    spark, data_dir
):
    train, test = split_train_test(queries.predict_unknown_profession(spark, data_dir))
    is_correct = test.predicted == test.label
    is_confident = test.confidence > test.confidence.median()
    assert is_correct.mean() > (test.label == train.label.mode()[0]).mean() + 0.1
    assert is_correct[is_confident].mean() > is_correct[~is_confident].mean()


def test_profession_model_predicts_rare_classes_with_many_labels(spark, tmp_path):
    people = [
        person(f"nm{job}x{n}", f"job{job}", f"tt{job}")
        for job in range(300)
        for n in range(3 + (job < 256))
    ]
    titles = [title(f"tt{job}", genres=f"genre{job}") for job in range(300)]
    catalog_dir = write_catalog(
        tmp_path, {"name_basics": people, "title_basics": titles}
    )
    _, test = split_train_test(queries.predict_unknown_profession(spark, catalog_dir))
    assert len(test) == 300 and (test.predicted == test.label).all()


def test_year_model_beats_median_baseline(spark, data_dir):
    train, test = split_train_test(queries.predict_missing_year(spark, data_dir))
    assert (test.predicted_year - test.iYear).abs().mean() < 0.3 * (
        train.iYear.median() - test.iYear
    ).abs().mean()


def test_link_probabilities_exceed_auc_threshold_and_are_calibrated(spark, data_dir):
    _, test = split_train_test(queries.link_likelihood(spark, data_dir))
    linked_count = test.linked.sum()
    unlinked_count = (~test.linked).sum()
    auc = (
        test.probability.rank()[test.linked].mean() - (linked_count + 1) / 2
    ) / unlinked_count
    assert auc > 0.7
    assert test.probability.mean() == pytest.approx(test.linked.mean(), abs=0.03)


def test_models_handle_single_record_and_empty_training_sets(spark, tmp_path):
    single_train_dir = write_catalog_from_title_lists(
        tmp_path / "one", {"nm1": {"tt1"}, "nm5": {"tt5"}}
    )
    empty_train_dir = write_catalog_from_title_lists(
        tmp_path / "none", {"nm5": {"tt5"}}
    )
    for model, column, expected_single, expected_empty in [
        (queries.predict_unknown_profession, "predicted", "actor", None),
        (queries.predict_missing_year, "predicted_year", 2000.0, None),
        (queries.link_likelihood, "probability", 0.0, 0.5),
    ]:
        assert [row[column] for row in model(spark, single_train_dir).collect()] == [
            expected_single
        ] * 2
        assert [row[column] for row in model(spark, empty_train_dir).collect()] == [
            expected_empty
        ]
    assert queries.person_segments(spark, empty_train_dir).collect() == [
        ("nm5", 1, 0, 0.0)
    ]


@pytest.mark.parametrize(
    "folder, share_of_spread", [("data_dir", 0.3), ("messy_dir", 0.5)]
)
def test_segments_have_low_variance_and_report_centroid_distances(
    spark, request, folder, share_of_spread
):
    folder = request.getfixturevalue(folder)
    typed_titles = {
        row["tconst"]: {"iType": row["titleType"], "isAdult": parse_int(row["isAdult"])}
        for row in read_rows(folder, "title_basics")
    }
    category_shares = {
        nconst: [
            sum(typed_titles[tconst][c.column] in c.values for tconst in titles)
            / len(titles)
            for c in CATEGORIES
        ]
        for nconst, titles in read_title_sets(folder).items()
        if titles
    }
    features = pd.DataFrame.from_dict(category_shares, orient="index").sort_index()
    pdf = (
        queries.person_segments(spark, folder)
        .toPandas()
        .set_index("nconst")
        .sort_index()
    )

    assert list(pdf.index) == list(features.index) and set(pdf.segment) <= set(range(8))
    assert np.allclose(
        pdf.distance,
        np.linalg.norm(
            features - features.groupby(pdf.segment).transform("mean"), axis=1
        ),
    )
    assert len(features.assign(segment=pdf.segment).drop_duplicates()) == len(
        features.drop_duplicates()
    )
    assert (pdf.distance**2).sum() < share_of_spread * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()
