"""Tests for categorical encoding with saved vocabularies and for training matrix metadata."""

from shelfcast.columns import MODEL_FEATURES
from shelfcast.plans.preparation import (
    category_codes,
    encode_new_weeks,
    training_matrix,
)
from tests.comparison import to_sorted_tuples
from tests.inputs import make_feed_line, make_worked_example, write_inputs


def test_encode_new_weeks_uses_saved_vocabulary_instead_of_current_history(
    spark, input_dirs, tmp_path, folder
):
    category_codes(spark, input_dirs["example"], folder.path)
    feed = [
        make_feed_line(1, "2023-01-05", (9, 17), "2023-01-04", 1),
        make_feed_line(2, "2023-02-21", (5, 16), "2023-02-20", 1),
    ]
    input_dir = write_inputs(
        tmp_path / "input",
        **make_worked_example() | {"pos_transactions": [], "pos_feed": feed}
    )
    encoded_df = encode_new_weeks(spark, input_dir, folder.path)
    assert to_sorted_tuples(
        encoded_df,
        "store_id",
        "store_id_code",
        "product_id_code",
        "month_code",
        "unseen_count",
    ) == [
        (5, None, None, None, 4),
        (9, 2, 2, 0, 0),
    ]


def test_saved_training_matrix_includes_feature_metadata(spark, input_dirs, folder):
    training_matrix(spark, input_dirs["example"], folder.path)
    metadata = (folder / "training_matrix").read_table().schema["features"].metadata
    assert metadata["names"] == list(MODEL_FEATURES)
    assert metadata["categorical"] == [True] * 12 + [False] * 8
    assert metadata["vocabulary_sizes"][:4] == [3, 3, 4, 2]
