"""Tests for the state that segment training checkpoints between iterations."""

from featurerec.learning.segments import learn_segments
from featurerec.plans.scratch import IterationCheckpointer
from tests.support import create_catalog_df


def test_checkpoints_omit_per_centroid_cosine_similarities(spark, monkeypatch):
    dtypes = []
    original_advance = IterationCheckpointer.advance
    monkeypatch.setattr(
        IterationCheckpointer,
        "advance",
        lambda checkpointer, df: dtypes.extend(df.dtypes)
        or original_advance(checkpointer, df),
    )
    members = learn_segments(
        create_catalog_df(spark, {item: [item % 3] for item in range(9)}), segments=3
    ).members
    assert members.where("similarity > 0.999").count() == 9
    assert "array<double>" not in dict(dtypes).values()
