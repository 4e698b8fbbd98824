"""Intermediate folders: released after a block, and only those made in it."""

import os

from reelframe.runtime import intermediates_released, materialize


def test_block_releases_its_own_folders_only(spark, tmp_path):
    earlier = materialize(spark.range(3), "earlier")
    out = str(tmp_path / "out")
    with intermediates_released(spark):
        inside = materialize(spark.range(5), "inside")
        folder = os.path.dirname(inside.inputFiles()[0].removeprefix("file://"))
        assert os.path.isdir(folder)
        inside.write.parquet(out)
    assert not os.path.exists(folder)
    assert spark.read.parquet(out).count() == 5
    assert earlier.count() == 3
    assert materialize(spark.range(2), "later").count() == 2


def test_folders_are_released_after_a_failure(spark):
    folder = None
    try:
        with intermediates_released(spark):
            folder = os.path.dirname(materialize(spark.range(5), "inside").inputFiles()[0].removeprefix("file://"))
            raise ValueError
    except ValueError:
        pass
    assert folder and not os.path.exists(folder)
