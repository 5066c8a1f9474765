"""Intermediate results are staged in the shared checkpoint directory, and each run cleans up only its own."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from touchledger.sources.scratch import (
    new_scratch_path,
    stage,
    stage_all,
    staging_scope,
)


def get_staging_dir(staged_df: DataFrame) -> Path:
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


def test_stage_writes_to_checkpoint_dir(spark):
    assert get_staging_dir(stage(spark.range(3))).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_staging_scope_cleans_up_only_its_own_data_on_failure(spark):
    outer_df = stage(spark.range(1))
    with pytest.raises(RuntimeError, match="stopped"), staging_scope(spark):
        staging_dirs = [
            get_staging_dir(staged_df)
            for staged_df in stage_all(spark.range(2), spark.range(3))
        ]
        assert all(path.exists() for path in staging_dirs)
        raise RuntimeError("stopped")
    assert not any(path.exists() for path in staging_dirs)
    assert (
        outer_df.count() == 1
        and get_staging_dir(stage(spark.range(4))).parent
        == get_staging_dir(outer_df).parent
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
