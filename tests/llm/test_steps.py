from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from postlens.llm.steps import get_top_k, checkpoint_step, checkpoint_and_clean_up
from tests.compare import get_formatted_plan


def test_result_is_readable_after_intermediate_checkpoint_cleanup(spark):
    checkpoint_files = []

    def compute():
        intermediate_df = checkpoint_step(spark.range(10))
        checkpoint_files.extend(
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        )
        assert all(file.exists() for file in checkpoint_files)
        return intermediate_df.where("id < 3")

    result_df = checkpoint_and_clean_up(spark, compute)
    assert checkpoint_files and not any(file.exists() for file in checkpoint_files)
    assert sorted(row.id for row in result_df.collect()) == [0, 1, 2]


def test_top_k_merges_bounded_number_of_partitions(spark):
    assert [
        row.id
        for row in get_top_k(spark.range(0, 100, 1, 7), 3, F.desc("id")).collect()
    ] == [99, 98, 97]
    plan = get_formatted_plan(
        get_top_k(spark.range(0, 10**9, 1, 100_000), 3, F.desc("id"))
    )
    assert (
        "TakeOrderedAndProject" in plan
        and "Coalesce" in plan
        and "Arguments: 2048" in plan
    )
