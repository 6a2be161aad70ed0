import pytest
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    group_by_section,
    compute_corpus_size,
    compute_corpus_totals,
    compute_section_sizes,
    packed_counts_schema,
)


def test_sections_are_added_when_block_count_exceeds_fan_in():
    assert [
        compute_section_sizes(num_blocks, 10) for num_blocks in (1, 10, 11, 100, 101)
    ] == [[], [], [10], [10], [10, 100]]
    with pytest.raises(ValueError, match="two blocks"):
        compute_section_sizes(5, 1)


def test_hot_key_is_split_across_sections(spark):
    messages_df = spark.range(100).select(
        F.col("id").alias("block"), F.lit(37).alias("shard")
    )
    assert [
        row["count"] for row in group_by_section(messages_df, 10).count().collect()
    ] == [10] * 10


@pytest.mark.parametrize("sections", [[], [2, 4]])
def test_totals_do_not_merge_same_key_across_shards(spark, sections):
    rows = [
        *((block, 0, [7], [block]) for block in range(5)),
        (0, 4, [7, 8], [1, 1]),
        (4, 4, [7], [1]),
    ]
    counts_df = spark.createDataFrame(rows, packed_counts_schema("int"))
    expected = [
        *((block, 0, [7], [10]) for block in range(5)),
        (0, 4, [7], [2]),
        (4, 4, [7], [2]),
    ]
    assert sorted(
        compute_corpus_totals(counts_df, sections, at_least=2).collect()
    ) == sorted(expected)
    assert compute_corpus_size(counts_df, sections).first() == (13, 3)
