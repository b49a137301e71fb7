"""Partition sizing for cluster runs."""

from millwright.session import MAX_SHUFFLE_PARTITIONS, recommended_conf


def test_partitions_scale_with_input_and_are_capped():
    small = recommended_conf(10 * 1024**2)
    assert small["spark.sql.shuffle.partitions"] == "200"
    mid = recommended_conf(1024**4)
    assert 200 < int(mid["spark.sql.shuffle.partitions"]) < MAX_SHUFFLE_PARTITIONS
    huge = recommended_conf(100 * 1024**4)
    assert int(huge["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
