from rebuy.models import estimators as est
from rebuy.session import right_size


def test_large_training_tables_keep_the_cores_busy(spark):
    cores = spark.sparkContext.defaultParallelism
    parts = [right_size(spark.range(n, numPartitions=2 * cores)).rdd.getNumPartitions() for n in (1_000, 20_000 * cores)]
    assert parts == [1, cores]


def test_forest_keeps_each_rows_node_between_levels(spark):
    assert est.random_forest().getStages()[0].getCacheNodeIds()
