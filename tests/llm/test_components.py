"""Connected components: right for any shape of links, and few tasks for the driver to keep track of."""

import random

from tripgrid.llm.components import connected_components


def expected(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            p, q = sorted((find(a), find(b)))
            root[q] = p
    return {x: find(x) for x in root}


def components(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_components_of_odd_links(spark):
    pick = random.Random(7)
    sparse = [(pick.randrange(400), pick.randrange(400)) for _ in range(230)]
    hub = [(900, 1000 + k) for k in range(300)] + [(2000, 1000 + k) for k in range(300)]
    path = [(3000 + (k * 37) % 101, 3000 + ((k + 1) * 37) % 101) for k in range(100)]
    odd = [(5000, 5000), (5001, None), (None, 5002), (-3, -9), (-9, -3), (-3, -9)]
    links = sparse + hub + path + odd
    assert components(spark, links) == expected(links)


def test_no_links_have_no_components(spark):
    assert components(spark, []) == {}
    assert components(spark, [(1, 1), (2, None)]) == {}


def test_rounds_take_few_tasks(spark):
    """The driver keeps a record of every task, so their number must stay low with many partitions."""
    context, before = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    context.setJobGroup("components", "components of a few groups")
    try:
        links = [(k, k + 1) for k in range(60) if k % 6]
        assert components(spark, links) == expected(links)
        tracker = context.statusTracker()
        jobs = [tracker.getJobInfo(k) for k in tracker.getJobIdsForGroup("components")]
        stages = [tracker.getStageInfo(s) for s in {s for job in jobs for s in job.stageIds}]
        tasks = sum(s.numCompletedTasks for s in stages if s)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 0 < tasks < 40 * 25, tasks
