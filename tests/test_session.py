"""Where run snapshots lie."""

from types import SimpleNamespace

from pricelake.session import lake_root


def test_the_lake_lies_in_the_warehouse_on_a_cluster_too():
    # Stands in for a cluster's session; only its settings are read.
    settings = {"spark.sql.warehouse.dir": "file:/shared/warehouse"}
    session = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="spark://head:7077"))
    assert lake_root(session, "/data/day1").startswith("/shared/warehouse/pricelake_lake/day1_")
    settings["spark.pricelake.lake.root"] = "/lake"
    assert lake_root(session, "/data/day1").startswith("/lake/day1_")
