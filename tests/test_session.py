import pytest

from lakedock import session
from lakedock.sources.warehouse import Warehouse


def test_fresh_warehouse_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        assert Warehouse.fresh(spark).root.startswith(f"{tmp_path}/")
    finally:
        spark.conf.unset("spark.checkpoint.dir")


def test_checkpoint_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint(spark.range(1))
