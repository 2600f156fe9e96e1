"""Command-line entry points."""

from sensorlake import cli
from tests.conftest import lake


def test_report_command_writes_a_table(spark, workdir):
    cli.main(["report", "daily_active_sensors", "--lake", lake("sf0.001"), "--out", f"{workdir}/out"])
    assert spark.read.parquet(f"{workdir}/out").count() > 0
