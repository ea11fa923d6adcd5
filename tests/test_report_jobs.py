"""Report jobs: empty reports are skipped and listed as such; the manifest keeps the report order."""

from gridlens import schemas
from gridlens.plans import reports
from tests.conftest import sf_dir


def test_empty_report_is_skipped(spark, tmp_path):
    folder = tmp_path / "portfolio"
    for table in schemas.TABLES:
        df = spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet")
        if table == "energy_forecasts":
            df = df.limit(0)
        df.write.parquet(str(folder / f"{table}.parquet"))
    out = tmp_path / "out"
    manifest = reports.report_workbook_export(spark, str(folder), str(out)).collect()
    assert [r.report_name for r in manifest] == list(reports.REPORT_ORDER)
    assert [r.position for r in manifest] == list(range(1, 9))
    by_name = {r.report_name: r for r in manifest}
    assert by_name["stored_forecast"].status == "skipped_empty" and by_name["stored_forecast"].row_count == 0
    assert not (out / "stored_forecast").exists()
    assert by_name["executive_summary"].row_count == 8 and (out / "executive_summary").exists()
