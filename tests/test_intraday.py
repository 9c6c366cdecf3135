"""The sheet rebuilt later in the day."""

import os
import shutil

from compare import rows_of
from courtside.plans import daily
from courtside.plans.archive import Archive


def _rows(df):
    return rows_of(df.toPandas(), df.columns, 6)


def test_the_sheet_is_stored_under_its_date(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    last = Archive(spark, folder).slate_date()
    spark.createDataFrame([("somebody",)], "player string").write.parquet(f"{scratch_dir}/game_date=2000-01-01")
    for _ in range(2):  # a second run replaces the sheet
        sheet = daily.projection_sheet(spark, folder, last, scratch_dir)
    assert _rows(spark.read.parquet(f"{scratch_dir}/game_date={last}")) == _rows(sheet) and sheet.count()
    assert spark.read.parquet(f"{scratch_dir}/game_date=2000-01-01").count() == 1
