import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during a test, including intermediate tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
