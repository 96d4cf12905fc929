"""Helpers for capturing intermediate query plans, which no longer appear in the final DataFrame's plan."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

LABEL_PROPERTY = "test.label"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a tree, followed by the details of each operator."""
    query_execution = df._jdf.queryExecution()
    return "\n".join(
        df._sc._jvm.PythonSQLUtils.explainString(query_execution, mode)
        for mode in ("simple", "formatted")
    )


@contextmanager
def recorded_plans() -> Iterator[list[tuple[str | None, str]]]:
    """Record the plan of every checkpoint, write and action, with the thread-local Spark property ``LABEL_PROPERTY``."""
    plans = []

    def with_plan_recording(method, get_df):
        def wrapper(self, *args, **kwargs):
            df = get_df(self)
            plans.append(
                (df._sc.getLocalProperty(LABEL_PROPERTY), get_physical_plan(df))
            )
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(
                DataFrame,
                name,
                with_plan_recording(getattr(DataFrame, name), lambda df: df),
            )
        for name in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_recording(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield plans
