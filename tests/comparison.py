"""Helpers for comparing query results with reference SQL, ignoring row order and small floating-point differences."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

# These string columns format a computed double, so they may round either way when it falls on a rounding boundary.
ROUNDED_TEXTS = {
    "rte_text": ("rte_percent", 1),
    "charged_text": ("total_charged_mwh", 2),
    "discharged_text": ("total_discharged_mwh", 2),
    "solar_text": ("max_solar", 0),
    "power_text": ("max_power_kw", 1),
}


def run_duckdb_query(sql: str, landing_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(landing_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(conn.sql(sql))


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}.get
    )
    float_cols = list(pdf.select_dtypes("float"))
    order = (
        pdf.round(dict.fromkeys(float_cols, 6))
        .sort_values([*pdf.columns.drop(float_cols), *float_cols])
        .index
    )
    return pdf.loc[order].reset_index(drop=True)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for name in left:
        if left[name].dtype == float:
            matches = np.isclose(
                left[name], right[name], rtol=1e-8, atol=1e-9, equal_nan=True
            )
            assert (
                actual[name].null_count == left[name].isna().sum()
            ), f"{name} holds NaN"
        else:
            matches = (left[name] == right[name]).fillna(False) | (
                left[name].isna() & right[name].isna()
            )
        if name in ROUNDED_TEXTS:
            numeric_col, decimals = ROUNDED_TEXTS[name]
            matches |= np.isclose(
                left[numeric_col] * 10**decimals % 1, 0.5, rtol=0, atol=1e-9
            )
        assert (
            matches.all()
        ), f"{name} differs:\n{left[~matches].head().to_string()}\n{right[~matches].head().to_string()}"
