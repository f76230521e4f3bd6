"""Test helpers for writing input tables and comparing results with SQL, pandas and NumPy references."""

import uuid
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aircast.sources.schemas import INPUT_SCHEMAS, to_struct_type
from aircast.sources.tables import read_current_manifest
from aircast.specifications import build_specification_sql

KEY_COLUMNS = ["station_id", "timestamp"]


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write each input table as a Parquet directory. Tables not passed in are written empty."""
    for table_name in INPUT_SCHEMAS:
        append_input_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_input_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to an input table by writing a hidden file and renaming it."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(to_struct_type(INPUT_SCHEMAS[table_name]))
        ),
        temp_path,
    )
    temp_path.rename(table_dir / temp_path.name[1:])


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_specification(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL specification and return the result as a pandas DataFrame."""
    return run_sql(data_dir, build_specification_sql(name)).to_pandas()


def assert_matches_specification(
    result_df: DataFrame, data_dir: str, name: str
) -> None:
    """Assert that `result_df` has the same schema and rows as the output of the named SQL specification."""
    assert_same_rows(
        result_df.toArrow(), run_sql(data_dir, build_specification_sql(name))
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equality ignoring row order. Floats are compared with a tolerance, but null and NaN are distinct."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_array_equal(
                left.is_null(), right.is_null(), err_msg=f"nulls of {field.name}"
            )
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(
                left.to_pylist(), right.to_pylist(), err_msg=field.name
            )


def sort_by_key(
    df: DataFrame | pd.DataFrame, key_columns: list[str] = KEY_COLUMNS
) -> pd.DataFrame:
    """Return a pandas DataFrame sorted by `key_columns`, for column-wise comparison."""
    pdf = df.toArrow().to_pandas() if isinstance(df, DataFrame) else df
    return pdf.sort_values(key_columns, ignore_index=True)


def to_spark_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def read_last_written_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read only the data files written by the current version of a store."""
    return spark.read.parquet(f"{path}/{read_current_manifest(spark, path)['folder']}")


def prepare_model_inputs(
    features_pdf: pd.DataFrame, train_pdf: pd.DataFrame
) -> np.ndarray:
    """Build a feature matrix from `features_pdf`, with mean imputation and ordinal encoding fitted on `train_pdf`."""
    columns = []
    for name in train_pdf.columns.drop([*KEY_COLUMNS, "aqi"]):
        if train_pdf[name].dtype == object:
            codes = {
                category: code
                for code, category in enumerate(sorted(set(train_pdf[name])))
            }
            columns.append(features_pdf[name].map(codes).fillna(len(codes)))
        elif train_pdf[name].notna().any():
            columns.append(features_pdf[name].fillna(train_pdf[name].mean()))
    return np.column_stack(columns).astype(float)


def ridge_predictions(x: np.ndarray, y, x_test: np.ndarray) -> np.ndarray:
    """Fit ridge regression (alpha=1) on the labelled rows using SVD and return predictions for `x_test`."""
    y = np.asarray(y, dtype=float)
    x, y = x[~np.isnan(y)], y[~np.isnan(y)]
    u, singular_values, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    weights = vt.T @ (
        singular_values / (singular_values**2 + 1) * (u.T @ (y - y.mean()))
    )
    return y.mean() + (x_test - x.mean(axis=0)) @ weights


def r2(actual, predicted) -> float:
    """Return the coefficient of determination (R-squared)."""
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        np.asarray(actual)
    )


def physical_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
