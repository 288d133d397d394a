"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib
import pathlib

import duckdb
import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same_rows

SQL_DIR = pathlib.Path(__file__).resolve().parents[1] / "chirpwork" / "plans" / "sql"
PLAN_MODULES = ["users", "timeline", "content", "sentiment", "geo", "quality", "social", "sentiment_labels", "accounts", "dashboard"]
TABLES = [
    "tweets",
    "user_snapshots",
    "sentiment_annotations",
    "hashtag_export_lines",
    "themes",
    "candidates",
    "lexicon",
    "stop_words",
]


def plan_function(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"chirpwork.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("scale", ["0.01"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    df = plan_function(name)(spark, folder)
    cols, expected = duckdb_rows(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected, name)
