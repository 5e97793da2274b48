"""Tests that store tables registered in the SQL catalog are queryable and up to date in any session."""

from pathlib import Path

import pytest
from tests.market import seconds_after_open
from tickloom.__main__ import main
from tickloom.sources.catalog import register_store_tables
from tickloom.sources.ticks import STORE_TABLE_SCHEMAS, tick_store_upsert


def query_prices(session) -> list[float]:
    return [
        row.last_price
        for row in sorted(session.sql("SELECT ts, last_price FROM ticks").collect())
    ]


def test_registration_is_idempotent_and_exposes_declared_schema(
    spark, tmp_path, capsys
):
    store = str(tmp_path / "a `store`")
    register_store_tables(spark, store)
    files_before = set(Path(store).rglob("*"))
    session = spark.newSession()
    register_store_tables(session, store, database="default")
    for name, schema in STORE_TABLE_SCHEMAS.items():
        declared_dtypes = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        assert session.table(name).dtypes == [*declared_dtypes, ("day", "date")]
        assert spark.table(f"default.{name}").isEmpty()
        session.sql(f"DROP VIEW {name}")
    main(
        [
            "sql",
            "--store-dir",
            store,
            "SELECT count(*) + 42 AS answer FROM paper_trades",
        ]
    )
    assert "42" in capsys.readouterr().out
    assert set(Path(store).rglob("*")) == files_before
