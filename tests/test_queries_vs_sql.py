"""Every named query equals its DuckDB statement over the same tables."""

from pathlib import Path

import pytest

from amity.plans import queries
from conftest import folder, rows_of, sql_rows

SQL_DIR = Path(queries.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, scale):
    where = folder(scale)
    got = rows_of(getattr(queries, name)(spark, where))
    want = sql_rows((SQL_DIR / f"{name}.sql").read_text(), where)
    assert len(got) == len(want)
    assert got == want
